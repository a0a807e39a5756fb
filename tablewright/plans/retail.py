"""Retail invoice preparation and revenue/demand reports.

A line is **valid** when ``Quantity > 0`` and ``UnitPrice >= 0``: free lines
stay, returns, cancellations and negative price adjustments go.  **Revenue**
is the sum of ``UnitPrice`` over valid lines, ignoring quantity, which is how
the shop's reports define it; with ``measure="value"`` the reports add up quantity
times price instead, and :func:`monthly_sales_value` shows both.  Prices are summed as exact decimals, so totals do not
depend on row order or partitioning.

Every report is one grouped aggregation with map-side partial sums: a
customer or country holding a large share of all lines sends one partial row
per map task.  Reports never use whole-partition windows to compute totals.

Each ``*_SQL`` constant states the same result for DuckDB over a table named
``retail_lines``; the test-suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import calendar_date, date_parts, in_year
from tablewright.functions.numbers import money, money_sum
from tablewright.operators.peers import join_spread
from tablewright.operators.relational import category_of
from tablewright.operators.sketches import approx_distinct, top_totals
from tablewright.operators.windows import partition_totals

# The shop's fixed country-to-continent map (exact, case-sensitive country names).
CONTINENTS = {
    "Europe": [
        "Netherlands", "EIRE", "Germany", "France", "Sweden", "Switzerland", "Spain", "Belgium",
        "Norway", "Portugal", "Finland", "Channel Islands", "Denmark", "Italy", "Cyprus", "Austria",
        "Poland", "Iceland", "Greece", "Malta", "Czech Republic", "Lithuania", "European Community",
        "United Kingdom",
    ],
    "Australia": ["Australia"],
    "Asia": [
        "Japan", "Singapore", "Hong Kong", "Israel", "United Arab Emirates", "Lebanon", "Bahrain",
        "Saudi Arabia",
    ],
    "North America": ["Canada", "USA"],
    "South America": ["Brazil"],
    "Africa": ["RSA"],
}

# The home market, left out of the expansion reports.
HOME_MARKET = "United Kingdom"
DEFAULT_YEAR = 2011


# What a report adds up as revenue: unit prices alone, or quantity times price.
REVENUE_MEASURES = {"price": "UnitPrice", "value": "Quantity * UnitPrice"}


def revenue(measure: str = "price"):
    """The amount that one line adds to a revenue, by the name of its measure."""
    return F.expr(REVENUE_MEASURES[measure])


def is_valid(quantity: str = "Quantity", price: str = "UnitPrice"):
    """A sale line: positive quantity and non-negative price."""
    return (F.col(quantity) > 0) & (F.col(price) >= 0)


def valid_sales(r: DataFrame) -> DataFrame:
    """Only sale lines; repeated lines stay repeated."""
    return r.filter(is_valid())


def _abroad(r: DataFrame, exclude: str) -> DataFrame:
    # NULL countries fail the comparison and drop out too.
    return valid_sales(r).filter(F.col("Country") != F.lit(exclude))


def earliest_invoices(r: DataFrame, k: int = 300) -> DataFrame:
    """The first ``k`` lines by invoice time; ties by the other columns, NULLs first."""
    order = ["InvoiceDate", "InvoiceNo", "StockCode", "Description", "Quantity", "UnitPrice", "CustomerID", "Country"]
    return r.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(k)


def invoice_dates(r: DataFrame) -> DataFrame:
    """Add ``Invoice_Date``, the calendar date of the invoice."""
    return r.withColumn("Invoice_Date", calendar_date("InvoiceDate"))


def invoice_calendar(r: DataFrame) -> DataFrame:
    """Add ``Invoice_Date`` and integer ``Invoice_year``, ``Invoice_month``, ``Invoice_day``."""
    year, month, day = date_parts("InvoiceDate")
    return invoice_dates(r).withColumns({"Invoice_year": year, "Invoice_month": month, "Invoice_day": day})


def assign_continent(r: DataFrame) -> DataFrame:
    """Add ``Continent`` from the fixed map; other countries and NULL get NULL."""
    return r.withColumn("Continent", category_of("Country", CONTINENTS))


def prepare_rows(r: DataFrame) -> DataFrame:
    """Every line with its invoice date, date parts and continent."""
    return assign_continent(invoice_calendar(r))


def product_descriptions(r: DataFrame) -> DataFrame:
    """Distinct product descriptions, compared exactly."""
    return r.select("Description").distinct()


def monthly_revenue(r: DataFrame, year: int = DEFAULT_YEAR, measure: str = "price") -> DataFrame:
    """Revenue per month of ``year``; months without sales are absent."""
    rows = valid_sales(r).filter(in_year("InvoiceDate", year))
    return rows.groupBy(F.month("InvoiceDate").cast("int").alias("Invoice_month")).agg(
        money_sum(revenue(measure)).alias("Revenue")
    )


def monthly_sales_value(r: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per month of ``year``: quantity times price beside price-sum revenue and quantity."""
    rows = valid_sales(r).filter(in_year("InvoiceDate", year))
    return rows.groupBy(F.month("InvoiceDate").cast("int").alias("Invoice_month")).agg(
        money_sum(F.col("Quantity") * F.col("UnitPrice")).alias("Sales_value"),
        money_sum("UnitPrice").alias("Revenue"),
        F.sum("Quantity").alias("Quantity"),
        F.count(F.lit(1)).alias("lines"),
    )


def country_totals(r: DataFrame, exclude: str = HOME_MARKET, measure: str = "price") -> DataFrame:
    """Revenue and quantity per country outside ``exclude`` (NULL country left out)."""
    return _abroad(r, exclude).groupBy("Country").agg(
        money_sum(revenue(measure)).alias("Revenue_per_country"), F.sum("Quantity").alias("Total_Quantity_per_Country")
    )


def top_countries(r: DataFrame, k: int = 10, exclude: str = HOME_MARKET, measure: str = "price") -> DataFrame:
    """The ``k`` highest-revenue countries outside the home market, with quantity."""
    totals = country_totals(r, exclude, measure).withColumnRenamed("Total_Quantity_per_Country", "Tot_Quantity_per_Country")
    return totals.orderBy(F.col("Revenue_per_country").desc(), F.col("Country").asc()).limit(k)


def country_demand(r: DataFrame, exclude: str = HOME_MARKET, measure: str = "price") -> DataFrame:
    """Quantity and revenue per country outside the home market, highest quantity first."""
    return country_totals(r, exclude, measure).orderBy(
        F.col("Total_Quantity_per_Country").desc(), F.col("Country").asc()
    )


def continent_demand(r: DataFrame, exclude: str = HOME_MARKET, measure: str = "price") -> DataFrame:
    """Quantity and revenue per continent outside the home market, highest quantity first.

    Unmapped countries form one NULL-continent group.
    """
    rows = assign_continent(_abroad(r, exclude))
    return (
        rows.groupBy("Continent")
        .agg(
            money_sum(revenue(measure)).alias("Revenue_per_continent"),
            F.sum("Quantity").alias("Total_Quantity_per_continent"),
        )
        .orderBy(F.col("Total_Quantity_per_continent").desc(), F.col("Continent").asc_nulls_first())
    )


def _customer_lines(r: DataFrame) -> DataFrame:
    return valid_sales(r).filter(F.col("CustomerID") > 0)


def top_customers(r: DataFrame, k: int = 10, measure: str = "price") -> DataFrame:
    """The ``k`` highest-revenue (customer, country) candidates.

    Totals are per customer over all its countries; a customer buying under
    two countries appears once per country, each with the full totals.  Sums
    are taken per (customer, country) first and re-summed per customer over
    that small result, so no line is shuffled twice.
    """
    totals = partition_totals(
        _customer_lines(r),
        ["CustomerID"],
        {"Revenue_per_customer": money(revenue(measure)), "Total_quntity_by_customer": F.col("Quantity")},
        carry=["Country"],
        finish={"Revenue_per_customer": "double"},
    )
    return (
        totals.select("CustomerID", "Country", "Revenue_per_customer", "Total_quntity_by_customer")
        .orderBy(
            F.col("Revenue_per_customer").desc(), F.col("CustomerID").asc(), F.col("Country").asc_nulls_first()
        )
        .limit(k)
    )


def customer_countries(r: DataFrame) -> DataFrame:
    """Each customer's distinct countries among valid lines, with how many there are."""
    pairs = _customer_lines(r).select("CustomerID", "Country").distinct()
    return pairs.withColumn(
        "customer_countries", F.count(F.lit(1)).over(Window.partitionBy("CustomerID"))
    )


def country_month_revenue(r: DataFrame) -> DataFrame:
    """Revenue, quantity and line count per country and calendar month."""
    year, month, _ = date_parts("InvoiceDate")
    return (
        valid_sales(r)
        .groupBy("Country", year.alias("Invoice_year"), month.alias("Invoice_month"))
        .agg(money_sum("UnitPrice").alias("Revenue"), F.sum("Quantity").alias("Quantity"), F.count(F.lit(1)).alias("lines"))
    )


def invalid_lines(r: DataFrame) -> DataFrame:
    """Lines every report discards, each with its reason."""
    reason = F.when(F.col("Quantity") <= 0, F.lit("non-positive quantity")).otherwise(F.lit("negative price"))
    return r.filter(~is_valid()).withColumn("reason", reason)


def invalid_lines_by_country(r: DataFrame) -> DataFrame:
    """Count, quantity and price sum of discarded lines per country and reason."""
    return (
        invalid_lines(r)
        .groupBy("Country", "reason")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("Quantity").alias("quantity"), money_sum("UnitPrice").alias("price_sum"))
    )


def daily_revenue_running(r: DataFrame) -> DataFrame:
    """Daily revenue per country with its running total through each day.

    Lines are first reduced to one row per (country, day); the running sum is
    a window over those daily rows only.
    """
    daily = (
        valid_sales(r)
        .groupBy("Country", calendar_date("InvoiceDate").alias("Invoice_Date"))
        .agg(F.sum(money("UnitPrice")).alias("__day"))
    )
    w = Window.partitionBy("Country").orderBy("Invoice_Date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "Country",
        "Invoice_Date",
        F.col("__day").cast("double").alias("Revenue"),
        F.sum("__day").over(w).cast("double").alias("Running_revenue"),
    )


def approx_distinct_customers_by_country(r: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per country with the exact line count."""
    return approx_distinct(r, ["Country"], "CustomerID", rsd, out="customers")


def approx_top_products(r: DataFrame, k: int = 20) -> DataFrame:
    """Best-selling stock codes by total quantity of valid lines (exact totals)."""
    return top_totals(valid_sales(r), "StockCode", "Quantity", k, "quantity")


def customer_recency_frequency_value(r: DataFrame) -> DataFrame:
    """Per customer: last purchase, days since it, invoices, lines and sales value.

    Over valid lines of known customers.  ``recency_days`` counts calendar days
    from the customer's last purchase to the last purchase day of any customer,
    so the newest buyers score 0.  ``sales_value`` is quantity times price.

    Lines are first reduced per (customer, invoice), then per customer; both
    steps combine partial results before their shuffle, so a customer holding
    a tenth of all lines moves one partial row per map task and invoice.  The
    last purchase day of the table is a scalar subquery, not a join.
    """
    lines = _customer_lines(r)
    per_invoice = lines.groupBy("CustomerID", "InvoiceNo").agg(
        F.max("InvoiceDate").alias("__last"),
        F.count(F.lit(1)).alias("__lines"),
        F.sum(money(F.col("Quantity") * F.col("UnitPrice"))).alias("__value"),
    )
    newest = lines.select(F.max(calendar_date("InvoiceDate"))).scalar()
    per_customer = per_invoice.groupBy("CustomerID").agg(
        F.max("__last").alias("last_purchase"),
        F.count(F.lit(1)).alias("invoices"),
        F.sum("__lines").alias("lines"),
        F.sum("__value").cast("double").alias("sales_value"),
    )
    return per_customer.select(
        "CustomerID",
        "last_purchase",
        F.datediff(newest, calendar_date("last_purchase")).alias("recency_days"),
        "invoices",
        "lines",
        "sales_value",
    )


def is_cancellation(invoice: str = "InvoiceNo"):
    """An invoice number with the ``C`` prefix marks a cancellation."""
    return F.col(invoice).startswith("C")


def cancellation_rate_by_country(r: DataFrame) -> DataFrame:
    """Per country and calendar month: invoices, cancelled invoices, their share
    and the quantity returned on cancellation lines.

    All lines count, valid or not.  Lines are reduced per invoice first, so the
    distinct count needs no row-level distinct and each month total combines
    partial counts before its shuffle.
    """
    year, month, _ = date_parts("InvoiceDate")
    per_invoice = r.groupBy("Country", year.alias("Invoice_year"), month.alias("Invoice_month"), "InvoiceNo").agg(
        F.sum(F.when(is_cancellation(), -F.col("Quantity"))).alias("__returned")
    )
    cancelled = is_cancellation()
    totals = per_invoice.groupBy("Country", "Invoice_year", "Invoice_month").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count(F.when(cancelled, F.lit(1))).alias("cancelled_invoices"),
        F.coalesce(F.sum("__returned"), F.lit(0)).cast("bigint").alias("returned_quantity"),
    )
    return totals.select(
        "Country",
        "Invoice_year",
        "Invoice_month",
        "invoices",
        "cancelled_invoices",
        (F.col("cancelled_invoices") / F.col("invoices")).alias("cancel_share"),
        "returned_quantity",
    )


def repeat_customer_share(r: DataFrame) -> DataFrame:
    """Per country and calendar month: invoices of known customers (valid
    lines), those from customers who already bought in an earlier month, and
    their share.

    Each customer's first month is a grouped minimum, and lines are reduced
    to one row per (country, month, invoice, customer) before they meet it.
    Each customer's invoices are dealt over several tasks for that join.
    """
    month = F.trunc("InvoiceDate", "month")
    lines = _customer_lines(r).select("Country", month.alias("__month"), "InvoiceNo", "CustomerID")
    first = lines.groupBy("CustomerID").agg(F.min("__month").alias("__first"))
    invoices = join_spread(lines.distinct(), first, "CustomerID").groupBy("Country", "__month", "InvoiceNo").agg(
        F.max(F.col("__month") > F.col("__first")).alias("__repeat")
    )
    totals = invoices.groupBy("Country", "__month").agg(
        F.count(F.lit(1)).alias("invoices"), F.count(F.when(F.col("__repeat"), F.lit(1))).alias("repeat_invoices")
    )
    return totals.select(
        "Country",
        F.year("__month").cast("int").alias("Invoice_year"),
        F.month("__month").cast("int").alias("Invoice_month"),
        "invoices",
        "repeat_invoices",
        (F.col("repeat_invoices") / F.col("invoices")).alias("repeat_share"),
    )


# --- reference SQL (DuckDB) -----------------------------------------------------

_VALID = "Quantity > 0 AND UnitPrice >= 0"
_MONEY = "CAST(SUM(CAST({c} AS DECIMAL(18,6))) AS DOUBLE)"
CONTINENT_SQL = (
    "CASE "
    + " ".join(
        "WHEN Country IN (" + ", ".join("'" + c + "'" for c in members) + f") THEN '{group}'"
        for group, members in CONTINENTS.items()
    )
    + " END"
)
_ORDER_ALL = "InvoiceDate, InvoiceNo, StockCode, Description, Quantity, UnitPrice, CustomerID, Country"

EARLIEST_INVOICES_SQL = (
    f"SELECT * FROM retail_lines ORDER BY {', '.join(c + ' ASC NULLS FIRST' for c in _ORDER_ALL.split(', '))} LIMIT 300"
)

INVOICE_CALENDAR_SQL = (
    "SELECT *, CAST(InvoiceDate AS DATE) AS Invoice_Date, CAST(year(InvoiceDate) AS INTEGER) AS Invoice_year, "
    "CAST(month(InvoiceDate) AS INTEGER) AS Invoice_month, CAST(day(InvoiceDate) AS INTEGER) AS Invoice_day "
    "FROM retail_lines"
)

ASSIGN_CONTINENT_SQL = f"SELECT *, {CONTINENT_SQL} AS Continent FROM retail_lines"

PREPARE_RETAIL_LINES_SQL = (
    "SELECT *, CAST(InvoiceDate AS DATE) AS Invoice_Date, CAST(year(InvoiceDate) AS INTEGER) AS Invoice_year, "
    "CAST(month(InvoiceDate) AS INTEGER) AS Invoice_month, CAST(day(InvoiceDate) AS INTEGER) AS Invoice_day, "
    f"{CONTINENT_SQL} AS Continent FROM retail_lines"
)

PRODUCT_DESCRIPTIONS_SQL = "SELECT DISTINCT Description FROM retail_lines"

VALID_SALES_SQL = f"SELECT * FROM retail_lines WHERE {_VALID}"

MONTHLY_REVENUE_SQL = (
    f"SELECT CAST(month(InvoiceDate) AS INTEGER) AS Invoice_month, {_MONEY.format(c='UnitPrice')} AS Revenue "
    f"FROM retail_lines WHERE {_VALID} AND year(InvoiceDate) = 2011 GROUP BY 1"
)

MONTHLY_SALES_VALUE_SQL = (
    "SELECT CAST(month(InvoiceDate) AS INTEGER) AS Invoice_month, "
    f"{_MONEY.format(c='Quantity * UnitPrice')} AS Sales_value, {_MONEY.format(c='UnitPrice')} AS Revenue, "
    "CAST(SUM(Quantity) AS BIGINT) AS Quantity, COUNT(*) AS lines "
    f"FROM retail_lines WHERE {_VALID} AND year(InvoiceDate) = 2011 GROUP BY 1"
)

_COUNTRY_TOTALS = (
    f"SELECT Country, {_MONEY.format(c='UnitPrice')} AS Revenue_per_country, "
    "CAST(SUM(Quantity) AS BIGINT) AS {qty} "
    f"FROM retail_lines WHERE {_VALID} AND Country <> 'United Kingdom' GROUP BY Country"
)

TOP_COUNTRIES_SQL = (
    _COUNTRY_TOTALS.format(qty="Tot_Quantity_per_Country") + " ORDER BY Revenue_per_country DESC, Country ASC LIMIT 10"
)

COUNTRY_DEMAND_SQL = (
    _COUNTRY_TOTALS.format(qty="Total_Quantity_per_Country") + " ORDER BY Total_Quantity_per_Country DESC, Country ASC"
)

CONTINENT_DEMAND_SQL = (
    f"SELECT Continent, {_MONEY.format(c='UnitPrice')} AS Revenue_per_continent, "
    "CAST(SUM(Quantity) AS BIGINT) AS Total_Quantity_per_continent "
    f"FROM (SELECT *, {CONTINENT_SQL} AS Continent FROM retail_lines "
    f"WHERE {_VALID} AND Country <> 'United Kingdom') GROUP BY Continent "
    "ORDER BY Total_Quantity_per_continent DESC, Continent ASC NULLS FIRST"
)

TOP_CUSTOMERS_SQL = f"""
WITH kept AS (SELECT * FROM retail_lines WHERE {_VALID} AND CustomerID > 0),
t AS (SELECT CustomerID, {_MONEY.format(c='UnitPrice')} AS Revenue_per_customer,
             CAST(SUM(Quantity) AS BIGINT) AS Total_quntity_by_customer FROM kept GROUP BY CustomerID)
SELECT p.CustomerID, p.Country, t.Revenue_per_customer, t.Total_quntity_by_customer
FROM (SELECT DISTINCT CustomerID, Country FROM kept) p JOIN t ON p.CustomerID = t.CustomerID
ORDER BY Revenue_per_customer DESC, CustomerID ASC, Country ASC NULLS FIRST LIMIT 10
"""

CUSTOMER_COUNTRIES_SQL = f"""
SELECT CustomerID, Country, COUNT(*) OVER (PARTITION BY CustomerID) AS customer_countries
FROM (SELECT DISTINCT CustomerID, Country FROM retail_lines WHERE {_VALID} AND CustomerID > 0)
"""

COUNTRY_MONTH_REVENUE_SQL = (
    "SELECT Country, CAST(year(InvoiceDate) AS INTEGER) AS Invoice_year, "
    f"CAST(month(InvoiceDate) AS INTEGER) AS Invoice_month, {_MONEY.format(c='UnitPrice')} AS Revenue, "
    f"CAST(SUM(Quantity) AS BIGINT) AS Quantity, COUNT(*) AS lines FROM retail_lines WHERE {_VALID} "
    "GROUP BY 1, 2, 3"
)

INVALID_LINES_BY_COUNTRY_SQL = (
    "SELECT Country, CASE WHEN Quantity <= 0 THEN 'non-positive quantity' ELSE 'negative price' END AS reason, "
    f"COUNT(*) AS lines, CAST(SUM(Quantity) AS BIGINT) AS quantity, {_MONEY.format(c='UnitPrice')} AS price_sum "
    "FROM retail_lines WHERE Quantity <= 0 OR UnitPrice < 0 GROUP BY 1, 2"
)

DAILY_REVENUE_RUNNING_SQL = f"""
SELECT Country, Invoice_Date, CAST(day_rev AS DOUBLE) AS Revenue,
       CAST(SUM(day_rev) OVER (PARTITION BY Country ORDER BY Invoice_Date) AS DOUBLE) AS Running_revenue
FROM (SELECT Country, CAST(InvoiceDate AS DATE) AS Invoice_Date, SUM(CAST(UnitPrice AS DECIMAL(18,6))) AS day_rev
      FROM retail_lines WHERE {_VALID} GROUP BY 1, 2)
"""

CUSTOMER_RECENCY_FREQUENCY_VALUE_SQL = f"""
WITH kept AS (SELECT * FROM retail_lines WHERE {_VALID} AND CustomerID > 0)
SELECT CustomerID, MAX(InvoiceDate) AS last_purchase,
       CAST(date_diff('day', CAST(MAX(InvoiceDate) AS DATE),
                      (SELECT MAX(CAST(InvoiceDate AS DATE)) FROM kept)) AS INTEGER) AS recency_days,
       COUNT(DISTINCT InvoiceNo) AS invoices, COUNT(*) AS lines,
       CAST(SUM(CAST(Quantity * UnitPrice AS DECIMAL(18,6))) AS DOUBLE) AS sales_value
FROM kept GROUP BY CustomerID
"""

CANCELLATION_RATE_BY_COUNTRY_SQL = """
SELECT Country, CAST(year(InvoiceDate) AS INTEGER) AS Invoice_year, CAST(month(InvoiceDate) AS INTEGER) AS Invoice_month,
       COUNT(DISTINCT InvoiceNo) AS invoices,
       COUNT(DISTINCT CASE WHEN InvoiceNo LIKE 'C%' THEN InvoiceNo END) AS cancelled_invoices,
       COUNT(DISTINCT CASE WHEN InvoiceNo LIKE 'C%' THEN InvoiceNo END) / COUNT(DISTINCT InvoiceNo) AS cancel_share,
       CAST(COALESCE(SUM(CASE WHEN InvoiceNo LIKE 'C%' THEN -Quantity END), 0) AS BIGINT) AS returned_quantity
FROM retail_lines GROUP BY 1, 2, 3
"""

REPEAT_CUSTOMER_SHARE_SQL = f"""
WITH kept AS (SELECT Country, CAST(date_trunc('month', InvoiceDate) AS DATE) AS m, InvoiceNo, CustomerID
              FROM retail_lines WHERE {_VALID} AND CustomerID > 0),
first AS (SELECT CustomerID, MIN(m) AS first_m FROM kept GROUP BY 1)
SELECT Country, CAST(year(m) AS INTEGER) AS Invoice_year, CAST(month(m) AS INTEGER) AS Invoice_month,
       COUNT(DISTINCT InvoiceNo) AS invoices,
       COUNT(DISTINCT CASE WHEN m > first_m THEN InvoiceNo END) AS repeat_invoices,
       COUNT(DISTINCT CASE WHEN m > first_m THEN InvoiceNo END) / COUNT(DISTINCT InvoiceNo) AS repeat_share
FROM kept JOIN first USING (CustomerID) GROUP BY 1, 2, 3
"""
