"""Product master, market report on true sales value, and customer retention.

Sales value is quantity times unit price over valid lines.  Each ``*_SQL``
constant states the same result for DuckDB over a table named ``retail_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import calendar_date
from tablewright.functions.numbers import money
from tablewright.operators.windows import median_from_counts
from tablewright.plans.retail import CONTINENT_SQL, HOME_MARKET, assign_continent, revenue, valid_sales


def product_catalog(r: DataFrame) -> DataFrame:
    """One row per stock code with valid lines: name, spellings, price, first and last sale.

    The name is the description on most lines once runs of spaces are made one, the
    smallest on ties.  The price is the exact median of prices above 0.  Lines are
    counted per description and per price first, so no task holds a product's lines.
    """
    valid = valid_sales(r)
    day = calendar_date("InvoiceDate")
    name = F.trim(F.regexp_replace("Description", " +", " "))
    spelled = valid.groupBy("StockCode", "Description").agg(
        F.count(F.lit(1)).alias("n"), F.min(day).alias("first"), F.max(day).alias("last")
    )
    named = spelled.groupBy("StockCode", name.alias("name")).agg(
        F.sum("n").alias("n"),
        F.count("Description").alias("spellings"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    most_used = F.min(F.when(F.col("name") != "", F.struct(-F.col("n"), F.col("name").alias("name"))))
    products = named.groupBy("StockCode").agg(
        most_used["name"].alias("product_name"),
        F.sum("spellings").alias("spellings"),
        F.min("first").alias("first_sold"),
        F.max("last").alias("last_sold"),
    )
    prices = valid.filter("UnitPrice > 0").groupBy("StockCode", "UnitPrice").agg(F.count(F.lit(1)).alias("n"))
    medians = median_from_counts(prices, ["StockCode"], "UnitPrice", "n", "median_price")
    return products.join(medians, "StockCode", "left").select(
        "StockCode", "product_name", "spellings", "median_price", "first_sold", "last_sold"
    )


def _market_level(lines: DataFrame, level: str, name: str) -> DataFrame:
    # One row per name and invoice first: no distinct count over all lines.
    invoices = lines.groupBy(F.col(name).cast("string").alias("name"), "InvoiceNo").agg(
        F.sum(money(revenue("value"))).alias("value"), F.sum("Quantity").alias("quantity")
    )
    totals = invoices.groupBy("name").agg(
        F.sum("value").cast("double").alias("Sales_value"),
        F.sum("quantity").alias("Quantity"),
        F.count(F.lit(1)).alias("invoices"),
    )
    whole = lines.select(F.sum(money(revenue("value"))).cast("double")).scalar()
    share = F.try_divide(F.col("Sales_value"), whole) * F.lit(100.0)
    return totals.select(F.lit(level).alias("level"), "*", share.alias("share_percent"))


def sales_value_report(r: DataFrame, exclude: str = HOME_MARKET) -> DataFrame:
    """Sales value, quantity, invoices and share by country, continent and customer.

    ``level`` tells the three reports apart.  Countries and continents leave out
    ``exclude`` and lines without a country; customers count wherever they buy.
    """
    valid = valid_sales(r)
    abroad = assign_continent(valid.filter(F.col("Country") != exclude))
    return (
        _market_level(abroad, "country", "Country")
        .unionByName(_market_level(abroad, "continent", "Continent"))
        .unionByName(_market_level(valid.filter("CustomerID > 0"), "customer", "CustomerID"))
    )


def customer_cohort_retention(r: DataFrame) -> DataFrame:
    """For the customers won in each month: how many buy in later months, and for how much.

    Lines are reduced to one row per customer and month before anything else, so a
    busy customer has no more rows than there are months.  Months without buyers
    get a row as well, up to the month of the latest line.
    """
    month = F.trunc("InvoiceDate", "month")
    active = (
        valid_sales(r)
        .filter("CustomerID > 0")
        .groupBy("CustomerID", month.alias("month"))
        .agg(F.sum(money(revenue("value"))).alias("value"))
    )
    won = F.min("month").over(Window.partitionBy("CustomerID"))
    bought = (
        active.withColumn("cohort_month", won)
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("value").cast("double").alias("value"))
    )
    latest = active.select(F.max("month")).scalar()
    cohorts = bought.filter("month = cohort_month").select(
        "cohort_month",
        F.col("customers").alias("cohort_size"),
        F.explode(F.sequence("cohort_month", latest, F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    customers = F.coalesce("customers", F.lit(0))
    return cohorts.join(bought, ["cohort_month", "month"], "left").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        customers.alias("customers"),
        (customers / F.col("cohort_size") * 100).alias("retention_percent"),
        F.coalesce("value", F.lit(0.0)).alias("Sales_value"),
    )


_VALID = "Quantity > 0 AND UnitPrice >= 0"
_VALUE = "CAST(SUM(CAST(Quantity * UnitPrice AS DECIMAL(28,6))) AS DOUBLE)"

PRODUCT_CATALOG_SQL = f"""
WITH valid AS (SELECT *, trim(regexp_replace(Description, ' +', ' ', 'g')) AS name
               FROM retail_lines WHERE {_VALID}),
     names AS (SELECT StockCode, name FROM valid WHERE name <> '' GROUP BY StockCode, name
               QUALIFY row_number() OVER (PARTITION BY StockCode ORDER BY count(*) DESC, name) = 1)
SELECT v.StockCode, any_value(n.name) AS product_name, count(DISTINCT Description) AS spellings,
       median(UnitPrice) FILTER (UnitPrice > 0) AS median_price,
       min(CAST(InvoiceDate AS DATE)) AS first_sold, max(CAST(InvoiceDate AS DATE)) AS last_sold
FROM valid v LEFT JOIN names n ON v.StockCode = n.StockCode GROUP BY v.StockCode
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH lines AS (SELECT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, Quantity, UnitPrice
               FROM retail_lines WHERE {_VALID} AND CustomerID > 0),
     won AS (SELECT CustomerID, min(month) AS cohort FROM lines GROUP BY CustomerID),
     sizes AS (SELECT cohort, count(*) AS size FROM won GROUP BY cohort),
     grid AS (SELECT cohort, size, CAST(unnest(generate_series(cohort, (SELECT max(month) FROM lines),
                                                               INTERVAL 1 MONTH)) AS DATE) AS month FROM sizes),
     bought AS (SELECT cohort, month, count(DISTINCT CustomerID) AS customers, {_VALUE} AS value
                FROM lines JOIN won USING (CustomerID) GROUP BY cohort, month)
SELECT cohort AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       size AS cohort_size, coalesce(customers, 0) AS customers,
       coalesce(customers, 0) / size * 100 AS retention_percent, coalesce(value, 0) AS Sales_value
FROM grid LEFT JOIN bought USING (cohort, month)
"""

_LEVEL = (
    "SELECT '{level}' AS level, CAST({name} AS VARCHAR) AS name, {value} AS Sales_value, "
    "CAST(SUM(Quantity) AS BIGINT) AS Quantity, count(DISTINCT InvoiceNo) AS invoices, "
    "{value} / nullif(SUM({value}) OVER (), 0) * 100 AS share_percent FROM {rows} GROUP BY {name}"
)

SALES_VALUE_REPORT_SQL = f"""
WITH valid AS (SELECT *, {CONTINENT_SQL} AS Continent FROM retail_lines WHERE {_VALID}),
     abroad AS (SELECT * FROM valid WHERE Country <> '{HOME_MARKET}'),
     known AS (SELECT * FROM valid WHERE CustomerID > 0)
{_LEVEL.format(level="country", name="Country", value=_VALUE, rows="abroad")}
UNION ALL {_LEVEL.format(level="continent", name="Continent", value=_VALUE, rows="abroad")}
UNION ALL {_LEVEL.format(level="customer", name="CustomerID", value=_VALUE, rows="known")}
"""
