"""Products bought together, dated price lists, and a revenue forecast.

The ``*_SQL`` constants state the same results for DuckDB over a table named ``retail_lines``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import calendar_date
from tablewright.functions.numbers import money_sum
from tablewright.operators.relational import distinct_rows, join_on_keys, project
from tablewright.operators.windows import number_in_order
from tablewright.plans.retail import valid_sales
from tablewright.session import cut_lineage

# A task pairs about this many products with as many others.
PRODUCTS_AT_ONCE = 1000
# How often a pair is met in one task, on average, before its invoices are shared with another.
MEETINGS_AT_ONCE = 8


def dealt_first(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` dealt over all shuffle partitions by ``columns``, before it is grouped by them.

    Where a task sees few rows of each group, grouping them before they are shuffled fills its
    memory and leaves nearly all rows. The number of partitions is given, as Spark would merge
    them into fewer and larger ones.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def basket_pairs(baskets: DataFrame, at_once: int = PRODUCTS_AT_ONCE) -> DataFrame:
    """Every two products of an invoice, as (product_a, product_b) in binary order.

    ``baskets`` holds each (InvoiceNo, StockCode) once. Products are dealt into blocks, and
    a task pairs the products of one block with all others on its invoices. So it meets
    about ``at_once`` squared different pairs at most, and a count of them stays small
    however many invoices there are. Many invoices, or a large one, are shared by many tasks.
    """
    known = dealt_first(baskets.filter("InvoiceNo IS NOT NULL"), "InvoiceNo")
    whole = cut_lineage(known.groupBy("InvoiceNo").agg(F.collect_list("StockCode").alias("all")))
    sold = whole.select(F.explode("all").alias("product"), (F.size("all") - 1).alias("others"))
    kinds, met = sold.agg(F.approx_count_distinct("product"), F.coalesce(F.sum("others"), F.lit(0))).first()
    blocks = 1 + min(met, kinds * kinds) // (2 * at_once**2)
    shares = 1 + met // (2 * at_once**2 * MEETINGS_AT_ONCE * blocks)

    def block(product: Column) -> Column:
        return F.pmod(F.xxhash64(product), F.lit(blocks)).cast("int")

    share = F.pmod(F.xxhash64("InvoiceNo"), F.lit(shares)).cast("int")
    blocks_met = F.explode(F.array_distinct(F.transform("all", block)))
    dealt = whole.select(share.alias("share"), "all", blocks_met.alias("block"))
    dealt = dealt.repartitionById(blocks * shares, F.col("block") * shares + F.col("share"))
    first = dealt.select("block", "all", F.explode("all").alias("one")).filter(block(F.col("one")) == F.col("block"))
    pairs = first.select("one", F.explode("all").alias("two")).filter("one < two")
    return pairs.toDF("product_a", "product_b")


def sold_once(sales: DataFrame, *columns: str) -> DataFrame:
    """Each combination of ``columns`` on the lines ``sales`` once."""
    return distinct_rows(dealt_first(sales.select(*columns), *columns), *columns)


def invoice_products(r: DataFrame) -> DataFrame:
    """Each (InvoiceNo, StockCode) of the valid lines once."""
    return cut_lineage(sold_once(valid_sales(r), "InvoiceNo", "StockCode"))


def numbered_products(baskets: DataFrame) -> DataFrame:
    """Every product with its ``number`` in the binary order of codes, and ``n``, its invoices."""
    sold = baskets.filter("StockCode IS NOT NULL").groupBy("StockCode").agg(F.count("*").alias("n"))
    return cut_lineage(number_in_order(sold, [], ["StockCode"], "number"))


def pairs_met(baskets: DataFrame, products: DataFrame) -> DataFrame:
    """On how many ``invoices`` two products are together: (a, b, invoices), by their numbers, a < b.

    There are far more pairs on invoices than lines, and counting them takes half the time
    if products are numbers rather than text.
    """
    numbered = join_on_keys(baskets, products.select("StockCode", "number"), ["StockCode"])
    pairs = basket_pairs(numbered.select("InvoiceNo", F.col("number").alias("StockCode"))).toDF("a", "b")
    return pairs.groupBy("a", "b").agg(F.count("*").alias("invoices"))


def products_bought_together(r: DataFrame) -> DataFrame:
    """How often two products are on one invoice, and how that compares with chance.

    ``confidence_ab`` is the share of product a's invoices that also have product b, and
    ``lift`` how many times more often both meet than if bought independently. Only pairs
    that met are listed.
    """
    baskets = invoice_products(r)
    all_baskets = baskets.select(F.count_distinct("InvoiceNo")).scalar()
    products = numbered_products(baskets)
    both = pairs_met(baskets, products)
    for side in "ab":
        named = products.select(
            F.col("number").alias(side), F.col("StockCode").alias(f"product_{side}"), F.col("n").alias(f"invoices_{side}")
        )
        both = join_on_keys(both, named, [side])
    together, a, b = F.col("invoices"), F.col("invoices_a"), F.col("invoices_b")
    return project(
        both,
        "product_a",
        "product_b",
        "invoices",
        "invoices_a",
        "invoices_b",
        (together / a).alias("confidence_ab"),
        (together / b).alias("confidence_ba"),
        (together.cast("double") * all_baskets / (a.cast("double") * b)).alias("lift"),
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT InvoiceNo, StockCode FROM retail_lines WHERE Quantity > 0 AND UnitPrice >= 0),
     sold AS (SELECT StockCode, count(*) AS n FROM baskets GROUP BY StockCode),
     met AS (SELECT a.StockCode AS a, b.StockCode AS b, count(*) AS n
             FROM baskets a JOIN baskets b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode GROUP BY ALL)
SELECT met.a AS product_a, met.b AS product_b, met.n AS invoices, x.n AS invoices_a, y.n AS invoices_b,
       met.n / x.n AS confidence_ab, met.n / y.n AS confidence_ba,
       met.n * (SELECT count(DISTINCT InvoiceNo) FROM baskets) / (x.n * y.n) AS lift
FROM met JOIN sold x ON met.a = x.StockCode JOIN sold y ON met.b = y.StockCode
"""


def product_price_history(r: DataFrame) -> DataFrame:
    """A dated price list for each product: from when to when it cost how much.

    A day's price is the one on most of its lines, the lowest on ties. Days of equal price
    in a row make one entry, which is valid until the next begins. ``off_price_lines`` counts
    its lines at another price. Lines are counted per day and price first, so the ordered
    steps see one row per product and day.
    """
    sold = r.filter("Quantity > 0 AND UnitPrice > 0")
    prices = sold.groupBy("StockCode", calendar_date("InvoiceDate").alias("day"), "UnitPrice").agg(
        F.count("*").alias("n")
    )
    usual = F.max(F.struct("n", (-F.col("UnitPrice")).alias("minus_price"))).alias("usual")
    days = prices.groupBy("StockCode", "day").agg(F.sum("n").alias("lines"), usual)
    in_time = Window.partitionBy("StockCode").orderBy("day")
    priced = days.select("StockCode", "day", "lines", (-F.col("usual.minus_price")).alias("price"), "usual.n")
    changed = F.coalesce(F.col("price") != F.lag("price").over(in_time), F.lit(True)).cast("int")
    runs = priced.withColumn("changed", changed).withColumn("run", F.sum("changed").over(in_time))
    entries = runs.groupBy("StockCode", "run").agg(
        F.min("day").alias("valid_from"),
        F.max("price").alias("price"),
        F.sum("lines").alias("lines"),
        F.sum(F.col("lines") - F.col("n")).alias("off_price_lines"),
    )
    next_from = F.lead("valid_from").over(Window.partitionBy("StockCode").orderBy("run"))
    return entries.select(
        "StockCode", "valid_from", F.date_sub(next_from, 1).alias("valid_to"), "price", "lines", "off_price_lines"
    )


PRODUCT_PRICE_HISTORY_SQL = """
WITH sold AS (SELECT StockCode, CAST(InvoiceDate AS DATE) AS day, UnitPrice FROM retail_lines
              WHERE Quantity > 0 AND UnitPrice > 0),
     days AS (SELECT StockCode, day, UnitPrice AS price FROM sold GROUP BY StockCode, day, UnitPrice
              QUALIFY row_number() OVER (PARTITION BY StockCode, day ORDER BY count(*) DESC, UnitPrice) = 1),
     starts AS (SELECT StockCode, day AS valid_from, price FROM days
                QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY StockCode ORDER BY day)),
     entries AS (SELECT *, CAST(lead(valid_from) OVER (PARTITION BY StockCode ORDER BY valid_from)
                                - INTERVAL 1 DAY AS DATE) AS valid_to FROM starts)
SELECT e.StockCode, valid_from, valid_to, price, count(*) AS lines,
       count(*) FILTER (UnitPrice <> price) AS off_price_lines
FROM entries e JOIN sold s ON s.StockCode = e.StockCode AND day >= valid_from AND day <= coalesce(valid_to, day)
GROUP BY ALL
"""


def revenue_forecast(r: DataFrame) -> DataFrame:
    """Monthly revenue per country in the year after the last sale, from its daily trend.

    The trend is a straight line through the country's revenue on every day between the
    first and the last sale of all countries, days without sales being 0. ``last_revenue``
    is the revenue of the same month one year earlier. As all countries share the days,
    their forecasts add up to that of their joint revenue. Sales on a single day show no
    trend and give no rows.
    """
    daily = cut_lineage(
        valid_sales(r)
        .groupBy("Country", calendar_date("InvoiceDate").alias("day"))
        .agg(money_sum("UnitPrice").alias("revenue"))
    )
    first, last = daily.select(F.min("day")).scalar(), daily.select(F.max("day")).scalar()
    period = daily.withColumns({"first": first, "last": last})
    days = (F.date_diff("last", "first") + 1).cast("double")
    from_middle = F.date_diff("day", "first") - (days - 1) / 2
    in_month = F.year("day") == F.year("last")
    trends = (
        period.filter("last > first")
        .groupBy("Country", "first", "last")
        .agg(
            (F.sum("revenue") / F.max(days)).alias("level"),
            (F.sum(from_middle * F.col("revenue")) * 12 / F.max(days * (days * days - 1))).alias("slope"),
            F.array(
                *[F.sum(F.when(in_month & (F.month("day") == m), F.col("revenue"))) for m in range(1, 13)]
            ).alias("months"),
        )
    )
    month = F.make_date(F.year("last") + 1, F.col("place") + 1, F.lit(1))
    length = F.dayofmonth(F.last_day("forecast_month"))
    middle = F.date_diff("forecast_month", "first") + (length - 1) / 2 - (days - 1) / 2
    return (
        trends.select("*", F.posexplode("months").alias("place", "last_revenue"))
        .withColumn("forecast_month", month)
        .select(
            "Country",
            "forecast_month",
            (length * (F.col("level") + F.col("slope") * middle)).alias("forecast"),
            F.coalesce("last_revenue", F.lit(0.0)).alias("last_revenue"),
        )
    )


REVENUE_FORECAST_SQL = """
WITH valid AS (SELECT Country, CAST(InvoiceDate AS DATE) AS day, UnitPrice FROM retail_lines
               WHERE Quantity > 0 AND UnitPrice >= 0),
     span AS (SELECT min(day) AS first, max(day) AS last FROM valid),
     calendar AS (SELECT CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day
                  FROM span WHERE first < last),
     daily AS (SELECT Country, day, sum(UnitPrice) AS revenue FROM valid GROUP BY ALL),
     filled AS (SELECT n.Country, c.day, coalesce(revenue, 0) AS revenue, date_diff('day', DATE '2000-01-01', c.day) AS t
                FROM (SELECT DISTINCT Country FROM valid) n CROSS JOIN calendar c
                LEFT JOIN daily d ON d.Country IS NOT DISTINCT FROM n.Country AND d.day = c.day),
     trends AS (SELECT Country, regr_slope(revenue, t) AS slope, regr_intercept(revenue, t) AS base
                FROM filled GROUP BY Country),
     ahead AS (SELECT CAST(unnest(generate_series(make_date(year(last) + 1, 1, 1), make_date(year(last) + 1, 12, 31),
                                                  INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT f.Country, CAST(month AS DATE) AS forecast_month, forecast, coalesce(sum(revenue), 0) AS last_revenue
FROM (SELECT Country, date_trunc('month', day) AS month,
             sum(base + slope * date_diff('day', DATE '2000-01-01', day)) AS forecast
      FROM trends CROSS JOIN ahead GROUP BY Country, date_trunc('month', day)) f
LEFT JOIN daily d ON d.Country IS NOT DISTINCT FROM f.Country
                 AND date_trunc('month', d.day) = f.month - INTERVAL 1 YEAR
GROUP BY f.Country, month, forecast
"""
