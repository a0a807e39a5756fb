"""Properties across sales: lasting property numbers, a price index, assessment fairness
and misspelt streets.

The ``*_SQL`` constants state the same results for DuckDB over a table named
``property_sales``.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablewright.functions.numbers import money_sum
from tablewright.functions.text import plain_spelling
from tablewright.operators.components import link_records
from tablewright.operators.relational import filter_contains, filter_rows, named_step
from tablewright.operators.windows import median_from_counts, number_in_order
from tablewright.plans.housing import CLEAN_HOUSING_SQL, clean_rows
from tablewright.session import cut_lineage

# Sales below this are nominal transfers, not market prices.
LEAST_MARKET_PRICE = 10_000


def link_property_records(sales: DataFrame) -> DataFrame:
    """Give every sale the number of its property, the lowest id among the property's sales.

    Sales belong to one property if they share the parcel or, apart from case and
    spacing, the address, directly or through other sales. ``records`` counts them.
    """
    keys = {
        "parcel": F.col("ParcelID"),
        "address": F.nullif(plain_spelling("PropertyAddress"), F.lit("")),
    }
    return link_records(sales, "UniqueID", keys).withColumnRenamed("group_id", "property_id")


def _index_levels(growth: list[Row]) -> list[tuple]:
    """Quarters that sales link to the first one, with their pairs and index.

    ``growth`` has one row for each pair of quarters: how many properties sold in both, and
    the sum of their log price changes. The levels solve the equations of least squares.
    """
    linked = {min(row.earlier for row in growth)} if growth else set()
    while found := {q for r in growth for q in (r.earlier, r.later) if {r.earlier, r.later} & linked} - linked:
        linked |= found
    quarters = sorted(linked)
    place = {quarter: i for i, quarter in enumerate(quarters)}
    weights, changes = np.zeros((len(quarters), len(quarters))), np.zeros(len(quarters))
    for row in growth:
        if row.earlier in linked:
            a, b = place[row.earlier], place[row.later]
            weights[[a, b], [a, b]] += row.pairs
            weights[[a, b], [b, a]] -= row.pairs
            changes[[a, b]] += [-row.change, row.change]
    levels = [0.0, *np.linalg.solve(weights[1:, 1:], changes[1:]).tolist()]
    return [(q, int(weights[i, i]), 100 * math.exp(levels[i])) for q, i in place.items()]


def repeat_sales_price_index(sales: DataFrame, min_price: float = LEAST_MARKET_PRICE) -> DataFrame:
    """Quarterly price index from parcels sold more than once, 100 in the first quarter.

    Comparing each parcel only with itself keeps a changing mix of houses out of the
    index. Quarters that no chain of resales links to the first one are left out. The
    sales are reduced to one row for each pair of quarters, so what is solved outside
    Spark, when this function is called, grows with the length of the calendar only.
    """
    if min_price <= 0:
        raise ValueError(f"min_price must be above 0, not {min_price}")
    priced = filter_rows(sales, F.col("ParcelID").isNotNull(), F.col("SalePrice") >= min_price).select(
        "ParcelID",
        "SaleDate",
        "UniqueID",
        F.to_date(F.date_trunc("quarter", "SaleDate")).alias("later"),
        F.ln("SalePrice").alias("price_log"),
    )
    resales = number_in_order(
        priced,
        ["ParcelID"],
        ["SaleDate", "UniqueID"],
        previous={"earlier": "later", "earlier_log": "price_log"},
    ).filter("earlier != later")
    growth = resales.groupBy("earlier", "later").agg(
        F.count("*").alias("pairs"), F.sum(F.col("price_log") - F.col("earlier_log")).alias("change")
    )
    levels = _index_levels(growth.collect())
    return sales.sparkSession.createDataFrame(levels, "quarter_start date, pairs long, price_index double")


def assessment_ratio_study(cleaned: DataFrame, min_price: float = LEAST_MARKET_PRICE) -> DataFrame:
    """How assessed values relate to the prices paid, per tax district and sale year.

    A ratio is assessed value by sale price. ``dispersion`` is the mean distance of the
    ratios from their median, as a percentage of it: low if like properties are assessed
    alike. ``price_bias`` is above 1 if cheap properties are assessed higher than dear ones.
    ``cleaned`` are cleaned sales. They are counted per ratio first, so a busy district's
    sales never meet in one task.
    """
    keys = ["TaxDistrict", "sale_year"]
    judged = filter_rows(cleaned, F.col("SalePrice") >= min_price, F.col("TotalValue") > 0)
    ratio = F.col("TotalValue") / F.col("SalePrice")
    counts = cut_lineage(
        judged.groupBy("TaxDistrict", F.year("Sale_Date").alias("sale_year"), ratio.alias("ratio")).agg(
            F.count("*").alias("n"),
            money_sum("TotalValue").alias("value"),
            money_sum("SalePrice").alias("price"),
        )
    )
    medians = median_from_counts(counts, keys, "ratio", "n")
    medians = named_step(medians, ["__district", "__year", "median_ratio"])
    same = F.col("TaxDistrict").eqNullSafe(F.col("__district")) & F.col("sale_year").eqNullSafe(F.col("__year"))
    distance = F.abs(F.col("ratio") - F.col("median_ratio"))
    sizes = counts.join(medians, same).groupBy(*keys, "median_ratio").agg(
        F.sum("n").alias("sales"),
        F.sum(F.col("ratio") * F.col("n")).alias("ratios"),
        F.sum(distance * F.col("n")).alias("distances"),
        (F.sum("value") / F.sum("price")).alias("weighted_ratio"),
    )
    mean = F.col("ratios") / F.col("sales")
    return sizes.select(
        *keys,
        "sales",
        "median_ratio",
        mean.alias("mean_ratio"),
        "weighted_ratio",
        (F.col("distances") / F.col("sales") / F.col("median_ratio") * 100).alias("dispersion"),
        (mean / F.col("weighted_ratio")).alias("price_bias"),
    )


ASSESSMENT_RATIO_STUDY_SQL = f"""
WITH judged AS (SELECT TaxDistrict, CAST(year(Sale_Date) AS INTEGER) AS sale_year, TotalValue, SalePrice,
                       TotalValue / SalePrice AS ratio
                FROM ({CLEAN_HOUSING_SQL}) WHERE SalePrice >= {LEAST_MARKET_PRICE} AND TotalValue > 0),
     medians AS (SELECT TaxDistrict, sale_year, median(ratio) AS median_ratio FROM judged GROUP BY ALL)
SELECT j.TaxDistrict, j.sale_year, count(*) AS sales, median_ratio, avg(ratio) AS mean_ratio,
       sum(TotalValue) / sum(SalePrice) AS weighted_ratio,
       avg(abs(ratio - median_ratio)) / median_ratio * 100 AS dispersion,
       avg(ratio) / (sum(TotalValue) / sum(SalePrice)) AS price_bias
FROM judged j JOIN medians m ON j.TaxDistrict IS NOT DISTINCT FROM m.TaxDistrict AND j.sale_year = m.sale_year
GROUP BY j.TaxDistrict, j.sale_year, median_ratio
"""

# Two spellings within two edits can both be shortened to the same text by deleting at
# most two letters, and this holds for their first letters too.
MOST_EDITS = 2
INDEXED_LETTERS = 12


def _shortened(spelling: Column) -> Column:
    """``spelling`` and every text that up to ``MOST_EDITS`` deleted letters make of it."""
    texts = F.array(spelling)
    for _ in range(MOST_EDITS):
        texts = F.array_distinct(
            F.flatten(
                F.transform(
                    texts,
                    lambda text: F.transform(
                        F.sequence(F.lit(1), F.length(text) + 1),
                        lambda i: F.concat(
                            F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))
                        ),
                    ),
                )
            )
        )
    return texts


def suggest_address_corrections(sales: DataFrame, times: int = 5) -> DataFrame:
    """Streets that are one or two edits from a much more common street of their city.

    A suggestion has at least ``times`` the street's sales and the same digits, as ``5th`` is
    no misspelling of ``6th``. Case, spacing and house numbers don't matter. Each street is
    indexed under the shortened forms of its first letters, and only streets of one city that
    share a form are compared in full.
    """
    address = plain_spelling("PropertyAddress")
    comma = F.instr(address, ",")
    street = F.trim(F.regexp_replace(F.substring(address, F.lit(1), comma - 1), "^[0-9]+", ""))
    city = F.trim(F.substring(address, comma + 1, F.length(address)))
    placed = filter_contains(sales, "PropertyAddress", ",", ignore_case=False).select(
        city.alias("city"), street.alias("street")
    )
    streets = placed.filter("city != '' AND street != ''").groupBy("city", "street").agg(F.count("*").alias("sales"))
    forms = cut_lineage(streets).select(
        "city",
        F.regexp_replace("street", "[^0-9]", "").alias("digits"),
        F.explode(_shortened(F.substring("street", 1, INDEXED_LETTERS))).alias("form"),
        "street",
        "sales",
    )
    common = forms.withColumnsRenamed({"street": "suggestion", "sales": "suggestion_sales"})
    near = forms.join(common, ["city", "digits", "form"]).filter(
        (F.col("suggestion_sales") >= times * F.col("sales")) & (F.col("street") != F.col("suggestion"))
    )
    edits = F.levenshtein("street", "suggestion", MOST_EDITS).alias("edits")
    pairs = near.select("city", "street", "suggestion", "sales", "suggestion_sales").distinct()
    return pairs.select("city", "street", "suggestion", edits, "sales", "suggestion_sales").filter("edits > 0")


SUGGEST_ADDRESS_CORRECTIONS_SQL = """
WITH plain AS (SELECT trim(regexp_replace(lower(PropertyAddress), ' +', ' ', 'g')) AS a
               FROM property_sales WHERE contains(PropertyAddress, ',')),
     streets AS (SELECT trim(substr(a, instr(a, ',') + 1)) AS city,
                        trim(regexp_replace(left(a, instr(a, ',') - 1), '^[0-9]+', '')) AS street, count(*) AS sales
                 FROM plain GROUP BY ALL)
SELECT s.city, s.street, c.street AS suggestion, CAST(levenshtein(s.street, c.street) AS INTEGER) AS edits,
       s.sales, c.sales AS suggestion_sales
FROM streets s JOIN streets c ON s.city = c.city AND s.street <> c.street AND c.sales >= 5 * s.sales
 AND regexp_replace(s.street, '[^0-9]', '', 'g') = regexp_replace(c.street, '[^0-9]', '', 'g')
WHERE s.city <> '' AND s.street <> '' AND c.street <> '' AND levenshtein(s.street, c.street) <= 2
"""
