"""Data-quality checks on the epidemic panels.

These jobs catch what the exploration reports silently absorb: repeated
exports, country-days missing from one panel, roll-ups that disagree with
their countries, counts stored as malformed text, and maxima that change when
text is compared as numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import (
    is_decimal_number_text,
    is_whole_number_text,
    whole_number,
)
from tablewright.plans.epidemic import countries, rollups

_WHOLE = "CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"


def distinct_days(panel: DataFrame) -> DataFrame:
    """One row per (location, date).

    Rows that agree on location and date are exact copies in these panels,
    so de-duplicating on the key alone is enough and keeps the shuffle key
    narrow.
    """
    return panel.dropDuplicates(["location", "date"])


def rollup_reconciliation(deaths: DataFrame) -> DataFrame:
    """Each continent roll-up day beside the sum over that continent's countries.

    Roll-ups whose location is no country's continent (World, unions) are
    absent.  ``countries`` is 0 when no country reports that day.
    """
    days = distinct_days(deaths)
    country_sums = (
        countries(days)
        .groupBy("continent", "date")
        .agg(F.sum("new_cases").alias("country_new_cases"), F.count(F.lit(1)).alias("countries"))
    )
    known = country_sums.select("continent").distinct()
    roll = rollups(days).select(
        F.col("location").alias("continent"), "date", F.col("new_cases").alias("rollup_new_cases")
    )
    roll = roll.join(known, "continent", "left_semi")
    out = roll.join(country_sums, ["continent", "date"], "left")
    return out.select(
        "continent",
        "date",
        "rollup_new_cases",
        "country_new_cases",
        F.coalesce(F.col("countries"), F.lit(0)).cast("bigint").alias("countries"),
        (F.col("rollup_new_cases") - F.col("country_new_cases")).alias("difference"),
    )


ROLLUP_RECONCILIATION_SQL = """
WITH days AS (SELECT DISTINCT * FROM death_panel),
c AS (SELECT continent, date, SUM(new_cases) AS s, COUNT(*) AS n FROM days
      WHERE continent IS NOT NULL GROUP BY continent, date),
r AS (SELECT location AS continent, date, new_cases FROM days WHERE continent IS NULL
      AND location IN (SELECT continent FROM days WHERE continent IS NOT NULL))
SELECT r.continent, r.date, r.new_cases AS rollup_new_cases, c.s AS country_new_cases,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS countries, r.new_cases - c.s AS difference
FROM r LEFT JOIN c ON r.continent = c.continent AND r.date = c.date
"""


def text_max_mismatch(deaths: DataFrame) -> DataFrame:
    """Countries whose largest death count differs between text and numeric order."""
    per = countries(deaths).groupBy("location").agg(
        F.max("total_deaths").alias("text_max"), F.max(whole_number("total_deaths")).alias("numeric_max")
    )
    differs = ~whole_number("text_max").eqNullSafe(F.col("numeric_max"))
    one_null = F.col("text_max").isNull() != F.col("numeric_max").isNull()
    return per.filter(differs | one_null)


TEXT_MAX_MISMATCH_SQL = f"""
SELECT location, text_max, numeric_max FROM (
  SELECT location, MAX(total_deaths) AS text_max, MAX({_WHOLE.format(c='total_deaths')}) AS numeric_max
  FROM death_panel WHERE continent IS NOT NULL GROUP BY location)
WHERE ({_WHOLE.format(c='text_max')}) IS DISTINCT FROM numeric_max
   OR ((text_max IS NULL) <> (numeric_max IS NULL))
"""


def panel_key_repeats(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Location-days occurring more than once in either panel, with their copy count."""

    def repeats(panel: DataFrame, name: str) -> DataFrame:
        return (
            panel.groupBy("location", "date")
            .agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2)
            .select(F.lit(name).alias("panel"), "location", "date", "copies")
        )

    return repeats(deaths, "death_panel").unionByName(repeats(vaccinations, "vaccination_panel"))


PANEL_KEY_REPEATS_SQL = """
SELECT 'death_panel' AS panel, location, date, COUNT(*) AS copies FROM death_panel
GROUP BY location, date HAVING COUNT(*) >= 2
UNION ALL
SELECT 'vaccination_panel' AS panel, location, date, COUNT(*) AS copies FROM vaccination_panel
GROUP BY location, date HAVING COUNT(*) >= 2
"""


def vaccination_gaps(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Country-days of the death panel that the vaccination panel lacks."""
    d = countries(deaths).select("continent", "location", "date")
    v = vaccinations.select("location", "date")
    return distinct_days(d.join(v, ["location", "date"], "left_anti")).select("continent", "location", "date")


VACCINATION_GAPS_SQL = """
SELECT DISTINCT continent, location, date FROM death_panel d
WHERE continent IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM vaccination_panel v WHERE v.location = d.location AND v.date = d.date)
"""

# Text columns holding numbers, per panel, and whether a decimal part is allowed.
AUDITED_COLUMNS = {
    "death_panel": {"total_deaths": False, "new_deaths": False},
    "vaccination_panel": {
        "new_tests": False,
        "total_tests": False,
        "new_vaccinations": False,
        "male_smokers": True,
        "female_smokers": True,
    },
}


class UnparsableNumbers(ValueError):
    """A text column holds values that are not numbers."""


def _audit_panel(panel: DataFrame, name: str, columns: dict[str, bool]) -> DataFrame:
    aggs = []
    for col, decimal in columns.items():
        c = F.col(col)
        valid = is_decimal_number_text(c) if decimal else is_whole_number_text(c)
        padded = (c != "") & (c.startswith(" ") | c.endswith(" "))
        aggs += [
            F.count(c).alias(f"{col}__filled"),
            F.count(F.when(c == "", 1)).alias(f"{col}__empty"),
            F.count(F.when(padded, 1)).alias(f"{col}__padded"),
            F.count(F.when(c.isNotNull() & ~valid, 1)).alias(f"{col}__unparsable"),
        ]
    wide = panel.agg(*aggs)
    rows = ", ".join(
        f"'{col}', `{col}__filled`, `{col}__empty`, `{col}__padded`, `{col}__unparsable`" for col in columns
    )
    return wide.selectExpr(
        f"'{name}' AS panel", f"stack({len(columns)}, {rows}) AS (column, filled, empty, padded, unparsable)"
    )


def numeric_text_audit(deaths: DataFrame, vaccinations: DataFrame, strict: bool = False) -> DataFrame:
    """Per text column holding numbers: filled, empty, padded and unparsable counts.

    Counts must be whole numbers; smoking rates may carry a decimal part.  An
    empty value counts as unparsable, a NULL never does.  With ``strict=True``
    the (seven-row) result is computed at once and any unparsable value raises
    :class:`UnparsableNumbers` naming the columns.
    """
    out = _audit_panel(deaths, "death_panel", AUDITED_COLUMNS["death_panel"]).unionByName(
        _audit_panel(vaccinations, "vaccination_panel", AUDITED_COLUMNS["vaccination_panel"])
    )
    if strict:
        bad = [(r["panel"], r["column"], r["unparsable"]) for r in out.filter("unparsable > 0").collect()]
        if bad:
            listed = ", ".join(f"{p}.{c} ({n})" for p, c, n in bad)
            raise UnparsableNumbers(f"unparsable numbers in {listed}")
    return out


def _audit_sql(table: str, col: str, pattern: str) -> str:
    return (
        f"SELECT '{table}' AS panel, '{col}' AS \"column\", COUNT({col}) AS filled, "
        f"COUNT(*) FILTER (WHERE {col} = '') AS empty, "
        f"COUNT(*) FILTER (WHERE {col} <> '' AND ({col} LIKE ' %' OR {col} LIKE '% ')) AS padded, "
        f"COUNT(*) FILTER (WHERE {col} IS NOT NULL AND NOT regexp_full_match(trim({col}), '{pattern}')) "
        f"AS unparsable FROM {table}"
    )


NUMERIC_TEXT_AUDIT_SQL = "\nUNION ALL\n".join(
    _audit_sql(table, col, "-?([0-9]+([.][0-9]*)?|[.][0-9]+)" if decimal else "-?[0-9]+")
    for table, cols in AUDITED_COLUMNS.items()
    for col, decimal in cols.items()
)
