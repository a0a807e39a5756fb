"""Waves of an epidemic, and how far deaths follow cases, from gap-free daily series.

The ``*_SQL`` constants state the same results for DuckDB over a table named ``death_panel``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablewright.functions.dates import calendar_date
from tablewright.functions.numbers import safe_ratio, whole_number
from tablewright.plans.epidemic import countries

# Correlations closer than this count as equal.
EQUAL_CORRELATION = 1e-9


def by_day() -> WindowSpec:
    return Window.partitionBy("location").orderBy("day")


def daily_series(panel: DataFrame, measures: Mapping[str, str | Column]) -> DataFrame:
    """One row per location and calendar day, from its first row to its last, by (location, day).

    Copies of a day count once; they are merged before they leave their tasks. ``measures``
    are NULL on days without a row.
    """
    days = panel.groupBy("location", calendar_date("date").alias("day")).agg(
        *[F.max(measure).alias(name) for name, measure in measures.items()]
    )
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day()), 1), "day")
    filled = days.withColumn("__until", until).withColumn("__day", F.explode(F.sequence("day", "__until")))
    known = F.col("__day") == F.col("day")
    return filled.select(
        "location", F.col("__day").alias("day"), *[F.when(known, F.col(name)).alias(name) for name in measures]
    )


def epidemic_waves(deaths: DataFrame, threshold: float = 50) -> DataFrame:
    """Each country's waves: longest runs of days on which its weekly incidence is high.

    A day's incidence is the number of new cases in the seven days up to it for every
    100,000 people; it is high from ``threshold`` on. Countries without a population have
    no waves.
    """
    series = daily_series(
        countries(deaths), {"population": "population", "cases": "new_cases", "deaths": whole_number("new_deaths")}
    )
    week = F.sum(F.coalesce("cases", F.lit(0.0))).over(by_day().rowsBetween(-6, 0))
    people = F.max("population").over(Window.partitionBy("location"))
    days = series.withColumns({"week": week, "people": people})
    high = F.coalesce((F.col("people") > 0) & (F.col("week") * 100_000 >= threshold * F.col("people")), F.lit(False))
    days = days.withColumn("high", high)
    begins = F.col("high") & ~F.coalesce(F.lag("high").over(by_day()), F.lit(False))
    waves = days.withColumn("begins", begins.cast("int")).withColumn("wave", F.sum("begins").over(by_day()).cast("int"))
    peak = F.min(F.struct((-F.col("week")).alias("minus_week"), "day"))
    return (
        waves.filter("high")
        .groupBy("location", "wave")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            peak.alias("peak"),
            F.max("people").alias("people"),
            F.coalesce(F.sum("cases"), F.lit(0.0)).alias("cases"),
            F.coalesce(F.sum("deaths"), F.lit(0)).cast("long").alias("deaths"),
        )
        .select(
            "location",
            "wave",
            "start_date",
            "end_date",
            F.col("peak.day").alias("peak_date"),
            (-F.col("peak.minus_week") * 100_000 / F.col("people")).alias("peak_incidence"),
            "cases",
            "deaths",
        )
    )


def death_lag_by_country(deaths: DataFrame, max_lag: int = 42) -> DataFrame:
    """After how many days deaths follow cases in each country, and the fatality at that lag.

    The lag is the one at which daily cases and later deaths correlate best, the shortest if
    several do. ``days`` counts the pairs behind it; ``lagged_fatality`` is their deaths
    as a percentage of their cases. Each day is paired with the deaths of the following
    ``max_lag`` days inside its series, and one aggregation judges all lags.
    """
    series = daily_series(countries(deaths), {"cases": "new_cases", "deaths": whole_number("new_deaths")})
    following = F.collect_list(F.struct("deaths")).over(by_day().rowsBetween(0, max_lag))
    pairs = (
        series.withColumn("following", following)
        .filter("cases IS NOT NULL")
        .select("location", "cases", F.posexplode("following").alias("lag_days", "later"))
        .select("location", "lag_days", "cases", F.col("later.deaths").cast("double").alias("deaths"))
        .filter("deaths IS NOT NULL")
    )
    varies = (F.min("cases") < F.max("cases")) & (F.min("deaths") < F.max("deaths"))
    # corr() fails on constant values under ANSI rules.
    spread = F.stddev_pop("cases") * F.stddev_pop("deaths")
    lags = pairs.groupBy("location", "lag_days").agg(
        F.when(varies, F.try_divide(F.covar_pop("cases", "deaths"), spread)).alias("correlation"),
        F.count("*").alias("days"),
        safe_ratio(F.sum("deaths"), F.sum("cases"), 100).alias("lagged_fatality"),
    )
    highest = F.max("correlation").over(Window.partitionBy("location"))
    best = lags.withColumn("highest", highest).filter(F.col("correlation") >= F.col("highest") - EQUAL_CORRELATION)
    first = F.min(F.struct("lag_days", "correlation", "days", "lagged_fatality")).alias("first")
    return best.groupBy("location").agg(first).select("location", "first.*")


_DEATHS = (
    "CASE WHEN regexp_full_match(trim(new_deaths), '-?[0-9]+') THEN TRY_CAST(trim(new_deaths) AS BIGINT) END"
)
_SERIES = f"""
known AS (SELECT DISTINCT location, CAST(date AS DATE) AS day, population, new_cases, {_DEATHS} AS deaths
          FROM death_panel WHERE continent IS NOT NULL),
calendar AS (SELECT location, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
             FROM known GROUP BY location),
series AS (SELECT * FROM calendar LEFT JOIN known USING (location, day))
"""

EPIDEMIC_WAVES_SQL = f"""
WITH {_SERIES},
     weeks AS (SELECT *, sum(coalesce(new_cases, 0)) OVER (PARTITION BY location ORDER BY day
                                                           ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s,
                      max(population) OVER (PARTITION BY location) AS p FROM series),
     high AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY location ORDER BY day) AS INTEGER) AS run
              FROM weeks WHERE p > 0 AND s * 100000 >= 50 * p)
SELECT location, CAST(row_number() OVER (PARTITION BY location ORDER BY min(day)) AS INTEGER) AS wave,
       min(day) AS start_date, max(day) AS end_date, arg_min(day, (-s, day)) AS peak_date,
       max(s) * 100000 / max(p) AS peak_incidence, coalesce(sum(new_cases), 0) AS cases,
       CAST(coalesce(sum(deaths), 0) AS BIGINT) AS deaths
FROM high GROUP BY location, run
"""

DEATH_LAG_BY_COUNTRY_SQL = f"""
WITH {_SERIES},
     pairs AS (SELECT c.location, CAST(l AS INTEGER) AS lag_days, c.new_cases AS c, d.deaths AS x
               FROM known c, range(0, 43) t(l), known d
               WHERE d.location = c.location AND d.day = c.day + CAST(l AS INTEGER)
                 AND c.new_cases IS NOT NULL AND d.deaths IS NOT NULL),
     lags AS (SELECT location, lag_days, corr(c, x) AS r, count(*) AS days, sum(x) / nullif(sum(c), 0) * 100 AS f
              FROM pairs GROUP BY ALL HAVING min(c) < max(c) AND min(x) < max(x))
SELECT location, lag_days, r AS correlation, days, f AS lagged_fatality
FROM (SELECT *, max(r) OVER (PARTITION BY location) AS highest FROM lags) WHERE r >= highest - 1e-9
QUALIFY row_number() OVER (PARTITION BY location ORDER BY lag_days) = 1
"""
