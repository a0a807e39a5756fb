"""Repair of reported epidemic totals that have gaps or are corrected downwards.

``REPAIR_EPIDEMIC_SERIES_SQL`` states the same result for DuckDB over a table named ``death_panel``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.numbers import whole_number
from tablewright.plans.epidemic_waves import by_day, daily_series


def never_falling(total: str) -> Column:
    """Each reported total, lowered to the smallest one that is still reported from then on."""
    known = F.col(total).isNotNull()
    lowest = F.min(F.when(known, F.greatest(F.col(total), F.lit(0.0))))
    return F.when(known, lowest.over(by_day().rowsBetween(0, Window.unboundedFollowing)))


def between_neighbours(total: str) -> Column:
    """Days without a total lie on the line between the nearest days that have one, if both exist."""
    known = F.when(F.col(total).isNotNull(), F.struct("day", F.col(total).alias("total")))
    before = F.last(known, ignorenulls=True).over(by_day().rowsBetween(Window.unboundedPreceding, 0))
    after = F.first(known, ignorenulls=True).over(by_day().rowsBetween(0, Window.unboundedFollowing))
    gone = F.datediff("day", before["day"]) / F.datediff(after["day"], before["day"])
    return F.when(F.col(total).isNotNull(), F.col(total)).when(
        before.isNotNull() & after.isNotNull(), before["total"] + (after["total"] - before["total"]) * gone
    )


def new_figures(total: str) -> Column:
    """What a repaired total adds to the day before; the first total counts whole."""
    return F.col(total) - F.coalesce(F.lag(total).over(by_day()), F.lit(0.0))


def repair_epidemic_series(deaths: DataFrame) -> DataFrame:
    """Cases and deaths per location and calendar day, without gaps and never falling.

    A total that is later corrected downwards is lowered at once, so that new figures are
    never negative and add up to the last total. Copies of a location-day count once. After
    the last reported total, and before the first, figures are NULL.
    """
    totals = {"total_cases": "total_cases", "total_deaths": whole_number("total_deaths").cast("double")}
    series = daily_series(deaths, totals)
    for repair in (never_falling, between_neighbours):
        series = series.withColumns({name: repair(name) for name in totals})
    return series.select(
        "location",
        F.col("day").alias("date"),
        "total_cases",
        new_figures("total_cases").alias("new_cases"),
        "total_deaths",
        new_figures("total_deaths").alias("new_deaths"),
    )


def _repaired(total: str) -> str:
    """SQL for one total: join every day to its nearest reported days."""
    return f"""
    SELECT c.location, c.day,
           CASE WHEN b.day = c.day THEN b.v
                ELSE b.v + (a.v - b.v) * (c.day - b.day) / nullif(a.day - b.day, 0) END AS v
    FROM calendar c
    ASOF LEFT JOIN {total} b ON c.location = b.location AND c.day >= b.day
    ASOF LEFT JOIN {total} a ON c.location = a.location AND c.day <= a.day"""


REPAIR_EPIDEMIC_SERIES_SQL = f"""
WITH known AS (
    SELECT DISTINCT location, CAST(date AS DATE) AS day, total_cases AS c,
           CASE WHEN regexp_full_match(trim(total_deaths), '-?[0-9]+')
                THEN TRY_CAST(trim(total_deaths) AS BIGINT) END AS d FROM death_panel),
calendar AS (SELECT location, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
             FROM known GROUP BY location),
cases AS (SELECT x.location, x.day, CAST(min(greatest(y.c, 0)) AS DOUBLE) AS v FROM known x
          JOIN known y ON x.location = y.location AND y.day >= x.day AND y.c IS NOT NULL
          WHERE x.c IS NOT NULL GROUP BY ALL),
deaths AS (SELECT x.location, x.day, CAST(min(greatest(y.d, 0)) AS DOUBLE) AS v FROM known x
           JOIN known y ON x.location = y.location AND y.day >= x.day AND y.d IS NOT NULL
           WHERE x.d IS NOT NULL GROUP BY ALL),
all_cases AS ({_repaired("cases")}),
all_deaths AS ({_repaired("deaths")})
SELECT location, day AS date,
       c.v AS total_cases, c.v - coalesce(lag(c.v) OVER w, 0) AS new_cases,
       d.v AS total_deaths, d.v - coalesce(lag(d.v) OVER w, 0) AS new_deaths
FROM all_cases c JOIN all_deaths d USING (location, day)
WINDOW w AS (PARTITION BY location ORDER BY day)
"""
