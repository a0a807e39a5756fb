"""Both epidemic panels as one typed table, for all later reports.

``PREPARED_PANEL_SQL`` states the same result for DuckDB over tables named
``death_panel`` and ``vaccination_panel``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import decimal_number, whole_number

DAY = ["location", "date"]


def prepared_panel(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """One row for each location-day of either panel, with numbers read from text.

    Copies of a location-day count once.  ``in_deaths`` and ``in_vaccinations``
    tell which panels have the day; the columns of a panel without it are NULL.
    Both sides are reduced to one row per location-day on the keys that the join
    uses, so a busy location is spread over its days.
    """
    d = deaths.dropDuplicates(DAY).select(
        *DAY,
        F.struct("iso_code", "continent").alias("__d"),
        "population",
        "total_cases",
        "new_cases",
        whole_number("total_deaths").alias("total_deaths"),
        whole_number("new_deaths").alias("new_deaths"),
    )
    v = vaccinations.dropDuplicates(DAY).select(
        *DAY,
        F.struct("iso_code", "continent").alias("__v"),
        *[whole_number(c).alias(c) for c in ("new_tests", "total_tests", "new_vaccinations")],
        *[decimal_number(c).alias(c) for c in ("male_smokers", "female_smokers")],
    )
    # A roll-up's continent is NULL, so the whole pair is taken from one panel.
    place = F.coalesce("__d", "__v")
    return d.join(v, DAY, "full").select(
        place["iso_code"].alias("iso_code"),
        place["continent"].alias("continent"),
        *DAY,
        *[c for c in d.columns if c not in (*DAY, "__d")],
        *[c for c in v.columns if c not in (*DAY, "__v")],
        F.col("__d").isNotNull().alias("in_deaths"),
        F.col("__v").isNotNull().alias("in_vaccinations"),
    )


_WHOLE = "TRY_CAST(CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+') THEN trim({c}) END AS BIGINT) AS {c}"
_DECIMAL = (
    "TRY_CAST(CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+([.][0-9]+)?') THEN trim({c}) END AS DOUBLE) AS {c}"
)

PREPARED_PANEL_SQL = f"""
WITH d AS (SELECT DISTINCT *, TRUE AS here FROM death_panel),
     v AS (SELECT DISTINCT *, TRUE AS here FROM vaccination_panel)
SELECT CASE WHEN d.here THEN d.iso_code ELSE v.iso_code END AS iso_code,
       CASE WHEN d.here THEN d.continent ELSE v.continent END AS continent,
       location, date, population, total_cases, new_cases,
       {", ".join(_WHOLE.format(c=c) for c in
        ("total_deaths", "new_deaths", "new_tests", "total_tests", "new_vaccinations"))},
       {", ".join(_DECIMAL.format(c=c) for c in ("male_smokers", "female_smokers"))},
       d.here IS NOT NULL AS in_deaths, v.here IS NOT NULL AS in_vaccinations
FROM d FULL JOIN v USING (location, date)
"""
