"""The exploration job: publish ten named views over both panels for a dashboard.

Each view is one of the epidemic queries without its sort, registered under
the name the dashboard reads.  Views are lazy: every read re-plans them over
the current panels, so nothing is copied and filters a reader adds are pushed
into the view's scans.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numbers import DECIMAL_NUMBER_PATTERN, WHOLE_NUMBER_PATTERN
from tablewright.plans import epidemic
from tablewright.sources.sinks import publish_view

# View names as the dashboard reads them, in publishing order.
VIEW_NAMES = [
    "death_Cases_Dying_Scenario",
    "Case_Vs_Pop",
    "H_Infect_Rate",
    "H_Dead_Cnt",
    "Continent_View",
    "Vac_Vs_Pop",
    "Vac_Of_Each_Country",
    "Smoker_Combined_Per_date",
    "Smoker_Combined_Impact",
    "Smoking_Conclusion",
]


def view_queries(
    deaths: DataFrame, vaccinations: DataFrame, needle: str = epidemic.DEFAULT_NEEDLE
) -> dict[str, Callable[[], DataFrame]]:
    """The query behind each view, keyed by view name."""
    d, v = deaths, vaccinations
    queries = [
        lambda: epidemic.fatality_percent(d, ordered=False),
        lambda: epidemic.infection_percent(d, needle, ordered=False),
        lambda: epidemic.peak_infection(d, ordered=False),
        lambda: epidemic.peak_deaths_by_country(d, ordered=False),
        lambda: epidemic.peak_deaths_by_rollup(d, ordered=False),
        lambda: epidemic.daily_vaccinations(d, v, ordered=False),
        lambda: epidemic.total_vaccinations(d, v, ordered=False),
        lambda: epidemic.daily_smokers(d, v),
        lambda: epidemic.smoker_summary(d, v),
        lambda: epidemic.smoking_impact(d, v, ordered=False),
    ]
    return dict(zip(VIEW_NAMES, queries))


def publish_epidemic_views(
    deaths: DataFrame,
    vaccinations: DataFrame,
    needle: str = epidemic.DEFAULT_NEEDLE,
    global_scope: bool = False,
) -> DataFrame:
    """Publish the ten views and return one row per view with its row count.

    The returned summary reads every published view back through the catalog
    (one Spark job over the panels), which proves each view resolves.
    """
    spark = deaths.sparkSession
    published = [
        publish_view(make(), name, global_scope)
        for name, make in view_queries(deaths, vaccinations, needle).items()
    ]
    counts = [
        spark.table(qualified).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("view_name"), F.lit(qualified).alias("qualified_name"), "rows"
        )
        for name, qualified in zip(VIEW_NAMES, published)
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _whole(c: str) -> str:
    return f"CASE WHEN trim({c}) RLIKE '{WHOLE_NUMBER_PATTERN}' THEN try_cast(trim({c}) AS bigint) END"


def _decimal(c: str) -> str:
    pattern = DECIMAL_NUMBER_PATTERN.replace("\\.", "[.]")
    return f"CASE WHEN trim({c}) RLIKE '{pattern}' THEN try_cast(trim({c}) AS double) END"


def view_texts(deaths: str, vaccinations: str, needle: str) -> dict[str, str]:
    """Spark SQL of each view over two table references, keyed by view name.

    A view that outlives its session is stored as text, so it can't be made from a
    DataFrame.  Each text gives the rows of the query that :func:`view_queries` names.
    """
    countries = f"{deaths} WHERE continent IS NOT NULL"
    text = needle.lower().replace("\\", "\\\\").replace("'", "\\'")
    pairs = f"(SELECT * FROM {countries}) d JOIN {vaccinations} v USING (location, date)"
    # Location-days once each, so that copies don't multiply the joined rows of the maxima.
    once = "SELECT location, date, {columns} FROM {rows} GROUP BY location, date"
    d_columns, v_columns = (
        ", ".join(f"any_value({c}) AS {c}" for c in names)
        for names in (("population", "total_cases", "total_deaths"), ("total_tests", "male_smokers", "female_smokers"))
    )
    counts = f"""*, {_decimal("male_smokers")} * population / 100 AS male,
        {_decimal("female_smokers")} * population / 100 AS female,
        try_divide(total_cases, population) * 100 AS cases_p,
        try_divide({_decimal("total_deaths")}, population) * 100 AS deaths_p,
        try_divide({_decimal("total_tests")}, population) * 100 AS tests_p"""
    smokers = f"""(SELECT {counts} FROM ({once.format(columns=d_columns, rows=countries)})
        JOIN ({once.format(columns=v_columns, rows=vaccinations)}) USING (location, date))"""
    texts = [
        f"""SELECT location, date, total_cases, total_deaths,
            try_divide({_decimal("total_deaths")}, total_cases) * 100 AS death_over_cases_r FROM {countries}""",
        f"""SELECT location, date, total_cases, population,
            try_divide(total_cases, population) * 100 AS cases_over_pop_r
            FROM {countries} AND contains(lower(location), '{text}')""",
        f"""SELECT location, population, max(total_cases) AS Highest_infection,
            max(try_divide(total_cases, population) * 100) AS pop_infected
            FROM {countries} GROUP BY location, population""",
        f"""SELECT location, max(population) AS Population, max({_whole("total_deaths")}) AS highest_Death
            FROM {countries} GROUP BY location""",
        f"""SELECT location, max({_whole("total_deaths")}) AS DEATH
            FROM {deaths} WHERE continent IS NULL GROUP BY location""",
        f"SELECT d.continent, location, date, population, new_vaccinations FROM {pairs}",
        f"""SELECT location, max(people) AS Population, sum(doses * copies) AS totr FROM
            (SELECT location, date, count(*) AS copies, max(population) AS people
             FROM {countries} GROUP BY location, date)
            JOIN (SELECT location, date, sum({_whole("new_vaccinations")}) AS doses
                  FROM {vaccinations} GROUP BY location, date) USING (location, date) GROUP BY location""",
        f"""SELECT Continent, location, Date, Population, Male_smokers, Female_Smoker,
            M_Smok, F_Smok, M_Smok + F_Smok AS All_Smoker FROM
            (SELECT d.continent AS Continent, location, date AS Date, population AS Population,
             male_smokers AS Male_smokers, female_smokers AS Female_Smoker,
             {_decimal("male_smokers")} * population / 100 AS M_Smok,
             {_decimal("female_smokers")} * population / 100 AS F_Smok FROM {pairs})""",
        f"""SELECT location AS Location, max(population) AS Population, max(total_cases) AS T_Cases,
            max(total_deaths) AS T_Deaths, max(total_tests) AS T_Tests, max(male_smokers) AS Perc_M_Smok,
            max(female_smokers) AS Perc_F_Smok, max(male) AS M_Smok, max(female) AS F_Smok,
            max(male + female) AS All_Smok FROM {smokers} GROUP BY location""",
        f"""SELECT location, max(population) AS Population, max(total_cases) AS Total_cases,
            max(total_deaths) AS Total_deaths, max(total_tests) AS Total_tests,
            max(male_smokers) AS Male_Smokers, max(female_smokers) AS Female_Smokers,
            max(male) AS M_Smok, max(female) AS F_Smok, max(male + female) AS All_Smok,
            max(cases_p) AS Case_P, max(deaths_p) AS Death_P, max(tests_p) AS Test_P,
            max(try_divide(cases_p, male + female)) AS C_P_S,
            max(try_divide(deaths_p, male + female)) AS D_P_S,
            max(try_divide(tests_p, male + female)) AS T_P_S FROM {smokers} GROUP BY location""",
    ]
    return dict(zip(VIEW_NAMES, texts))


def create_permanent_views(
    spark: SparkSession, deaths_path: str, vaccinations_path: str, needle: str
) -> DataFrame:
    """Create or replace the ten views in the current database; one row per view with its row count.

    The views read the panels' files anew each time.  They last as long as the
    session's catalog does: for good with a metastore, else until the application
    ends.  The counts are read through a second session.
    """
    tables = [
        "parquet.`" + (p if "://" in p else os.path.abspath(p)) + "`" for p in (deaths_path, vaccinations_path)
    ]
    database = spark.catalog.currentDatabase()
    reader = spark.newSession()
    counts = None
    for name, text in view_texts(*tables, needle).items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {text}")
        rows = reader.table(f"`{database}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count"))
        rows = rows.select(F.lit(name).alias("view_name"), "row_count")
        counts = rows if counts is None else counts.unionByName(rows)
    return counts
