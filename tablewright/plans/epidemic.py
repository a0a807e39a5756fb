"""Epidemic panel exploration: rates, peaks, vaccinations and smoker estimates.

Inputs are two location-by-day panels: ``deaths`` (cases, deaths, population)
and ``vaccinations`` (tests, doses, smoking rates).  Rows whose ``continent``
is NULL are roll-ups (World, continents, unions); everything else is a
country.  **Joined** rows pair every country row of ``deaths`` with every
``vaccinations`` row of the same (location, date); repeated keys multiply.

Counts stored as text are read with :mod:`tablewright.functions.numbers`:
trimmed, pattern-checked, else NULL.  Maxima of text columns compare as text
(binary order) on purpose, as the published reports do.  Every division is
guarded: a NULL or zero divisor gives NULL.

Each ``*_SQL`` constant states the same result for DuckDB over tables named
``death_panel`` and ``vaccination_panel``; the test-suite compares both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.numbers import (
    decimal_number,
    round_whole,
    safe_ratio,
    share_to_count,
    whole_number,
)
from tablewright.functions.text import contains_ignore_case
from tablewright.operators.relational import sort_spread
from tablewright.operators.windows import prior_total, repeat_rows
from tablewright.sources.sinks import stage_table

# SQL fragments shared by the DuckDB statements below, which state what each query returns.
_WHOLE = "CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"
_DEC = (
    "CASE WHEN regexp_full_match(trim({c}), '-?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
    "THEN TRY_CAST(trim({c}) AS DOUBLE) END"
)
_PAIRS = (
    "FROM death_panel d JOIN vaccination_panel v ON d.location = v.location AND d.date = v.date "
    "WHERE d.continent IS NOT NULL"
)


def _ratio_sql(num: str, den: str) -> str:
    return f"(CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0))"


def countries(deaths: DataFrame) -> DataFrame:
    """Country rows (continent not NULL)."""
    return deaths.filter(F.col("continent").isNotNull())


def rollups(deaths: DataFrame) -> DataFrame:
    """Roll-up rows (continent NULL)."""
    return deaths.filter(F.col("continent").isNull())


def _by_location_date(df: DataFrame, ordered: bool = True) -> DataFrame:
    return _listing(df, ordered, ["location", "date"])


def _listing(df: DataFrame, ordered: bool, columns: list[str], *keys) -> DataFrame:
    # Row-level listings: a shared key (NULL, a run of copies) must not land
    # whole in one sort task.
    return sort_spread(df, columns, *keys) if ordered else df


def _sorted(df: DataFrame, ordered: bool, *keys) -> DataFrame:
    # Per-location results: one row per location, so a plain sort.
    return df.orderBy(*keys) if ordered else df


def joined_panels(
    deaths: DataFrame,
    vaccinations: DataFrame,
    death_cols: list[str],
    vacc_cols: list[str],
    distinct: bool = False,
) -> DataFrame:
    """Country death rows joined to vaccination rows on (location, date).

    Both sides are pruned to the named columns before the join.  The join is
    a shuffle on both keys, so one busy location spreads over its days.

    With ``distinct=True`` each side first keeps one row per location-day
    (combined map-side).  Rows sharing a location-day are copies in these
    panels, so maxima and minima over the joined rows are unchanged, and a
    location-day repeated many times no longer multiplies the join.  The
    de-duplication shuffles on the join keys, which the join then reuses.
    """
    d = countries(deaths).select("location", "date", *[c for c in death_cols if c not in ("location", "date")])
    v = vaccinations.select("location", "date", *vacc_cols)
    if distinct:
        d, v = d.dropDuplicates(["location", "date"]), v.dropDuplicates(["location", "date"])
    return d.join(v, ["location", "date"], "inner")


def rolled_panels(
    deaths: DataFrame,
    vaccinations: DataFrame,
    death_cols: list[str],
    vacc_cols: list[str],
    totals: dict[str, Column],
) -> DataFrame:
    """The rows of :func:`joined_panels` with running ``totals`` per location, by date.

    Rows that share a location-day are copies. Each side keeps one of them with their
    number, so the join and the ordered window see one row per location-day. A day's
    pairs are as many as its copies on both sides multiplied; they count in the totals as
    often, and are spread over all tasks when they are written out at the end.
    """
    sides = [
        rows.groupBy("location", "date").agg(
            *[F.first(c).alias(c) for c in cols], F.count(F.lit(1)).alias(copies)
        )
        for rows, cols, copies in ((countries(deaths), death_cols, "__d"), (vaccinations, vacc_cols, "__v"))
    ]
    days = sides[0].join(sides[1], ["location", "date"]).withColumn("__pairs", F.col("__d") * F.col("__v"))
    by_date = Window.partitionBy("location").orderBy("date")
    rolled = days.withColumns({name: F.sum(value * F.col("__pairs")).over(by_date) for name, value in totals.items()})
    return repeat_rows(rolled.drop("__d", "__v"), "__pairs")


# --- listings -----------------------------------------------------------------


def rollup_rows(deaths: DataFrame) -> DataFrame:
    """Roll-up rows, all columns, by location then date."""
    return _by_location_date(rollups(deaths))


ROLLUP_ROWS_SQL = "SELECT * FROM death_panel WHERE continent IS NULL ORDER BY location, date"


def country_rows(deaths: DataFrame) -> DataFrame:
    """Country rows, all columns, by location then date."""
    return _by_location_date(countries(deaths))


COUNTRY_ROWS_SQL = "SELECT * FROM death_panel WHERE continent IS NOT NULL ORDER BY location, date"


def vaccination_rows(vaccinations: DataFrame) -> DataFrame:
    """Every vaccination row, all columns, by location then date."""
    return _by_location_date(vaccinations)


VACCINATION_ROWS_SQL = "SELECT * FROM vaccination_panel ORDER BY location, date"


def case_series(deaths: DataFrame) -> DataFrame:
    """Daily case and death series of every location, roll-ups included."""
    return _by_location_date(
        deaths.select("location", "date", "total_cases", "new_cases", "total_deaths", "population")
    )


CASE_SERIES_SQL = (
    "SELECT location, date, total_cases, new_cases, total_deaths, population FROM death_panel "
    "ORDER BY location, date"
)


# --- rates ----------------------------------------------------------------------


def fatality_ratio(deaths: DataFrame) -> DataFrame:
    """Deaths per reported case for every row, roll-ups included."""
    return _by_location_date(
        deaths.select(
            "location",
            "date",
            "total_cases",
            "total_deaths",
            safe_ratio(decimal_number("total_deaths"), "total_cases").alias("death_over_cases"),
        )
    )


FATALITY_RATIO_SQL = (
    "SELECT location, date, total_cases, total_deaths, "
    f"{_ratio_sql(_DEC.format(c='total_deaths'), 'total_cases')} AS death_over_cases "
    "FROM death_panel ORDER BY location, date"
)


def fatality_percent(deaths: DataFrame, ordered: bool = True) -> DataFrame:
    """Percentage of reported cases that died, country rows only."""
    return _by_location_date(
        countries(deaths).select(
            "location",
            "date",
            "total_cases",
            "total_deaths",
            safe_ratio(decimal_number("total_deaths"), "total_cases", 100).alias("death_over_cases_r"),
        ),
        ordered,
    )


FATALITY_PERCENT_SQL = (
    "SELECT location, date, total_cases, total_deaths, "
    f"{_ratio_sql(_DEC.format(c='total_deaths'), 'total_cases')} * 100 AS death_over_cases_r "
    "FROM death_panel WHERE continent IS NOT NULL ORDER BY location, date"
)


def infection_percent(deaths: DataFrame, needle: str, ordered: bool = True) -> DataFrame:
    """Share of population infected per day, for countries whose name contains ``needle``."""
    rows = countries(deaths).filter(contains_ignore_case("location", needle))
    out = rows.select(
        "location",
        "date",
        "total_cases",
        "population",
        safe_ratio("total_cases", "population", 100).alias("cases_over_pop_r"),
    )
    return _listing(out, ordered, ["cases_over_pop_r"], F.col("cases_over_pop_r").desc_nulls_last())


def infection_percent_sql(needle: str) -> str:
    """Reference SQL of :func:`infection_percent` for one needle."""
    quoted = needle.lower().replace("'", "''")
    return (
        "SELECT location, date, total_cases, population, "
        f"{_ratio_sql('total_cases', 'population')} * 100 AS cases_over_pop_r "
        f"FROM death_panel WHERE continent IS NOT NULL AND contains(lower(location), '{quoted}') "
        "ORDER BY cases_over_pop_r DESC NULLS LAST"
    )


DEFAULT_NEEDLE = "stan"
INFECTION_PERCENT_SQL = infection_percent_sql(DEFAULT_NEEDLE)


# --- peaks ----------------------------------------------------------------------


def peak_infection(deaths: DataFrame, ordered: bool = True) -> DataFrame:
    """Highest case count and infected share per (country, population value)."""
    out = (
        countries(deaths)
        .groupBy("location", "population")
        .agg(
            F.max("total_cases").alias("Highest_infection"),
            F.max(safe_ratio("total_cases", "population", 100)).alias("pop_infected"),
        )
    )
    return _sorted(out, ordered, F.col("pop_infected").desc_nulls_last())


PEAK_INFECTION_SQL = (
    "SELECT location, population, MAX(total_cases) AS Highest_infection, "
    f"MAX({_ratio_sql('total_cases', 'population')} * 100) AS pop_infected "
    "FROM death_panel WHERE continent IS NOT NULL GROUP BY location, population "
    "ORDER BY pop_infected DESC NULLS LAST"
)


def peak_death_rate(deaths: DataFrame, numeric: bool = False) -> DataFrame:
    """Largest death total and highest share died per (country, population value).

    ``highest_Death`` compares the stored text as text (so ``'999'`` beats
    ``'1000'``) unless ``numeric=True``, which compares whole numbers.
    """
    highest = F.max(whole_number("total_deaths")) if numeric else F.max("total_deaths")
    return (
        countries(deaths)
        .groupBy("location", "population")
        .agg(
            highest.alias("highest_Death"),
            (F.max(safe_ratio(decimal_number("total_deaths"), "population")) * F.lit(100.0)).alias("pop_died"),
        )
        .orderBy(F.col("pop_died").desc_nulls_last())
    )


PEAK_DEATH_RATE_SQL = (
    "SELECT location, population, MAX(total_deaths) AS highest_Death, "
    f"MAX({_ratio_sql(_DEC.format(c='total_deaths'), 'population')}) * 100 AS pop_died "
    "FROM death_panel WHERE continent IS NOT NULL GROUP BY location, population "
    "ORDER BY pop_died DESC NULLS LAST"
)


def peak_deaths_by_country(deaths: DataFrame, ordered: bool = True) -> DataFrame:
    """Largest population and numerically largest death count per country."""
    out = (
        countries(deaths)
        .groupBy("location")
        .agg(F.max("population").alias("Population"), F.max(whole_number("total_deaths")).alias("highest_Death"))
    )
    return _sorted(out, ordered, F.col("location").asc())


PEAK_DEATHS_BY_COUNTRY_SQL = (
    f"SELECT location, MAX(population) AS Population, MAX({_WHOLE.format(c='total_deaths')}) AS highest_Death "
    "FROM death_panel WHERE continent IS NOT NULL GROUP BY location ORDER BY location"
)


def peak_deaths_by_continent(deaths: DataFrame) -> DataFrame:
    """Worst single country-day death count per continent (not a sum)."""
    return (
        countries(deaths)
        .groupBy("continent")
        .agg(F.max(whole_number("total_deaths")).alias("DEATH"))
        .orderBy(F.col("DEATH").desc_nulls_last())
    )


PEAK_DEATHS_BY_CONTINENT_SQL = (
    f"SELECT continent, MAX({_WHOLE.format(c='total_deaths')}) AS DEATH FROM death_panel "
    "WHERE continent IS NOT NULL GROUP BY continent ORDER BY DEATH DESC NULLS LAST"
)


def peak_deaths_by_rollup(deaths: DataFrame, ordered: bool = True) -> DataFrame:
    """Largest death count per roll-up location."""
    out = rollups(deaths).groupBy("location").agg(F.max(whole_number("total_deaths")).alias("DEATH"))
    return _sorted(out, ordered, F.col("DEATH").desc_nulls_last())


PEAK_DEATHS_BY_ROLLUP_SQL = (
    f"SELECT location, MAX({_WHOLE.format(c='total_deaths')}) AS DEATH FROM death_panel "
    "WHERE continent IS NULL GROUP BY location ORDER BY DEATH DESC NULLS LAST"
)


# --- vaccinations ---------------------------------------------------------------


def daily_vaccinations(deaths: DataFrame, vaccinations: DataFrame, ordered: bool = True) -> DataFrame:
    """Daily doses beside population for country-days present in both panels."""
    pairs = joined_panels(deaths, vaccinations, ["continent", "population"], ["new_vaccinations"])
    return _by_location_date(pairs.select("continent", "location", "date", "population", "new_vaccinations"), ordered)


DAILY_VACCINATIONS_SQL = (
    f"SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations {_PAIRS} "
    "ORDER BY d.location, d.date"
)


def total_vaccinations(deaths: DataFrame, vaccinations: DataFrame, ordered: bool = True) -> DataFrame:
    """Total doses per country with its population, by population (NULL first).

    The total runs over joined rows, so a day's doses count once per copy of
    the death row.  Each side is reduced to one row per location-day first
    (doses summed, death rows counted), and the day's contribution is its
    dose sum times that count, so the joined rows are never built.
    """
    d = countries(deaths).groupBy("location", "date").agg(
        F.count(F.lit(1)).alias("__copies"), F.max("population").alias("__population")
    )
    v = vaccinations.groupBy("location", "date").agg(F.sum(whole_number("new_vaccinations")).alias("__doses"))
    out = d.join(v, ["location", "date"]).groupBy("location").agg(
        F.max("__population").alias("Population"), F.sum(F.col("__doses") * F.col("__copies")).alias("totr")
    )
    return _sorted(out, ordered, F.col("Population").asc_nulls_first())


TOTAL_VACCINATIONS_SQL = (
    "SELECT d.location, MAX(d.population) AS Population, "
    f"CAST(SUM({_WHOLE.format(c='v.new_vaccinations')}) AS BIGINT) AS totr {_PAIRS} "
    "GROUP BY d.location ORDER BY Population ASC NULLS FIRST"
)


def _rolling_doses(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Joined rows with ``__doses`` and the location's running dose total."""
    totals = {"RollingPeopleVaccinated": whole_number("new_vaccinations")}
    rolled = rolled_panels(deaths, vaccinations, ["continent", "population"], ["new_vaccinations"], totals)
    return rolled.withColumn("__doses", whole_number("new_vaccinations"))


def running_vaccinations(deaths: DataFrame, vaccinations: DataFrame, ordered: bool = True) -> DataFrame:
    """Cumulative doses per country by day beside each day's doses.

    Sorted by the stored dose text, as the original report was.
    """
    out = _rolling_doses(deaths, vaccinations).select(
        "continent", "location", "date", "population", "new_vaccinations", "RollingPeopleVaccinated"
    )
    return _listing(out, ordered, ["new_vaccinations"])


_ROLLING_SQL = (
    "SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations, "
    f"{_WHOLE.format(c='v.new_vaccinations')} AS doses, "
    f"CAST(SUM({_WHOLE.format(c='v.new_vaccinations')}) OVER (PARTITION BY d.location ORDER BY d.date) AS BIGINT) "
    f"AS RollingPeopleVaccinated {_PAIRS}"
)

RUNNING_VACCINATIONS_SQL = (
    "SELECT continent, location, date, population, new_vaccinations, RollingPeopleVaccinated "
    f"FROM ({_ROLLING_SQL}) ORDER BY new_vaccinations ASC NULLS FIRST"
)


def previous_vaccinations(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Cumulative doses with the total before each day's doses."""
    r = _rolling_doses(deaths, vaccinations)
    return r.select(
        F.col("continent").alias("Continent"),
        F.col("location").alias("Location"),
        F.col("date").alias("Date"),
        F.col("population").alias("Population"),
        prior_total("RollingPeopleVaccinated", "__doses").alias("Previos_Vacc"),
        F.col("new_vaccinations").alias("New_vaccinations"),
        "RollingPeopleVaccinated",
    )


PREVIOUS_VACCINATIONS_SQL = (
    "SELECT continent AS Continent, location AS Location, date AS Date, population AS Population, "
    "RollingPeopleVaccinated - doses AS Previos_Vacc, new_vaccinations AS New_vaccinations, "
    f"RollingPeopleVaccinated FROM ({_ROLLING_SQL})"
)


def vaccination_coverage(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Cumulative doses, the total before the day, and doses per 100 people.

    One row per joined pair.  ``RollingPeopleVaccinated`` sums the location's
    doses through the day (pairs of one day share it); ``Previos_Vacc`` is that
    total minus the day's doses; ``Vac_Ov_Pop`` is the total over population
    times 100.
    """
    r = _rolling_doses(deaths, vaccinations)
    return r.select(
        F.col("continent").alias("Continent"),
        F.col("location").alias("Location"),
        F.col("date").alias("Date"),
        F.col("population").alias("Population"),
        F.col("new_vaccinations").alias("New_vaccinations"),
        "RollingPeopleVaccinated",
        prior_total("RollingPeopleVaccinated", "__doses").alias("Previos_Vacc"),
        safe_ratio("RollingPeopleVaccinated", "population", 100).alias("Vac_Ov_Pop"),
    )


VACCINATION_COVERAGE_SQL = (
    "SELECT continent AS Continent, location AS Location, date AS Date, population AS Population, "
    "new_vaccinations AS New_vaccinations, RollingPeopleVaccinated, "
    "RollingPeopleVaccinated - doses AS Previos_Vacc, "
    f"{_ratio_sql('RollingPeopleVaccinated', 'population')} * 100 AS Vac_Ov_Pop FROM ({_ROLLING_SQL})"
)


# --- smokers --------------------------------------------------------------------


def _smoker_counts(pairs: DataFrame) -> dict[str, Column]:
    male = share_to_count("male_smokers", "population")
    female = share_to_count("female_smokers", "population")
    return {"M": male, "F": female, "A": male + female}


def daily_smokers(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Estimated male, female and total smokers per country and day.

    Each sex's rate is applied to the whole population and the two are
    added, as the original estimate does; a missing rate gives a NULL total.
    """
    pairs = joined_panels(deaths, vaccinations, ["continent", "population"], ["male_smokers", "female_smokers"])
    s = _smoker_counts(pairs)
    return pairs.select(
        F.col("continent").alias("Continent"),
        "location",
        F.col("date").alias("Date"),
        F.col("population").alias("Population"),
        F.col("male_smokers").alias("Male_smokers"),
        F.col("female_smokers").alias("Female_Smoker"),
        s["M"].alias("M_Smok"),
        s["F"].alias("F_Smok"),
        s["A"].alias("All_Smoker"),
    )


_M_SQL = f"(({_DEC.format(c='v.male_smokers')}) * d.population) / 100"
_F_SQL = f"(({_DEC.format(c='v.female_smokers')}) * d.population) / 100"

DAILY_SMOKERS_SQL = (
    "SELECT d.continent AS Continent, d.location, d.date AS Date, d.population AS Population, "
    "v.male_smokers AS Male_smokers, v.female_smokers AS Female_Smoker, "
    f"{_M_SQL} AS M_Smok, {_F_SQL} AS F_Smok, {_M_SQL} + {_F_SQL} AS All_Smoker {_PAIRS}"
)


def _text_maxima(numeric: bool) -> dict[str, Column]:
    """Maxima of the columns stored as text, compared as text or as numbers."""
    whole, decimal = (whole_number, decimal_number) if numeric else (F.col, F.col)
    return {
        "total_deaths": F.max(whole("total_deaths")),
        "total_tests": F.max(whole("total_tests")),
        "male_smokers": F.max(decimal("male_smokers")),
        "female_smokers": F.max(decimal("female_smokers")),
    }


def smoker_summary(deaths: DataFrame, vaccinations: DataFrame, numeric: bool = False) -> DataFrame:
    """Nine per-country maxima over all joined days.

    Columns stored as text compare as text unless ``numeric=True``.
    """
    top = _text_maxima(numeric)
    pairs = joined_panels(
        deaths,
        vaccinations,
        ["population", "total_cases", "total_deaths"],
        ["total_tests", "male_smokers", "female_smokers"],
        distinct=True,
    )
    s = _smoker_counts(pairs)
    return pairs.groupBy(F.col("location").alias("Location")).agg(
        F.max("population").alias("Population"),
        F.max("total_cases").alias("T_Cases"),
        top["total_deaths"].alias("T_Deaths"),
        top["total_tests"].alias("T_Tests"),
        top["male_smokers"].alias("Perc_M_Smok"),
        top["female_smokers"].alias("Perc_F_Smok"),
        F.max(s["M"]).alias("M_Smok"),
        F.max(s["F"]).alias("F_Smok"),
        F.max(s["A"]).alias("All_Smok"),
    )


SMOKER_SUMMARY_SQL = (
    "SELECT d.location AS Location, MAX(d.population) AS Population, MAX(d.total_cases) AS T_Cases, "
    "MAX(d.total_deaths) AS T_Deaths, MAX(v.total_tests) AS T_Tests, MAX(v.male_smokers) AS Perc_M_Smok, "
    f"MAX(v.female_smokers) AS Perc_F_Smok, MAX({_M_SQL}) AS M_Smok, MAX({_F_SQL}) AS F_Smok, "
    f"MAX({_M_SQL} + {_F_SQL}) AS All_Smok {_PAIRS} GROUP BY d.location"
)


def smoking_impact(
    deaths: DataFrame, vaccinations: DataFrame, ordered: bool = True, numeric: bool = False
) -> DataFrame:
    """Fifteen per-country maxima relating cases, deaths and tests to smokers.

    Per joined row: case, death and test percentages of population, and each
    percentage divided by the estimated smoker head count (a percentage over a
    count, as in the original conclusion).  Ordered by location.  Columns stored as
    text compare as text unless ``numeric=True``.
    """
    top = _text_maxima(numeric)
    pairs = joined_panels(
        deaths,
        vaccinations,
        ["population", "total_cases", "total_deaths"],
        ["total_tests", "male_smokers", "female_smokers"],
        distinct=True,
    )
    s = _smoker_counts(pairs)
    case_p = safe_ratio("total_cases", "population", 100)
    death_p = safe_ratio(decimal_number("total_deaths"), "population", 100)
    test_p = safe_ratio(decimal_number("total_tests"), "population", 100)
    out = (
        pairs.groupBy("location")
        .agg(
            F.max("population").alias("Population"),
            F.max("total_cases").alias("Total_cases"),
            top["total_deaths"].alias("Total_deaths"),
            top["total_tests"].alias("Total_tests"),
            top["male_smokers"].alias("Male_Smokers"),
            top["female_smokers"].alias("Female_Smokers"),
            F.max(s["M"]).alias("M_Smok"),
            F.max(s["F"]).alias("F_Smok"),
            F.max(s["A"]).alias("All_Smok"),
            F.max(case_p).alias("Case_P"),
            F.max(death_p).alias("Death_P"),
            F.max(test_p).alias("Test_P"),
            F.max(safe_ratio(case_p, s["A"])).alias("C_P_S"),
            F.max(safe_ratio(death_p, s["A"])).alias("D_P_S"),
            F.max(safe_ratio(test_p, s["A"])).alias("T_P_S"),
        )
    )
    return _sorted(out, ordered, F.col("location").asc())


_CP_SQL = f"{_ratio_sql('d.total_cases', 'd.population')} * 100"
_DP_SQL = f"{_ratio_sql(_DEC.format(c='d.total_deaths'), 'd.population')} * 100"
_TP_SQL = f"{_ratio_sql(_DEC.format(c='v.total_tests'), 'd.population')} * 100"
_A_SQL = f"({_M_SQL} + {_F_SQL})"

SMOKING_IMPACT_SQL = (
    "SELECT d.location, MAX(d.population) AS Population, MAX(d.total_cases) AS Total_cases, "
    "MAX(d.total_deaths) AS Total_deaths, MAX(v.total_tests) AS Total_tests, "
    "MAX(v.male_smokers) AS Male_Smokers, MAX(v.female_smokers) AS Female_Smokers, "
    f"MAX({_M_SQL}) AS M_Smok, MAX({_F_SQL}) AS F_Smok, MAX({_A_SQL}) AS All_Smok, "
    f"MAX({_CP_SQL}) AS Case_P, MAX({_DP_SQL}) AS Death_P, MAX({_TP_SQL}) AS Test_P, "
    f"MAX({_ratio_sql(_CP_SQL, _A_SQL)}) AS C_P_S, MAX({_ratio_sql(_DP_SQL, _A_SQL)}) AS D_P_S, "
    f"MAX({_ratio_sql(_TP_SQL, _A_SQL)}) AS T_P_S {_PAIRS} GROUP BY d.location ORDER BY d.location"
)


# --- staged smoker rates --------------------------------------------------------

MALE_STAGE_SCHEMA = T.StructType(
    [
        T.StructField("Continent", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("Date", T.TimestampNTZType()),
        T.StructField("Population", T.DecimalType(18, 0)),
        T.StructField("New_Cases", T.DecimalType(18, 0)),
        T.StructField("New_deaths", T.StringType()),
        T.StructField("Male_smokers", T.StringType()),
        T.StructField("SMOOKERS", T.DecimalType(18, 0)),
        T.StructField("Roll_count_Case", T.DecimalType(18, 0)),
        T.StructField("Roll_Cnt_Death", T.DecimalType(18, 0)),
    ]
)

FEMALE_STAGE_SCHEMA = T.StructType(
    [
        T.StructField("Continent", T.StringType()),
        T.StructField("Location", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("Population", T.DecimalType(18, 0)),
        T.StructField("new_cases", T.DecimalType(18, 0)),
        T.StructField("new_deaths", T.StringType()),
        T.StructField("female_smokers", T.StringType()),
        T.StructField("F_Smokers", T.DecimalType(18, 0)),
        T.StructField("Roll_case", T.DecimalType(18, 0)),
        T.StructField("Roll_death", T.DecimalType(18, 0)),
    ]
)


def _staged_smoker_rows(deaths: DataFrame, vaccinations: DataFrame, rate_col: str) -> DataFrame:
    """Joined rows with rounded counts and running cases and deaths per location."""
    rolled = rolled_panels(
        deaths,
        vaccinations,
        ["continent", "population", "new_cases", "new_deaths"],
        [rate_col],
        {"__roll_cases": F.col("new_cases"), "__roll_deaths": whole_number("new_deaths")},
    )
    return rolled.select(
        "continent",
        "location",
        "date",
        round_whole("population"),
        round_whole("new_cases"),
        "new_deaths",
        rate_col,
        round_whole(share_to_count(rate_col, "population")),
        round_whole("__roll_cases"),
        round_whole("__roll_deaths"),
    )


def male_smoker_rates(deaths: DataFrame, vaccinations: DataFrame, needle: str, stage_name: str = "male_smoker_stage") -> DataFrame:
    """Running cases and deaths per male smoking percentage, for matching countries.

    The rounded rows are first staged as the named table ``stage_name``; the
    rates divide the running values by the rounded smoking **percentage**
    (not the head count) times 100, as the original analysis does.
    """
    d = countries(deaths).filter(contains_ignore_case("location", needle))
    staged = stage_table(deaths.sparkSession, _staged_smoker_rows(d, vaccinations, "male_smokers"), stage_name, MALE_STAGE_SCHEMA)
    pct = round_whole(decimal_number("Male_smokers"))
    return staged.select(
        "*",
        safe_ratio("Roll_count_Case", pct, 100).alias("Cases"),
        safe_ratio("Roll_Cnt_Death", pct, 100).alias("DEATH_S"),
    )


def _round_sql(x: str) -> str:
    return f"CAST(ROUND(CAST({x} AS DOUBLE)) AS DECIMAL(18,0))"


def _staged_sql(rate: str, needle_filter: str) -> str:
    rate_number = _DEC.format(c=f"v.{rate}")
    deaths_number = _WHOLE.format(c="d.new_deaths")
    window = "OVER (PARTITION BY d.location ORDER BY d.date)"
    return (
        "SELECT d.continent, d.location, d.date, "
        f"{_round_sql('d.population')} AS pop, {_round_sql('d.new_cases')} AS nc, d.new_deaths, v.{rate} AS rate, "
        f"{_round_sql(f'(({rate_number}) * d.population) / 100')} AS smokers, "
        f"{_round_sql(f'SUM(d.new_cases) {window}')} AS roll_cases, "
        f"{_round_sql(f'SUM({deaths_number}) {window}')} AS roll_deaths "
        f"{_PAIRS}{needle_filter}"
    )


def male_smoker_rates_sql(needle: str) -> str:
    """Reference SQL of :func:`male_smoker_rates` for one needle."""
    quoted = needle.lower().replace("'", "''")
    staged = _staged_sql("male_smokers", f" AND contains(lower(d.location), '{quoted}')")
    pct = _round_sql(_DEC.format(c="rate"))
    return (
        "SELECT continent AS Continent, location, date AS Date, pop AS Population, nc AS New_Cases, "
        "new_deaths AS New_deaths, rate AS Male_smokers, smokers AS SMOOKERS, roll_cases AS Roll_count_Case, "
        f"roll_deaths AS Roll_Cnt_Death, {_ratio_sql('roll_cases', pct)} * 100 AS Cases, "
        f"{_ratio_sql('roll_deaths', pct)} * 100 AS DEATH_S FROM ({staged})"
    )


MALE_SMOKER_RATES_SQL = male_smoker_rates_sql(DEFAULT_NEEDLE)


def female_smoker_rates(deaths: DataFrame, vaccinations: DataFrame, stage_name: str = "female_smoker_stage") -> DataFrame:
    """Running cases and deaths per hundred female smokers, all countries.

    The rounded rows are first staged as the named table ``stage_name``; the
    rates divide the running values by the rounded female smoker head count
    times 100.
    """
    staged = stage_table(
        deaths.sparkSession, _staged_smoker_rows(deaths, vaccinations, "female_smokers"), stage_name, FEMALE_STAGE_SCHEMA
    )
    return staged.select(
        "*",
        safe_ratio("Roll_case", "F_Smokers", 100).alias("f_1"),
        safe_ratio("Roll_death", "F_Smokers", 100).alias("F_D"),
    )


FEMALE_SMOKER_RATES_SQL = (
    "SELECT continent AS Continent, location AS Location, date, pop AS Population, nc AS new_cases, "
    "new_deaths, rate AS female_smokers, smokers AS F_Smokers, roll_cases AS Roll_case, "
    f"roll_deaths AS Roll_death, {_ratio_sql('roll_cases', 'smokers')} * 100 AS f_1, "
    f"{_ratio_sql('roll_deaths', 'smokers')} * 100 AS F_D FROM ({_staged_sql('female_smokers', '')})"
)
