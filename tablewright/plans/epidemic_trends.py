"""Trend reports over the epidemic panels, computed from country rows.

Exact repeated rows are counted once where a sum would otherwise double them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import calendar_date, week_start
from tablewright.functions.numbers import decimal_number, safe_ratio, whole_number
from tablewright.operators.windows import running_total_over_pairs
from tablewright.plans.epidemic import countries, joined_panels
from tablewright.plans.panel_checks import distinct_days

_WHOLE = "CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"
_DEC = (
    "CASE WHEN regexp_full_match(trim({c}), '-?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
    "THEN TRY_CAST(trim({c}) AS DOUBLE) END"
)


def latest_country_status(deaths: DataFrame) -> DataFrame:
    """Each country's latest day with its population, cases and deaths.

    One aggregation picks the row with the greatest date per location
    (``max_by`` keeps partial results per map task, so a long series costs
    one partial row per task).  Values on that row are reported as they are:
    a NULL is not replaced by an earlier value.
    """
    latest = countries(deaths).groupBy("location").agg(
        F.max("date").alias("last_date"),
        F.max_by(
            F.struct(
                "continent",
                "population",
                "total_cases",
                whole_number("total_deaths").alias("total_deaths"),
            ),
            "date",
        ).alias("row"),
    )
    return latest.select(
        "row.continent", "location", "last_date", "row.population", "row.total_cases", "row.total_deaths"
    )


LATEST_COUNTRY_STATUS_SQL = f"""
SELECT d.continent, d.location, d.date AS last_date, d.population, d.total_cases,
       {_WHOLE.format(c='d.total_deaths')} AS total_deaths
FROM (SELECT DISTINCT * FROM death_panel WHERE continent IS NOT NULL) d
JOIN (SELECT location, MAX(date) AS m FROM death_panel WHERE continent IS NOT NULL GROUP BY location) l
  ON d.location = l.location AND d.date = l.m
"""


def continent_daily_totals(deaths: DataFrame) -> DataFrame:
    """Continent totals per day summed from country rows, not taken from roll-ups."""
    days = distinct_days(countries(deaths))
    return days.groupBy("continent", "date").agg(
        F.sum("new_cases").alias("new_cases"),
        F.sum(whole_number("new_deaths")).alias("new_deaths"),
        F.count(F.lit(1)).alias("countries"),
    )


CONTINENT_DAILY_TOTALS_SQL = f"""
SELECT continent, date, SUM(new_cases) AS new_cases,
       CAST(SUM({_WHOLE.format(c='new_deaths')}) AS BIGINT) AS new_deaths,
       COUNT(DISTINCT location) AS countries
FROM (SELECT DISTINCT * FROM death_panel WHERE continent IS NOT NULL) GROUP BY continent, date
"""


def weekly_cases_deaths(deaths: DataFrame) -> DataFrame:
    """Weekly new cases and deaths per country; weeks start on Monday."""
    days = distinct_days(countries(deaths)).withColumn("week_start", week_start("date"))
    return days.groupBy("location", "week_start").agg(
        F.max("continent").alias("continent"),
        F.sum("new_cases").alias("new_cases"),
        F.sum(whole_number("new_deaths")).alias("new_deaths"),
        F.count(F.lit(1)).alias("days"),
    )


WEEKLY_CASES_DEATHS_SQL = f"""
SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start, MAX(continent) AS continent,
       SUM(new_cases) AS new_cases, CAST(SUM({_WHOLE.format(c='new_deaths')}) AS BIGINT) AS new_deaths,
       COUNT(DISTINCT date) AS days
FROM (SELECT DISTINCT * FROM death_panel WHERE continent IS NOT NULL)
GROUP BY location, CAST(date_trunc('week', date) AS DATE)
"""


def peak_new_cases_day(deaths: DataFrame) -> DataFrame:
    """Per country, the day with the most new cases (earliest on ties) and that count.

    A single aggregation: the minimum of (-new_cases, date) is the largest
    count at its earliest date.
    """
    rows = countries(deaths).filter(F.col("new_cases").isNotNull())
    best = rows.groupBy("location").agg(
        F.min(F.struct((-F.col("new_cases")).alias("neg"), F.col("date").alias("date"))).alias("best")
    )
    return best.select("location", F.col("best.date").alias("peak_date"), (-F.col("best.neg")).alias("peak_new_cases"))


PEAK_NEW_CASES_DAY_SQL = """
SELECT location, MIN(date) AS peak_date, MAX(new_cases) AS peak_new_cases FROM (
  SELECT location, date, new_cases, MAX(new_cases) OVER (PARTITION BY location) AS m
  FROM death_panel WHERE continent IS NOT NULL AND new_cases IS NOT NULL)
WHERE new_cases = m GROUP BY location
"""


def smoking_death_correlation(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Pearson correlation across countries of smoking rate and peak deaths per population.

    Per country: x = largest combined (male + female) smoking rate, y = largest
    deaths per 100 people.  One row per continent and one overall row (NULL
    continent).  NULL when fewer than two countries count or either variable
    does not vary.
    """
    pairs = joined_panels(
        deaths,
        vaccinations,
        ["continent", "population", "total_deaths"],
        ["male_smokers", "female_smokers"],
        distinct=True,
    )
    per_country = pairs.groupBy("location").agg(
        F.max("continent").alias("continent"),
        F.max(decimal_number("male_smokers") + decimal_number("female_smokers")).alias("x"),
        F.max(safe_ratio(decimal_number("total_deaths"), "population", 100)).alias("y"),
    )
    counted = per_country.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    deviations = F.sqrt(F.var_pop("x")) * F.sqrt(F.var_pop("y"))
    stats = [
        F.count(F.lit(1)).alias("countries"),
        F.try_divide(F.covar_pop("x", "y"), deviations).alias("correlation"),
    ]
    # Without grouping, the overall row is there even if no country counts.
    overall = counted.agg(*stats).select(F.lit(None).cast("string").alias("continent"), "*")
    return counted.groupBy("continent").agg(*stats).unionByName(overall)


SMOKING_DEATH_CORRELATION_SQL = f"""
WITH per AS (
  SELECT d.location, MAX(d.continent) AS continent,
         MAX(({_DEC.format(c='v.male_smokers')}) + ({_DEC.format(c='v.female_smokers')})) AS x,
         MAX(CAST({_DEC.format(c='d.total_deaths')} AS DOUBLE) / NULLIF(d.population, 0) * 100) AS y
  FROM death_panel d JOIN vaccination_panel v ON d.location = v.location AND d.date = v.date
  WHERE d.continent IS NOT NULL GROUP BY d.location),
c AS (SELECT * FROM per WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT continent, COUNT(*) AS countries,
       CASE WHEN COUNT(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM c GROUP BY continent
UNION ALL
SELECT NULL, COUNT(*),
       CASE WHEN COUNT(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END
FROM c
"""


# Days after the first doses at which rollout coverage is read.
ROLLOUT_HORIZONS = (30, 90, 180)


def first_vaccination_day(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Per country, the first day with doses and the coverage 30, 90 and 180 days on.

    Days are those present in both panels (country rows).  Coverage is the
    cumulative doses through the day per 100 people, as in the coverage
    report.  ``coverage_<n>`` is read on the last joined day on or before the
    first day plus ``n`` days, and is NULL when the country's joined days end
    before that target.  Countries without a day of positive doses are left
    out.

    Each panel is reduced to one row per country-day before anything is
    joined, and the running dose total never builds the joined pairs.  The
    as-of lookup of each target adds three rows per country to its day rows
    and carries the last day's coverage forward with an ordered window, so no
    day is paired with a target; a window holds one country's days only.
    """
    country_days = countries(deaths).groupBy("location", "date").agg(F.max("population").alias("population"))
    doses = vaccinations.groupBy("location", "date").agg(F.max(whole_number("new_vaccinations")).alias("doses"))
    totals = running_total_over_pairs(
        countries(deaths),
        vaccinations,
        ["location"],
        "date",
        right_measures={"__rolling": whole_number("new_vaccinations")},
    )
    daily = (
        totals.join(country_days, ["location", "date"])
        .join(doses, ["location", "date"])
        .select(
            "location",
            calendar_date("date").alias("day"),
            "doses",
            safe_ratio("__rolling", "population", 100).alias("coverage"),
        )
    )
    starts = daily.groupBy("location").agg(
        F.min(F.when(F.col("doses") > 0, F.col("day"))).alias("first_vaccination_day"),
        F.max("day").alias("__last_day"),
    ).filter(F.col("first_vaccination_day").isNotNull())

    targets = starts.select(
        "location",
        "first_vaccination_day",
        "__last_day",
        F.explode(F.array(*[F.lit(n) for n in ROLLOUT_HORIZONS])).alias("__horizon"),
    ).withColumn("day", F.date_add("first_vaccination_day", F.col("__horizon")))
    day_rows = daily.select("location", "day", F.lit(None).cast("int").alias("__horizon"), "coverage")
    target_rows = targets.select("location", "day", "__horizon", F.lit(None).cast("double").alias("coverage"))
    # Day rows sort before target rows of the same day, so a target sees that day.
    w = (
        Window.partitionBy("location")
        .orderBy(F.col("day"), F.col("__horizon").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    seen = day_rows.unionByName(target_rows).withColumn(
        "__as_of",
        F.last(F.when(F.col("__horizon").isNull(), F.struct("coverage")), ignorenulls=True).over(w),
    )
    read = seen.filter(F.col("__horizon").isNotNull()).join(
        targets.select("location", "__horizon", "first_vaccination_day", "__last_day"), ["location", "__horizon"]
    )
    value = F.when(F.col("day") <= F.col("__last_day"), F.col("__as_of.coverage"))
    return read.groupBy("location", "first_vaccination_day").agg(
        *[F.max(F.when(F.col("__horizon") == n, value)).alias(f"coverage_{n}") for n in ROLLOUT_HORIZONS]
    )


FIRST_VACCINATION_DAY_SQL = f"""
WITH pairs AS (
  SELECT d.location, d.date, d.population, {_WHOLE.format(c='v.new_vaccinations')} AS doses
  FROM death_panel d JOIN vaccination_panel v ON d.location = v.location AND d.date = v.date
  WHERE d.continent IS NOT NULL),
rolled AS (
  SELECT location, date, population, doses,
         SUM(doses) OVER (PARTITION BY location ORDER BY date) AS rolling FROM pairs),
daily AS (
  SELECT location, CAST(date AS DATE) AS day, MAX(doses) AS doses,
         MAX(CAST(rolling AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100) AS coverage
  FROM rolled GROUP BY 1, 2),
starts AS (
  SELECT location, MIN(CASE WHEN doses > 0 THEN day END) AS first_vaccination_day, MAX(day) AS last_day
  FROM daily GROUP BY 1 HAVING MIN(CASE WHEN doses > 0 THEN day END) IS NOT NULL),
targets AS (
  SELECT s.location, s.first_vaccination_day, s.last_day, h.n,
         CAST(s.first_vaccination_day + h.n * INTERVAL 1 DAY AS DATE) AS target
  FROM starts s, (VALUES {", ".join(f"({n})" for n in ROLLOUT_HORIZONS)}) h(n)),
read AS (
  SELECT t.location, t.first_vaccination_day, t.n,
         CASE WHEN t.target <= t.last_day THEN d.coverage END AS coverage
  FROM targets t ASOF LEFT JOIN daily d ON t.location = d.location AND t.target >= d.day)
SELECT location, first_vaccination_day,
       {", ".join(f"MAX(CASE WHEN n = {n} THEN coverage END) AS coverage_{n}" for n in ROLLOUT_HORIZONS)}
FROM read GROUP BY 1, 2
"""


def weekly_vaccination_pace(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Per country and week (starting Monday): doses given over the days
    present in both panels, the previous calendar week's doses and the change.

    Each panel first keeps one row per location-day (rows sharing one are
    copies), so a repeated export does not count twice.  ``previous_doses`` is NULL when the week before has no
    joined day.  The ordered window holds one country's weeks only.
    """
    d = distinct_days(countries(deaths).select("location", "date"))
    v = distinct_days(vaccinations.select("location", "date", "new_vaccinations"))
    days = d.join(v, ["location", "date"]).withColumn("week_start", week_start("date"))
    weeks = days.groupBy("location", "week_start").agg(
        F.sum(whole_number("new_vaccinations")).alias("doses"), F.count(F.lit(1)).alias("days")
    )
    w = Window.partitionBy("location").orderBy("week_start")
    follows = F.datediff(F.col("week_start"), F.lag("week_start").over(w)) == 7
    previous = F.when(follows, F.lag("doses").over(w))
    return weeks.select(
        "location",
        "week_start",
        "days",
        "doses",
        previous.alias("previous_doses"),
        (F.col("doses") - previous).alias("change"),
    )


WEEKLY_VACCINATION_PACE_SQL = f"""
WITH days AS (
  SELECT d.location, d.date, v.new_vaccinations
  FROM (SELECT DISTINCT location, date FROM death_panel WHERE continent IS NOT NULL) d
  JOIN (SELECT DISTINCT location, date, new_vaccinations FROM vaccination_panel) v
    ON d.location = v.location AND d.date = v.date),
weeks AS (
  SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start, COUNT(*) AS days,
         CAST(SUM({_WHOLE.format(c='new_vaccinations')}) AS BIGINT) AS doses
  FROM days GROUP BY 1, 2)
SELECT w.location, w.week_start, w.days, w.doses, p.doses AS previous_doses, w.doses - p.doses AS change
FROM weeks w LEFT JOIN weeks p ON p.location = w.location AND p.week_start = w.week_start - INTERVAL 7 DAY
"""
