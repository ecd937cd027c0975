"""Epidemic reporting over daily per-location reports.

Inputs are two report tables with one row per (location, day): ``deaths`` (cases,
deaths, population) and ``vaccinations`` (daily doses stored as text).  A NULL
``continent`` marks a pre-aggregated row (world, income groups, continents); sums over
the world leave those rows out, per-location series keep them.

Rates are fractions in the exploration queries and percentages (x100, applied after the
division or after the maximum) in the published views.  Neither table is assumed to be
unique on (location, date): repeated rows count each time and joins multiply them.

Scale notes: every aggregation here is partial-aggregable (sum/max/min/count, and
``max(struct)`` to pick a row), so a location or day holding a large share of rows is
combined map-side before the shuffle.  The running vaccination total is computed on one
row per (location, date) -- the day's contribution of all its joined pairs -- so the
window never buffers repeated rows, and the per-pair rows are joined to those totals
afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import int32_text, int64_text, not_nan, number_text, ratio
from ..sources.tables import read_table

KEY = ["location", "date"]


def _real(df: DataFrame) -> DataFrame:
    return df.where(F.col("continent").isNotNull())


# Exploration queries ---------------------------------------------------------------

def country_deaths(deaths: DataFrame) -> DataFrame:
    """All death reports of real locations (pre-aggregated rows left out), by location and date."""
    return _real(deaths).orderBy("location", "date")


def country_vaccinations(vaccinations: DataFrame) -> DataFrame:
    """All vaccination reports of real locations, by location and date."""
    return _real(vaccinations).orderBy("location", "date")


def case_series(deaths: DataFrame) -> DataFrame:
    """Case, death and population series per location and day, pre-aggregated rows included."""
    return deaths.select("location", "date", "total_cases", "total_deaths", "population").orderBy(*KEY)


def infection_series(deaths: DataFrame, scale: float = 1.0) -> DataFrame:
    """Unsorted infected share of population per report row (x ``scale``)."""
    share = ratio("total_cases", "population")
    return deaths.select(
        "location", "date", "total_cases", "population",
        (share if scale == 1.0 else share * F.lit(scale)).alias("infection_percentage"),
    )


def death_series(deaths: DataFrame, scale: float = 1.0) -> DataFrame:
    """Unsorted deaths as a share of cases per report row (x ``scale``)."""
    share = ratio(number_text("total_deaths"), "total_cases")
    return deaths.select(
        "location", "date", "total_cases", "total_deaths",
        (share if scale == 1.0 else share * F.lit(scale)).alias("death_rate"),
    )


def infection_rate(deaths: DataFrame) -> DataFrame:
    return infection_series(deaths).orderBy(*KEY)


def death_rate(deaths: DataFrame) -> DataFrame:
    return death_series(deaths).orderBy(*KEY)


def matching_location(df: DataFrame, pattern: str) -> DataFrame:
    """Rows whose whole location matches a LIKE pattern, ignoring case."""
    return df.where(F.col("location").ilike(pattern))


def location_infection_rate(deaths: DataFrame, pattern: str) -> DataFrame:
    return infection_series(matching_location(deaths, pattern)).orderBy(*KEY)


def location_death_rate(deaths: DataFrame, pattern: str) -> DataFrame:
    return death_series(matching_location(deaths, pattern)).orderBy(*KEY)


def peak_infection_by_location(deaths: DataFrame, scale: float = 1.0) -> DataFrame:
    """Per (location, population): highest case count and highest infected share (x scale
    after the maximum).  A NULL population is its own group."""
    top_share = F.max(ratio("total_cases", "population"))
    return deaths.groupBy("location", "population").agg(
        F.max("total_cases").alias("highest_infection_count"),
        (top_share if scale == 1.0 else top_share * F.lit(scale)).alias("highest_infection_percentage"),
    )


def peak_infection(deaths: DataFrame) -> DataFrame:
    return peak_infection_by_location(deaths).orderBy(
        F.desc_nulls_last("highest_infection_percentage"), "location", F.asc_nulls_first("population")
    )


def continent_death_counts(deaths: DataFrame) -> DataFrame:
    """Per continent, the largest cumulative death count of any one of its locations."""
    return _real(deaths).groupBy("continent").agg(
        F.max(int32_text("total_deaths")).alias("total_death_count")
    )


def continent_death_count(deaths: DataFrame) -> DataFrame:
    return continent_death_counts(deaths).orderBy(F.desc_nulls_last("total_death_count"), "continent")


def continent_deaths_per_population(deaths: DataFrame) -> DataFrame:
    """Per continent, cumulative deaths relative to population.

    Each real location contributes its largest cumulative death count (strict integer
    reading) and its largest population; a continent sums both over its locations that
    have both, and divides.  Sorted by the share, highest first."""
    per_location = _real(deaths).groupBy("continent", "location").agg(
        F.max(int32_text("total_deaths")).cast("bigint").alias("deaths"),
        F.max("population").alias("population"),
    ).where(F.col("deaths").isNotNull() & F.col("population").isNotNull())
    return (
        per_location.groupBy("continent")
        .agg(F.count(F.lit(1)).alias("locations"), F.sum("deaths").alias("total_deaths"),
             F.sum("population").alias("population"))
        .withColumn("deaths_per_population", ratio("total_deaths", "population"))
        .orderBy(F.desc_nulls_last("deaths_per_population"), "continent")
    )


def weekly_case_growth(deaths: DataFrame) -> DataFrame:
    """Per real location and calendar week (weeks start on Monday): the number of reports,
    new cases summed over them, the sum of the week just before and the week-over-week
    growth (change over the previous sum).  The previous sum is NULL when the location
    has no reports in the week just before; growth is NULL when that sum is NULL or 0.
    Reports without a date belong to no week and are left out.  Sorted by location and week.

    The weekly sums are combined map-side; the look-back then runs on one row per
    (location, week), so a location holding a large share of the reports costs only as
    many rows as it has weeks.
    """
    week = F.date_trunc("week", "date").cast("date").alias("week_start")
    weekly = (
        _real(deaths).where(F.col("date").isNotNull())
        .groupBy("location", week)
        .agg(F.count(F.lit(1)).alias("reports"), F.sum("new_cases").alias("new_cases"))
    )
    back = Window.partitionBy("location").orderBy("week_start")
    adjacent = F.lag("week_start").over(back) == F.date_sub("week_start", 7)
    previous = F.when(adjacent, F.lag("new_cases").over(back))
    return (
        weekly.withColumn("previous_week_cases", previous)
        .withColumn("growth", ratio(F.col("new_cases") - F.col("previous_week_cases"), "previous_week_cases"))
        .orderBy(F.asc_nulls_first("location"), "week_start")
    )


def seven_day_incidence(deaths: DataFrame) -> DataFrame:
    """Per real location and day, the new cases of the last seven calendar days and how many
    that makes per 100,000 people.

    Repeated and revised reports of a day count as one, with the largest value of each
    column.  The sum spans days, not rows, so a missing day adds nothing and moves nothing.
    It runs on one row per day, whatever share of the reports a location holds.
    """
    daily = _real(deaths).where(F.col("date").isNotNull()).groupBy(*KEY).agg(
        F.max(not_nan("new_cases")).alias("new_cases"), F.max(not_nan("population")).alias("population"))
    week = Window.partitionBy("location").orderBy(F.unix_date("date")).rangeBetween(-6, Window.currentRow)
    summed = daily.select(*KEY, "population", F.sum("new_cases").over(week).alias("cases_7d"))
    return summed.withColumn("incidence", ratio(F.col("cases_7d") * 100_000, "population"))


def epidemic_daily_panel(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """One numeric row per location and day that either table reports.

    Every column takes the largest value among the day's rows, so repeated and revised rows
    become one.  Both tables are stacked and grouped once: a day that only one of them has
    stays, with NULL in the other's columns, and no join multiplies rows.  Days without a
    continent in any row are pre-aggregated ones and are left out.
    """
    measures = {"population": not_nan, "total_cases": not_nan, "new_cases": not_nan, "total_deaths": int64_text, "new_deaths": int64_text}
    doses = ("new_vaccinations", "total_vaccinations", "people_vaccinated")
    stacked = deaths.select(*KEY, "continent", *[read(c).alias(c) for c, read in measures.items()]).unionByName(
        vaccinations.select(*KEY, "continent", *[int64_text(c).alias(c) for c in doses]), allowMissingColumns=True)
    return (stacked.groupBy(*KEY).agg(*[F.max(c).alias(c) for c in ("continent", *measures, *doses)])
            .where(F.col("continent").isNotNull()))


def _world_measures(scale: float) -> list:
    cases = F.sum("new_cases")
    died = F.sum(int32_text("new_deaths")).cast("bigint")
    share = ratio(died, cases)
    return [
        cases.alias("daily_total_cases"),
        died.alias("daily_total_deaths"),
        (share if scale == 1.0 else share * F.lit(scale)).alias("daily_death_rate"),
    ]


def world_daily_totals(deaths: DataFrame, scale: float = 1.0) -> DataFrame:
    """Unsorted worldwide new cases, new deaths and death share per day."""
    return _real(deaths).groupBy("date").agg(*_world_measures(scale))


def daily_totals(deaths: DataFrame) -> DataFrame:
    return world_daily_totals(deaths).orderBy("date")


def global_totals(deaths: DataFrame, scale: float = 1.0) -> DataFrame:
    """Worldwide totals over all days as exactly one row."""
    return _real(deaths).agg(*_world_measures(scale))


def vaccination_rate(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Daily new vaccinations as a share of population, every joined pair a row."""
    d = deaths.select("location", "date", "population")
    v = vaccinations.select("location", "date", "new_vaccinations")
    return (
        d.join(v, KEY)
        .select("location", "date", "population", "new_vaccinations",
                ratio(number_text("new_vaccinations"), "population").alias("vaccination_rate"))
        .orderBy(*KEY)
    )


# Running vaccination totals -------------------------------------------------------

def daily_vaccination_totals(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """One row per (location, date) that has joined pairs: the running 64-bit total of
    doses over all kept pairs up to that date, and the largest continent and population
    of its death reports.

    A day contributes (number of its kept death rows) x (sum of its doses), which equals
    summing the doses over every joined pair without building the pairs.
    """
    d = _real(deaths).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.max("continent").alias("continent"),
        F.max("population").alias("population"),
    )
    v = vaccinations.groupBy(*KEY).agg(F.sum(int32_text("new_vaccinations")).alias("doses"))
    days = d.join(v, KEY).select(*KEY, "continent", "population", (F.col("n_reports") * F.col("doses")).alias("day_doses"))
    upto = Window.partitionBy("location").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("people_vaccinated_by_date", F.sum("day_doses").over(upto).cast("bigint"))


def rolling_pairs(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Every joined (death report, vaccination report) pair of a real location with the
    running total of its location at its date (unsorted)."""
    d = _real(deaths).select("continent", "location", "date", "population")
    v = vaccinations.select("location", "date", "new_vaccinations")
    totals = daily_vaccination_totals(deaths, vaccinations).select(*KEY, "people_vaccinated_by_date")
    # The hash in the key makes Spark deal both sides anew, so that it can split a crowded day.
    return (
        d.join(v, KEY).withColumn("_hash", F.xxhash64(*KEY))
        .join(totals.withColumn("_hash", F.xxhash64(*KEY)), [*KEY, "_hash"])
        .select("continent", "location", "date", "population", "new_vaccinations", "people_vaccinated_by_date")
    )


def rolling_vaccinations(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Running vaccination total per location with the share of population reached."""
    return rolling_pairs(deaths, vaccinations).withColumn(
        "vac_per", ratio("people_vaccinated_by_date", "population")
    )


def latest_vaccination_coverage(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Per location: the running total and population share at its latest joined date."""
    days = daily_vaccination_totals(deaths, vaccinations)
    last = days.groupBy("location").agg(
        F.max(F.struct("date", "people_vaccinated_by_date", "continent", "population")).alias("t")
    )
    return last.select(
        "location",
        F.col("t.continent").alias("continent"),
        F.col("t.date").alias("last_date"),
        F.col("t.population").alias("population"),
        F.col("t.people_vaccinated_by_date").alias("people_vaccinated_by_date"),
        ratio("t.people_vaccinated_by_date", "t.population").alias("vac_per"),
    )


# Typed staging table ----------------------------------------------------------------

STAGED_VACCINATIONS_DDL = (
    "continent STRING, location STRING, date TIMESTAMP_NTZ, population DECIMAL(18,0), "
    "new_vaccination DECIMAL(18,0), people_vaccinated_by_date DECIMAL(18,0)"
)


def stage_vaccinations(spark: SparkSession, deaths: DataFrame, vaccinations: DataFrame,
                       table: str, location: str) -> DataFrame:
    """Drop and recreate a typed staging table at ``location``, load the rolling rows into
    it by position (overwriting), read it back and add the population share."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({STAGED_VACCINATIONS_DDL}) USING parquet LOCATION '{location}'")
    rows = rolling_pairs(deaths, vaccinations).select(
        "continent", "location",
        F.col("date").cast("timestamp_ntz"),
        F.col("population").try_cast("decimal(18,0)"),
        number_text("new_vaccinations", "decimal(18,0)"),
        F.col("people_vaccinated_by_date").try_cast("decimal(18,0)"),
    )
    rows.write.insertInto(table, overwrite=True)
    staged = spark.table(table)
    return staged.withColumn("vac_per", F.try_divide("people_vaccinated_by_date", "population"))


# Data checks ------------------------------------------------------------------------

def repeated_keys(df: DataFrame, source: str) -> DataFrame:
    """(location, date) keys occurring more than once, with whether all copies are identical."""
    whole = F.struct(*[F.col(c) for c in df.columns])
    return (
        df.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min(whole).alias("lo"), F.max(whole).alias("hi"))
        .where(F.col("n_rows") > 1)
        .select(F.lit(source).alias("source"), *KEY, "n_rows", F.col("lo").eqNullSafe(F.col("hi")).alias("identical"))
    )


def epidemic_key_check(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Location-days reported more than once in either table, to review before joining."""
    return repeated_keys(deaths, "deaths").unionByName(repeated_keys(vaccinations, "vaccinations"))


# Reporting view contents ----------------------------------------------------------

def view_definitions(deaths: DataFrame, vaccinations: DataFrame, pattern: str = "port aster") -> dict[str, DataFrame]:
    """Contents of the nine reporting views as DataFrames: unsorted, rates as percentages.
    ``epidemic_views`` publishes the same computations as SQL views by name."""
    return {
        "percent_people_vaccinated": rolling_pairs(deaths, vaccinations),
        "global_numbers_by_date": world_daily_totals(deaths, 100.0),
        "global_total_number": global_totals(deaths, 100.0),
        "continent_death_count": continent_death_counts(deaths),
        "country_infection_rate": peak_infection_by_location(deaths, 100.0),
        "global_infection_rate": infection_series(deaths, 100.0),
        "global_death_rate": death_series(deaths, 100.0),
        "hk_infection_rate": infection_series(matching_location(deaths, pattern), 100.0),
        "hk_death_rate": death_series(matching_location(deaths, pattern), 100.0),
    }


# Jobs over a data folder ------------------------------------------------------------

def _d(spark, data_dir):
    return read_table(spark, data_dir, "deaths")


def _dv(spark, data_dir):
    return read_table(spark, data_dir, "deaths"), read_table(spark, data_dir, "vaccinations")


def country_deaths_job(spark, data_dir):
    return country_deaths(_d(spark, data_dir))


def country_vaccinations_job(spark, data_dir):
    return country_vaccinations(read_table(spark, data_dir, "vaccinations"))


def case_series_job(spark, data_dir):
    return case_series(_d(spark, data_dir))


def infection_rate_job(spark, data_dir):
    return infection_rate(_d(spark, data_dir))


def death_rate_job(spark, data_dir):
    return death_rate(_d(spark, data_dir))


def location_infection_rate_job(spark, data_dir, pattern="port aster"):
    return location_infection_rate(_d(spark, data_dir), pattern)


def location_death_rate_job(spark, data_dir, pattern="port aster"):
    return location_death_rate(_d(spark, data_dir), pattern)


def peak_infection_job(spark, data_dir):
    return peak_infection(_d(spark, data_dir))


def continent_death_count_job(spark, data_dir):
    return continent_death_count(_d(spark, data_dir))


def continent_deaths_per_population_job(spark, data_dir):
    return continent_deaths_per_population(_d(spark, data_dir))


def weekly_case_growth_job(spark, data_dir):
    return weekly_case_growth(_d(spark, data_dir))


def seven_day_incidence_job(spark, data_dir):
    return seven_day_incidence(_d(spark, data_dir))


def epidemic_daily_panel_job(spark, data_dir):
    return epidemic_daily_panel(*_dv(spark, data_dir))


def daily_totals_job(spark, data_dir):
    return daily_totals(_d(spark, data_dir))


def global_totals_job(spark, data_dir):
    return global_totals(_d(spark, data_dir))


def vaccination_rate_job(spark, data_dir):
    return vaccination_rate(*_dv(spark, data_dir))


def rolling_vaccinations_job(spark, data_dir):
    return rolling_vaccinations(*_dv(spark, data_dir))


def latest_vaccination_coverage_job(spark, data_dir):
    return latest_vaccination_coverage(*_dv(spark, data_dir))


def epidemic_key_check_job(spark, data_dir):
    return epidemic_key_check(*_dv(spark, data_dir))


def staged_vaccinations_job(spark, data_dir, table="staged_vaccinations"):
    from ..session import new_work_dir

    location = new_work_dir(spark, "staged_vaccinations")
    return stage_vaccinations(spark, *_dv(spark, data_dir), table=table, location=location)
