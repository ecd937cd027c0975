"""The nine published epidemic views, as Spark SQL views over the report folders.

Views are stored as SQL text, so Spark resolves them again at every read: files added
to the report folders after publishing show through, which a view registered from a
DataFrame (whose file listing is fixed when it is created) would not do.

The SQL states the same computations as the DataFrame functions in ``epidemic``; the
test suite checks that both give the same rows.  Rates are percentages (x100 after the
division, or after the maximum).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import DECIMAL_NUMBER, WHOLE_NUMBER
from ..sources.tables import SCHEMAS, table_path

SOURCE_VIEWS = {"deaths": "epidemic_deaths", "vaccinations": "epidemic_vaccinations"}
VIEW_NAMES = (
    "percent_people_vaccinated", "global_numbers_by_date", "global_total_number",
    "continent_death_count", "country_infection_rate", "global_infection_rate",
    "global_death_rate", "hk_infection_rate", "hk_death_rate",
)


def _int32(c: str) -> str:
    return f"CASE WHEN trim({c}) RLIKE r'{WHOLE_NUMBER}' THEN try_cast(trim({c}) AS INT) END"


def _num(c: str) -> str:
    return f"CASE WHEN trim({c}) RLIKE r'{DECIMAL_NUMBER}' THEN try_cast(trim({c}) AS DOUBLE) END"


def _ratio(a: str, b: str) -> str:
    return f"try_divide(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE))"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def view_sql(name: str, pattern: str = "port aster") -> str:
    d, v = SOURCE_VIEWS["deaths"], SOURCE_VIEWS["vaccinations"]
    died = f"CAST(sum({_int32('new_deaths')}) AS BIGINT)"
    world = (f"sum(new_cases) AS daily_total_cases, {died} AS daily_total_deaths, "
             f"{_ratio(died, 'sum(new_cases)')} * 100 AS daily_death_rate")
    infection = (f"SELECT location, date, total_cases, population, "
                 f"{_ratio('total_cases', 'population')} * 100 AS infection_percentage FROM {d}")
    death = (f"SELECT location, date, total_cases, total_deaths, "
             f"{_ratio(_num('total_deaths'), 'total_cases')} * 100 AS death_rate FROM {d}")
    matching = f" WHERE location ILIKE {_literal(pattern)}"
    return {
        "percent_people_vaccinated": f"""
            WITH d AS (SELECT continent, location, date, population FROM {d} WHERE continent IS NOT NULL),
            v AS (SELECT location, date, new_vaccinations FROM {v}),
            days AS (
              SELECT dc.location, dc.date, dc.n * vs.doses AS day_doses
              FROM (SELECT location, date, count(1) AS n FROM d GROUP BY location, date) dc
              JOIN (SELECT location, date, sum({_int32('new_vaccinations')}) AS doses FROM v GROUP BY location, date) vs
                ON dc.location = vs.location AND dc.date = vs.date),
            totals AS (
              SELECT location, date,
                     CAST(sum(day_doses) OVER (PARTITION BY location ORDER BY date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS people_vaccinated_by_date
              FROM days)
            SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations, t.people_vaccinated_by_date
            FROM d JOIN v ON d.location = v.location AND d.date = v.date
            JOIN totals t ON d.location = t.location AND d.date = t.date""",
        "global_numbers_by_date": f"SELECT date, {world} FROM {d} WHERE continent IS NOT NULL GROUP BY date",
        "global_total_number": f"SELECT {world} FROM {d} WHERE continent IS NOT NULL",
        "continent_death_count": (f"SELECT continent, max({_int32('total_deaths')}) AS total_death_count "
                                  f"FROM {d} WHERE continent IS NOT NULL GROUP BY continent"),
        "country_infection_rate": (f"SELECT location, population, max(total_cases) AS highest_infection_count, "
                                   f"max({_ratio('total_cases', 'population')}) * 100 AS highest_infection_percentage "
                                   f"FROM {d} GROUP BY location, population"),
        "global_infection_rate": infection,
        "global_death_rate": death,
        "hk_infection_rate": infection + matching,
        "hk_death_rate": death + matching,
    }[name]


def register_source_views(spark: SparkSession, data_dir: str) -> None:
    """Register the report folders as SQL views with the declared column types."""
    for table, view in SOURCE_VIEWS.items():
        path = table_path(data_dir, table)
        present = {c.strip(): c for c in spark.read.parquet(path).columns}
        cols = []
        for f in SCHEMAS[table].fields:
            src = f"`{present[f.name]}`" if f.name in present else "NULL"
            cols.append(f"CAST({src} AS {f.dataType.simpleString()}) AS {f.name}")
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS SELECT {', '.join(cols)} "
                  f"FROM parquet.`{path}`")


def publish_view(spark: SparkSession, name: str, pattern: str = "port aster") -> DataFrame:
    """Register one reporting view under ``name`` and return a read of it by that name."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {view_sql(name, pattern)}")
    return spark.table(name)


def publish_epidemic_views(spark: SparkSession, data_dir: str, pattern: str = "port aster") -> DataFrame:
    """Register the source views and the nine reporting views; report each view's row count now."""
    register_source_views(spark, data_dir)
    counts = None
    for name in VIEW_NAMES:
        one = publish_view(spark, name, pattern).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), "row_count"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


# Jobs over a data folder ------------------------------------------------------------

def publish_epidemic_views_job(spark, data_dir, pattern="port aster"):
    return publish_epidemic_views(spark, data_dir, pattern)


def _view_job(name):
    def job(spark, data_dir, pattern="port aster"):
        register_source_views(spark, data_dir)
        return publish_view(spark, name, pattern)

    job.__name__ = f"view_{name}_job"
    job.__doc__ = f"Register the {name} view over the report folders in ``data_dir`` and read it by name."
    return job


view_percent_people_vaccinated_job = _view_job("percent_people_vaccinated")
view_global_numbers_by_date_job = _view_job("global_numbers_by_date")
view_global_total_number_job = _view_job("global_total_number")
view_continent_death_count_job = _view_job("continent_death_count")
view_country_infection_rate_job = _view_job("country_infection_rate")
view_global_infection_rate_job = _view_job("global_infection_rate")
view_global_death_rate_job = _view_job("global_death_rate")
view_location_infection_rate_job = _view_job("hk_infection_rate")
view_location_death_rate_job = _view_job("hk_death_rate")
