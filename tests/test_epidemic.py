"""Epidemic jobs: hand-derived cases, reference SQL on DuckDB, views and plan shape."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows, same_rows
from tessera.plans import epidemic, epidemic_views
from tessera.plans.reference_sql import reference_sql
from tessera.sources.tables import SCHEMAS, conform

EPIDEMIC_SQL = [
    "country_deaths", "country_vaccinations", "case_series", "infection_rate", "death_rate",
    "location_infection_rate", "location_death_rate", "peak_infection", "continent_death_count",
    "daily_totals", "global_totals", "vaccination_rate", "rolling_vaccinations",
    "latest_vaccination_coverage", "epidemic_key_check", "continent_deaths_per_population", "weekly_case_growth",
    "seven_day_incidence", "epidemic_daily_panel",
]


@pytest.mark.parametrize("name", EPIDEMIC_SQL)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    from compare import data_dir

    path = data_dir(folder)
    got = [tuple(r) for r in getattr(epidemic, f"{name}_job")(spark, path).collect()]
    ok, msg = same_rows(got, duckdb_rows(reference_sql(name), path))
    assert ok, msg


def deaths_df(spark, rows):
    cols = ["iso_code", "continent", "location", "date", "population", "total_cases", "new_cases",
            "total_deaths", "new_deaths"]
    full = [dict(zip(cols, [None] * len(cols)), **r) for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], SCHEMAS["deaths"])


def vacc_df(spark, rows):
    cols = ["iso_code", "continent", "location", "date", "new_vaccinations", "total_vaccinations", "people_vaccinated"]
    full = [dict(zip(cols, [None] * len(cols)), **r) for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], SCHEMAS["vaccinations"])


def day(n):
    return dt.date(2021, 1, n)


def test_running_total_hand_case(spark):
    deaths = deaths_df(spark, [dict(continent="Europe", location="L", date=day(d), population=100.0) for d in (1, 2, 3, 5)])
    vacc = vacc_df(spark, [
        dict(location="L", date=day(1), new_vaccinations=None),
        dict(location="L", date=day(2), new_vaccinations="10"),
        dict(location="L", date=day(3), new_vaccinations=None),
        dict(location="L", date=day(4), new_vaccinations="99"),
        dict(location="L", date=day(5), new_vaccinations="5"),
        dict(location="L", date=day(5), new_vaccinations="7"),
    ])
    rows = sorted((r.date.day, r.new_vaccinations, r.people_vaccinated_by_date, r.vac_per)
                  for r in epidemic.rolling_vaccinations(deaths, vacc).collect())
    assert rows == [(1, None, None, None), (2, "10", 10, 0.1), (3, None, 10, 0.1),
                    (5, "5", 22, 0.22), (5, "7", 22, 0.22)]


def test_repeated_death_rows_multiply_pairs(spark):
    deaths = deaths_df(spark, [dict(continent="Asia", location="L", date=day(1), population=10.0)] * 2)
    vacc = vacc_df(spark, [dict(location="L", date=day(1), new_vaccinations="3")])
    totals = [r.people_vaccinated_by_date for r in epidemic.rolling_vaccinations(deaths, vacc).collect()]
    assert totals == [6, 6]


def test_continent_max_compares_numbers(spark):
    deaths = deaths_df(spark, [
        dict(continent="Europe", location="A", date=day(1), total_deaths="9"),
        dict(continent="Europe", location="B", date=day(1), total_deaths="10"),
        dict(continent=None, location="World", date=day(1), total_deaths="99"),
    ])
    assert [tuple(r) for r in epidemic.continent_death_count(deaths).collect()] == [("Europe", 10)]


def test_world_totals_and_view_percentages(spark):
    deaths = deaths_df(spark, [
        dict(continent="Asia", location="A", date=day(1), new_cases=10.0, new_deaths="1"),
        dict(continent="Asia", location="B", date=day(1), new_cases=30.0, new_deaths="9"),
        dict(continent=None, location="World", date=day(1), new_cases=40.0, new_deaths="10"),
        dict(continent="Asia", location="A", date=day(2), new_cases=0.0, new_deaths="2"),
    ])
    daily = [tuple(r) for r in epidemic.daily_totals(deaths).collect()]
    assert daily == [(day(1), 40.0, 10, 0.25), (day(2), 0.0, 2, None)]
    view = {r.date: r.daily_death_rate for r in epidemic.world_daily_totals(deaths, 100.0).collect()}
    assert view[day(1)] == 25.0
    assert [tuple(r) for r in epidemic.global_totals(deaths).collect()] == [(40.0, 12, 0.3)]


def test_global_totals_of_empty_input_is_one_null_row(spark):
    deaths = deaths_df(spark, [dict(continent=None, location="World", date=day(1), new_cases=1.0)])
    assert [tuple(r) for r in epidemic.global_totals(deaths).collect()] == [(None, None, None)]
    assert epidemic.daily_totals(deaths).count() == 0


def test_key_check_flags_identical_and_revised_copies(spark):
    deaths = deaths_df(spark, [
        dict(continent="Asia", location="A", date=day(1), total_cases=1.0),
        dict(continent="Asia", location="A", date=day(1), total_cases=1.0),
        dict(continent="Asia", location="B", date=day(1), total_cases=1.0),
        dict(continent="Asia", location="B", date=day(1), total_cases=2.0),
        dict(continent="Asia", location="C", date=day(1)),
    ])
    vacc = vacc_df(spark, [dict(location="A", date=day(1))])
    got = sorted(tuple(r) for r in epidemic.epidemic_key_check(deaths, vacc).collect())
    assert got == [("deaths", "A", day(1), 2, True), ("deaths", "B", day(1), 2, False)]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from tessera.sources.tables import read_table

    d = read_table(spark, sf001, "deaths")
    v = read_table(spark, sf001, "vaccinations")
    base = sorted(map(tuple, epidemic.rolling_vaccinations(d, v).collect()), key=repr)
    shuffled = sorted(map(tuple, epidemic.rolling_vaccinations(d.repartition(7), v.repartition(3, "date")).collect()), key=repr)
    assert base == shuffled


def test_last_running_total_equals_location_sum(spark, sf001):
    from tessera.functions.numbers import int32_text
    from tessera.sources.tables import read_table

    d = read_table(spark, sf001, "deaths")
    v = read_table(spark, sf001, "vaccinations")
    latest = {r.location: r.people_vaccinated_by_date for r in epidemic.latest_vaccination_coverage(d, v).collect()}
    pairs = d.where(F.col("continent").isNotNull()).join(v.select("location", "date", "new_vaccinations"), ["location", "date"])
    sums = {r[0]: r[1] for r in pairs.groupBy("location").agg(F.sum(int32_text("new_vaccinations"))).collect()}
    assert latest == sums


def test_sorted_outputs_are_sorted(spark, sf001):
    rows = epidemic.country_deaths_job(spark, sf001).select("location", "date").collect()
    assert [tuple(r) for r in rows] == sorted(tuple(r) for r in rows)
    peaks = [r.highest_infection_percentage for r in epidemic.peak_infection_job(spark, sf001).collect()]
    non_null = [p for p in peaks if p is not None]
    assert non_null == sorted(non_null, reverse=True) and peaks[: len(non_null)] == non_null


def test_views_are_readable_by_name(spark, sf001):
    counts = {r.view_name: r.row_count for r in epidemic_views.publish_epidemic_views_job(spark, sf001).collect()}
    assert set(counts) == set(epidemic_views.VIEW_NAMES)
    for name in epidemic_views.VIEW_NAMES:
        assert spark.table(name).count() == counts[name]
    assert counts["percent_people_vaccinated"] == epidemic.rolling_vaccinations_job(spark, sf001).count()
    assert counts["global_total_number"] == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sql_views_equal_dataframe_definitions(spark, folder):
    from compare import data_dir
    from tessera.sources.tables import read_table

    path = data_dir(folder)
    defs = epidemic.view_definitions(read_table(spark, path, "deaths"), read_table(spark, path, "vaccinations"))
    epidemic_views.register_source_views(spark, path)
    for name in epidemic_views.VIEW_NAMES:
        got = [tuple(r) for r in epidemic_views.publish_view(spark, name).collect()]
        ok, msg = same_rows(got, [tuple(r) for r in defs[name].collect()])
        assert ok, f"{name}: {msg}"


def test_views_show_later_rows(spark, sf001, work_dir):
    from tessera.sources.tables import read_table

    deaths = read_table(spark, sf001, "deaths")
    deaths.write.parquet(f"{work_dir}/deaths.parquet")
    read_table(spark, sf001, "vaccinations").write.parquet(f"{work_dir}/vaccinations.parquet")
    before = {r.view_name: r.row_count for r in epidemic_views.publish_epidemic_views(spark, work_dir).collect()}
    deaths.where(F.col("location") == "Port Aster").write.mode("append").parquet(f"{work_dir}/deaths.parquet")
    assert spark.table("hk_death_rate").count() == 2 * before["hk_death_rate"]
    assert spark.table("global_death_rate").count() == before["global_death_rate"] + before["hk_death_rate"]


def test_view_rates_are_percentages(spark, sf001):
    view = epidemic_views.view_global_death_rate_job(spark, sf001)
    plain = epidemic.death_rate_job(spark, sf001)
    a = sorted((r.location, r.date, r.total_deaths, r.death_rate) for r in view.collect() if r.death_rate is not None)
    b = sorted((r.location, r.date, r.total_deaths, r.death_rate * 100) for r in plain.collect() if r.death_rate is not None)
    assert a == b


def test_staged_table_types(spark, sf001):
    staged = epidemic.staged_vaccinations_job(spark, sf001)
    assert staged.schema.simpleString() == (
        "struct<continent:string,location:string,date:timestamp_ntz,population:decimal(18,0),"
        "new_vaccination:decimal(18,0),people_vaccinated_by_date:decimal(18,0),vac_per:decimal(37,19)>"
    )
    assert staged.count() == epidemic.rolling_vaccinations_job(spark, sf001).count()


def test_conform_trims_names_and_casts(spark):
    raw = spark.createDataFrame([("1", "x")], "`unique_id ` string, parcel_id string")
    out = conform(raw, SCHEMAS["housing"])
    assert out.schema["unique_id"].dataType.simpleString() == "bigint"
    assert out.first().unique_id == 1


def test_world_filter_reaches_the_scan(spark, sf001):
    plan = epidemic.country_deaths_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(continent)" in plan


def test_weekly_growth_hand_case(spark):
    # 2021-01-04 is a Monday; the week of 2021-01-18 has no reports.
    deaths = deaths_df(spark, [
        dict(continent="Asia", location="L", date=dt.date(2021, 1, 4), new_cases=10.0),
        dict(continent="Asia", location="L", date=dt.date(2021, 1, 10), new_cases=10.0),
        dict(continent="Asia", location="L", date=dt.date(2021, 1, 11), new_cases=30.0),
        dict(continent="Asia", location="L", date=dt.date(2021, 1, 25), new_cases=5.0),
        dict(continent="Asia", location="L", date=dt.date(2021, 2, 1), new_cases=0.0),
        dict(continent="Asia", location="L", date=dt.date(2021, 2, 8), new_cases=4.0),
        dict(continent="Asia", location="L", date=None, new_cases=99.0),
        dict(continent=None, location="World", date=dt.date(2021, 1, 4), new_cases=1.0),
    ])
    rows = [(r.week_start.isoformat(), r.reports, r.new_cases, r.previous_week_cases, r.growth)
            for r in epidemic.weekly_case_growth(deaths).collect()]
    assert rows == [
        ("2021-01-04", 2, 20.0, None, None),
        ("2021-01-11", 1, 30.0, 20.0, 0.5),
        ("2021-01-25", 1, 5.0, None, None),
        ("2021-02-01", 1, 0.0, 5.0, -1.0),
        ("2021-02-08", 1, 4.0, 0.0, None),
    ]


def test_weekly_growth_reads_four_columns_and_pushes_filters(spark, sf001):
    plan = epidemic.weekly_case_growth_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in read.split(",")) == ["continent", "date", "location", "new_cases"]
    assert "IsNotNull(continent)" in plan and "IsNotNull(date)" in plan
