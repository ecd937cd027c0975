"""Property-sales cleaning: hand cases, reference SQL on DuckDB and properties."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import data_dir, duckdb_rows, same_rows
from tessera.plans import housing
from tessera.plans.reference_sql import reference_sql
from tessera.sources.tables import SCHEMAS, read_table

HOUSING_SQL = [
    "standardize_sale_date", "sales_by_parcel", "fill_candidates", "fill_property_address",
    "split_property_address", "split_owner_address", "sold_as_vacant_counts", "recode_sold_as_vacant",
    "recoded_vacant_counts", "deduplicate_sales", "duplicate_sales", "drop_unused_columns", "clean_housing", "parcel_sale_history",
    "city_price_trend", "parcel_address_conflicts",
]


def sales(spark, rows):
    cols = SCHEMAS["housing"].fieldNames()
    base = dict.fromkeys(cols)
    return spark.createDataFrame([tuple(dict(base, **r)[c] for c in cols) for r in rows], SCHEMAS["housing"])


def hand_sales(spark):
    t0 = dt.datetime(2020, 5, 1)
    t9 = dt.datetime(2020, 5, 1, 9)
    spec = [
        (1, "A", "1 Elm St, Alton", t0, "L1"), (2, "A", None, t9, "L1"), (3, "A", "2 Oak Ln, Alton", t0, "L1"),
        (4, "B", None, t0, None), (5, "B", None, t0, None), (6, None, "3 Ash Rd, Alton", t0, "L2"),
        (7, None, None, t0, "L2"),
    ]
    return sales(spark, [dict(unique_id=u, parcel_id=p, property_address=a, sale_date=t, sale_price=100.0,
                              legal_reference=ref) for u, p, a, t, ref in spec])


def test_fill_and_deduplicate_hand_case(spark):
    df = hand_sales(spark)
    filled = {r.unique_id: r.property_address for r in housing.fill_property_address(df).collect()}
    assert filled == {1: "1 Elm St, Alton", 2: "1 Elm St, Alton", 3: "2 Oak Ln, Alton", 4: None, 5: None,
                      6: "3 Ash Rd, Alton", 7: None}
    pairs = sorted((r.unique_id, r.donor_unique_id) for r in housing.fill_candidates(df).collect())
    assert pairs == [(2, 1), (2, 3), (4, 5), (5, 4)]
    survivors = {r.unique_id for r in housing.deduplicate_sales(
        housing.fill_property_address(housing.standardize_sale_date(df))).collect()}
    assert survivors == {1, 3, 4, 6, 7}


def test_recode_hand_cases(spark):
    df = sales(spark, [dict(unique_id=i, sold_as_vacant=v) for i, v in
                       enumerate(["N", "y ", "maybe", "YES", "no", " Y", None, "Y", "n  "])])
    got = [r.sold_as_vacant for r in housing.recode_sold_as_vacant(df).orderBy("unique_id").collect()]
    assert got == ["No", "Yes", "maybe", "YES", "no", " Y", None, "Yes", "No"]


def test_value_counts_counts_null_group_as_zero(spark):
    df = sales(spark, [dict(unique_id=i, sold_as_vacant=v) for i, v in enumerate(["No", "No", None, "Yes"])])
    assert [tuple(r) for r in housing.sold_as_vacant_counts(df).collect()] == [(None, 0), ("Yes", 1), ("No", 2)]


def test_steps_are_idempotent(spark, sf001):
    df = read_table(spark, sf001, "housing")
    for step in (housing.fill_property_address, housing.recode_sold_as_vacant, housing.deduplicate_sales,
                 housing.standardize_sale_date):
        once = sorted(map(tuple, step(df).collect()), key=repr)
        twice = sorted(map(tuple, step(step(df)).collect()), key=repr)
        assert once == twice, step.__name__


def test_kept_and_removed_rows_make_the_input(spark, odd):
    df = read_table(spark, odd, "housing")
    kept = {r.unique_id for r in housing.deduplicate_sales(df).collect()}
    removed = [r.unique_id for r in housing.duplicate_sales(df).collect()]
    assert not kept & set(removed)
    assert len(removed) == len(set(removed))
    assert kept | set(removed) == {r.unique_id for r in df.collect()}
    assert housing.duplicate_sales(housing.deduplicate_sales(df)).count() == 0


def test_duplicate_sales_sorted_by_address_nulls_first(spark, odd):
    rows = housing.duplicate_sales_job(spark, odd).collect()
    keys = [(r.property_address is not None, r.property_address or "") for r in rows]
    assert keys == sorted(keys)


def test_clean_housing_writes_new_table_and_recodes(spark, sf001):
    before = read_table(spark, sf001, "housing").count()
    clean = housing.clean_housing_job(spark, sf001)
    assert clean.where(F.col("sold_as_vacant").isin("Y", "N")).count() == 0
    assert clean.columns == [
        "unique_id", "parcel_id", "land_use", "sale_price", "legal_reference", "sold_as_vacant", "owner_name",
        "acreage", "sale_date_converted", "property_split_address", "property_split_city",
        "owner_split_address", "owner_split_city", "owner_split_state"]
    assert read_table(spark, sf001, "housing").count() == before


def test_fill_shuffles_only_rows_needing_a_fill(spark, sf001):
    plan = housing.fill_property_address_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_deduplicate_uses_an_aggregate_not_a_window(spark, sf001):
    plan = housing.deduplicate_sales_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


@pytest.mark.parametrize("rows_per_task", [1, 2, 3, 1000])
def test_numbering_of_sliced_groups_matches_a_window(spark, rows_per_task):
    from pyspark.sql import Window

    # Invented rows: one crowded key (with a NULL key column), a few small groups and singles.
    rows = [dict(unique_id=i * 7 % 101, parcel_id=None, property_address="A", sale_price=1.0) for i in range(40)]
    rows += [dict(unique_id=200 + i, parcel_id="P", property_address="B" if i % 3 else None, sale_price=2.0)
             for i in range(9)]
    rows += [dict(unique_id=300 + i, parcel_id=f"S{i}", property_address="C", sale_price=3.0) for i in range(5)]
    # Two groups whose key hashes are equal, because a NULL key column adds nothing to the hash.
    rows += [dict(unique_id=400 + i, parcel_id="X", property_address=None) for i in range(3)]
    rows += [dict(unique_id=500 + i, parcel_id=None, property_address="X") for i in range(4)]
    # A crowded group whose ids are bunched at one end of its range.
    rows += [dict(unique_id=600 + i, parcel_id="U", property_address="D") for i in range(20)]
    rows += [dict(unique_id=10**12, parcel_id="U", property_address="D")]
    df = sales(spark, rows)
    keys = list(housing.DUPLICATE_KEYS)
    plain = (df.withColumn("row_num", F.row_number().over(Window.partitionBy(*keys).orderBy("unique_id")))
             .where("row_num > 1"))
    got = housing.duplicate_rows(df, rows_per_task=rows_per_task)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))


@pytest.mark.parametrize("rows_per_task", [2, 50, 10**9])
def test_salted_fill_candidates_match_the_plain_pairs(spark, rows_per_task):
    df = read_table(spark, data_dir("odd"), "housing")
    plain = duckdb_rows(reference_sql("fill_candidates"), data_dir("odd"))
    got = [tuple(r) for r in housing.fill_candidates(df, rows_per_task=rows_per_task).collect()]
    ok, msg = same_rows(got, plain)
    assert ok, msg


def test_salted_join_spreads_a_hot_key(spark):
    from tessera.operators.skew import salted_join

    # Invented rows: key 'hot' has 1000 rows on the big side, three on the small side.
    big = spark.createDataFrame([("hot" if i < 1000 else f"k{i}", i) for i in range(1100)], "k string, b long")
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("hot", 3), ("k1050", 4), ("none", 5)], "k string, a long")
    joined = salted_join(small, big, "k", spread_by="b", rows_per_task=100)
    assert joined.count() == 3 * 1000 + 1
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        per_task = joined.select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert max(r[1] for r in per_task) < 3 * 1000


def test_opt_in_address_variants(spark):
    df = sales(spark, [dict(unique_id=1, property_address="1 Elm St, Alton", owner_address="1 ST. ANN RD, ALTON, TN")])
    trimmed = housing.split_property_address(df, trim=True).first()
    assert (trimmed.property_split_address, trimmed.property_split_city) == ("1 Elm St", "Alton")
    whole = housing.split_owner_address(df, commas_only=True).first()
    assert (whole.owner_split_address, whole.owner_split_city, whole.owner_split_state) == ("1 ST. ANN RD", " ALTON", " TN")


def test_parcel_sale_history_hand_case(spark):
    spec = [
        (1, "A", "1 Elm St, Alton", dt.datetime(2019, 3, 1), 100.0, "L1"),
        (2, "A", "1 Elm St, Alton", dt.datetime(2021, 6, 1), 250.0, "L2"),
        (3, "A", "1 Elm St, Alton", dt.datetime(2021, 6, 1, 15), 300.0, "L3"),
        (4, "A", "1 Elm St, Alton", None, 999.0, "L4"),
        (5, "A", "1 Elm St, Alton", dt.datetime(2019, 3, 1), 100.0, "L1"),
        (6, "B", None, None, 50.0, None),
        (7, None, "3 Ash Rd, Alton", dt.datetime(2020, 1, 1), 10.0, "L5"),
    ]
    df = sales(spark, [dict(unique_id=u, parcel_id=p, property_address=a, sale_date=t, sale_price=price,
                            legal_reference=ref) for u, p, a, t, price, ref in spec])
    rows = [tuple(r) for r in housing.parcel_sale_history(housing.clean_housing(df)).collect()]
    # Sale 5 repeats sale 1 and is removed; sales 2 and 3 share a day, so the higher id is last.
    assert rows == [
        ("A", 4, dt.date(2019, 3, 1), dt.date(2021, 6, 1), 100.0, 300.0, 200.0),
        ("B", 1, None, None, None, None, None),
    ]


def test_sale_history_reads_only_the_deciding_columns(spark, sf001):
    import re

    plan = housing.parcel_sale_history_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans
    for read in scans:
        cols = {c.split("#")[0] for c in read.split(",")}
        assert cols <= {"unique_id", "parcel_id", "property_address", "sale_price", "sale_date", "legal_reference"}


def test_cleaned_sale_rows_are_the_cleaned_table(spark, odd):
    df = read_table(spark, odd, "housing")
    full = housing.clean_housing(df).select("unique_id", "parcel_id", "sale_price", "sale_date_converted")
    rows = housing.cleaned_sale_rows(df).select("unique_id", "parcel_id", "sale_price", "sale_date_converted")
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)
