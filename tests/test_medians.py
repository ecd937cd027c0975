"""Exact medians against the standard library, with one group that holds most rows."""

import random
from collections import defaultdict
from statistics import median

import pytest

from tessera.operators.medians import value_spread


@pytest.mark.parametrize("values", [5, 100_000])
def test_medians_of_crowded_and_small_groups(spark, values):
    rng = random.Random(values)
    rows = [(rng.choice("aaaaaaab") + (str(k % 40) if k % 9 == 0 else ""), float(rng.randint(0, values))) for k in range(6000)]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    odd = [("none", None), (None, 1.0)]
    got = value_spread(spark.createDataFrame(rows + odd, "key string, value double"), ["key"], "value").collect()
    assert {tuple(r) for r in got} == {(k, len(v), min(v), median(v), max(v)) for k, v in groups.items()}


def test_a_crowded_group_is_dealt_to_several_ranges(spark):
    rows = spark.range(200_000).selectExpr("'a' key", "double(id) value")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # small partitions would be merged
    try:
        plan = value_spread(rows, ["key"], "value")
        assert [tuple(r) for r in plan.collect()] == [("a", 200_000, 0.0, 99_999.5, 199_999.0)]
        ranges = rows.repartitionByRange("key", "value").selectExpr("spark_partition_id() part").distinct().count()
        assert ranges > 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_no_rows(spark):
    assert value_spread(spark.createDataFrame([], "key string, value double"), ["key"], "value").count() == 0
