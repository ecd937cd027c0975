"""Exact medians of groups of any size.

Collecting a group's values in one task fails once a single group holds a large share of the
rows.  Here equal values are counted first, and the counts are dealt to ranges ordered by
group and value.  The sizes of the ranges tell in which of them a group's middle lies; only
those are searched, each by its own task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def value_spread(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys`` with ``n``, ``lowest``, ``median`` and ``highest`` of their non-NULL values.

    The median of an even number of values is the mean of the two in the middle.  Rows with
    a NULL key are left out.
    """
    checkpoint_root(df.sparkSession)
    present = df.dropna(subset=[*keys, value]).groupBy(*keys, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_times"))
    # stored, so that both readers below see the same ranges
    ranged = present.repartitionByRange(*keys, "_value").withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy(*keys, "_range").agg(
        F.sum("_times").alias("_size"), F.min("_value").alias("_low"), F.max("_value").alias("_high"))
    group = Window.partitionBy(*keys)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        *keys, "_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"), "_size",
        F.sum("_size").over(group).alias("n"), F.min("_low").over(group).alias("lowest"), F.max("_high").over(group).alias("highest"))
    lower, upper = F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)
    middle = sizes.where((F.col("_before") <= upper) & (F.col("_before") + F.col("_size") > lower)).drop("_size")
    upto = Window.partitionBy(*keys, "_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ranged.join(middle, [*keys, "_range"]).withColumn("_end", F.col("_before") + F.sum("_times").over(upto))

    def at(place):
        return F.max(F.when((F.col("_end") - F.col("_times") <= place) & (place < F.col("_end")), F.col("_value")))

    return placed.groupBy(*keys, "n", "lowest", "highest").agg(((at(lower) + at(upper)) / 2).alias("median")).select(
        *keys, "n", "lowest", "median", "highest")
