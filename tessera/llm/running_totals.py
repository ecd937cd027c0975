"""Running totals over a whole table in a global order, without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def with_running_total(rows: DataFrame, order: list[str], value: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over all rows up to and with this one in ``order``.

    Rows are dealt to ordered ranges and stored by ``checkpoint()``, so that the ranges
    stay as they are.  Each range sums its own rows, and the sums of the ranges before it
    (one small row per range) are added.  Rows with equal keys follow each other in any
    order; give ``order`` enough columns to tell rows apart.  An empty table stays empty.
    """
    checkpoint_root(rows.sparkSession)
    ranged = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("_range").agg(F.sum(value).alias("_sum"))
              .select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.join(F.broadcast(starts), "_range")
            .withColumn(total, F.sum(value).over(inside) + F.col("_before"))
            .drop("_range", "_before"))
