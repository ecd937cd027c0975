"""Equi-joins that stay balanced when one key holds a large share of the rows.

``salted_join`` finds the hot keys of the big side with a map-side-combined count,
gives each hot key ``ceil(rows / rows_per_task)`` salts, spreads the big side's rows of
that key over the salts (by a hash of a row column) and repeats the small side's rows
of that key once per salt.  Ordinary keys keep salt 0, so their rows are not repeated.

The hot-key table has at most ``total rows / rows_per_task`` rows; it is counted first
and broadcast only when it has at most ``max_hot_keys`` rows; a longer one is joined by
shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
SALTS = "_salts"


def hot_keys(df: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """Keys with more than ``rows_per_task`` rows and the number of salts each needs."""
    return (
        df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > rows_per_task)
        .select(key, F.ceil(F.col("_rows") / F.lit(rows_per_task)).cast("int").alias(SALTS))
    )


def salted_join(small: DataFrame, big: DataFrame, key: str, spread_by: str,
                rows_per_task: int = 1_000_000, max_hot_keys: int = 100_000,
                hot: DataFrame | None = None, n_hot: int | None = None) -> DataFrame:
    """Inner equi-join of ``small`` and ``big`` on ``key`` with hot keys spread over salts.

    ``spread_by`` is a column of ``big`` whose hash spreads a hot key's rows.  A caller
    that has already found and counted the hot keys passes them as ``hot`` and ``n_hot``."""
    if hot is None or n_hot is None:
        hot = hot_keys(big, key, rows_per_task)
        n_hot = hot.count()
    if n_hot == 0:
        return small.join(big, key)
    hot = F.broadcast(hot) if n_hot <= max_hot_keys else hot
    big_salted = big.join(hot, key, "left").withColumn(
        SALT, F.when(F.col(SALTS).isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(spread_by), F.col(SALTS))).cast("int")
    ).drop(SALTS)
    small_salted = small.join(hot, key, "left").withColumn(
        SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(SALTS), F.lit(1)) - F.lit(1)))
    ).drop(SALTS)
    return small_salted.join(big_salted, [key, SALT]).drop(SALT)
