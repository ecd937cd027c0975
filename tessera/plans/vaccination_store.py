"""A stored rolling-vaccination table kept current as report batches arrive.

Raw reports are stored per batch and per location bucket, so re-applying a batch
replaces that batch's rows instead of adding them again (repeated rows inside a batch
are real data and stay).  After a batch, the rolling rows of every location bucket the
batch touched are recomputed from all raw reports of those buckets and replaced; a late
report for an old date therefore restates the totals of every later date of its
location, and untouched locations are never read or rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import stored
from . import epidemic

KEY = "location"
BATCH = "_batch"


def _store_batch(df: DataFrame, path: str, batch_id: int, n_buckets: int) -> list[int]:
    rows = stored.with_bucket(df, KEY, n_buckets).withColumn(BATCH, F.lit(batch_id))
    buckets = stored.touched_buckets(rows)
    if buckets:
        (
            rows.hint("rebalance", stored.BUCKET)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH, stored.BUCKET)
            .parquet(path)
        )
    return buckets


def _read_reports(spark: SparkSession, path: str, buckets: list[int]) -> DataFrame:
    return spark.read.parquet(path).where(F.col(stored.BUCKET).isin(buckets)).drop(BATCH, stored.BUCKET)


def upsert_vaccination_batch(spark: SparkSession, batch_id: int, deaths: DataFrame, vaccinations: DataFrame,
                             store_dir: str, n_buckets: int = stored.DEFAULT_BUCKETS) -> int:
    """Apply one batch of death and vaccination reports; returns buckets rewritten."""
    deaths_path, vacc_path = f"{store_dir}/deaths", f"{store_dir}/vaccinations"
    touched = set(_store_batch(deaths, deaths_path, batch_id, n_buckets))
    touched |= set(_store_batch(vaccinations, vacc_path, batch_id, n_buckets))
    if not touched or not (stored.exists(spark, deaths_path) and stored.exists(spark, vacc_path)):
        return 0
    buckets = sorted(touched)
    rolling = epidemic.rolling_vaccinations(
        _read_reports(spark, deaths_path, buckets), _read_reports(spark, vacc_path, buckets)
    )
    # Reports are only ever added, so a bucket with joined pairs keeps them and is
    # always present in the recomputed rows.
    stored.replace_buckets(stored.with_bucket(rolling, KEY, n_buckets), f"{store_dir}/rolling")
    return len(buckets)


ROLLING_SCHEMA = (
    "continent string, location string, date date, population double, new_vaccinations string, "
    "people_vaccinated_by_date bigint, vac_per double"
)


def read_rolling(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored rolling table (empty until a batch produced joined pairs)."""
    path = f"{store_dir}/rolling"
    if not stored.exists(spark, path):
        return spark.createDataFrame([], ROLLING_SCHEMA)
    return stored.read_stored(spark, path)
