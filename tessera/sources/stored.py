"""Stored tables that are changed in place.

A stored table is a Parquet folder partitioned by a hash bucket of one key column
(``_bucket = pmod(xxhash64(key), n_buckets)``).  Every change -- an update, a delete, a
merge of a new batch -- rewrites only the buckets it touches: the new contents of those
buckets are computed and stored in a folder beside the table, which cuts their lineage to
the files about to be replaced, and then written back with dynamic partition overwrite,
which swaps exactly those bucket folders.

Spark deletes a bucket's old folder before the new one takes its place.  Where a job is lost
in between, the stored contents are still there, and the next reader or writer puts them in
place again.  A table has one writer at a time.  Contents that are in place stay in their
folder, renamed, for the table's owner to remove.

The list of touched buckets is at most ``n_buckets`` integers, so collecting it to the
driver is bounded.  Writes use the ``rebalance`` hint, so adaptive execution splits a
bucket holding a large share of rows across several writer tasks instead of one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .replaced import NEXT, path_and_files, rename

BUCKET = "_bucket"
APPLIED = ".applied-"
DEFAULT_BUCKETS = 64


def bucket_of(*cols: str | Column, n_buckets: int = DEFAULT_BUCKETS) -> Column:
    """Stable bucket number of a key (NULL keys get a bucket too)."""
    return F.pmod(F.xxhash64(*cols), F.lit(n_buckets)).cast("int")


def bucket_count(rows: int, rows_per_bucket: int = 1_000_000, lowest: int = 8) -> int:
    """A bucket count for a table of about ``rows`` rows: one bucket per
    ``rows_per_bucket`` rows, ``lowest`` at least.  Fixed when the table is created."""
    return max(lowest, -(-rows // rows_per_bucket))


def with_bucket(df: DataFrame, key: str, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    return df.withColumn(BUCKET, bucket_of(key, n_buckets=n_buckets))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table exists, asked of the Hadoop file system of its path."""
    finish_replacement(spark, path)
    fs, kind = path_and_files(spark, path)
    return fs.exists(kind(path))


def read_stored(spark: SparkSession, path: str, buckets: list[int] | None = None,
                keep_bucket: bool = False) -> DataFrame:
    """Read a stored table, optionally only some buckets (pruned at the folder level)."""
    finish_replacement(spark, path)
    df = spark.read.parquet(path)
    if buckets is not None:
        df = df.where(F.col(BUCKET).isin(buckets))
    return df if keep_bucket else df.drop(BUCKET)


def write_stored(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a DataFrame that carries ``_bucket`` as a bucket-partitioned table.

    With ``mode='overwrite'`` only the buckets present in ``df`` are replaced."""
    (
        df.hint("rebalance", BUCKET)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(path)
    )


def store_table(df: DataFrame, path: str, key: str, n_buckets: int = DEFAULT_BUCKETS) -> None:
    """Create (or replace) a stored table from ``df``, bucketed by ``key``."""
    spark = df.sparkSession
    if exists(spark, path):
        raise FileExistsError(f"stored table already exists: {path}")
    write_stored(with_bucket(df, key, n_buckets), path, mode="overwrite")


def touched_buckets(df: DataFrame) -> list[int]:
    """Distinct bucket numbers in ``df`` (at most the table's bucket count)."""
    return sorted(r[0] for r in df.select(BUCKET).distinct().collect())


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Put complete new contents in place that a lost job left beside the table."""
    fs, kind = path_and_files(spark, path)
    for found in fs.globStatus(kind(f"{path}{NEXT}*/_SUCCESS")) or []:
        waiting = found.getPath().getParent().toString()
        write_stored(spark.read.parquet(waiting), path, mode="overwrite")
        rename(spark, waiting, APPLIED.join(waiting.rsplit(NEXT, 1)))


def replace_buckets(new_contents: DataFrame, path: str) -> None:
    """Replace the buckets present in ``new_contents`` (which may read ``path``)."""
    new_contents.write.parquet(f"{path}{NEXT}{uuid.uuid4().hex}")
    finish_replacement(new_contents.sparkSession, path)


def stale_buckets(spark: SparkSession, path: str, source: str, buckets: list[int]) -> list[int]:
    """Those of ``buckets`` that were not written to the table ``path`` after they were last
    written to the table ``source``."""
    fs, kind = path_and_files(spark, path)

    def written(table: str) -> dict[str, int]:
        times: dict[str, int] = {}
        for file in fs.globStatus(kind(f"{table}/{BUCKET}=*/*.parquet")) or []:
            name = file.getPath().getParent().getName()
            times[name] = max(times.get(name, 0), file.getModificationTime())
        return times

    own, theirs = written(path), written(source)
    return [k for k in buckets if own.get(f"{BUCKET}={k}", -1) <= theirs.get(f"{BUCKET}={k}", 0)]


def append_stored(df: DataFrame, path: str) -> None:
    write_stored(df, path, mode="append")
