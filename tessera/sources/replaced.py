"""Folders whose whole contents are replaced at once.

New contents are written to a folder of their own beside the old one.  When they are complete,
the old folder is renamed and the new one takes its name.  A crash therefore leaves the old
contents or the new ones, never a mix; one that falls between the two renames is made good by
the next ``settle``.  Nothing is deleted: earlier contents stay in the renamed folder, for
their owner to remove.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

NEXT, EARLIER = ".next-", ".earlier-"


def path_and_files(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the class of its paths."""
    kind = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return kind(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), kind


def rename(spark: SparkSession, old: str, new: str) -> None:
    fs, kind = path_and_files(spark, old)
    if not fs.rename(kind(old), kind(new)):
        raise OSError(f"could not rename {old} to {new}")


def settle(spark: SparkSession, path: str) -> None:
    """Finish a replacement that was broken off after the old folder had been renamed."""
    fs, kind = path_and_files(spark, path)
    if fs.exists(kind(path)):
        return
    waiting = [s.getPath() for s in fs.globStatus(kind(f"{path}{NEXT}*")) or [] if fs.exists(kind(s.getPath(), "_SUCCESS"))]
    if waiting and fs.globStatus(kind(f"{path}{EARLIER}*")):
        latest = max(waiting, key=lambda p: fs.getFileStatus(kind(p, "_SUCCESS")).getModificationTime())
        rename(spark, latest.toString(), path)


def replace_csv(df: DataFrame, path: str, options: dict[str, str]) -> None:
    """Replace what the folder ``path`` holds by ``df`` as CSV files; ``df`` may read that folder."""
    spark, run = df.sparkSession, uuid.uuid4().hex
    settle(spark, path)
    df.write.mode("errorifexists").options(**options).csv(f"{path}{NEXT}{run}")
    fs, kind = path_and_files(spark, path)
    if fs.exists(kind(path)):
        rename(spark, path, f"{path}{EARLIER}{run}")
    rename(spark, f"{path}{NEXT}{run}", path)
