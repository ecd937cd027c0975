"""Session settings and the shared work folder.

Jobs that store tables (staging, in-place updates, merges, stream sinks and their
checkpoints) write them under the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared storage on a cluster.  Each run takes its own sub-folder, so runs
never touch each other's files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Coalesce small shuffle partitions towards a target size rather than towards the
    # core count, and split skewed ones against the same target.  On a cluster, set
    # spark.sql.shuffle.partitions high (input bytes / 128 MiB) and let AQE merge.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Stored pages can be tens of kB each; smaller Arrow batches bound Python worker memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


def build_session(master: str = "local[*]", app_name: str = "tessera", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UTC, no UI)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored work.

    It is the one that ``spark.checkpoint.dir`` names.  Where that is unset, a folder in the
    session's warehouse is taken, as a cluster's machines share that too.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
            or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "tessera-checkpoints"))
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "tessera-work", f"{job}-{uuid.uuid4().hex[:12]}")
