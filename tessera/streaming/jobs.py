"""Structured Streaming jobs over folders of arriving Parquet files.

* ``daily_totals_stream`` keeps the worldwide daily totals current.  A streaming
  aggregation by date holds the running sums in the state store; each micro-batch emits
  the dates it changed (update mode) and ``foreachBatch`` upserts them into a stored
  totals table bucketed by date.  Replaying a micro-batch upserts the same values
  again, so a restart from the checkpoint never counts a row twice.  No watermark is
  set: a late report for an old date must still update that date, and the state holds
  one small row per date.
* ``ingest_listing_pages`` and ``ingest_detail_pages`` turn newly stored pages into
  listing and detail rows with the same functions as the batch jobs and append them
  through the exactly-once Parquet file sink.

All three read with a declared schema and keep their progress in a checkpoint folder;
``trigger='available_now'`` processes what has arrived and stops, which is how a
scheduled run catches up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.numbers import int32_text, ratio
from ..plans import postings
from ..sources import stored
from ..sources.tables import SCHEMAS

TOTALS_SCHEMA = "date date, daily_total_cases double, daily_total_deaths bigint, daily_death_rate double"


def _trigger(writer, trigger: str | None):
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    if trigger:
        return writer.trigger(processingTime=trigger)
    return writer


def read_stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.readStream.schema(SCHEMAS[table]).parquet(source_dir)


def upsert_by_key(updates: DataFrame, path: str, key: str, n_buckets: int = 16) -> None:
    """Replace the rows of ``path`` whose key appears in ``updates`` and add new keys."""
    spark = updates.sparkSession
    incoming = stored.with_bucket(updates, key, n_buckets)
    buckets = stored.touched_buckets(incoming)
    if not buckets:
        return
    if stored.exists(spark, path):
        current = stored.read_stored(spark, path, buckets, keep_bucket=True)
        merged = current.join(incoming.select(key), key, "left_anti").unionByName(incoming)
    else:
        merged = incoming
    stored.replace_buckets(merged, path)


def daily_totals_stream(spark: SparkSession, source_dir: str, sink_path: str, checkpoint: str,
                        trigger: str | None = "available_now") -> StreamingQuery:
    """Start the stream that keeps worldwide daily totals of ``source_dir``'s death reports
    in the stored table ``sink_path``."""
    reports = read_stream(spark, source_dir, "deaths").where(F.col("continent").isNotNull())
    sums = reports.groupBy("date").agg(
        F.sum("new_cases").alias("daily_total_cases"),
        F.sum(int32_text("new_deaths")).cast("bigint").alias("daily_total_deaths"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "date", "daily_total_cases", "daily_total_deaths",
            ratio("daily_total_deaths", "daily_total_cases").alias("daily_death_rate"),
        )
        upsert_by_key(rows, sink_path, "date")

    writer = sums.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return _trigger(writer, trigger).start()


def read_daily_totals(spark: SparkSession, sink_path: str) -> DataFrame:
    if not stored.exists(spark, sink_path):
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return stored.read_stored(spark, sink_path).select("date", "daily_total_cases", "daily_total_deaths",
                                                        "daily_death_rate")


def ingest_listing_pages(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
                         trigger: str | None = "available_now",
                         sel: postings.BoardSelectors = postings.DEFAULT) -> StreamingQuery:
    """Append the listing rows of newly stored result pages to ``sink_dir``."""
    rows = postings.job_listings(read_stream(spark, source_dir, "result_pages"), sel)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, trigger).start(sink_dir)


def ingest_detail_pages(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
                        trigger: str | None = "available_now",
                        sel: postings.BoardSelectors = postings.DEFAULT) -> StreamingQuery:
    """Append the cleaned detail rows of newly stored detail panes to ``sink_dir``."""
    rows = postings.job_details(read_stream(spark, source_dir, "detail_pages"), sel)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, trigger).start(sink_dir)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now run to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
