"""Mix sources to target weights by weighted fair queueing.

Every source's documents wait in a shuffled queue, repeated up to three times where the
source is to be over-sampled.  A document's virtual finish time is the number of its
source's words up to and with it, divided by the source's target.  All copies are sorted
by that time over the whole table and taken until the total budget is used up, so each
source advances in step with its target at any point of the mix.

What a source contributes is then the front of its queue: some full passes and, in the
last pass, the documents up to one shuffle key.  Those few numbers per source decide
about each document, so texts are never moved.

Defined results: null texts hold no words; rows without words are taken 0 times; null
sources form one source, weighed last; repeated rows are taken or left together.
"""

from __future__ import annotations

import pyspark.sql.types as T
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from ..sources.tables import read_table
from .running_totals import with_running_total

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3


def count_words(text: Column | str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    words = F.split(text, r"[\x20\x09-\x0D]+")
    blank = F.when(F.get(words, F.lit(0)) == "", 1).otherwise(0) + F.when(F.element_at(words, -1) == "", 1).otherwise(0)
    return F.greatest(F.coalesce(F.size(words) - blank, F.lit(0)), F.lit(0)).cast("long")


def source_targets(sizes: list[int], weights: list[float], budget: float, most_passes: int = MOST_PASSES) -> list[float]:
    """Share ``budget`` by weight; no source gets more than ``most_passes`` times its size.

    What a source cannot take is shared again among the others, by weight.
    """
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(budget)
    while free:
        total = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / total > most_passes * sizes[i]}
        for i in full or free:
            targets[i] = float(most_passes * sizes[i]) if full else left * weights[i] / total
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def _shuffle_key(seed: int) -> Column:
    return F.xxhash64("doc_id", F.lit(seed))


def plan_mix(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """One row per source: its size, its target, and how far its queue is taken.

    ``sizes`` has ``doc_id``, ``source`` and ``size``.  Weights go to the sources in
    ascending order (by code point, null last) and repeat.  Only this list of sources,
    the configuration of the mix, reaches the driver.
    """
    spark = sizes.sparkSession
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("n")).collect()
    by_source.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    names, n = [r["source"] for r in by_source], [r["n"] for r in by_source]
    targets = source_targets(n, [weights[i % len(weights)] for i in range(len(n))], sum(n))
    starts = [sum(n[:i]) for i in range(len(n))]
    schema = "source string, place int, source_size long, target double, start long"
    sources = spark.createDataFrame(list(zip(names, range(len(n)), n, targets, starts)), schema)

    queue = (sizes.where("size > 0").join(F.broadcast(sources), sizes["source"].eqNullSafe(sources["source"]))
             .select("place", "source_size", "target", "start", "size", _shuffle_key(seed).alias("key")))
    queue = with_running_total(queue, ["place", "key", "size"], "size", "upto").withColumn("upto", F.col("upto") - F.col("start"))
    passes = F.least(F.lit(MOST_PASSES), F.ceil(F.col("target") / F.col("source_size")) + 1).cast("int")
    copies = queue.withColumn("pass", F.explode(F.sequence(F.lit(0), passes - 1)))
    copies = copies.select("place", "key", "size", "pass", ((F.col("pass") * F.col("source_size") + F.col("upto")) / F.col("target")).alias("finish"))
    mix = with_running_total(copies, ["finish", "place", "key", "size"], "size", "used")
    taken = mix.where(F.col("used") <= sum(n)).groupBy("place").agg(F.max(F.struct("pass", "key")).alias("last"))
    return sources.join(taken, "place", "left").select(
        "source", "source_size", "target", F.coalesce("last.pass", F.lit(-1)).alias("last_pass"), F.col("last.key").alias("last_key"))


def _copies(seed: int) -> Column:
    inside = (F.col("last_pass") >= 0) & (_shuffle_key(seed) <= F.col("last_key"))
    return F.greatest(F.col("last_pass"), F.lit(0)) + F.when(inside, 1).otherwise(0)


def with_copies(documents: DataFrame, plan: DataFrame, seed: int = 7) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the times the mix takes a document."""
    plan = plan.withColumnRenamed("source", "_source")
    return (documents.join(F.broadcast(plan), documents["source"].eqNullSafe(plan["_source"]))
            .withColumn("copies", _copies(seed)).drop("_source", "last_pass", "last_key"))


def stored_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words, stored so that texts are read once."""
    checkpoint_root(documents.sparkSession)
    return documents.select("doc_id", "source", count_words("text").alias("size")).checkpoint()


def mix_documents(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """The mixed documents themselves: each one as many times as the mix takes it."""
    own = documents.columns
    plan = plan_mix(stored_sizes(documents), weights, seed)
    mixed = with_copies(documents.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("_row"), "doc_id", "source", count_words("text").alias("_size")), plan, seed)
    copies = F.when(F.col("_size") > 0, F.col("copies")).otherwise(0)
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies))).select("_row.*")


def source_mixing_job(spark, data_dir):
    """How many words of every document the mix takes."""
    sizes = stored_sizes(read_table(spark, data_dir, "documents"))
    return with_copies(sizes, plan_mix(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast(T.LongType()).alias("taken"), "source")
