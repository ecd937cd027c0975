"""Words that occur together more often than by chance, by dynamic itemset counting.

Texts are dealt to a few stored shards that are scanned in turn, over and over.  All lengths
are counted side by side: single words from the first scan on, and a longer phrase as soon as
both phrases it consists of -- all words but the last, all but the first -- have reached the
least count.  Each phrase is counted over one full cycle of shards, wherever that starts, so
its count is exact.  Scanning ends when no phrase is waiting for the rest of its cycle.

Which phrases have reached the least count is told by a table of fixed size that every task
gets: one byte for each hash value, holding the scan in which the first phrase of that hash
got there.  That scan never changes, so the cycle of a phrase built on it has one start.
Phrases that share a hash value cost counts of rare phrases, which drop out at the end; they
change no result.  Counts are kept by the phrases themselves, not by hashes.

Defined results: null texts are empty, a null ``lang`` counts as ``und``.  Repeated rows count
each time; other columns don't matter.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import read_table
from .steps import stored
from .word_hashes import byte_codes, mix64, row_blocks, text_buffers, word_hashes

MOST_WORDS = 5
LEAST_COUNT = 100
SHARDS = 3
PHRASES = 2000
TABLE_BITS = 23
_NEVER = 255
_BLANK, _BREAK = 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[[0x20, 0x09]] = _BLANK
_KINDS[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_COUNTS = "lang string, phrase string, words int, slot int, start int, n long"


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of some rows, the piece each is in, and its row."""
    kinds = _KINDS[data]
    inside = kinds == 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    row = np.searchsorted(offsets, starts, "right") - 1
    sizes = np.add.reduceat(inside, starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)
    ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(_LOWER[data[inside]]))
    return words, np.cumsum(kinds == _BREAK)[starts] + row, row


def _count_block(texts: pa.Array, langs: pa.Array, step: int, reached: np.ndarray, shards: int) -> Iterator[pa.RecordBatch]:
    """Counts of all phrases whose cycle includes this scan, over some rows."""
    data, offsets = text_buffers(texts)
    words, piece, row = _words(data[offsets[0]:offsets[-1]], offsets - offsets[0])
    if not len(words):
        return
    langs, coded = langs.dictionary_encode(), words.dictionary_encode()
    lang, code = langs.indices.to_numpy()[row].astype(np.int64), coded.indices.to_numpy().astype(np.int64)
    salts = np.array([name_hash(name) for name in langs.dictionary.to_pylist()], np.uint64)
    each = word_hashes(*text_buffers(coded.dictionary), byte_codes(b""))[0]
    single = mix64(each[code] ^ salts[lang])
    hashes, start = single, np.zeros(len(code), np.int64)
    for length in range(1, MOST_WORDS + 1):
        if length > 1:  # a phrase consists of the shorter ones that begin here and a word later
            scan = reached[hashes >> np.uint64(64 - TABLE_BITS)].astype(np.int64)
            start = np.maximum(scan[:-1], scan[1:]) + 1
            hashes = mix64(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[length - 1:])
        at = np.flatnonzero((piece[:len(start)] == piece[length - 1:]) & (start <= step) & (step < start + shards))
        kind = lang[at]
        for k in range(length):
            kind = pd.factorize(kind * len(coded.dictionary) + code[at + k])[0].astype(np.int64)
        sizes = np.bincount(kind)
        example = np.zeros(len(sizes), np.int64)
        example[kind] = at
        parts = [coded.dictionary.take(pa.array(code[example + k])) for k in range(length)]
        yield _rows(langs.dictionary.take(pa.array(lang[example])), pc.binary_join_element_wise(*parts, " "), length,
                    hashes[example] >> np.uint64(64 - TABLE_BITS), start[example], sizes)
    if step < shards:
        sizes = np.bincount(lang, minlength=len(langs.dictionary))
        none = np.zeros(len(sizes), np.int64)
        yield _rows(langs.dictionary, pa.array([""] * len(sizes)), 0, none, none, sizes)


def _rows(lang: pa.Array, phrase: pa.Array, words: int, slot: np.ndarray, start: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    whole = [pa.array(column.astype(np.int32)) for column in (np.full(len(n), words), slot, start)]
    return pa.RecordBatch.from_arrays([lang, phrase, *whole, pa.array(n)], names=["lang", "phrase", "words", "slot", "start", "n"])


def name_hash(name: str) -> int:
    """A hash of a language's name that is the same on every machine."""
    return int(word_hashes(*text_buffers(pa.array([name + "."])), byte_codes(b""))[0][0])


def _scan(shard: DataFrame, step: int, reached: np.ndarray, shards: int) -> DataFrame:
    shared = shard.sparkSession.sparkContext.broadcast(reached)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in row_blocks(text_buffers(batch.column("text"))[1], 1 << 23):
                rows = batch.slice(low, high - low)
                yield from _count_block(rows.column("text"), rows.column("lang"), step, shared.value, shards)

    return shard.select("lang", "text").mapInArrow(run, _COUNTS)


def phrase_counts(documents: DataFrame, least: int = LEAST_COUNT, shards: int = SHARDS) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of all phrases of up to MOST_WORDS words that
    occur ``least`` times or more; a row with no words holds the number of all words."""
    spark = documents.sparkSession
    folder = new_work_dir(spark, "texts")
    shard = F.pmod(F.xxhash64("text"), F.lit(shards)).alias("shard")
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"), shard)
    texts.write.partitionBy("shard").parquet(folder)
    dealt = spark.read.schema("lang string, text string, shard int").parquet(folder)
    reached = np.full(1 << TABLE_BITS, _NEVER, np.uint8)
    waiting, finished, step, latest = None, [], 0, -1
    while step <= latest + shards:
        found = _scan(dealt.where(F.col("shard") == step % shards), step, reached, shards).withColumn("before", F.lit(0).cast("long"))
        if waiting is not None:
            found = found.union(waiting.withColumn("before", F.col("n")))
        counts = stored(found.groupBy("lang", "phrase", "words", "slot", "start")
                        .agg(F.sum("n").alias("n"), F.sum("before").alias("before")), "phrases")
        arrived = counts.where((F.col("n") >= least) & (F.col("before") < least) & F.col("words").between(1, MOST_WORDS - 1))
        slots = arrived.select("slot").distinct().toPandas()["slot"].to_numpy()
        slots = slots[reached[slots] == _NEVER]
        if len(slots):
            reached[slots], latest = step, step
        ends = F.col("start") + (shards - 1)
        finished.append(counts.where((ends == step) & ((F.col("n") >= least) | (F.col("words") == 0))).select("lang", "phrase", "words", "n"))
        waiting = counts.where(ends > step).drop("before")
        step += 1
    return reduce(DataFrame.union, finished)


def collocations(documents: DataFrame, least: int = LEAST_COUNT, phrases: int = PHRASES) -> DataFrame:
    """The ``phrases`` best phrases of each language.

    ``a`` is how often a phrase occurs, ``l`` and ``r`` how often its two parts do where it is
    cut, ``n`` the number of words.  The score is 1000 a n / (l r), rounded down, at the cut
    where that is lowest.  A phrase that never occurs outside a longer one is left out.
    """
    counts = stored(phrase_counts(documents, least), "phrases")
    known = counts.where("words > 0")
    found = known.where("words > 1").withColumnRenamed("n", "a")
    # a longer phrase that occurs as often as one inside it contains another such with one word less
    parts = F.expr("array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))")
    around = (found.where("words > 2").select("lang", F.explode(parts).alias("phrase"), F.col("a").alias("_longer"))
              .groupBy("lang", "phrase").agg(F.max("_longer").alias("_longer")))
    found = found.join(around, ["lang", "phrase"], "left").where("_longer IS NULL OR _longer < a")
    cuts = found.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    left = known.select("lang", F.col("phrase").alias("_left"), F.col("n").alias("l"))
    right = known.select("lang", F.col("phrase").alias("_right"), F.col("n").alias("r"))
    totals = counts.where("words = 0").select("lang", "n")
    cuts = (cuts.withColumns({"_left": F.expr("substring_index(phrase, ' ', k)"), "_right": F.expr("substring_index(phrase, ' ', k - words)")})
            .join(left, ["lang", "_left"]).join(right, ["lang", "_right"]).join(totals, "lang"))
    exact = {c: f"cast({c} AS decimal(19, 0))" for c in "alrn"}
    score = F.expr("(1000BD * {a} * {n}) div ({l} * {r})".format(**exact))
    lowest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= phrases)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def phrase_mining_job(spark, data_dir):
    """The 2000 strongest phrases of each language."""
    return collocations(read_table(spark, data_dir, "documents"))
