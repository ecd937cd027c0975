"""Document fingerprints as invertible Bloom lookup sketches.

A text is cut into paragraphs: its lines, with long lines cut further at words picked by
their hash, so that a change inside a line leaves the rest of it alone.  Each paragraph's
digest is added to three cells of a small sketch; a cell holds a count, a sum of digests
and a sum of checks.  The sketch is the fingerprint.  Subtracting the sketches of two
versions cancels what they share, and peeling cells with a single digest recovers the
paragraphs that differ.  Where too many differ for that, the comparison is done again with
sketches four times as large.

Defined results: a null text counts as empty; two empty texts are fully alike; repeated
paragraphs count each time; equal texts have equal fingerprints.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .word_hashes import BLOCK_BYTES, _PLACE, byte_codes, mix64, text_buffers, word_hashes

CELLS = 15
GROWTH = 4
WORDS = byte_codes()
_SALTS = tuple(mix64(np.arange(1, 5, dtype=np.uint64)))


def paragraph_digests(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Digests of the paragraphs of all texts, and the text number of each.

    The k-th copy of a paragraph in a text has a digest of its own.
    """
    data, offsets = text_buffers(pa.array(texts, pa.large_string()))
    cuts = np.union1d(offsets, np.flatnonzero(data == 10) + 1)
    words, lines = word_hashes(data, cuts, WORDS) if len(cuts) > 1 else (np.zeros(0, np.uint64), np.zeros(1, np.int64))
    if not len(words):
        return words, np.zeros(0, np.int64)
    ends = words & np.uint64(3) == 0
    ends[lines[1:][lines[1:] > 0] - 1] = True
    ends[-1] = True
    starts = np.concatenate([[0], np.flatnonzero(ends)[:-1] + 1])
    place = np.arange(len(words)) - np.repeat(starts, np.diff(np.append(starts, len(words))))
    digests = mix64(np.add.reduceat(words * _PLACE[(place + 1) & 0xFFFF], starts))
    first_word = lines[np.searchsorted(cuts, offsets)]
    row = np.searchsorted(first_word, starts, "right") - 1
    order = np.lexsort((digests, row))
    digests, row = digests[order], row[order]
    new = np.ones(len(digests), bool)
    new[1:] = (digests[1:] != digests[:-1]) | (row[1:] != row[:-1])
    copy = np.arange(len(digests)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    return mix64(digests + copy.astype(np.uint64) * _SALTS[3]), row


class Sketches:
    """One sketch per row, kept in shared arrays; ``cells`` of each row is divisible by 3."""

    def __init__(self, rows: int, cells: np.ndarray):
        self.third = cells // 3
        self.start = np.concatenate([[0], np.cumsum(cells)])
        self.rows, n = rows, int(self.start[-1])
        self.count, self.digests, self.checks = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)

    def add(self, digests: np.ndarray, row: np.ndarray, times: np.ndarray | int = 1) -> np.ndarray:
        """Add digests ``times`` (1 or -1) and return the cells they are in."""
        times = np.broadcast_to(np.asarray(times, np.int64), len(digests))
        sign = times.view(np.uint64) if times.flags.c_contiguous else times.copy().view(np.uint64)
        where = []
        for k in range(3):
            cell = self.start[row] + k * self.third[row] + (mix64(digests ^ _SALTS[k]) % self.third[row].astype(np.uint64)).astype(np.int64)
            np.add.at(self.count, cell, times)
            np.add.at(self.digests, cell, digests * sign)
            np.add.at(self.checks, cell, mix64(digests + _SALTS[3]) * sign)
            where.append(cell)
        return np.concatenate(where)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Recovered digests, their rows and signs, and for each row whether those were all."""
        found, cells = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))], np.arange(len(self.count))
        while len(cells):
            single = cells[np.abs(self.count[cells]) == 1]
            sign = self.count[single]
            digest = self.digests[single] * sign.view(np.uint64)
            pure = self.checks[single] * sign.view(np.uint64) == mix64(digest + _SALTS[3])
            digest, sign, row = digest[pure], sign[pure], np.searchsorted(self.start, single[pure], "right") - 1
            _, once = np.unique(mix64(digest ^ mix64(row.astype(np.uint64))), return_index=True)
            digest, sign, row = digest[once], sign[once], row[once]
            found.append((digest, row, sign))
            cells = np.unique(self.add(digest, row, -sign))
        left = np.concatenate([[0], np.cumsum((self.count != 0) | (self.digests != 0))])
        return *map(np.concatenate, zip(*found)), left[self.start[1:]] == left[self.start[:-1]]

    def strings(self) -> list[str]:
        """The sketches as text; all rows have the same number of cells."""
        packed = np.zeros((self.rows, int(self.start[1]) if self.rows else 0), [("count", "<i4"), ("digest", "<u8"), ("check", "<u4")])
        for name, values in (("count", self.count), ("digest", self.digests), ("check", self.checks)):
            packed[name] = values.astype(packed.dtype[name]).reshape(packed.shape)
        return [base64.b64encode(row.tobytes()).decode() for row in packed]


def fingerprints(digests: np.ndarray, row: np.ndarray, rows: int) -> list[str]:
    sketches = Sketches(rows, np.full(rows, CELLS))
    sketches.add(digests, row)
    return sketches.strings()


def differing_digests(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray],
                      rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests that only one of two versions has, for many pairs at once.

    With each digest come the number of its pair and its side: 1 for the first version, -1 for the other.
    """
    recovered, todo, cells = [], np.arange(rows), CELLS
    while len(todo):
        place = np.full(rows, -1)
        place[todo] = np.arange(len(todo))
        sketches = Sketches(len(todo), np.full(len(todo), cells))
        for (digests, row), sign in ((one, 1), (other, -1)):
            own = place[row] >= 0
            sketches.add(digests[own], place[row[own]], sign)
        digest, row, side, whole = sketches.peel()
        recovered.append((digest[whole[row]], todo[row[whole[row]]], side[whole[row]]))
        todo, cells = todo[~whole], cells * GROWTH
    return tuple(map(np.concatenate, zip(*recovered))) if recovered else (np.zeros(0, np.uint64), *np.zeros((2, 0), np.int64))


def likeness(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], rows: int) -> np.ndarray:
    """Share of paragraphs that two versions have in common, for many pairs at once."""
    total = np.bincount(one[1], minlength=rows) + np.bincount(other[1], minlength=rows)
    return 1 - np.bincount(differing_digests(one, other, rows)[1], minlength=rows) / np.maximum(total, 1)


def _ranges(documents: DataFrame, n: int) -> DataFrame:
    """Deal documents to ``n`` ranges of ascending id, each closed by the next one's first.

    The cuts and the first id of each range are the only rows that reach the driver.
    """
    spark = documents.sparkSession
    rows = documents.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("_id"), "doc_id", "text")
    cuts = np.unique(np.array(rows.approxQuantile("_id", [k / n for k in range(1, n)], 0.1 / n) if n > 1 else [], np.float64))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy(np.float64), "right").astype(np.int32))

    rows = rows.withColumn("_range", range_of("_id"))
    firsts = sorted(map(tuple, rows.groupBy("_range").agg(F.min("_id")).collect()))
    closes = [(first, firsts[k - 1][0]) for k, (_, first) in enumerate(firsts)]
    closes = F.broadcast(spark.createDataFrame(closes, "_id long, _before int"))
    both = F.array(F.struct(F.col("_range"), F.lit(False).alias("_close")), F.struct(F.col("_before").alias("_range"), F.lit(True).alias("_close")))
    dealt = rows.join(closes, "_id", "left").withColumn("_to", F.explode(F.when(F.col("_before").isNull(), F.slice(both, 1, 1)).otherwise(both)))
    return (dealt.select("_to.*", "_id", "doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .repartitionById(n, F.col("_range")).sortWithinPartitions("_range", "_close", "_id", "text"))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document with the row after it; rows that only close a range give no result."""
    ids, closes, texts, size = [], [], [], 0
    for batch in batches:
        for doc_id, close, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "_close", "text"))):
            ids.append(doc_id)
            closes.append(close)
            texts.append(text)
            size += len(text)
            if size > BLOCK_BYTES and len(ids) > 1:
                yield _compared(ids, closes, texts)
                ids, closes, texts, size = ids[-1:], closes[-1:], texts[-1:], len(text)
    if len(ids) > 1:
        yield _compared(ids, closes, texts)


def _compared(ids: list, closes: list[bool], texts: list[str]) -> pa.RecordBatch:
    own = [k for k in range(len(ids) - 1) if not closes[k]]
    edited = [texts[k][:len(texts[k]) - len(texts[k]) // 2] + texts[k + 1][:len(texts[k]) // 2] for k in own]
    n = len(own)
    digests, row = paragraph_digests(texts)
    place, after = np.full(len(texts), -1), np.full(len(texts), -1)
    place[own], after[np.array(own, np.int64) + 1] = np.arange(n), np.arange(n)
    here, following = place[row] >= 0, after[row] >= 0
    text, next_text, changed = (digests[here], place[row[here]]), (digests[following], after[row[following]]), paragraph_digests(edited)
    return pa.RecordBatch.from_arrays([
        pa.array([ids[k] for k in own], pa.int64()), pa.array([len(texts[k]) for k in own], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        pa.array(fingerprints(*text, n), pa.string()), pa.array(fingerprints(*changed, n), pa.string()),
        pa.array(likeness(text, changed, n)), pa.array(likeness(text, next_text, n))],
        names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def compare_with_next(documents: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprint each document, an edited version of it, and compare it with the next one.

    The edited version has its second half replaced by the start of the next document in
    ascending ``doc_id`` (after the last comes the first).
    """
    n = ranges or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _ranges(documents, n).mapInArrow(
        _compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double")


def text_fingerprints_job(spark, data_dir):
    """Fingerprints of all documents and of their edited versions."""
    return compare_with_next(read_table(spark, data_dir, "documents"))
