"""Scores of texts under a word-pair language model trained on the corpus itself.

The model is a trie in compact levels.  The first level holds all words, as hashes in
Elias-Fano form, with their counts and monotone pointers (Elias-Fano too) into the second
level.  That one holds, for each word, the words seen after it in ascending order, with
smoothed probabilities quantised to 8 bits.  A successor is searched within the stretch
of its context only.  The trie is split by word hash into files in the shared work folder.
Spark tasks build one file each and map the files into memory to score texts, so no
process holds the model, and it can grow with the corpus.

Defined results: null texts count as empty and hold a single end token; a word not seen
in training is the one unknown word; without training texts every word is unknown.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import read_table
from .elias_fano import EliasFano, encode, find_between
from .holdout import id_remainder
from .word_hashes import byte_codes, mix64, row_blocks, text_buffers, word_hashes

WORDS = byte_codes(fold_case=True)
END = mix64(np.array([0xE4D], np.uint64))[0]
DISCOUNT = 0.75
#: Probabilities that the 256 codes of the second level stand for.
CODES = 10.0 ** np.linspace(-9, 0, 256)
SCORE_BLOCK = 2 << 20
COUNT_BLOCK = 2_000_000


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each text followed by an end token, and the texts' offsets."""
    words, rows = word_hashes(data, offsets, WORDS, digest_long=True)
    return np.insert(words, rows[1:], END), rows + np.arange(len(rows))


def _before(tokens: np.ndarray) -> np.ndarray:
    """The token before each one; a text starts after an end token."""
    return np.concatenate([[END], tokens[:-1]]) if len(tokens) else tokens


def _shard(words: np.ndarray, shards: int) -> np.ndarray:
    """Ascending with the hash, so sorted words fall into neighbouring shards."""
    return ((words >> np.uint64(48)) * np.uint64(shards) >> np.uint64(16)).astype(np.int64)


_COUNTED = "shard int, words binary, sizes binary, next binary, times binary"


def _count_pairs(texts: DataFrame, shards: int) -> DataFrame:
    """Followers of each word with their counts, packed per shard and stretch of input."""

    def packed(parts: list[np.ndarray]) -> pa.RecordBatch:
        words, place = np.unique(np.concatenate([_before(p) for p in parts]), return_inverse=True)
        pairs, times = np.unique((place.astype(np.uint64) << np.uint64(32)) | (np.concatenate(parts) & np.uint64(0xFFFFFFFF)), return_counts=True)
        sizes = np.bincount((pairs >> np.uint64(32)).astype(np.int64), minlength=len(words))
        ends = np.concatenate([[0], np.cumsum(sizes)])
        cuts = np.searchsorted(_shard(words, shards), np.arange(shards + 1))
        own = [k for k in range(shards) if cuts[k] < cuts[k + 1]]
        column = lambda a, at: pa.array([a[at[k]:at[k + 1]].tobytes() for k in own], pa.binary())
        return pa.RecordBatch.from_arrays([
            pa.array(own, pa.int32()), column(words, cuts), column(sizes.astype(np.uint32), cuts),
            column(pairs.astype(np.uint32), ends[cuts]), column(times.astype(np.uint32), ends[cuts])],
            names=["shard", "words", "sizes", "next", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            data, offsets = text_buffers(batch.column(0))
            for lo, hi in row_blocks(offsets):
                parts.append(_tokens(data, offsets[lo:hi + 1])[0])
                size += len(parts[-1])
                if size > COUNT_BLOCK:
                    yield packed(parts)
                    parts, size = [], 0
        if size:
            yield packed(parts)

    return texts.select("text").mapInArrow(run, _COUNTED)


def _levels(rows: list[tuple[np.ndarray, ...]]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Both levels of one shard from its packed counts, and the counts of its words."""
    words, sizes, following, times = (np.concatenate(x) for x in zip(*rows))
    kinds, place = np.unique(words, return_inverse=True)
    pairs = (np.repeat(place, sizes).astype(np.uint64) << np.uint64(32)) | following
    order = np.argsort(pairs, kind="stable")
    pairs, times = pairs[order], times[order].astype(np.int64)
    first = np.flatnonzero(np.diff(pairs, prepend=pairs[0] + np.uint64(1)))
    pairs, times = pairs[first], np.add.reduceat(times, first)
    context = (pairs >> np.uint64(32)).astype(np.int64)
    counts = np.bincount(context, times, len(kinds)).astype(np.int64)
    share = (times - DISCOUNT) / counts[context]
    pointers = np.searchsorted(context, np.arange(len(kinds) + 1))
    codes = np.rint((np.log10(share) + 9) / 9 * 255).clip(0, 255).astype(np.uint8)
    return {**encode(kinds, 1 << 64, "words"), **encode(pointers, len(pairs) + 1, "pointers"),
            "counts": counts, "next": pairs.astype(np.uint32), "codes": codes}, counts


def _write(levels: dict[str, np.ndarray], path: str) -> None:
    """Store the levels under ``path`` at once, so that a repeated task leaves a whole file."""
    columns = [pa.LargeListArray.from_arrays(pa.array([0, len(a)], pa.int64()), pa.array(a)) for a in levels.values()]
    batch = pa.RecordBatch.from_arrays(columns, names=list(levels))
    draft = f"{path}.{os.getpid()}-{os.urandom(4).hex()}"
    with pa.OSFile(draft, "wb") as sink, pa.ipc.new_file(sink, batch.schema) as out:
        out.write_batch(batch)
    os.replace(draft, path)


class Shard:
    """One file of the trie, mapped into memory."""

    def __init__(self, path: str):
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        arrays = {n: batch.column(n).flatten().to_numpy(zero_copy_only=True) for n in batch.schema.names}
        self.words, self.pointers = EliasFano(arrays, "words"), EliasFano(arrays, "pointers")
        self.counts, self.next, self.codes = arrays["counts"], arrays["next"], arrays["codes"]


@lru_cache(maxsize=4096)
def _open_shard(path: str) -> Shard:
    return Shard(path)


@dataclass
class LanguageModel:
    """Where the trie is, and the totals of the training tokens."""

    folder: str
    shards: int
    tokens: int
    kinds: int
    singles: int
    written: frozenset[int]

    def _shards(self, ordered: np.ndarray) -> Iterator[tuple[Shard, slice]]:
        """The files that ascending words are in, with the stretch of words of each.

        A file that was written but is not found here is an error: its words are not unknown.
        """
        cuts = np.searchsorted(_shard(ordered, self.shards), np.arange(self.shards + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            if k in self.written:
                yield _open_shard(f"{self.folder}/{k:05d}"), slice(cuts[k], cuts[k + 1])

    def log10_probs(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Training count of each token, and its probability after the token before it."""
        words, place = np.unique(tokens, return_inverse=True)
        count, start, end = (np.zeros(len(words), np.int64) for _ in range(3))
        for shard, part in self._shards(words):
            at = shard.words.find(words[part])
            own, at = np.flatnonzero(at >= 0) + part.start, at[at >= 0]
            count[own], start[own], end[own] = shard.counts[at], shard.pointers[at], shard.pointers[at + 1]
        unknown = np.clip(self.singles / max(self.tokens, 1), 1 / (self.tokens + 1), 0.5) if self.tokens else 1.0
        alone = np.where(count > 0, (1 - unknown) * count / max(self.tokens, 1), unknown)

        context = np.concatenate([[np.searchsorted(words, END)], place[:-1]])
        order = np.argsort(context, kind="stable")
        context = context[order]
        seen, wanted = np.zeros(len(tokens)), (tokens[order] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        for shard, part in self._shards(words[context]):
            at = find_between(shard.next, wanted[part], start[context[part]], end[context[part]])
            seen[part] = np.where(at >= 0, CODES[shard.codes[at]], 0.0)
        backoff = np.where(count > 0, DISCOUNT * (end - start) / np.maximum(count, 1), 1.0)
        logs = np.empty(len(tokens))
        logs[order] = np.log10(seen + backoff[context] * alone[place[order]])
        return count[place], logs


def _local(folder: str) -> str:
    """The path by which tasks open files of the shared work folder."""
    parts = urlparse(folder)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"the language model needs a work folder that all machines mount, not {folder}")
    return parts.path


def train_language_model(texts: DataFrame, folder: str | None = None, shards: int | None = None) -> LanguageModel:
    """Count all word pairs of ``text`` and store the trie in ``folder``.

    ``folder`` must be a path that all machines mount; the default is a new folder under
    ``spark.checkpoint.dir``.  More ``shards`` make smaller files and tasks.
    """
    spark = texts.sparkSession
    folder = _local(folder or new_work_dir(spark, "language-model"))
    shards = min(1 << 16, shards or int(spark.conf.get("spark.sql.shuffle.partitions")))
    os.makedirs(folder, exist_ok=True)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for batch in batches:
            for shard, *packed in zip(*(c.to_pylist() for c in batch.columns)):
                found.setdefault(shard, []).append(tuple(np.frombuffer(x, k) for x, k in zip(packed, ("<u8", "<u4", "<u4", "<u4"))))
        for shard, rows in found.items():
            levels, counts = _levels(rows)
            _write(levels, f"{folder}/{shard:05d}")
            yield pa.RecordBatch.from_pydict({"shard": [shard], "tokens": [int(counts.sum())], "kinds": [len(counts)], "singles": [int((counts == 1).sum())]})

    counted = _count_pairs(texts, shards).repartitionById(shards, F.col("shard"))
    built = counted.mapInArrow(build, "shard long, tokens long, kinds long, singles long")
    *totals, written = built.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "kinds", "singles")], F.collect_list("shard")).first()
    return LanguageModel(folder, shards, *totals, frozenset(written))


def with_scores(documents: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of each document with its token counts and log10 probabilities.

    ``base_score`` is the same text under single words with half a count added to each.
    A kept column with the name of a result is replaced by it.
    """
    keep = [c for c in keep if c not in ("n_tokens", "n_known", "base_score", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(0))
            out = [np.zeros((4, 0))]
            for lo, hi in row_blocks(offsets, SCORE_BLOCK):
                tokens, rows = _tokens(data, offsets[lo:hi + 1])
                count, logs = model.log10_probs(tokens)
                base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.kinds + 1)))
                # every text has a token, and summing each by itself keeps a long one's digits
                sums = [np.add.reduceat(x, rows[:-1]) for x in ((count > 0).astype(np.int64), base, logs)]
                out.append(np.stack([np.diff(rows), *sums]))
            n, known, base, score = np.concatenate(out, axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(score)],
                names=[*batch.schema.names[1:], "n_tokens", "n_known", "base_score", "score"])

    schema = documents.select(*keep).schema
    for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double")):
        schema = schema.add(name, kind)
    return documents.select(F.col("text").alias("_text"), *keep).mapInArrow(run, schema)


def language_model_job(spark, data_dir):
    """Score every document; a fifth of the ids is held out from training."""
    documents = read_table(spark, data_dir, "documents")
    model = train_language_model(documents.where(id_remainder("doc_id", 5) != 1))
    return with_scores(documents, model, ["doc_id"]).select(
        "doc_id", (id_remainder("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
