"""Near duplicates by consistent weighted sampling over TF-IDF shingles.

A text's shingles are its runs of five words.  A shingle weighs as often as it occurs in
the text, times its inverse document frequency, so passages that many documents share
count for little.  Improved consistent weighted sampling draws from each text samples that
two texts have in common with a chance equal to their weighted Jaccard similarity.  Bands
of four samples pick candidates, whose similarity is then computed from the whole texts.

Copies that make up much of a collection turn their own text into a common passage, and the
words that edits bring in outweigh it.  So texts are linked as well if their similarity
without document frequencies is high enough.  Texts with common passages draw a second set
of samples for this, and every later step keeps what either measure needs.

In each bucket texts are compared with one leader, the text with the most common content,
as an original is among its edited copies.  Buckets that still hold several classes are
settled by prefix filtering: two similar texts must share a shingle among the rarest fifth
(by weight) of each, and what both have from their first shared shingle on must be enough.
Only texts of different classes for which this holds are compared, again with one leader
per shingle first.

Document frequencies come from a count sketch over all documents.  Its error is a fixed
share of the number of documents, and so is the frequency up to which the weight is flat;
the two keep their distance at any size, and the sketch stays at 4 MB.

Defined results: texts without a word (null and empty ones too) are classes of their own;
texts of fewer than five words have one shingle; rows with the same ``doc_id`` count as
one document; a null ``doc_id`` has a null class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .components import connected_components
from .steps import stored
from .url_filter import bloom_filter, maybe_listed
from .word_hashes import byte_codes, mix64, row_blocks, shingles, text_buffers, word_hashes

WIDTH = 5
SIMILARITY = 0.8
BANDS, BAND_SIZE = 16, 4
WORDS = byte_codes()
#: Texts worked on at once; a worker needs some 50 times as much memory.
BLOCK_BYTES = 1 << 18

#: A shingle's hash has 48 bits; the 16 above them hold its text's number in a block.
_HASH_BITS, _MASK = np.uint64(48), np.uint64((1 << 48) - 1)
_SKETCH_BITS, _SLICE_BITS = 20, 12
_TABLE_BITS = 16
#: Shingles in under this share of the documents all have the full weight.
FLAT_BELOW = 0.01


def _weighted_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different shingles of each text in a block: hash, text number and occurrences."""
    runs, row = shingles(*word_hashes(data, offsets, WORDS), WIDTH)
    keys = np.sort((row.astype(np.uint64) << _HASH_BITS) | (runs & _MASK))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    first = np.flatnonzero(new)
    return keys[first] & _MASK, (keys[first] >> _HASH_BITS).astype(np.int64), np.diff(np.append(first, len(keys)))


def _sketch_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of documents per sketch cell, as slices of the sketch."""
    counts = np.zeros(1 << _SKETCH_BITS, np.int64)
    for batch in batches:
        data, offsets = text_buffers(batch.column(0))
        for lo, hi in row_blocks(offsets, BLOCK_BYTES):
            runs, _, _ = _weighted_shingles(data, offsets[lo:hi + 1])
            counts += np.bincount((runs >> np.uint64(48 - _SKETCH_BITS)).astype(np.int64), minlength=len(counts))
    if counts.any():
        slices = counts.reshape(-1, 1 << _SLICE_BITS)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(slices)), pa.int32()), pa.array([s.astype("<u4").tobytes() for s in slices], pa.binary())], names=["slice", "counts"])


def _add_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            total[k] = total.get(k, 0) + np.frombuffer(counts, "<u4").astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([c.tobytes() for c in total.values()], pa.binary())], names=["slice", "counts"])


@dataclass
class ShingleWeights:
    """Inverse document frequencies, between 0.02 and 1, and document counts by sketch cell."""

    idf: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(texts: DataFrame) -> ShingleWeights:
        kind = "slice int, counts binary"
        slices = texts.select("text").mapInArrow(_sketch_counts, kind).repartition("slice").mapInArrow(_add_slices, kind).toPandas()
        counts = np.zeros((1 << _SKETCH_BITS - _SLICE_BITS, 1 << _SLICE_BITS))
        for k, part in zip(slices["slice"], slices["counts"]):
            counts[k] = np.frombuffer(part, np.int64)
        n = max(texts.count(), 1)
        # what other shingles of the same cell add on average
        expected = counts.mean()
        flat = max(FLAT_BELOW, 4 * expected / n, 1.5 / n)
        share = np.clip((counts.ravel() - expected) / n, flat, 1.0)
        idf = np.log(1 / share) / np.log(1 / flat) if flat < 1 else np.ones(counts.size)
        return ShingleWeights(np.maximum(idf, 0.02).astype(np.float32), counts.ravel().astype(np.float32))

    def __call__(self, runs: np.ndarray) -> np.ndarray:
        return self.idf[self._cell(runs)]

    def commonness(self, runs: np.ndarray) -> np.ndarray:
        return self.counts[self._cell(runs)]

    @staticmethod
    def _cell(runs: np.ndarray) -> np.ndarray:
        return (runs >> np.uint64(48 - _SKETCH_BITS)).astype(np.int64)


def _random(n: int, salt: int) -> np.ndarray:
    """Numbers in (0, 1) that are the same on every machine."""
    return ((mix64(np.arange(n, dtype=np.uint64) + np.uint64(salt << 32)) >> np.uint64(12)).astype(float) + 0.5) / (1 << 52)


class WeightedSampler:
    """Consistent weighted samples of many texts at once.

    A shingle's random numbers are looked up in a table by a hash that differs for each
    sample.  Most shingles have the weight 1, for which the outcome is a table as well.
    Outcomes are 64-bit integers: the value to minimise above, the identity of the sample
    (shingle and quantised weight) below, so one minimum yields both.
    """

    def __init__(self, samples: int):
        n = 1 << _TABLE_BITS
        self.r = -np.log(_random(n, 1) * _random(n, 2))
        self.log_c = np.log(-np.log(_random(n, 3) * _random(n, 4)))
        self.beta = _random(n, 5)
        self.salts = mix64(np.arange(1, samples + 1, dtype=np.uint64)) | np.uint64(1)
        self.plain = self._outcome(np.arange(n), np.zeros(n))

    def _outcome(self, at: np.ndarray, log_weight: np.ndarray) -> np.ndarray:
        r = self.r[at]
        t = np.floor(log_weight / r + self.beta[at])
        log_a = self.log_c[at] - r * (t - self.beta[at]) - r
        value = np.clip((log_a + 40) * (1 << 25), 0, (1 << 32) - 1).astype(np.uint64)
        return (value << np.uint64(32)) | (mix64(t.astype(np.int64).view(np.uint64)) >> np.uint64(32))

    def samples(self, runs: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One row of samples per text; ``starts`` is where each text's shingles begin."""
        out = np.empty((len(starts), len(self.salts)), np.uint64)
        mixed = mix64(runs)
        low, odd = mixed >> np.uint64(32), np.flatnonzero(weights != 1)
        log_weight = np.log(weights[odd])
        for k, salt in enumerate(self.salts):
            at = ((mixed * salt) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
            outcome = self.plain[at]
            outcome[odd] = self._outcome(at[odd], log_weight)
            out[:, k] = np.minimum.reduceat(outcome ^ low, starts)
        return out & np.uint64(0xFFFFFFFF)


def _band_keys(drawn: np.ndarray) -> np.ndarray:
    """One row of band keys per row of samples."""
    drawn = drawn.reshape(-1, BANDS, BAND_SIZE)
    keys = np.tile(mix64(np.arange(1, BANDS + 1, dtype=np.uint64)), (len(drawn), 1))
    for k in range(BAND_SIZE):
        keys = mix64(keys + drawn[:, :, k])
    return keys


def _signatures(texts: DataFrame, weights) -> DataFrame:
    """Per text with a word: a digest of its shingles, their mean weight, and the keys of its bands.

    Without common shingles both measures draw the same samples, so one set of bands is enough.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler(BANDS * BAND_SIZE)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            data, offsets = text_buffers(batch.column(1))
            for lo, hi in row_blocks(offsets, BLOCK_BYTES):
                runs, row, times = _weighted_shingles(data, offsets[lo:hi + 1])
                if not len(runs):
                    continue
                starts = np.flatnonzero(np.diff(row, prepend=-1))
                idf = weights.value(runs)
                rarity = np.add.reduceat(idf * times, starts) / np.add.reduceat(times, starts)
                keys = np.tile(_band_keys(sampler.samples(runs, idf * times, starts)), 2)
                common = np.logical_or.reduceat(idf != 1, starts)
                if common.any():
                    part = np.repeat(common, np.diff(np.append(starts, len(runs))))
                    keys[common, BANDS:] = _band_keys(sampler.samples(runs[part], times[part], np.flatnonzero(np.diff(row[part], prepend=-1))))
                used = np.ones(keys.shape, bool)
                used[~common, BANDS:] = False
                ends = np.append(0, np.cumsum(used.sum(1))).astype(np.int32)
                content = [np.add.reduceat(mix64(runs + np.uint64(s)) * times.astype(np.uint64), starts) for s in (1 << 50, 1 << 51)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[lo:hi][row[starts]], pa.int64()), *(pa.array(c.view(np.int64)) for c in content),
                    pa.array(rarity, pa.float32()), pa.ListArray.from_arrays(ends, keys[used].view(np.int64))],
                    names=["doc_id", "content", "content2", "rarity", "bands"])

    return texts.select("doc_id", "text").mapInArrow(run, "doc_id long, content long, content2 long, rarity float, bands array<long>")


def _similar(pairs: DataFrame, weights) -> DataFrame:
    """Pairs ``a``, ``b`` with texts ``text_a``, ``text_b`` that are similar enough by either measure."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (data_a, rows_a), (data_b, rows_b) = text_buffers(batch.column("text_a")), text_buffers(batch.column("text_b"))
            alike = []
            for lo, hi in row_blocks(rows_a + rows_b, BLOCK_BYTES):
                sides = [_weighted_shingles(d, r[lo:hi + 1]) for d, r in ((data_a, rows_a), (data_b, rows_b))]
                keys = np.concatenate([(row.astype(np.uint64) << _HASH_BITS) | runs for runs, row, _ in sides])
                times = np.concatenate([t for *_, t in sides])
                order = np.argsort(keys, kind="stable")
                keys, times = keys[order], times[order]
                row, weight = (keys >> _HASH_BITS).astype(np.int64), weights.value(keys & _MASK)
                both = np.flatnonzero(keys[1:] == keys[:-1])
                by_measure = []
                for w in (weight, np.ones(len(weight))):
                    shared = np.bincount(row[both], np.minimum(times[both], times[both + 1]) * w[both], hi - lo)
                    by_measure.append(shared / np.maximum(np.bincount(row, times * w, hi - lo) - shared, 1e-9))
                alike.append(np.maximum(*by_measure))
            alike = np.concatenate(alike) if alike else np.zeros(0)
            yield batch.select(["a", "b"]).filter(pa.array(alike >= SIMILARITY - 1e-6))

    return pairs.mapInArrow(run, "a long, b long")


def _verified(pairs: DataFrame, texts: DataFrame, weights) -> DataFrame:
    """The links among candidate ``pairs``; only texts that occur in a pair are moved.

    A Bloom filter of bounded size drops most others before the join that picks them.
    """
    pairs = stored(pairs)
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    wanted = stored(wanted)
    likely = maybe_listed(texts.select("doc_id", "text", F.col("doc_id").alias("key")), *bloom_filter(wanted.select(F.col("doc_id").alias("key"))))
    needed = likely.drop("key").join(wanted, "doc_id", "left_semi")
    for side in ("a", "b"):
        pairs = pairs.join(needed.withColumnsRenamed({"doc_id": side, "text": f"text_{side}"}), side)
    return _similar(pairs, weights).distinct()


def _in_open_buckets(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """Texts, with their class, from buckets that hold several classes."""
    labelled = (buckets.join(classes, buckets["doc_id"] == classes["node"], "left")
                .select("key", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    several = labelled.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi")
    return labelled.join(several.select("key"), "key").select("doc_id", "component").distinct()


def _rare_shingles(texts: DataFrame, weights) -> DataFrame:
    """The rarest shingles of each text, up to the weight that similar texts may differ in.

    By each measure (``plain`` and ``weighted``) a row has the weight of the whole text, and
    in ``plain_left`` and ``weighted_left`` that of this shingle and all more common ones.
    """
    names = ["plain", "plain_left", "weighted", "weighted_left"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            for lo, hi in row_blocks(offsets, BLOCK_BYTES):
                runs, row, times = _weighted_shingles(data, offsets[lo:hi + 1])
                order = np.lexsort((runs, weights.value.commonness(runs), row))
                runs, row, times = runs[order], row[order], times[order].astype(float)
                starts = np.searchsorted(row, np.arange(hi - lo))
                keep, sums = np.zeros(len(runs), bool), []
                for weight in (times, weights.value(runs) * times):
                    before = np.cumsum(weight) - weight
                    before -= np.append(before, 0)[starts][row]
                    total = np.bincount(row, weight, hi - lo)[row]
                    keep |= before <= (1 - SIMILARITY + 1e-6) * total
                    sums += [total, total - before]
                part = batch.slice(lo, hi - lo).select(["doc_id", "component"]).take(pa.array(row[keep]))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(runs[keep].view(np.int64)), *(pa.array(x[keep], pa.float32()) for x in sums)],
                    names=["doc_id", "component", "shingle", *names])

    return texts.mapInArrow(run, "doc_id long, component long, shingle long, " + ", ".join(f"{n} float" for n in names))


def _may_be_similar(measure: str) -> Column:
    """Whether two texts whose first shared shingle is this one can still be similar enough."""
    left = F.least(f"{measure}_left", f"other_{measure}_left")
    return left >= (SIMILARITY / (1 + SIMILARITY) - 1e-5) * (F.col(measure) + F.col(f"other_{measure}"))


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` (the smallest id of its class) of every document."""
    texts = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    weights = documents.sparkSession.sparkContext.broadcast(ShingleWeights.of(texts))
    signed = stored(_signatures(texts, weights))
    same = signed.groupBy("content", "content2").agg(F.min("doc_id").alias("first"), F.min("rarity").alias("rarity"), F.min_by("bands", "doc_id").alias("bands"))
    buckets = same.select(F.col("first").alias("doc_id"), "rarity", F.explode(F.array_distinct("bands")).alias("key"))
    shared = buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    buckets = stored(buckets.join(shared, "key"))
    copies = (signed.join(same.select("content", "content2", "first"), ["content", "content2"])
              .select(F.col("first").alias("a"), F.col("doc_id").alias("b")).where("a != b"))

    pair = F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b")
    leaders = buckets.groupBy("key").agg(F.min(F.struct("rarity", "doc_id"))["doc_id"].alias("other_doc_id"))
    candidates = buckets.join(leaders, "key").where("doc_id != other_doc_id").select(*pair).distinct()
    links = stored(_verified(candidates, texts, weights))

    undecided = stored(_in_open_buckets(buckets, connected_components(links)))
    rare = stored(_rare_shingles(texts.join(undecided, "doc_id"), weights))
    for leaders_only in (True, False):
        # a shingle within one class, or in one text only, gives no pair
        columns = [c for c in rare.columns if c != "shingle"]
        leader = F.min(F.struct((-F.col("plain_left") / F.col("plain")).alias("place"), *columns))
        several = (rare.groupBy("shingle").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), leader.alias("leader"))
                   .where("lo != hi").select("shingle", *[F.col(f"leader.{c}").alias(f"other_{c}") for c in columns]))
        others, apart = several, F.col("other_component") != F.col("component")
        if not leaders_only:
            rare = rare.join(several.select("shingle"), "shingle")
            others, apart = rare.withColumnsRenamed({c: f"other_{c}" for c in columns}), F.col("other_component") < F.col("component")
        pairs = rare.join(others, "shingle").where(apart & (_may_be_similar("plain") | _may_be_similar("weighted"))).select(*pair).distinct()
        links = links.union(stored(_verified(pairs, texts, weights)))
        if leaders_only:
            merged = connected_components(links)
            rare = stored(rare.join(merged, rare["doc_id"] == merged["node"], "left")
                          .select(*[rare[c] for c in rare.columns if c != "component"], F.coalesce(merged["component"], rare["doc_id"]).alias("component")))

    classes = connected_components(links.union(copies))
    return (documents.select("doc_id").join(classes, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", F.coalesce("component", "doc_id").alias("class_id")))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each class: the one with the smallest ``doc_id``."""
    classes = near_duplicate_classes(documents).where("doc_id != class_id").select("doc_id").distinct()
    return documents.join(classes, "doc_id", "left_anti").select(documents.columns)


def near_duplicates_job(spark, data_dir):
    """Class of every document; a document alone in its class has its own id."""
    classes = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))
