"""Near duplicates by SimHash fingerprints that differ in three bits or fewer.

A bit of a fingerprint is 1 where it is set in over half the hashes of a text's runs of three
words.  Two fingerprints at distance three or less meet at a value between them, so each one
writes the values around it and equal values bring neighbours together:

1. Half of three is one and a half.  One differing bit is therefore set aside: each
   fingerprint leaves out a third of its bits in turn and writes all values within one bit of
   the rest.  Fingerprints that meet no other one there have no neighbour.
2. Those that do meet write whole values: all within one bit, and, where their number of ones
   is odd, those that differ in two bits of one half.  Fingerprints at distance three differ
   in this parity, and two of their three bits lie in the same half, so they meet at a value
   one bit from one and two bits from the other.

All that meet at a value are within three bits of any of them that is one bit or less away,
and get one link each to the smallest such.  No more than 1057 different fingerprints can meet
at a value, whatever the data.  Equal fingerprints count once until the end.

Defined results: null and blank texts have fingerprint zero and are linked like any other; a
text of one or two words has one run.  Repeated rows each get a result.  Rows without a
``doc_id`` take part, but do not name a component; it is null where no row has an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.skew import salted_join
from ..sources.tables import read_table
from .components import connected_components
from .steps import stored

RADIUS = 3
RUN_WORDS = 3
SEED = 42
_BLOCK = 1 << 20
_LOW_BITS = np.uint64(0x0101010101010101)


def run_hashes(text: bytes) -> np.ndarray:
    """XXH64 of each run of words of a text, its letters A-Z lower-cased."""
    words = text.lower().split()
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    width = min(RUN_WORDS, len(words))
    runs = map(slice, starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    return np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, runs), repeat(SEED)), np.uint64)


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per group of consecutive hashes the bits set in over half of them; 0 for an empty group."""
    out = np.zeros(len(sizes), np.uint64)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return out
    ends = np.cumsum(sizes[filled])
    # eight counts share a 64-bit word, a byte each, so at most 255 hashes are added at a time
    cuts = np.union1d(np.arange(0, ends[-1], 255), ends - sizes[filled])
    groups = np.searchsorted(cuts, ends - sizes[filled])
    for bit in range(8):
        added = np.add.reduceat(hashes >> np.uint64(bit) & _LOW_BITS, cuts)
        counts = np.add.reduceat(added.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), groups)
        ones = (2 * counts > sizes[filled][:, None]).astype(np.uint64)
        out[filled] |= (ones << np.arange(bit, 64, 8, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return out


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, waiting, size = [np.zeros(0, np.uint64)], [], 0
        for k, text in enumerate(batch.column(0).cast(pa.binary()), 1):
            waiting.append(run_hashes(text.as_py() or b""))
            size += len(waiting[-1])
            if size > _BLOCK or k == batch.num_rows:
                found.append(majority_bits(np.concatenate(waiting), np.array([*map(len, waiting)])))
                waiting, size = [], 0
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(np.concatenate(found).view(np.int64))],
                                         names=[*batch.schema.names[1:], "_bits"])


def with_fingerprints(documents: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of each document and its fingerprint as a long, ``_bits``."""
    schema = documents.select(*keep).schema.add("_bits", "long")
    return documents.select(F.col("text").alias("_text"), *keep).mapInArrow(_fingerprints, schema)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _table(columns: str, rows: list[tuple]) -> Column:
    """A constant array of structs."""
    names = columns.split()
    parts = [np.array(column) for column in zip(*rows)]
    return F.arrays_zip(*(F.lit(part.tolist()).alias(name) for name, part in zip(names, parts)))


def _rough_variants() -> Column:
    """For each third of the bits: what to keep of a fingerprint, and what to flip in it."""
    rows, whole = [], (1 << 64) - 1
    for low, high in ((0, 21), (21, 42), (42, 64)):
        out = (1 << high) - (1 << low)
        rows += [(_signed(whole ^ out), _signed(1 << low | flip)) for flip in [0, *(1 << k for k in range(64) if not low <= k < high)]]
    return _table("held flip", rows)


def _whole_variants(two_bits: bool) -> Column:
    rows = [(0, True), *((_signed(1 << k), True) for k in range(64))]
    if two_bits:
        rows += [(_signed(1 << a | 1 << b), False) for half in (range(32), range(32, 64)) for a, b in combinations(half, 2)]
    return _table("flip inner", rows)


def neighbour_links(fingerprints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all neighbours among different fingerprints ``_bits``."""
    rough = (fingerprints.select("_bits", F.explode(_rough_variants()).alias("v"))
             .select("_bits", F.col("_bits").bitwiseAND(F.col("v.held")).bitwiseXOR(F.col("v.flip")).alias("value")))
    here = Window.partitionBy("value")
    meeting = (rough.withColumns({"low": F.min("_bits").over(here), "high": F.max("_bits").over(here)})
               .where("low < high").select("_bits").distinct())
    variants = F.when(F.bit_count("_bits") % 2 == 0, _whole_variants(False)).otherwise(_whole_variants(True))
    whole = (meeting.select("_bits", F.explode(variants).alias("v"))
             .select("_bits", F.col("_bits").bitwiseXOR(F.col("v.flip")).alias("value"), "v.inner"))
    leader = F.min(F.when(F.col("inner"), F.col("_bits"))).over(here)
    return (whole.select(leader.alias("a"), F.col("_bits").alias("b")).where("a != b").distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= RADIUS))


def simhash_components(documents: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep``, the ``fingerprint`` in hexadecimal digits and ``component_id``, the
    smallest ``doc_id`` that links reach.  A kept column with the name of a result is replaced."""
    keep = [c for c in keep if c not in ("fingerprint", "component_id")]
    rows = stored(with_fingerprints(documents.withColumn("_id", F.col("doc_id")), ["_id", *keep]), "fingerprints")
    kinds = stored(rows.groupBy("_bits").agg(F.min("_id").alias("_lowest")), "fingerprints")
    parts = connected_components(neighbour_links(kinds.select("_bits")))
    kinds = kinds.join(parts, F.col("_bits") == F.col("node"), "left").select("_bits", "_lowest", "component")
    linked = kinds.where("component IS NOT NULL")
    smallest = linked.groupBy("component").agg(F.min("_lowest").alias("component_id"))
    named = (linked.join(smallest, "component").select("_bits", "component_id")
             .union(kinds.where("component IS NULL").select("_bits", "_lowest")))
    # a fingerprint with more rows than an average task gets is spread over several tasks
    share = 1 + rows.count() // int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (salted_join(named, rows, "_bits", spread_by="_id", rows_per_task=share)
            .select(*keep, F.lower(F.lpad(F.hex("_bits"), 16, "0")).alias("fingerprint"), "component_id"))


def simhash_neighbours_job(spark, data_dir):
    """The near-duplicate component of every document."""
    return simhash_components(read_table(spark, data_dir, "documents"), ["doc_id"])
