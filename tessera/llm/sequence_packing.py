"""Pack tokenised documents into fixed-length sequences by bulk-synchronous best fit.

Pieces and gaps are both kept sorted by length.  In each step the pieces of one length,
longest first, are matched with the smallest gaps that hold them; conflicts between
pieces that want the same gap are settled by rank, the gaps shrink, and the next length
follows.  A step treats equal lengths as one class with a count, so all steps together
need a few thousand numbers however many documents there are.  The ranks of the pieces
and their places are computed by Spark over the whole table.

Defined results: a null text counts as empty and is a single end token; repeated rows are
packed each; an empty table gives no sequences.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from ..sources.tables import read_table
from .running_totals import with_running_total
from .steps import stored

CAPACITY = 2048
END_TOKEN = 0
PIECES = "piece integer, start long, length long, ids binary"


class WordTokenizer:
    """Token ids of texts, remembering the ids of words and of their parts.

    Tokenizers that treat words apart are asked once per word, for many words at a time:
    a mark between the words tells where the ids of one end.  Where the tokenizer also has a
    rule that splits words into runs of letters, digits and marks, it is asked for those runs,
    as there are far fewer of them.  Other tokenizers get whole texts.  The memory holds
    ``most_words`` entries; what is new later is looked up each time.
    """

    MARK = b"~"

    def __init__(self, path: str, most_words: int = 700_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.most_words, self.known = Tokenizer.from_file(path), most_words, {}
        self.mark = self._ids("~")
        self.apart = self._ids("a ~ b") == self._ids("a") + self.mark + self._ids("b") and len(self.mark) == 1
        self.any_case = self._ids("ABC'S") == self._ids("abc's")
        self.parts = self._parts_rule()

    def _parts_rule(self) -> regex.Pattern | None:
        """The rule by which the tokenizer itself splits words, if it drops all else."""
        first = (json.loads(self.tokenizer.to_str()).get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0]
        if first.get("type") != "Split" or first["behavior"] != "Removed" or not first["invert"] or not self.any_case:
            return None
        return regex.compile(first["pattern"]["Regex"])

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if not self.apart:
            return [np.array(self._ids(t), "<u4").tobytes() for t in texts]
        words = [self._split(t.encode()) for t in texts]
        known = self.known
        new = {w for ws in words for w in ws if w not in known}
        fresh = self._new_words(new) if new else {}
        if len(known) + len(fresh) > self.most_words:
            return [b"".join([known[w] if w in known else fresh[w] for w in ws]) for ws in words]
        known.update(fresh)
        return [b"".join([known[w] for w in ws]) for ws in words]

    def _split(self, text: bytes) -> list[bytes]:
        if self.any_case and b"<|" in text:  # names of special tokens keep their case
            return [w if b"<|" in w else w.lower() for w in text.split()]
        return (text.lower() if self.any_case else text).split()

    def _new_words(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Ids of words, and of their parts, that are not in the memory."""
        split = {}
        if self.parts:
            for word in words:
                if not (text := word.decode()).isalpha() and b"<|" not in word and is_normalized("NFC", text):
                    split[word] = [part.encode() for part in self.parts.findall(text)]
        asked = {w for w in words if w not in split}
        asked.update(part for parts in split.values() for part in parts if part not in self.known)
        out = self._encode_words(list(asked))
        for word, parts in split.items():
            out[word] = b"".join([out[part] if part in asked else self.known[part] for part in parts])
        return out

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        plain = [w for w in words if self.MARK not in w and b"<|" not in w]
        out = {w: np.array(self._ids(w.decode()), "<u4").tobytes() for w in set(words).difference(plain)}
        for lo in range(0, len(plain), 20_000):
            part = plain[lo:lo + 20_000]
            ids = np.array(self._ids(b" ~ ".join(part).decode()), "<u4")
            ends = np.append(np.flatnonzero(ids == self.mark[0]), len(ids)).tolist()
            raw, start = ids.tobytes(), 0
            for word, end in zip(part, ends, strict=True):
                out[word] = raw[4 * start:4 * end]
                start = end + 1
        return out


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    return WordTokenizer(path)


def tokenized_pieces(documents: DataFrame, tokenizer_file: str, keep: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Token ids of each text and an end token, cut into pieces of at most ``capacity``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = _tokenizer(tokenizer_file), np.array([END_TOKEN], "<u4").tobytes()
        for batch in batches:
            for lo in range(0, batch.num_rows, 250):
                part = batch.slice(lo, 250)
                row, piece, start, ids = [], [], [], []
                for k, all_ids in enumerate(tokenizer.encode(part.column(0).fill_null("").to_pylist())):
                    all_ids += end
                    for p, at in enumerate(range(0, len(all_ids), 4 * capacity)):
                        row.append(k)
                        piece.append(p)
                        start.append(at // 4)
                        ids.append(all_ids[at:at + 4 * capacity])
                yield pa.RecordBatch.from_arrays(
                    [*part.take(pa.array(row, pa.int64())).columns[1:], pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=[*batch.schema.names[1:], "piece", "start", "length", "ids"])

    schema = documents.select(*keep).schema
    for name, kind in (x.split() for x in PIECES.split(", ")):
        schema = schema.add(name, kind)
    return documents.select(F.col("text").alias("_text"), *keep).mapInArrow(run, schema)


def best_fit_steps(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, given how many pieces have it.

    Each step is (length, first rank, pieces, first sequence, pieces per sequence, offset):
    pieces of that length, by rank, fill neighbouring sequences from that offset on.
    """
    steps, opened = [], 0
    gaps: list[int] = []  # ascending sizes of the open gaps
    bins = defaultdict(list)  # by gap: (first sequence, sequences)
    shortest = min(counts, default=0)

    def put(gap: int, first: int, n: int) -> None:
        if n and gap >= shortest:
            if not bins[gap]:
                insort(gaps, gap)
            bins[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                each = capacity // length
                put(capacity, opened, -(-left // each))
                opened += -(-left // each)
                continue
            gap = gaps[at]
            first, n = bins[gap].pop()
            if not bins[gap]:
                gaps.pop(at)
            each = min(gap // length, left)
            used = min(n, left // each)
            steps.append((length, rank, used * each, first, each, capacity - gap))
            put(gap, first + used, n - used)
            put(gap - each * length, first, used)
            rank, left = rank + used * each, left - used * each
    return steps


def pack_pieces(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` from 1 to ``capacity``.

    ``order`` names columns that tell pieces of one length apart; it spreads the work.
    """
    spark = pieces.sparkSession
    checkpoint_root(spark)
    pieces = pieces.checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    steps, before, total = [], {}, 0
    for length in sorted(counts):
        before[length] = total
        total += counts[length]
    for length, rank, n, first, each, offset in best_fit_steps(counts, capacity):
        steps.append((length, before[length] + rank, before[length] + rank + n, first, each, offset))
    plan = spark.createDataFrame(steps, "length long, _from long, _to long, _first long, _each long, _offset long")
    ranked = with_running_total(pieces.withColumn("_one", F.lit(1)), ["length", *order], "_one", "_rank").withColumn("_rank", F.col("_rank") - 1)
    placed = ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
    nth = F.col("_rank") - F.col("_from")
    return placed.select(
        *[ranked[c] for c in pieces.columns],
        (F.col("_first") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_each") * ranked["length"]).alias("offset"))


def packed_documents(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document: its token ids, its sequence and its offset in there.

    ``ids`` holds little-endian unsigned 32-bit integers; the pieces of a sequence in the
    order of ``offset`` are its tokens.  Places are found from the lengths alone, and the
    stored ids join them once at the end.
    """
    pieces = stored(tokenized_pieces(documents, tokenizer_file, ["doc_id"], capacity).withColumn("_key", F.monotonically_increasing_id()))
    places = pack_pieces(pieces.select("_key", "doc_id", "piece", "length"), ["doc_id", "piece"], capacity)
    return pieces.join(places.select("_key", "sequence_id", "offset"), "_key").drop("_key")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sequence_packing_job(spark, data_dir, tokenizer_file: str | None = None):
    """Places of all documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    packed = packed_documents(read_table(spark, data_dir, "documents"), tokenizer_file or tokenizer_path())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
