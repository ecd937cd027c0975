"""Toxicity by two Kneser-Ney language models, one of toxic and one of ordinary text.

Both models count an expression (a word, or a pair of words) by the number of different
words it follows, as Kneser-Ney smoothing does for its lower orders.  A passage that is
copied many times therefore counts once, while an insult used all over the place counts
often.  Rare expressions fall back on counts that the two classes share, so they speak
for neither.  A text's score compares its log-likelihoods under both models per word.

Training reads at most ``max_rows`` labelled texts of each class, picked by a hash of
the text; everything the driver collects comes from that sample.

Defined results: null and empty texts have no evidence and a score below 0.05; everything
scores 0 if the labels hold no toxic or no ordinary text.  Repeated rows and other columns do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .holdout import id_remainder
from .word_hashes import WHITE_SPACE, byte_codes, lookup, mix64, row_blocks, row_sums, text_buffers, word_hashes

THRESHOLD = 0.7
#: Words are compared in lower case and without punctuation around them.
WORDS = byte_codes(WHITE_SPACE + b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", fold_case=True)


@dataclass
class ToxicityModel:
    """Evidence (log-likelihood ratio) of words and of word pairs, by ascending hash."""

    words: np.ndarray
    word_evidence: np.ndarray
    pairs: np.ndarray
    pair_evidence: np.ndarray
    cut: float | None = None

    def evidence(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean evidence per word of each row; 0 for a row without words."""
        words, rows = word_hashes(data, offsets, WORDS)
        at = lookup(self.words, words)
        found = np.where(at >= 0, self.word_evidence[at], 0.0) if len(self.words) else np.zeros(len(words))
        if len(self.pairs) and len(words):
            at = lookup(self.pairs, _pair(_previous(words, rows), words))
            found = np.where(at >= 0, self.pair_evidence[at], found)
        return row_sums(found, rows) / np.maximum(np.diff(rows), 1)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        """Between 0 and 1, and THRESHOLD where the evidence reaches the learnt cut."""
        if self.cut is None:
            return np.zeros(len(evidence))
        at_cut = np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(at_cut + 4 * (evidence / self.cut - 1), -30, 30)))


def _previous(words: np.ndarray, rows: np.ndarray, back: int = 1) -> np.ndarray:
    """The word ``back`` places before each word of the same row; 0 before its start."""
    out = np.zeros(len(words), np.uint64)
    out[back:] = words[:-back]
    starts = rows[:-1]
    for k in range(back):
        at = starts + k
        out[at[at < rows[1:]]] = 0
    return out


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(first * np.uint64(3) + second)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Different (word before, previous word, word) triples of each block of texts."""
    for batch in batches:
        data, offsets = text_buffers(batch.column("text"))
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int32)
        for lo, hi in row_blocks(offsets):
            words, rows = word_hashes(data, offsets[lo:hi + 1], WORDS)
            columns = [np.repeat(toxic[lo:hi], np.diff(rows)), *(x.view(np.int64) for x in (
                _previous(words, rows, 2), _previous(words, rows), words))]
            table = pd.DataFrame(dict(zip(("toxic", "before", "previous", "word"), columns))).drop_duplicates()
            yield pa.RecordBatch.from_pandas(table, preserve_index=False)


def _sample(labelled: DataFrame, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows of each class at most, the same ones in every run."""
    counts = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    share = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1e6
    keep = F.lit(False)
    for toxic, n in counts.items():
        keep = keep | ((F.col("toxic") == toxic) & (share < max_rows / max(n, 1)))
    return labelled.where(keep)


def _ratio(strong: pd.DataFrame, n: np.ndarray | pd.DataFrame, shared: np.ndarray, backoff: np.ndarray,
           discount: float) -> tuple[np.ndarray, np.ndarray]:
    """Smoothed probabilities under the toxic and the ordinary model."""
    return tuple(np.maximum(strong[c].to_numpy() - discount, 0) / np.maximum(np.asarray(n[c], float), 1) + backoff * shared[k]
                 for k, c in enumerate(("toxic", "ordinary")))


def _contrast(toxic: np.ndarray, ordinary: np.ndarray, margin: float = 1.0) -> np.ndarray:
    """Log ratio above ``margin``, else 0.

    Toxic texts consist of ordinary words for the most part, so ordinary expressions are
    no evidence against an insult; and a small ratio may be chance.
    """
    return np.maximum(np.log(toxic / ordinary) - margin, 0)


def train_toxicity(labelled: DataFrame, max_rows: int = 4000, discount: float = 4.0) -> ToxicityModel:
    """Fit both models and the cut between the classes on ``text`` with ``toxic`` 0 or 1.

    Expressions with ``discount`` contexts or fewer are left to the shared counts.
    """
    labelled = labelled.where(F.col("toxic").isin(0, 1)).select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int"))
    sample = _sample(labelled, max_rows)
    triples = sample.mapInArrow(_contexts, "toxic int, before long, previous long, word long").distinct()
    by_class = [F.count(F.when(F.col("toxic") == k, 1)).alias(c) for k, c in ((1, "toxic"), (0, "ordinary"))]
    sums = [F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")]
    pairs = triples.groupBy("previous", "word").agg(*by_class).persist()
    seen = [(F.col(c) > 0).cast("long").alias(c) for c in ("toxic", "ordinary")]
    words = pairs.select("word", *seen).groupBy("word").agg(*sums)
    strong = F.greatest("toxic", "ordinary") > discount
    totals = words.agg(*sums, *(F.sum(F.least(F.col(c), F.lit(discount))).alias(f"low_{c}") for c in ("toxic", "ordinary"))).first()
    follows = pairs.groupBy("previous").agg(
        F.sum("toxic").alias("n_toxic"), F.sum("ordinary").alias("n_ordinary"), F.count("*").alias("kinds"))
    strong_words = words.where(strong).toPandas()
    strong_pairs = pairs.where(strong).join(follows, "previous").toPandas()
    pairs.unpersist()
    empty = np.zeros(0, np.uint64), np.zeros(0)
    if not totals["toxic"] or not totals["ordinary"]:
        return ToxicityModel(*empty, *empty)

    n = {c: totals[c] for c in ("toxic", "ordinary")}
    shared = (strong_words["toxic"] + strong_words["ordinary"]).to_numpy() / (n["toxic"] + n["ordinary"])
    backoff = (totals["low_toxic"] + totals["low_ordinary"]) / (n["toxic"] + n["ordinary"])
    toxic, ordinary = _ratio(strong_words, n, (shared, shared), backoff, discount)
    keys = strong_words["word"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, toxic, ordinary = keys[order], toxic[order], ordinary[order]

    at = lookup(keys, strong_pairs["word"].to_numpy().view(np.uint64))
    strong_pairs, at = strong_pairs[at >= 0], at[at >= 0]
    after = {"toxic": strong_pairs["n_toxic"], "ordinary": strong_pairs["n_ordinary"]}
    known = strong_pairs["n_toxic"] + strong_pairs["n_ordinary"]
    weight = np.minimum(1.0, discount * strong_pairs["kinds"] / known).to_numpy()
    pair_toxic, pair_ordinary = _ratio(strong_pairs, after, (toxic[at], ordinary[at]), weight, discount)
    pair_keys = _pair(strong_pairs["previous"].to_numpy().view(np.uint64), strong_pairs["word"].to_numpy().view(np.uint64))
    order = np.argsort(pair_keys)
    model = ToxicityModel(keys, _contrast(toxic, ordinary), pair_keys[order], _contrast(pair_toxic, pair_ordinary)[order])
    seen_rows = with_evidence(sample, model, ["toxic"]).toPandas()
    model.cut = _cut(seen_rows["evidence"].to_numpy(), seen_rows["toxic"].to_numpy() == 1)
    return model


def _cut(evidence: np.ndarray, toxic: np.ndarray, false_alarm: float = 3.0) -> float | None:
    """The positive value that splits the classes best, in the middle of its gap.

    Errors count as shares of their class.  A false alarm weighs ``false_alarm`` misses,
    as ordinary texts are far more common than toxic ones.
    """
    order = np.argsort(evidence, kind="stable")
    evidence, toxic = evidence[order], toxic[order]
    cost = np.cumsum(toxic) / max(toxic.sum(), 1) - false_alarm * np.cumsum(~toxic) / max((~toxic).sum(), 1)
    between = np.flatnonzero((evidence[1:] > evidence[:-1]) & (evidence[1:] > 0))
    if not len(between):
        return None
    best = between[np.argmin(cost[between])]
    return float((max(evidence[best], 0) + evidence[best + 1]) / 2)


def toxicity_of(documents: DataFrame, model: ToxicityModel) -> Column:
    """Mean evidence and score of each ``text``, as a struct."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("evidence double, score double")
    def judge(texts: pa.Array) -> pa.Array:
        data, offsets = text_buffers(texts)
        found = [shared.value.evidence(data, offsets[lo:hi + 1]) for lo, hi in row_blocks(offsets)]
        evidence = np.concatenate([np.zeros(0), *found])
        return pa.StructArray.from_arrays([pa.array(evidence), pa.array(shared.value.score(evidence))], names=["evidence", "score"])

    return judge(F.col("text"))


def with_evidence(documents: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of each document, with its mean evidence and score.

    A kept column with the name of a result is replaced by it.
    """
    keep = [c for c in keep if c not in ("evidence", "score")]
    return documents.select(*keep, toxicity_of(documents, model).alias("_toxicity")).select(*keep, "_toxicity.*")


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts and marks of the labelled documents set aside for training."""
    train = documents.where(id_remainder("doc_id", 3) != 1).select("doc_id", "text")
    return train.join(labels.select("doc_id", "toxic"), "doc_id")


def toxicity_job(spark, data_dir):
    """Score every document; a third of the ids is held out from training."""
    documents = read_table(spark, data_dir, "documents")
    model = train_toxicity(labelled_texts(documents, read_table(spark, data_dir, "labels")))
    return with_evidence(documents, model, ["doc_id"]).select(
        "doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence")
