"""Language identification by character language models.

Each language gets an interpolated Kneser-Ney model over runs of up to four characters.
Runs are keyed by a 64-bit hash (16 bits for each character) and all languages share one
sorted hash array per length, with one column of log-probabilities per language.  A text
is given to the language under which its cross-entropy per character is lowest.  It is
rejected if even that is far above what texts of that language showed in training.

Training counts at most about ``max_rows`` different texts of each language, picked by a hash
of the text; everything the driver collects comes from that sample.

Defined results: null texts and texts without a letter are ``und`` with score 0, as is
everything if there is nothing to learn from.  Repeated rows and other columns don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .holdout import id_remainder
from .steps import stored
from .word_hashes import lookup, row_blocks, row_sums, text_buffers

UNKNOWN = "und"
ORDER = 4
BLOCK_BYTES = 1 << 17
_SLOTS = 22


def _low(codes: np.ndarray, characters: int) -> np.ndarray:
    """The last ``characters`` characters of each run."""
    return codes & np.uint64((1 << 16 * characters) - 1)


def letter_runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the runs of ORDER characters that end at each character, and row offsets.

    Texts are lower-cased and anything but letters becomes a single blank.
    """
    texts = texts.fill_null("")
    for lo, hi in row_blocks(text_buffers(texts)[1], BLOCK_BYTES):
        part = pc.utf8_trim_whitespace(pc.replace_substring_regex(pc.utf8_lower(texts[lo:hi]), r"[^\p{L}\p{M}]+", " "))
        rows = np.append(0, np.cumsum(pc.utf8_length(part).to_numpy(zero_copy_only=False).astype(np.int64)))
        chars = np.frombuffer("".join(part.to_pylist()).encode("utf-32-le"), np.uint32)
        chars = ((chars ^ (chars >> 16)) & 0xFFFF).astype(np.uint64)
        row_start = np.repeat(rows[:-1], np.diff(rows))
        runs, at = chars.copy(), np.arange(len(chars))
        for back in range(1, ORDER):
            earlier = np.full(len(chars), ord(" "), np.uint64)
            earlier[back:] = chars[:-back]
            earlier[at - back < row_start] = ord(" ")
            runs |= earlier << np.uint64(16 * back)
        yield runs, rows


@dataclass
class LanguageModel:
    """Log-probabilities per language of all known runs, one sorted array per length."""

    languages: list[str]
    keys: list[np.ndarray] = field(default_factory=list)
    log_probs: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    log_backoffs: list[np.ndarray] = field(default_factory=list)
    usual: np.ndarray | None = None
    spread: np.ndarray | None = None

    def __post_init__(self) -> None:
        self._slots = None

    def _slot(self, runs: np.ndarray) -> np.ndarray:
        return ((runs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS)).astype(np.int64)

    def log_prob(self, runs: np.ndarray) -> np.ndarray:
        """Log-probability of the last character of each run, given those before it."""
        if self._slots is None:  # where to look first: most runs are found there at once
            self._slots = np.zeros(1 << _SLOTS, np.int32)
            self._slots[self._slot(self.keys[-1])] = np.arange(len(self.keys[-1]))
        at = self._slots[self._slot(runs)]
        out = self.log_probs[-1][at]
        missed = np.flatnonzero(self.keys[-1][at] != runs)
        if len(missed):
            kinds, back = np.unique(runs[missed], return_inverse=True)
            out[missed] = self._search(kinds)[back]
        return out

    def _search(self, runs: np.ndarray) -> np.ndarray:
        """The same by search in the sorted arrays, backing off to shorter runs."""
        out = np.zeros((len(runs), len(self.languages)), np.float32)
        todo = np.arange(len(runs))
        for n in range(ORDER, 0, -1):
            part = _low(runs[todo], n)
            at = lookup(self.keys[n - 1], part)
            out[todo[at >= 0]] += self.log_probs[n - 1][at[at >= 0]]
            todo, part = todo[at < 0], part[at < 0]
            if n > 1:
                context = lookup(self.contexts[n - 1], part >> np.uint64(16))
                out[todo[context >= 0]] += self.log_backoffs[n - 1][context[context >= 0]]
        out[todo] += np.float32(np.log(1e-6))
        return out

    def cross_entropy(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per row the nats per character under each language, and the number of characters."""
        found, sizes = [np.zeros((0, len(self.languages)))], [np.zeros(0, np.int64)]
        for runs, rows in letter_runs(texts):
            sizes.append(np.diff(rows))
            found.append(-row_sums(self.log_prob(runs), rows) / np.maximum(sizes[-1], 1)[:, None])
        return np.concatenate(found), np.concatenate(sizes)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column("lang").to_numpy(zero_copy_only=False)
        first = 0
        for runs, rows in letter_runs(batch.column("text")):
            lang = np.repeat(langs[first:first + len(rows) - 1], np.diff(rows))
            first += len(rows) - 1
            table = pd.DataFrame({"lang": lang.astype(object), "run": runs.view(np.int64)}).groupby(["lang", "run"], as_index=False).size()
            yield pa.RecordBatch.from_arrays([pa.array(table["lang"], pa.string()), pa.array(table["run"], pa.int64()), pa.array(table["size"], pa.int64())], names=["lang", "run", "n"])


def _by_language(rows: np.ndarray, column: np.ndarray, shape: tuple[int, int], values: np.ndarray) -> np.ndarray:
    return np.bincount(rows * shape[1] + column, weights=values, minlength=shape[0] * shape[1]).reshape(shape)


def _smoothed(languages: list[str], runs: np.ndarray, lang: np.ndarray, counts: np.ndarray, discount: float) -> LanguageModel:
    """Interpolated Kneser-Ney: shorter runs count the different characters before them."""
    levels = [(runs, lang, counts.astype(float))]
    for n in range(ORDER - 1, 0, -1):
        longer, its_lang, _ = levels[0]
        pairs = pd.DataFrame({"run": _low(longer, n), "lang": its_lang}).groupby(["run", "lang"], as_index=False).size()
        levels.insert(0, (pairs["run"].to_numpy(), pairs["lang"].to_numpy(), pairs["size"].to_numpy(float)))
    model, width = LanguageModel(languages), len(languages)
    lower = None
    for n, (run, column, count) in enumerate(levels, 1):
        keys, row = np.unique(run, return_inverse=True)
        contexts, context = np.unique(keys >> np.uint64(16), return_inverse=True)
        n_run = _by_language(row, column, (len(keys), width), count)
        shape = (len(contexts), width)
        everyone = np.tile(np.arange(width), len(keys))
        total = _by_language(np.repeat(context, width), everyone, shape, n_run.ravel())
        kinds = _by_language(np.repeat(context, width), everyone, shape, (n_run > 0).ravel().astype(float))
        backoff = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        below = np.full((len(keys), width), 1 / 65536) if lower is None else lower[lookup(model.keys[-1], _low(keys, n - 1))]
        probs = np.maximum(n_run - discount, 0) / np.maximum(total, 1)[context] + backoff[context] * below
        model.keys.append(keys)
        model.contexts.append(contexts)
        model.log_probs.append(np.log(probs).astype(np.float32))
        model.log_backoffs.append(np.log(backoff).astype(np.float32))
        lower = probs
    return model


def _sample(labelled: DataFrame, max_rows: int) -> DataFrame:
    """About ``max_rows`` different texts of each language at most, the same ones in every run.

    The driver gets one count per language first, so that no other text is shuffled.
    """
    kinds = labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()
    share, keep = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1e6, F.lit(False)
    for lang, n in kinds:
        keep = keep | ((F.col("lang") == lang) & (share < max_rows / max(n, 1)))
    return labelled.where(keep).distinct()


def train_languages(labelled: DataFrame, max_rows: int = 2000, discount: float = 0.75) -> LanguageModel | None:
    """Fit the models on ``text`` and ``lang``; None if no row has both."""
    sample = stored(_sample(labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang"), max_rows), "sample")
    found = sample.mapInArrow(_counts, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n")).toPandas()
    if found.empty:
        return None
    languages = sorted(found["lang"].unique())
    model = _smoothed(languages, found["run"].to_numpy().view(np.uint64), np.searchsorted(languages, found["lang"]), found["n"].to_numpy(), discount)
    # filtered here, as a filter in Spark would have each text judged twice, by two processes at once
    seen = with_language(sample, model, ["lang"]).select("lang", "lang_pred", "entropy", "n_letters").toPandas()
    seen = seen[seen["lang"] == seen["lang_pred"]]
    model.usual, model.spread = np.zeros(len(languages)), np.ones(len(languages))
    for k, name in enumerate(languages):
        own = seen[seen["lang"] == name]
        if len(own):
            model.usual[k] = own["entropy"].median()
            model.spread[k] = max(0.2, float(((own["entropy"] - model.usual[k]) * np.sqrt(own["n_letters"])).std(ddof=0)))
    return model


def language_of(documents: DataFrame, model: LanguageModel | None) -> Column:
    """The language of each ``text`` and how sure that is, as a struct.

    ``score`` is the share of the best language when each one is weighed by its likelihood
    of 20 characters like the text's; ``rejected`` marks texts that fit no known language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, entropy double, n_letters long, rejected boolean")
    def judge(texts: pa.Array) -> pa.Array:
        known, n = shared.value, len(texts)
        lang, score, entropy = np.full(n, UNKNOWN, object), np.zeros(n), np.zeros(n)
        rejected, letters = np.ones(n, bool), np.zeros(n, np.int64)
        if known is not None and n:
            per_lang, letters = known.cross_entropy(texts)
            best = per_lang.argmin(axis=1)
            entropy = per_lang[np.arange(n), best]
            score = 1 / np.exp(-20 * (per_lang - entropy[:, None])).sum(axis=1)
            lang = np.array(known.languages, object)[best]
            if known.usual is not None:
                above = entropy - known.usual[best]
                rejected = (above > 2.0) & (above * np.sqrt(letters) > 8 * known.spread[best])
            none = ~pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
            lang[none], score[none], rejected[none] = UNKNOWN, 0.0, True
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score), pa.array(entropy), pa.array(letters), pa.array(rejected)],
            names=["lang_pred", "score", "entropy", "n_letters", "rejected"])

    return judge(F.col("text"))


def with_language(documents: DataFrame, model: LanguageModel | None, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of each document with the fields of ``language_of``.

    A kept column with the name of a result is replaced by it.
    """
    keep = [c for c in keep if c not in ("lang_pred", "score", "entropy", "n_letters", "rejected")]
    return documents.select(*keep, language_of(documents, model).alias("_language")).select(*keep, "_language.*")


def language_id_job(spark, data_dir):
    """Language of every document; a quarter of the ids is held out from training."""
    documents = read_table(spark, data_dir, "documents")
    model = train_languages(documents.where(id_remainder("doc_id", 4) != 2))
    return with_language(documents, model, ["doc_id"]).select(
        "doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "rejected")
