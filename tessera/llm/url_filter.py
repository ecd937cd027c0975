"""URL filters: rules for hosts and paths, and a list of blocked pages.

Rules and listed pages are entries of one list.  Each URL has a few keys that an entry
could match: its canonical form, and every parent domain with every path start as long as
a rule's.  A blocked Bloom filter of the list (all bits of a key lie in one 64-byte block)
drops nearly all keys that are not listed.  The few left meet the list in an exact hash
join, which removes the false positives.  The filter has a fixed largest size; a longer
list only means that more keys reach the join.

Defined results: a null URL, or one without ``://``, has an empty host and path, fits no
rule and is allowed.  Of several fitting rules the longest decides.  Repeated rows get the
same verdict, and an empty list allows everything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import read_table

#: Verdict, host and path of each rule.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Words in host names of gambling, advertising, pharmacy and adult sites.
LISTED_HOST_WORDS = r"(?:^|[.-])(?:casino|bets?|pills|ads|spam|adult)(?:[.-]|$)"
BLOCK_WORDS = 8  # 64-bit words in a block
PROBES = 6
MOST_FILTER_BYTES = 16 << 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column | str) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def canonical(host: Column, path: Column) -> Column:
    """One spelling for a page: no www., m. or port, no .html and no slash at the end."""
    return F.concat(F.lit("="), F.regexp_replace(host, r"^(?:www|m)\.|:\d+$", ""), F.regexp_replace(path, r"(?:\.html?|/)$", ""))


def _bits(key_hash: Column, blocks: int) -> Column:
    """Words and masks that a key sets: PROBES bits within one block."""
    block = F.pmod(key_hash, F.lit(blocks)) * BLOCK_WORDS
    second = F.xxhash64(key_hash)

    def probe(k: int) -> Column:
        nine = F.shiftrightunsigned(second, 9 * k).bitwiseAND(F.lit(511))
        return F.struct((block + F.shiftrightunsigned(nine, 6)).alias("word"), nine.bitwiseAND(F.lit(63)).cast("int").alias("bit"))

    return F.array(*[probe(k) for k in range(PROBES)])


def bloom_filter(keys: DataFrame) -> tuple[np.ndarray, int]:
    """Filter words over the column ``key``, and the number of blocks.

    The bits are combined by Spark; the driver gets at most MOST_FILTER_BYTES.
    """
    most = MOST_FILTER_BYTES // (8 * BLOCK_WORDS)
    blocks = max(1, min(most, -(-keys.count() * 12 // (64 * BLOCK_WORDS))))
    probes = keys.select(F.explode(_bits(F.xxhash64("key"), blocks)).alias("p"))
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("p.bit")))
    found = probes.groupBy("p.word").agg(bits.alias("bits")).toPandas()
    words = np.zeros(blocks * BLOCK_WORDS, np.int64)
    words[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return words, blocks


def maybe_listed(candidates: DataFrame, words: np.ndarray, blocks: int) -> DataFrame:
    """Rows whose ``key`` may be listed."""
    shared = candidates.sparkSession.sparkContext.broadcast(words)

    @F.pandas_udf("boolean")
    def hit(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for block, second in parts:
            found, bits = np.ones(len(block), bool), second.to_numpy(np.int64).view(np.uint64)
            for k in range(PROBES):
                nine = (bits >> np.uint64(9 * k)) & np.uint64(511)
                word = shared.value[block.to_numpy(np.int64) * BLOCK_WORDS + (nine >> np.uint64(6)).astype(np.int64)]
                found &= (word.view(np.uint64) >> (nine & np.uint64(63))) & np.uint64(1) == 1
            yield pd.Series(found)

    # Spark repeats a deterministic filter on the other side of later joins; there all keys are
    # listed, and a second Python process for each task would find out nothing
    hit = hit.asNondeterministic()
    key_hash = F.xxhash64("key")
    return candidates.where(hit(F.pmod(key_hash, F.lit(blocks)), F.xxhash64(key_hash)))


def _candidates(urls: DataFrame, path_sizes: list[int]) -> DataFrame:
    """Keys under which the list could hold each URL."""
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = [F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in path_sizes]
    rules = F.flatten(F.transform(parents, lambda h: F.array_compact(F.array(*[F.concat(h, s) for s in starts]))))
    keys = F.concat(rules, F.array(canonical(F.col("host"), F.col("path")))) if starts else F.array(canonical(F.col("host"), F.col("path")))
    return urls.where("host != ''").select("url", F.explode(F.array_distinct(keys)).alias("key"))


def judge_urls(pages: DataFrame, listed: DataFrame, rules=RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages by their ``url``.

    ``listed`` holds the URLs of blocked pages in its column ``url``.
    """
    spark = pages.sparkSession
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    blocked = (listed.select(canonical(host_of("url"), path_of("url")).alias("key")).where("key != '='").distinct()
               .select("key", F.lit("block").alias("said"), F.lit(0).alias("weight")))
    entries = spark.createDataFrame([(h + p, v, len(h + p)) for v, h, p in rules], "key string, said string, weight int").unionByName(blocked)
    urls = pages.select("url").where("url IS NOT NULL").distinct().select("url", host_of("url").alias("host"), path_of("url").alias("path"))
    possible = maybe_listed(_candidates(urls, sorted({len(p) for _, _, p in rules})), *bloom_filter(entries))
    best = possible.join(entries, "key").groupBy("url").agg(F.max(F.struct("weight", "key", "said")).alias("_best"))
    judged = pages.select(*own).join(best.withColumnRenamed("url", "_url"), F.col("url") == F.col("_url"), "left")
    return judged.select(
        *own, host_of("url").alias("host"), path_of("url").alias("path"),
        F.when(F.col("_best.weight") > 0, F.col("_best.key")).alias("rule"),
        F.coalesce(F.col("_best.said"), F.lit("allow")).alias("verdict"))


def url_filter_job(spark, data_dir):
    """Judge every stored page; pages of hosts named for gambling, ads and the like are listed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    listed = pages.where(host_of("url").rlike(LISTED_HOST_WORDS))
    return judge_urls(pages, listed).select("page_id", "host", "path", "rule", "verdict")
