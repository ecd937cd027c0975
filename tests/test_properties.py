"""Native Spark expressions against plain-Python versions on generated text.

Each example is a batch of strings evaluated in one Spark job, so a few examples cover
many inputs.  The alphabet leans on the characters that matter: '$', '-', commas, full
stops, digits, spaces, line breaks and non-ASCII letters."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from expected import dash_pairs, work_mode
from tessera.functions.numbers import int32_text
from tessera.functions.text import (
    dash_dollar_pairs, parts_from_right, split_at_first, strip_non_ascii, ustrip,
)
from tessera.plans.postings import WORK_MODE_PATTERN, work_mode_columns

ALPHABET = st.sampled_from(list("ab $-,.+ 0129\n\té– \U0001F600") + ["in", "Remote", "Hybrid remote"])
TEXTS = st.lists(st.one_of(st.none(), st.lists(ALPHABET, max_size=12).map("".join)), min_size=1, max_size=60)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def evaluate(spark, values, *exprs):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [tuple(r)[1:] for r in df.select("i", *[e(F.col("v")) for e in exprs]).orderBy("i").collect()]


def py_parts(s):
    if s is None:
        return [None, None, None]
    parts = s.replace(",", ".").split(".")
    if len(parts) > 4:
        return [None, None, None]
    out = []
    for k in (3, 2, 1):
        out.append(parts[-k] or None if len(parts) >= k else None)
    return out


def py_int32(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def py_work_mode(s):
    if s is None:
        return (None, None)
    return work_mode(s)


@SETTINGS
@given(values=TEXTS)
def test_character_cleaning(spark, values):
    got = evaluate(spark, values, lambda c: strip_non_ascii(c), lambda c: dash_dollar_pairs(strip_non_ascii(c)),
                   lambda c: ustrip(c))
    for v, (ascii_only, marked, stripped) in zip(values, got):
        if v is None:
            assert (ascii_only, marked, stripped) == (None, None, None)
            continue
        want_ascii = "".join(c for c in v if ord(c) < 128)
        assert ascii_only == want_ascii
        assert marked == dash_pairs(want_ascii)
        assert stripped == v.strip()


@SETTINGS
@given(values=TEXTS)
def test_address_splits(spark, values):
    got = evaluate(spark, values, lambda c: split_at_first(c)[0], lambda c: split_at_first(c)[1],
                   *[lambda c, k=k: parts_from_right(c, 3)[k] for k in (2, 1, 0)])
    for v, row in zip(values, got):
        if v is None:
            assert row == (None,) * 5
            continue
        head, sep, tail = v.partition(",")
        assert row[:2] == ((head, tail) if sep else (None, v))
        assert list(row[2:]) == py_parts(v)


@SETTINGS
@given(values=TEXTS)
def test_whole_numbers_and_work_mode(spark, values):
    cols = work_mode_columns("v")
    got = evaluate(spark, values, int32_text, lambda c: cols["job_location"], lambda c: cols["work_mode"])
    for v, (n, place, mode) in zip(values, got):
        assert n == py_int32(v)
        assert (place, mode) == py_work_mode(v), (v, WORK_MODE_PATTERN)
