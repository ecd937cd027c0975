"""Hand-derived cases for the native column expressions."""

import pytest
from pyspark.sql import functions as F

from tessera.functions.numbers import int32_text, number_text, ratio
from tessera.functions.text import (
    dash_dollar_pairs, first_number, form_encode, parts_from_right, split_at_first, strip_non_ascii, ustrip,
)


def one_col(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr_fn(F.col("v"))).collect()]


def test_int32_text_is_strict(spark):
    values = ["12", " 12", "12 ", "+7", "-3", "12.0", "", "  ", None, "2147483647", "2147483648", "1e3", "0012", "1 2"]
    assert one_col(spark, values, int32_text) == [12, 12, 12, 7, -3, None, None, None, None, 2147483647, None, None, 12, None]


def test_number_text_is_lenient(spark):
    values = ["12", " 12 ", "12.5", "", "abc", None, "3000000000"]
    assert one_col(spark, values, number_text) == [12.0, 12.0, 12.5, None, None, None, 3e9]


def test_ratio_guards_zero_and_null(spark):
    df = spark.createDataFrame([(1.0, 4.0), (1.0, 0.0), (None, 2.0), (2.0, None)], "a double, b double")
    assert [r[0] for r in df.select(ratio("a", "b")).collect()] == [0.25, None, None, None]


@pytest.mark.parametrize("text,expected", [
    ("$50,000–$60,000 a year", "$50,000-$60,000 a year"),
    ("$20 - $25", "$20 - -$25"),
    ("$1 $2 $3", "$1 -$2 $3"),
    ("$1\n$2", "$1\n$2"),
    ("café", "caf"),
    (None, None),
])
def test_non_ascii_then_dollar_pairs(spark, text, expected):
    assert one_col(spark, [text], lambda c: dash_dollar_pairs(strip_non_ascii(c))) == [expected]


def test_strip_non_ascii_removes_whole_code_points(spark):
    assert one_col(spark, ["a\U0001F600bé\n\t c"], strip_non_ascii) == ["ab\n\t c"]


def test_ustrip_matches_python_strip(spark):
    samples = ["  a b \n", " x ", "\t\r\n", "x", "", None, "　y ", "\x1cz\x1f"]
    expected = [s.strip() if s is not None else None for s in samples]
    assert one_col(spark, samples, ustrip) == expected


@pytest.mark.parametrize("text,expected", [
    ("300+ jobs", 300), ("14+ jobs", 14), ("1,000+ jobs", 1000), ("no jobs", None),
    ("Page 1 of 87 jobs", 1), ("  2,303+ jobs\n", 2303), (None, None), ("1,,000 jobs", 1),
])
def test_first_number(spark, text, expected):
    got = one_col(spark, [text], first_number)[0]
    assert (None if got is None else int(got)) == expected


@pytest.mark.parametrize("text,expected", [
    ("1 Elm St, Alton", ("1 Elm St", " Alton")),
    ("1 Elm St, Unit 2, Alton", ("1 Elm St", " Unit 2, Alton")),
    ("1 Elm St", (None, "1 Elm St")),
    ("", (None, "")),
    (None, (None, None)),
])
def test_split_at_first(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    a, b = split_at_first("v", ",")
    assert tuple(df.select(a, b).first()) == expected


@pytest.mark.parametrize("text,expected", [
    ("1 Elm St, Alton, TN", ["1 Elm St", " Alton", " TN"]),
    ("1 St. Ann Rd, Alton, TN", [" Ann Rd", " Alton", " TN"]),
    ("1 N. St. Ann Rd, Alton, TN", [None, None, None]),
    ("Alton, TN", [None, "Alton", " TN"]),
    ("A, B, C, 37201", [" B", " C", " 37201"]),
    ("A,,TN", ["A", None, "TN"]),
    (None, [None, None, None]),
])
def test_parts_from_right(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    state, city, street = parts_from_right("v", 3)
    assert list(df.select(street, city, state).first()) == expected


def test_form_encode(spark):
    assert one_col(spark, ["Data Analyst", "C++ & Go/é", "a-b_c.d*e"], form_encode) == [
        "Data+Analyst", "C%2B%2B+%26+Go%2F%C3%A9", "a-b_c.d*e"]


def test_number_reading_takes_whole_text_only(spark):
    from tessera.functions.numbers import int32_text, number_text

    texts = ["12\n", "12\r", "NaN", "Infinity", "12d", "0x1p3", " 12 ", "-1.5", "1e3"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", int32_text("t").alias("i"), number_text("t").alias("n")).collect()
    assert {r.t: r.i for r in rows if r.i is not None} == {" 12 ": 12}
    assert {r.t: r.n for r in rows if not r.t.startswith("12") and r.n is not None} == {" 12 ": 12.0, "-1.5": -1.5, "1e3": 1000.0}
    assert next(r.n for r in rows if r.t == "12d") is None


def test_links_as_a_browser_resolves_them():
    from tessera.operators.html_dom import find_all, parse, resolve_url

    links = find_all(parse('<a href=1>x</a><![foo[x]]><a href="/x?a=1&copy=2&region=en&amp;b=&lt;">y</a>'), "a")
    assert [a.attrs["href"] for a in links] == ["1", "/x?a=1&copy=2&region=en&b=<"]
    base = "http://o.test/p/q?k=1#part"
    cases = {"http://o.test/a/../b": "http://o.test/b", "": "http://o.test/p/q?k=1", "?": "http://o.test/p/q?",
             "http://[::1]/x": "http://[::1]/x", "MAILTO:ü@x.test": "mailto:%C3%BC@x.test", "../r/.": "http://o.test/r/"}
    assert {k: resolve_url(base, k) for k in cases} == cases
