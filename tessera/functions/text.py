"""Native text expressions used by the cleaning and posting jobs.

All of these are JVM-side Spark expressions (regex, split, replace), so they stay
inside whole-stage code generation; none of them calls Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.isspace() treats as whitespace, as a Java regex class.
UNICODE_SPACE = (
    "[\\t\\n\\u000B\\f\\r\\u001C-\\u001F \\u0085\\u00A0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)
NON_ASCII = "[^\\x00-\\x7F]"
# Each '$' and the nearest later '$' on the same line; the second one gets a '-' before it.
DOLLAR_PAIR = "(\\$[^$\\n]*)\\$"
DOLLAR_PAIR_REPLACEMENT = "$1-\\$"
# First run of ASCII digits, with commas directly between digits.
FIRST_NUMBER = "([0-9]+(?:,[0-9]+)*)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Remove Unicode whitespace at both ends (the behaviour of Python's str.strip())."""
    return F.regexp_replace(_col(c), f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def strip_non_ascii(c: Column | str) -> Column:
    """Delete every character above U+007F; a supplementary character goes whole."""
    return F.regexp_replace(_col(c), NON_ASCII, "")


def dash_dollar_pairs(c: Column | str) -> Column:
    """Insert '-' before the second '$' of each non-overlapping pair on a line."""
    return F.regexp_replace(_col(c), DOLLAR_PAIR, DOLLAR_PAIR_REPLACEMENT)


def first_number(c: Column | str) -> Column:
    """The first number in the text (commas inside it ignored) as decimal(38,0); NULL if none."""
    found = F.regexp_extract(_col(c), FIRST_NUMBER, 1)
    return F.when(found != "", F.replace(found, F.lit(","), F.lit("")).try_cast("decimal(38,0)"))


def remove_all(c: Column | str, needle: Column | str) -> Column:
    """Remove every occurrence of a literal substring."""
    needle_col = F.lit(needle) if isinstance(needle, str) else needle
    return F.replace(_col(c), needle_col, F.lit(""))


def split_at_first(c: Column | str, sep: str = ",") -> tuple[Column, Column]:
    """(text before the first sep, text after it), untrimmed.

    Without a separator the first part is NULL and the second the whole text.
    """
    s = _col(c)
    pos = F.instr(s, sep)
    before = F.when(pos > 0, F.substring_index(s, sep, 1))
    after = F.when(pos > 0, s.substr(pos + F.lit(len(sep)), F.lit(2147483647))).otherwise(s)
    return before, after


def parts_from_right(c: Column | str, n_parts: int, seps: str = ",.", max_parts: int = 4) -> list[Column]:
    """The 1st..n_parts-th dot-separated part counted from the right.

    Every character of ``seps`` is a separator.  A missing or empty part is NULL, and
    when the text has more than ``max_parts`` parts every result is NULL, the way
    four-part dotted object names are read.
    """
    s = _col(c)
    unified = s
    for ch in seps[:-1]:
        unified = F.replace(unified, F.lit(ch), F.lit(seps[-1]))
    pieces = F.split(unified, "\\" + seps[-1], -1)
    n = F.size(pieces)
    out = []
    for k in range(1, n_parts + 1):
        part = F.when((n <= max_parts) & (n >= k), F.element_at(pieces, -k))
        out.append(F.nullif(part, F.lit("")))
    return out


def form_encode(c: Column | str) -> Column:
    """application/x-www-form-urlencoded UTF-8 encoding (space as '+', %XX upper-case)."""
    return F.url_encode(_col(c))
