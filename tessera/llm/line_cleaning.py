"""Quality rules: clean a document line by line, then judge what is left of it.

Each line is tested by itself against punctuation, navigation and boilerplate rules.
Lines that fail are removed.  A document that loses too much of its text this way is
rejected as a whole, and so is one that fails the base rules on length and repetition.

Everything is built from Spark's own functions.  Defined results: a null or blank text
has no words and is rejected; ties, repeated rows and other columns do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import read_table

SYMBOLS = "[#*$%&|<>]"
#: Characters that end a sentence, with closing quotes and brackets allowed after them.
SENTENCE_END = r"[.!?…。！？।॥۔؟:;][\"'”’»)\]]*\s*$"
#: A sentence end with more text after it.
WITHIN = r"[.!?…।॥۔؟][\s\"'”’»)]"
#: Marks that separate the entries of menus and breadcrumb trails.
MENU_MARK = r"(?:^|\s)[|»›>·•/](?:\s|$)"
#: Phrases that site templates repeat around the text proper.
BOILERPLATE = (
    r"(?i)\b(?:accept (?:all )?cookies|uses? cookies|cookie policy|privacy policy|terms of (?:use|service)"
    r"|all rights reserved|enable javascript|lorem ipsum|sign up for (?:our|the) newsletter|subscribe now"
    r"|log ?in to (?:comment|continue)|click here|share (?:this )?on (?:facebook|twitter)|skip to (?:main )?content)\b"
)


def _bad_line(line: Column, in_prose: Column) -> Column:
    """True if a line fails the punctuation, the navigation or the boilerplate rule.

    Punctuation: over 15% of a line's characters are neither letters, digits nor blanks,
    or a line of 12 words or more has no sentence end within it nor at its end, and its
    paragraph has none either (``in_prose`` is false): prose wrapped into lines stays whole.
    Navigation: three menu marks or more.  Boilerplate: a known phrase on a line of under
    200 characters; longer lines are prose that may well mention one.
    """
    marks = F.length(F.regexp_replace(line, r"[\p{L}\p{M}\p{N}\s]+", ""))
    ends = F.right(line, F.lit(6)).rlike(SENTENCE_END)
    unpunctuated = ~in_prose & ~ends & ~line.rlike(WITHIN) & line.rlike(r"(?:\S+\s+){11}\S")
    menu = (marks >= 3) & (F.regexp_count(line, F.lit(MENU_MARK)) >= 3)
    boilerplate = (F.length(line) < 200) & line.rlike(BOILERPLATE)
    return ((marks * 100 > F.length(line) * 15) & (marks > 2)) | unpunctuated | menu | boilerplate


def _good_lines(paragraph: Column) -> Column:
    """Lines of a paragraph that hold a word and pass all rules."""
    prose = paragraph.rlike(WITHIN) | F.right(paragraph, F.lit(6)).rlike(SENTENCE_END)
    return F.filter(F.split(paragraph, "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]") & ~_bad_line(s, prose))


def _newly_covered(starts: Column, width: int) -> Column:
    """Number of places covered by runs of ``width`` at the ascending ``starts``."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(
        starts, zero,
        lambda a, s: F.struct((a["n"] + s + width - F.greatest(a["end"], s)).alias("n"), (s + width).alias("end")),
        lambda a: a["n"],
    )


def _with_repeated_words(df: DataFrame, width: int = 5) -> DataFrame:
    """Add ``n_repeat_words``: words inside runs of ``width`` words that occur twice or more.

    Runs are compared by 64-bit hashes.  Only texts with a repeated run pay for the
    sort that brings equal runs together.
    """
    words, runs, ranked = F.col("_words"), F.col("_runs"), F.col("_ranked")
    df = df.withColumn("_runs", F.when(
        F.size(words) >= width,
        F.transform(F.sequence(F.lit(0), F.size(words) - width),
                    lambda i: F.xxhash64(*[words[i + k] for k in range(width)]))))
    df = df.withColumn("_ranked", F.when(
        F.size(F.array_distinct(runs)) < F.size(runs),
        F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    df = df.withColumn("_starts", F.when(ranked.isNotNull(), F.sort_array(F.transform(
        F.filter(ranked, lambda x, i: F.coalesce(x["h"] == F.get(ranked, i - 1)["h"], F.lit(False))
                 | F.coalesce(x["h"] == F.get(ranked, i + 1)["h"], F.lit(False))),
        lambda x: x["i"]))))
    return df.withColumn("n_repeat_words", F.coalesce(_newly_covered(F.col("_starts"), width), F.lit(0)).cast("long"))


def clean_lines(documents: DataFrame, text: str = "text", most_lost: float = 0.5) -> DataFrame:
    """Add the cleaned text, the measures and the verdict to each document.

    ``clean_text`` holds the lines that pass.  ``kept`` is false if the base rules fail
    (``base_failed``: fewer than 10 words, or over 20% of them in repeated 5-word runs),
    or if the removed lines held more than ``most_lost`` of the characters in words.
    """
    own = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
           "lost_share", "clean_text", "kept"]
    df = documents.drop(*[c for c in own if c != text])
    carried = [F.col(f"`{c}`") for c in df.columns]
    body = F.coalesce(F.col(text), F.lit(""))
    df = df.select(*carried, body.alias("_text"),
                   F.filter(F.split(body, r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("_words"),
                   F.filter(F.split(body, "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    df = df.withColumn("_good", F.flatten(F.transform(F.split("_text", r"\n[\x20\x09-\x0D]*\n"), _good_lines)))
    df = _with_repeated_words(df)
    n_words, chars = F.size("_words").cast("long"), F.length(F.array_join("_words", "")).cast("long")
    clean = F.array_join("_good", "\n")
    df = df.select(
        *carried, n_words.alias("n_words"), chars.alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", clean.alias("clean_text"))
    lost = F.when(F.col("word_chars") > 0, 1 - F.length(F.regexp_replace("clean_text", r"[\x20\x09-\x0D]+", "")) / F.col("word_chars")).otherwise(0.0)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (df.withColumn("base_failed", failed).withColumn("lost_share", lost)
            .withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= most_lost)))


def line_cleaning_job(spark, data_dir):
    """Measures and verdict of every document."""
    return clean_lines(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share")
