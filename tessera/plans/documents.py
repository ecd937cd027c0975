"""Character cleaning of free text, as applied to job details before export, run over a
table of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..functions.text import dash_dollar_pairs as dash_dollar_expr
from ..functions.text import strip_non_ascii as strip_non_ascii_expr
from ..sources.tables import read_table


def strip_non_ascii(documents: DataFrame, col: str = "text") -> DataFrame:
    """Delete every character above U+007F from the text."""
    return documents.select("doc_id", strip_non_ascii_expr(col).alias(col))


def dash_dollar_pairs(documents: DataFrame, col: str = "text") -> DataFrame:
    """Put '-' before the second '$' of each pair on a line."""
    return documents.select("doc_id", dash_dollar_expr(col).alias(col))


def strip_non_ascii_job(spark, data_dir):
    return strip_non_ascii(read_table(spark, data_dir, "documents"))


def dash_dollar_pairs_job(spark, data_dir):
    return dash_dollar_pairs(read_table(spark, data_dir, "documents"))
