"""A fixed split of documents by their id, so that training and held-out rows never mix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_remainder(doc_id: Column | str, divisor: int) -> Column:
    """CRC-32 of the id as text, modulo ``divisor``; a null id counts as empty text."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(column.cast("string"), F.lit(""))) % divisor
