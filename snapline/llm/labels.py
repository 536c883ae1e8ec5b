"""Labelled documents: which of them a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(of: int, key: str = "doc_id") -> Column:
    """The document's fold: CRC-32 of its id as text, modulo ``of``; null ids are in none (-1)."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % of, F.lit(-1))
