"""A fixed split of documents into learning and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for about a quarter of the documents, by a checksum of the id alone."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2
