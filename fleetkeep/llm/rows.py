"""Telling the rows of a corpus apart, also where ids are missing or occur twice."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key() -> Column:
    """A row's ``doc_id`` and the MD5 of its ``text`` as one value, for joins.

    It depends on these two alone, so it stays the same when rows are read again.  It is
    never null itself, and equals another key without an id if the texts are equal.
    """
    return F.struct("doc_id", F.coalesce(F.unhex(F.md5("text")), F.lit(b"")).alias("digest"))
