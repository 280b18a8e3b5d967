"""The yes-rule for flags kept as raw environment text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts read as "yes", compared ignoring case and without trimming.
YES_WORDS = ("1", "yes", "true")


def yes_flag(col) -> Column:
    """True only for ``1``, ``yes`` or ``true`` in any case; spaces, ``y``, ``on``, empty and NULL are false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(c).isin(*YES_WORDS), F.lit(False))
