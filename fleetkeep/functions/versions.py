"""Two orders on dotted version text.

* ``version_key`` packs up to four parts base 256 into one integer, the way the
  database's ``INET_ATON`` trick orders versions: ``22.0`` equals ``22.0.0``.
* ``newer_full`` / ``newer_major`` compare versions naturally, part by part with
  no cap, where ``22.0.0`` is newer than ``22.0``.

The two must not be mixed: the first picks the installed version from the
settings rows, the second decides whether the packaged application is newer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_KEY_SHAPE = r"^[0-9]+(\.[0-9]+){0,3}\z"
_NATURAL_SHAPE = r"^[0-9]+(\.[0-9]+)*\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _no_leading_zeros(part: Column) -> Column:
    return F.regexp_replace(part, r"^0+", "")


def version_key(col) -> Column:
    """Sortable BIGINT of a version of one to four parts, each 0..255.

    Missing parts count as 0, so ``22`` and ``22.0`` give the same key.  NULL for
    NULL or empty text, any character other than digits and dots, an empty part,
    a part above 255 or five or more parts.
    """
    value = _c(col)
    parts = F.split(value, r"\.")
    digits = F.transform(parts, _no_leading_zeros)
    small = F.forall(digits, lambda p: (F.length(p) <= 3) & (F.lpad(p, 3, "0") <= F.lit("255")))
    padded = F.concat(digits, F.array_repeat(F.lit(""), F.lit(4) - F.size(digits)))
    packed = F.aggregate(
        padded, F.lit(0).cast("bigint"),
        lambda acc, p: acc * 256 + F.lpad(p, 3, "0").try_cast("bigint"))
    return F.when(value.rlike(_KEY_SHAPE) & small, packed)


def natural_parts(col) -> Column:
    """Array of (digit count, digits) per part, or NULL when the text is not a version.

    Comparing two such arrays orders versions naturally with no size limit: a
    longer run of significant digits is larger, equal lengths compare as text,
    and a list that is a prefix of another is the smaller one.
    """
    value = _c(col)
    digits = F.transform(F.split(value, r"\."), _no_leading_zeros)
    keyed = F.transform(digits, lambda p: F.struct(F.length(p).alias("width"), p.alias("digits")))
    return F.when(value.rlike(_NATURAL_SHAPE), keyed)


def newer_full(left, right) -> Column:
    """True when ``left`` is strictly newer than ``right`` part by part; false if either is unusable."""
    return F.coalesce(natural_parts(left) > natural_parts(right), F.lit(False))


def newer_major(left, right) -> Column:
    """True when the first part of ``left`` is larger than that of ``right``; false if either is unusable."""
    lp, rp = natural_parts(left), natural_parts(right)
    return F.coalesce(F.get(lp, 0) > F.get(rp, 0), F.lit(False))


def leading_major(col) -> Column:
    """Leading run of ASCII digits as a number, NULL when the text does not start with a digit."""
    lead = F.regexp_extract(_c(col), r"^([0-9]+)", 1)
    return F.when(lead != "", lead.try_cast("bigint"))


def minor_target(col) -> Column:
    """``major.minor.0`` of a version: ``22.1.4`` gives ``22.1.0`` and ``22`` gives ``22.0.0``."""
    parts = F.split(_c(col), r"\.")
    return F.concat_ws(".", F.get(parts, 0), F.coalesce(F.get(parts, 1), F.lit("0")), F.lit("0"))


def split_version(col) -> tuple[Column, Column, Column]:
    """(major, minor, rest): the first and second dot parts and the remainder after the second dot."""
    parts = F.split(_c(col), r"\.", 3)
    return F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
