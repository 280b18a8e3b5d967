"""Digests used for identities, legacy passwords and file checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_fingerprint(url: Column | str) -> Column:
    """Lower-case hex SHA-1 of the URL's UTF-8 bytes plus one line feed; NULL URL gives NULL."""
    return F.sha1(F.concat(url if isinstance(url, Column) else F.col(url), F.lit("\n")))


def legacy_password_digest(password: Column) -> Column:
    """Unsalted lower-case hex MD5 of the password bytes, no newline: the legacy account format."""
    return F.md5(password)


def content_sha256(content: Column | str) -> Column:
    """Lower-case hex SHA-256 of a binary column."""
    return F.sha2(content if isinstance(content, Column) else F.col(content), 256)
