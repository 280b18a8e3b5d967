"""URL filter lists that change over time, applied as they stood when a page was fetched.

Dated list entries become validity intervals: an entry holds from its date until the
next one for the same address.  A capture is joined with the entries of its host, of
every parent domain and of every folder on its path that were active at fetch time, and
the most specific of them decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOST = r"^(?i)[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)"


def url_host(url: Column) -> Column:
    """A URL's host in lower case, without a last dot; empty where there is none."""
    return F.lower(F.rtrim(F.regexp_extract(F.trim(url), _HOST, 1), F.lit(".")))


def url_addresses(url: Column, labels: tuple[int, int], folders: int) -> Column:
    """The addresses under which a URL may be listed, from the widest domain to the deepest folder.

    Domains have between ``labels[0]`` and ``labels[1]`` labels, and at most ``folders`` folders
    follow the host, so a very long URL has no more addresses than an ordinary one.
    """
    nothing = F.array().cast("array<string>")
    host, shortest, longest = url_host(url), F.lit(labels[0]), F.lit(labels[1])
    parts = F.split(host, r"\.")
    # Without the host itself, which comes after them whatever its length.
    last = F.least(F.size(parts) - 1, longest)
    domains = F.when(shortest <= last, F.transform(F.sequence(shortest, last), lambda n: F.array_join(F.slice(parts, -n, n), "."))).otherwise(nothing)
    path = F.slice(_folders(F.regexp_extract(url, r"://[^/?#]+/([^?#]*)", 1)), 1, folders)
    below = F.when(F.size(path) > 0, F.transform(F.sequence(F.lit(1), F.size(path)), lambda n: F.concat_ws("/", host, F.slice(path, 1, n)))).otherwise(nothing)
    return F.when(host != "", F.concat(domains, F.array(host), below)).otherwise(nothing)


def _folders(path: Column) -> Column:
    return F.filter(F.split(F.lower(path), "/"), lambda part: part != "")


def entry_intervals(entries: DataFrame) -> DataFrame:
    """Intervals ``[since, until)`` of ``address``, ``action`` and ``listed_at``.

    Intervals of one address never overlap.  Of entries with the same date the action
    that comes first in the alphabet holds.  Entries without address or date are no
    entries; the last one of an address has no end.  Case and surplus slashes do not matter.
    """
    own = Window.partitionBy("address").orderBy("since")
    return (entries.where("address IS NOT NULL AND listed_at IS NOT NULL")
            .groupBy(F.array_join(_folders(F.col("address")), "/").alias("address"), F.col("listed_at").alias("since")).agg(F.min("action").alias("action"))
            .withColumn("until", F.lead("since").over(own)))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Decide for every capture whether the lists of its time block it.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``.  Returns these with
    ``address`` and ``since`` of the deciding entry (null if none was active) and
    ``blocked``.  The action ``remove`` ends an entry without a new one.  A URL without
    a host or fetch time is never blocked.  Every capture is judged by itself, also where
    a ``page_id`` is repeated or null; rows that are equal in all three columns are judged alike.
    """
    intervals = entry_intervals(entries).where("action != 'remove'")
    host, path = F.substring_index("address", "/", 1), F.size(F.split("address", "/"))
    labels = F.size(F.split(host, r"\."))
    # Three numbers about the lists: no capture asks for addresses of another shape.
    shape = intervals.agg(F.min(labels), F.max(labels), F.max(path)).first()
    captures = captures.select("page_id", "url", "fetched_at")
    mark = F.md5(F.col("url"))
    asked = captures.where("fetched_at IS NOT NULL").select("page_id", "fetched_at", mark.alias("mark"), F.posexplode(
        url_addresses(F.col("url"), (shape[0] or 1, shape[1] or 0), (shape[2] or 1) - 1)).alias("depth", "address"))
    # The join goes by the address reversed.  That gives it a shuffle of its own, which Spark can split where a domain has very many captures.
    active = (asked.join(intervals.withColumnRenamed("address", "listed"), F.reverse("address") == F.reverse("listed"))
              .where("since <= fetched_at AND (until IS NULL OR fetched_at < until)")
              .groupBy(F.col("page_id").alias("_page"), F.col("fetched_at").alias("_at"), "mark")
              .agg(F.max(F.struct("depth", "address", "since", "action")).alias("entry")))
    same = F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("fetched_at") == F.col("_at")) & (mark == F.col("mark"))
    return captures.join(active, same, "left").select(
        "page_id", "url", "fetched_at", "entry.address", "entry.since", F.coalesce(F.col("entry.action") == "block", F.lit(False)).alias("blocked"))
