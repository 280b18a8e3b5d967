"""Jobs over the deployments' file stores.

``file_store`` keeps every version of a path; the *current* state of a store is
the newest version of each path (latest ``modified_at``, then greatest
``file_id``).  Digests and lengths are computed at the scan, so choosing the
current version shuffles only small keys and never file contents.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkeep.functions.digests import content_sha256
from fleetkeep.functions.versions import split_version
from fleetkeep.session import shared_root

KEY = ["instance_id", "path"]

# Descriptor files that declare a custom module's version.
DESCRIPTOR_PATH = r"^custom/[^/]+/core/modules/mod([^/]+)\.class\.php\z"
# The declaration inside a descriptor: $this->version = '<digits and dots>'.
VERSION_DECLARATION = r"\$this->version\s*=\s*'([0-9.]+)'"
# Names never packed: editor backups and Finder metadata.
JUNK_NAME = r"(^|/)(\.DS_Store|[^/]*~)\z"


def _byte_length(files: DataFrame) -> F.Column:
    """Stored length, recomputed from the content where it is missing."""
    if "length" not in files.columns:
        return F.octet_length("content").cast("bigint")
    return F.coalesce(F.col("length"), F.octet_length("content")).cast("bigint")


def current_files(files: DataFrame, *extra) -> DataFrame:
    """Newest version of every (instance_id, path) with its file_id, modified_at, length and ``extra`` columns.

    A partial aggregate on the max of (modified_at, file_id, ...) per path:
    each task keeps one candidate per path before the shuffle.
    """
    carried = [F.col("modified_at"), F.col("file_id"), _byte_length(files).alias("length"), *extra]
    latest = F.max(F.struct(*carried)).alias("v")
    return files.groupBy(*KEY).agg(latest).select(*KEY, "v.*")


def latest_file_versions(files: DataFrame) -> DataFrame:
    """Current state of every store: one row per path with the winning file_id, length and time."""
    return current_files(files).select(*KEY, "file_id", "length", "modified_at")


def current_file_digests(files: DataFrame) -> DataFrame:
    """Current files with the SHA-256 of their content, computed at the scan."""
    return current_files(files, content_sha256("content").alias("sha256"))


def current_file_contents(files: DataFrame) -> DataFrame:
    """Current files with their content: winners are chosen on keys, then joined back by file_id."""
    winners = current_files(files).select("file_id")
    return files.join(winners, "file_id", "left_semi")


def recorded_digests(digests: DataFrame) -> DataFrame:
    """Latest recorded checksum per path (ties: greatest checksum, NULL lowest)."""
    best = F.max(F.struct("recorded_at", "sha256")).alias("r")
    return digests.groupBy(*KEY).agg(best).select(*KEY, F.col("r.sha256").alias("expected"))


def verify_checksums(files: DataFrame, digests: DataFrame) -> DataFrame:
    """Compare current files with recorded checksums: ok, mismatch, no_checksum or missing_file.

    Both sides are aggregated by (instance_id, path), so the full outer join
    reuses their partitioning without another shuffle.
    """
    current = current_file_digests(files).select(*KEY, F.col("sha256").alias("actual"))
    joined = current.join(recorded_digests(digests), KEY, "full_outer")
    status = (F.when(F.col("actual").isNull(), "missing_file")
              .when(F.col("expected").isNull(), "no_checksum")
              .when(F.lower("expected") == F.col("actual"), "ok")
              .otherwise("mismatch"))
    return joined.select(*KEY, status.alias("status"), "expected", "actual")


def file_changes_since_backup(verified: DataFrame) -> DataFrame:
    """Input of an incremental backup: files added, changed or removed since checksums were recorded."""
    change = (F.when(F.col("status") == "no_checksum", "added")
              .when(F.col("status") == "mismatch", "changed")
              .when(F.col("status") == "missing_file", "removed"))
    return verified.where(F.col("status") != "ok").select(*KEY, change.alias("change"))


def _group_digest_stream(batches):
    """Stream rows sorted by (instance_id, path) into one SHA-256 per instance.

    Each instance's manifest text (``path sha256\\n`` per file) is fed to the
    hash incrementally, so memory stays constant however many files it has.
    Within an Arrow batch the lines are joined by Arrow and each instance's run
    of lines is hashed straight from the joined string buffer.
    """
    current, digest = None, None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        lines = pc.binary_join_element_wise(batch.column(1), batch.column(2), " ")
        lines = pc.binary_join_element_wise(lines, pa.scalar(""), "\n").cast(pa.large_string())
        offsets = np.frombuffer(lines.buffers()[1], dtype=np.int64)[lines.offset:lines.offset + len(lines) + 1]
        data = memoryview(lines.buffers()[2]) if lines.buffers()[2] is not None else memoryview(b"")
        starts = np.concatenate(([0], np.flatnonzero(ids[1:] != ids[:-1]) + 1))
        ends = np.append(starts[1:], len(ids))
        done_ids, done_digests = [], []
        for lo, hi in zip(starts.tolist(), ends.tolist()):
            iid = int(ids[lo])
            if iid != current:
                if current is not None:
                    done_ids.append(current)
                    done_digests.append(digest.hexdigest())
                current, digest = iid, hashlib.sha256()
            digest.update(data[offsets[lo]:offsets[hi]])
        if done_ids:
            yield pa.RecordBatch.from_arrays([pa.array(done_ids, pa.int64()), pa.array(done_digests)],
                                             names=["instance_id", "group_digest"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])],
                                         names=["instance_id", "group_digest"])


def group_digests(digested: DataFrame) -> DataFrame:
    """One digest per instance over its files' ``path sha256`` lines sorted by path in byte order.

    The manifest text is hashed as a stream: rows are hash-partitioned by
    instance, sorted by (instance_id, path) with Spark's spilling sort and read
    in order by ``mapInArrow``.  No instance's files are ever gathered in memory.
    """
    n = digested.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return (digested.select("instance_id", "path", "sha256")
            .repartition(int(n), "instance_id")
            .sortWithinPartitions("instance_id", "path")
            .mapInArrow(_group_digest_stream, "instance_id bigint, group_digest string"))


def checksum_manifest(files: DataFrame) -> DataFrame:
    """Digest of every current file, and one digest per instance over all of them.

    The digests are stored in the checkpoint folder first, so contents are read and hashed once.
    """
    shared_root(files.sparkSession)
    digested = current_file_digests(files).select(*KEY, "sha256", F.col("length").alias("bytes")).checkpoint()
    return digested.join(group_digests(digested), "instance_id").select(
        *KEY, "sha256", "bytes", "group_digest")


def file_store_usage(files: DataFrame) -> DataFrame:
    """Files, bytes and empty files per deployment and top-level folder of its current files."""
    cur = latest_file_versions(files).withColumn("folder", F.substring_index("path", "/", 1))
    return cur.groupBy("instance_id", "folder").agg(
        F.count("*").alias("files"), F.sum("length").cast("bigint").alias("bytes"),
        F.count(F.when(F.col("length") == 0, 1)).alias("empty_files"))


def duplicate_file_contents(files: DataFrame) -> DataFrame:
    """Content digests shared by two or more current files, with what deduplication would save."""
    cur = current_file_digests(files)
    return (cur.groupBy("sha256")
            .agg(F.count("*").alias("files"), F.count_distinct("instance_id").alias("instances"),
                 F.max("length").alias("bytes"))
            .where(F.col("files") >= 2)
            .select("sha256", "files", "instances", "bytes",
                    ((F.col("files") - 1) * F.col("bytes")).alias("saved")))


def approx_distinct_paths(files: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per deployment: exact row count and a HyperLogLog++ estimate of distinct paths."""
    return files.groupBy("instance_id").agg(
        F.count("*").alias("files"), F.approx_count_distinct("path", rsd).alias("paths"))


def module_versions(files: DataFrame) -> DataFrame:
    """Declared version of every custom module descriptor among the current files.

    The path filter runs before the current-version choice, so only descriptor
    rows are aggregated and only their contents are decoded.
    """
    descriptors = files.where(F.col("path").rlike(DESCRIPTOR_PATH))
    cur = current_files(descriptors, F.col("content"))
    version = F.regexp_extract(F.col("content").cast("string"), VERSION_DECLARATION, 1)
    major, minor, rest = split_version("version")
    return (cur.select(*KEY, F.regexp_extract("path", DESCRIPTOR_PATH, 1).alias("module"),
                       F.when(version != "", version).alias("version"))
            .select(*KEY, "module", "version", major.alias("major"), minor.alias("minor"), rest.alias("rest")))


def module_package_names(modules: DataFrame) -> DataFrame:
    """Package artifact name of every module with a declared version; the smallest descriptor path wins."""
    best = F.min(F.struct("path", "version")).alias("m")
    return (modules.where(F.col("version").isNotNull())
            .groupBy("instance_id", "module").agg(best)
            .select("instance_id", "module", F.col("m.version").alias("version"))
            .withColumn("package", F.concat(F.lit("module_"), F.lower("module"), F.lit("-"),
                                            F.col("version"), F.lit(".zip"))))


def parse_rules(rules: DataFrame, scope=()) -> DataFrame:
    """Usable packaging rules with their action and the regex of the paths they match.

    Comments, empty lines and ``version-`` lines are dropped.  ``!glob``
    excludes matches of the glob (``*`` stays within one folder) and all below
    them; any other line includes that literal path and all below it.
    """
    rule = F.col("rule")
    usable = rules.where((rule != "") & ~rule.startswith("#") & ~rule.contains("version-"))
    exclude = rule.startswith("!")
    pattern = F.when(exclude, F.substr(rule, F.lit(2))).otherwise(rule)
    quoted = F.regexp_replace(pattern, r"([\\^$.|?+()\[\]{}*])", r"\\$1")
    as_glob = F.regexp_replace(quoted, r"\\\*", "[^/]*")
    regex = F.concat(F.lit("(?s)^"), F.when(exclude, as_glob).otherwise(quoted), F.lit(r"(/.*)?\z"))
    return usable.select(*scope, "package", "line_no", (~exclude).alias("include"), regex.alias("regex"),
                         pattern.alias("pattern"))


def match_by_prefix(paths: DataFrame, parsed: DataFrame, key=tuple(KEY), scope=()) -> DataFrame:
    """Every path with the rules that match it.

    A rule matches a path when it matches the path or one of its ancestor
    folders.  An include names that prefix literally; a glob's ``*`` never
    crosses ``/``, so it can only match the prefix with as many components as
    the glob.  Each path is expanded into its prefixes (one row per level,
    twice), keyed by (depth, first component) and by (depth, ""), and joined to
    the rules on the same keys: includes on the whole prefix, globs on their
    depth and literal first component ("" when it holds a wildcard).  The
    regex check then confirms each candidate pair.  ``key`` names the columns that identify
    a path, and ``scope`` those of them that a rule must share with it.
    """
    parts = F.split("path", "/", -1)
    levels = paths.select(*key, F.posexplode(parts).alias("_i", "_c")).select(
        *key, (F.col("_i") + 1).alias("depth"),
        F.array_join(F.slice(parts, 1, F.col("_i") + 1), "/").alias("prefix"),
        parts[0].alias("head"))
    includes = parsed.where("include").select(*scope, "package", "line_no", "include", "regex",
                                              F.col("pattern").alias("prefix"))
    by_literal = levels.join(includes, [*scope, "prefix"])
    gparts = F.split("pattern", "/", -1)
    globs = parsed.where(~F.col("include")).select(
        *scope, "package", "line_no", "include", "regex", F.size(gparts).alias("depth"),
        F.when(gparts[0].contains("*"), F.lit("")).otherwise(gparts[0]).alias("head"))
    level_keys = levels.select(*key, "depth", "head").unionByName(
        levels.select(*key, "depth", F.lit("").alias("head")))
    by_glob = level_keys.join(globs, [*scope, "depth", "head"]).where(F.expr("regexp_like(path, regex)"))
    cols = [*key, "package", "line_no", "include"]
    return by_literal.select(*cols).unionByName(by_glob.select(*cols))


def select_by_rules(files: DataFrame, rules: DataFrame) -> DataFrame:
    """Files each package contains: the last matching rule decides, no match excludes, junk is dropped.

    Rules and paths meet through an equi-join on path prefixes, and the last matching
    rule is kept per (package, instance_id, path).
    """
    matched = match_by_prefix(files.select(*KEY).distinct(), parse_rules(rules))
    decided = (matched.groupBy("package", *KEY)
               .agg(F.max(F.struct("line_no", "include")).alias("last"))
               .where(F.col("last.include")))
    return decided.where(~F.col("path").rlike(JUNK_NAME)).select("package", *KEY)


def merge_files(current: DataFrame, restored: DataFrame, on_conflict: str = "overwrite") -> DataFrame:
    """Union of two file sets by (instance_id, path), none dropped; ``overwrite``: restored wins, ``keep``: current wins."""
    if on_conflict not in ("overwrite", "keep"):
        raise ValueError(f"on_conflict must be 'overwrite' or 'keep', not {on_conflict!r}")
    cols = [*KEY, "content"]
    cur = current.select(*cols, F.lit("current").alias("source"))
    res = restored.select(*cols, F.lit("restored").alias("source"))
    winner, loser = (res, cur) if on_conflict == "overwrite" else (cur, res)
    return winner.unionByName(loser.join(winner.select(*KEY), KEY, "left_anti"))
