"""Distributable zip packages of application modules, built from source trees.

Each ``dev/build/makepack-<Name>.conf`` of a tree lists what one module's package contains.
The package's version is the one that the module's descriptor declares.
"""

from __future__ import annotations

import hashlib
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetkeep.functions.names import module_package_name
from fleetkeep.operators.files import VERSION_DECLARATION, match_by_prefix, parse_rules
from fleetkeep.sources import storage
from fleetkeep.sources.archives import check_member
from fleetkeep.sources.filetree import arrow_location

_RULES_FILE = r"^dev/build/makepack-([^/]+)\.conf\z"
#: Never packed, with all below them: these paths from a tree's root (``*`` stays within a folder) ...
JUNK_PATHS = (".cache", ".git", ".project", ".settings", "index.php", "dev/build/html", "documents", "document", "htdocs/conf/conf.php.mysql",
              "htdocs/conf/conf.php.old", "htdocs/conf/conf.php.postgres", "htdocs/conf/conf*sav*", "htdocs/custom", "htdocs/custom2", "test")
#: ... and these names in any folder.
JUNK_NAMES = ("Thumbs.db", "CVS*")
_TREE = ["tree_id", "module"]


def is_junk(path: Column, paths=JUNK_PATHS, names=JUNK_NAMES) -> Column:
    """Whether a path, or a folder above it, is one of ``paths`` or has one of ``names``."""
    def any_of(globs) -> str:
        return "|".join("[^/]*".join(rf"\Q{part}\E" for part in glob.split("*")) for glob in globs)

    tests = [path.rlike(f"{start}(?:{any_of(globs)})(?:/|\\z)") for start, globs in (("^", paths), ("(?:^|/)", names)) if globs]
    return tests[0] | tests[-1] if tests else F.lit(False)


def declared_versions(sources: DataFrame, modules: DataFrame) -> DataFrame:
    """The modules (tree_id, module) with their ``version``, NULL where no descriptor declares one.

    A descriptor below ``htdocs/custom`` counts only if there is none below ``htdocs``.
    """
    file = F.concat(F.lower("module"), F.lit("/core/modules/mod"), F.upper(F.substring("module", 1, 1)), F.expr("substring(module, 2)"), F.lit(".class.php"))
    places = modules.select(*_TREE, F.posexplode(F.array(F.concat(F.lit("htdocs/"), file), F.concat(F.lit("htdocs/custom/"), file))).alias("rank", "path"))
    version = F.regexp_extract(F.col("content").cast("string"), VERSION_DECLARATION, 1)
    found = places.join(sources.where(F.col("path").rlike(r"/core/modules/mod[^/]+\.class\.php\z")), ["tree_id", "path"]).groupBy(*_TREE).agg(
        F.min(F.struct("rank", F.when(version != "", version).alias("version")))["version"].alias("version"))
    return modules.join(found, _TREE, "left")


def _write_packages(root_uri: str):
    """Write members sorted by package into one zip each, as they come, and pass on their digests."""
    kinds = pa.schema([("tree_id", pa.int64()), ("module", pa.string()), ("package", pa.string()), ("member", pa.string()), ("sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = arrow_location(root_uri)
        current = stream = package = None
        for batch in batches:
            rows = []
            for *key, member, content in zip(*(column.to_pylist() for column in batch.columns)):
                if key != current:
                    if package:
                        package.close()
                        stream.close()
                    folder = f"{base}/{key[0]}/{check_member(key[1])}"
                    fs.create_dir(folder, recursive=True)
                    current, stream = key, fs.open_output_stream(f"{folder}/{check_member(key[2])}", compression=None)
                    package = zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED)
                info = zipfile.ZipInfo(check_member(member))  # without a time, so reruns give the same bytes
                info.external_attr, info.compress_type = 0o644 << 16, zipfile.ZIP_DEFLATED
                package.writestr(info, content or b"")
                rows.append((*key, member, hashlib.sha256(content or b"").hexdigest()))
            yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, row)) for row in rows], kinds)
        if package:
            package.close()
            stream.close()

    return run


def build_module_packages(sources: DataFrame, out: str, junk_paths=JUNK_PATHS, junk_names=JUNK_NAMES) -> DataFrame:
    """Build the package of every module in ``sources`` (tree_id, path, content); returns the packed files.

    The rules of a ``.conf`` file are those of ``parse_rules``, over the paths of its own
    tree; the last one that matches decides, and junk goes whatever they say.  A task writes
    a package file by file, so its size does not matter.

    Written below ``out``: ``packages/<tree_id>/<module>/<package>``, ``members`` (the result:
    tree_id, module, package, member, sha256) and ``without_version``, the modules for which
    no package is built.
    """
    spark = sources.sparkSession
    conf = sources.where(F.col("path").rlike(_RULES_FILE)).select("tree_id", F.regexp_extract("path", _RULES_FILE, 1).alias("module"), "content")
    declared_versions(sources, conf.select(_TREE)).write.parquet(f"{out}/versions")
    versions = spark.read.parquet(f"{out}/versions")
    versions.where("version IS NULL").select(_TREE).write.parquet(f"{out}/without_version")
    lines = conf.select("tree_id", F.col("module").alias("package"), F.posexplode(F.split(F.col("content").cast("string"), "\n")).alias("line_no", "rule"))
    paths = sources.select("tree_id", "path").where(~is_junk(F.col("path"), junk_paths, junk_names))
    matched = match_by_prefix(paths, parse_rules(lines, ["tree_id"]), ("tree_id", "path"), ["tree_id"])
    chosen = matched.groupBy("tree_id", F.col("package").alias("module"), "path").agg(F.max(F.struct("line_no", "include"))["include"].alias("packed")).where("packed")
    named = chosen.join(versions.where("version IS NOT NULL"), _TREE).select(*_TREE, module_package_name("module", "version").alias("package"), "path")
    members = named.join(sources.select("tree_id", "path", "content"), ["tree_id", "path"]).select(*_TREE, "package", F.col("path").alias("member"), "content")
    storage.make_dirs(spark, f"{out}/packages")
    written = members.repartition(*_TREE).sortWithinPartitions(*_TREE, "member").mapInArrow(
        _write_packages(storage.qualify(spark, f"{out}/packages")), "tree_id long, module string, package string, member string, sha256 string")
    written.write.parquet(f"{out}/members")
    return spark.read.parquet(f"{out}/members")
