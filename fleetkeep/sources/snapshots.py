"""Immutable table snapshots: one Parquet folder per table and a manifest written last.

Layout of a snapshot named ``<database>_<version>_<day>`` under ``root``::

    root/<name>/tables/<table>/part-*.parquet
    root/<name>/manifest/part-*.json      (snapshot, table_name, rows, schema)

A snapshot without a complete manifest does not exist: readers refuse it.  An
existing snapshot is never overwritten.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetkeep.sources import storage

MANIFEST_SCHEMA = "snapshot string, table_name string, rows bigint, schema string"


def snapshot_name(database: str, version: str, day: str) -> str:
    return f"{database}_{version}_{day}"


def schema_ddl(schema: T.StructType) -> str:
    """Column list as DDL text, e.g. ``id int, name string``; nullability is not part of it."""
    def quoted(name: str) -> str:
        return name if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name) else "`" + name.replace("`", "``") + "`"

    return ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def _manifest_done(spark: SparkSession, path: str) -> bool:
    return storage.exists(spark, f"{path}/manifest/_SUCCESS")


def snapshot_tables(tables: dict[str, DataFrame], root: str, database: str, version: str,
                    day: str) -> DataFrame:
    """Save ``tables`` as a new snapshot and return its manifest.

    Each table is written to its own new folder; row counts are read back
    from what was written, and the manifest is written after every table.
    """
    if not tables:
        raise ValueError("a snapshot needs at least one table")
    spark = next(iter(tables.values())).sparkSession
    name = snapshot_name(database, version, day)
    path = f"{root.rstrip('/')}/{name}"
    if storage.exists(spark, path):
        raise FileExistsError(f"snapshot {name} already exists under {root}")
    entries = []
    for table, df in tables.items():
        target = f"{path}/tables/{table}"
        df.write.mode("errorifexists").parquet(target)
        rows = spark.read.parquet(target).count()
        entries.append((name, table, rows, schema_ddl(df.schema)))
    manifest = spark.createDataFrame(entries, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("errorifexists").json(f"{path}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    if not _manifest_done(spark, path):
        raise FileNotFoundError(f"no manifest in {path}: not a snapshot")
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{path}/manifest")


def _manifest_entries(spark: SparkSession, path: str) -> list:
    return read_manifest(spark, path).select("table_name", "rows", "schema").collect()


def read_snapshot(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The tables of a snapshot, each read with the schema its manifest recorded."""
    return {e.table_name: spark.read.schema(e.schema).parquet(f"{path}/tables/{e.table_name}")
            for e in _manifest_entries(spark, path)}


def restore_tables(spark: SparkSession, path: str,
                   current: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Snapshot tables replace current tables of the same name; other current tables stay."""
    restored = dict(current or {})
    restored.update(read_snapshot(spark, path))
    return restored


def verify_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Per table named in the manifest or stored: ok, missing, count_mismatch, schema_mismatch or unlisted."""
    listed = {e.table_name: e for e in _manifest_entries(spark, path)}
    stored = set(storage.list_dirs(spark, f"{path}/tables"))
    results = []
    for table in sorted(set(listed) | stored):
        if table not in listed:
            results.append((table, "unlisted"))
            continue
        entry = listed[table]
        if table not in stored:
            results.append((table, "missing"))
            continue
        try:
            df = spark.read.parquet(f"{path}/tables/{table}")
            rows = df.count()
        except Exception:
            results.append((table, "missing"))
            continue
        if rows != entry.rows:
            results.append((table, "count_mismatch"))
        elif schema_ddl(df.schema) != entry.schema:
            results.append((table, "schema_mismatch"))
        else:
            results.append((table, "ok"))
    return spark.createDataFrame(results, "table_name string, status string")


def query_snapshot(spark: SparkSession, path: str, sql: str) -> DataFrame:
    """Run Spark SQL over a snapshot's tables, each visible under its own name to this query only."""
    tables = read_snapshot(spark, path)
    names = {name.lower() for name in tables}
    own = {t.name: spark.table(t.name) for t in spark.catalog.listTables() if t.isTemporary and t.name.lower() in names}
    try:
        for table, df in tables.items():
            df.createOrReplaceTempView(table)
        return spark.sql(sql)
    finally:
        for table in tables:
            spark.catalog.dropTempView(table)
        for table, df in own.items():
            df.createOrReplaceTempView(table)


def snapshot_diff(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows added, removed and unchanged per table, matching whole rows as multisets.

    Each table is one aggregation: both sides are counted per distinct row
    (NULLs equal) with a partial aggregate, so heavily repeated rows collapse
    before the shuffle.
    """
    parts = []
    for table in sorted(set(before) | set(after)):
        b, a = before.get(table), after.get(table)
        sides = []
        if b is not None:
            sides.append(b.withColumn("_before", F.lit(1)).withColumn("_after", F.lit(0)))
        if a is not None:
            sides.append(a.withColumn("_before", F.lit(0)).withColumn("_after", F.lit(1)))
        both = sides[0] if len(sides) == 1 else sides[0].unionByName(sides[1], allowMissingColumns=True)
        keys = [c for c in both.columns if c not in ("_before", "_after")]
        per_row = both.groupBy(*keys).agg(F.sum("_before").alias("b"), F.sum("_after").alias("a"))
        parts.append(per_row.agg(
            F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))).alias("added"),
            F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))).alias("removed"),
            F.sum(F.least("a", "b")).alias("unchanged"))
            .select(F.lit(table).alias("table_name"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("added", "removed", "unchanged")]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
