"""Guarded migration of a fleet's tables.

A migration first saves a snapshot and stops if that fails.  It then runs the
steps in order; each step receives the current tables and the per-deployment
versions ``(instance_id, from_version, target_version)`` and returns new
tables.  Every step's output is written before the step counts as done, so a
step that fails lazily still fails inside the guard.  On any failure the
snapshot's tables become the result again and later steps never run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkeep.operators.changes import append_rows, stamp_installed_version
from fleetkeep.session import fresh_folder
from fleetkeep.sources import snapshots

Tables = dict[str, DataFrame]
Step = Callable[[Tables, DataFrame], Tables]


def _materialize(tables: Tables, folder: str) -> Tables:
    out = {}
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        out[name] = df.sparkSession.read.parquet(f"{folder}/{name}")
    return out


def migrate_tables(tables: Tables, steps: list[Step], versions: DataFrame, root: str | None = None,
                   database: str = "erp", version: str = "premigration",
                   day: str = "1970-01-01") -> tuple[Tables, DataFrame]:
    """Run ``steps`` over ``tables`` behind a snapshot; returns (committed tables, step log).

    The snapshot and each step's output are written to a new folder under
    ``root`` (the session's shared folder when not given).  The log has one
    row per (instance_id, step) of the deployments in ``versions``: ``ok``,
    ``failed`` or ``not_run``.
    """
    spark: SparkSession = versions.sparkSession
    run = f"{root.rstrip('/')}/migration-{uuid.uuid4().hex}" if root else fresh_folder(spark, "migration")
    snapshot_root = f"{run}/snapshot"
    snapshots.snapshot_tables(tables, snapshot_root, database, version, day)
    snapshot_path = f"{snapshot_root}/{snapshots.snapshot_name(database, version, day)}"
    current = snapshots.read_snapshot(spark, snapshot_path)
    statuses = []
    failed = False
    for number, step in enumerate(steps, start=1):
        if failed:
            statuses.append((number, "not_run"))
            continue
        try:
            current = _materialize(step(current, versions), f"{run}/step-{number}")
            statuses.append((number, "ok"))
        except Exception:
            statuses.append((number, "failed"))
            failed = True
    if failed:
        current = snapshots.restore_tables(spark, snapshot_path, current)
    entries = F.array(*[F.struct(F.lit(n).alias("step"), F.lit(st).alias("status")) for n, st in statuses])
    log = (versions.select("instance_id").distinct()
           .select("instance_id", F.inline(entries)))
    return current, log


# A step of ``migrate_deployments`` may return a table of this name: instance_id and error of
# every deployment that it failed for.
ERRORS = "errors"


def migrate_deployments(tables: Tables, steps: list[Step], versions: DataFrame, folder: str) -> tuple[Tables, DataFrame]:
    """Run ``steps`` for many deployments, each of which succeeds or fails by itself.

    Only rows of the deployments in ``versions`` are read by the steps, and only tables that
    a step replaced are written.  A deployment that a step reports in ``ERRORS`` takes part
    in no later step and gets back its rows from before the migration; one row is enough,
    and of several the smallest text is kept.  If a step itself raises, it has failed for all
    deployments left, and the exception is the reason.

    Returns the tables and a log below ``folder``: instance_id, step, status (``ok``,
    ``failed`` or ``not_run``) and error.
    """
    spark = versions.sparkSession
    versions.write.parquet(f"{folder}/versions")
    left = versions = spark.read.parquet(f"{folder}/versions")
    ids = versions.select("instance_id")
    snapshot = _materialize({name: df.join(ids, "instance_id", "left_semi").select(df.columns) for name, df in tables.items()}, f"{folder}/snapshot")
    current = dict(snapshot)
    for number, step in enumerate(steps, start=1):
        try:
            after = dict(step(current, left))
            errors = after.pop(ERRORS, None)
            after = _materialize({name: df for name, df in after.items() if df is not current.get(name)}, f"{folder}/step-{number}")
            if errors is not None:
                errors = _materialize({ERRORS: errors.groupBy("instance_id").agg(F.min("error").alias("error"))}, f"{folder}/step-{number}")[ERRORS]
            current.update(after)
        except Exception as error:
            errors = ids.withColumn("error", F.lit(f"{type(error).__name__}: {error}"))
        if errors is None:
            log = left.select("instance_id", F.lit("ok").alias("status"), F.lit(None).cast("string").alias("error"))
        else:
            log = left.select("instance_id").join(errors.withColumn("failed", F.lit(True)), "instance_id", "left").select(
                "instance_id", F.when(F.col("failed"), "failed").otherwise("ok").alias("status"), "error")
        log.write.parquet(f"{folder}/log/step={number}")
        left = left.join(spark.read.parquet(f"{folder}/log/step={number}").where("status = 'ok'"), "instance_id", "left_semi")
    log = spark.read.schema("instance_id long, status string, error string, step int").parquet(f"{folder}/log")
    failed = log.where("status = 'failed'")
    out = {}
    for name, df in tables.items():
        parts = [df.join(ids, "instance_id", "left_anti"), current[name].join(failed, "instance_id", "left_anti"), snapshot[name].join(failed, "instance_id", "left_semi")]
        rested, moved, returned = (part.select(df.columns) for part in parts)
        out[name] = rested.unionByName(moved).unionByName(returned)
    later = failed.select("instance_id", F.explode(F.filter(F.array(*map(F.lit, range(1, len(steps) + 1))), lambda s: s > F.col("step"))).alias("step"),
                          F.lit("not_run").alias("status"))
    return out, log.unionByName(later, allowMissingColumns=True).select("instance_id", "step", "status", "error")


# --- the standard upgrade steps ------------------------------------------------------------

def stamp_target_step(tables: Tables, versions: DataFrame) -> Tables:
    """Record the target version as installed for every migrating deployment."""
    registry = versions.select("instance_id", F.col("target_version").alias("app_version"))
    out = dict(tables)
    out["const_entries"] = stamp_installed_version(tables["const_entries"], registry)
    return out


def clear_not_installed_step(tables: Tables, versions: DataFrame) -> Tables:
    """Delete the ``MAIN_NOT_INSTALLED`` marker of every migrating deployment, in any entity."""
    settings = tables["const_entries"]
    marker = F.coalesce(F.lower("name") == "main_not_installed", F.lit(False))
    migrating = versions.select("instance_id")
    out = dict(tables)
    out["const_entries"] = settings.where(~marker).unionByName(
        settings.where(marker).join(migrating, "instance_id", "left_anti"))
    return out


def record_upgrade_step(tables: Tables, versions: DataFrame) -> Tables:
    """Append a ``MAIN_VERSION_LAST_UPGRADE`` row valued the target for every migrating deployment."""
    rows = versions.select("instance_id", F.lit("MAIN_VERSION_LAST_UPGRADE").alias("name"),
                           F.col("target_version").alias("value"), F.lit("chaine").alias("type"),
                           F.lit(0).alias("visible"), F.lit(0).alias("entity"))
    out = dict(tables)
    out["const_entries"] = append_rows(tables["const_entries"], rows)
    return out


STANDARD_STEPS: list[Step] = [stamp_target_step, clear_not_installed_step, record_upgrade_step]


def failing_step(tables: Tables, versions: DataFrame) -> Tables:
    """A step that always fails, for rehearsing a rollback."""
    raise RuntimeError("upgrade step failed")
