"""Carrying out what the start-up plan says, for a whole fleet at once.

New deployments get their default settings and first administrator, those that ask for it
get their backup's tables, and outdated ones migrate, restored ones included.  Each
deployment succeeds or fails by itself; the report says how and why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkeep.functions.versions import minor_target, newer_full
from fleetkeep.operators.accounts import admin_accounts_seed
from fleetkeep.operators.changes import append_rows, seed_default_settings
from fleetkeep.operators.env import check_required, resolve_settings
from fleetkeep.operators.settings import installed_versions
from fleetkeep.plans.migrate import STANDARD_STEPS, Step, Tables, migrate_deployments
from fleetkeep.plans.upgrades import plan_upgrades

NO_BACKUP = "no backup"


def start_fleet(tables: Tables, deployments: DataFrame, env_settings: DataFrame, backups: Tables, out: str,
                steps: list[Step] = STANDARD_STEPS) -> DataFrame:
    """Initialize, restore or migrate every deployment as planned; returns one row for each.

    ``tables`` holds ``const_entries`` and ``user_accounts`` and may hold more tables with an
    ``instance_id``.  ``backups`` holds tables as read from the backups; a restored deployment
    loses its rows of these tables and gets the backup's.  It is refused, and nothing of it
    loaded, if it lacks a required setting or has no settings in its backup.  ``steps`` are
    those of ``migrate_deployments``.

    Below ``out`` are written the resulting ``tables/<name>``, the ``migration/log`` of steps
    and the ``report``: instance_id, action, status (``idle``, ``done`` or ``failed``),
    version_before, version_after and reason, which is NULL unless it failed.
    """
    spark = deployments.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    plan = stored(plan_upgrades(deployments, installed_versions(tables["const_entries"])), "plan")
    resolved = resolve_settings(env_settings)
    saved = backups["const_entries"].select("instance_id", F.lit(True).alias("saved")).distinct()
    problem = F.when(~F.col("ok"), F.array_join("missing", ", ")).when(F.col("saved").isNull(), NO_BACKUP)
    restores = stored(plan.where("action = 'restore'").select("instance_id").join(check_required(deployments, resolved), "instance_id")
                      .join(saved, "instance_id", "left").select("instance_id", problem.alias("error")), "restores")
    restored = restores.where("error IS NULL").select("instance_id")

    ready = dict(tables)
    ready["const_entries"] = seed_default_settings(ready["const_entries"], deployments, plan)
    ready["user_accounts"] = admin_accounts_seed(ready["user_accounts"], plan, resolved)
    for name, rows in backups.items():
        kept = ready[name].join(restored, "instance_id", "left_anti").select(ready[name].columns)
        ready[name] = append_rows(kept, rows.join(restored, "instance_id", "left_semi"))

    planned = plan.where("action = 'migrate'").select("instance_id", F.col("installed_version").alias("from_version"), "target_version")
    found = installed_versions(backups["const_entries"].join(restored, "instance_id", "left_semi"))
    outdated = deployments.join(found, "instance_id").where(newer_full("app_version", "version")).select(
        "instance_id", F.col("version").alias("from_version"), minor_target("app_version").alias("target_version"))
    after, log = migrate_deployments(ready, steps, planned.unionByName(outdated), f"{out}/migration")
    after = {name: stored(df, f"tables/{name}") for name, df in after.items()}

    errors = restores.where("error IS NOT NULL").unionByName(log.where("status = 'failed'").select("instance_id", "error"))
    errors = errors.select("instance_id", F.col("error").alias("reason"), F.lit(True).alias("failed"))
    status = F.when(F.col("action").isin("skip", "none"), "idle").when(F.col("failed"), "failed").otherwise("done")
    report = (plan.join(errors, "instance_id", "left")
              .join(installed_versions(after["const_entries"]).select("instance_id", F.col("version").alias("version_after")), "instance_id", "left"))
    return stored(report.select("instance_id", "action", status.alias("status"), F.col("installed_version").alias("version_before"),
                                "version_after", "reason"), "report")
