"""One overview row per deployment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fleet_status_report(plan: DataFrame, newest_archive: DataFrame, verified: DataFrame,
                        required: DataFrame) -> DataFrame:
    """Planned action, installed version, newest archive backup, checksum mismatches and settings check.

    Every input is already one row per deployment except the checksum report,
    which is reduced to a count per deployment before it is joined.
    """
    mismatches = (verified.where(F.col("status") == "mismatch")
                  .groupBy("instance_id").agg(F.count("*").alias("mismatches")))
    return (plan.select("instance_id", "action", "installed_version")
            .join(newest_archive.select("instance_id", F.col("newest").alias("newest_backup")),
                  "instance_id", "left")
            .join(mismatches, "instance_id", "left")
            .join(required.select("instance_id", F.col("ok").alias("settings_ok")), "instance_id", "left")
            .select("instance_id", "action", "installed_version", "newest_backup",
                    F.coalesce("mismatches", F.lit(0)).cast("bigint").alias("mismatches"), "settings_ok"))
