"""What each deployment should do at its next start-up.

The rules: a deployment is skipped when automatic installation is off, when it
is a cron worker, when it is locked or when it runs on PostgreSQL.  Without an
installed version it is restored from a backup when its restore flag says so,
else initialised from the seed scripts.  With one, it migrates when the packaged
application is strictly newer, and never downgrades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkeep.functions.flags import yes_flag
from fleetkeep.functions.versions import leading_major, minor_target, newer_full, newer_major
from fleetkeep.operators.env import resolved_value

MAX_MAJORS = 1000
ACTIONS = ("skip", "restore", "initialize", "migrate", "none")


def parse_env_flags(deployments: DataFrame, columns=("auto_install", "cron_worker", "restore_flag")) -> DataFrame:
    """The raw flag texts of every deployment as booleans by the yes-rule."""
    return deployments.select("instance_id", *[yes_flag(c).alias(c) for c in columns])


def compare_app_versions(deployments: DataFrame, installed: DataFrame) -> DataFrame:
    """Whether the packaged version is strictly newer than the installed one, fully and by major."""
    joined = deployments.select("instance_id", "app_version").join(
        installed.select("instance_id", F.col("version").alias("installed_version")), "instance_id", "left")
    return joined.select(
        "instance_id", "app_version", "installed_version",
        newer_full("app_version", "installed_version").alias("newer_full"),
        newer_major("app_version", "installed_version").alias("newer_major"))


def plan_upgrades(deployments: DataFrame, installed: DataFrame) -> DataFrame:
    """One action per deployment; reports the plan and runs nothing."""
    joined = deployments.join(
        installed.select("instance_id", F.col("version").alias("installed_version")), "instance_id", "left")
    skip = (~yes_flag("auto_install") | yes_flag("cron_worker")
            | F.coalesce(F.col("locked"), F.lit(False)) | F.coalesce(F.col("db_type") == "pgsql", F.lit(False)))
    migrate = newer_full("app_version", "installed_version")
    action = (F.when(skip, "skip")
              .when(F.col("installed_version").isNull(),
                    F.when(yes_flag("restore_flag"), "restore").otherwise("initialize"))
              .when(migrate, "migrate")
              .otherwise("none"))
    return (joined.select("instance_id", action.alias("action"), "installed_version", "app_version")
            .select("instance_id", "action", "installed_version",
                    F.when(F.col("action") == "migrate", minor_target("app_version")).alias("target_version")))


def action_summary(plan: DataFrame, deployments: DataFrame) -> DataFrame:
    """Deployments per (action, db_type), db_type as stored with NULL its own group."""
    return (plan.select("instance_id", "action")
            .join(deployments.select("instance_id", "db_type"), "instance_id")
            .groupBy("action", "db_type").agg(F.count("*").alias("instances")))


def dump_file_names(plan: DataFrame, resolved: DataFrame, day: str = "2026-12-31",
                    default_database: str = "erp") -> DataFrame:
    """Name of the safety dump of each deployment about to migrate:
    ``mysqldump_<database>_<installed version>_<day>.sql``."""
    database = F.coalesce(F.col("database"), F.lit(default_database))
    return (plan.where(F.col("action") == "migrate")
            .join(resolved_value(resolved, "DB_NAME", "database"), "instance_id", "left")
            .select("instance_id",
                    F.concat(F.lit("mysqldump_"), database, F.lit("_"), F.col("installed_version"),
                             F.lit("_"), F.date_format(F.lit(day).cast("date"), "yyyy-MM-dd"),
                             F.lit(".sql")).alias("name")))


def upgrade_path(plan: DataFrame) -> DataFrame:
    """The chain of upgrades a migrating deployment passes through, one major version at a time.

    From the installed version each step moves to the next major's ``N.0.0``;
    the last step lands on the target.  A migration within one major is a
    single step.  Steps come from a bounded ``sequence`` over the majors, so
    no iteration or self-join is needed.  A target more than ``MAX_MAJORS`` ahead is a
    mistyped version, for which there is no chain but a single step.
    """
    base = (plan.where(F.col("action") == "migrate")
            .select("instance_id", "installed_version", "target_version",
                    leading_major("installed_version").alias("m0"),
                    leading_major("target_version").alias("mt")))
    steps = F.when((F.col("mt") > F.col("m0")) & (F.col("mt") - F.col("m0") <= MAX_MAJORS), F.sequence(F.col("m0") + 1, F.col("mt"))).otherwise(
        F.array(F.col("mt")))
    exploded = base.select("instance_id", "installed_version", "target_version", "mt",
                           F.posexplode(steps).alias("pos", "major"))
    to_version = F.when(F.col("major") == F.col("mt"), F.col("target_version")).otherwise(
        F.concat(F.col("major").cast("string"), F.lit(".0.0")))
    prev_to = F.concat((F.col("major") - 1).cast("string"), F.lit(".0.0"))
    from_version = F.when(F.col("pos") == 0, F.col("installed_version")).otherwise(prev_to)
    return exploded.select("instance_id", (F.col("pos") + 1).cast("int").alias("step"),
                           from_version.alias("from_version"), to_version.alias("to_version"))
