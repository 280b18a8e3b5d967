"""The fleet's raw tables, stored as one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLEET_TABLES = (
    "deployments", "const_entries", "env_settings", "user_accounts", "thirdparties",
    "adherents", "backup_objects", "file_store", "file_digests", "dump_lines",
    "migration_logs", "package_rules",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}
