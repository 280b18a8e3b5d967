"""Upgrade logs: HTML output of migration steps, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkeep.functions.text import is_log_noise, strip_tags


def clean_migration_logs(logs: DataFrame) -> DataFrame:
    """Plain lines: tags removed, then empty lines and comment markers dropped."""
    return (logs.select("log_id", "instance_id", "line_no", strip_tags("line").alias("line"))
            .where(~is_log_noise("line")))


def migration_log_errors(logs: DataFrame) -> DataFrame:
    """Per log: cleaned lines, lines mentioning an error in any case, and the first of them.

    One pass with conditional aggregates, partially aggregated per task.
    """
    cleaned = strip_tags("line")
    keep = ~is_log_noise(cleaned)
    error = keep & F.lower(cleaned).contains("error")
    return (logs.groupBy("log_id")
            .agg(F.first("instance_id").alias("instance_id"), F.first("step").alias("step"),
                 F.count(F.when(keep, 1)).alias("lines"),
                 F.count(F.when(error, 1)).alias("error_lines"),
                 F.min(F.when(error, F.struct("line_no", cleaned.alias("line")))).alias("_first"))
            .select("log_id", "instance_id", "step", "lines", "error_lines",
                    F.col("_first.line").alias("first_error")))
