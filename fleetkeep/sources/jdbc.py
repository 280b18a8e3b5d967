"""Live databases over JDBC: read tables in parallel ranges, load tables back.

A table is read in ``num_partitions`` ranges of one numeric or date column, so
every executor pulls its own slice and no single connection carries the whole
table.  The range bounds, when not given, come from one ``MIN``/``MAX`` query
that the database answers itself; only those two values reach the driver.
Parallel range reads are separate statements, not one transaction: read from a
quiet database or a replica when the tables must be consistent.

Writing uses Spark's JDBC sink.  ``overwrite`` truncates the table and keeps
its definition (indexes, grants), so afterwards the table holds exactly the
rows written; ``append`` adds them.  A JDBC write is not atomic across tasks,
so a task retried after a lost executor may insert its rows twice in
``append`` mode; load into an empty staging table with ``overwrite`` when that
matters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Rows fetched per round trip; drivers often default to 10 or stream everything.
DEFAULT_FETCH_SIZE = 10_000
DEFAULT_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class RangeSplit:
    """How one table is split into parallel reads: ``lower <= column < upper`` in ``partitions`` strides."""

    column: str
    partitions: int
    lower: int | str | None = None
    upper: int | str | None = None


def read_options(table: str, split: RangeSplit | None, fetch_size: int = DEFAULT_FETCH_SIZE) -> dict[str, str]:
    """Options of one partitioned JDBC read (bounds must already be known when ``split`` is given)."""
    opts = {"dbtable": table, "fetchsize": str(fetch_size)}
    if split is not None:
        if split.lower is None or split.upper is None:
            raise ValueError(f"range split of {table} needs both bounds")
        if split.partitions < 1:
            raise ValueError("partitions must be at least 1")
        opts.update({"partitionColumn": split.column, "lowerBound": str(split.lower),
                     "upperBound": str(split.upper), "numPartitions": str(split.partitions)})
    return opts


def _bounds(spark: SparkSession, url: str, table: str, column: str, props: dict[str, str]):
    row = (spark.read.format("jdbc").options(url=url, **props)
           .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
           .load().first())
    return row["lo"], row["hi"]


def read_database(spark: SparkSession, url: str, tables: list[str],
                  partitioning: dict[str, RangeSplit] | None = None,
                  properties: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """The named tables of a live database as DataFrames, each read in parallel ranges where split."""
    props = dict(properties or {})
    out = {}
    for table in tables:
        split = (partitioning or {}).get(table)
        if split is not None and (split.lower is None or split.upper is None):
            lo, hi = _bounds(spark, url, table, split.column, props)
            if lo is None:
                split = None  # an empty table needs no ranges
            else:
                split = RangeSplit(split.column, split.partitions, lo, hi)
        out[table] = spark.read.format("jdbc").options(url=url, **props, **read_options(table, split)).load()
    return out


def write_database(tables: dict[str, DataFrame], url: str, mode: str = "append",
                   properties: dict[str, str] | None = None, batch_size: int = DEFAULT_BATCH_SIZE) -> None:
    """Load every table into the live database; ``overwrite`` leaves exactly these rows in it."""
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")
    props = dict(properties or {})
    for table, df in tables.items():
        (df.write.format("jdbc").mode(mode)
         .options(url=url, dbtable=table, batchsize=str(batch_size), truncate="true", **props)
         .save())
