"""Fleet-wide tables out of the newest dump of every database.

Column order and types come from the dumps themselves, so databases of different
versions load side by side: a fleet-wide table has every column that any of them has.
Rows that do not fit their own table's definition are quarantined with where they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetkeep.sources.definitions import newest_dumps, table_definitions
from fleetkeep.sources.dumps import _TUPLES, _VALUE_TOKEN, _ZERO_DATE, TUPLE, _decode_value, _typed

_HEAD = r"^INSERT INTO (?:`([^`]+)`|([^\s(`]+))\s*+(\([^()']*\)\s*+)?VALUES\s*+"
_STATEMENT = r"(?s)" + _HEAD + _TUPLES + r"\s*+;\s*+(?:--.*)?\z"
_WHOLE_TYPES = ("tinyint", "smallint", "int", "bigint")
_DATES = ("date", "timestamp", "timestamp_ntz")


def _plain_name(name: Column) -> Column:
    return F.lower(F.trim(F.replace(name, F.lit("`"), F.lit(""))))


def parse_dump_rows(lines: DataFrame, definitions: DataFrame) -> DataFrame:
    """Every value tuple of all INSERT lines, read by the definition of its table in the same dump.

    Returns dump_id, line_no, tuple_no, table_name, ``reason`` (NULL if the tuple loads),
    ``columns`` (lower-case names) and ``row_values`` (texts in column order, NULL for NULL,
    zero dates and columns that an INSERT with a column list leaves out).  Reasons:
    ``truncated`` for a whole line, ``no_table`` and ``bad_value`` for a tuple.
    """
    # The distinct types of all columns, a few dozen at most, become one test each.
    kinds = sorted(row.type for row in definitions.select(F.explode("columns.type").alias("type")).distinct().collect())
    text = F.col("line")
    inserts = lines.where(text.startswith("INSERT INTO ")).select(
        "dump_id", "line_no", "line", F.concat(F.regexp_extract(text, _HEAD, 1), F.regexp_extract(text, _HEAD, 2)).alias("table_name"),
        F.when(F.regexp_extract(text, _HEAD, 3) != "", F.transform(
            F.split(F.regexp_extract(text, r"\(([^()]*)\)", 1), ","), _plain_name)).alias("listed"),
        text.rlike(_STATEMENT).alias("complete"))
    cut = inserts.where(~F.col("complete")).select("dump_id", "line_no", "table_name", F.lit("truncated").alias("reason"))
    tables = definitions.select("dump_id", "table_name", F.transform("columns.name", F.lower).alias("columns"), F.col("columns.type").alias("types"))
    tuples = (inserts.where("complete").join(tables, ["dump_id", "table_name"], "left")
              .select("dump_id", "line_no", "table_name", "listed", "columns", "types", F.posexplode(
                  F.regexp_extract_all(F.regexp_replace("line", _HEAD, ""), F.lit(TUPLE), 0)).alias("at", "tuple")))
    inner = F.substring("tuple", F.lit(2), F.length("tuple") - 2)
    tokens = tuples.withColumn("inner", inner).withColumn("tokens", F.regexp_extract_all("inner", F.lit(_VALUE_TOKEN), 0))
    given = F.coalesce("listed", "columns")
    whole = ((F.array_join("tokens", ",") == F.col("inner")) & (F.size("tokens") == F.size(given))
             & (F.size(F.array_except(given, "columns")) == 0) & (F.size(F.array_distinct(given)) == F.size(given)))
    ordered = F.when(F.col("listed").isNull(), F.col("tokens")).otherwise(
        F.transform("columns", lambda c: F.get("tokens", (F.array_position("listed", c) - 1).cast("int"))))

    def value(token: Column, kind: Column) -> Column:
        decoded = _decode_value(token)
        zero = kind.isin(*_DATES) & F.coalesce(decoded.rlike(_ZERO_DATE), F.lit(False))
        fits = F.when(F.lit(False), False)
        for name in kinds:
            fits = fits.when(kind == name, _typed(decoded, token, T.DataType.fromDDL(name))[1])
        return F.struct(F.when(~zero, decoded).alias("text"), F.coalesce(fits, F.lit(False)).alias("fits"))

    read = tokens.withColumn("whole", F.coalesce(whole, F.lit(False))).withColumn(
        "values", F.when(F.col("whole"), F.zip_with(ordered, "types", value)))
    reason = F.when(F.col("columns").isNull(), "no_table").when(~F.col("whole") | F.exists("values.fits", lambda ok: ~ok), "bad_value")
    return read.select("dump_id", "line_no", (F.col("at") + 1).alias("tuple_no"), "table_name", reason.alias("reason"), "columns",
                       F.col("values.text").alias("row_values")).unionByName(cut, allowMissingColumns=True)


def common_type(kinds: set[str]) -> str:
    """One Spark type for a column that databases define with these types."""
    if len(kinds) == 1:
        return next(iter(kinds))
    if kinds <= set(_WHOLE_TYPES):
        return max(kinds, key=_WHOLE_TYPES.index)
    return "string"


def fleet_schemas(definitions: DataFrame) -> dict[str, list[tuple[str, str]]]:
    """Names and types of the columns of each fleet-wide table, in the order in which most definitions have them.

    What reaches the driver grows with the number of different columns, not of databases.
    """
    columns = definitions.select("table_name", F.posexplode("columns").alias("at", "column")).select(
        "table_name", F.lower("column.name").alias("name"), "column.type", "at")
    found = columns.groupBy("table_name", "name").agg(F.collect_set("type").alias("types"), F.avg("at").alias("at")).collect()
    out: dict[str, list[tuple[str, str]]] = {}
    for row in sorted(found, key=lambda r: (r.table_name, r.at, r.name)):
        out.setdefault(row.table_name, []).append((row.name, common_type(set(row.types))))
    return out


def refresh_fleet_tables(lines: DataFrame, out: str) -> DataFrame:
    """Load the newest dump of every database into one typed table per table name.

    Below ``out`` are written ``tables/<name>`` (``db`` and the table's columns; a column of
    its own named ``db`` becomes ``db_``), ``quarantine`` (dump_id, line_no, tuple_no,
    table_name, reason) and ``rows``, all rows as text.  Returns the loaded rows as text: db,
    dump_id, table_name and row_values.
    """
    spark = lines.sparkSession
    newest = newest_dumps(lines).select("db", "dump_id")
    chosen = lines.join(newest, "dump_id", "left_semi").select("dump_id", "line_no", "line")
    table_definitions(chosen).write.parquet(f"{out}/definitions")
    definitions = spark.read.parquet(f"{out}/definitions")
    parsed = parse_dump_rows(chosen, definitions).join(newest, "dump_id")
    # Balanced by table, so that neither a large table ends in one task nor a small one in many files.
    parsed.hint("rebalance", "table_name").write.partitionBy("table_name").parquet(f"{out}/rows")
    rows = spark.read.schema(parsed.schema).parquet(f"{out}/rows")
    rows.where("reason IS NOT NULL").select("dump_id", "line_no", "tuple_no", "table_name", "reason").write.parquet(f"{out}/quarantine")
    loaded = rows.where("reason IS NULL")
    for table, columns in fleet_schemas(definitions).items():
        values = []
        for name, kind in columns:
            text = F.get("row_values", (F.array_position("columns", F.lit(name)) - 1).cast("int"))
            values.append(_typed(text, text, T.DataType.fromDDL(kind))[0].alias("db_" if name == "db" else name))
        loaded.where(F.col("table_name") == table).select("db", *values).write.parquet(f"{out}/tables/{table}")
    return loaded.select("db", "dump_id", "table_name", "row_values")
