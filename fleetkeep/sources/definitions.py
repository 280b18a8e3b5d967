"""Table definitions read from dumps: columns, their order and their types.

A dump's ``CREATE TABLE`` statements are read as text.  A column's MySQL type becomes the
Spark type that holds all of its values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetkeep.functions.names import DUMP_NAME
from fleetkeep.functions.text import QUOTED, strip_sql_comments_text

_NAME = r"`[^`]*+`"
_INNER = r"\((?:[^'()]++|" + QUOTED + r"|\([^()]*+\))*+\)"
_CREATE = (r"(?i)\bCREATE TABLE\s+(?:IF NOT EXISTS\s+)?(`[^`]+`|[^\s(`]+)\s*"
           r"\(((?:" + _NAME + r"|[^'()`]++|" + QUOTED + "|" + _INNER + r")*+)\)")
_ITEM = r"(?:" + _NAME + r"|[^'(),`]++|" + QUOTED + "|" + _INNER + r")++"
_COLUMN = r"(?s)^(?:`([^`]+)`|([^\s(`]+))\s*(.*)\z"
# What else than a column may stand in a definition.
_NO_COLUMN = r"(?i)^(PRIMARY|UNIQUE|KEY|INDEX|CONSTRAINT|FOREIGN|FULLTEXT|SPATIAL|CHECK)\b"

# MySQL types and what holds their values, without and with UNSIGNED.
_WHOLE = {"bool": ("tinyint", "tinyint"), "boolean": ("tinyint", "tinyint"), "tinyint": ("tinyint", "smallint"),
          "smallint": ("smallint", "int"), "mediumint": ("int", "int"), "int": ("int", "bigint"), "integer": ("int", "bigint"),
          "bigint": ("bigint", "decimal(20,0)"), "year": ("int", "int")}
_OTHER = {"float": "double", "double": "double", "real": "double", "date": "date", "datetime": "timestamp_ntz", "timestamp": "timestamp",
          "bit": "binary", "binary": "binary", "varbinary": "binary", "tinyblob": "binary", "blob": "binary", "mediumblob": "binary", "longblob": "binary"}
_MAX_DIGITS = 38


def spark_type(definition: Column) -> Column:
    """The Spark type, as DDL text, for a column definition such as ``decimal(10,2) NOT NULL``.

    Character types, enumerations, JSON, times and anything unknown are strings.
    """
    name = F.lower(F.regexp_extract(definition, r"^\w+", 0))
    sizes = F.split(F.regexp_extract(definition, r"^\w+\s*\(\s*([0-9]+\s*(?:,\s*[0-9]+)?)\s*\)", 1), r"\s*,\s*")
    unsigned = definition.rlike(r"(?i)^\w+\s*(\([^)]*\))?\s*UNSIGNED\b")
    out = F.when(F.lit(False), "")
    for mysql, (signed, wider) in _WHOLE.items():
        out = out.when(name == mysql, F.when(unsigned, wider).otherwise(signed))
    for mysql, spark in _OTHER.items():
        out = out.when(name == mysql, spark)
    digits = F.coalesce(F.get(sizes, F.lit(0)).try_cast("int"), F.lit(10))
    places = F.coalesce(F.get(sizes, F.lit(1)).try_cast("int"), F.lit(0))
    fixed = name.isin("decimal", "numeric", "dec", "fixed") & (digits <= _MAX_DIGITS)
    return out.when(fixed, F.format_string("decimal(%d,%d)", digits, places)).otherwise("string")


def table_definitions(lines: DataFrame) -> DataFrame:
    """(dump_id, table_name, columns) of every table that a dump creates, columns in their order.

    A column has a ``name``, its ``definition`` (the text after the name) and the Spark
    ``type`` for it.  Of a table created twice the last definition holds.  Only lines that
    insert no rows are gathered, so what a task holds of a dump grows with its tables and
    not with their rows.
    """
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]), "\n")
    scripts = lines.where(~F.col("line").startswith("INSERT INTO ")).groupBy("dump_id").agg(strip_sql_comments_text(text).alias("text"))
    created = scripts.select("dump_id", F.posexplode(F.regexp_extract_all("text", F.lit(_CREATE), 0)).alias("at", "statement"))
    items = F.transform(F.regexp_extract_all(F.regexp_extract("statement", _CREATE, 2), F.lit(_ITEM), 0), lambda i: F.regexp_replace(i, r"^\s+|\s+\z", ""))

    def column(item: Column) -> Column:
        definition = F.regexp_extract(item, _COLUMN, 3)
        name = F.concat(F.regexp_extract(item, _COLUMN, 1), F.regexp_extract(item, _COLUMN, 2))
        return F.struct(name.alias("name"), definition.alias("definition"), spark_type(definition).alias("type"))

    columns = F.transform(F.filter(items, lambda i: (i != "") & ~i.rlike(_NO_COLUMN)), column)
    named = created.select("dump_id", "at", F.replace(F.regexp_extract("statement", _CREATE, 1), F.lit("`"), F.lit("")).alias("table_name"), columns.alias("columns"))
    return named.groupBy("dump_id", "table_name").agg(F.max_by("columns", "at").alias("columns"))


def newest_dumps(lines: DataFrame) -> DataFrame:
    """(db, dump_id, version) of the dump with the latest day of every database, ties to the greatest id."""
    name = F.col("file_name")
    dumps = lines.where(name.rlike(DUMP_NAME)).select(
        F.regexp_extract(name, DUMP_NAME, 1).alias("db"), F.regexp_extract(name, DUMP_NAME, 3).alias("day"), "dump_id",
        F.regexp_extract(name, DUMP_NAME, 2).alias("version"))
    return dumps.groupBy("db").agg(F.max(F.struct("day", "dump_id", "version")).alias("newest")).select("db", "newest.dump_id", "newest.version")


def schema_drift(lines: DataFrame) -> DataFrame:
    """Columns defined otherwise than in most databases of the same major version.

    Only the newest dump of a database counts.  A column that a database lacks has the
    definition NULL, which may be the usual one.  Of definitions that equally many
    databases have the greatest text is the usual one.
    """
    newest = newest_dumps(lines).select("db", "dump_id", F.substring_index("version", ".", 1).alias("major"))
    sizes = newest.groupBy("major").agg(F.count(F.lit(1)).alias("databases"))
    defined = (table_definitions(lines.join(newest, "dump_id", "left_semi")).join(newest, "dump_id")
               .select("major", "db", "table_name", F.inline("columns")).select("major", "db", "table_name", F.col("name").alias("column_name"), "definition"))
    column = ["major", "table_name", "column_name"]
    counts = defined.groupBy(*column, "definition").agg(F.count(F.lit(1)).alias("agreeing"))
    absent = (counts.groupBy(*column).agg(F.sum("agreeing").alias("present")).join(sizes, "major")
              .where("databases > present").select(*column, F.lit(None).cast("string").alias("definition"), (F.col("databases") - F.col("present")).alias("agreeing")))
    # One row per distinct definition of a column, however many databases there are.
    best = Window.partitionBy(*column).orderBy(F.desc("agreeing"), F.desc_nulls_last("definition"))
    usual = (counts.unionByName(absent).withColumn("rank", F.row_number().over(best)).where("rank = 1")
             .select(*column, F.col("definition").alias("usual_definition"), "agreeing").join(sizes, "major"))
    # Databases lacking a usual column are found from the few columns that some database lacks.
    differing = defined.join(usual, column).where(~F.col("definition").eqNullSafe(F.col("usual_definition")))
    lacking = (usual.where("usual_definition IS NOT NULL AND databases > agreeing").join(newest.select("major", "db"), "major")
               .join(defined.select(*column, "db"), [*column, "db"], "left_anti").withColumn("definition", F.lit(None).cast("string")))
    return differing.unionByName(lacking, allowMissingColumns=True).select(
        "db", "table_name", "column_name", "major", "definition", "usual_definition", "databases", "agreeing")
