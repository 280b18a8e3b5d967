"""Jobs over the settings table (a name/value store per deployment and entity).

Setting names are compared ignoring case, as the application database does,
but never trimmed: ``'MAIN_VERSION_LAST_INSTALL '`` with a trailing space is a
different name.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetkeep.functions.versions import leading_major, version_key

# The settings that record the installed application version.
VERSION_SETTING_NAMES = ("MAIN_VERSION_LAST_INSTALL", "MAIN_VERSION_LAST_UPGRADE")


def name_in(col, names) -> F.Column:
    """Case-insensitive, untrimmed match of a name column against a list; NULL never matches."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(c).isin(*[n.lower() for n in names]), F.lit(False))


def select_settings(settings: DataFrame, names=VERSION_SETTING_NAMES, entity: int = 0) -> DataFrame:
    """Rows of one entity whose name is one of ``names``: the filter half of the version query."""
    return (settings
            .where((F.col("entity") == entity) & name_in("name", names))
            .select("rowid", "instance_id", "name", "value"))


def version_keys(settings: DataFrame, names=VERSION_SETTING_NAMES) -> DataFrame:
    """Every version setting row (any entity, repeats kept) with its packed version key."""
    return (settings.where(name_in("name", names))
            .select("rowid", "instance_id", "value", version_key("value").alias("version_key")))


def installed_versions(settings: DataFrame, names=VERSION_SETTING_NAMES, entity: int = 0) -> DataFrame:
    """Installed version per deployment: the candidate value with the highest version key.

    Candidates without a key rank below all keyed ones but still win alone; ties
    go to the greatest text.  This is exactly the maximum of the pair
    (key, value) with NULL lowest, so it runs as a partial aggregate: each task
    reduces its rows to one per deployment before the shuffle, which keeps a
    deployment owning a large share of the rows from landing whole in one task.
    """
    best = F.max(F.struct(version_key("value").alias("version_key"), F.col("value").alias("version")))
    return (select_settings(settings, names, entity)
            .groupBy("instance_id").agg(best.alias("best"))
            .select("instance_id", F.col("best.version").alias("version"),
                    F.col("best.version_key").alias("version_key")))


def installed_version_histogram(installed: DataFrame) -> DataFrame:
    """Deployments per installed major version; NULL collects versions that do not start with a digit."""
    return (installed.groupBy(leading_major("version").alias("major"))
            .agg(F.count("*").alias("instances")))


def dedupe_settings(settings: DataFrame) -> DataFrame:
    """One row per distinct settings row; rows loaded twice are exact copies."""
    return settings.dropDuplicates()


# A setting's history is cut into buckets of this many seconds of ``tms``, so
# one setting changed very often still spreads over many tasks.
DEFAULT_HISTORY_BUCKET_SECONDS = 86_400


def setting_value_changes(settings: DataFrame, bucket_seconds: int = DEFAULT_HISTORY_BUCKET_SECONDS) -> DataFrame:
    """Rows where a setting's value differs from its previous row in time order (first row included).

    Settings are grouped by (instance_id, entity, name) and ordered by (tms,
    rowid).  The previous row is found inside time buckets of the history,
    each its own window partition; the first row of a bucket takes the last
    row of the setting's preceding bucket, found from a one-row-per-bucket
    aggregate.  So neither a hot deployment nor one setting with a very long
    history is sorted by a single task.
    """
    key = ["instance_id", "entity", "name"]
    rows = settings.dropDuplicates().select("rowid", *key, "tms", "value").withColumn(
        "_bucket", F.floor(F.unix_micros("tms") / F.lit(bucket_seconds * 1_000_000)).cast("long"))
    w = Window.partitionBy(*key, "_bucket").orderBy("tms", "rowid")
    ranked = rows.withColumn("_prev", F.lag("value").over(w)).withColumn("_rn", F.row_number().over(w))
    last = ranked.groupBy(*key, "_bucket").agg(F.max(F.struct("tms", "rowid", "value")).alias("_last"))
    before = last.select(*key, "_bucket", F.lag("_last").over(
        Window.partitionBy(*key).orderBy("_bucket")).alias("_before"))
    # Null-safe, as settings without a name or entity have a history too.
    before = before.toDF(*(f"_{c}" for c in [*key, "bucket"]), "_before")
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key), F.col("r._bucket").eqNullSafe(F.col("b._bucket")))
    firsts = (ranked.where(F.col("_rn") == 1).alias("r").join(before.alias("b"), same, "left")
              .select("rowid", *key, "tms", "value", F.col("_before.value").alias("previous_value"),
                      F.col("_before").isNull().alias("_first")))
    rest = ranked.where(F.col("_rn") > 1).select("rowid", *key, "tms", "value",
                                                 F.col("_prev").alias("previous_value"),
                                                 F.lit(False).alias("_first"))
    return (firsts.unionByName(rest)
            .where(F.col("_first") | ~F.col("value").eqNullSafe(F.col("previous_value")))
            .drop("_first"))


def setting_name_collisions(settings: DataFrame) -> DataFrame:
    """Settings defined by several rows in one instance and entity, names compared ignoring case.

    Copies of one row (same rowid) count once; NULL is one value among others.
    The first aggregate collapses copies per (instance, entity, name, rowid) with
    a partial aggregate before its shuffle.
    """
    keyed = (settings
             .select("instance_id", "entity", F.lower("name").alias("name_lower"), "rowid",
                     "name", "value")
             .groupBy("instance_id", "entity", "name_lower", "rowid")
             .agg(F.first("name").alias("name"), F.first("value", ignorenulls=False).alias("value")))
    return (keyed.groupBy("instance_id", "entity", "name_lower")
            .agg(F.count("*").alias("rows"),
                 F.count_distinct("value").alias("_nonnull_values"),
                 F.max(F.col("value").isNull().cast("int")).alias("_has_null"),
                 F.sort_array(F.collect_set("name")).alias("names"))
            .where(F.col("rows") >= 2)
            .select("instance_id", "entity", "name_lower", F.col("rows").cast("bigint"),
                    (F.col("_nonnull_values") + F.col("_has_null")).cast("bigint").alias("distinct_values"),
                    "names"))


def settings_drift(settings: DataFrame, installed: DataFrame) -> DataFrame:
    """Settings whose value is not the usual one among deployments of the same installed version.

    A deployment's setting is its latest row, names compared ignoring case.  The usual
    value is the one most deployments of a version have; ties go to the greatest text,
    and NULL is a value like any other.  Values are counted before they are compared, and
    settings on which a version agrees leave before the join.
    """
    current = (settings.groupBy("instance_id", "entity", F.lower("name").alias("name"))
               .agg(F.max(F.struct("tms", "rowid", "value")).alias("latest"))
               .join(installed.where(F.col("version").isNotNull()).select("instance_id", "version"), "instance_id")
               .select("instance_id", "entity", "name", "version", F.col("latest.value").alias("value")))
    group = ["version", "entity", "name"]
    usual = (current.groupBy(*group, "value").agg(F.count("*").alias("agreeing"))
             .groupBy(*group).agg(F.max(F.struct("agreeing", "value")).alias("top"), F.sum("agreeing").alias("deployments"))
             .where(F.col("top.agreeing") < F.col("deployments"))
             .select(*group, F.col("top.value").alias("usual_value"), "deployments", "top.agreeing"))
    return (current.join(usual, group).where(~F.col("value").eqNullSafe(F.col("usual_value")))
            .select("instance_id", "entity", "name", "version", "value", "usual_value", "deployments", "agreeing"))
