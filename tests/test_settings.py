import pytest
from pyspark.sql import functions as F

from fleetkeep import jobs
from fleetkeep.functions.versions import newer_full, newer_major, version_key
from fleetkeep.operators import settings_sql as sql
from tests.helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    ("select_version_settings", sql.SELECT_VERSION_SETTINGS_SQL),
    ("version_keys", sql.VERSION_KEYS_SQL),
    ("installed_versions", sql.INSTALLED_VERSIONS_SQL),
    ("installed_version_histogram", sql.INSTALLED_VERSION_HISTOGRAM_SQL),
    ("dedupe_settings", sql.DEDUPE_SETTINGS_SQL),
    ("setting_value_changes", sql.SETTING_VALUE_CHANGES_SQL),
    ("setting_name_collisions", sql.SETTING_NAME_COLLISIONS_SQL),
]


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, root_name, job, query):
    root = request.getfixturevalue(root_name)
    actual = rows_of_spark(getattr(jobs, job)(spark, root))
    assert_same_rows(actual, rows_of_duck(duck(root), query))


def test_version_key_cases(spark):
    values = ["22.0.4", "22", "22.0", "22.0.2.4", "255.255.255.255", "022.000.004",
              "22.0.256", "22.0.0-beta", "develop", "1..2", "1.2.3.4.5", "", None, " 22.0", "22.0\n"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = dict(df.select("v", version_key("v").alias("k")).collect())
    assert got["22.0.4"] == 369099776
    assert got["22"] == got["22.0"] == 369098752
    assert got["22.0.2.4"] == 369099268
    assert got["255.255.255.255"] == 4294967295
    assert got["022.000.004"] == 369099776
    for bad in ["22.0.256", "22.0.0-beta", "develop", "1..2", "1.2.3.4.5", "", None, " 22.0", "22.0\n"]:
        assert got[bad] is None, bad


def test_natural_order_cases(spark):
    pairs = [("22.0.10", "22.0.4", True, False), ("22.0.0", "22.0", True, False),
             ("22.0", "22.0", False, False), ("22.0", None, False, False),
             ("23.0", "22.9", True, True), ("100000000000000000000001", "100000000000000000000000", True, True),
             ("develop", "1.0", False, False), ("9.0", "10.0", False, False), ("010.0", "9.0", True, True)]
    df = spark.createDataFrame([(a, b) for a, b, _, _ in pairs], "a string, b string")
    got = df.select(newer_full("a", "b"), newer_major("a", "b")).collect()
    assert [tuple(r) for r in got] == [(f, m) for _, _, f, m in pairs]


def test_installed_version_rules(spark):
    rows = [
        (1, 1, "MAIN_VERSION_LAST_INSTALL", "9.0.10", 0),
        (2, 1, "MAIN_VERSION_LAST_UPGRADE", "10.0.2", 0),
        (3, 1, "MAIN_VERSION_LAST_UPGRADE", "30.0.0", 1),
        (4, 2, "MAIN_VERSION_LAST_INSTALL", "develop", 0),
        (5, 3, "MAIN_LANG_DEFAULT", "10.0", 0),
        (6, 4, "main_version_last_install", "3.0", 0),
        (7, 4, "MAIN_VERSION_LAST_INSTALL ", "99.0", 0),
        (8, 5, "MAIN_VERSION_LAST_INSTALL", None, 0),
        (9, 5, "MAIN_VERSION_LAST_INSTALL", "x", 0),
        (10, 6, "MAIN_VERSION_LAST_INSTALL", "22.0", 0),
        (11, 6, "MAIN_VERSION_LAST_INSTALL", "22.0.0", 0),
    ]
    df = spark.createDataFrame(rows, "rowid long, instance_id long, name string, value string, entity int")
    from fleetkeep.operators.settings import installed_versions
    got = {r.instance_id: (r.version, r.version_key) for r in installed_versions(df).collect()}
    assert got == {1: ("10.0.2", 167772672), 2: ("develop", None), 4: ("3.0", 50331648),
                   5: ("x", None), 6: ("22.0.0", 369098752)}


def test_installed_versions_pre_aggregates(spark, sf001):
    plan = jobs.installed_versions(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    assert "PushedFilters" in plan


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
@pytest.mark.parametrize("bucket_seconds", [60, 3600, 10 ** 9])
def test_value_changes_do_not_depend_on_history_buckets(spark, request, root_name, bucket_seconds):
    from fleetkeep.operators import settings as st
    root = request.getfixturevalue(root_name)
    settings = spark.read.parquet(f"{root}/const_entries.parquet")
    actual = rows_of_spark(st.setting_value_changes(settings, bucket_seconds))
    assert_same_rows(actual, rows_of_duck(duck(root), sql.SETTING_VALUE_CHANGES_SQL))


def test_value_changes_cross_bucket_edges(spark):
    import datetime as dt
    from fleetkeep.operators import settings as st
    t = dt.datetime(2025, 1, 1)
    # Made-up history of one setting: equal values across a bucket edge, a NULL, a gap of empty buckets.
    rows = [(1, t, "a"), (2, t + dt.timedelta(seconds=59), "a"), (3, t + dt.timedelta(seconds=61), "a"),
            (4, t + dt.timedelta(seconds=130), None), (5, t + dt.timedelta(seconds=900), None),
            (6, t + dt.timedelta(seconds=901), "b"), (7, t + dt.timedelta(seconds=901), "b")]
    df = spark.createDataFrame([(r, 9, 0, "S", ts, v) for r, ts, v in rows],
                               "rowid long, instance_id long, entity int, name string, tms timestamp, value string")
    got = sorted((r.rowid, r.previous_value) for r in st.setting_value_changes(df, 60).collect())
    assert got == [(1, None), (4, "a"), (6, None)]
