import pytest
from pyspark.sql import functions as F

from fleetkeep.plans import migrate as mig
from fleetkeep.plans.upgrades import upgrade_path
from fleetkeep.sources import snapshots as snaps


def _tables(spark):
    settings = spark.createDataFrame(
        [(1, 10, "MAIN_VERSION_LAST_INSTALL", "20.0.1", 0), (2, 10, "MAIN_NOT_INSTALLED", "1", 0),
         (3, 11, "MAIN_NOT_INSTALLED", "1", 1), (4, 12, "OTHER", None, 0), (4, 12, "OTHER", None, 0)],
        "rowid long, instance_id long, name string, value string, entity int")
    settings = settings.select("*", F.lit("chaine").alias("type"), F.lit(0).alias("visible"),
                               F.lit(None).cast("string").alias("note"), F.lit(None).cast("timestamp").alias("tms"))
    accounts = spark.createDataFrame([(1, 10, "admin")], "account_id long, instance_id long, login string")
    return {"const_entries": settings, "user_accounts": accounts}


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_snapshot_round_trip_and_refusals(spark, tmp_path):
    tables = _tables(spark)
    manifest = snaps.snapshot_tables(tables, str(tmp_path), "erp", "21.0.4", "2026-12-31")
    rows = {r.table_name: (r.snapshot, r.rows) for r in manifest.collect()}
    assert rows == {"const_entries": ("erp_21.0.4_2026-12-31", 5), "user_accounts": ("erp_21.0.4_2026-12-31", 1)}
    with pytest.raises(FileExistsError):
        snaps.snapshot_tables(tables, str(tmp_path), "erp", "21.0.4", "2026-12-31")
    path = str(tmp_path / "erp_21.0.4_2026-12-31")
    back = snaps.read_snapshot(spark, path)
    assert all(_same(back[n], tables[n]) for n in tables)
    assert back["const_entries"].schema.simpleString() == tables["const_entries"].schema.simpleString() \
        .replace("not null", "")
    (tmp_path / "half").mkdir()
    tables["const_entries"].write.parquet(str(tmp_path / "half" / "tables" / "const_entries"))
    with pytest.raises(FileNotFoundError):
        snaps.read_snapshot(spark, str(tmp_path / "half"))


def test_restore_keeps_other_tables(spark, tmp_path):
    tables = _tables(spark)
    snaps.snapshot_tables({"const_entries": tables["const_entries"]}, str(tmp_path), "erp", "1", "d")
    current = {"const_entries": tables["const_entries"].limit(0), "user_accounts": tables["user_accounts"]}
    restored = snaps.restore_tables(spark, str(tmp_path / "erp_1_d"), current)
    assert restored["const_entries"].count() == 5
    assert restored["user_accounts"] is current["user_accounts"]


def test_snapshot_diff_counts_copies(spark):
    before = _tables(spark)
    after = dict(before)
    after["const_entries"] = before["const_entries"].where("rowid != 2").unionByName(
        before["const_entries"].where("rowid = 4").limit(1))
    got = {r.table_name: (r.added, r.removed, r.unchanged) for r in snaps.snapshot_diff(before, after).collect()}
    assert got == {"const_entries": (1, 1, 4), "user_accounts": (0, 0, 1)}


def test_migration_commits_or_rolls_back(spark):
    tables = _tables(spark)
    versions = spark.createDataFrame([(10, "20.0.1", "21.0.0"), (11, None, "21.0.0")],
                                     "instance_id long, from_version string, target_version string")
    after, log = mig.migrate_tables(tables, mig.STANDARD_STEPS, versions)
    assert sorted(tuple(r) for r in log.collect()) == [(10, 1, "ok"), (10, 2, "ok"), (10, 3, "ok"),
                                                       (11, 1, "ok"), (11, 2, "ok"), (11, 3, "ok")]
    names = sorted((r.instance_id, r.name, r.value) for r in after["const_entries"].collect())
    assert names == [(10, "MAIN_VERSION_LAST_INSTALL", "21.0.0"), (10, "MAIN_VERSION_LAST_UPGRADE", "21.0.0"),
                     (11, "MAIN_VERSION_LAST_INSTALL", "21.0.0"), (11, "MAIN_VERSION_LAST_UPGRADE", "21.0.0"),
                     (12, "OTHER", None), (12, "OTHER", None)]

    calls = []

    def third(t, v):
        calls.append(3)
        return t

    steps = [mig.stamp_target_step, mig.failing_step, third]
    after, log = mig.migrate_tables(tables, steps, versions)
    assert sorted(tuple(r) for r in log.collect() if r.instance_id == 10) == [
        (10, 1, "ok"), (10, 2, "failed"), (10, 3, "not_run")]
    assert calls == []
    assert all(_same(after[n], tables[n]) for n in tables)


def test_lazy_failure_is_caught(spark):
    tables = _tables(spark)
    versions = spark.createDataFrame([(10, "1", "2")], "instance_id long, from_version string, target_version string")

    def lazy_bad(t, v):
        out = dict(t)
        out["const_entries"] = t["const_entries"].withColumn("visible", F.assert_true(F.lit(False)).cast("int"))
        return out

    after, log = mig.migrate_tables(tables, [lazy_bad], versions)
    assert [r.status for r in log.collect()] == ["failed"]
    assert _same(after["const_entries"], tables["const_entries"])


def test_snapshots_keep_odd_column_names_and_the_session_views(spark, tmp_path):
    table = spark.createDataFrame([(1, 2)], "`a b` int, `c``d` int")
    snaps.snapshot_tables({"Odd": table}, str(tmp_path), "erp", "1", "d")
    assert snaps.read_snapshot(spark, f"{tmp_path}/erp_1_d")["Odd"].collect() == table.collect()
    spark.range(7).createOrReplaceTempView("odd")
    assert snaps.query_snapshot(spark, f"{tmp_path}/erp_1_d", "SELECT sum(`a b`) AS n FROM odd").first().n == 1
    assert spark.table("odd").count() == 7
    spark.catalog.dropTempView("odd")
    snaps.query_snapshot(spark, f"{tmp_path}/erp_1_d", "SELECT * FROM odd")
    assert not spark.catalog.tableExists("odd")


def test_a_mistyped_version_has_no_chain_of_upgrades(spark):
    plan = spark.createDataFrame([(1, "migrate", "9.0.0", "2000000000.0.0"), (2, "migrate", "9.1.0", "11.2.0")],
                                 "instance_id long, action string, installed_version string, target_version string")
    steps = {tuple(r) for r in upgrade_path(plan).collect()}
    assert steps == {(1, 1, "9.0.0", "2000000000.0.0"), (2, 1, "9.1.0", "10.0.0"), (2, 2, "10.0.0", "11.2.0")}
