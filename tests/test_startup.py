"""Start-up of a small made-up fleet with every planned action and failure."""

from pyspark.sql import functions as F

from fleetkeep.plans.migrate import ERRORS, STANDARD_STEPS, migrate_deployments
from fleetkeep.plans.startup import start_fleet
from fleetkeep.sources.tables import read_table

SETTING = "rowid long, instance_id long, name string, value string, type string, visible int, note string, entity int, tms timestamp"
ACCOUNT = "account_id long, instance_id long, entity int, login string, pass_crypted string, lastname string, admin int, statut int, datec timestamp"
DEPLOYMENT = "instance_id long, app_version string, db_type string, auto_install string, cron_worker string, locked boolean, restore_flag string"
ENV = "instance_id long, name string, direct_value string, file_value string, default_value string"
VERSION = "MAIN_VERSION_LAST_INSTALL"


def _setting(instance, name, value):
    return instance * 10, instance, name, value, "chaine", 0, None, 0, None


def _fleet(spark):
    apps = {1: "20.0.3", 2: "20.0.3", 3: "20.0.3", 4: "20.0.3", 5: "20.0.3", 6: "20.0.3", 7: "12.0.0", 8: "20.0.3", 9: "20.0.3", 10: "20.0.3"}
    restore = {5, 6, 7, 8, 10}
    deployments = spark.createDataFrame([(i, app, "mysqli", "no" if i == 9 else "1", "0", False, "yes" if i in restore else "0") for i, app in apps.items()], DEPLOYMENT)
    installed = {1: "19.0.0", 2: "19.0.0", 3: "20.0.3"}
    settings = spark.createDataFrame([_setting(i, VERSION, v) for i, v in installed.items()] + [_setting(i, "MAIN_NOT_INSTALLED", "1") for i in range(1, 11)], SETTING)
    accounts = spark.createDataFrame([(1, 1, 0, "someone", None, None, 0, 1, None)], ACCOUNT)
    env = spark.createDataFrame([(i, name, "made-up", None, None) for i in apps if i != 6 for name in ("DB_HOST", "DB_USER", "DB_PASS", "DB_NAME")], ENV)
    backups = {"const_entries": spark.createDataFrame([_setting(i, VERSION, "12.0.0") for i in (5, 6, 7, 10)], SETTING)}
    return {"const_entries": settings, "user_accounts": accounts}, deployments, env, backups


def _second_fails(tables, versions):
    return {**STANDARD_STEPS[1](tables, versions), ERRORS: versions.where("instance_id IN (2, 10)").select("instance_id", F.lit("no space left").alias("error"))}


def test_each_deployment_starts_or_fails_by_itself(spark, tmp_path):
    tables, deployments, env, backups = _fleet(spark)
    report = start_fleet(tables, deployments, env, backups, f"{tmp_path}/out", [STANDARD_STEPS[0], _second_fails, STANDARD_STEPS[2]])
    assert {tuple(r) for r in report.collect()} == {
        (1, "migrate", "done", "19.0.0", "20.0.0", None), (2, "migrate", "failed", "19.0.0", "19.0.0", "no space left"), (3, "none", "idle", "20.0.3", "20.0.3", None),
        (4, "initialize", "done", None, "20.0.3", None), (5, "restore", "done", None, "20.0.0", None),
        (6, "restore", "failed", None, None, "DB_HOST, DB_NAME, DB_PASS, DB_USER"), (7, "restore", "done", None, "12.0.0", None),
        (8, "restore", "failed", None, None, "no backup"), (9, "skip", "idle", None, None, None), (10, "restore", "failed", None, "12.0.0", "no space left")}
    names = {}
    for r in spark.read.parquet(f"{tmp_path}/out/tables/const_entries").collect():
        names.setdefault(r.instance_id, set()).add((r.name, r.value))
    assert names[2] == {(VERSION, "19.0.0"), ("MAIN_NOT_INSTALLED", "1")} and names[10] == {(VERSION, "12.0.0")} and names[7] == {(VERSION, "12.0.0")}
    assert names[1] == names[5] == {(VERSION, "20.0.0"), ("MAIN_VERSION_LAST_UPGRADE", "20.0.0")} and names[6] == {("MAIN_NOT_INSTALLED", "1")}
    assert {(r.instance_id, r.login) for r in spark.read.parquet(f"{tmp_path}/out/tables/user_accounts").collect()} == {(1, "someone"), (4, "admin")}


def test_a_step_that_raises_returns_all_deployments_left(spark, odd, tmp_path):
    def broken(tables, versions):
        raise OSError("disk gone")

    settings = read_table(spark, odd, "const_entries")
    versions = settings.select("instance_id", F.lit("1").alias("from_version"), F.lit("2.0.0").alias("target_version")).distinct().where("instance_id % 2 = 0")
    after, log = migrate_deployments({"const_entries": settings}, [STANDARD_STEPS[0], broken, STANDARD_STEPS[2]], versions, f"{tmp_path}/run")
    assert after["const_entries"].exceptAll(settings).count() == settings.exceptAll(after["const_entries"]).count() == 0
    assert {(r.step, r.status, r.error) for r in log.collect()} == {(1, "ok", None), (2, "failed", "OSError: disk gone"), (3, "not_run", None)}
    assert log.count() == 3 * versions.count()
