import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from fleetkeep.streaming import backup_stream


def _fleet(spark):
    # Made-up settings, accounts and files of three deployments.
    settings = spark.createDataFrame(
        [(1, 1, "A", "it's\n\\x", 0, dt.datetime(2024, 1, 1, 1, 1, 1, 5)), (2, 1, "B", None, 1, None),
         (3, 2, "A", "NULL", 0, None), (4, 3, "C", "ü", 2, None)],
        "rowid long, instance_id long, name string, value string, entity int, tms timestamp")
    accounts = spark.createDataFrame([(10, 1, "admin"), (11, 2, " Bob")], "account_id long, instance_id long, login string")
    t = dt.datetime(2025, 1, 1)
    files = spark.createDataFrame(
        [(100, 1, "doc/a.txt", b"old", t), (101, 1, "doc/a.txt", b"new", t + dt.timedelta(days=1)),
         (102, 1, ".htaccess", b"deny", t), (103, 2, "_x/empty", b"", t), (104, 3, "b.bin", bytes(range(256)), t)],
        "file_id long, instance_id long, path string, content binary, modified_at timestamp")
    return {"const_entries": settings, "user_accounts": accounts}, files


def _land(files, tmp_path, name, cond):
    import shutil
    stage = tmp_path / f"stage-{name}"
    files.where(cond).coalesce(1).write.parquet(str(stage))
    (tmp_path / "landing").mkdir(exist_ok=True)
    shutil.move(str(next(stage.glob("*.parquet"))), str(tmp_path / "landing" / f"{name}.parquet"))


def test_stream_archives_every_row_once_across_restarts(spark, tmp_path):
    _, files = _fleet(spark)
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(files, tmp_path, "1", "file_id < 102")
    backup_stream.run_backup_stream(spark, landing, files.schema, out, ckpt)
    backup_stream.run_backup_stream(spark, landing, files.schema, out, ckpt)
    _land(files, tmp_path, "2", "file_id >= 102")
    backup_stream.run_backup_stream(spark, landing, files.schema, out, ckpt)
    rows = backup_stream.archived_records(spark, out).collect()
    assert sorted(r.file_id for r in rows) == [100, 101, 102, 103, 104]
    assert len({r.batch_id for r in rows}) == 2


def test_replayed_batch_changes_nothing(spark, tmp_path):
    _, files = _fleet(spark)
    out = str(tmp_path / "out")
    handle = backup_stream._archive_batch(out, "tar.xz", 1 << 20)
    handle(files, 0)
    handle(files, 0)
    rows = backup_stream.archived_records(spark, out).collect()
    assert sorted(r.file_id for r in rows) == [100, 101, 102, 103, 104]


def test_files_are_restored_as_they_had_arrived_by_a_moment(spark, tmp_path):
    # Made-up versions of files: (file_id, deployment, path, content, changed on day, arrived on day).
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(days=n)
    rows = [(1, 1, "a", b"first", 1, 1), (2, 1, "a", b"second", 2, 5), (3, 1, "A", b"", 1, 2), (4, 1, ".h/_x", b"h", 3, 3), (5, 2, "a", b"late", 0, 6), (6, 2, "a", b"tie", 0, 6),
            (7, 1, "a", b"older, arrived last", 0, 9)]
    schema = "file_id long, instance_id long, path string, content binary, modified_at timestamp, arrived_at timestamp"
    files = spark.createDataFrame([(*r[:4], day(r[4]), day(r[5])) for r in rows], schema)
    landing, out = f"{tmp_path}/landing", f"{tmp_path}/out"
    for part, checkpoint in ((files.where("file_id < 4"), "c"), (files.where("file_id >= 4"), "c"), (files.where("file_id = 2"), "c")):
        part.coalesce(1).write.mode("append").parquet(landing)  # the last run archives a row again
        backup_stream.run_backup_stream(spark, landing, files.schema, out, f"{tmp_path}/{checkpoint}")
    for moment in (0, 1, 4, 5, 6, 10):
        expected = {}
        for file_id, instance, path, content, changed, arrived in rows:
            if arrived <= moment:
                expected[instance, path] = max(expected.get((instance, path), (-1,)), (changed, file_id, content))
        found = backup_stream.restore_files(spark, out, day(moment)).collect()
        assert {(r.instance_id, r.path): (r.modified_at, r.file_id, bytes(r.content)) for r in found} == {k: (day(v[0]), *v[1:]) for k, v in expected.items()}
        assert len(found) == len(expected)
    records = spark.read.parquet(f"{out}/records")
    altered = records.withColumn("sha256", F.when(F.col("file_id") == 4, F.lit("0" * 64)).otherwise(F.col("sha256")))
    altered.write.partitionBy("batch_id").parquet(f"{tmp_path}/altered/records")
    spark.read.parquet(f"{out}/archives").write.partitionBy("batch_id").parquet(f"{tmp_path}/altered/archives")
    assert backup_stream.restore_files(spark, f"{tmp_path}/altered", day(2)).count() == 2
    with pytest.raises(Exception, match="missing or damaged: 4/.h/_x"):
        backup_stream.restore_files(spark, f"{tmp_path}/altered", day(4)).collect()
