"""Incremental file backup as a Structured Streaming job.

File rows land in an append-only folder (one Parquet file per arrival batch).
Each run of the stream takes only the files not yet processed, as recorded in
its checkpoint, archives their rows per deployment and writes them under a
path keyed by the micro-batch id::

    out/archives/batch_id=<n>/   instance_id, archive, shard, content
    out/records/batch_id=<n>/    file_id, instance_id, path, sha256, changed_at, arrived_at,
                                 archive, shard, member

A batch that is replayed after a failure (same id, same input files, as the
checkpoint's offset log guarantees) overwrites its own folders, so a rerun or
a restart never archives a row twice.  The records say which archive shard holds a file,
so a restore opens only the shards it needs.  Runs use ``availableNow``: start, drain
what has arrived, stop - the shape of a nightly job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetkeep.functions.digests import content_sha256
from fleetkeep.sources import archives as arc


def _archive_batch(out: str, fmt: str, shard_bytes: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = F.col("arrived_at") if "arrived_at" in batch.columns else F.lit(None).cast("timestamp")
        members = batch.select("instance_id", F.concat_ws("/", F.col("file_id").cast("string"), "path").alias("member"), "content", "modified_at",
                               F.octet_length("content").cast("bigint").alias("length"), "file_id", "path", content_sha256("content").alias("sha256"),
                               F.col("modified_at").alias("changed_at"), arrived.alias("arrived_at"))
        archives, listing = arc.pack_archives(members, ["instance_id"], F.lit(f"incremental-{batch_id:08d}.{fmt}"), fmt, shard_bytes)
        archives.write.mode("overwrite").parquet(f"{out}/archives/batch_id={batch_id}")
        listing.drop("length").write.mode("overwrite").parquet(f"{out}/records/batch_id={batch_id}")
    return handle


def start_backup_stream(spark: SparkSession, landing: str, schema, out: str, checkpoint: str,
                        fmt: str = "tar.xz", shard_bytes: int = arc.DEFAULT_SHARD_BYTES,
                        files_per_batch: int | None = None) -> StreamingQuery:
    """Start one run over everything that has landed and not yet been archived."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing)
    return (stream.writeStream.foreachBatch(_archive_batch(out, fmt, shard_bytes))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def run_backup_stream(spark: SparkSession, landing: str, schema, out: str, checkpoint: str, **kw) -> None:
    query = start_backup_stream(spark, landing, schema, out, checkpoint, **kw)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def archived_records(spark: SparkSession, out: str) -> DataFrame:
    """Every archived file row with the batch that took it."""
    return spark.read.parquet(f"{out}/records").select(
        "file_id", "instance_id", "path", "sha256", F.col("batch_id").cast("bigint"))


def restore_files(spark: SparkSession, out: str, as_of) -> DataFrame:
    """Every deployment's files as they had arrived by ``as_of``, read from the stream's archives.

    Returns instance_id, path, file_id, modified_at and content of the version of each path
    that changed last, ties to the greatest file_id.  Rows that were archived more than once
    are restored once.  The job fails if an archive lacks a recorded file or holds it with
    another digest.  Rows that came without ``arrived_at`` are as old as their change.
    """
    arrived = F.coalesce("arrived_at", "changed_at")
    newest = F.max(F.struct("changed_at", "file_id", "batch_id", "shard", "member", "sha256")).alias("newest")
    wanted = (spark.read.parquet(f"{out}/records").where(arrived <= F.lit(as_of).cast("timestamp"))
              .groupBy("instance_id", "path").agg(newest).select("instance_id", "path", "newest.*"))
    place = ["batch_id", "instance_id", "shard"]
    shards = spark.read.parquet(f"{out}/archives").join(wanted.select(place).distinct(), place, "left_semi")
    members = arc.unpack_archives(shards, keep=("archive", *place)).select(*place, "member", "content")
    found = wanted.join(members, [*place, "member"], "left")
    whole = F.coalesce(content_sha256("content") == F.col("sha256"), F.lit(False))
    content = F.when(whole, F.col("content")).otherwise(F.raise_error(F.concat(F.lit("archived file is missing or damaged: "), "member")).cast("binary"))
    return found.select("instance_id", "path", "file_id", F.col("changed_at").alias("modified_at"), content.alias("content"))
