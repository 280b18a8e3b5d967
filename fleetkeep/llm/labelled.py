"""Bounded samples of labelled documents that classifiers are fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkeep.sources.tables import read_table

#: Labelled documents a classifier is fitted on at most, spread evenly by a hash of their ids.
MAX_LABELLED = 20_000


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` groups dealt by the CRC-32 of its id."""
    return F.crc32(doc_id.cast("string")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int = MAX_LABELLED) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``limit`` labelled documents.

    Rows without an id or label are left out.  The sample depends on the ids alone,
    so reruns fit on the same rows, and its fixed size lets it be broadcast.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def read_labelled(spark: SparkSession, root: str, label: str, folds: int, held_out: int) -> DataFrame:
    """The labelled sample of a folder of tables, without the held-out group of documents."""
    labels = read_table(spark, root, "labels").where(~in_fold(F.col("doc_id"), folds, held_out))
    return labelled_sample(read_table(spark, root, "documents"), labels, label)
