"""Cleaning and mixing a text corpus in five stages.

Each stage takes the session, the documents that the stage before kept and the folder
of tables, and returns the documents for the next.  ``run`` stores every stage's result
as Parquet in the cluster's shared folder and reads it back, so a lost executor costs
at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetkeep.llm import decontamination, mixing, near_duplicates, repeated_passages, toxicity
from fleetkeep.llm.labelled import read_labelled
from fleetkeep.session import fresh_folder
from fleetkeep.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a significant toxic passage."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(read_labelled(spark, root, "toxic", toxicity.FOLDS, toxicity.HELD_OUT)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts without passages that stand elsewhere too."""
    return repeated_passages.remove_repeated(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """A shuffled mix of the sources by weight, in shards."""
    return mixing.mix_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, folder = read_table(spark, root, "documents"), fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
