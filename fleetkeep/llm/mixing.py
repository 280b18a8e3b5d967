"""Mixing sources to target weights.

Each source's documents are dealt into blocks by a hash.  A source is drawn as many
whole times as its target holds it, and then block by block in a random order until
the rest is reached.  A splitting tree deals the drawn blocks to output shards: every
node splits the source quotas between its two halves by a multivariate hypergeometric
draw, so each shard gets an exact random share of every source.  A shard walks only
its own way down the tree, with random numbers that depend on the node, so shards agree
without talking to each other.  Inside a shard documents are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetkeep.session import shared_root
from fleetkeep.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BLOCK_DOCUMENTS = 256
SHARD_BLOCKS = 64
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """How many words of each source a mix of the same total size takes.

    Takes ``source`` and ``size`` of every document.  Sources in code point order, null
    last, get ``weights`` in turn.  A target stops at ``most`` times its source's size and
    the others share the rest by weight.  Returns one row per source with its number
    ``no``, ``source_size``, ``docs`` and ``target``.
    """
    # These windows see one row per source.
    ordered, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    before = Window.orderBy("full_at", "no").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("no") % len(weights) + 1).cast("int"))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
            .withColumn("no", F.row_number().over(ordered) - 1).withColumn("weight", weight)
            .withColumn("full_at", most * F.col("source_size") / F.col("weight"))
            .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0)))
            .withColumn("level", F.col("left") / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
            # Sources fill up in the order of full_at; the first that doesn't sets the level for all after it.
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "no", "level"))).over(everything)["level"])
            .withColumn("target", F.least(most * F.col("source_size").cast("double"), F.col("weight") * F.coalesce("level", F.lit(0.0))))
            .select("source", "no", "source_size", "docs", "target"))


def shard_quotas(quotas: np.ndarray, shard: int, shards: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of every source that one of ``shards`` shards takes."""
    first, low, high = np.zeros_like(quotas), 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        total = int(quotas.sum())
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(
            quotas, total * (middle - low) // (high - low), method="marginals")
        if shard < middle:
            quotas, high = left, middle
        else:
            first, quotas, low = first + left, quotas - left, middle
    return first, quotas


def _dealt(draws: DataFrame, seed: int) -> DataFrame:
    """Give every drawn block (``no``, ``rank``) the shard that takes it."""
    counts = draws.groupBy("no").agg(F.max("rank").alias("n")).orderBy("no").toPandas()  # one row per source
    numbers, quotas = counts["no"].to_numpy(), counts["n"].to_numpy(np.int64)
    shards = max(-(-int(quotas.sum()) // SHARD_BLOCKS), 1)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                first, n = shard_quotas(quotas, shard, shards, seed)
                yield pd.DataFrame({"shard": shard, "no": numbers, "first": first, "n": n})

    taken = draws.sparkSession.range(shards).mapInPandas(walk, "shard long, no int, first long, n long").where("n > 0")
    ranks = taken.select("shard", "no", F.explode(F.sequence(F.col("first") + 1, F.col("first") + F.col("n"))).alias("rank"))
    return draws.join(ranks, ["no", "rank"]).drop("rank")


def mix_sources(docs: DataFrame, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """The mix, and the size and target of every document.

    ``docs`` has ``doc_id``, ``source`` and ``text``.  The mix has the columns of ``docs``
    and ``copy`` (from 1), ``shard`` and ``position``, by which a shard's documents are
    shuffled.  A document is taken at most three times; one without words may be left
    out.  The same ids, sizes and seed give the same mix.  Columns of ``docs`` named like
    the three new ones are replaced.
    """
    shared_root(docs.sparkSession)
    sizes = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    targets = source_targets(sizes).checkpoint()
    parts = targets.select(F.col("source").alias("_source"), F.col("no").alias("_no"), F.ceil(F.col("docs") / BLOCK_DOCUMENTS).alias("_blocks"))

    def in_blocks(rows: DataFrame) -> DataFrame:
        return (rows.join(parts, rows["source"].eqNullSafe(parts["_source"]))
                .withColumn("_block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "_blocks"))
                .withColumn("_order", F.xxhash64("doc_id", F.lit(seed + 1))).drop("_source", "_blocks"))

    placed = in_blocks(sizes)
    random = Window.partitionBy("no").orderBy(F.xxhash64("no", "block", F.lit(seed)), "block")
    blocks = (placed.groupBy(F.col("_no").alias("no"), F.col("_block").alias("block")).agg(F.sum("size").alias("words"))
              .join(targets.where("source_size > 0").select("no", F.floor(F.col("target") / F.col("source_size")).alias("whole"),
                                                            (F.col("target") % F.col("source_size")).alias("rest")), "no")
              .withColumn("room", F.col("rest") - F.sum("words").over(random) + F.col("words")))
    whole = blocks.where("whole > 0").select("no", "block", F.explode(F.sequence(F.lit(1), F.col("whole").cast("int"))).alias("copy"), F.lit(None).cast("long").alias("upto"))
    # The last block of a source is taken up to the document that comes nearest to the target.
    last = blocks.where("room > 0 AND room < words").select(F.col("no").alias("_no"), F.col("block").alias("_block"), "room")
    inside = Window.partitionBy("_no", "_block").orderBy("_order", "doc_id")
    upto = (placed.join(last, ["_no", "_block"]).withColumn("before", F.sum("size").over(inside) - F.col("size") / 2)
            .groupBy("_no", "_block").agg(F.coalesce(F.max(F.when(F.col("before") <= F.col("room"), F.col("_order"))), F.lit(-(1 << 63))).alias("upto"))
            .select(F.col("_no").alias("no"), F.col("_block").alias("block"), "upto"))
    partly = blocks.where("room > 0").join(upto, ["no", "block"], "left").select("no", "block", (F.col("whole") + 1).cast("int").alias("copy"), "upto")
    shuffled = Window.partitionBy("no").orderBy(F.xxhash64("no", "block", "copy", F.lit(seed + 2)), "block", "copy")
    draws = _dealt(whole.unionByName(partly).withColumn("rank", F.row_number().over(shuffled).cast("long")).checkpoint(), seed)
    taken = draws.select(F.col("no").alias("_no"), F.col("block").alias("_block"), "copy", "shard", "upto")
    # Own names for the columns carried along, so that none clashes with those used here.
    kept = [name for name in docs.columns if name.lower() not in ("copy", "shard", "position")]
    carried = docs.select("doc_id", "source", *(docs[f"`{name}`"].alias(f"_kept{i}") for i, name in enumerate(kept)))
    mix = (in_blocks(carried).join(taken, ["_no", "_block"]).where("upto IS NULL OR _order <= upto")
           .withColumn("position", F.xxhash64("doc_id", "copy", F.lit(seed + 3)))
           .select(*(F.col(f"_kept{i}").alias(name) for i, name in enumerate(kept)), "copy", "shard", "position"))
    wanted = targets.select(F.col("source").alias("_source"), "source_size", "target")
    return mix, sizes.join(wanted, sizes["source"].eqNullSafe(wanted["_source"])).drop("_source")


def mix_shards(docs: DataFrame) -> DataFrame:
    """The mix of ``docs``, one shard after the other and shuffled inside each."""
    mix, _ = mix_sources(docs)
    return mix.repartition("shard").sortWithinPartitions("shard", "position")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all documents of a folder of tables takes of each."""
    mix, sizes = mix_sources(read_table(spark, root, "documents").select("doc_id", "source", "text"))
    copies = mix.groupBy("doc_id").agg(F.count(F.lit(1)).alias("copies"))
    return sizes.join(copies, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.coalesce("copies", F.lit(0))).alias("taken"))
