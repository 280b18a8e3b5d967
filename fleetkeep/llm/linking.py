"""Exact linking of documents that share most of their word shingles.

Candidates come from signature bands.  Documents with the same set of shingles are
one node.  Nodes joined by any band form a cluster, and clusters are cut into blocks
of bounded size; within a block every two sets are compared in full.  Where a cluster
has several blocks, the documents outside its largest group are then compared with the
rest, again block by block, so no link is lost and no task holds a whole cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetkeep.llm.components import components
from fleetkeep.llm.rows import row_key
from fleetkeep.llm.words import LOWER_WORDS, mix64, shingles, split_words
from fleetkeep.session import shared_root

BLOCK_DOCUMENTS = 1024
_COLUMNS = 4096

MARKS = "struct<n_shingles: bigint, low: bigint, high: bigint>"


def set_identity(codes: np.ndarray) -> tuple[int, int, int]:
    """Size and 128-bit identity of a set of shingles."""
    total = np.add.reduce(mix64(codes), dtype=np.uint64) if len(codes) else np.uint64(0)
    other = np.bitwise_xor.reduce(mix64(codes ^ np.uint64(0x5851F42D4C957F2D))) if len(codes) else np.uint64(0)
    return len(codes), int(total.astype(np.int64)), int(other.astype(np.int64))


def shingle_sets(text: Column, n_words: int) -> Column:
    """A text's distinct shingles as sorted 64-bit hashes in one binary value."""
    @F.arrow_udf("binary")
    def sets(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(words, r, n_words).tobytes() for words in split_words(texts, LOWER_WORDS)
                         for r in range(words.rows)], pa.binary())

    return sets(text)


def shingle_marks(text: Column, n_words: int) -> Column:
    """Size and identity of a text's set of shingles, as ``link_documents`` takes them."""
    @F.arrow_udf(MARKS)
    def marks(texts: pa.Array) -> pa.Array:
        found = [set_identity(shingles(words, r, n_words)) for words in split_words(texts, LOWER_WORDS) for r in range(words.rows)]
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(3)], ["n_shingles", "low", "high"])

    return marks(text)


def compare_sets(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether ``100 * intersection >= percent * union``, for every pair of a left and a right set."""
    codes, place = np.unique(np.concatenate(left + right), return_inverse=True)
    sizes = np.array([len(s) for s in left + right])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    shared = np.bincount(place, minlength=len(codes)) > 1
    column = np.cumsum(shared) - 1
    owner, place = owner[shared[place]], column[place[shared[place]]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(place, (start, start + _COLUMNS))
        cells = np.zeros((len(sizes), _COLUMNS), np.float32)
        cells[owner[a:b], place[a:b] - start] = 1
        common += cells[:len(left)] @ cells[len(left):].T
    union = sizes[:len(left), None] + sizes[None, len(left):] - common
    return 100 * common.astype(np.int64) >= percent * union.astype(np.int64)


def may_link(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets have enough shingles in common with all others together to be linked with one.

    Heavily edited copies mostly fail this, so they are settled without comparing pairs.
    """
    codes, place = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    able, left = np.ones(len(sets), bool), len(sets) + 1
    while able.sum() < left:
        left = able.sum()
        shared = np.bincount(place[able[owner]], minlength=len(codes)) > 1
        able &= 100 * np.bincount(owner, shared[place], len(sets)) >= percent * sizes
    return able


def link_block(ids: np.ndarray, query: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of one block, each with the smallest one that links inside the block lead to.

    The rows marked in ``query`` are compared with the others, or all with all if none is.
    """
    able = may_link(sets, percent)
    left, right = (np.flatnonzero(able & side) for side in ((query, ~query) if query.any() else (~query, ~query)))
    if not len(left) or not len(right):
        return ids[:0], ids[:0]
    linked = compare_sets([sets[i] for i in left], [sets[i] for i in right], percent)
    of_left, of_right = ids[left], ids[right]
    low_left, low_right, last = of_left, of_right, of_right - 1
    none = np.iinfo(np.int64).max
    while (last != low_right).any():
        last = low_right
        low_left = np.minimum(low_left, np.where(linked, low_right[None, :], none).min(1))
        low_right = np.minimum(low_right, np.where(linked, low_left[:, None], none).min(0))
    a, b = np.concatenate((of_left, of_right)), np.concatenate((low_left, low_right))
    return a[a != b], b[a != b]


def _link_blocks(rows: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Links inside every block of ``id``, ``query`` and ``shingles``; a block has equal ``keys``.

    A task reads its blocks in order, one at a time, as most of them are tiny.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            if batch is not None:
                waiting.append(batch)
                if batch.num_rows and waiting[0].column(0)[0].equals(batch.column(0)[-1]):
                    continue
            table = pa.Table.from_batches(waiting) if waiting else None
            if table is None or not len(table):
                continue
            block = np.frombuffer(b"".join(table["block"].to_pylist()), "S16")
            ids, query = table["id"].to_numpy(), table["query"].to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
            edges = np.concatenate(([0], np.flatnonzero(block[1:] != block[:-1]) + 1, [len(block)]))
            whole = edges if batch is None else edges[:-1]
            found = [link_block(ids[i:j], query[i:j], sets[i:j], percent) for i, j in zip(whole[:-1], whole[1:])]
            waiting = [] if batch is None else table.slice(whole[-1]).combine_chunks().to_batches()
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side), pa.int64()) for side in zip(*found)], ["a", "b"])

    block = F.unhex(F.substring(F.sha2(F.concat_ws(",", *keys), 256), 1, 32)).alias("block")
    return (rows.select(block, "id", "query", "shingles").repartition("block").sortWithinPartitions("block")
            .mapInArrow(link, "a long, b long"))


def _blocks(count: Column) -> Column:
    return F.ceil(count / BLOCK_DOCUMENTS).cast("int")


def _dealt(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), blocks).cast("int")


def _across_blocks(members: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Links between the blocks of one cluster, given those ``found`` inside them.

    Most of a cluster is one group by now; only the documents outside it are compared
    with the rest.  Sets are first sorted into classes by size, as linked ones differ
    by one class at most.
    """
    size = F.floor(F.log(F.length("shingles") / 8.0) / math.log(100 / percent) + 1e-9)
    rows = (members.join(components(found).withColumnRenamed("component", "group"), "id", "left")
            .select("id", "component", F.coalesce("group", "id").alias("group"), size.alias("size"), "shingles"))
    main = (rows.groupBy("component", "group").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("component").agg(F.max(F.struct("n", "group"))["group"].alias("main")))
    outside = (rows.join(main, "component").where("group != main")
               .withColumn("size", F.explode(F.sequence(F.col("size") - 1, F.col("size") + 1))))
    key = ["component", "size"]
    blocks = (rows.groupBy(key).agg(_blocks(F.count(F.lit(1))).alias("rights"))
              .join(outside.groupBy(key).agg(_blocks(F.count(F.lit(1))).alias("lefts")), key))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    queries = (outside.join(blocks, key).withColumn("i", _dealt(F.col("lefts")))
               .select(*key, "i", every("rights").alias("j"), "id", "shingles", F.lit(True).alias("query")))
    others = (rows.join(blocks, key).withColumn("j", _dealt(F.col("rights")))
              .select(*key, every("lefts").alias("i"), "j", "id", "shingles", F.lit(False).alias("query")))
    return _link_blocks(queries.unionByName(others), [*key, "i", "j"], percent)


def link_documents(docs: DataFrame, marks: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Groups of documents linked by sharing ``percent`` of their ``n_words``-word shingles.

    ``docs`` has ``doc_id`` and ``text``; ``marks`` has ``row`` (see ``row_key``),
    ``n_shingles``, ``low`` and ``high`` (see ``set_identity``) and ``bands``, hashes of
    which two similar documents have at least one in common.  Returns ``row``, ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id that links lead to, null if none of
    them has one) and ``kept``, true for one row of each group.  A document without words
    is linked with nothing.
    """
    shared_root(docs.sparkSession)
    # Ids may be missing or occur twice, so links are drawn between numbers of the stored rows.
    marks = marks.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    same = ["n_shingles", "low", "high"]
    # Rows with an id come first.
    place = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row", "id")
    nodes = marks.where("n_shingles > 0").groupBy(same).agg(F.min(place).alias("first"), F.first("bands").alias("bands")).withColumn("id", F.col("first.id"))
    bands = nodes.select("id", F.explode("bands").alias("band"))
    heads = bands.groupBy("band").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head != last")
    clusters = components(bands.join(heads, "band").where("id != head").select(F.col("id").alias("a"), F.col("head").alias("b")))
    sizes = clusters.groupBy("component").agg(_blocks(F.count(F.lit(1))).alias("blocks"))
    members = clusters.join(sizes, "component").withColumn("part", _dealt(F.col("blocks"))).join(marks.select("id", "row"), "id")
    sets = (docs.select(row_key().alias("row"), "text").join(members, "row").dropDuplicates(["row"])
            .select("id", "component", "part", "blocks", F.lit(False).alias("query"), shingle_sets(F.col("text"), n_words).alias("shingles"))
            .checkpoint())
    links = _link_blocks(sets, ["component", "part"], percent).checkpoint()
    wide = sets.where("blocks > 1")
    if not wide.isEmpty():
        inside = links.join(wide.select(F.col("id").alias("a")), "a", "left_semi")
        links = links.unionByName(_across_blocks(wide, inside, percent))
    groups = nodes.join(components(links), "id", "left").select(*same, "first", F.coalesce("component", "id").alias("component"))
    leaders = groups.groupBy("component").agg(F.min("first").alias("leader"))
    groups = groups.join(leaders, "component").select(*same, "leader")
    alone = F.col("leader").isNull()
    return marks.select("row", "id", *same).join(groups, same, "left").select(
        "row", "row.doc_id", "n_shingles", F.when(alone, F.col("row.doc_id")).otherwise(F.col("leader.row.doc_id")).alias("component_id"),
        (alone | (F.col("id") == F.col("leader.id"))).alias("kept"))
