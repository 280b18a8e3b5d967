"""How five quality filters interact: what each removes in any order, and its fair share.

Applying filters in turn is a game between them: a set of filters is worth the number of
documents that fail any of its members.  A filter's step in an order is the worth of the
filters up to it less that of those before it.  The potential of a set is its worth plus
the potentials of all sets with one filter less, divided by its size; the potential of all
filters less that of all but one is that one's Shapley value, its average removal over all
orders.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkeep.llm.words import EXACT_WORDS, Words, mix64, split_words
from fleetkeep.sources.tables import read_table

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
_BYTES = np.arange(256)
CAPITAL = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
SYMBOL = np.isin(_BYTES, list(b"#$%&*|"))
#: Bytes that begin a character in UTF-8.
FIRST_BYTE = _BYTES & 0xC0 != 0x80
#: Filters in the order of their bits; the last one is true for copies and needs the whole table.
FILTERS = "ABCDE"


def text_failures(text: Column) -> Column:
    """Which of the first four filters a text fails, as bits: few words, repeated words, capitals, symbols.

    Words are told apart by 64-bit hashes within their text.
    """
    @F.arrow_udf("int")
    def test(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.concatenate([np.zeros(0, int), *map(_failures, split_words(batch, EXACT_WORDS))]), pa.int32())

    return test(text)


def _failures(words: Words) -> np.ndarray:
    def per_text(chosen: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(chosen[words.data])))[words.edges])

    counts = np.diff(words.bounds)
    _, first = np.unique(words.code ^ mix64(words.row.astype(np.uint64)), return_index=True)
    distinct = np.bincount(words.row[first], minlength=words.rows)
    tests = [counts < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * counts,
             100 * per_text(CAPITAL) > MAX_CAPITALS_PERCENT * per_text(FIRST_BYTE), per_text(SYMBOL) > 0]
    return sum(test.astype(int) << bit for bit, test in enumerate(tests))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` and set of failed filters: ``docs``, ``good`` and ``toxic`` ones.

    The part is the language, empty if null.  A null text is an empty one.  A copy is a
    text that a smaller ``doc_id`` has too; a row without an id is no copy and makes none.
    Of several labels of a document any 1 counts.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_failures(text).alias("failed"),
                       F.unhex(F.sha2(text, 256)).alias("digest"))
    labels = (labels.where("doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")))
    marked = docs.join(labels, "doc_id", "left").na.fill(False, ["good", "toxic"])
    # Rows of one text are reduced to a few sums before they meet, however many copies there are.
    # Repeated rows of the first document are no copies of it, so they are counted apart.
    kinds = ["digest", "part", "failed", "good", "toxic"]
    groups = (marked.groupBy("doc_id", *kinds).agg(F.count(F.lit(1)).alias("rows"))
              .groupBy(*kinds).agg(F.sum("rows").alias("rows"), F.sum(F.when(F.col("doc_id").isNull(), F.col("rows"))).alias("unnumbered"),
                                   F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "rows"))).alias("first")))
    firsts = groups.groupBy("digest").agg(F.min("first.doc_id").alias("smallest"))
    own = F.coalesce("unnumbered", F.lit(0)) + F.when(F.col("first.doc_id") == F.col("smallest"), F.col("first.rows")).otherwise(0)
    split = groups.join(firsts, "digest").select("part", "good", "toxic", F.explode(F.array(
        F.struct(F.col("failed"), own.alias("rows")),
        F.struct((F.col("failed") + 16).alias("failed"), (F.col("rows") - own).alias("rows")))).alias("e")).select("part", "good", "toxic", "e.*")
    return split.groupBy("part", "failed").agg(
        F.sum("rows").alias("docs"), F.sum(F.when(F.col("good"), F.col("rows")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("rows")).otherwise(0)).alias("toxic"))


def worths(counts: list[int], players: int) -> list[int]:
    """For every set of filters, the number of documents that fail any of them."""
    return [sum(n for failed, n in enumerate(counts) if failed & chosen) for chosen in range(1 << players)]


def shapley(worth: list[int], players: int) -> list[int]:
    """Each filter's Shapley value times the number of orders, by way of potentials.

    Potentials times the number of orders are whole numbers, so nothing is rounded.
    """
    orders = math.factorial(players)
    potential = [0] * len(worth)
    for chosen in range(1, len(worth)):
        smaller = sum(potential[chosen & ~(1 << i)] for i in range(players) if chosen >> i & 1)
        potential[chosen] = (orders * worth[chosen] + smaller) // chosen.bit_count()
    return [potential[-1] - potential[-1 - (1 << i)] for i in range(players)]


STEP = ("filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, "
        "good_lost bigint, toxic_lost bigint, shapley bigint")


def order_steps(docs: list[int], good: list[int], toxic: list[int], names: str = FILTERS) -> list[dict]:
    """What every step of every order of the filters does to one part.

    The lists hold document counts by the set of filters that they fail, as bits.
    """
    players, total = len(names), sum(docs)
    worth, good_worth, toxic_worth = (worths(counts, players) for counts in (docs, good, toxic))
    fair = shapley(worth, players)
    out = []
    for order in permutations(range(players)):
        before = 0
        for step, player in enumerate(order, 1):
            after = before | 1 << player
            removed = worth[after] - worth[before]
            out.append({
                "filter_order": "".join(names[i] for i in order), "step": step, "kept": total - worth[after], "removed": removed,
                "redundant": worth[1 << player] - removed, "unique_fails": worth[-1] - worth[-1 - (1 << player)],
                "good_lost": good_worth[after] - good_worth[before], "toxic_lost": toxic_worth[after] - toxic_worth[before],
                "shapley": fair[player]})
            before = after
    return out


def audit_orders(counts: DataFrame) -> DataFrame:
    """Every step of every filter order for each part of ``failure_counts``, zeros included."""
    @F.arrow_udf(f"array<struct<{STEP.replace(' ', ': ').replace(',: ', ', ')}>>")
    def steps(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([order_steps(*row) for row in zip(*(column.to_pylist() for column in batch))])

    sums = [F.array(*(F.sum(F.when(F.col("failed") == failed, F.col(name)).otherwise(0)) for failed in range(1 << len(FILTERS)))).alias(name)
            for name in ("docs", "good", "toxic")]
    return (counts.groupBy("part").agg(*sums)
            .select("part", F.explode(steps("docs", "good", "toxic")).alias("s")).select("part", "s.*"))


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """How the five filters act on the documents of a folder of tables, per language, in all 120 orders."""
    labels = read_table(spark, root, "labels").select("doc_id", "quality", "toxic")
    return audit_orders(failure_counts(read_table(spark, root, "documents").select("doc_id", "lang", "text"), labels))
