"""Passages of many words that stand more than once in a corpus, and their removal.

A window is a run of ``n`` consecutive words.  To find the windows that occur again
anywhere, each text is first marked with few anchors: the lowest hash among the
half-windows around every place, so equal windows share an anchor wherever they stand.
Only windows around an anchor that occurs again are then counted themselves.  Counts
are summed before they are shuffled, so a passage in a third of all documents costs
one row per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkeep.llm.rows import row_key
from fleetkeep.llm.words import EXACT_WORDS, Words, split_words
from fleetkeep.session import shared_root
from fleetkeep.sources.tables import read_table

WINDOW_WORDS = 35


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """Lowest or highest of every ``width`` consecutive values, by doubling."""
    done = 1
    while done * 2 <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return pick(values[:-rest], values[rest:]) if rest else values


def find_anchors(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and rows of the anchors of all windows of ``n`` words in a chunk."""
    half = (n + 1) // 2
    width = n - half + 1
    grams, whole = words.grams(half)
    if len(grams) < width:
        return grams[:0], words.row[:0]
    lowest = _sliding(grams, width, np.minimum)
    # A window across two texts has no anchor.
    lowest[~(words.row[:len(lowest)] == words.row[n - 1:n - 1 + len(lowest)])] = 0
    padded = np.concatenate((np.zeros(width - 1, np.uint64), lowest, np.zeros(width - 1, np.uint64)))
    at = np.flatnonzero((_sliding(padded, width, np.maximum) == grams) & whole)
    return grams[at], words.row[at]


def _anchors(text: Column, n: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def mark(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            codes, counts = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
            for words in split_words(batch, EXACT_WORDS):
                found, rows = find_anchors(words, n)
                codes.append(found.astype(np.int64))
                counts.append(np.bincount(rows, minlength=words.rows))
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.array(np.concatenate(codes)))

    return mark(text)


def _windows(text: Column, anchors: Column, n: int) -> Column:
    """Start and hash of every window that holds one of the given anchors."""
    @F.arrow_udf("array<struct<at: int, code: bigint>>")
    def windows(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        half = (n + 1) // 2
        for texts, known in batches:
            starts, codes, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [0]
            for words in split_words(texts, EXACT_WORDS):
                grams, _ = words.grams(half)
                full, whole = words.grams(n)
                for r in range(words.rows):
                    a, b = words.bounds[r], words.bounds[r + 1] - n + 1
                    if b <= a:
                        counts.append(0)
                        continue
                    again = np.isin(grams[a:b + n - half], np.array(known[words.first + r].values, np.int64).astype(np.uint64))
                    sums = np.concatenate(([0], np.cumsum(again)))
                    at = np.flatnonzero(sums[n - half + 1:] > sums[:b - a])
                    starts.append(at)
                    codes.append(full[a:b][at].astype(np.int64))
                    counts.append(len(at))
            rows = pa.StructArray.from_arrays([pa.array(np.concatenate(starts), pa.int32()), pa.array(np.concatenate(codes))], ["at", "code"])
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), rows)

    return windows(text, anchors)


def _covered(starts: str, n: int) -> Column:
    """The words covered by windows at the given sorted places, as spans apart from each other."""
    at = F.col(starts)
    first = F.filter(at, lambda x, i: (i == 0) | (x - F.get(at, i - 1) > n))
    last = F.filter(at, lambda x, i: (i == F.size(at) - 1) | (F.get(at, i + 1) - x > n))
    return F.zip_with(first, last, lambda a, b: F.struct(a.alias("first"), (b + n - 1).alias("last")))


def _found_again(rows: DataFrame, code: str) -> DataFrame:
    """The rows whose ``code`` stands more than once, counting the ``copies`` of each row.

    The join goes by the inverted code.  That gives it a shuffle of its own, apart from
    the one of the counts, which Spark can split where one code has very many rows.
    """
    again = rows.groupBy(code).agg(F.sum("copies").alias("times")).where("times > 1").select(F.bitwise_not(code).alias("_again"))
    return rows.join(again, F.bitwise_not(code) == F.col("_again"), "left_semi")


def repeated_spans(docs: DataFrame, n: int = WINDOW_WORDS) -> DataFrame:
    """The words of each text that lie in a window of ``n`` words found anywhere else too.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``row`` (see ``row_key``) and
    ``spans``, pairs of first and last word, once for every row key that has any.  Words
    are parted by white space and compared as written.  A window counts as found
    elsewhere if it starts at another place of the same text as well.
    """
    shared_root(docs.sparkSession)
    docs = docs.select(row_key().alias("row"), "text")
    # Rows are numbered once they are stored, as a number is shorter than a key.
    marks = (docs.select("row", _anchors(F.col("text"), n).alias("anchors")).where(F.size("anchors") > 0)
             .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    # Of texts that are equal, one stands for all and counts as many times.
    groups = marks.groupBy(F.col("row.digest").alias("same")).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    anchors = marks.select("id", "anchors").join(groups, "id").select("id", "copies", F.explode("anchors").alias("anchor"))
    suspects = (_found_again(anchors, "anchor").groupBy("id", "copies").agg(F.collect_set("anchor").alias("anchors"))
                .join(marks.select("id", "row"), "id").checkpoint())
    windows = (docs.join(suspects, "row").dropDuplicates(["row"])
               .select("id", "copies", F.explode(_windows(F.col("text"), F.col("anchors"), n)).alias("window"))
               .select("id", "copies", "window.*"))
    places = _found_again(windows, "code").groupBy("id").agg(F.sort_array(F.collect_list("at")).alias("at"))
    spans = places.select(F.col("id").alias("first"), _covered("at", n).alias("spans"))
    firsts = groups.select("same", F.col("id").alias("first"))
    return (marks.select("row", F.col("row.digest").alias("same")).join(firsts, "same").join(spans, "first")
            .select("row", "spans").dropDuplicates(["row"]).select("row.doc_id", "row", "spans"))


def _kept(words: Words, r: int, spans) -> tuple[np.ndarray, int]:
    """Numbers of the words of a row outside its spans, and how many it has."""
    a, b = words.bounds[r], words.bounds[r + 1]
    keep = np.ones(b - a, bool)
    for span in spans or ():
        keep[span["first"]:span["last"] + 1] = False
    return a + np.flatnonzero(keep), b - a


def kept_digest(text: Column, spans: Column) -> Column:
    """Word counts of a text and the SHA-256 of its words outside ``spans``, joined by spaces."""
    kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())])

    @F.arrow_udf("struct<n_words: bigint, n_removed: bigint, kept_sha256: string>")
    def digest(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for words in split_words(texts, EXACT_WORDS):
            data = words.data.tobytes()
            for r in range(words.rows):
                keep, count = _kept(words, r, spans[words.first + r].as_py())
                kept = b" ".join([data[i:j] for i, j in zip(words.start[keep].tolist(), words.end[keep].tolist())])
                out.append({"n_words": count, "n_removed": count - len(keep), "kept_sha256": hashlib.sha256(kept).hexdigest()})
        return pa.array(out, kind)

    return digest(text, spans)


def without_spans(text: Column, spans: Column) -> Column:
    """A text without the words in ``spans`` and the white space after them; else unchanged."""
    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = texts.to_pylist()
        for words in split_words(texts, EXACT_WORDS):
            for r in range(words.rows):
                own = spans[words.first + r].as_py()
                if not own:
                    continue
                text, base = out[words.first + r].encode(), words.edges[r]
                a, b = words.bounds[r], words.bounds[r + 1]
                parts, at = [], 0
                for span in own:
                    parts.append(text[at:words.start[a + span["first"]] - base])
                    after = a + span["last"] + 1
                    at = words.start[after] - base if after < b else len(text)
                out[words.first + r] = b"".join([*parts, text[at:]]).decode()
        return pa.array(out, pa.string())

    return cut(text, spans)


def remove_repeated(docs: DataFrame, n: int = WINDOW_WORDS) -> DataFrame:
    """The documents with every repeated passage cut from their texts.

    Columns stay the same; ``n_chars`` follows the text where it is cut.  A document
    of which nothing is left keeps an empty text.
    """
    spans = repeated_spans(docs, n).select(F.col("row").alias("_row"), F.col("spans").alias("_spans"))
    cut = docs.withColumn("_row", row_key()).join(spans, "_row", "left").withColumn(
        "text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(without_spans(F.col("text"), F.col("_spans"))))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return cut.select(docs.columns)


def find_repeated(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated passages leaves of every document of a folder of tables."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    # With the columns that the search has too, both share one shuffle of the texts.
    marked = docs.select(row_key().alias("row"), "text").join(repeated_spans(docs).select("row", "spans"), "row", "left")
    return marked.select("row.doc_id", kept_digest(F.col("text"), F.col("spans")).alias("kept")).select("doc_id", "kept.*")
