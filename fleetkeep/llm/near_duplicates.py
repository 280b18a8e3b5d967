"""Near duplicates by circulant MinHash.

Two permutations make the whole signature: the first scatters a text's shingles over
a circle of 2**32 places, the second ranks the places.  Shifting the circle a step
further for each coordinate stands in for a new permutation.  Bands of coordinates
propose pairs, which are confirmed on the full sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkeep.llm.linking import link_documents, set_identity
from fleetkeep.llm.rows import row_key
from fleetkeep.llm.words import LOWER_WORDS, mix64, shingles, split_words
from fleetkeep.sources.tables import read_table

#: Bands and coordinates in each.  Texts that share 85% of their shingles have no band in
#: common in one of a million cases, those that share 80% in one of ten thousand.
BANDS, ROWS = 24, 5
#: Places between one coordinate's shift and the next.
STEP = 0x9E3779B1

_MARKS = pa.struct([("n_shingles", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("bands", pa.list_(pa.int64()))])


def _rank(place: np.ndarray) -> np.ndarray:
    """The second permutation, of 32-bit places; works in the array it is given."""
    place ^= place >> np.uint32(16)
    place *= np.uint32(0x7FEB352D)
    place ^= place >> np.uint32(15)
    place *= np.uint32(0x846CA68B)
    place ^= place >> np.uint32(16)
    return place


def circulant_signatures(codes: np.ndarray, starts: np.ndarray, coordinates: int) -> np.ndarray:
    """One column of minima for every set; ``codes[starts[i]:starts[i + 1]]`` is set ``i``."""
    places = (codes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((coordinates, len(starts)), np.uint32)
    for k in range(coordinates):
        out[k] = np.minimum.reduceat(_rank(places + np.uint32(k * STEP & 0xFFFFFFFF)), starts)
    return out


def mark_sets(text: Column, n_words: int) -> Column:
    """Size, identity and signature bands of a text's set of shingles, read as one struct."""
    @F.arrow_udf("struct<n_shingles: bigint, low: bigint, high: bigint, bands: array<bigint>>")
    def mark(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([row for words in split_words(batch, LOWER_WORDS) for row in _marked(words, n_words)], _MARKS)

    return mark(text)


def _marked(words, n_words: int) -> list[dict]:
    sets = [shingles(words, r, n_words) for r in range(words.rows)]
    rows = [dict(zip(("n_shingles", "low", "high"), set_identity(s))) | {"bands": []} for s in sets]
    full = [r for r, s in enumerate(sets) if len(s)]
    if full:
        starts = np.concatenate(([0], np.cumsum([len(sets[r]) for r in full])[:-1]))
        signature = circulant_signatures(np.concatenate([sets[r] for r in full]), starts, BANDS * ROWS).astype(np.uint64)
        bands = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(full), 1)
        for k in range(ROWS):
            bands = mix64(bands ^ signature[k::ROWS]) * np.uint64(0x9E3779B97F4A7C15)
        for r, keys in zip(full, bands.T.astype(np.int64).tolist()):
            rows[r]["bands"] = keys
    return rows


def link_near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """Link the documents that share ``percent`` of their word shingles.

    Words are lower-cased and parted by white space.  A text of fewer than ``n_words``
    words is one shingle; null and empty texts are linked with nothing.  See
    ``link_documents`` for the result.
    """
    marks = docs.select(row_key().alias("row"), mark_sets(F.col("text"), n_words).alias("mark")).select("row", "mark.*")
    return link_documents(docs, marks, n_words, percent)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with its own columns only.

    Of rows that have both id and text in common one stays.  Rows without an id are
    compared like others; those without words as well all stay, as nothing tells
    whether they are copies.
    """
    kept = link_near_duplicates(docs).where("kept").select(
        F.col("row").alias("_row"), (F.col("doc_id").isNull() & (F.col("n_shingles") == 0)).alias("_open")).distinct()
    return (docs.withColumn("_row", row_key()).join(kept, "_row")
            .withColumn("_copy", F.when(F.col("_open"), F.monotonically_increasing_id()))
            .dropDuplicates(["_row", "_copy"]).select(docs.columns))


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among all documents of a folder of tables: 85% of their 3-word shingles in common."""
    return link_near_duplicates(read_table(spark, root, "documents"), 3, 85).drop("row")
