"""Document fingerprints by MinHash with many universal hash functions.

A fingerprint has one byte for each hash function: the lowest hash value of the
text's word shingles, shortened.  The share of equal bytes estimates how much of
their shingles two texts have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetkeep.llm.linking import link_documents, shingle_marks
from fleetkeep.llm.rows import row_key
from fleetkeep.llm.words import LOWER_WORDS, mix64, split_words

SHINGLE_WORDS = 5
HASHES = 128
BAND_BYTES = 4
SIMILARITY = 80


def _functions(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers (odd) and offsets of ``n`` universal hash functions modulo 2**64."""
    numbers = mix64(np.arange(1, 2 * n + 1, dtype=np.uint64))
    return numbers[:n] | np.uint64(1), numbers[n:]


def signatures(texts: pa.Array, n_words: int = SHINGLE_WORDS, n_hashes: int = HASHES) -> np.ndarray:
    """One row of ``n_hashes`` bytes for every text; texts without words have only 0xFF."""
    factors, offsets = _functions(n_hashes)
    out = np.full((len(texts), n_hashes), 0xFF, np.uint8)
    for words in split_words(texts, LOWER_WORDS):
        count = np.diff(words.bounds)
        codes, whole = words.grams(n_words)
        rows = words.row[:len(codes)][whole]
        codes = codes[whole]
        # Texts of fewer words are one shingle each.
        short = np.flatnonzero((count > 0) & (count < n_words))
        for r in short:
            part = words.code[words.bounds[r]:words.bounds[r + 1]]
            codes = np.append(codes, mix64(np.bitwise_xor.reduce(mix64(part + np.arange(len(part), dtype=np.uint64)))[None]))
        rows = np.append(rows, short)
        order = np.argsort(rows, kind="stable") if len(short) else slice(None)
        codes, rows = codes[order], rows[order]
        if not len(codes):
            continue
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        for k in range(n_hashes):
            lowest = np.minimum.reduceat(codes * factors[k] + offsets[k], starts)
            out[words.first + rows[starts], k] = mix64(lowest) & np.uint64(0xFF)
    return out


def fingerprint(text: Column) -> Column:
    """A text's fingerprint as hexadecimal digits, two for each hash function.

    It depends on the lower-cased words and their order; null counts as empty.
    """
    @F.arrow_udf("string")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([row.tobytes().hex() for row in signatures(batch)], pa.string())

    return digest(text)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles, 0 to 1, from two fingerprints."""
    @F.arrow_udf("double")
    def compare(x: pa.Array, y: pa.Array) -> pa.Array:
        cells = [np.frombuffer("".join(v.to_pylist()).encode(), "S2").reshape(len(v), -1) for v in (x, y)]
        same = (cells[0] == cells[1]).mean(1)
        return pa.array(np.clip((same - 1 / 256) / (1 - 1 / 256), 0, 1), pa.float64())

    return compare(a, b)


def compare_versions(rows: DataFrame) -> DataFrame:
    """Compare texts with an edited version and with the next text.

    Takes ``doc_id``, ``text``, ``fingerprint``, ``edited`` and ``next_fingerprint``.
    """
    marked = rows.withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return marked.select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def link_fingerprints(docs: DataFrame) -> DataFrame:
    """Groups of documents that share 80% of their 5-word shingles.

    Documents with an equal band of four fingerprint bytes are candidates, which are
    then compared on their full texts.  Returns what ``link_documents`` returns.
    """
    marked = docs.select(row_key().alias("row"), shingle_marks(F.col("text"), SHINGLE_WORDS).alias("set"), fingerprint(F.col("text")).alias("mark"))
    width = 2 * BAND_BYTES
    bands = F.transform(F.sequence(F.lit(0), F.lit(2 * HASHES // width - 1)), lambda i: F.xxhash64(i, F.substring("mark", i * width + 1, F.lit(width))))
    return link_documents(docs, marked.select("row", "set.*", bands.alias("bands")), SHINGLE_WORDS, SIMILARITY)
