"""Token counts of a corpus as an exact histogram of encoded lengths.

Documents are encoded once and counted by their length in tokens.  Running sums over
that histogram answer, for every context limit at once, how many documents fit, how
many tokens remain after truncation, and which share of documents is shorter.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetkeep.sources.tables import read_table

#: The public split pattern that belongs to the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: White space as the pattern knows it.  The tokenizer's search runs out of stack on very long runs of it.
SPACE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_SPACE = re.compile(SPACE + "{10000,}")


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """An encoding from the contents of a rank file: a base64 token and its rank on each line."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def encoded_length(encoding: tiktoken.Encoding, text: str, long_space: re.Pattern = LONG_SPACE) -> int:
    """Number of tokens of a text, with long runs of white space encoded apart.

    Such a run is one piece for the encoding, but for its last character if more text
    follows, which belongs to what follows.
    """
    total = at = 0
    for run in long_space.finditer(text):
        total += len(encoding.encode_ordinary(text[at:run.start()]))
        at = run.end() - (run.end() < len(text))
        total += len(encoding._encode_single_piece(text[run.start():at]))
    return total + len(encoding.encode_ordinary(text[at:]))


def token_count(text: Column, ranks: bytes) -> Column:
    """Length of a text in tokens; a null or empty text has none.

    Strings that look like control tokens are encoded as ordinary text.
    """
    shared = SparkSession.active().sparkContext.broadcast(ranks)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = load_encoding(shared.value)
        for batch in batches:
            yield pa.array([encoded_length(encoding, value.as_py() or "") for value in batch], pa.int64())

    return count(text)


def length_histogram(lengths: DataFrame) -> DataFrame:
    """From a column ``n_tokens``: one row per length that occurs, with sums for that context limit.

    ``docs_within`` documents fit a limit of ``n_tokens``, a share of ``quantile`` of all;
    ``tokens_truncated`` tokens remain if longer documents are cut to it, out of
    ``tokens_total``.  No rows in, no rows out.
    """
    counts = lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("docs"))
    # One row per distinct length: bounded by the longest document, not by their number.
    upto, everything = Window.orderBy("n_tokens"), Window.partitionBy()
    tokens = F.col("docs") * F.col("n_tokens")
    return (counts.withColumn("docs_within", F.sum("docs").over(upto))
            .withColumn("docs_total", F.sum("docs").over(everything))
            .withColumn("tokens_truncated", F.sum(tokens).over(upto)
                        + (F.col("docs_total") - F.col("docs_within")) * F.col("n_tokens"))
            .withColumn("tokens_total", F.sum(tokens).over(everything))
            .withColumn("quantile", F.col("docs_within") / F.col("docs_total")))


def count_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """The length histogram of all documents of a folder of tables.

    ``vocabulary`` is the path of a rank file that the driver can open; by default one
    from the folder that the environment variable TOKENIZER_DIR names.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = file.read()
    return length_histogram(read_table(spark, root, "documents").select(token_count(F.col("text"), ranks).alias("n_tokens")))
