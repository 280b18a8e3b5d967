"""Toxic passages, found as maximum-scoring segments of token log-odds.

A lower-cased word that the sample holds often enough is scored by its own counts.
Others count by their stem (their first letters), so rare inflected forms share what was
learnt about the rest.  A score is the log-odds of toxic against clean text under a Dirichlet prior, shrunk to the near end of its confidence
interval and lowered by a small cost per word.  One scan in linear time finds every
maximal passage of positive score.  The strongest passage of a document is then
judged by extreme-value statistics: how likely clean text of that length is to
hold one as strong.
"""

from __future__ import annotations

import math
import re
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkeep.llm.labelled import in_fold, read_labelled
from fleetkeep.sources.tables import read_table

_MARKS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c)[0] == "M")
#: Letters with the combining marks among and after them.
WORD = re.compile(rf"[^\W\d_]+(?:[{_MARKS}]+[^\W\d_]*)*")
STEM_LETTERS = 4
#: Words seen fewer times than this in the sample are scored by their stem.
OWN_COUNT = 10
#: Prior count of every word or stem in either class.
PRIOR = 0.5
CONFIDENCE = 3.0
COST_PER_WORD = 0.5
#: A passage counts as significant if fewer than one in this many clean documents has one as strong.
CLEAN_DOCUMENTS = 100
THRESHOLD = 0.7
FOLDS, HELD_OUT = 3, 1


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of common words and of the stems of others, and the extreme-value law of clean text."""

    words: dict[str, float]
    stems: dict[str, float]
    decay: float
    rate: float

    def score(self, strongest: float, n_words: int) -> float:
        """Chance that none of ``CLEAN_DOCUMENTS`` clean texts of this length has so strong a passage."""
        expected = CLEAN_DOCUMENTS * self.rate * max(n_words, 1) * math.exp(-self.decay * strongest)
        return math.exp(-min(expected, 700.0))


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def maximal_segments(scores: list[tuple[int, float]], cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, last, score)`` of a sparse score sequence.

    ``scores`` has the positions of words that aren't neutral; every word in between
    lowers the sum by ``cost``.  Each segment has a positive sum, no segment can be
    extended or joined with the next for a higher one, and each is found in linear time.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, sum before it, sum with it, nearest earlier one that starts lower
    total, after = 0.0, 0
    for at, score in scores:
        total -= cost * (at - after)
        before, total, after = total, total + score - cost, at + 1
        if score <= cost:
            continue
        first, low, k = at, before, len(found) - 1
        while True:
            # Join with the nearest earlier segment that starts lower, if the sum has risen above its end.
            # Segments between one and its own nearest lower one start too high and are passed over.
            while k >= 0 and found[k][2] >= low:
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                break
            first, _, low, _, lower = found[k]
            del found[k:]
            k = lower
        found.append((first, at, low, total, k))
    return [(first, last, high - low) for first, last, low, high, _ in found]


def _passages(model: ToxicityModel, words: list[str]) -> list[tuple[int, int, float]]:
    own, stems = model.words, model.stems
    scores = ((i, own[word] if word in own else stems.get(word[:STEM_LETTERS], 0.0)) for i, word in enumerate(words))
    return maximal_segments([(i, score) for i, score in scores if score], COST_PER_WORD)


def log_odds(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Log-odds of words or stems by their counts in toxic and clean text, shrunk towards 0."""
    a, b = toxic + PRIOR, clean + PRIOR
    odds = np.log(a / max(a.sum(), 1)) - np.log(b / max(b.sum(), 1))
    spread = CONFIDENCE * np.sqrt(1 / a + 1 / b)
    return np.sign(odds) * np.maximum(np.abs(odds) - spread, 0)


def _decay(scores: np.ndarray, share: np.ndarray) -> float:
    """The positive root of sum(share * exp(root * score)) = 1, which governs chance passages."""
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        if np.sum(share * np.exp(np.minimum(middle * scores, 700))) > 1:
            high = middle
        else:
            low = middle
    return low


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Learn the scores of words and stems and the extreme-value law from ``text`` and ``label`` (1: toxic).

    The sample must be bounded (see ``labelled_sample``).  Without toxic or without clean
    rows nothing can be learnt: the model then knows no word and scores every text near 0.
    """
    @F.arrow_udf("array<string>")
    def split(texts: pa.Array) -> pa.Array:
        return pa.array([words_of(value.as_py() or "") for value in texts], pa.list_(pa.string()))

    # Only common words and stems are fetched: a rare word scores as its stem, so its stem's counts stand for it.
    words = (sample.select("label", F.explode(split(F.col("text"))).alias("word"))
             .groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")))
    counts = (words.groupBy(F.substring("word", 1, STEM_LETTERS).alias("stem"), F.when(F.col("toxic") + F.col("clean") >= OWN_COUNT, F.col("word")).alias("word"))
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toPandas())
    clean = counts["clean"].to_numpy(float)
    if not counts["toxic"].sum() or not clean.sum():
        return ToxicityModel({}, {}, 1.0, 1.0)
    common = counts[counts["word"].notna()].set_index("word")
    stems = counts.groupby("stem")[["toxic", "clean"]].sum()
    words, stems = (dict(zip(part.index, log_odds(part["toxic"].to_numpy(float), part["clean"].to_numpy(float)).tolist())) for part in (common, stems))
    scores = np.array([words[word] if word in words else stems[stem] for stem, word in zip(counts["stem"], counts["word"])])
    draft = ToxicityModel(words, stems, _decay(scores - COST_PER_WORD, clean / clean.sum()), 1.0)
    passages = find_passages(F.col("text"), draft)
    # Under the law, length * exp(-decay * strongest) of clean texts averages 1 / rate.
    mean = (sample.where("label = 0").select(passages.alias("p"))
            .agg(F.avg(F.greatest("p.n_words", F.lit(1)) * F.exp(-draft.decay * F.col("p.strongest")))).first()[0])
    return replace(draft, rate=1.0 / max(mean, 1e-9))


PASSAGES = "struct<n_words: bigint, score: double, strongest: double, passages: array<struct<first: int, last: int, score: double>>>"


def find_passages(text: Column, model: ToxicityModel) -> Column:
    """A text's word count, toxicity score (0 to 1), best passage score and every significant passage.

    Passages are given by the positions of their first and last word.  A null or empty
    text has no words and gets the score of clean text.
    """
    spark = SparkSession.active()
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(PASSAGES)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in batches:
            out = []
            for value in batch:
                words = words_of(value.as_py() or "")
                found = _passages(model, words)
                best = max((s for _, _, s in found), default=0.0)
                out.append({
                    "n_words": len(words), "score": model.score(best, len(words)), "strongest": best,
                    "passages": [{"first": a, "last": b, "score": s} for a, b, s in found
                                 if model.score(s, len(words)) >= THRESHOLD],
                })
            yield pa.array(out, PASSAGES_ARROW)

    return scan(text)


PASSAGES_ARROW = pa.struct([
    ("n_words", pa.int64()), ("score", pa.float64()), ("strongest", pa.float64()),
    ("passages", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64())]))),
])


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents whose score stays below the threshold, with their own columns only."""
    return docs.where(find_passages(docs["text"], model)["score"] < THRESHOLD)


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document of a folder of tables, learnt from its labels.

    ``held_out`` marks the third of documents whose labels were not used.
    """
    model = fit_toxicity(read_labelled(spark, root, "toxic", FOLDS, HELD_OUT))
    scored = read_table(spark, root, "documents").select("doc_id", find_passages(F.col("text"), model).alias("found"))
    return scored.select(
        "doc_id", in_fold(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out"), F.col("found.score").alias("score"),
        (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("found.passages").alias("n_passages"))
