"""Text quality, scored by a factorisation machine.

Features are hashed words and binned statistics of a text's structure and length:
capitals, symbols, repetition, word length, on average and in its worst stretch.
The machine learns a weight and a short vector for each feature; all pairwise
interactions are scored in linear time, as half the square of the vectors' sum less
the sum of their squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkeep.llm.labelled import in_fold, read_labelled
from fleetkeep.llm.words import EXACT_WORDS, Words, split_words
from fleetkeep.sources.tables import read_table

WORD_FEATURES = 1 << 13
STRETCH = 32
#: Upper edges of the bins of every statistic that is a share.
SHARES = np.array([0.002, 0.01, 0.03, 0.06, 0.1, 0.15, 0.25, 0.4, 0.6, 0.8])
BINS = 24
RANK = 4
THRESHOLD = 0.7
FOLDS, HELD_OUT = 4, 2

_UPPER = np.zeros(256, np.int32)
_UPPER[65:91] = 1
_SYMBOL = np.zeros(256, np.int32)
_SYMBOL[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 1
_SYMBOL[[ord(c) for c in ".,;'-"]] = 0
_DIGIT = np.zeros(256, np.int32)
_DIGIT[48:58] = 1


@dataclass(frozen=True)
class QualityModel:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def _share_of(flags: np.ndarray, words: Words) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(flags[words.data])))
    return sums[words.end] - sums[words.start]


def _features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers, their values and the first feature of every row."""
    length = (words.end - words.start).astype(float)
    again = np.zeros(len(length))
    for gap in (1, 2):
        again[gap:] = np.maximum(again[gap:], (words.code[gap:] == words.code[:-gap]) & (words.row[gap:] == words.row[:-gap]))
    bare = np.zeros(len(length))
    per_word = [_share_of(_UPPER, words), _share_of(_SYMBOL, words), _share_of(_DIGIT, words), again, bare]
    per_word[4] = (per_word[1] >= length) * 1.0  # words of symbols alone
    bases = [length, length, length, np.ones(len(length)), np.ones(len(length))]
    ids, values, starts, at = [], [], [], 0
    hashed = (words.code % np.uint64(WORD_FEATURES)).astype(np.int64)
    for r in range(words.rows):
        a, b = words.bounds[r], words.bounds[r + 1]
        own = np.unique(hashed[a:b])
        stats = [np.searchsorted([0, 3, 10, 30, 100, 300, 1000, 3000, 10000], b - a)]
        if b > a:
            stretches = np.arange(a, b, STRETCH)
            for count, base in zip(per_word, bases):
                part, whole = np.add.reduceat(count[a:b], stretches - a), np.add.reduceat(base[a:b], stretches - a)
                stats += [np.searchsorted(SHARES, part.sum() / whole.sum()), np.searchsorted(SHARES, (part / whole).max())]
            stats += [min(int(length[a:b].mean()), BINS - 1), np.searchsorted(SHARES, len(own) / (b - a))]
        stats = WORD_FEATURES + np.arange(len(stats)) * BINS + np.array(stats)
        ids += [own, stats]
        values += [np.full(len(own), 1 / np.sqrt(len(own) or 1)), np.ones(len(stats))]
        starts.append(at)
        at += len(own) + len(stats)
    return np.concatenate(ids), np.concatenate(values).astype(np.float32), np.array(starts)


N_FEATURES = WORD_FEATURES + 13 * BINS


def machine_scores(model: QualityModel, ids: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Raw scores of rows given by their features, and the sums of their vectors."""
    linear = np.add.reduceat(model.weights[ids] * values, starts)
    each = model.vectors[ids] * values[:, None]
    sums = np.add.reduceat(each, starts)
    squares = np.add.reduceat(each * each, starts)
    return model.bias + linear + 0.5 * (sums * sums - squares).sum(1), sums


def _probability(raw: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit_quality(sample: DataFrame, epochs: int = 6, batch: int = 64, seed: int = 7) -> QualityModel:
    """Fit on ``text`` and ``label`` (1: good), both classes weighing the same.

    The sample must be bounded (see ``labelled_sample``); tasks turn it into features
    and this process fits on those.  An empty sample gives a model that scores 0.5.
    """
    rows = (sample.select("label", F.xxhash64("text").alias("order"), _feature_column(F.col("text")).alias("f"))
            .select("label", "order", "f.*").toPandas())
    weights, vectors = np.zeros(N_FEATURES, np.float32), np.random.default_rng(seed).normal(0, 0.01, (N_FEATURES, RANK)).astype(np.float32)
    bias, rate = 0.0, 0.1
    if not len(rows):
        return QualityModel(bias, weights, np.zeros_like(vectors))
    label = rows["label"].to_numpy()
    worth = np.where(label == 1, 0.5 / max(label.mean(), 1e-6), 0.5 / max(1 - label.mean(), 1e-6))
    seen_w, seen_v = np.full(N_FEATURES, 1e-6, np.float32), np.full((N_FEATURES, RANK), 1e-6, np.float32)
    order = np.random.default_rng(seed)
    # Rows come from tasks in any order; sorting them first makes reruns fit the same model.
    fixed = np.lexsort((label, rows["order"]))
    # Arrays come as lists where the session converts rows without Arrow.
    row_ids, row_values = [np.asarray(x, np.int64) for x in rows["ids"]], [np.asarray(x, np.float32) for x in rows["values"]]
    for _ in range(epochs):
        for part in np.array_split(order.permutation(fixed), max(len(fixed) // batch, 1)):
            ids = [row_ids[i] for i in part]
            starts = np.concatenate(([0], np.cumsum([len(x) for x in ids])[:-1]))
            ids, values = np.concatenate(ids), np.concatenate([row_values[i] for i in part])
            raw, sums = machine_scores(QualityModel(bias, weights, vectors), ids, values, starts)
            error = ((_probability(raw) - label[part]) * worth[part]).astype(np.float32)
            row = np.repeat(np.arange(len(part)), np.diff(np.append(starts, len(ids))))
            slope = error[row] * values
            touched, where = np.unique(ids, return_inverse=True)
            step_w = np.bincount(where, slope, len(touched)) / len(part) + 1e-5 * weights[touched]
            pull = slope[:, None] * (sums[row] - vectors[ids] * values[:, None])
            step_v = np.stack([np.bincount(where, pull[:, k], len(touched)) for k in range(RANK)], 1) / len(part) + 1e-5 * vectors[touched]
            seen_w[touched] += step_w**2
            seen_v[touched] += step_v**2
            weights[touched] -= rate * step_w / np.sqrt(seen_w[touched])
            vectors[touched] -= 0.3 * rate * step_v / np.sqrt(seen_v[touched])
            bias -= rate * float(error.mean())
    return QualityModel(bias, weights, vectors)


def _feature_column(text: Column) -> Column:
    @F.arrow_udf("struct<ids: array<int>, values: array<float>>")
    def features(texts: pa.Array) -> pa.Array:
        ids, values, lengths = [], [], []
        for words in split_words(texts, EXACT_WORDS):
            i, v, starts = _features(words)
            ids.append(i)
            values.append(v)
            lengths.append(np.diff(np.append(starts, len(i))))
        offsets = pa.array(np.concatenate(([0], np.cumsum(np.concatenate(lengths)))) if lengths else [0], pa.int32())
        flat = [np.concatenate(x) if x else np.zeros(0) for x in (ids, values)]
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, pa.array(x.astype(kind))) for x, kind in zip(flat, (np.int32, np.float32))],
            ["ids", "values"])

    return features(text)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a text is good; an empty or null text is scored by its length alone."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in batches:
            parts = [_probability(machine_scores(model, *_features(words))[0]) for words in split_words(batch, EXACT_WORDS)]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return score(text)


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document of a folder of tables, learnt from its labels.

    ``held_out`` marks the quarter of documents whose labels were not used.
    """
    model = fit_quality(read_labelled(spark, root, "quality", FOLDS, HELD_OUT))
    scored = read_table(spark, root, "documents").select("doc_id", quality_score(F.col("text"), model).alias("score"))
    return scored.select("doc_id", in_fold(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
