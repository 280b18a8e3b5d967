"""Whitened embeddings against plain exact arithmetic."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from fleetkeep.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("spread", [30, 1 << 20, 1 << 45])
def test_cross_products_are_exact(spread):
    rng = random.Random(spread)
    rows = [[rng.randint(-spread, spread), rng.randint(0, 3), 7] for _ in range(130)]
    expected = [[sum(r[i] * r[j] for r in rows) for j in range(3)] for i in range(3)]
    assert whitening.cross_products(np.array(rows)).tolist() == expected


def test_embeddings_are_whitened_over_all_usable_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(whitening, "PACK_ROWS", 50)
    rng = random.Random(4)
    good = [(i, [rng.gauss(0, s) for s in (1, 2, 3, 0.5)], 0) for i in range(300)]
    good += [(7, good[7][1], 0), (None, [0.5, 0.5, 0.5, 0.5], None)] + [(1000 + i, [9.0, 9.0, 9.0, 9.0], 1) for i in range(100)]
    bad = [(900, None, 0), (901, [1.0, None, 1.0, 1.0], 0), (902, [math.nan] * 4, 0), (903, [1.0, 2.0, math.inf, 0.0], 0), (904, [], 0), (905, [1.0], 0),
           (906, [3e38, 0.0, 0.0, 0.0], 0)]
    spark.createDataFrame(good + bad, SCHEMA).repartition(6).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = whitening.whiten_embeddings(spark, str(tmp_path)).collect()
    x = [[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for _, v, _ in good]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    assert len(rows) == 4 * n and {r.n for r in rows} == {n}
    distance = {}
    for (i, _, _), v in zip(good, x):
        distance[i] = sum((n * c - s) ** 2 for c, s in zip(v, sums))
    assert all(r.deviation == distance[r.vec_id] for r in rows)
    covariance = np.array([[float(Fraction(sum((n * v[i] - sums[i]) * (n * v[j] - sums[j]) for v in x), n ** 3)) for j in range(4)] for i in range(4)])
    values = np.linalg.eigvalsh(covariance)[::-1]
    shares = {r.component: r.explained for r in rows}
    assert np.allclose([shares[k + 1] for k in range(4)], values / values.sum(), rtol=1e-9)
    table = {k: {} for k in range(1, 5)}
    for r in rows:
        table[r.component].setdefault(r.vec_id, r.whitened)
    white = np.array([[table[k][i] for k in range(1, 5)] for i, _, _ in good])
    assert np.abs(white.T @ white / n - np.eye(4)).max() < 1e-9
    assert {r.identity_error for r in rows}.pop() < 1e-9


def test_tables_without_variance_give_no_rows(spark, tmp_path):
    for name, rows in (("none", []), ("null", [(1, None, 1)]), ("flat", [(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1)])):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert whitening.whiten_embeddings(spark, f"{tmp_path}/{name}").collect() == []


def test_a_direction_without_variance_has_no_component(spark):
    rng = random.Random(1)
    table = spark.createDataFrame([(i, [a := rng.random(), a, rng.random()], 0) for i in range(50)], SCHEMA)
    assert len(whitening.fit_whitening(table).axes) == 2
