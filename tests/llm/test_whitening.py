"""Whitening against a plain eigendecomposition of the covariance."""

import math
import random

import numpy as np
import pytest

from carelake.llm import whitening

VECTORS = "vec_id long, embedding array<float>, n string"


def made(spark, vectors):
    return spark.createDataFrame([(i, v, "extra") for i, v in enumerate(vectors)], VECTORS).repartition(3)


def whole(v):
    return [math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v]


def check(rows, vectors, components):
    fit = np.array(sorted({tuple(whole(v)) for v in vectors}), dtype=np.int64)
    n, sums = len(fit), fit.sum(axis=0)
    off = fit - sums / n
    values, directions = np.linalg.eigh(off.T @ off / n)
    values, directions = values[::-1], directions[:, ::-1]
    for r in rows:
        x = np.array(whole(vectors[r.vec_id]))
        k = r.component - 1
        assert (r.n, r.deviation) == (n, sum(int(n * a - b) ** 2 for a, b in zip(x, sums, strict=True)))
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
        assert abs(r.whitened) == pytest.approx(abs((x - sums / n) @ directions[:, k]) / math.sqrt(values[k]), abs=1e-6)
    assert {(r.vec_id, r.component) for r in rows} == {(i, k + 1) for i in range(len(vectors)) for k in range(components)}


def test_components_equal_a_plain_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 20)) * np.linspace(0.1, 5, 20)).tolist()
    vectors += [vectors[0]] * 200
    check(whitening.whiten_embeddings(made(spark, vectors)).collect(), vectors, 16)


def test_constant_and_dependent_dimensions_give_fewer_components(spark):
    rng = np.random.default_rng(4)
    vectors = [[a, a, 7.0, b, -b, 0.0] for a, b in (rng.integers(-50, 50, size=(80, 2)) * [1.0, 0.25]).tolist()]
    check(whitening.whiten_embeddings(made(spark, vectors)).collect(), vectors, 2)


def test_odd_vectors(spark):
    rng = random.Random(5)
    good = [[rng.uniform(-1, 1) for _ in range(3)] for _ in range(20)]
    odd = [None, [], [1.0, None, 2.0], [1.0, float("nan"), 2.0], [float("inf"), 1.0, 2.0], [1.0, 2.0]]
    rows = whitening.whiten_embeddings(made(spark, good + odd)).collect()
    assert {r.vec_id for r in rows} == set(range(20))
    for vectors in (odd[:5], [[1.0, 2.0]] * 5):
        assert whitening.whiten_embeddings(made(spark, vectors)).count() == 0
    assert whitening.whiten_embeddings(spark.createDataFrame([], VECTORS)).count() == 0
