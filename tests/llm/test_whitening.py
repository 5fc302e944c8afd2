"""Whitened vectors against NumPy's eigenvectors, on rows made up for the test."""

import numpy as np
import pytest

from kestrel.llm import whitening


def expected(vectors: np.ndarray):
    """For each vector its squared distance from the sums, and its whitened place; the components' shares of the variance."""
    x = np.floor(256 * vectors).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    return n, ((n * x - sums) ** 2).sum(axis=1), (x - sums / n) @ directions / np.sqrt(values), values / np.trace(centred.T @ centred / n)


def test_components_match_numpy(spark):
    r = np.random.default_rng(3)
    good = r.normal(size=(200, 9)) * np.arange(1, 10) @ r.normal(size=(9, 9))
    good = np.concatenate([good, good[:70]])
    rows = [(k, v.tolist(), k) for k, v in enumerate(good)]
    odd = [None, [], [1.0] * 8, [None] + [1.0] * 8, [float("nan")] * 9, [float("inf")] + [0.0] * 8]
    table = spark.createDataFrame([*rows, *((900 + k, v, 0) for k, v in enumerate(odd))], "vec_id long, embedding array<double>, component int").repartition(4)
    found = whitening.whitened_vectors(table).collect()
    n, deviation, places, shares = expected(good)
    assert len(found) == 4 * len(good) and {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9
    got = np.zeros((len(good), 4))
    for r in found:
        assert r.row.component == r.row.vec_id and r.deviation == deviation[r.row.vec_id]
        assert r.explained == pytest.approx(shares[r.component - 1], rel=1e-10)
        got[r.row.vec_id, r.component - 1] = r.whitened
    for k in range(4):
        assert min(np.abs(got[:, k] - places[:, k]).max(), np.abs(got[:, k] + places[:, k]).max()) < 1e-9


def test_equal_deviations_are_found_as_often_as_they_occur():
    for values in ([5, 5, 5, 5, 5, 1], [9, 7, 7, 7, 7, 2, 1], [3, 0, 0, 0], [4, 4], [2, 1, 1, 0, 0, 0, 0]):
        q = np.linalg.qr(np.random.default_rng(len(values)).normal(size=(len(values),) * 2))[0]
        square = q @ np.diag(np.array(values, float) ** 2) @ q.T
        found, vectors = whitening.main_components(lambda v: square @ v, len(values), 4)
        want = [v for v in values if v][:4]
        assert np.allclose(found, want) and np.allclose(vectors @ vectors.T, np.eye(len(want)))
        assert np.allclose(square @ vectors.T, vectors.T * found**2)


def test_few_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whitened_vectors(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whitened_vectors(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], schema)).count() == 0
    found = whitening.whitened_vectors(spark.createDataFrame([(1, [0.5, 1.0]), (2, [1.5, 1.0]), (None, [1.5, 1.0])], schema)).collect()
    assert sorted((r.row.vec_id or 9, r.component, round(abs(r.whitened), 12), round(r.explained, 12)) for r in found) == [(1, 1, 1.0, 1.0), (2, 1, 1.0, 1.0), (9, 1, 1.0, 1.0)]


def test_sums_beyond_machine_precision_are_exact(spark):
    rows = [(k, [k * 1.1e6, 1.0]) for k in range(3)]
    found = whitening.whitened_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), components=1).collect()
    x = [int(k * 1.1e6 * 256) for k in range(3)]
    assert {r.row.vec_id: r.deviation for r in found} == {k: (3 * x[k] - sum(x)) ** 2 for k in range(3)}


def test_report_columns(spark, sf0001):
    found = whitening.whitened_embeddings(spark, sf0001)
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert found.count() == 4 * spark.read.parquet(f"{sf0001}/embeddings.parquet").count()
