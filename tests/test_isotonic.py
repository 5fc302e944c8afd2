"""Calibrated probabilities per scoring run."""

import numpy as np
import pytest

from kestrel.operators.isotonic import calibration_steps
from kestrel.plans import scores as S
from tests.oracle import duck


def best_rising_values(n, n_pos):
    """For each place the highest, over starts up to it, of the lowest mean from there to an end at or after it."""
    n, n_pos = np.cumsum([0, *n]), np.cumsum([0, *n_pos])
    with np.errstate(divide="ignore", invalid="ignore"):
        means = (n_pos[None, 1:] - n_pos[:-1, None]) / (n[None, 1:] - n[:-1, None])
    lowest = np.minimum.accumulate(means[:, ::-1], axis=1)[:, ::-1]
    return [lowest[: i + 1, i].max() for i in range(len(means))]


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_recalibration(spark, request, scratch, table):
    folder = request.getfixturevalue(table)
    found = S.binary_recalibration(spark, folder, out=scratch).toPandas()
    scores = spark.read.parquet(scratch + "/binary_recalibration/*/scores").toPandas()
    valid = duck(folder, S.VALID_BINARY_SQL)
    assert sorted(scores.score_id) == sorted(valid.score_id) and len(valid) > 100
    assert set(found.run_id) == set(valid.run_id)
    for run, own in valid.groupby("run_id"):
        counts = own.groupby("prob").label.agg(["size", "sum"])
        want = dict(zip(counts.index, best_rising_values(counts["size"], counts["sum"])))
        got = scores[scores.run_id == run]
        assert np.allclose(got.calibrated, got.prob.map(want), rtol=1e-12, atol=0)
        levels = found[found.run_id == run].sort_values("level")
        assert levels.level.tolist() == list(range(1, len(levels) + 1)) and levels.calibrated.is_monotonic_increasing and levels.calibrated.is_unique
        by_level = got.groupby("calibrated").agg(low=("prob", "min"), high=("prob", "max"), n=("prob", "size"), n_pos=("label", "sum"))
        assert np.array_equal(levels[["prob_from", "prob_to", "n", "n_pos"]], by_level[["low", "high", "n", "n_pos"]])
        assert ((got.label - got.calibrated) ** 2).sum() <= ((got.label - got.prob) ** 2).sum() + 1e-9


def test_one_large_run_in_many_ranges(spark):
    rng = np.random.default_rng(1)
    n = rng.integers(1, 5, 400)
    n_pos = rng.binomial(n, np.linspace(0.2, 0.7, 400))
    rows = [(1, k / 400, int(a), int(b)) for k, (a, b) in enumerate(zip(n, n_pos))]
    counts = spark.createDataFrame(rows, "run_id long, prob double, n long, n_pos long")
    steps = calibration_steps(counts, ranges=7).orderBy("level").collect()
    got = [s.n_pos / s.n for s in steps for _, prob, *_ in rows if s.prob_from <= prob <= s.prob_to]
    assert np.allclose(got, best_rising_values(n, n_pos)) and len(steps) > 5
    assert calibration_steps(counts.limit(0)).count() == 0
