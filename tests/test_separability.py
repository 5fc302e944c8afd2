"""Lines between the classes of each dataset of points."""

import math

import numpy as np
import pytest

from kestrel.operators.separate import class_gaps, gap_between
from kestrel.plans import points as P
from tests.oracle import duck


def widest_strip(a, b):
    """The widest empty strip between two sets of points, negative if none is: its edges are square to a line
    between the sets, or run along a line between two points of one set."""
    a, b = np.array(a), np.array(b)
    across = (a[:, None] - b[None]).reshape(-1, 2)
    along = np.concatenate([(s[:, None] - s[None]).reshape(-1, 2) for s in (a, b)])
    normals = np.concatenate([across, along[:, ::-1] * [1, -1]])
    normals = normals[np.hypot(*normals.T) > 0]
    if not len(normals):
        return -1.0
    normals = normals / np.hypot(*normals.T)[:, None]
    p, q = normals @ a.T, normals @ b.T
    return max((p.min(axis=1) - q.max(axis=1)).max(), (q.min(axis=1) - p.max(axis=1)).max())


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_every_dataset(spark, request, table):
    folder = request.getfixturevalue(table)
    points = duck(folder, P.CLEAN_POINTS_SQL)
    found = P.points_separability(spark, folder).toPandas().set_index("dataset_id")
    assert sorted(found.index) == sorted(points.dataset_id.unique())
    compared = 0
    for dataset, own in points.groupby("dataset_id"):
        row = found.loc[dataset]
        assert (row.n, row.n_pos) == (len(own), own.t.sum())
        sides = [own[own.t == t][["x", "y"]].to_numpy() for t in (0, 1)]
        if not all(map(len, sides)):
            assert row.separable and math.isnan(row.gap)
        elif len(own) <= 150:
            width = widest_strip(*sides)
            assert row.separable == (width > 0) and row.gap == pytest.approx(max(width, 0), rel=1e-6, abs=1e-12)
            compared += row.separable
    assert compared > 3


@pytest.mark.parametrize(
    "a, b, gap",
    [
        ([(0, 0)], [(3, 4)], 5),
        ([(0, 0)], [(0, 0)], None),
        ([(0, 0), (1, 1)], [(2, 2), (3, 3)], math.sqrt(2)),
        ([(0, 0), (2, 2)], [(1, 1)], None),
        ([(0, 0), (2, 2)], [(0, 2), (2, 0)], None),
        ([(0, 0), (4, 0)], [(1, 1), (2, 3), (3, 1)], 1),
        ([(0, 0), (4, 0), (0, 4), (4, 4)], [(2, 2)], None),
        ([(0, 0), (4, 0), (0, 4)], [(4, 4)], math.sqrt(8)),
        ([(0, 0), (4, 0)], [(2, 0), (2, 5)], None),
        ([(0.0, 0.0), (0.3, 0.3)], [(0.1, math.nextafter(0.1, 1))], 0),  # above the line by the least step of a number
    ],
)
def test_touching_and_flat_classes(a, b, gap):
    for sides in ((a, b), (b, a)):
        found = gap_between(*([tuple(map(float, p)) for p in side] for side in sides))
        assert found is None if gap is None else found == pytest.approx(gap, abs=1e-15)


def test_random_classes_on_a_grid(spark):
    rng = np.random.default_rng(3)
    rows, want = [], {}
    for dataset in range(150):
        sides = [rng.integers(0, 5, (rng.integers(1, 5), 2)) / 10 + [shift, 0] for shift in (0, rng.integers(0, 4) / 10)]
        rows += [(dataset, t, *map(float, p)) for t, side in enumerate(sides) for p in side for _ in range(2)]
        want[dataset] = widest_strip(*sides)
    found = class_gaps(spark.createDataFrame(rows, "dataset_id long, t int, x double, y double")).collect()
    assert len(found) == 150 and 20 < sum(r.separable for r in found) < 130
    for r in found:
        assert r.gap == pytest.approx(max(want[r.dataset_id], 0), abs=1e-12)
