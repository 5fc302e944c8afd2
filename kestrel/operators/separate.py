"""Whether a line separates the two classes of each dataset of points, and how wide the gap between them is.

Only the corners of each class's convex hull matter.  Tasks drop all points
that can't be corners, first where the points are read and then in parts of
a dataset, so that its last task gets few points however large it is.  The
answer itself is worked out in whole numbers, as points that touch a line must
not be taken for points beside it.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import ship_package

CORNERS = "dataset_id long, t int, x double, y double"
ROUNDING = 1e-15  # more than the relative error of a difference of two products of differences


def _half(points: list[tuple], rounding: float) -> list[tuple]:
    """The lower hull of points in order of x and y, from left to right.

    A point goes when it lies on or above the line between its neighbours,
    with ``rounding`` only when it lies above it beyond all errors.
    """
    hull: list[tuple] = []
    for x, y in points:
        while len(hull) > 1:
            (ax, ay), (bx, by) = hull[-2:]
            below, above = (bx - ax) * (y - ay), (by - ay) * (x - ax)
            slack = rounding * (abs(below) + abs(above))
            if not (above - below > slack if rounding else above >= below):
                break
            hull.pop()
        hull.append((x, y))
    return hull


def hull(points: set[tuple], rounding: float = 0) -> list[tuple]:
    """The corners of the convex hull in counter-clockwise order; with ``rounding`` also points very near its edges."""
    ordered = sorted(points)
    lower = _half(ordered, rounding)
    upper = [(-x, -y) for x, y in _half([(-x, -y) for x, y in reversed(ordered)], rounding)]
    return lower[:-1] + upper[:-1] or ordered


def drop_inner_points(batches: Iterator[pd.DataFrame], held: int = 200_000) -> Iterator[pd.DataFrame]:
    """The points of a partition without those inside the hull of their dataset and class.

    When more than ``held`` points are left in memory, they are passed on.
    """
    corners: dict[tuple, set] = {}

    def frame() -> pd.DataFrame:
        return pd.DataFrame([(*key, x, y) for key, points in corners.items() for x, y in points], columns=["dataset_id", "t", "x", "y"])

    for batch in batches:
        new: dict[tuple, set] = {}
        for dataset, t, x, y in zip(*(batch[c].tolist() for c in ("dataset_id", "t", "x", "y"))):
            new.setdefault((dataset, t), set()).add((x, y))
        for key, points in new.items():
            corners[key] = set(hull(points | corners.get(key, set()), ROUNDING))
        if sum(map(len, corners.values())) > held:
            yield frame()
            corners = {}
    if corners:
        yield frame()


def _whole(points: list[tuple], scale: int) -> set[tuple]:
    return {tuple(int(Fraction(v) * scale) for v in point) for point in points}


def _apart(a: list[tuple], b: list[tuple]) -> bool:
    """Whether two convex polygons, segments or points have no point in common.

    If so, a line along one of their edges, or across it where both are
    flat, has them strictly on its two sides.
    """
    edges = {(q[0] - p[0], q[1] - p[1]) for own in (a, b) for p, q in zip(own, own[1:] + own[:1])} - {(0, 0)}
    p, q = np.array(a, dtype=object), np.array(b, dtype=object)
    for x, y in edges or {(b[0][0] - a[0][0], b[0][1] - a[0][1])}:
        for axis in ((-y, x), (x, y)):
            along_a, along_b = p[:, 0] * axis[0] + p[:, 1] * axis[1], q[:, 0] * axis[0] + q[:, 1] * axis[1]
            if along_a.max() < along_b.min() or along_b.max() < along_a.min():
                return True
    return False


def _distance(a: np.ndarray, b: np.ndarray) -> float:
    """The least distance of a corner of ``a`` from an edge of ``b``."""
    start, edge = b, np.roll(b, -1, axis=0) - b
    length = np.maximum((edge**2).sum(axis=1), np.finfo(float).tiny)
    best = np.inf
    for corner in a:
        away = corner - start
        along = np.clip((away * edge).sum(axis=1) / length, 0, 1)
        best = min(best, np.hypot(*(away - along[:, None] * edge).T).min())
    return float(best)


def gap_between(positives: list[tuple], negatives: list[tuple]) -> float | None:
    """The width of the gap between two sets of points, None if no line separates them."""
    scale = max(Fraction(v).denominator for point in positives + negatives for v in point)
    a, b = hull(_whole(positives, scale)), hull(_whole(negatives, scale))
    if not _apart(a, b):
        return None
    p, q = (np.array([[float(Fraction(v, scale)) for v in point] for point in own]) for own in (a, b))
    return min(_distance(p, q), _distance(q, p))


def _gap(corners: pd.DataFrame) -> pd.DataFrame:
    positives, negatives = (list(zip(own["x"].tolist(), own["y"].tolist())) for own in (corners[corners["t"] == 1], corners[corners["t"] != 1]))
    one_class = not positives or not negatives
    gap = None if one_class else gap_between(positives, negatives)
    width = np.nan if one_class else gap or 0.0
    return pd.DataFrame({"dataset_id": corners["dataset_id"].iloc[:1], "separable": one_class or gap is not None, "gap": width})


def class_gaps(points: DataFrame, parts: int = 64) -> DataFrame:
    """Per dataset whether a line separates the points of t = 1 from the others, and the width of the gap.

    ``points`` has dataset_id, t, x and y; repeated rows don't matter.  The
    gap is 0 where the classes can't be separated and NULL with one class only.
    """
    ship_package(points.sparkSession)
    first = points.select("dataset_id", "t", "x", "y").mapInPandas(drop_inner_points, CORNERS)
    second = first.repartition("dataset_id", F.pmod(F.xxhash64("x", "y"), F.lit(parts))).mapInPandas(drop_inner_points, CORNERS)
    return second.groupBy("dataset_id").applyInPandas(_gap, "dataset_id long, separable boolean, gap double")
