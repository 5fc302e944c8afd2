"""Loss and accuracy expressions over (label, probability) columns.

All are aggregate Columns, so they run as partial aggregates before the
shuffle on the grouping key: a run holding a large share of the rows costs
one partial row per task, never a skewed task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel.functions.core import xlogy

BCE_EPS = 1e-15
CLAMP_EPS = 1e-10


def _yp(y, p):
    y = F.col(y) if isinstance(y, str) else y
    p = F.col(p) if isinstance(p, str) else p
    return y.cast("double"), p.cast("double")


def bce_sum(y, p, eps: float = BCE_EPS) -> Column:
    """-sum(y ln(p + eps) + (1 - y) ln(1 - p + eps))."""
    y, p = _yp(y, p)
    return -F.sum(y * F.log(p + F.lit(eps)) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p + F.lit(eps)))


def bce_sum_two_sums(y, p, eps: float = BCE_EPS) -> Column:
    """The same loss as two separate sums: -(sum(y ln(p+eps)) + sum((1-y) ln(1-p+eps)))."""
    y, p = _yp(y, p)
    return -(F.sum(y * F.log(p + F.lit(eps))) + F.sum((F.lit(1.0) - y) * F.log(F.lit(1.0) - p + F.lit(eps))))


def bce_mean_clamped(y, p, eps: float = CLAMP_EPS) -> Column:
    """Mean cross-entropy with p clamped to [eps, 1 - eps]."""
    y, p = _yp(y, p)
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))
    return F.avg(-(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q)))


def bce_mean_raw(y, p) -> Column:
    """Mean cross-entropy with no guard: ln 0 = -Infinity, 0 ln 0 = 0."""
    y, p = _yp(y, p)
    return F.avg(-(xlogy(y, p) + xlogy(F.lit(1.0) - y, F.lit(1.0) - p)))


def half_mse(y, p) -> Column:
    y, p = _yp(y, p)
    return F.avg(F.lit(0.5) * (p - y) * (p - y))


def accuracy(y, p, inclusive: bool = True, threshold: float = 0.5) -> Column:
    """Share of rows whose thresholded probability equals the label."""
    y, p = _yp(y, p)
    pred = (p >= threshold) if inclusive else (p > threshold)
    return F.avg((pred.cast("double") == y).cast("double"))


def correct_count(y, p, inclusive: bool = True, threshold: float = 0.5) -> Column:
    y, p = _yp(y, p)
    pred = (p >= threshold) if inclusive else (p > threshold)
    return F.count_if(pred.cast("double") == y)
