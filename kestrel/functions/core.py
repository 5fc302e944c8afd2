"""Scalar and array expressions used across the library.

Each function takes and returns a ``Column``.  Numerical guards are part
of the expressions: softmax shifts by the maximum, logarithms of zero give
-Infinity instead of Spark's NULL, and NaN never counts as non-negative.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def keyed_uniform(tag: str, key, seed: int = 42) -> Column:
    """A repeatable uniform draw in [0, 1) for each key.

    The first 13 hex digits (52 bits) of ``md5('<seed>:<tag>:<key>')``
    divided by 2**52.  It depends only on the seed, the tag and the key,
    never on partitioning or task order, so reruns and retries agree.
    """
    k = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), _c(key).cast("string"))
    return F.conv(F.substring(F.md5(k), 1, 13), 16, 10).cast("bigint") / F.lit(float(2**52))


def is_finite(x) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    x = _c(x)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(INF))


def sigmoid(z) -> Column:
    """1 / (1 + e^-z); 0 or 1 at extreme scores, never an error."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_c(z)))


def sigmoid_derivative(p) -> Column:
    """sigma'(z) written from p = sigma(z): p (1 - p)."""
    p = _c(p)
    return p * (F.lit(1.0) - p)


def step(t) -> Column:
    """1.0 when t >= 0, else 0.0; NaN or NULL gives 0.0."""
    t = _c(t)
    return F.when(t.isNotNull() & ~F.isnan(t) & (t >= 0), F.lit(1.0)).otherwise(F.lit(0.0))


def xlogy(y, p) -> Column:
    """y * ln(p) with 0 * ln(anything) = 0 and ln(0) = -Infinity."""
    y, p = _c(y), _c(p)
    return (
        F.when(y == 0, F.lit(0.0))
        .when(p == 0, F.lit(-INF))
        .otherwise(y * F.log(p))
    )


def relu(v) -> Column:
    """Element-wise max(0, x) of an array; NaN stays NaN, -0.0 becomes 0.0."""
    return F.transform(
        _c(v),
        lambda x: F.when(x.isNull() | F.isnan(x) | (x > 0), x).otherwise(F.lit(0.0)),
    )


def once(value: Column, body) -> Column:
    """body(value), with value evaluated once per row rather than once per use or array element."""
    return F.transform(F.array(value), body)[0]


def softmax(v) -> Column:
    """Numerically stable softmax of an array: exp(x - max) / sum exp(x - max)."""
    v = _c(v)
    total = lambda e: F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x)
    scaled = lambda e: once(total(e), lambda s: F.transform(e, lambda x: x / s))
    return once(F.array_max(v), lambda m: once(F.transform(v, lambda x: F.exp(x - m)), scaled))


def log_softmax(v) -> Column:
    """x - max - ln(sum exp(x - max)) per element."""
    v = _c(v)
    lse = lambda m: F.log(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))
    return once(F.array_max(v), lambda m: once(lse(m), lambda s: F.transform(v, lambda x: x - m - s)))


def argmax(v, ties: str = "first") -> Column:
    """0-based index of the largest element; the first on ties, or the last."""
    v = _c(v)
    m = F.array_max(v)
    if ties == "first":
        return (F.array_position(v, m) - 1).cast("int")
    if ties == "last":
        return (F.size(v) - F.array_position(F.reverse(v), m)).cast("int")
    raise ValueError("ties must be 'first' or 'last'")


def dot(x, w) -> Column:
    """Inner product of two equal-length arrays."""
    return F.aggregate(
        F.zip_with(_c(x), _c(w), lambda a, b: a * b), F.lit(0.0), lambda acc, t: acc + t
    )
