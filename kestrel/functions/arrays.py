"""Array functions over array columns: element-wise arithmetic, powers,
slicing, strided updates, stacking, concatenation, splitting, repetition
and row-major reshaping.  Each is one native expression per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel.functions.core import once

INF = float("inf")


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def ieee_divide(a: Column, b: Column) -> Column:
    """a / b with IEEE results: +-Infinity for nonzero/0 and NaN for 0/0 or
    NaN, where Spark's division would raise or give NULL."""
    nan = F.lit(float("nan"))
    return (
        F.when(F.isnan(a) | F.isnan(b), nan)
        .when(b != 0, a / b)
        .when(a == 0, nan)
        .when(a > 0, F.lit(INF))
        .otherwise(F.lit(-INF))
    )


def plus_scalar(v, k: float) -> Column:
    return F.transform(_c(v), lambda x: x + F.lit(float(k)))


def times_self(v) -> Column:
    return F.transform(_c(v), lambda x: x * x)


def divide_by_position(v) -> Column:
    """v[k] / k for k = 0..L-1 with IEEE division."""
    return F.transform(_c(v), lambda x, i: ieee_divide(x, i.cast("double")))


def power(v, k: float) -> Column:
    """Element-wise real power; a negative base with a fractional exponent is NaN."""
    return F.transform(_c(v), lambda x: F.pow(x, F.lit(float(k))))


def cube(v) -> Column:
    return F.transform(_c(v), lambda x: x * x * x)


def element_at0(v, index: int) -> Column:
    """Element at a 0-based index; NULL when the array is shorter."""
    return F.try_element_at(_c(v), F.lit(index + 1))


def slice0(v, lo: int, hi: int) -> Column:
    """Half-open slice [lo, hi) truncated to the array's end, possibly empty."""
    v = _c(v)
    return F.filter(v, lambda x, i: (i >= lo) & (i < hi))


def fill_strided(v, start: int, stop: int, step: int, value: float) -> Column:
    """Positions start, start+step, ... below stop (those that exist) set to value."""
    return F.transform(
        _c(v),
        lambda x, i: F.when(
            (i >= start) & (i < stop) & (((i - F.lit(start)) % F.lit(step)) == 0), F.lit(float(value))
        ).otherwise(x),
    )


def add_at(v, index: int, value: float) -> Column:
    """Add value to the element at a 0-based index if it exists."""
    return F.transform(_c(v), lambda x, i: F.when(i == index, x + F.lit(float(value))).otherwise(x))


def stack_axis0(a, b) -> Column:
    """[a, b]: two equal-length arrays stacked on a new leading axis."""
    return F.array(_c(a), _c(b))


def stack_axis1(a, b) -> Column:
    """[[a_k, b_k] for k]: stacked on a new trailing axis."""
    return F.zip_with(_c(a), _c(b), lambda x, y: F.array(x, y))


def concat(a, b) -> Column:
    return F.concat(_c(a), _c(b))


def split_head(v, pos: int) -> Column:
    return F.slice(_c(v), 1, pos) if pos > 0 else F.filter(_c(v), lambda x: F.lit(False))


def split_tail(v, pos: int) -> Column:
    return F.filter(_c(v), lambda x, i: i >= pos)


def repeat(v, n: int) -> Column:
    """n copies of the array along a new leading axis."""
    return F.array_repeat(_c(v), n)


def bytes_to_ints(b) -> Column:
    """Unsigned byte values of a binary column, in byte order."""
    b = _c(b)
    n = F.length(b)
    return F.when(n == 0, F.array().cast("array<int>")).otherwise(
        F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: F.conv(F.hex(F.substring(b, i + 1, F.lit(1))), 16, 10).cast("int"),
        )
    )


def reshape_rows(v, rows: int, cols: int) -> Column:
    """Row-major reshape of a flat array into rows x cols."""
    return once(_c(v), lambda v: F.transform(F.sequence(F.lit(0), F.lit(rows - 1)), lambda r: F.slice(v, r * cols + 1, cols)))


def constant_like(v, value: float) -> Column:
    """An array of the same length as ``v`` with every element ``value``."""
    return F.transform(_c(v), lambda x: F.lit(float(value)))


def index_range(n) -> Column:
    """The half-open range [0, n) as an array of longs; empty when n <= 0."""
    n = _c(n).cast("long")
    return F.when(n > 0, F.sequence(F.lit(0).cast("long"), n - 1)).otherwise(F.array().cast("array<bigint>"))


def linspace(lo: float, hi: float, n) -> Column:
    """n evenly spaced doubles from lo to hi inclusive: lo + i (hi - lo) / (n - 1),
    with the last element exactly hi; [lo] when n = 1, empty when n <= 0."""
    n = _c(n).cast("long")
    step = F.when(n > 1, (F.lit(float(hi)) - F.lit(float(lo))) / (n - 1).cast("double")).otherwise(F.lit(0.0))
    return F.transform(
        index_range(n),
        lambda i: F.when((n > 1) & (i == n - 1), F.lit(float(hi))).otherwise(F.lit(float(lo)) + i.cast("double") * step),
    )
