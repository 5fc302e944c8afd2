"""Class names and fixed-decimal report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel.sources.clean import CLASS_NAMES


def class_name(label) -> Column:
    """Name of a class 0-9; anything else, NULL included, is 'Unknown'."""
    label = F.col(label) if isinstance(label, str) else label
    names = F.array(*[F.lit(n) for n in CLASS_NAMES])
    return F.when(label.between(0, len(CLASS_NAMES) - 1), F.element_at(names, label + 1)).otherwise(
        F.lit("Unknown")
    )


def rounded_units(x, decimals: int) -> Column:
    """round(x * 10^decimals) with halves away from zero, decided on the exact
    double rather than on its shortest decimal text.

    x * 10^d is split into the rounded product and its exact error (Dekker's
    product with a Veltkamp split), so a value like 0.12345 -- stored just
    below the half -- rounds down, as the exact binary value says.
    """
    x = F.col(x) if isinstance(x, str) else x
    a = F.abs(x)
    scale = F.lit(float(10**decimals))
    prod = a * scale
    c = F.lit(134217729.0) * a
    hi = c - (c - a)
    lo = a - hi
    err = (hi * scale - prod) + lo * scale
    fl = F.floor(prod)
    frac = prod - fl
    up = (frac > 0.5) | ((frac == 0.5) & (err >= 0))
    units = fl + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return F.when(x < 0, -units).otherwise(units).cast("long")


def fixed(x, decimals: int) -> Column:
    """x as text with exactly ``decimals`` decimals, rounded half away from zero."""
    u = rounded_units(x, decimals)
    if decimals == 0:
        return u.cast("string")
    d = 10**decimals
    sign = F.when(u < 0, F.lit("-")).otherwise(F.lit(""))
    au = F.abs(u)
    return F.concat(sign, (au / d).cast("long").cast("string"), F.lit("."), F.lpad((au % d).cast("string"), decimals, "0"))
