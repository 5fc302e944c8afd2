"""Encoding, scaling and feature assembly of admissions rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANKS = (1, 2, 3, 4)
GRE_SCALE = 800.0
GPA_SCALE = 4.0
FEATURES = ["x_gre", "x_gpa", "x_r1", "x_r2", "x_r3", "x_r4", "x_bias"]


def one_hot(col: str, values=RANKS, prefix: str = "r") -> list[Column]:
    """One indicator per value of a fixed domain, none dropped.

    A value outside the domain gives all zeros; NULL gives NULLs.
    """
    return [(F.col(col) == F.lit(v)).cast("int").alias(f"{prefix}{v}") for v in values]


def one_hot_decode(indicators: list[str]) -> Column:
    """1-based position of the first indicator equal to 1, else 0 (NULL when
    the indicators are NULL)."""
    arr = F.array(*[F.col(c) for c in indicators])
    return F.when(F.col(indicators[0]).isNull(), F.lit(None).cast("int")).otherwise(
        F.array_position(arr, 1).cast("int")
    )


def rank_bucket(col: str = "rank", values=RANKS) -> Column:
    """The rank when it is in the domain, else 0."""
    return F.when(F.col(col).isin(*values), F.col(col)).otherwise(F.lit(0)).cast("int")


def scaled(col: str, scale: float) -> Column:
    """Division by a fixed constant; nothing is fitted or clipped."""
    return F.col(col).cast("double") / F.lit(float(scale))


def with_feature_columns(df: DataFrame) -> DataFrame:
    """Seven unrolled feature columns: gre/800, gpa/4, r1..r4 and a constant 1.

    Unrolled scalar columns keep the training expressions inside
    whole-stage code generation.
    """
    return df.select(
        "*",
        scaled("gre", GRE_SCALE).alias("x_gre"),
        scaled("gpa", GPA_SCALE).alias("x_gpa"),
        *[(F.col("rank") == F.lit(v)).cast("double").alias(f"x_r{v}") for v in RANKS],
        F.lit(1.0).alias("x_bias"),
    )


def assemble(df: DataFrame) -> DataFrame:
    """Feature vector [gre/800, gpa/4, r1, r2, r3, r4, 1.0] beside the label."""
    f = with_feature_columns(df)
    return f.select(
        "applicant_id",
        F.array(*[F.col(c) for c in FEATURES]).alias("features"),
        F.col("admit").alias("label"),
    )
