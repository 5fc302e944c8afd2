"""Candidate-model jobs: score two-input linear models on the four Boolean
inputs, name the function each computes, draw their decision lines, and
check, transform and size new arrays by their weight vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import arrays as A
from kestrel.sources import clean
from kestrel.sources.tables import read_table

BOOLEAN_INPUTS = [(0, 0), (0, 1), (1, 0), (1, 1)]
TARGETS = {"AND": [0, 0, 0, 1], "OR": [0, 1, 1, 1]}
PATTERN_NAMES = {"0001": "AND", "0111": "OR", "1111": "all true", "0000": "all false"}


def _models(spark, folder) -> DataFrame:
    return read_table(spark, folder, "candidate_models")


def _usable(spark, folder) -> DataFrame:
    return clean.models_usable(_models(spark, folder))


USABLE_SQL = """
SELECT model_id, lower(trim(family)) AS family, weights, bias
FROM (SELECT DISTINCT * FROM candidate_models)
WHERE len(weights) = 2 AND bias IS NOT NULL
  AND list_bool_and(list_transform(weights, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
"""


def _scores_on_inputs():
    w0, w1 = F.col("weights")[0], F.col("weights")[1]
    return [w0 * F.lit(float(a)) + w1 * F.lit(float(b)) + F.col("bias") for a, b in BOOLEAN_INPUTS]


def _outputs(scores):
    return [F.when(s >= 0, F.lit(1)).otherwise(F.lit(0)) for s in scores]


def model_scorecard(spark: SparkSession, folder: str, target: str = "AND") -> DataFrame:
    """Per usable model: scores and outputs on (0,0), (0,1), (1,0), (1,1) and
    the number of outputs that differ from the target pattern."""
    want = TARGETS[target]
    s = _scores_on_inputs()
    o = _outputs(s)
    wrong = sum((oi != F.lit(t)).cast("int") for oi, t in zip(o, want))
    return _usable(spark, folder).select(
        "model_id", F.array(*s).alias("scores"), F.array(*o).alias("outputs"), wrong.cast("int").alias("wrong")
    )


_S = [f"weights[1] * {a}.0 + weights[2] * {b}.0 + bias" for a, b in BOOLEAN_INPUTS]
_O = [f"CAST({s} >= 0 AS INTEGER)" for s in _S]
MODEL_SCORECARD_SQL = f"""
SELECT model_id, [{', '.join(_S)}] AS scores, [{', '.join(_O)}] AS outputs,
  CAST(({_O[0]} <> 0)::INT + ({_O[1]} <> 0)::INT + ({_O[2]} <> 0)::INT + ({_O[3]} <> 1)::INT AS INTEGER) AS wrong
FROM ({USABLE_SQL})
"""


def pattern_classify(spark: SparkSession, folder: str) -> DataFrame:
    """AND, OR, all true, all false or custom, from the four outputs."""
    bits = F.concat(*[o.cast("string") for o in _outputs(_scores_on_inputs())])
    name = F.lit("custom")
    for k, v in PATTERN_NAMES.items():
        name = F.when(bits == k, F.lit(v)).otherwise(name)
    return _usable(spark, folder).select("model_id", "family", name.alias("pattern"))


PATTERN_CLASSIFY_SQL = f"""
SELECT model_id, family,
  CASE {' || '.join(f'CAST({o} AS VARCHAR)' for o in _O)}
    WHEN '0001' THEN 'AND' WHEN '0111' THEN 'OR' WHEN '1111' THEN 'all true' WHEN '0000' THEN 'all false'
    ELSE 'custom' END AS pattern
FROM ({USABLE_SQL})
"""


def decision_boundary(
    spark: SparkSession, folder: str, x_lo: float = 0.0, x_hi: float = 1.0, tol: float = 1e-10
) -> DataFrame:
    """slope = -w0/w1, intercept = -bias/w1 and the line at x_lo and x_hi;
    all NULL for a vertical line (|w1| <= tol)."""
    w0, w1 = F.col("weights")[0], F.col("weights")[1]
    ok = F.abs(w1) > F.lit(tol)
    slope = F.when(ok, -w0 / w1)
    icpt = F.when(ok, -F.col("bias") / w1)
    return _usable(spark, folder).select(
        "model_id",
        slope.alias("slope"),
        icpt.alias("intercept"),
        (slope * F.lit(float(x_lo)) + icpt).alias("y_lo"),
        (slope * F.lit(float(x_hi)) + icpt).alias("y_hi"),
    )


DECISION_BOUNDARY_SQL = f"""
WITH b AS (SELECT model_id,
  CASE WHEN abs(weights[2]) > 1e-10 THEN -weights[1] / weights[2] END AS slope,
  CASE WHEN abs(weights[2]) > 1e-10 THEN -bias / weights[2] END AS intercept FROM ({USABLE_SQL}))
SELECT model_id, slope, intercept, slope * 0.0 + intercept AS y_lo, slope * 1.0 + intercept AS y_hi FROM b
"""


def array_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Models per weight-vector length, with an emptiness flag."""
    d = clean.models_distinct(_models(spark, folder))
    return (
        d.groupBy(F.size("weights").cast("int").alias("length"))
        .agg(F.count(F.lit(1)).alias("n_models"))
        .withColumn("empty", F.col("length") == 0)
    )


ARRAY_SHAPE_SQL = """
SELECT CAST(len(weights) AS INTEGER) AS length, count(*) AS n_models, len(weights) = 0 AS empty
FROM (SELECT DISTINCT * FROM candidate_models) GROUP BY 1, 3
"""


def array_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """w + 1, w * w and w[k] / k with IEEE division."""
    d = clean.models_distinct(_models(spark, folder))
    return d.select(
        "model_id",
        A.plus_scalar("weights", 1.0).alias("plus_one"),
        A.times_self("weights").alias("squared"),
        A.divide_by_position("weights").alias("divided"),
    )


ARRAY_ARITHMETIC_SQL = """
SELECT model_id, list_transform(weights, lambda x: x + 1) AS plus_one,
  list_transform(weights, lambda x: x * x) AS squared,
  list_transform(weights, lambda x, i: CASE WHEN isnan(x) THEN 'nan'::DOUBLE WHEN i = 1 THEN
      CASE WHEN x > 0 THEN 'infinity'::DOUBLE WHEN x < 0 THEN '-infinity'::DOUBLE ELSE 'nan'::DOUBLE END
    ELSE x / (i - 1) END) AS divided
FROM (SELECT DISTINCT * FROM candidate_models)
"""


def array_power(spark: SparkSession, folder: str) -> DataFrame:
    """w^3 and the real power w^(1/3) (NaN for negative w)."""
    d = clean.models_distinct(_models(spark, folder))
    return d.select("model_id", A.cube("weights").alias("cubes"), A.power("weights", 1.0 / 3.0).alias("roots"))


ARRAY_POWER_SQL = """
SELECT model_id, list_transform(weights, lambda x: x * x * x) AS cubes,
  list_transform(weights, lambda x: CASE WHEN x < 0 THEN 'nan'::DOUBLE ELSE pow(x, 1.0 / 3.0) END) AS roots
FROM (SELECT DISTINCT * FROM candidate_models)
"""


def array_broadcast(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """n copies of each weight vector along a new leading axis."""
    d = clean.models_distinct(_models(spark, folder))
    return d.select("model_id", A.repeat("weights", n).alias("repeated"))


ARRAY_BROADCAST_SQL = """
SELECT model_id, [weights, weights, weights] AS repeated FROM (SELECT DISTINCT * FROM candidate_models)
"""


def array_construct(
    spark: SparkSession, folder: str, fill: float = 7.0, lo: float = 0.0, hi: float = 1.0
) -> DataFrame:
    """Arrays sized by each distinct model's weight vector (n elements):
    zeros, ones like the weights, a constant fill, n evenly spaced values
    from lo to hi inclusive (just lo when n = 1; the last is exactly hi),
    and the half-open range 0..n-1.  An empty weight vector gives empty
    arrays."""
    d = clean.models_distinct(_models(spark, folder))
    n = F.size("weights")
    return d.select(
        "model_id",
        n.cast("int").alias("n"),
        A.constant_like("weights", 0.0).alias("zeros"),
        A.constant_like("weights", 1.0).alias("ones"),
        A.constant_like("weights", fill).alias("filled"),
        A.linspace(lo, hi, n).alias("linspace"),
        A.index_range(n).alias("range"),
    )


ARRAY_CONSTRUCT_SQL = """
SELECT model_id, CAST(n AS INTEGER) AS n,
  list_transform(weights, lambda x: 0.0) AS zeros,
  list_transform(weights, lambda x: 1.0) AS ones,
  list_transform(weights, lambda x: 7.0) AS filled,
  list_transform(range(n), lambda i: CASE WHEN n > 1 AND i = n - 1 THEN 1.0
                                     ELSE 0.0 + i * (CASE WHEN n > 1 THEN (1.0 - 0.0) / (n - 1) ELSE 0.0 END) END) AS linspace,
  range(n) AS range
FROM (SELECT model_id, weights, len(weights) AS n FROM (SELECT DISTINCT * FROM candidate_models))
"""
