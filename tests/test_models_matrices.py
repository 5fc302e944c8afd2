import math

import pytest
from pyspark.sql import functions as F

from kestrel.plans import matrices as X
from kestrel.plans import models as M
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job, sql",
    [
        (M.model_scorecard, M.MODEL_SCORECARD_SQL),
        (M.pattern_classify, M.PATTERN_CLASSIFY_SQL),
        (M.decision_boundary, M.DECISION_BOUNDARY_SQL),
        (M.array_shape, M.ARRAY_SHAPE_SQL),
        (M.array_arithmetic, M.ARRAY_ARITHMETIC_SQL),
        (M.array_power, M.ARRAY_POWER_SQL),
        (M.array_broadcast, M.ARRAY_BROADCAST_SQL),
        (X.matrix_multiply, X.MATRIX_MULTIPLY_SQL),
        (X.matrix_transpose, X.MATRIX_TRANSPOSE_SQL),
        (X.axis_sum, X.AXIS_SUM_SQL),
    ],
)
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job, sql", [(M.model_scorecard, M.MODEL_SCORECARD_SQL), (X.matrix_multiply, X.MATRIX_MULTIPLY_SQL), (X.axis_sum, X.AXIS_SUM_SQL)])
def test_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_literals(spark):
    from kestrel.functions import arrays as A

    df = spark.createDataFrame([([10.0, 20.0, 30.0, 40.0],), ([],), ([0.0, -8.0, float("nan")],)], "w array<double>")
    r = df.select(A.divide_by_position("w").alias("d"), A.power("w", 1 / 3).alias("p"), A.repeat("w", 2).alias("r")).collect()
    assert r[0].d[0] == math.inf and r[0].d[1:3] == [20.0, 15.0] and math.isclose(r[0].d[3], 13.333333, rel_tol=1e-7)
    assert r[1].d == [] and r[1].r == [[], []]
    assert math.isnan(r[2].d[0]) and r[2].d[1] == -8.0 and math.isnan(r[2].d[2])
    assert math.isnan(r[2].p[1]) and math.isnan(r[2].p[2])
    cubes = spark.createDataFrame([([float(k) for k in range(10)],)], "w array<double>")
    filled = cubes.select(A.fill_strided(A.cube("w"), 0, 6, 2, 1000.0)).first()[0]
    assert filled == [1000, 1, 1000, 27, 1000, 125, 216, 343, 512, 729]


def test_scorecard_literal(spark, scratch):
    # A made-up model table for the literal case in the scorecard rules.
    spark.createDataFrame(
        [(1, "perceptron", [1.0, 1.0], -1.5, None)], "model_id long, family string, weights array<double>, bias double, created_at timestamp"
    ).write.parquet(scratch + "/candidate_models.parquet")
    r = M.model_scorecard(spark, scratch).first()
    assert r.scores == [-1.5, -0.5, -0.5, 0.5] and r.outputs == [0, 0, 0, 1] and r.wrong == 0
    assert M.pattern_classify(spark, scratch).first().pattern == "AND"


def test_axis_sum_literal(spark, scratch):
    cells = [(1, "left", i, j, float(v)) for i, row in enumerate([[1, 2, 3], [4, 5, 6]]) for j, v in enumerate(row)]
    spark.createDataFrame(cells, "product_id long, side string, i int, j int, value double").write.parquet(
        scratch + "/matrix_cells.parquet"
    )
    got = {(r["axis"], r["index"]): r["sum"] for r in X.axis_sum(spark, scratch).collect()}
    assert got == {("col", 0): 5, ("col", 1): 7, ("col", 2): 9, ("row", 0): 6, ("row", 1): 15, ("all", None): 21}


def test_transpose_twice_is_identity(spark, sf001):
    t = X.matrix_transpose(spark, sf001)
    tt = t.select("product_id", "side", F.col("j").alias("i"), F.col("i").alias("j"), "value").toPandas()
    orig = spark.read.parquet(sf001 + "/matrix_cells.parquet").dropDuplicates(["product_id", "side", "i", "j"])
    o = orig.select("product_id", "side", "i", "j", "value").toPandas()
    key = ["product_id", "side", "i", "j"]
    a = tt.sort_values(key).reset_index(drop=True)
    b = o.sort_values(key).reset_index(drop=True)
    assert a.equals(b)
