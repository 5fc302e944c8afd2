"""Scores at given weights, the step function, array construction and seeded
random matrices: each against DuckDB SQL, plus literal edge cases."""

import math

import numpy as np
import pytest

from kestrel.functions import arrays as A
from kestrel.plans import admissions as AD
from kestrel.plans import matrices as X
from kestrel.plans import models as M
from kestrel.plans import points as P
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job, sql",
    [
        (AD.linear_score, AD.LINEAR_SCORE_SQL),
        (AD.sigmoid_scores, AD.SIGMOID_SQL),
        (P.step_output, P.STEP_SQL),
        (M.array_construct, M.ARRAY_CONSTRUCT_SQL),
        (X.random_matrix, X.RANDOM_MATRIX_SQL),
    ],
)
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize(
    "job, sql",
    [(P.step_output, P.STEP_SQL), (M.array_construct, M.ARRAY_CONSTRUCT_SQL), (X.random_matrix, X.RANDOM_MATRIX_SQL)],
)
def test_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_linear_score_checks_width(spark, sf0001):
    with pytest.raises(ValueError):
        AD.linear_score(spark, sf0001, weights=[1.0, 2.0])


def test_step_literals(spark):
    from kestrel.functions.core import step

    df = spark.createDataFrame([(0.0,), (-0.0,), (1e-300,), (-1e-300,), (float("nan"),), (None,), (float("inf"),)], "t double")
    assert [r[0] for r in df.select(step("t")).collect()] == [1.0, 1.0, 1.0, 0.0, 0.0, 0.0, 1.0]


def test_sigmoid_extremes(spark, sf0001):
    from kestrel.functions.core import sigmoid

    df = spark.createDataFrame([(-900.0,), (0.0,), (900.0,)], "z double")
    assert [r[0] for r in df.select(sigmoid("z")).collect()] == [0.0, 0.5, 1.0]
    r = AD.sigmoid_scores(spark, sf0001, weights=[0.0] * 7, bias=0.0).select("p", "dp").distinct().collect()
    assert [(x.p, x.dp) for x in r] == [(0.5, 0.25)]


def test_linspace_and_range_literals(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (5,)], "n int")
    got = {r.n: (r.l, r.r) for r in df.select("n", A.linspace(-1.0, 1.0, "n").alias("l"), A.index_range("n").alias("r")).collect()}
    assert got[0] == ([], [])
    assert got[1] == ([-1.0], [0])
    assert got[2] == ([-1.0, 1.0], [0, 1])
    assert got[5][1] == [0, 1, 2, 3, 4]
    assert np.allclose(got[5][0], np.linspace(-1.0, 1.0, 5)) and got[5][0][-1] == 1.0


def test_random_matrix_covers_cells_and_is_repeatable(spark, sf001):
    a = X.random_matrix(spark, sf001).toPandas()
    cells = spark.read.parquet(sf001 + "/matrix_cells.parquet").toPandas()
    assert len(a) == len(cells.drop_duplicates(["product_id", "side", "i", "j"]))
    assert a.uniform.between(-1.0, 1.0).all() and a.uniform.max() < 1.0
    # Held-out check of the draws: moments of many keyed normal draws.
    assert abs(a.normal.mean()) < 0.02 and abs(a.normal.std() - 1.0) < 0.02
    assert abs(a.uniform.mean()) < 0.02
    b = X.random_matrix(spark, sf001).repartition(3).toPandas()
    key = ["product_id", "side", "i", "j"]
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))
    c = X.random_matrix(spark, sf001, seed=7).toPandas()
    assert not np.allclose(a.sort_values(key).normal.values, c.sort_values(key).normal.values)
    assert math.isfinite(a.normal.abs().max())
