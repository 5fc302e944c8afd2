"""Property tests of the shared building blocks on generated inputs."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.functions.core import argmax, log_softmax, softmax
from kestrel.operators import rank

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(
    keys=st.lists(st.integers(-10**12, 10**12), unique=True, max_size=80),
    buckets=st.integers(1, 9),
    parts=st.integers(1, 5),
)
def test_bucketed_rank_equals_sorted_position(spark, keys, buckets, parts):
    df = spark.createDataFrame([(k,) for k in keys], "key long").repartition(parts)
    if keys:
        b = rank.with_quantile_bucket(df, "key", buckets, "_kb")
    else:
        b = df.withColumn("_kb", F.lit(0).cast("long"))
    got = {r.key: r.pos for r in rank.with_global_rank(b, F.col("_kb"), [F.col("key")], "pos").collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


@SETTINGS
@given(rows=st.lists(st.lists(st.integers(-3, 3), min_size=1, max_size=10), min_size=1, max_size=20))
def test_argmax_ties_first_and_last(spark, rows):
    df = spark.createDataFrame([(i, [float(v) for v in r]) for i, r in enumerate(rows)], "i int, v array<double>")
    got = {r.i: (r.first, r.last) for r in df.select("i", argmax("v").alias("first"), argmax("v", ties="last").alias("last")).collect()}
    for i, r in enumerate(rows):
        a = np.asarray(r)
        assert got[i] == (int(np.argmax(a)), len(a) - 1 - int(np.argmax(a[::-1])))


@SETTINGS
@given(
    rows=st.lists(
        st.lists(st.floats(-700, 700, allow_nan=False, allow_infinity=False), min_size=1, max_size=10),
        min_size=1,
        max_size=15,
    ),
    shift=st.floats(-300, 300, allow_nan=False, allow_infinity=False),
)
def test_softmax_sums_to_one_ignores_shifts_and_matches_its_log(spark, rows, shift):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i int, v array<double>")
    shifted = F.transform("v", lambda x: x + F.lit(shift))
    out = df.select("i", softmax("v").alias("p"), softmax(shifted).alias("q"), log_softmax("v").alias("lp")).collect()
    for r in out:
        p, q, lp = np.asarray(r.p), np.asarray(r.q), np.asarray(r.lp)
        assert abs(p.sum() - 1.0) < 1e-10
        assert np.allclose(p, q, rtol=1e-9, atol=1e-12)
        assert np.allclose(np.exp(lp), p, rtol=1e-9, atol=1e-300)
