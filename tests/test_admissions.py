import math

import pytest
from pyspark.sql import functions as F

from kestrel.operators import linear, rank
from kestrel.plans import admissions as A
from tests.oracle import assert_same, duck


@pytest.mark.parametrize(
    "job, sql",
    [
        (A.admissions_clean_load, A.ADMISSIONS_CLEAN_SQL),
        (A.one_hot_encode, A.ONE_HOT_ENCODE_SQL),
        (A.one_hot_decode, A.ONE_HOT_DECODE_SQL),
        (A.scale_constant, A.SCALE_CONSTANT_SQL),
        (A.assemble_features, A.ASSEMBLE_FEATURES_SQL),
        (A.train_test_split, A.TRAIN_TEST_SPLIT_SQL),
        (A.union_splits, A.UNION_SPLITS_SQL),
        (A.group_by_category, A.GROUP_BY_CATEGORY_SQL),
        (A.loss_gradient, A.LOSS_GRADIENT_SQL),
    ],
)
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_odd_tables(spark, odd):
    assert_same(A.admissions_clean_load(spark, odd), odd, A.ADMISSIONS_CLEAN_SQL)
    assert_same(A.union_splits(spark, odd), odd, A.UNION_SPLITS_SQL)


def test_clean_plus_quarantine_is_all_applicants(spark, sf001):
    from kestrel.sources import clean
    from kestrel.sources.tables import read_table

    a = read_table(spark, sf001, "applicants")
    checked = clean.admissions_checked(a)
    assert checked.count() == a.select("applicant_id").distinct().count()


def test_test_count_rule():
    assert rank.test_count(400, 0.25) == 100
    assert rank.test_count(10, 0.25) == 3
    assert rank.test_count(5, 0.0) == 1
    assert rank.test_count(5, 2.0) == 5
    assert rank.test_count(0, 0.25) == 0


def test_split_independent_of_partitioning(spark, sf001):
    a = A.train_test_split(spark, sf001).toPandas().sort_values("applicant_id").reset_index(drop=True)
    from kestrel.sources import clean
    from kestrel.sources.tables import read_table

    c = clean.admissions_clean(read_table(spark, sf001, "applicants").repartition(13))
    s, _, k = rank.exact_split(c, "applicant_id", 0.25, 42)
    b = s.select("applicant_id", "split").toPandas().sort_values("applicant_id").reset_index(drop=True)
    assert a.equals(b)
    assert (b.split == "test").sum() == k


def test_distributed_rank_many_buckets(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    out = rank.with_global_rank(
        df, rank.uniform_bucket(F.rand(3), 1) * 0 + (F.col("k") / 700).cast("long"), [F.col("k")], "r"
    )
    pdf = out.toPandas()
    assert (pdf.r == pdf.k).all()
    q = rank.with_quantile_bucket(df.withColumn("k", F.col("k") * 7 + 3), "k", 50, "_b")
    ranked = rank.with_global_rank(q, F.col("_b"), [F.col("k")], "r").toPandas()
    assert sorted(ranked.r) == list(range(5000))
    assert ((ranked.k - 3) // 7 == ranked.r).all()


def _numpy_fit(x, y, epochs, rate, delta):
    import numpy as np

    w = np.zeros(x.shape[1])
    losses = []
    for _ in range(epochs):
        p = 1 / (1 + np.exp(-(x @ w)))
        d = (p - y) if delta == "bce" else (p - y) * p * (1 - p)
        w = w - rate * (d @ x)
        p = 1 / (1 + np.exp(-(x @ w)))
        if delta == "bce":
            losses.append(float(np.mean(-(y * np.log(p) + (1 - y) * np.log(1 - p)))))
        else:
            losses.append(float(np.mean(0.5 * (p - y) ** 2)))
    return w, losses


@pytest.mark.parametrize("delta", ["bce", "mse"])
def test_fit_matches_numpy(spark, sf001, delta):
    import numpy as np

    job = A.logistic_fit_sum if delta == "bce" else A.logistic_fit_mse
    hist = job(spark, sf001, epochs=5).orderBy("epoch").toPandas()
    feats = duck(
        sf001,
        f"SELECT CAST(gre AS DOUBLE)/800 a, gpa/4 b, CAST(rank=1 AS DOUBLE) c, CAST(rank=2 AS DOUBLE) d,"
        f" CAST(rank=3 AS DOUBLE) e, CAST(rank=4 AS DOUBLE) f, 1.0 g, admit FROM ({A.ADMISSIONS_CLEAN_SQL})",
    )
    x = feats[list("abcdefg")].to_numpy()
    y = feats["admit"].to_numpy().astype(float)
    w, losses = _numpy_fit(x, y, 5, 0.15 / len(y), delta)
    assert np.allclose(hist["loss"].to_numpy(), losses, rtol=1e-9)
    assert np.allclose(np.array(hist["weights"].iloc[-1]), w, rtol=1e-9, atol=1e-15)


def test_custom_loss_equals_builtin(spark, sf001):

    a = A.custom_loss_fit(spark, sf001, loss=linear.bce_loss, delta=linear.bce_delta, epochs=3).toPandas()
    b = A.logistic_fit_sum(spark, sf001, epochs=3).toPandas()
    assert all(math.isclose(u, v, rel_tol=1e-12) for u, v in zip(a["loss"], b["loss"]))


def test_holdout_accuracy(spark, sf001, scratch):
    import glob

    r = A.admissions_holdout_accuracy(spark, sf001, epochs=10, out=scratch).collect()[0]
    n = duck(sf001, f"SELECT count(*) n FROM ({A.ADMISSIONS_CLEAN_SQL})")
    total = int(n.n[0])
    assert r.n_test == rank.test_count(total, 0.25)
    assert r.n_train == total - r.n_test
    assert r.accuracy == r.n_correct / r.n_test
    (run,) = glob.glob(scratch + "/admissions_holdout_accuracy/run-*")
    split = spark.read.parquet(run + "/split").toPandas()
    assert len(split) == total and split.applicant_id.is_unique
    assert (split.split == "test").sum() == r.n_test
    test_side = split[split.split == "test"]
    commoner = max((test_side.admit == 0).mean(), (test_side.admit == 1).mean())
    assert r.accuracy >= commoner - 0.02
    assert spark.read.parquet(run + "/weights").count() == 7


def test_diverged_fit_returns_its_losses(spark):
    rows = spark.createDataFrame([(1e308, 1), (-1e308, 1), (1e308, 0)], "x double, y int")
    fit = linear.fit_full_batch(rows, ["x"], "y", epochs=3, rate=1e10)
    assert len(fit.losses) == len(fit.weight_history) == 3 and not math.isfinite(fit.weights[0])


@pytest.mark.parametrize("labels, loss", [((1, 0), 0.0), ((0, 1), math.inf)])
def test_fit_keeps_infinite_loss(spark, labels, loss):
    # Made-up rows: a certain wrong answer makes the unguarded loss infinite.
    rows = spark.createDataFrame([(1.0, 0.0, labels[0]), (0.0, 1.0, labels[1])], "a double, b double, y int")
    fit = linear.fit_full_batch(rows, ["a", "b"], "y", epochs=1, rate=0.0, weights=[800.0, -800.0])
    assert fit.losses == [loss] and fit.weights == [800.0, -800.0]
