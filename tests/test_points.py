import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import pointfit
from kestrel.plans import points as P
from tests.oracle import assert_same, duck


@pytest.mark.parametrize(
    "job, sql",
    [
        (P.points_clean_load, P.CLEAN_POINTS_SQL),
        (P.label_binarize, P.LABEL_BINARIZE_SQL),
        (P.class_filter, P.CLASS_FILTER_SQL),
        (P.feature_bounds, P.FEATURE_BOUNDS_SQL),
        (P.dataset_counts, P.DATASET_COUNTS_SQL),
        (P.perceptron_predict, P.PERCEPTRON_PREDICT_SQL),
        (P.logistic_predict, P.LOGISTIC_PREDICT_SQL),
    ],
)
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_odd_points(spark, odd):
    assert_same(P.points_clean_load(spark, odd), odd, P.CLEAN_POINTS_SQL)
    assert_same(P.dataset_counts(spark, odd), odd, P.DATASET_COUNTS_SQL)


def test_clean_plus_quarantine_is_distinct_points(spark, sf001):
    from kestrel.sources import clean

    raw = spark.read.parquet(sf001 + "/labeled_points.parquet")
    assert clean.points_checked(raw).count() == raw.select("point_id").distinct().count()


def _clean_pdf(folder):
    return duck(folder, P.CLEAN_POINTS_SQL + " ORDER BY dataset_id, seq")


def _brute_logistic(x, y, t, epochs, rate=0.1):
    wx = wy = b = 0.0
    hist = []
    for _ in range(epochs):
        p = 1 / (1 + np.exp(-(wx * x + wy * y + b)))
        q = np.clip(p, 1e-10, 1 - 1e-10)
        hist.append(float(np.mean(-(t * np.log(q) + (1 - t) * np.log(1 - q)))))
        g = np.where((p >= 1e-10) & (p <= 1 - 1e-10), p - t, 0.0)
        wx, wy, b = wx - rate * np.mean(g * x), wy - rate * np.mean(g * y), b - rate * np.mean(g)
    p = 1 / (1 + np.exp(-(wx * x + wy * y + b)))
    q = np.clip(p, 1e-10, 1 - 1e-10)
    loss = float(np.mean(-(t * np.log(q) + (1 - t) * np.log(1 - q))))
    acc = float(np.mean((p >= 0.5) == (t == 1)))
    return (wx, wy, b, loss, acc), hist


def test_logistic_fit_matches_brute_force(spark, sf0001):
    got = {r.dataset_id: r for r in P.points_logistic_fit(spark, sf0001, epochs=40).collect()}
    pdf = _clean_pdf(sf0001)
    assert len(got) == pdf.dataset_id.nunique()
    for d, g in pdf.groupby("dataset_id"):
        (wx, wy, b, loss, acc), _ = _brute_logistic(g.x.to_numpy(), g.y.to_numpy(), g.t.to_numpy().astype(float), 40)
        r = got[d]
        assert r.n_rows == len(g)
        for a, e in [(r.w_x, wx), (r.w_y, wy), (r.bias, b), (r.loss, loss), (r.accuracy, acc)]:
            assert math.isclose(a, e, rel_tol=1e-9, abs_tol=1e-12)


def test_logistic_large_path_equals_task_path(spark, sf0001):
    a = P.points_logistic_fit(spark, sf0001, epochs=6).orderBy("dataset_id").toPandas()
    b = P.points_logistic_fit(spark, sf0001, epochs=6, max_rows_in_task=40).orderBy("dataset_id").toPandas()
    assert a.dataset_id.tolist() == b.dataset_id.tolist()
    for c in ["w_x", "w_y", "bias", "loss", "accuracy"]:
        assert np.allclose(a[c], b[c], rtol=1e-10, atol=1e-14)


def test_logistic_large_datasets_take_one_job_per_epoch(spark, sf0001):
    points = spark.read.parquet(sf0001 + "/labeled_points.parquet").selectExpr("dataset_id", "x", "y", "int(label = 1) AS t").where("x + y < 1e300").dropna()

    def jobs(epochs):
        group = f"large-{epochs}"
        spark.sparkContext.setJobGroup(group, group)
        try:
            pointfit.logistic_history(points, epochs=epochs, max_rows_in_task=40)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(12) - jobs(2) == 10


def test_logistic_history_with_boundary_matches_brute_force(spark, sf0001):
    epochs = 12
    got = P.logistic_fit_mean(spark, sf0001, epochs=epochs).toPandas()
    pdf = _clean_pdf(sf0001)
    assert set(got.dataset_id) == set(pdf.dataset_id)
    for d, g in list(pdf.groupby("dataset_id"))[:5]:
        x, y, t = g.x.to_numpy(), g.y.to_numpy(), g.t.to_numpy().astype(float)
        sub = got[got.dataset_id == d].sort_values("epoch")
        assert sub.epoch.tolist() == list(range(epochs + 1))
        for e in range(epochs + 1):
            r = sub.iloc[e]
            (wx, wy, b, loss, acc), hist = _brute_logistic(x, y, t, min(e + 1, epochs))
            want_loss = hist[e] if e < epochs else loss
            for a, w in [(r.loss, want_loss), (r.accuracy, acc), (r.w_x, wx), (r.w_y, wy), (r.bias, b)]:
                assert math.isclose(a, w, rel_tol=1e-9, abs_tol=1e-12)
            if abs(wy) > 1e-10:
                assert math.isclose(r.slope, -wx / wy, rel_tol=1e-9) and math.isclose(r.intercept, -b / wy, rel_tol=1e-9)
            else:
                assert r.slope is None or math.isnan(r.slope)


def test_logistic_history_of_large_datasets(spark, sf0001):
    a, b = (P.logistic_fit_mean(spark, sf0001, epochs=6, max_rows_in_task=n).orderBy("dataset_id", "epoch").toPandas() for n in (1_000_000, 40))
    assert a.columns.tolist() == b.columns.tolist() and len(a) == len(b) > 0
    assert np.allclose(a.astype(float), b.astype(float), rtol=1e-9, atol=1e-12, equal_nan=True)


def test_loss_trend(spark, sf0001):
    tr = P.loss_trend(spark, sf0001, epochs=25).orderBy("dataset_id", "epoch").toPandas()
    pdf = _clean_pdf(sf0001)
    d, g = next(iter(pdf.groupby("dataset_id")))
    _, hist = _brute_logistic(g.x.to_numpy(), g.y.to_numpy(), g.t.to_numpy().astype(float), 25)
    sub = tr[tr.dataset_id == d]
    assert sub.epoch.tolist() == [0, 2, 4, 6, 8, 10, 12, 14, 16, 18, 20, 22, 24]
    assert np.allclose(sub.loss.to_numpy(), [hist[e] for e in sub.epoch], rtol=1e-9)
    assert sub.rising.iloc[0] is None or (isinstance(sub.rising.iloc[0], float) and math.isnan(sub.rising.iloc[0]))
    losses = sub.loss.tolist()
    assert [bool(v) for v in sub.rising.iloc[1:]] == [b > a for a, b in zip(losses, losses[1:])]


def test_loss_trend_of_large_datasets(spark, sf0001):
    a, b = (P.loss_trend(spark, sf0001, epochs=12, max_rows_in_task=n).orderBy("dataset_id", "epoch").toPandas() for n in (1_000_000, 40))
    assert a[["dataset_id", "epoch"]].equals(b[["dataset_id", "epoch"]]) and a.rising.isna().equals(b.rising.isna())
    assert np.allclose(a.loss, b.loss, rtol=1e-10)


def _brute_perceptron(rows, epochs, rate, w):
    wx, wy, b = w
    out = []
    for _ in range(epochs):
        m = 0
        for x, y, t in rows:
            pred = 1 if wx * x + wy * y + b >= 0 else 0
            err = t - pred
            if err != 0:
                m += 1
                wx, wy, b = wx + rate * err * x, wy + rate * err * y, b + rate * err
        out.append((wx, wy, b, m))
    return out


def test_perceptron_fit_matches_brute_force(spark, sf0001):
    got = P.points_perceptron_fit(spark, sf0001, epochs=5).toPandas()
    pdf = _clean_pdf(sf0001)
    for d, g in pdf.groupby("dataset_id"):
        want = _brute_perceptron(list(zip(g.x, g.y, g.t)), 5, 0.01, (0.0, 0.0, 0.0))
        sub = got[got.dataset_id == d].sort_values("epoch")
        assert sub.epoch.tolist() == [1, 2, 3, 4, 5]
        for (_, r), (wx, wy, b, m) in zip(sub.iterrows(), want):
            assert (r.w_x, r.w_y, r.bias, r.mistakes) == (wx, wy, b, m)
            if abs(wy) > 1e-10:
                assert r.slope == -wx / wy and r.intercept == -b / wy
            else:
                assert math.isnan(r.slope) or r.slope is None


def test_perceptron_chunk_chain_equals_task_path(spark, sf0001):
    a = P.points_perceptron_fit(spark, sf0001, epochs=3).orderBy("dataset_id", "epoch").toPandas()
    b = P.points_perceptron_fit(spark, sf0001, epochs=3, max_rows_in_task=30).orderBy("dataset_id", "epoch").toPandas()
    for c in ["dataset_id", "epoch", "w_x", "w_y", "bias", "mistakes"]:
        assert a[c].tolist() == b[c].tolist()


def test_perceptron_passes_end_with_the_last_mistake(spark):
    x, y, t = [0.5, -0.5, 0.25], [0.0, 0.0, 0.0], [True, False, True]
    *w, mistakes = pointfit.perceptron_pass(x, y, t, 0.0, 0.0, 0.0, 0.01)
    assert mistakes == 2 and np.allclose(w, (0.0075, 0.0, 0.0))
    points = spark.createDataFrame([(1, k, *p) for k, p in enumerate(zip(x, y, map(int, t)))], "dataset_id long, seq long, x double, y double, t int")
    found = pointfit.perceptron_history(points, epochs=4).orderBy("epoch").collect()
    assert [r.mistakes for r in found] == [2, 0, 0, 0] and len({(r.w_x, r.w_y, r.bias) for r in found}) == 1


def test_perceptron_step_literal(spark):
    df = spark.createDataFrame([(1, 1, 0.2, 0.0, 1), (1, 2, 0.9, 0.0, 0)], "dataset_id long, seq long, x double, y double, t int")
    r = pointfit.perceptron_one_pass(df, (0.5, 0.0, 0.5), 0.01).first()
    assert math.isclose(r.w_x, 0.491) and math.isclose(r.bias, 0.49) and r.mistakes == 1


def test_perceptron_step_job(spark, sf0001):
    got = {r.dataset_id: r for r in P.perceptron_step(spark, sf0001).collect()}
    pdf = _clean_pdf(sf0001)
    for d, g in pdf.groupby("dataset_id"):
        wx, wy, b, m = _brute_perceptron(list(zip(g.x, g.y, g.t)), 1, 0.01, (0.5, 0.5, 0.5))[0]
        r = got[d]
        assert (r.w_x, r.w_y, r.bias, r.mistakes) == (wx, wy, b, m)


def test_whole_groups_releases_complete_groups_only():
    import pandas as pd

    from kestrel.operators.pointfit import whole_groups

    keys = [1] * 7 + [2] + [3] * 30 + [4, 5, 5] + [6] * 3
    frame = pd.DataFrame({"k": keys, "v": range(len(keys))})
    batches = [frame.iloc[i : i + 4] for i in range(0, len(frame), 4)] + [frame.iloc[0:0]]
    out = list(whole_groups(iter(batches), "k", chunk_rows=5))
    seen = pd.concat(out)
    assert seen.v.tolist() == list(range(len(keys)))
    for f in out:
        # every group of a frame is complete, and a frame holds at most the
        # chunk plus one group (30 rows here) plus the batch that crossed it
        for k in f.k.unique():
            assert (f.k == k).sum() == keys.count(k)
        assert len(f) <= 5 + 30 + 4
    assert list(whole_groups(iter([]), "k")) == []


@pytest.mark.parametrize("max_rows_in_task", [1_000_000, 40])
def test_model_selection_matches_brute_force(spark, sf0001, scratch, max_rows_in_task):
    import glob

    epochs = 12
    got = P.points_model_selection(spark, sf0001, epochs=epochs, perceptron_epochs=3, out=scratch, max_rows_in_task=max_rows_in_task).toPandas()
    want, params = {}, {}
    for d, g in duck(sf0001, P.CLEAN_POINTS_SQL + " ORDER BY dataset_id, seq, point_id").groupby("dataset_id"):
        k = min(len(g), max(1, math.floor(len(g) * 0.25 + 0.5)))
        train, test = g.iloc[: len(g) - k], g.iloc[len(g) - k :]
        if not len(train):
            continue
        x, y, t = train.x.to_numpy(), train.y.to_numpy(), train.t.to_numpy(float)
        models = {f"logistic {rate}": _brute_logistic(x, y, t, epochs, rate)[0][:3] for rate in (0.01, 0.1, 1.0)}
        models["perceptron"] = _brute_perceptron(list(zip(x, y, t)), 3, 0.01, (0.0, 0.0, 0.0))[-1][:3]
        right = {name: int((((w[0] * test.x + w[1] * test.y + w[2]) >= 0) == (test.t == 1)).sum()) for name, w in models.items()}
        best = max(right, key=right.get)
        want |= {(d, name): (len(train), k, n, name == best) for name, n in right.items()}
        params[d] = (best, models[best])
    assert {(r.dataset_id, r.candidate): (r.n_train, r.n_test, r.n_correct, r.best) for r in got.itertuples()} == want
    (run,) = glob.glob(scratch + "/points_model_selection/run-*")
    stored = {r.dataset_id: (r.candidate, (r.w_x, r.w_y, r.bias)) for r in spark.read.parquet(run + "/models").collect()}
    assert stored.keys() == params.keys()
    assert all(stored[d][0] == name and np.allclose(stored[d][1], w) for d, (name, w) in params.items())
