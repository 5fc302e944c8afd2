import math
import random

import pytest
from pyspark.sql import functions as F

from kestrel.operators import metrics as M
from kestrel.operators.rank import with_totals_before
from kestrel.plans import classes as C
from kestrel.plans import scores as S
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job, sql",
    [
        (S.bce_sum, S.BCE_SUM_SQL),
        (S.bce_mean_clamped, S.BCE_MEAN_CLAMPED_SQL),
        (S.bce_mean_raw, S.BCE_MEAN_RAW_SQL),
        (S.half_mse, S.HALF_MSE_SQL),
        (S.binary_accuracy, S.BINARY_ACCURACY_SQL),
        (S.binary_score_report, S.BINARY_SCORE_REPORT_SQL),
        (S.binary_threshold_tuning, S.BINARY_THRESHOLD_TUNING_SQL),
    ],
)
def test_binary_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize(
    "job, sql",
    [
        (C.softmax_probs, C.SOFTMAX_SQL),
        (C.log_softmax_probs, C.LOG_SOFTMAX_SQL),
        (C.relu_logits, C.RELU_SQL),
        (C.top_class, C.TOP_CLASS_SQL),
        (C.class_probabilities, C.CLASS_PROBABILITIES_SQL),
        (C.format_report, C.FORMAT_REPORT_SQL),
        (C.class_names, C.CLASS_NAMES_SQL),
        (C.nll_loss, C.NLL_LOSS_SQL),
        (C.multiclass_accuracy, C.MULTICLASS_ACCURACY_SQL),
        (C.class_score_report, C.CLASS_SCORE_REPORT_SQL),
        (C.confusion_matrix, C.CONFUSION_MATRIX_SQL),
        (C.confusion_intensity, C.CONFUSION_INTENSITY_SQL),
        (C.array_slice, C.ARRAY_SLICE_SQL),
        (C.array_update, C.ARRAY_UPDATE_SQL),
        (C.array_split, C.ARRAY_SPLIT_SQL),
        (C.array_stack, C.ARRAY_STACK_SQL),
        (C.array_concat, C.ARRAY_CONCAT_SQL),
    ],
)
def test_class_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize(
    "job, sql",
    [
        (S.binary_score_report, S.BINARY_SCORE_REPORT_SQL),
        (S.binary_threshold_tuning, S.BINARY_THRESHOLD_TUNING_SQL),
        (C.class_score_report, C.CLASS_SCORE_REPORT_SQL),
        (C.softmax_probs, C.SOFTMAX_SQL),
        (C.format_report, C.FORMAT_REPORT_SQL),
    ],
)
def test_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def _frame(spark, ys, ps):
    return spark.createDataFrame([(y, p) for y, p in zip(ys, ps)], "y int, p double")


def test_cross_entropy_literals(spark):
    a = _frame(spark, [1, 0, 1], [0.9, 0.1, 0.8]).agg(M.bce_sum("y", "p"), M.bce_sum_two_sums("y", "p")).first()
    assert math.isclose(a[0], 0.43386, abs_tol=1e-5) and math.isclose(a[0], a[1], rel_tol=1e-12)
    b = _frame(spark, [1, 0, 1, 1], [0.9, 0.1, 0.8, 0.95]).agg(M.bce_sum("y", "p")).first()[0]
    assert math.isclose(b, 0.485158, abs_tol=1e-6)
    c = _frame(spark, [1], [0.0]).agg(M.bce_sum("y", "p"), M.bce_mean_clamped("y", "p"), M.bce_mean_raw("y", "p")).first()
    assert math.isclose(c[0], 34.538776, abs_tol=1e-6)
    assert math.isclose(c[1], 23.025851, abs_tol=1e-6)
    assert c[2] == math.inf


def test_accuracy_at_half(spark):
    r = _frame(spark, [1, 0], [0.5, 0.5]).agg(M.accuracy("y", "p", True), M.accuracy("y", "p", False)).first()
    assert r[0] == 0.5 and r[1] == 0.5
    r = _frame(spark, [1], [0.5]).agg(M.accuracy("y", "p", True), M.accuracy("y", "p", False)).first()
    assert r[0] == 1.0 and r[1] == 0.0


def test_softmax_laws(spark):
    from kestrel.functions.core import softmax

    df = spark.createDataFrame([([900.0, 901.0, 902.0],), ([-1000.0, 0.0, 1000.0],), ([],)], "z array<double>")
    out = df.select(softmax("z").alias("p"), softmax(F.transform("z", lambda x: x + 5.0)).alias("q")).collect()
    want = [0.09003057, 0.24472847, 0.66524096]
    assert all(math.isclose(a, b, abs_tol=1e-8) for a, b in zip(out[0].p, want))
    for r in out[:2]:
        assert abs(sum(r.p) - 1) < 1e-10
        assert all(math.isclose(a, b, abs_tol=1e-12) for a, b in zip(r.p, r.q))
    assert out[2].p == []


def test_format_rounding_uses_exact_double(spark):
    from kestrel.functions.text import fixed

    df = spark.createDataFrame([(0.25,), (0.12345,), (0.00005,), (99.95,), (-0.05,)], "x double")
    got = [r[0] for r in df.select(fixed("x", 1)).collect()]
    assert got == ["0.3", "0.1", "0.0", "100.0", "-0.1"]
    got4 = [r[0] for r in df.select(fixed("x", 4)).collect()]
    assert got4[1] == "0.1235"  # 0.12345 is stored just above the half
    below = spark.createDataFrame([(2.675,)], "x double").select(fixed("x", 2)).first()[0]
    assert below == "2.67"  # 2.675 is stored just below the half


def test_confusion_counts_sum_to_valid_rows(spark, sf001):
    cm = C.confusion_matrix(spark, sf001).groupBy("model_id").agg(F.sum("n").alias("s"))
    acc = C.multiclass_accuracy(spark, sf001).select("model_id", "n")
    j = cm.join(acc, "model_id").collect()
    assert j and all(r.s == r.n for r in j)


def test_split_law(spark, sf001):
    d = C.array_split(spark, sf001).select(F.concat("head", "tail").alias("w"), "score_id")
    logs = spark.read.parquet(sf001 + "/class_score_logs.parquet").dropDuplicates(["score_id"])
    bad = d.join(logs, "score_id").where(~(F.col("w") == F.col("logits"))).count()
    assert bad == 0


BINARY_QUARANTINE_SQL = """
SELECT score_id, CASE WHEN label IS NULL THEN 'label is null' WHEN label NOT IN (0, 1) THEN 'label not 0 or 1'
  WHEN prob IS NULL THEN 'prob is null' WHEN isnan(prob) THEN 'prob is NaN' ELSE 'prob outside 0-1' END AS reason
FROM (SELECT DISTINCT * FROM binary_score_logs)
WHERE NOT (label IN (0, 1) AND prob IS NOT NULL AND NOT isnan(prob) AND prob BETWEEN 0 AND 1) IS TRUE
"""

CLASS_QUARANTINE_SQL = """
SELECT score_id, CASE WHEN logits IS NULL THEN 'logits missing' WHEN len(logits) <> 10 THEN 'logits not 10 elements'
  WHEN NOT list_bool_and(list_transform(logits, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
    THEN 'logits not finite'
  WHEN label IS NULL THEN 'label is null' ELSE 'label outside 0-9' END AS reason
FROM (SELECT DISTINCT * FROM class_score_logs)
WHERE NOT (logits IS NOT NULL AND len(logits) = 10
  AND list_bool_and(list_transform(logits, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
  AND label BETWEEN 0 AND 9) IS TRUE
"""


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job, name, sql",
    [(S.binary_score_report, "binary_score_report", BINARY_QUARANTINE_SQL), (C.class_score_report, "class_score_report", CLASS_QUARANTINE_SQL)],
)
def test_report_quarantine(spark, request, scratch, which, job, name, sql):
    import glob

    folder = request.getfixturevalue(which)
    job(spark, folder, out=scratch).count()
    (run,) = glob.glob(f"{scratch}/{name}/run-*")
    q = spark.read.parquet(run + "/quarantine")
    assert q.select("score_id").distinct().count() == q.count()
    assert_same(q.select("score_id", "reason"), folder, sql)


def test_thresholds_of_one_large_run(spark, scratch):
    r = random.Random(2)
    # Made up for the test: ties, a run of one class, and one run cut into many ranges.
    rows = [(k, 1 if k % 3 else 2, k, int(r.random() < 0.4), r.choice([0.0, 1.0, round(r.random(), 2), r.random()])) for k in range(3000)]
    rows += [(9000 + k, 3, k, 1, 0.5) for k in range(3)]
    table = spark.createDataFrame(rows, "score_id long, run_id long, example_id long, label int, prob double")
    table.write.parquet(scratch + "/binary_score_logs.parquet")
    found = {x.run_id: x for x in S.binary_threshold_tuning(spark, scratch).collect()}
    for run in (1, 2, 3):
        own = [(p, y) for _, k, _, y, p in rows if k == run]
        pos, neg = [p for p, y in own if y], [p for p, y in own if not y]
        right = {t: sum((p >= t) == (y == 1) for p, y in own) for t in {p for p, _ in own}}
        best = min(right, key=lambda t: (-right[t], t))
        assert (found[run].n, found[run].n_pos, found[run].threshold, found[run].n_correct) == (len(own), len(pos), best, right[best])
        auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / len(pos) / len(neg) if neg else None
        assert found[run].auc == (None if auc is None else pytest.approx(auc))


def test_totals_before_each_row(spark, scratch):
    rows = spark.range(5000).selectExpr("if(id % 5 = 0, 1, 2) k", "id * 7 % 5000 o", "id % 11 a")
    found = with_totals_before(rows, "k", "o", ["a"], scratch + "/ranges", ranges=7).toPandas().sort_values(["k", "o"])
    assert found.groupby("k").a.cumsum().sub(found.a).tolist() == found.before_a.tolist()
    assert spark.read.parquet(scratch + "/ranges").where("k = 2").select("_range").distinct().count() > 1
