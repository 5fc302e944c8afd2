"""Labelled-point jobs: load and clean points, binarize labels, filter
classes, count and bound each dataset, score given linear and step models, and fit
one logistic model and one perceptron per dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.core import step
from kestrel.operators import linear, pointfit, pointselect
from kestrel.operators.separate import class_gaps
from kestrel.session import run_folder
from kestrel.sources import clean
from kestrel.sources.tables import read_table


def _raw(spark, folder) -> DataFrame:
    return read_table(spark, folder, "labeled_points")


def _clean(spark, folder) -> DataFrame:
    return clean.points_clean(_raw(spark, folder))


def _stored_clean(spark, folder, base) -> DataFrame:
    """The clean points written once under ``base`` and read back.

    A fit reads its points several times (dataset sizes, the split into
    bounded and large datasets, the fit itself); reading a written table
    runs the de-duplication shuffle once and means a lost executor never
    recomputes it.
    """
    _clean(spark, folder).select("dataset_id", "seq", "x", "y", "t").write.parquet(base + "/points")
    return spark.read.parquet(base + "/points")


CLEAN_POINTS_SQL = """
SELECT point_id, dataset_id, seq, x, y, CAST(label = 1 AS INTEGER) AS t
FROM (SELECT DISTINCT * FROM labeled_points)
WHERE x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)
  AND y IS NOT NULL AND NOT isnan(y) AND NOT isinf(y) AND label IS NOT NULL
"""


def points_clean_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the clean points table and the quarantine; return the clean table."""
    checked = clean.points_checked(_raw(spark, folder)).persist()
    base = run_folder(spark, "points_clean_load", out)
    try:
        checked.where(F.col("reason").isNull()).select("point_id", "dataset_id", "seq", "x", "y", "t").write.parquet(
            base + "/clean"
        )
        checked.where(F.col("reason").isNotNull()).write.parquet(base + "/quarantine")
    finally:
        checked.unpersist()
    return spark.read.parquet(base + "/clean")


def label_binarize(spark: SparkSession, folder: str) -> DataFrame:
    """target = 1.0 for label 1, 0.0 for any other label, NULL for NULL."""
    d = clean.distinct_by_key(_raw(spark, folder), ["point_id"])
    return d.select("point_id", "label", (F.col("label") == 1).cast("double").alias("target"))


LABEL_BINARIZE_SQL = """
SELECT point_id, label, CAST(label = 1 AS DOUBLE) AS target FROM (SELECT DISTINCT * FROM labeled_points)
"""


def class_filter(spark: SparkSession, folder: str, cls: str = "positive") -> DataFrame:
    """Feature pairs of one class: 'positive' (t = 1) or 'negative' (t = 0)."""
    if cls not in ("positive", "negative"):
        raise ValueError("cls must be 'positive' or 'negative'")
    want = 1 if cls == "positive" else 0
    return _clean(spark, folder).where(F.col("t") == want).select("point_id", "dataset_id", "x", "y")


CLASS_FILTER_SQL = f"SELECT point_id, dataset_id, x, y FROM ({CLEAN_POINTS_SQL}) WHERE t = 1"


def feature_bounds(spark: SparkSession, folder: str, mode: str = "range") -> DataFrame:
    """Padded min and max of x and y per dataset.

    Padding is 0.1 * (max - min) ('range'), 0.1 * max(max - min, 0.1)
    ('floor') or 0.5 ('fixed').
    """
    c = _clean(spark, folder)
    m = c.groupBy("dataset_id").agg(
        F.min("x").alias("x_min"), F.max("x").alias("x_max"), F.min("y").alias("y_min"), F.max("y").alias("y_max")
    )

    def pad(lo, hi):
        r = F.col(hi) - F.col(lo)
        if mode == "range":
            return F.lit(0.1) * r
        if mode == "floor":
            return F.lit(0.1) * F.greatest(r, F.lit(0.1))
        if mode == "fixed":
            return F.lit(0.5)
        raise ValueError("mode must be 'range', 'floor' or 'fixed'")

    return m.select(
        "dataset_id",
        (F.col("x_min") - pad("x_min", "x_max")).alias("x_lo"),
        (F.col("x_max") + pad("x_min", "x_max")).alias("x_hi"),
        (F.col("y_min") - pad("y_min", "y_max")).alias("y_lo"),
        (F.col("y_max") + pad("y_min", "y_max")).alias("y_hi"),
    )


FEATURE_BOUNDS_SQL = f"""
WITH m AS (SELECT dataset_id, min(x) a, max(x) b, min(y) c, max(y) d FROM ({CLEAN_POINTS_SQL}) GROUP BY dataset_id)
SELECT dataset_id, a - 0.1 * (b - a) AS x_lo, b + 0.1 * (b - a) AS x_hi,
  c - 0.1 * (d - c) AS y_lo, d + 0.1 * (d - c) AS y_hi FROM m
"""


def dataset_counts(spark: SparkSession, folder: str, batch_size: int = 64) -> DataFrame:
    """Rows, positives, negatives, features (2) and batches of ``batch_size`` per dataset."""
    c = _clean(spark, folder)
    return c.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("t") == 1).alias("n_pos"),
        F.count_if(F.col("t") == 0).alias("n_neg"),
    ).select(
        "dataset_id",
        "n_rows",
        "n_pos",
        "n_neg",
        F.lit(2).cast("int").alias("n_features"),
        F.ceil(F.col("n_rows") / F.lit(batch_size)).cast("bigint").alias("n_batches"),
    )


DATASET_COUNTS_SQL = f"""
SELECT dataset_id, count(*) AS n_rows, count(*) FILTER (WHERE t = 1) AS n_pos, count(*) FILTER (WHERE t = 0) AS n_neg,
  CAST(2 AS INTEGER) AS n_features, CAST(ceil(count(*) / 64.0) AS BIGINT) AS n_batches
FROM ({CLEAN_POINTS_SQL}) GROUP BY dataset_id
"""


def perceptron_predict(
    spark: SparkSession, folder: str, w_x: float = 1.0, w_y: float = 1.0, b: float = -1.0
) -> DataFrame:
    """score = w_x x + w_y y + b, pred = step(score), correct = (pred = t)."""
    s = linear.perceptron_scores(_clean(spark, folder), w_x, w_y, b)
    return s.select("point_id", "score", "pred", (F.col("pred") == F.col("t")).alias("correct"))


PERCEPTRON_PREDICT_SQL = f"""
SELECT point_id, score, CAST(score >= 0 AS INTEGER) AS pred, CAST(score >= 0 AS INTEGER) = t AS correct
FROM (SELECT point_id, t, 1.0 * x + 1.0 * y + -1.0 AS score FROM ({CLEAN_POINTS_SQL}))
"""


def logistic_predict(
    spark: SparkSession, folder: str, w_x: float = 1.0, w_y: float = 1.0, b: float = -1.0
) -> DataFrame:
    """p = sigmoid(w_x x + w_y y + b), dp = p (1 - p), pred = (p >= 0.5)."""
    s = linear.logistic_scores(_clean(spark, folder), w_x, w_y, b)
    return s.select("point_id", "p", "dp", "pred")


LOGISTIC_PREDICT_SQL = f"""
SELECT point_id, p, p * (1 - p) AS dp, CAST(p >= 0.5 AS INTEGER) AS pred
FROM (SELECT point_id, 1.0 / (1.0 + exp(-(1.0 * x + 1.0 * y + -1.0))) AS p FROM ({CLEAN_POINTS_SQL}))
"""


def _logistic_fit(spark, folder, epochs, rate, start, out, max_rows_in_task):
    """(per-epoch history table, clean points table) of the per-dataset fit."""
    base = run_folder(spark, "points_logistic_fit", out)
    pts = _stored_clean(spark, folder, base)
    h = pointfit.logistic_history(pts, epochs=epochs, rate=rate, start=start, max_rows_in_task=max_rows_in_task)
    h.write.parquet(base + "/fit")
    return spark.read.parquet(base + "/fit"), pts


def points_logistic_fit(
    spark: SparkSession,
    folder: str,
    epochs: int = 500,
    rate: float = 0.1,
    start: tuple[float, float, float] = (0.0, 0.0, 0.0),
    out: str | None = None,
    max_rows_in_task: int = pointfit.MAX_ROWS_IN_TASK,
) -> DataFrame:
    """Final parameters, loss and accuracy of one logistic model per dataset.

    The per-epoch history (loss before, accuracy and parameters after each
    update) is written beside the final models.
    """
    fit, pts = _logistic_fit(spark, folder, epochs, rate, start, out, max_rows_in_task)
    sizes = pts.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_rows"))
    final = fit.where(F.col("epoch") == epochs)
    return final.join(sizes, "dataset_id").select(
        "dataset_id", "n_rows", "w_x", "w_y", "bias", "loss", "accuracy"
    )


def loss_trend(
    spark: SparkSession,
    folder: str,
    epochs: int = 500,
    rate: float = 0.1,
    out: str | None = None,
    max_rows_in_task: int = pointfit.MAX_ROWS_IN_TASK,
) -> DataFrame:
    """Every max(E div 10, 1)-th epoch's pre-update loss and the last one,
    flagged when it rises above the previous kept epoch of its dataset."""
    fit, _ = _logistic_fit(spark, folder, epochs, rate, (0.0, 0.0, 0.0), out, max_rows_in_task)
    every = max(epochs // 10, 1)
    kept = fit.where((F.col("epoch") < epochs) & ((F.col("epoch") % every == 0) | (F.col("epoch") == epochs - 1)))
    prev = F.lag("loss").over(Window.partitionBy("dataset_id").orderBy("epoch"))
    return kept.select(
        "dataset_id", "epoch", "loss", F.when(prev.isNotNull(), F.col("loss") > prev).alias("rising")
    )


def logistic_fit_mean(
    spark: SparkSession,
    folder: str,
    epochs: int = 500,
    rate: float = 0.1,
    start: tuple[float, float, float] = (0.0, 0.0, 0.0),
    out: str | None = None,
    max_rows_in_task: int = pointfit.MAX_ROWS_IN_TASK,
) -> DataFrame:
    """The whole descent history of the per-dataset logistic fit, with the
    decision line after every update.

    Row e < E holds the mean clamped loss before update e and the accuracy,
    parameters and line after it; row E holds the loss and accuracy at the
    final parameters.  The line w_x x + w_y y + b = 0 is given as
    y = slope x + intercept, NULL when |w_y| <= 1e-10 (a vertical line).
    This is the table behind loss curves and boundary plots per epoch.
    """
    fit, _ = _logistic_fit(spark, folder, epochs, rate, start, out, max_rows_in_task)
    return _boundary(fit.select("dataset_id", "epoch", "loss", "accuracy", "w_x", "w_y", "bias"))


def _boundary(df: DataFrame, tol: float = 1e-10) -> DataFrame:
    ok = F.abs(F.col("w_y")) > F.lit(tol)
    return df.withColumn("slope", F.when(ok, -F.col("w_x") / F.col("w_y"))).withColumn(
        "intercept", F.when(ok, -F.col("bias") / F.col("w_y"))
    )


def points_perceptron_fit(
    spark: SparkSession,
    folder: str,
    epochs: int = 25,
    rate: float = 0.01,
    start: tuple[float, float, float] = (0.0, 0.0, 0.0),
    out: str | None = None,
    max_rows_in_task: int = pointfit.MAX_ROWS_IN_TASK,
) -> DataFrame:
    """Parameters, mistakes and boundary line per dataset after every epoch."""
    base = run_folder(spark, "points_perceptron_fit", out)
    h = pointfit.perceptron_history(
        _stored_clean(spark, folder, base), epochs=epochs, rate=rate, start=start, max_rows_in_task=max_rows_in_task
    )
    h.select("dataset_id", "epoch", "w_x", "w_y", "bias", "mistakes").write.parquet(base + "/history")
    return _boundary(spark.read.parquet(base + "/history"))


def points_model_selection(
    spark: SparkSession,
    folder: str,
    epochs: int = 500,
    perceptron_epochs: int = 25,
    out: str | None = None,
    max_rows_in_task: int = pointfit.MAX_ROWS_IN_TASK,
) -> DataFrame:
    """Per dataset how logistic models of three rates and a perceptron do on the quarter of its points held out, and which is best.

    The best candidate's parameters are written per dataset.
    """
    base = run_folder(spark, "points_model_selection", out)
    _clean(spark, folder).write.parquet(base + "/points")
    points = spark.read.parquet(base + "/points")
    pointselect.selected_models(points, base + "/large", epochs=epochs, perceptron_epochs=perceptron_epochs, max_rows_in_task=max_rows_in_task).write.parquet(base + "/candidates")
    candidates = spark.read.parquet(base + "/candidates")
    candidates.where("best").select("dataset_id", "candidate", "w_x", "w_y", "bias").write.parquet(base + "/models")
    return candidates.select("dataset_id", "candidate", "n_train", "n_test", "n_correct", "best")


def perceptron_step(
    spark: SparkSession,
    folder: str,
    w_x: float = 0.5,
    w_y: float = 0.5,
    b: float = 0.5,
    rate: float = 0.01,
    max_rows_in_task: int = pointfit.MAX_ROWS_IN_TASK,
    out: str | None = None,
) -> DataFrame:
    """One ordered pass per dataset from (w_x, w_y, b)."""
    pts = _stored_clean(spark, folder, run_folder(spark, "perceptron_step", out))
    return pointfit.perceptron_one_pass(pts, (w_x, w_y, b), rate, max_rows_in_task)


def step_output(spark: SparkSession, folder: str, w_x: float = 1.0, w_y: float = 1.0, b: float = -1.0) -> DataFrame:
    """Perceptron step output of every distinct point, unusable ones included.

    z = w_x x + w_y y + b and out = 1.0 when z >= 0, else 0.0.  A NaN or
    NULL feature makes z NaN or NULL, and the step gives 0.0 for both.
    """
    d = clean.distinct_by_key(_raw(spark, folder), ["point_id"])
    z = F.col("x") * F.lit(float(w_x)) + F.col("y") * F.lit(float(w_y)) + F.lit(float(b))
    return d.select("point_id", z.alias("z")).withColumn("out", step("z"))


STEP_SQL = """
SELECT point_id, z, CASE WHEN z IS NOT NULL AND NOT isnan(z) AND z >= 0 THEN 1.0 ELSE 0.0 END AS out
FROM (SELECT point_id, x * 1.0 + y * 1.0 + -1.0 AS z FROM (SELECT DISTINCT * FROM labeled_points))
"""


def points_separability(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset whether any line separates its classes, and the width of the widest gap between them.

    A perceptron comes to rest only where ``separable`` is true, and sooner
    the wider the gap.  Copies can't move the classes' borders, so only the
    counts need them removed.
    """
    counts = _clean(spark, folder).groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("t") == 1).alias("n_pos"))
    return counts.join(class_gaps(clean.points_usable(_raw(spark, folder))), "dataset_id")
