"""Binary score-log jobs: validate logged probabilities and report every
loss and accuracy per scoring run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import metrics as M
from kestrel.operators.isotonic import calibration_steps
from kestrel.operators.rank import with_totals_before
from kestrel.session import run_folder
from kestrel.sources import clean
from kestrel.sources.tables import read_table


def _valid(spark, folder) -> DataFrame:
    return clean.binary_scores_clean(read_table(spark, folder, "binary_score_logs"))


VALID_BINARY_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM binary_score_logs)
WHERE label IN (0, 1) AND prob IS NOT NULL AND NOT isnan(prob) AND prob BETWEEN 0 AND 1
"""


def bce_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Summed cross-entropy with epsilon 1e-15 per run."""
    return _valid(spark, folder).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), M.bce_sum("label", "prob").alias("bce_sum")
    )


BCE_SUM_SQL = f"""
SELECT run_id, count(*) AS n,
  -sum(label * ln(prob + 1e-15) + (1 - label) * ln(1 - prob + 1e-15)) AS bce_sum
FROM ({VALID_BINARY_SQL}) GROUP BY run_id
"""


def bce_mean_clamped(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cross-entropy with p clamped to [1e-10, 1 - 1e-10] per run."""
    return _valid(spark, folder).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), M.bce_mean_clamped("label", "prob").alias("bce_mean")
    )


_CLAMP = "least(greatest(prob, 1e-10), 1 - 1e-10)"
BCE_MEAN_CLAMPED_SQL = f"""
SELECT run_id, count(*) AS n,
  avg(-(label * ln({_CLAMP}) + (1 - label) * ln(1 - {_CLAMP}))) AS bce_mean
FROM ({VALID_BINARY_SQL}) GROUP BY run_id
"""


def bce_mean_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cross-entropy with no guard per run; certain wrong answers give +Infinity."""
    return _valid(spark, folder).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), M.bce_mean_raw("label", "prob").alias("bce_mean")
    )


_RAW_TERM = """-(CASE WHEN label = 0 THEN 0 WHEN prob = 0 THEN -'infinity'::DOUBLE ELSE label * ln(prob) END
   + CASE WHEN label = 1 THEN 0 WHEN prob = 1 THEN -'infinity'::DOUBLE ELSE (1 - label) * ln(1 - prob) END)"""
BCE_MEAN_RAW_SQL = f"""
SELECT run_id, count(*) AS n, avg({_RAW_TERM}) AS bce_mean
FROM ({VALID_BINARY_SQL}) GROUP BY run_id
"""


def half_mse(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of 0.5 (p - y)^2 per run."""
    return _valid(spark, folder).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), M.half_mse("label", "prob").alias("half_mse")
    )


HALF_MSE_SQL = f"""
SELECT run_id, count(*) AS n, avg(0.5 * (prob - label) * (prob - label)) AS half_mse
FROM ({VALID_BINARY_SQL}) GROUP BY run_id
"""


def binary_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy at 0.5, inclusive (p >= 0.5) and strict (p > 0.5), per run."""
    return _valid(spark, folder).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        M.accuracy("label", "prob", inclusive=True).alias("acc_inclusive"),
        M.accuracy("label", "prob", inclusive=False).alias("acc_strict"),
    )


BINARY_ACCURACY_SQL = f"""
SELECT run_id, count(*) AS n,
  avg(CAST(CAST(prob >= 0.5 AS INTEGER) = label AS DOUBLE)) AS acc_inclusive,
  avg(CAST(CAST(prob > 0.5 AS INTEGER) = label AS DOUBLE)) AS acc_strict
FROM ({VALID_BINARY_SQL}) GROUP BY run_id
"""


def binary_score_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per run: raw, invalid and valid counts and every loss and accuracy.

    One aggregate over the checked log: invalid rows count in ``n_bad``;
    the metrics use valid rows only (NULL when a run has none).  The
    report is written as a table.  Invalid rows are written to a
    quarantine with their reason; they are picked out at the scan, so only
    they, not the whole log, are shuffled a second time.
    """
    logs = read_table(spark, folder, "binary_score_logs")
    checked = clean.binary_scores_checked(logs)
    base = run_folder(spark, "binary_score_report", out)
    clean.quarantined(logs, clean.binary_score_reason(), "score_id").write.parquet(base + "/quarantine")
    ok = F.col("reason").isNull()
    y = F.when(ok, F.col("label"))
    p = F.when(ok, F.col("prob"))
    report = checked.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(~ok).alias("n_bad"),
        F.count_if(ok).alias("n"),
        M.bce_sum(y, p).alias("bce_sum"),
        M.bce_mean_clamped(y, p).alias("bce_clamped"),
        M.bce_mean_raw(y, p).alias("bce_raw"),
        M.half_mse(y, p).alias("half_mse"),
        M.accuracy(y, p, inclusive=True).alias("acc_inclusive"),
        M.accuracy(y, p, inclusive=False).alias("acc_strict"),
    )
    report = report.withColumn("bce_sum", F.when(F.col("n") > 0, F.col("bce_sum")))
    report.write.parquet(base + "/report")
    return spark.read.parquet(base + "/report")


BINARY_SCORE_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM binary_score_logs),
c AS (SELECT *, (label IN (0, 1) AND prob IS NOT NULL AND NOT isnan(prob) AND prob BETWEEN 0 AND 1)
          IS TRUE AS ok FROM d),
v AS (SELECT run_id, count(*) AS n,
  -sum(label * ln(prob + 1e-15) + (1 - label) * ln(1 - prob + 1e-15)) AS bce_sum,
  avg(-(label * ln({_CLAMP}) + (1 - label) * ln(1 - {_CLAMP}))) AS bce_clamped,
  avg({_RAW_TERM}) AS bce_raw,
  avg(0.5 * (prob - label) * (prob - label)) AS half_mse,
  avg(CAST(CAST(prob >= 0.5 AS INTEGER) = label AS DOUBLE)) AS acc_inclusive,
  avg(CAST(CAST(prob > 0.5 AS INTEGER) = label AS DOUBLE)) AS acc_strict
  FROM c WHERE ok GROUP BY run_id),
r AS (SELECT run_id, count(*) AS n_raw, count(*) FILTER (WHERE NOT ok) AS n_bad FROM c GROUP BY run_id)
SELECT r.run_id, r.n_raw, r.n_bad, coalesce(v.n, 0) AS n, v.bce_sum, v.bce_clamped, v.bce_raw,
  v.half_mse, v.acc_inclusive, v.acc_strict
FROM r LEFT JOIN v USING (run_id)
"""


def binary_threshold_tuning(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per run how well its probabilities separate the classes, and the threshold that gets most labels right.

    ``auc`` is the share of (positive, negative) pairs that the probabilities
    order rightly, ties counting one half.  The threshold is one of the run's
    probabilities, the lowest on ties.  Both follow from the positives and
    negatives below each distinct probability, which are added up range by
    range, so that a run with a large share of all scores is no single task.
    """
    positive = F.count_if(F.col("label") == 1).alias("pos")
    counts = _valid(spark, folder).groupBy("run_id", "prob").agg(positive, F.count_if(F.col("label") == 0).alias("neg"))
    path = run_folder(spark, "binary_threshold_tuning", out) + "/counts"
    below = with_totals_before(counts, "run_id", "prob", ["pos", "neg"], path)
    # Twice the pairs in order, in decimals: their number outgrows a long where a run has billions of scores.
    ordered = F.col("pos").cast("decimal(19,0)") * (2 * F.col("before_neg") + F.col("neg")).cast("decimal(19,0)")
    best = F.max(F.struct((F.col("before_neg") - F.col("before_pos")).alias("gain"), (-F.col("prob")).alias("negated")))
    runs = below.groupBy("run_id").agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), F.sum(ordered).cast("double").alias("ordered"), best.alias("best"))
    n, n_correct = F.col("n_pos") + F.col("n_neg"), F.col("n_pos") + F.col("best.gain")
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("ordered") / (2.0 * F.col("n_pos") * F.col("n_neg")))
    return runs.select("run_id", n.alias("n"), "n_pos", auc.alias("auc"), (0.0 - F.col("best.negated")).alias("threshold"), n_correct.alias("n_correct"), (n_correct / n).alias("accuracy"))


BINARY_THRESHOLD_TUNING_SQL = f"""
WITH g AS (SELECT run_id, prob, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
           FROM ({VALID_BINARY_SQL}) GROUP BY run_id, prob),
b AS (SELECT *, coalesce(sum(pos) OVER w, 0) AS pb, coalesce(sum(neg) OVER w, 0) AS nb,
        sum(pos) OVER (PARTITION BY run_id) AS p, sum(neg) OVER (PARTITION BY run_id) AS q FROM g
      WINDOW w AS (PARTITION BY run_id ORDER BY prob ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
t AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY nb - pb DESC, prob) AS k FROM b),
a AS (SELECT run_id, sum(pos * (nb + neg / 2)) / nullif(any_value(p) * any_value(q), 0) AS auc FROM b GROUP BY run_id)
SELECT run_id, CAST(p + q AS BIGINT) AS n, CAST(p AS BIGINT) AS n_pos, auc, prob AS threshold,
  CAST(p + nb - pb AS BIGINT) AS n_correct, (p + nb - pb) / (p + q) AS accuracy
FROM t JOIN a USING (run_id) WHERE k = 1
"""


def binary_recalibration(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per run the probabilities that its logged scores really stand for: one row per level of the calibrated value.

    The calibrated values never fall as the logged ones rise, and have the
    least squared error against the labels of all functions that do so.  The
    levels are written as ``levels``, and every valid score with its
    calibrated probability as ``scores``.
    """
    base = run_folder(spark, "binary_recalibration", out)
    _valid(spark, folder).write.parquet(base + "/valid")
    valid = spark.read.parquet(base + "/valid")
    valid.groupBy("run_id", "prob").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n_pos")).write.parquet(base + "/counts")
    counts = spark.read.parquet(base + "/counts")
    calibrated = (F.col("n_pos") / F.col("n")).alias("calibrated")
    calibration_steps(counts).select("*", calibrated).write.parquet(base + "/levels")
    levels = spark.read.parquet(base + "/levels")
    # A probability's level is the number of levels that begin at or below it.
    starts = levels.select("run_id", F.col("prob_from").alias("prob"), F.lit(1).alias("start"))
    marked = counts.select("run_id", "prob").join(starts, ["run_id", "prob"], "left").fillna(0, ["start"])
    level = (F.col("before_start") + F.col("start")).cast("int").alias("level")
    numbered = with_totals_before(marked, "run_id", "prob", ["start"], base + "/starts").select("run_id", "prob", level)
    values = numbered.join(levels.select("run_id", "level", "calibrated"), ["run_id", "level"]).select("run_id", "prob", "calibrated")
    valid.join(values, ["run_id", "prob"]).select(*valid.columns, "calibrated").write.parquet(base + "/scores")
    return levels
