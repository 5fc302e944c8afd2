"""Admissions jobs: load and clean applicant records, encode and scale
them, split them exactly, fit full-batch logistic models and report
hold-out accuracy, gradients and per-rank summaries."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.core import dot, sigmoid, sigmoid_derivative
from kestrel.operators import encode, linear, rank
from kestrel.session import run_folder
from kestrel.sources import clean
from kestrel.sources.tables import read_table
from kestrel.streaming.scores import utc_day

FEATURES = encode.FEATURES


def _applicants(spark, folder):
    return read_table(spark, folder, "applicants")


def _clean_features(spark, folder) -> DataFrame:
    return encode.with_feature_columns(clean.admissions_clean(_applicants(spark, folder)))


def admissions_clean_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the clean admissions table and its quarantine; return the clean table.

    Copies collapse, each applicant keeps the latest submission, and the
    kept row is valid or quarantined with a reason (an earlier valid
    submission never replaces an invalid latest one).  The two tables come
    from one checked frame, so every distinct applicant lands in exactly one.
    """
    checked = clean.admissions_checked(_applicants(spark, folder))
    base = run_folder(spark, "admissions_clean_load", out)
    checked.persist()
    try:
        checked.where(F.col("reason").isNull()).select(*clean.ADMISSION_COLUMNS).write.parquet(base + "/clean")
        checked.where(F.col("reason").isNotNull()).write.parquet(base + "/quarantine")
    finally:
        checked.unpersist()
    return spark.read.parquet(base + "/clean")


ADMISSIONS_CLEAN_SQL = """
WITH latest AS (
  SELECT *, row_number() OVER (
    PARTITION BY applicant_id
    ORDER BY received_at DESC, gpa IS NULL, gpa DESC NULLS LAST, gre DESC NULLS LAST,
             rank DESC NULLS LAST, admit DESC NULLS LAST, submitted_at DESC, source_file DESC) AS rn
  FROM (SELECT DISTINCT * FROM applicants)
)
SELECT applicant_id, gre, gpa, rank, admit, received_at
FROM latest
WHERE rn = 1 AND gre IS NOT NULL AND gpa IS NOT NULL AND rank IS NOT NULL AND admit IS NOT NULL
  AND gre BETWEEN 200 AND 800 AND NOT isnan(gpa) AND gpa BETWEEN 0 AND 4 AND admit IN (0, 1)
"""


def admissions_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write and return every version of each applicant's record with its period of validity.

    Rows that share applicant and time of receipt are one version.  A period
    ends where the next version begins, and is open for the last one.
    ``clean.admissions_as_of`` rebuilds the clean table of any moment from it.
    """
    versions = clean.admission_versions(_applicants(spark, folder))
    by_receipt = Window.partitionBy("applicant_id").orderBy("received_at")
    history = versions.select(
        "applicant_id",
        F.row_number().over(by_receipt).alias("version"),
        *["gre", "gpa", "rank", "admit"],
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(by_receipt).alias("valid_to"),
    )
    path = run_folder(spark, "admissions_history", out) + "/history"
    history.write.parquet(path)
    return spark.read.parquet(path)


ADMISSIONS_HISTORY_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (
    PARTITION BY applicant_id, received_at
    ORDER BY gpa IS NULL, isnan(gpa), gpa DESC, gre DESC NULLS LAST, rank DESC NULLS LAST, admit DESC NULLS LAST) AS k
  FROM applicants
)
SELECT applicant_id, CAST(row_number() OVER w AS INTEGER) AS version, gre, gpa, rank, admit,
  received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM v WHERE k = 1
WINDOW w AS (PARTITION BY applicant_id ORDER BY received_at)
"""


def admissions_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file its rows, their copies, and among the others those that a later submission replaced or that hold a fault.

    File names count without case and surrounding white space.  Rows are
    copies when they agree in every stored column, nulls included; each set
    of copies is counted before it is shuffled.
    """
    a = _applicants(spark, folder)
    rows = a.groupBy(*a.columns).agg(F.count(F.lit(1)).alias("_times"))
    latest = a.groupBy("applicant_id").agg(F.max("received_at").alias("_latest"))
    faults = {f"n_bad_{name}": F.coalesce(~ok, F.lit(True)) for name, ok in clean.admission_rules().items()}
    count = lambda condition: F.count_if(condition).cast("bigint")
    return (
        rows.join(latest, "applicant_id")
        .groupBy(F.lower(F.regexp_replace("source_file", r"^\s+|\s+$", "")).alias("file"))
        .agg(
            F.sum("_times").alias("n_rows"),
            F.sum(F.col("_times") - 1).alias("n_copies"),
            count(F.col("received_at") < F.col("_latest")).alias("n_superseded"),
            *[count(bad).alias(name) for name, bad in faults.items()],
            count(~F.greatest(*faults.values())).alias("n_good"),
        )
    )


ADMISSIONS_FILE_AUDIT_SQL = r"""
WITH d AS (SELECT applicant_id, gre, gpa, rank, admit, submitted_at, received_at, source_file, count(*) AS times
           FROM applicants GROUP BY ALL),
l AS (SELECT applicant_id, max(received_at) AS latest FROM applicants GROUP BY applicant_id),
f AS (SELECT *, (gre BETWEEN 200 AND 800) IS NOT TRUE AS g, (NOT isnan(gpa) AND gpa BETWEEN 0 AND 4) IS NOT TRUE AS p,
        rank IS NULL AS r, (admit IN (0, 1)) IS NOT TRUE AS a FROM d JOIN l USING (applicant_id))
SELECT lower(regexp_replace(source_file, '^\s+|\s+$', '', 'g')) AS file, CAST(sum(times) AS BIGINT) AS n_rows,
  CAST(sum(times - 1) AS BIGINT) AS n_copies, count(*) FILTER (WHERE received_at < latest) AS n_superseded,
  count(*) FILTER (WHERE g) AS n_bad_gre, count(*) FILTER (WHERE p) AS n_bad_gpa, count(*) FILTER (WHERE r) AS n_bad_rank,
  count(*) FILTER (WHERE a) AS n_bad_admit, count(*) FILTER (WHERE NOT (g OR p OR r OR a)) AS n_good
FROM f GROUP BY 1
"""


def admissions_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and field how far the clean records received then differ from all earlier ones.

    ``distance`` is the largest gap between the two cumulative distributions.
    Records are first counted per value and month.  These counts, not the
    records, are then handed on to all later months, so the work after the
    first aggregate grows with the values and months only.
    """
    fields = ["gre", "gpa", "rank", "admit"]
    rows = clean.admissions_clean(_applicants(spark, folder)).withColumn("month", F.trunc(utc_day("received_at"), "month"))
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in fields]))
    counts = rows.select("month", values.alias("v")).groupBy("month", "v.feature", "v.value").agg(F.count(F.lit(1)).alias("n"))
    months = counts.select(F.explode(F.array(F.lit("new"), F.lit("old"))).alias("side"), "*", F.max("month").over(Window.partitionBy("feature")).alias("last"))
    # A count is new in its own month and old in each later one.
    own = F.when(F.col("side") == "new", F.array("month")).when(F.col("month") < F.col("last"), F.sequence(F.add_months("month", 1), "last", F.expr("INTERVAL 1 MONTH")))
    spread = months.select("feature", "value", F.explode(own).alias("month"), *[F.when(F.col("side") == s, F.col("n")).otherwise(0).alias(s) for s in ("new", "old")])
    both = spread.groupBy("month", "feature", "value").agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    upto = Window.partitionBy("month", "feature").orderBy("value")
    all_values = Window.partitionBy("month", "feature")
    share = lambda side: F.sum(side).over(upto) / F.nullif(F.sum(side).over(all_values), F.lit(0))
    gaps = both.withColumn("gap", F.abs(share("new") - share("old")))
    mean = lambda side: F.sum(F.col("value") * F.col(side)) / F.nullif(F.sum(side), F.lit(0))
    found = gaps.groupBy("month", "feature").agg(
        F.sum("new").alias("n_new"), F.sum("old").alias("n_old"), mean("new").alias("mean_new"), mean("old").alias("mean_old"), F.max("gap").alias("distance")
    )
    return found.where((F.col("n_new") > 0) & (F.col("n_old") > 0))


ADMISSIONS_DRIFT_SQL = f"""
WITH c AS (SELECT CAST(date_trunc('month', received_at) AS DATE) AS month, CAST(gre AS DOUBLE) AS gre, gpa, CAST(rank AS DOUBLE) AS rank,
             CAST(admit AS DOUBLE) AS admit FROM ({ADMISSIONS_CLEAN_SQL})),
u AS (UNPIVOT c ON gre, gpa, rank, admit INTO NAME feature VALUE value),
m AS (SELECT DISTINCT month FROM c),
s AS (SELECT m.month, feature, value, count(*) FILTER (WHERE u.month = m.month) AS new, count(*) FILTER (WHERE u.month < m.month) AS old
      FROM m JOIN u ON u.month <= m.month GROUP BY ALL),
g AS (SELECT *, abs(sum(new) OVER w / sum(new) OVER a - sum(old) OVER w / nullif(sum(old) OVER a, 0)) AS gap FROM s
      WINDOW w AS (PARTITION BY month, feature ORDER BY value), a AS (PARTITION BY month, feature))
SELECT month, feature, CAST(sum(new) AS BIGINT) AS n_new, CAST(sum(old) AS BIGINT) AS n_old, sum(value * new) / sum(new) AS mean_new,
  sum(value * old) / sum(old) AS mean_old, max(gap) AS distance
FROM g GROUP BY month, feature HAVING sum(old) > 0
"""


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """r1..r4 indicators for every applicants row (copies included)."""
    a = _applicants(spark, folder)
    return a.select("applicant_id", "rank", *encode.one_hot("rank"))


ONE_HOT_ENCODE_SQL = """
SELECT applicant_id, rank,
  CAST(rank = 1 AS INTEGER) AS r1, CAST(rank = 2 AS INTEGER) AS r2,
  CAST(rank = 3 AS INTEGER) AS r3, CAST(rank = 4 AS INTEGER) AS r4
FROM applicants
"""


def one_hot_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode rank as r1..r4, then recover it from the indicators."""
    enc = one_hot_encode(spark, folder)
    return enc.select("applicant_id", "rank", encode.one_hot_decode(["r1", "r2", "r3", "r4"]).alias("decoded"))


ONE_HOT_DECODE_SQL = """
SELECT applicant_id, rank,
  CASE WHEN rank IS NULL THEN NULL WHEN rank BETWEEN 1 AND 4 THEN rank ELSE 0 END AS decoded
FROM applicants
"""


def scale_constant(spark: SparkSession, folder: str) -> DataFrame:
    """gre/800 and gpa/4 for every applicants row; nothing clipped."""
    a = _applicants(spark, folder)
    return a.select(
        "applicant_id",
        encode.scaled("gre", encode.GRE_SCALE).alias("gre_s"),
        encode.scaled("gpa", encode.GPA_SCALE).alias("gpa_s"),
    )


SCALE_CONSTANT_SQL = """
SELECT applicant_id, CAST(gre AS DOUBLE) / 800.0 AS gre_s, gpa / 4.0 AS gpa_s FROM applicants
"""


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-element feature vector [gre/800, gpa/4, r1..r4, 1.0] per clean applicant."""
    return encode.assemble(clean.admissions_clean(_applicants(spark, folder)))


ASSEMBLE_FEATURES_SQL = f"""
SELECT applicant_id,
  [CAST(gre AS DOUBLE) / 800.0, gpa / 4.0, CAST(rank = 1 AS DOUBLE), CAST(rank = 2 AS DOUBLE),
   CAST(rank = 3 AS DOUBLE), CAST(rank = 4 AS DOUBLE), 1.0] AS features,
  admit AS label
FROM ({ADMISSIONS_CLEAN_SQL})
"""


def _split(spark, folder, fraction, seed, base):
    """The seeded split of the clean applicants, from a clean table written
    once under ``base``: counting, bucket counts and ranking all read that
    table instead of repeating the cleaning shuffles."""
    clean.admissions_clean(_applicants(spark, folder)).select("applicant_id", "admit").write.parquet(base + "/clean")
    return rank.exact_split(spark.read.parquet(base + "/clean"), "applicant_id", fraction, seed)


def train_test_split(
    spark: SparkSession, folder: str, fraction: float = 0.25, seed: int = 42, out: str | None = None
) -> DataFrame:
    """'train' or 'test' per clean applicant; exactly min(n, max(1, round(n f))) test rows."""
    s, _, _ = _split(spark, folder, fraction, seed, run_folder(spark, "train_test_split", out))
    return s.select("applicant_id", "split")


def _draw_sql(tag: str, key: str, seed: int = 42) -> str:
    return (
        f"(CAST(('0x' || substr(md5('{seed}:{tag}:' || CAST({key} AS VARCHAR)), 1, 13)) AS BIGINT)"
        f" / 4503599627370496.0)"
    )


TRAIN_TEST_SPLIT_SQL = f"""
WITH c AS ({ADMISSIONS_CLEAN_SQL}),
n AS (SELECT count(*) AS n FROM c),
k AS (SELECT CASE WHEN n = 0 THEN 0 ELSE least(n, greatest(1, CAST(round(n * 0.25) AS BIGINT))) END AS k FROM n),
r AS (SELECT applicant_id, row_number() OVER (ORDER BY {_draw_sql('split', 'applicant_id')}, applicant_id) - 1 AS rk FROM c)
SELECT applicant_id, CASE WHEN rk < (SELECT k FROM k) THEN 'test' ELSE 'train' END AS split FROM r
"""


def union_splits(
    spark: SparkSession, folder: str, fraction: float = 0.25, seed: int = 42, out: str | None = None
) -> DataFrame:
    """Train rows then test rows, each ordered by applicant_id, with an ordinal pos.

    The split assignment is written first, so the second ordering (by
    side, then applicant) ranks a stored table rather than re-deriving the
    first ranking.
    """
    base = run_folder(spark, "union_splits", out)
    s, n_train, n_test = _split(spark, folder, fraction, seed, base)
    s.write.parquet(base + "/split")
    s = spark.read.parquet(base + "/split")
    # Side 0 = train, side 1 = test; the bucket is monotone in (side, applicant_id).
    side = F.when(F.col("split") == "train", F.lit(0)).otherwise(F.lit(1))
    n = n_train + n_test
    nb = rank.bucket_count(n)
    b = rank.with_quantile_bucket(s, "applicant_id", nb, "_kb")
    ranked = rank.with_global_rank(
        b.withColumn("_side", side),
        side.cast("long") * F.lit(nb) + F.col("_kb"),
        [F.col("_side"), F.col("applicant_id")],
        "pos",
    )
    return ranked.select("pos", "applicant_id", "split", "admit")


UNION_SPLITS_SQL = f"""
WITH c AS ({ADMISSIONS_CLEAN_SQL}),
s AS ({TRAIN_TEST_SPLIT_SQL})
SELECT row_number() OVER (ORDER BY CASE WHEN s.split = 'train' THEN 0 ELSE 1 END, c.applicant_id) - 1 AS pos,
  c.applicant_id, s.split, c.admit
FROM c JOIN s USING (applicant_id)
"""


def group_by_category(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per rank bucket (rank 1-4, else 0): rows, admitted, mean gre and mean gpa.

    The clean rows are also written partitioned by bucket.
    """
    c = clean.admissions_clean(_applicants(spark, folder)).withColumn("bucket", encode.rank_bucket("rank"))
    c.write.partitionBy("bucket").parquet(run_folder(spark, "group_by_category", out) + "/rows")
    return c.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("admit") == 1).alias("n_admitted"),
        F.avg("gre").alias("mean_gre"),
        F.avg("gpa").alias("mean_gpa"),
    )


GROUP_BY_CATEGORY_SQL = f"""
SELECT CAST(CASE WHEN rank BETWEEN 1 AND 4 THEN rank ELSE 0 END AS INTEGER) AS bucket,
  count(*) AS n_rows, count(*) FILTER (WHERE admit = 1) AS n_admitted,
  avg(gre) AS mean_gre, avg(gpa) AS mean_gpa
FROM ({ADMISSIONS_CLEAN_SQL}) GROUP BY 1
"""


def loss_gradient(spark: SparkSession, folder: str, weights: list[float] | None = None) -> DataFrame:
    """Summed gradient per feature index for the cross-entropy and squared-error deltas."""
    w = [0.0] * 7 if weights is None else list(weights)
    f = _clean_features(spark, folder)
    comp = linear.compress(f, FEATURES, "admit")
    z = linear.linear_score(FEATURES, w)
    p = sigmoid(z)
    y = F.col("admit").cast("double")
    n = F.col("_n")
    aggs = []
    for k, c in enumerate(FEATURES):
        aggs.append(F.sum(n * linear.bce_delta(y, p, z) * F.col(c)).alias(f"b{k}"))
        aggs.append(F.sum(n * linear.mse_delta(y, p, z) * F.col(c)).alias(f"m{k}"))
    g = comp.agg(*aggs)
    stack = ", ".join(f"{k}, coalesce(b{k}, 0D), coalesce(m{k}, 0D)" for k in range(len(FEATURES)))
    return g.selectExpr(f"stack({len(FEATURES)}, {stack}) as (k, grad_bce, grad_mse)").select(
        F.col("k").cast("int"), "grad_bce", "grad_mse"
    )


LOSS_GRADIENT_SQL = f"""
WITH f AS (
  SELECT admit AS y, [CAST(gre AS DOUBLE) / 800.0, gpa / 4.0, CAST(rank = 1 AS DOUBLE), CAST(rank = 2 AS DOUBLE),
   CAST(rank = 3 AS DOUBLE), CAST(rank = 4 AS DOUBLE), 1.0] AS x, 0.5 AS p
  FROM ({ADMISSIONS_CLEAN_SQL})
), k AS (SELECT range AS k FROM range(7))
SELECT CAST(k.k AS INTEGER) AS k,
  coalesce(sum((f.p - f.y) * f.x[k.k + 1]), 0) AS grad_bce,
  coalesce(sum((f.p - f.y) * f.p * (1 - f.p) * f.x[k.k + 1]), 0) AS grad_mse
FROM k LEFT JOIN f ON true GROUP BY k.k
"""


def _history(spark, fit: linear.LinearFit, all_weights: bool) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("epoch", T.IntegerType(), False),
            T.StructField("loss", T.DoubleType(), True),
            T.StructField("weights", T.ArrayType(T.DoubleType(), False), True),
        ]
    )
    last = len(fit.losses) - 1
    rows = [
        (e, None if l is None else float(l), [float(v) for v in w] if (all_weights or e == last) else None)
        for e, (l, w) in enumerate(zip(fit.losses, fit.weight_history))
    ]
    return spark.createDataFrame(rows, schema)


def logistic_fit_sum(
    spark: SparkSession,
    folder: str,
    epochs: int = 10,
    weights: list[float] | None = None,
) -> DataFrame:
    """Loss per epoch of full-batch descent on the summed cross-entropy gradient.

    rate = 0.15 / n; loss is the unguarded mean cross-entropy after each
    update; the last row carries the final weights.
    """
    f = _clean_features(spark, folder)
    fit = linear.fit_full_batch(
        f, FEATURES, "admit", epochs=epochs, loss="bce", weights=weights
    )
    return _history(spark, fit, all_weights=False)


def logistic_fit_mse(
    spark: SparkSession,
    folder: str,
    epochs: int = 10,
    weights: list[float] | None = None,
) -> DataFrame:
    """Loss per epoch of the same trainer with the squared-error delta."""
    f = _clean_features(spark, folder)
    fit = linear.fit_full_batch(
        f, FEATURES, "admit", epochs=epochs, loss="mse", weights=weights
    )
    return _history(spark, fit, all_weights=True)


def clamped_bce(y: np.ndarray, p: np.ndarray, eps: float = 1e-10) -> np.ndarray:
    """Cross-entropy with p clamped to [eps, 1 - eps]."""
    return linear.bce_loss(y, np.clip(p, eps, 1 - eps))


def custom_loss_fit(
    spark: SparkSession,
    folder: str,
    loss=None,
    delta=None,
    epochs: int = 10,
    weights: list[float] | None = None,
) -> DataFrame:
    """The full-batch trainer with a caller's loss(y, p) and delta(y, p, z).

    Both are functions of arrays with an entry per training row (labels,
    probabilities, scores) and run inside the tasks.  Without arguments it
    uses a cross-entropy with clamped probabilities, as an example.
    """
    if loss is None or delta is None:
        loss, delta = clamped_bce, linear.bce_delta

    f = _clean_features(spark, folder)
    fit = linear.fit_full_batch(f, FEATURES, "admit", epochs=epochs, loss=(loss, delta), weights=weights)
    return _history(spark, fit, all_weights=True)


def admissions_cross_validation(
    spark: SparkSession, folder: str, epochs: int = 200, folds: int = 4, out: str | None = None
) -> DataFrame:
    """Per loss and fold, how well a model fitted on the other folds does on it: rows, right predictions and mean cross-entropy.

    Clean applicants are dealt to the folds in turn by applicant_id.  The
    models of all folds and both losses are trained side by side, in one pass
    over the rows per epoch.  A fold without own or training rows is left out.
    """
    base = run_folder(spark, "admissions_cross_validation", out)
    clean.admissions_clean(_applicants(spark, folder)).write.parquet(base + "/clean")
    numbered = rank.key_rank(spark.read.parquet(base + "/clean"), "applicant_id", rank_col="_number")
    rows = encode.with_feature_columns(numbered.withColumn("fold", F.col("_number") % folds))
    models = [(name, fold) for name in ("bce", "mse") for fold in range(folds)]
    objectives = [linear.Objective(*linear.LOSSES[name], without=fold) for name, fold in models]
    blocks = linear.training_blocks(rows, FEATURES, "admit", "fold")
    try:
        start = np.zeros((len(models), len(FEATURES)))
        history, _, trained = linear.descend(blocks, objectives, start, epochs)
        weights = history[-1] if epochs else start

        def held_out(x: np.ndarray, y: np.ndarray, fold: np.ndarray, n: np.ndarray) -> np.ndarray:
            p = 1.0 / (1.0 + np.exp(-(x @ weights.T)))
            own = [(fold == k) * n for _, k in models]
            return np.array([[n.sum(), n[(q > 0.5) == (y == 1)].sum(), n[n > 0] @ linear.bce_loss(y, q)[n > 0]] for n, q in zip(own, p.T)])

        tested = linear.summed(blocks, len(FEATURES), held_out)
    finally:
        blocks.unpersist()
    found = [
        (name, fold, epochs, int(n), int(right), float(loss / n))
        for (name, fold), used, (n, right, loss) in zip(models, trained, tested if tested is not None else [])
        if n and used
    ]
    return spark.createDataFrame(found, "loss string, fold int, epochs int, n_test long, n_correct long, log_loss double")


def admissions_holdout_accuracy(
    spark: SparkSession,
    folder: str,
    epochs: int = 10,
    fraction: float = 0.25,
    seed: int = 42,
    out: str | None = None,
    rate: float | None = None,
) -> DataFrame:
    """Encode, scale, split 75/25, fit on train, report hold-out accuracy.

    The rate defaults to 0.15 / n_train (a summed gradient grows with the
    rows); a fixed ``rate`` may be given instead.

    The clean rows are written once and every later step reads that
    table, so the cleaning shuffles run once and a lost executor never
    recomputes them.  The split assignment is written with each row's
    values beside it, so training and testing read it without a join;
    the fitted weights are written too.  The accuracy is computed on
    executors from the test side (prediction: p > 0.5).
    """
    base = run_folder(spark, "admissions_holdout_accuracy", out)
    clean.admissions_clean(_applicants(spark, folder)).write.parquet(base + "/clean")
    c = spark.read.parquet(base + "/clean")
    s, n_train, n_test = rank.exact_split(c, "applicant_id", fraction, seed)
    s.select("applicant_id", "split", *[x for x in c.columns if x != "applicant_id"]).write.parquet(base + "/split")
    s = encode.with_feature_columns(spark.read.parquet(base + "/split"))
    train = s.where(F.col("split") == "train")
    if rate is None:
        rate = 0.15 / n_train if n_train else 0.0
    fit = linear.fit_full_batch(
        train, FEATURES, "admit", epochs=epochs, rate=rate
    )
    spark.createDataFrame(
        [(k, FEATURES[k], float(w)) for k, w in enumerate(fit.weights)], "k int, feature string, weight double"
    ).write.parquet(base + "/weights")
    z = linear.linear_score(FEATURES, fit.weights)
    pred = (sigmoid(z) > 0.5).cast("int")
    test = s.where(F.col("split") == "test")
    res = test.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(pred == F.col("admit")).alias("n_correct"),
    )
    return res.select(
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.col("n_test").cast("bigint"),
        F.col("n_correct").cast("bigint"),
        F.when(F.col("n_test") > 0, F.col("n_correct") / F.col("n_test")).alias("accuracy"),
    )


# Example weights for scoring assembled admissions vectors: one per feature
# [gre/800, gpa/4, r1, r2, r3, r4, 1.0]; callers pass their own.
SCORE_WEIGHTS = [0.5, 0.5, 0.4, 0.1, -0.1, -0.4, -0.5]


def _scored_vectors(spark, folder, weights, bias):
    w = SCORE_WEIGHTS if weights is None else [float(v) for v in weights]
    if len(w) != len(FEATURES):
        raise ValueError(f"expected {len(FEATURES)} weights, got {len(w)}")
    a = encode.assemble(clean.admissions_clean(_applicants(spark, folder)))
    z = dot("features", F.array(*[F.lit(v) for v in w])) + F.lit(float(bias))
    return a.select("applicant_id", z.alias("z"))


def linear_score(spark: SparkSession, folder: str, weights: list[float] | None = None, bias: float = 0.0) -> DataFrame:
    """z = x . w + b for every clean applicant's assembled feature vector.

    The generic form for vectors of any width: the product of the two
    arrays summed left to right, one native expression per row.
    """
    return _scored_vectors(spark, folder, weights, bias)


def _score_sql(weights: list[float], bias: float) -> str:
    x = ["CAST(gre AS DOUBLE) / 800.0", "gpa / 4.0"] + [f"CAST(rank = {k} AS DOUBLE)" for k in encode.RANKS] + ["1.0"]
    terms = " + ".join(f"({xk}) * {float(wk)!r}" for xk, wk in zip(x, weights))
    return f"(0.0 + {terms}) + {float(bias)!r}"


LINEAR_SCORE_SQL = f"""
SELECT applicant_id, {_score_sql(SCORE_WEIGHTS, 0.0)} AS z FROM ({ADMISSIONS_CLEAN_SQL})
"""


def sigmoid_scores(spark: SparkSession, folder: str, weights: list[float] | None = None, bias: float = 0.0) -> DataFrame:
    """z = x . w + b, p = sigmoid(z) and its derivative p (1 - p) per clean applicant."""
    s = _scored_vectors(spark, folder, weights, bias)
    p = sigmoid("z")
    return s.select("applicant_id", "z", p.alias("p")).withColumn("dp", sigmoid_derivative("p"))


SIGMOID_SQL = f"""
SELECT applicant_id, z, p, p * (1 - p) AS dp
FROM (SELECT applicant_id, z, 1.0 / (1.0 + exp(-z)) AS p FROM ({LINEAR_SCORE_SQL}))
"""
