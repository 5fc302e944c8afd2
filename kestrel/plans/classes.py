"""Class-score jobs over logged 10-class network outputs: softmax family,
predicted class, per-class probabilities and report lines, loss,
accuracy and confusion counts per network, and array manipulation of the
logged logit lists."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import arrays as A
from kestrel.functions.core import argmax, log_softmax, once, relu, softmax
from kestrel.functions.text import class_name, fixed
from kestrel.session import run_folder, ship_package
from kestrel.sources import clean
from kestrel.sources.tables import read_table


def _logs(spark, folder) -> DataFrame:
    return read_table(spark, folder, "class_score_logs")


def _distinct(spark, folder) -> DataFrame:
    return clean.distinct_by_key(_logs(spark, folder), ["score_id"])


def _valid(spark, folder) -> DataFrame:
    return clean.class_scores_clean(_logs(spark, folder))


VALID_CLASS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM class_score_logs)
WHERE logits IS NOT NULL AND len(logits) = 10
  AND list_bool_and(list_transform(logits, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
  AND label BETWEEN 0 AND 9
"""

_SOFTMAX = "list_transform(logits, lambda x: exp(x - list_max(logits)) / list_sum(list_transform(logits, lambda y: exp(y - list_max(logits)))))"
_LOGSOFTMAX = "list_transform(logits, lambda x: x - list_max(logits) - ln(list_sum(list_transform(logits, lambda y: exp(y - list_max(logits))))))"
_ARGMAX = "CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER)"
NAMES_SQL = "['T-shirt/top', 'Trouser', 'Pullover', 'Dress', 'Coat', 'Sandal', 'Shirt', 'Sneaker', 'Bag', 'Ankle boot']"


def softmax_probs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stable softmax of every non-null logit list; lists with NaN are quarantined."""
    d = _distinct(spark, folder).where(F.col("logits").isNotNull())
    has_nan = F.exists("logits", lambda x: F.isnan(x))
    d.where(has_nan).withColumn("reason", F.lit("logits contain NaN")).write.parquet(
        run_folder(spark, "softmax", out) + "/quarantine"
    )
    return d.where(~has_nan).select("score_id", softmax("logits").alias("probs"))


SOFTMAX_SQL = f"""
SELECT score_id, {_SOFTMAX} AS probs FROM (SELECT DISTINCT * FROM class_score_logs)
WHERE logits IS NOT NULL AND NOT list_bool_or(list_transform(logits, lambda x: isnan(x))) IS TRUE
"""


def log_softmax_probs(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every non-null, NaN-free logit list."""
    d = _distinct(spark, folder).where(F.col("logits").isNotNull())
    return d.where(~F.exists("logits", lambda x: F.isnan(x))).select(
        "score_id", log_softmax("logits").alias("log_probs")
    )


LOG_SOFTMAX_SQL = f"""
SELECT score_id, {_LOGSOFTMAX} AS log_probs FROM (SELECT DISTINCT * FROM class_score_logs)
WHERE logits IS NOT NULL AND NOT list_bool_or(list_transform(logits, lambda x: isnan(x))) IS TRUE
"""


def relu_logits(spark: SparkSession, folder: str) -> DataFrame:
    """max(0, x) per element of every logged list (a NULL list stays NULL)."""
    return _distinct(spark, folder).select("score_id", relu("logits").alias("out"))


RELU_SQL = """
SELECT score_id, list_transform(logits, lambda x: CASE WHEN isnan(x) THEN x WHEN x > 0 THEN x ELSE 0.0 END) AS out
FROM (SELECT DISTINCT * FROM class_score_logs)
"""


def top_class(spark: SparkSession, folder: str, ties: str = "first") -> DataFrame:
    """Index of the largest logit (first on ties) and its softmax probability."""
    v = _valid(spark, folder)
    pred = argmax("logits", ties)
    conf = once(F.array_max("logits"), lambda m: F.lit(1.0) / F.aggregate("logits", F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))
    return v.select("score_id", pred.alias("predicted"), conf.alias("confidence"))


TOP_CLASS_SQL = f"""
SELECT score_id, {_ARGMAX} AS predicted,
  1.0 / list_sum(list_transform(logits, lambda y: exp(y - list_max(logits)))) AS confidence
FROM ({VALID_CLASS_SQL})
"""


def class_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """One row per valid output and class: probability, percent, true-class marker, name."""
    v = _valid(spark, folder).select("score_id", "label", softmax("logits").alias("probs"))
    e = v.select("score_id", "label", F.posexplode("probs").alias("class", "prob"))
    return e.select(
        "score_id",
        F.col("class").cast("int"),
        class_name(F.col("class")).alias("name"),
        "prob",
        (F.col("prob") * 100).alias("percent"),
        (F.col("class") == F.col("label")).alias("is_true"),
    )


CLASS_PROBABILITIES_SQL = f"""
WITH v AS (SELECT score_id, label, {_SOFTMAX} AS probs FROM ({VALID_CLASS_SQL})),
e AS (SELECT score_id, label, CAST(k AS INTEGER) AS class, probs[k + 1] AS prob FROM v, range(10) t(k))
SELECT score_id, class, {NAMES_SQL}[class + 1] AS name, prob, prob * 100 AS percent, class = label AS is_true FROM e
"""


def format_report(spark: SparkSession, folder: str) -> DataFrame:
    """'Class NAME (k): P4 (P1%)' lines, with ' <- TRUE' on the true class."""
    p = class_probabilities(spark, folder)
    line = F.concat(
        F.lit("Class "),
        F.col("name"),
        F.lit(" ("),
        F.col("class").cast("string"),
        F.lit("): "),
        fixed(F.col("prob"), 4),
        F.lit(" ("),
        fixed(F.col("percent"), 1),
        F.lit("%)"),
        F.when(F.col("is_true"), F.lit(" <- TRUE")).otherwise(F.lit("")),
    )
    return p.select("score_id", "class", line.alias("line"))


def _units_sql(x: str, d: int) -> str:
    s = float(10**d)
    a = f"abs({x})"
    prod = f"({a} * {s})"
    c = f"(134217729.0 * {a})"
    hi = f"({c} - ({c} - {a}))"
    lo = f"({a} - {hi})"
    err = f"(({hi} * {s} - {prod}) + {lo} * {s})"
    frac = f"({prod} - floor({prod}))"
    return f"CAST(floor({prod}) + CASE WHEN {frac} > 0.5 OR ({frac} = 0.5 AND {err} >= 0) THEN 1 ELSE 0 END AS BIGINT)"


FORMAT_REPORT_SQL = f"""
WITH p AS ({CLASS_PROBABILITIES_SQL}),
u AS (SELECT *, {_units_sql('prob', 4)} AS u4, {_units_sql('percent', 1)} AS u1 FROM p)
SELECT score_id, class,
  'Class ' || name || ' (' || CAST(class AS VARCHAR) || '): '
  || CAST(u4 // 10000 AS VARCHAR) || '.' || lpad(CAST(u4 % 10000 AS VARCHAR), 4, '0')
  || ' (' || CAST(u1 // 10 AS VARCHAR) || '.' || CAST(u1 % 10 AS VARCHAR) || '%)'
  || CASE WHEN is_true THEN ' <- TRUE' ELSE '' END AS line
FROM u
"""


def class_names(spark: SparkSession, folder: str) -> DataFrame:
    """Class name of every logged label; unknown labels are 'Unknown'."""
    return _distinct(spark, folder).select("score_id", "label", class_name("label").alias("name"))


CLASS_NAMES_SQL = f"""
SELECT score_id, label, CASE WHEN label BETWEEN 0 AND 9 THEN {NAMES_SQL}[label + 1] ELSE 'Unknown' END AS name
FROM (SELECT DISTINCT * FROM class_score_logs)
"""


def _scored(spark, folder) -> DataFrame:
    v = _valid(spark, folder)
    return v.select(
        "score_id", "model_id", "label", argmax("logits").alias("predicted"),
        F.element_at(log_softmax("logits"), F.col("label") + 1).alias("log_p_true"),
    )


def nll_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Mean negative log-likelihood of the true class per network."""
    s = _scored(spark, folder)
    return s.groupBy("model_id").agg(F.count(F.lit(1)).alias("n"), F.avg(-F.col("log_p_true")).alias("nll"))


NLL_LOSS_SQL = f"""
SELECT model_id, count(*) AS n, avg(-({_LOGSOFTMAX})[label + 1]) AS nll FROM ({VALID_CLASS_SQL}) GROUP BY model_id
"""


def multiclass_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Top-1 correct count, total and percentage per network."""
    s = _scored(spark, folder)
    return s.groupBy("model_id").agg(
        F.count_if(F.col("predicted") == F.col("label")).alias("n_correct"),
        F.count(F.lit(1)).alias("n"),
    ).withColumn("percent", F.col("n_correct") * 100.0 / F.col("n")).select("model_id", "n_correct", "n", "percent")


MULTICLASS_ACCURACY_SQL = f"""
SELECT model_id, count(*) FILTER (WHERE {_ARGMAX} = label) AS n_correct, count(*) AS n,
  100.0 * count(*) FILTER (WHERE {_ARGMAX} = label) / count(*) AS percent
FROM ({VALID_CLASS_SQL}) GROUP BY model_id
"""


def class_score_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per network: raw, invalid and valid counts, NLL, correct count and accuracy.

    Invalid rows go to a quarantine with their reason (picked out at the
    scan, so only they are shuffled a second time); the report is written
    as a table.
    """
    logs = _logs(spark, folder)
    checked = clean.class_scores_checked(logs)
    base = run_folder(spark, "class_score_report", out)
    clean.quarantined(logs, clean.class_score_reason(), "score_id").write.parquet(base + "/quarantine")
    ok = F.col("reason").isNull()
    logits = F.when(ok, F.col("logits"))
    lp = F.element_at(log_softmax(logits), F.col("label") + 1)
    correct = ok & (argmax(logits) == F.col("label"))
    r = checked.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(~ok).alias("n_bad"),
        F.count_if(ok).alias("n"),
        F.avg(F.when(ok, -lp)).alias("nll"),
        F.count_if(correct).alias("n_correct"),
    )
    acc = F.when(F.col("n") > 0, F.col("n_correct") / F.col("n"))
    r = r.select("model_id", "n_raw", "n_bad", "n", "nll", "n_correct", acc.alias("accuracy"), (acc * 100).alias("percent"))
    r.write.parquet(base + "/report")
    return spark.read.parquet(base + "/report")


CLASS_SCORE_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM class_score_logs),
v AS ({VALID_CLASS_SQL}),
r AS (SELECT model_id, count(*) AS n_raw FROM d GROUP BY model_id),
m AS (SELECT model_id, count(*) AS n, avg(-({_LOGSOFTMAX})[label + 1]) AS nll,
        count(*) FILTER (WHERE {_ARGMAX} = label) AS n_correct FROM v GROUP BY model_id)
SELECT r.model_id, r.n_raw, r.n_raw - coalesce(m.n, 0) AS n_bad, coalesce(m.n, 0) AS n, m.nll,
  coalesce(m.n_correct, 0) AS n_correct, CAST(m.n_correct AS DOUBLE) / m.n AS accuracy,
  100.0 * m.n_correct / m.n AS percent
FROM r LEFT JOIN m USING (model_id)
"""


def confusion_counts(spark, folder) -> DataFrame:
    """Non-zero (model, true, predicted) counts of the valid outputs."""
    s = _scored(spark, folder)
    return s.groupBy("model_id", F.col("label").alias("true_label"), "predicted").agg(F.count(F.lit(1)).alias("n"))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Dense 10 x 10 counts per network with a valid row, zero cells included.

    The log is scanned and shuffled once, into the non-zero cell counts.
    Each network's cells (at most 100, so the group is bounded whatever
    the network's share of the log) are gathered into one map, and the
    full grid is expanded from it with zeros for absent cells.
    """
    counts = confusion_counts(spark, folder)
    cell = (F.col("true_label") * 10 + F.col("predicted")).cast("int")
    per_model = counts.groupBy("model_id").agg(
        F.map_from_entries(F.collect_list(F.struct(cell, F.col("n")))).alias("_cells")
    )
    grid = per_model.select("model_id", "_cells", F.explode(F.sequence(F.lit(0), F.lit(99))).alias("_c"))
    return grid.select(
        "model_id",
        F.floor(F.col("_c") / 10).cast("int").alias("true_label"),
        (F.col("_c") % 10).cast("int").alias("predicted"),
        F.coalesce(F.element_at("_cells", F.col("_c")), F.lit(0)).cast("bigint").alias("n"),
    )


CONFUSION_MATRIX_SQL = f"""
WITH v AS (SELECT model_id, label, {_ARGMAX} AS predicted FROM ({VALID_CLASS_SQL})),
g AS (SELECT model_id, CAST(t AS INTEGER) AS true_label, CAST(p AS INTEGER) AS predicted
      FROM (SELECT DISTINCT model_id FROM v), range(10) a(t), range(10) b(p))
SELECT g.model_id, g.true_label, g.predicted, count(v.model_id) AS n
FROM g LEFT JOIN v ON g.model_id = v.model_id AND g.true_label = v.label AND g.predicted = v.predicted
GROUP BY ALL
"""


def confusion_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """floor(n / max_n * 255) per non-zero cell, max_n the network's largest cell."""
    from pyspark.sql import Window

    c = confusion_counts(spark, folder)
    mx = F.max("n").over(Window.partitionBy("model_id"))
    return c.select(
        "model_id",
        F.col("true_label").cast("int"),
        F.col("predicted").cast("int"),
        F.floor(F.col("n") / mx * 255).cast("int").alias("intensity"),
    )


CONFUSION_INTENSITY_SQL = f"""
WITH v AS (SELECT model_id, label AS true_label, {_ARGMAX} AS predicted FROM ({VALID_CLASS_SQL})),
c AS (SELECT model_id, true_label, predicted, count(*) AS n FROM v GROUP BY ALL)
SELECT model_id, true_label, predicted, CAST(floor(n / max(n) OVER (PARTITION BY model_id) * 255) AS INTEGER) AS intensity FROM c
"""


def sign_test(a: int, b: int) -> float:
    """The chance that a + b tosses of a fair coin split at least as unevenly as into a and b."""
    n, k = a + b, min(a, b)
    if 2 * k >= n - 1:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) - n * math.log(2))
    total = 0.0
    while term > total * 1e-17:
        total += term
        term *= k / (n - k + 1)
        k -= 1
    return min(1.0, 2 * total)


def network_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """For every two networks and split, how often each is right on the images that both have scored, and whether the difference can be chance.

    A network's latest usable output of an image counts.  ``p_value`` is that
    of a sign test on the images that only one of the two gets right.
    """
    logs = _logs(spark, folder).where(clean.usable_logits())
    latest = F.max(F.struct("scored_at", "score_id", argmax("logits").alias("predicted")))["predicted"].alias("predicted")
    scored = logs.groupBy("image_id", "model_id").agg(latest)
    images = clean.distinct_by_key(clean.images_usable(read_table(spark, folder, "image_records")).select("image_id", "split", "label"), ["image_id"])
    # One entry for each network that has scored the image.
    entries = F.sort_array(F.collect_list(F.struct("model_id", (F.col("predicted") == F.col("label")).alias("right"))))
    by_image = scored.join(images, "image_id").groupBy("image_id", "split").agg(entries.alias("own"))
    pairs = F.flatten(F.transform("own", lambda a, i: F.transform(F.filter("own", lambda b, j: j > i), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    pairs = by_image.select("split", F.explode(pairs).alias("p")).select("split", "p.*")
    a, b = F.col("a.right"), F.col("b.right")
    counts = pairs.groupBy(F.col("a.model_id").alias("model_a"), F.col("b.model_id").alias("model_b"), "split").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(a & b).alias("both_right"),
        F.count_if(a & ~b).alias("only_a"),
        F.count_if(b & ~a).alias("only_b"),
        F.count_if(~a & ~b).alias("both_wrong"),
    )
    ship_package(spark)
    return counts.withColumn("p_value", F.udf(lambda a, b: sign_test(a, b), "double")("only_a", "only_b"))  # one row per two networks and split


# ---------------------------------------------------------------- arrays


def array_slice(spark: SparkSession, folder: str, index: int = 3, lo: int = 2, hi: int = 5) -> DataFrame:
    """z[index] (NULL when too short) and the half-open slice z[lo:hi]."""
    d = _distinct(spark, folder).where(F.col("logits").isNotNull())
    return d.select("score_id", A.element_at0("logits", index).alias("elem"), A.slice0("logits", lo, hi).alias("part"))


ARRAY_SLICE_SQL = """
SELECT score_id, logits[4] AS elem, list_slice(logits, 3, 5) AS part
FROM (SELECT DISTINCT * FROM class_score_logs) WHERE logits IS NOT NULL
"""


def array_update(spark: SparkSession, folder: str) -> DataFrame:
    """Positions 0, 2, 4 (below 6, step 2) set to 1000; 1.0 added at index 2."""
    d = _distinct(spark, folder).where(F.col("logits").isNotNull())
    return d.select(
        "score_id", A.fill_strided("logits", 0, 6, 2, 1000.0).alias("filled"), A.add_at("logits", 2, 1.0).alias("bumped")
    )


ARRAY_UPDATE_SQL = """
SELECT score_id,
  list_transform(logits, lambda x, i: CASE WHEN i - 1 < 6 AND (i - 1) % 2 = 0 THEN 1000.0 ELSE x END) AS filled,
  list_transform(logits, lambda x, i: CASE WHEN i - 1 = 2 THEN x + 1.0 ELSE x END) AS bumped
FROM (SELECT DISTINCT * FROM class_score_logs) WHERE logits IS NOT NULL
"""


def array_split(spark: SparkSession, folder: str, position: int = 4, out: str | None = None) -> DataFrame:
    """head = first ``position`` elements, tail = the rest; shorter lists are quarantined."""
    d = _distinct(spark, folder).where(F.col("logits").isNotNull())
    short = F.size("logits") < position
    d.where(short).withColumn("reason", F.lit("list shorter than split position")).write.parquet(
        run_folder(spark, "array_split", out) + "/quarantine"
    )
    return d.where(~short).select(
        "score_id", A.split_head("logits", position).alias("head"), A.split_tail("logits", position).alias("tail")
    )


ARRAY_SPLIT_SQL = """
SELECT score_id, list_slice(logits, 1, 4) AS head, list_slice(logits, 5, len(logits)) AS tail
FROM (SELECT DISTINCT * FROM class_score_logs) WHERE logits IS NOT NULL AND len(logits) >= 4
"""


def array_stack(spark: SparkSession, folder: str) -> DataFrame:
    """Logits and softmax probabilities stacked on a new axis 0 (2x10) and 1 (10x2)."""
    v = _valid(spark, folder).select("score_id", "logits", softmax("logits").alias("p"))
    return v.select("score_id", A.stack_axis0("logits", "p").alias("stack0"), A.stack_axis1("logits", "p").alias("stack1"))


ARRAY_STACK_SQL = f"""
WITH v AS (SELECT score_id, logits, {_SOFTMAX} AS p FROM ({VALID_CLASS_SQL}))
SELECT score_id, [logits, p] AS stack0, list_transform(range(10), lambda k: [logits[k + 1], p[k + 1]]) AS stack1 FROM v
"""


def array_concat(spark: SparkSession, folder: str) -> DataFrame:
    """Logits followed by their softmax probabilities: 20 elements."""
    v = _valid(spark, folder)
    return v.select("score_id", A.concat("logits", softmax("logits")).alias("joined"))


ARRAY_CONCAT_SQL = f"""
SELECT score_id, list_concat(logits, {_SOFTMAX}) AS joined FROM ({VALID_CLASS_SQL})
"""
