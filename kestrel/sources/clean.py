"""Cleaning rules of the project tables.

Each ``*_checked`` function returns one row per distinct record with a
``reason`` column (NULL for a valid row, else the first failed rule), so
the valid table and its quarantine come from one plan.  ``*_clean``
functions keep the valid rows only.

Copies are dropped by the record key (``distinct_by_key``): rows that
agree on the key are exact copies, so keeping any one is exact.  Copies
are rare, so the rows are shuffled on the key first and each copy group
is collapsed after the shuffle: one shuffle and one sort per table, with
no map-side pass that would sort (for array and binary columns) the
whole scan only to find almost nothing to merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.core import is_finite

CLASS_NAMES = [
    # Fashion clothing classes 0-9 in label order.
    "T-shirt/top",
    "Trouser",
    "Pullover",
    "Dress",
    "Coat",
    "Sandal",
    "Shirt",
    "Sneaker",
    "Bag",
    "Ankle boot",
]

IMAGE_SIDE = 28
IMAGE_BYTES = IMAGE_SIDE * IMAGE_SIDE


def distinct_by_key(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per ``key``: shuffled on the key, then copies collapsed."""
    return df.repartition(*key).dropDuplicates(key)


def first_failure(rules: list[tuple[Column, str]]) -> Column:
    """The reason of the first rule whose condition holds, else NULL."""
    out = None
    for cond, reason in rules:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out.otherwise(F.lit(None).cast("string"))


# ---------------------------------------------------------------- admissions

ADMISSION_COLUMNS = ["applicant_id", "gre", "gpa", "rank", "admit", "received_at"]


def admissions_latest(applicants: DataFrame) -> DataFrame:
    """Each applicant's latest submission.

    The kept row has the latest ``received_at``; on a tie the larger
    ``gpa`` wins with NULLs last; remaining ties are broken by the other
    fields so the choice is deterministic.  Exact copies tie on every
    field, so they collapse to one row.  One grouped ``max`` over a struct:
    partial aggregation happens before the shuffle on ``applicant_id``.
    """
    order = F.struct(
        F.col("received_at").alias("received_at"),
        F.col("gpa").isNotNull().alias("gpa_known"),
        F.col("gpa").alias("gpa"),
        F.col("gre").alias("gre"),
        F.col("rank").alias("rank"),
        F.col("admit").alias("admit"),
        F.col("submitted_at").alias("submitted_at"),
        F.col("source_file").alias("source_file"),
    )
    kept = applicants.groupBy("applicant_id").agg(F.max(order).alias("r"))
    return kept.select(
        "applicant_id",
        F.col("r.gre").alias("gre"),
        F.col("r.gpa").alias("gpa"),
        F.col("r.rank").alias("rank"),
        F.col("r.admit").alias("admit"),
        F.col("r.received_at").alias("received_at"),
        F.col("r.submitted_at").alias("submitted_at"),
        F.col("r.source_file").alias("source_file"),
    )


def admission_versions(applicants: DataFrame) -> DataFrame:
    """One row per applicant and time of receipt: of several, the one with the larger gpa, then gre, rank and admit.

    Numbers come before NaN, and NaN before NULL.
    """
    number = F.col("gpa").isNotNull() & ~F.isnan("gpa")
    best = F.max(F.struct(number.alias("number"), F.col("gpa").isNotNull().alias("known"), "gpa", "gre", "rank", "admit")).alias("r")
    return applicants.groupBy("applicant_id", "received_at").agg(best).select("applicant_id", "received_at", "r.gre", "r.gpa", "r.rank", "r.admit")


def admission_rules() -> dict[str, Column]:
    """Per field whether its value can be used; NULL counts as false."""
    return {
        "gre": F.col("gre").between(200, 800),
        "gpa": ~F.isnan("gpa") & F.col("gpa").between(0, 4),
        "rank": F.col("rank").isNotNull(),
        "admit": F.col("admit").isin(0, 1),
    }


def admissions_as_of(history: DataFrame, moment) -> DataFrame:
    """The clean admissions table as it was at ``moment`` (a timestamp), from the table of all versions.

    Each applicant counts with the version valid then; if that one is invalid, no earlier one replaces it.
    """
    moment = F.lit(moment).cast("timestamp")
    then = history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
    for rule in admission_rules().values():
        then = then.where(rule)
    return then.withColumnRenamed("valid_from", "received_at").select(*ADMISSION_COLUMNS)


def admissions_checked(applicants: DataFrame) -> DataFrame:
    """Latest submission per applicant with the reason it is unusable, if any."""
    latest = admissions_latest(applicants)
    reason = first_failure(
        [
            (F.col("gre").isNull(), "gre is null"),
            (F.col("gpa").isNull(), "gpa is null"),
            (F.col("rank").isNull(), "rank is null"),
            (F.col("admit").isNull(), "admit is null"),
            ((F.col("gre") < 200) | (F.col("gre") > 800), "gre outside 200-800"),
            (F.isnan("gpa"), "gpa is NaN"),
            ((F.col("gpa") < 0) | (F.col("gpa") > 4), "gpa outside 0-4"),
            (~F.col("admit").isin(0, 1), "admit not 0 or 1"),
        ]
    )
    return latest.withColumn("reason", reason)


def admissions_clean(applicants: DataFrame) -> DataFrame:
    """Valid latest submissions: applicant_id, gre, gpa, rank, admit, received_at."""
    return admissions_checked(applicants).where(F.col("reason").isNull()).select(*ADMISSION_COLUMNS)


# ------------------------------------------------------------------- points


def points_checked(points: DataFrame) -> DataFrame:
    """Distinct points with binary target ``t`` and a quarantine reason."""
    return _points_judged(distinct_by_key(points, ["point_id"]))


def _points_judged(points: DataFrame) -> DataFrame:
    """Every row with binary target ``t`` and a quarantine reason."""
    reason = first_failure(
        [
            (~is_finite("x"), "x is null or not finite"),
            (~is_finite("y"), "y is null or not finite"),
            (F.col("label").isNull(), "label is null"),
        ]
    )
    return points.withColumn("t", (F.col("label") == 1).cast("int")).withColumn("reason", reason)


def points_usable(points: DataFrame) -> DataFrame:
    """Learnable rows, copies included: dataset_id, x, y, t."""
    return _points_judged(points).where(F.col("reason").isNull()).select("dataset_id", "x", "y", "t")


def points_clean(points: DataFrame) -> DataFrame:
    """Learnable points: point_id, dataset_id, seq, x, y, t."""
    return (
        points_checked(points)
        .where(F.col("reason").isNull())
        .select("point_id", "dataset_id", "seq", "x", "y", "t")
    )


# ------------------------------------------------------------------- images


def images_checked(images: DataFrame) -> DataFrame:
    """Distinct images with the normalised split and a quarantine reason."""
    return distinct_by_key(_images_judged(images), ["image_id"])


def _images_judged(images: DataFrame) -> DataFrame:
    """Every row with the normalised split and a quarantine reason."""
    split = F.lower(F.regexp_replace("split", "^\\s+|\\s+$", ""))
    reason = first_failure(
        [
            (split.isNull(), "split not train or test"),
            (~split.isin("train", "test"), "split not train or test"),
            (F.col("label").isNull(), "label is null"),
            ((F.col("label") < 0) | (F.col("label") > 9), "label outside 0-9"),
            (F.col("pixels").isNull(), "pixels missing"),
            (F.length("pixels") != IMAGE_BYTES, "pixels not 784 bytes"),
        ]
    )
    return images.withColumn("reason", reason).withColumn("split", split)


def images_usable(images: DataFrame) -> DataFrame:
    """Valid rows, copies included: image_id, split ('train' or 'test'), label, pixels."""
    return _images_judged(images).where(F.col("reason").isNull()).select("image_id", "split", "label", "pixels")


def images_clean(images: DataFrame) -> DataFrame:
    """Valid images: image_id, split ('train' or 'test'), label, pixels.

    Copies are equal, so rows are judged before copies are removed, and
    columns that the caller drops are never shuffled.
    """
    return distinct_by_key(images_usable(images), ["image_id"])


# ------------------------------------------------------------ score logs


def binary_score_reason() -> Column:
    """The first failed rule of a binary score log entry, NULL when valid."""
    return first_failure(
        [
            (F.col("label").isNull(), "label is null"),
            (~F.col("label").isin(0, 1), "label not 0 or 1"),
            (F.col("prob").isNull(), "prob is null"),
            (F.isnan("prob"), "prob is NaN"),
            ((F.col("prob") < 0) | (F.col("prob") > 1), "prob outside 0-1"),
        ]
    )


def binary_scores_checked(logs: DataFrame) -> DataFrame:
    """Distinct binary score log entries with a quarantine reason."""
    return distinct_by_key(logs, ["score_id"]).withColumn("reason", binary_score_reason())


def quarantined(logs: DataFrame, reason: Column, key: str) -> DataFrame:
    """Distinct invalid entries with their reason, filtered before the
    duplicate removal.

    Entries sharing a key are exact copies and so share a reason: keeping
    the invalid rows first and removing copies among them equals the
    invalid rows of the distinct table, while only the (few) invalid rows
    are shuffled.
    """
    return logs.withColumn("reason", reason).where(F.col("reason").isNotNull()).dropDuplicates([key])


def binary_scores_clean(logs: DataFrame) -> DataFrame:
    return binary_scores_checked(logs).where(F.col("reason").isNull()).drop("reason")


N_CLASSES = 10


def usable_logits() -> Column:
    """Whether ``logits`` holds exactly ten finite numbers; NULL counts as false."""
    return (F.size("logits") == N_CLASSES) & F.forall("logits", lambda x: is_finite(x))


def class_score_reason() -> Column:
    """The first failed rule of a class score log entry, NULL when valid."""
    return first_failure(
        [
            (F.col("logits").isNull(), "logits missing"),
            (F.size("logits") != N_CLASSES, "logits not 10 elements"),
            (~F.forall("logits", lambda x: is_finite(x)), "logits not finite"),
            (F.col("label").isNull(), "label is null"),
            ((F.col("label") < 0) | (F.col("label") > 9), "label outside 0-9"),
        ]
    )


def class_scores_checked(logs: DataFrame) -> DataFrame:
    """Distinct class score log entries with a quarantine reason."""
    return distinct_by_key(logs, ["score_id"]).withColumn("reason", class_score_reason())


def class_scores_clean(logs: DataFrame) -> DataFrame:
    return class_scores_checked(logs).where(F.col("reason").isNull()).drop("reason")


# ---------------------------------------------------------- candidate models


def models_distinct(models: DataFrame) -> DataFrame:
    return distinct_by_key(models, ["model_id"])


def models_usable(models: DataFrame, n_weights: int = 2) -> DataFrame:
    """Two-input linear models with finite weights and a bias; family is
    trimmed and lower-cased."""
    return (
        models_distinct(models)
        .where(
            (F.size("weights") == n_weights)
            & F.forall("weights", lambda x: is_finite(x))
            & F.col("bias").isNotNull()
        )
        .withColumn("family", F.lower(F.trim(F.col("family"))))
    )


# ------------------------------------------------------------ matrix cells


def matrix_cells_distinct(cells: DataFrame) -> DataFrame:
    return distinct_by_key(cells, ["product_id", "side", "i", "j"])


def matrix_cells_present(cells: DataFrame) -> DataFrame:
    """Stored cells with a value; absent and NULL cells are zeros."""
    return matrix_cells_distinct(cells).where(F.col("value").isNotNull())
