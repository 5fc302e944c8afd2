"""Perceptrons that learn while labelled points arrive.

Every dataset has its own model, kept in the stream's state from one
micro-batch to the next.  A point is first predicted, then learned, in order
of arrival (``loaded_at``, then ``seq``, then ``point_id``).  The state also
holds the last point learned, and points up to that one are passed over: so a
copy that is delivered again teaches nothing, and how the input is cut into
batches doesn't matter.

After each batch a dataset appends its figures of the days it has learned
from.  The latest of a day are final.  The file sink and the checkpoint commit
together, so a restart neither loses nor repeats a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kestrel.functions.core import is_finite
from kestrel.operators.pointfit import perceptron_pass
from kestrel.session import ship_package
from kestrel.streaming.scores import arriving, run_available, utc_day

POINTS_SCHEMA = "point_id long, dataset_id long, seq long, x double, y double, label int, loaded_at timestamp"
FIGURES = "dataset_id long, day int, learned long, n long, mistakes long, w_x double, w_y double, bias double"
STATE = "loaded long, seq long, point_id long, day int, learned long, n long, mistakes long, w_x double, w_y double, bias double"
ORDER = ["loaded", "seq", "point_id"]


def _learner(rate: float):
    def learn(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, (day, learned, n, mistakes, *w) = None, (None, 0, 0, 0, 0.0, 0.0, 0.0)
        if state.exists:
            *last, day, learned, n, mistakes, w_x, w_y, bias = state.get
            w = [w_x, w_y, bias]
        points = pd.concat(list(parts)).sort_values(ORDER).drop_duplicates(ORDER)
        if last is not None:
            points = points[[p > tuple(last) for p in zip(*(points[c].tolist() for c in ORDER))]]
        figures = []
        for at, own in points.groupby("day"):
            if at != day:
                day, n, mistakes = int(at), 0, 0
            *w, wrong = perceptron_pass(own["x"], own["y"], own["t"], *w, rate)
            learned, n, mistakes = learned + len(own), n + len(own), mistakes + wrong
            figures.append((key[0], day, learned, n, mistakes, *w))
        if figures:
            state.update((*(int(points[c].iloc[-1]) for c in ORDER), day, learned, n, mistakes, *w))
        yield pd.DataFrame(figures, columns=[c.split()[0] for c in FIGURES.split(", ")])

    return learn


def online_perceptrons(spark: SparkSession, source: str, out: str, rate: float = 0.01, files_per_batch: int | None = None) -> DataFrame:
    """Learn from all points that have arrived since the last call with the same ``out``; return every dataset's figures per day.

    ``source``: a folder of Parquet files in order of arrival; points of equal ``loaded_at`` are in one file.  Points of
    null or non-finite place or null label are passed over.  Returns per dataset and UTC day of arrival the points
    learned, the mistakes made on them, and the model after the day's last one.  A task holds one dataset's points of
    one batch; ``files_per_batch`` bounds them.
    """
    ship_package(spark)
    points = arriving(spark, source, POINTS_SCHEMA, files_per_batch).where(is_finite("x") & is_finite("y") & F.col("label").isNotNull())
    points = points.select(
        "dataset_id",
        F.unix_micros("loaded_at").alias("loaded"),
        *["seq", "point_id", "x", "y"],
        (F.col("label") == 1).cast("double").alias("t"),
        F.unix_date(utc_day("loaded_at")).alias("day"),
    )
    figures = points.groupBy("dataset_id").applyInPandasWithState(_learner(rate), FIGURES, STATE, "append", GroupStateTimeout.NoTimeout)
    run_available(figures.writeStream.format("parquet").outputMode("append").option("path", out + "/figures"), out + "/checkpoint")
    latest = F.max_by(F.struct("n", "mistakes", "w_x", "w_y", "bias"), "learned").alias("r")
    days = spark.read.schema(FIGURES).parquet(out + "/figures").groupBy("dataset_id", "day").agg(latest)
    return days.select("dataset_id", F.date_from_unix_date("day").alias("day"), "r.*")
