"""Choose between linear models for each dataset of labelled points.

The last points of a dataset are held out, every candidate is fitted on the
others, and the one with most held-out points right is the best.

A dataset of bounded size is split, fitted and scored in one task.  Many
datasets share a task, and all of its datasets are fitted at once.  A larger
dataset is cut by exact ranks that many tasks work out, and fitted by the
distributed fits of ``pointfit``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators import pointfit
from kestrel.operators.rank import with_totals_before

#: Candidates in the order that breaks ties: name and rate of the logistic models; the perceptron comes last.
LOGISTIC = (("logistic 0.01", 0.01), ("logistic 0.1", 0.1), ("logistic 1.0", 1.0))
PERCEPTRON, PERCEPTRON_RATE = "perceptron", 0.01

FITTED = "dataset_id long, place int, candidate string, n_train long, n_test long, n_correct long, w_x double, w_y double, bias double"


def _fit_chunk(chunk: pd.DataFrame, fraction: float, epochs: int, perceptron_epochs: int) -> pd.DataFrame:
    """All candidates of all datasets of a chunk, whose points are in order."""
    ids, dataset, n = np.unique(chunk["dataset_id"].to_numpy(np.int64), return_inverse=True, return_counts=True)
    x, y, t = (chunk[c].to_numpy(np.float64) for c in ("x", "y", "t"))
    n_test = np.minimum(n, np.maximum(1, np.floor(n * fraction + 0.5).astype(np.int64)))
    train = np.arange(len(chunk)) - (np.cumsum(n) - n)[dataset] < (n - n_test)[dataset]
    number = np.cumsum(n > n_test) - 1  # only datasets with training points are fitted
    fits = np.flatnonzero(n > n_test)
    if not len(fits):
        return pd.DataFrame(columns=[c.split()[0] for c in FITTED.split(", ")])
    own = number[dataset[train]]
    start = (0.0, 0.0, 0.0)
    models = [pointfit._logistic_segments(own, len(fits), x[train], y[train], t[train], start, epochs, rate)[-1, 2:] for _, rate in LOGISTIC]
    steps = []
    for k in range(len(fits)):
        low, high = np.searchsorted(own, (k, k + 1))
        points = [v[train][low:high].tolist() for v in (x, y, t == 1)]
        w = start
        for _ in range(perceptron_epochs):
            *w, _ = pointfit.perceptron_pass(*points, *w, PERCEPTRON_RATE)
        steps.append(w)
    models.append(np.array(steps).T)
    test = ~train & (n > n_test)[dataset]
    at, frames = number[dataset[test]], []
    for place, (name, (w_x, w_y, bias)) in enumerate(zip([*(c for c, _ in LOGISTIC), PERCEPTRON], models)):
        right = (w_x[at] * x[test] + w_y[at] * y[test] + bias[at] >= 0) == (t[test] == 1)
        frames.append(pd.DataFrame({"dataset_id": ids[fits], "place": place, "candidate": name, "n_train": (n - n_test)[fits], "n_test": n_test[fits], "n_correct": np.bincount(at, right, len(fits)).astype(np.int64), "w_x": w_x, "w_y": w_y, "bias": bias}))
    return pd.concat(frames)


def _fit_large(points: DataFrame, folder: str, fraction: float, epochs: int, perceptron_epochs: int, max_rows_in_task: int) -> DataFrame:
    """All candidates of datasets too large for a task."""
    spark = points.sparkSession
    rows = points.select("dataset_id", F.struct("seq", "point_id").alias("order"), "x", "y", "t", F.lit(1).alias("one"))
    ranked = with_totals_before(rows, "dataset_id", "order", ["one"], f"{folder}/ranges").withColumnRenamed("before_one", "rank")
    n = F.col("n")
    held_out = F.least(n, F.greatest(F.lit(1), F.floor(n * fraction + 0.5)))
    sizes = points.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n")).select("dataset_id", (n - held_out).alias("n_train"), held_out.alias("n_test"))
    ranked.join(sizes, "dataset_id").withColumn("test", F.col("rank") >= F.col("n_train")).drop("order", "one").write.parquet(f"{folder}/split")
    split = spark.read.parquet(f"{folder}/split")
    train = split.where("not test").withColumn("seq", F.col("rank"))
    fits = [(name, pointfit.logistic_history(train, epochs, rate, max_rows_in_task=max_rows_in_task), epochs) for name, rate in LOGISTIC]
    fits.append((PERCEPTRON, pointfit.perceptron_history(train, perceptron_epochs, PERCEPTRON_RATE, max_rows_in_task=max_rows_in_task), perceptron_epochs))
    for place, (name, history, last) in enumerate(fits):
        model = history.where(F.col("epoch") == last).select("dataset_id", F.lit(place).alias("place"), F.lit(name).alias("candidate"), "w_x", "w_y", "bias")
        model.write.parquet(f"{folder}/models/{place}")
    models = spark.read.parquet(*[f"{folder}/models/{place}" for place in range(len(fits))])
    right: Column = (F.col("w_x") * F.col("x") + F.col("w_y") * F.col("y") + F.col("bias") >= 0) == (F.col("t") == 1)
    scored = split.where("test").join(models, "dataset_id")
    keys = ["dataset_id", "place", "candidate", "n_train", "n_test"]
    return scored.groupBy(*keys, "w_x", "w_y", "bias").agg(F.count_if(right).alias("n_correct")).select(*keys, "n_correct", "w_x", "w_y", "bias")


def selected_models(points: DataFrame, folder: str, fraction: float = 0.25, epochs: int = 500, perceptron_epochs: int = 25, max_rows_in_task: int = pointfit.MAX_ROWS_IN_TASK) -> DataFrame:
    """Per dataset and candidate the training and test points, the test points it gets right, its parameters, and whether it is the best.

    ``points`` has point_id, dataset_id, seq, x, y and t; the last ``fraction`` by seq is held out.  Datasets without
    training points have no rows.  Tables of large datasets are written to ``folder``.
    """
    small, large, large_ids, small_rows = pointfit.split_by_size(points, max_rows_in_task)

    def fit(batches):
        for chunk in pointfit.whole_groups(batches, "dataset_id"):
            yield _fit_chunk(chunk, fraction, epochs, perceptron_epochs)

    ordered = pointfit.by_dataset(small, small_rows).sortWithinPartitions("dataset_id", "seq", "point_id")
    found = ordered.select("dataset_id", "x", "y", "t").mapInPandas(fit, FITTED)
    if large_ids is not None:
        found = found.unionByName(_fit_large(large, folder, fraction, epochs, perceptron_epochs, max_rows_in_task))
    order = Window.partitionBy("dataset_id").orderBy(F.desc("n_correct"), "place")
    return found.withColumn("best", F.row_number().over(order) == 1).drop("place")
