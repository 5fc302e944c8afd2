"""Per-dataset fitting of two-feature linear models: full-batch logistic
descent and the ordered perceptron rule, one independent model per
``dataset_id``, all datasets in parallel.

Datasets differ in size by orders of magnitude and one may hold a large
share of all rows, so each fit has two exact paths chosen from counted
sizes:

* a dataset with at most ``max_rows_in_task`` rows is fitted inside one
  task: its rows are a proven-bounded block of three double columns.
  Rows are hash-partitioned by dataset into a task count derived from the
  counted rows (an explicit count, so adaptive execution does not fold
  the CPU-heavy fits into a few tasks) and sorted by dataset.  Logistic
  descent streams whole datasets out of the sorted partition in chunks
  and fits every dataset of a chunk at once: each epoch is a vectorised
  NumPy pass over the chunk in blocks, with sums per dataset, so
  thousands of tiny datasets cost no more than one large one.  The
  perceptron, a sequential rule, runs a tight loop per dataset of a chunk;
* a larger dataset is never held whole.  Logistic descent runs one
  pass per epoch over the cached blocks of all large datasets.
  The perceptron, whose updates depend on every earlier row, streams the
  rows in ``seq`` order through one task per dataset, a batch at a time,
  and runs one job per epoch.

Both paths compute the same formulas and give the same models.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.session import run_folder, ship_package

MAX_ROWS_IN_TASK = 1_000_000
CLAMP = 1e-10

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.LongType(), False),
        T.StructField("epoch", T.IntegerType(), False),
        T.StructField("loss", T.DoubleType(), True),
        T.StructField("accuracy", T.DoubleType(), True),
        T.StructField("w_x", T.DoubleType(), True),
        T.StructField("w_y", T.DoubleType(), True),
        T.StructField("bias", T.DoubleType(), True),
        T.StructField("mistakes", T.LongType(), True),
    ]
)


def dataset_sizes(points: DataFrame) -> DataFrame:
    return points.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_n"))


ROWS_PER_FIT_TASK = 250_000
FIT_CHUNK_ROWS = 250_000


def split_by_size(points: DataFrame, max_rows_in_task: int) -> tuple[DataFrame, DataFrame, DataFrame | None, int]:
    """(rows of bounded datasets, rows of large datasets, ids of large
    datasets or None without any, number of rows in bounded datasets).

    The counts are written with the large datasets in a folder of their own.
    That small table is what both joins read, so the rows of a large dataset
    are told apart where they lie instead of being shuffled to one task.
    """
    spark = points.sparkSession
    path = run_folder(spark, "dataset_sizes")
    large = (F.col("_n") > max_rows_in_task).cast("int")
    dataset_sizes(points).withColumn("large", large).write.partitionBy("large").parquet(path)
    sizes = spark.read.schema("dataset_id long, _n long, large int").parquet(path)
    rows = {r["large"]: r["n"] for r in sizes.groupBy("large").agg(F.sum("_n").alias("n")).collect()}
    small_rows = int(rows.get(0, 0))
    if 1 not in rows:
        return points, points.limit(0), None, small_rows
    ids = sizes.where("large = 1").select("dataset_id")
    return points.join(ids, "dataset_id", "left_anti"), points.join(ids, "dataset_id", "left_semi"), ids, small_rows


def by_dataset(points: DataFrame, rows: int) -> DataFrame:
    """Rows hash-partitioned by dataset into enough tasks for ``rows`` rows
    of fitting work (never fewer than the cluster's parallelism)."""
    spark = points.sparkSession
    ship_package(spark)
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_FIT_TASK))
    return points.repartition(tasks, "dataset_id")


def whole_groups(batches, key: str, chunk_rows: int = FIT_CHUNK_ROWS):
    """Frames of complete ``key`` groups from batches sorted by ``key``.

    Rows are gathered until at least ``chunk_rows`` are held; every group
    but the last (which may continue in the next batch) is then released.
    A frame holds at most ``chunk_rows`` plus one group's rows.
    """
    held: list[pd.DataFrame] = []
    n = 0
    check_at = chunk_rows
    for pdf in batches:
        if len(pdf) == 0:
            continue
        held.append(pdf)
        n += len(pdf)
        if n < check_at:
            continue
        cur = pd.concat(held, ignore_index=True)
        done = (cur[key] != cur[key].iloc[-1]).to_numpy()
        if done.any():
            yield cur[done]
            rest = cur[~done].reset_index(drop=True)
            held, n = [rest], len(rest)
            check_at = n + chunk_rows
        else:
            held = [cur]
            check_at = n + chunk_rows
    if held:
        cur = pd.concat(held, ignore_index=True)
        if len(cur):
            yield cur


# ------------------------------------------------------------ logistic


BLOCK_ROWS = 16_384  # rows of a pass whose columns stay in a core's cache


def _logistic_sums(x, y, t, counts, w) -> np.ndarray:
    """Per dataset the sums over its points of the loss, the right answers, and the loss's slope by w_x, w_y and bias.

    Points are sorted by dataset, ``counts`` of them each; ``w`` has a row
    for each parameter and a column for each dataset.
    """
    w_x, w_y, bias = (v[0] if len(counts) == 1 else np.repeat(v, counts) for v in w)
    with np.errstate(over="ignore"):
        p = 1.0 / (1.0 + np.exp(-(w_x * x + w_y * y + bias)))
    q = np.clip(p, CLAMP, 1.0 - CLAMP)
    loss = -np.log(np.abs(q - (1.0 - t)))  # of q for target 1, of 1 - q for target 0
    right = (p >= 0.5) == (t == 1.0)
    g = np.where(p == q, p - t, 0.0)
    if len(counts) == 1:
        return np.array([[loss.sum()], [np.count_nonzero(right)], [g @ x], [g @ y], [g.sum()]])
    return np.add.reduceat(np.stack([loss, right, g * x, g * y, g]), np.cumsum(counts) - counts, axis=1)


def _logistic_segments(seg, n_seg, x, y, t, w, epochs, rate):
    """Evaluate and update ``epochs`` times, for many datasets at once.

    Evaluation k gives the loss and accuracy at the parameters after k
    updates.  ``seg`` numbers each row's dataset 0..n_seg-1 in ascending
    order.  Every pass goes through the rows in blocks.  Returns an array of shape
    (epochs + 1, 5, n_seg): loss, accuracy, w_x, w_y, bias per evaluation.
    """
    blocks = []
    for low in range(0, len(seg), BLOCK_ROWS):
        own = slice(low, low + BLOCK_ROWS)
        first, last = seg[own][0], seg[own][-1]
        blocks.append((slice(first, last + 1), (x[own], y[own], t[own], np.bincount(seg[own] - first))))
    cnt = np.bincount(seg, minlength=n_seg).astype(np.float64)
    params = np.repeat(np.array(w, np.float64)[:, None], n_seg, axis=1)
    ev = np.empty((epochs + 1, 5, n_seg))
    for k in range(epochs + 1):
        sums = np.zeros((5, n_seg))
        for datasets, points in blocks:
            sums[:, datasets] += _logistic_sums(*points, params[:, datasets])
        ev[k, :2], ev[k, 2:] = sums[:2] / cnt, params
        params = params - rate * (sums[2:] / cnt)
    return ev


def _history_frame(ids, ev) -> pd.DataFrame:
    """History of every dataset of ``ids`` from the evaluations of
    ``_logistic_segments``: row e has the loss before update e and the accuracy
    and parameters after it; the last row is the final evaluation."""
    epochs = ev.shape[0] - 1
    n_seg = len(ids)
    e = np.arange(epochs + 1)
    after = np.minimum(e + 1, epochs)
    cols = {
        "dataset_id": np.repeat(np.asarray(ids, dtype=np.int64), epochs + 1),
        "epoch": np.tile(e.astype(np.int32), n_seg),
        "loss": ev[e, 0, :].T.reshape(-1),
        "accuracy": ev[after, 1, :].T.reshape(-1),
        "w_x": ev[after, 2, :].T.reshape(-1),
        "w_y": ev[after, 3, :].T.reshape(-1),
        "bias": ev[after, 4, :].T.reshape(-1),
        "mistakes": pd.arrays.IntegerArray(np.zeros(n_seg * (epochs + 1), np.int64), np.ones(n_seg * (epochs + 1), bool)),
    }
    return pd.DataFrame(cols)


def _frame(rows) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[f.name for f in HISTORY_SCHEMA.fields]).astype(
        {"dataset_id": "int64", "epoch": "int32", "mistakes": "Int64"}
    )


def logistic_history(
    points: DataFrame,
    epochs: int = 500,
    rate: float = 0.1,
    start: tuple[float, float, float] = (0.0, 0.0, 0.0),
    max_rows_in_task: int = MAX_ROWS_IN_TASK,
) -> DataFrame:
    """Per dataset, rows epoch 0..E-1 of the descent history and a row
    epoch = E holding the final parameters and the loss and accuracy at them.

    ``points`` has dataset_id, x, y, t.
    """
    spark = points.sparkSession
    ship_package(spark)
    pts = points.select("dataset_id", "x", "y", F.col("t").cast("double").alias("t"))
    small, big, big_ids, small_rows = split_by_size(pts, max_rows_in_task)

    def fit(batches):
        for chunk in whole_groups(batches, "dataset_id"):
            ids, seg = np.unique(chunk["dataset_id"].to_numpy(np.int64), return_inverse=True)
            ev = _logistic_segments(
                seg, len(ids),
                chunk["x"].to_numpy(np.float64), chunk["y"].to_numpy(np.float64), chunk["t"].to_numpy(np.float64),
                start, epochs, rate,
            )
            yield _history_frame(ids, ev)

    out = by_dataset(small, small_rows).sortWithinPartitions("dataset_id").mapInPandas(fit, HISTORY_SCHEMA)
    if big_ids is not None:
        out = out.unionByName(_logistic_big(spark, big, epochs, rate, start))
    return out


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of points as one row: its datasets, their numbers of points, and x, y and t sorted by dataset."""
    for batch in batches:
        if len(batch):
            dataset, *columns = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            ids, counts = np.unique(dataset, return_counts=True)
            points = np.stack(columns)[:, np.argsort(dataset, kind="stable")]
            yield pa.record_batch([pa.array([ids]), pa.array([counts]), pa.array([points.tobytes()], pa.binary())], names=["ids", "counts", "points"])


def _logistic_big(spark, big, epochs, rate, start) -> DataFrame:
    """Distributed descent for large datasets, one pass over their cached points per epoch.

    The points lie in blocks, spread evenly whatever dataset they belong to.
    Every partition gives one row of sums for an epoch.  The parameters and the
    history pass through Spark's driver: 20 KB for 500 epochs of a dataset,
    which has more points than a task may hold.
    """
    ids, sizes = np.array(sorted(tuple(r) for r in dataset_sizes(big).collect())).T
    cores = spark.sparkContext.defaultParallelism
    tasks = cores * math.ceil(sizes.sum() / (cores * MAX_ROWS_IN_TASK))
    packed = big.select("dataset_id", "x", "y", "t").mapInArrow(_packed, "ids array<long>, counts array<long>, points binary")
    # As an RDD of arrays a pass costs half as much as one over a table.
    blocks = packed.repartition(tasks).rdd.map(lambda r: (np.searchsorted(ids, r.ids), np.array(r.counts), np.frombuffer(r.points).reshape(3, -1)))
    blocks.persist(StorageLevel.MEMORY_AND_DISK)

    def sums_at(params: np.ndarray) -> np.ndarray:
        def run(own: Iterator[tuple]) -> Iterator[np.ndarray]:
            sums = np.zeros((5, len(ids)))
            for at, counts, points in own:
                sums[:, at] += _logistic_sums(*points, counts, params[:, at])
            yield sums

        return sum(blocks.mapPartitions(run).collect())

    params = np.repeat(np.array(start, np.float64)[:, None], len(ids), axis=1)
    ev = np.empty((epochs + 1, 5, len(ids)))
    try:
        for k in range(epochs + 1):
            means = sums_at(params) / sizes
            ev[k, :2], ev[k, 2:] = means[:2], params
            params = params - rate * means[2:]
    finally:
        blocks.unpersist()
    history = spark.createDataFrame(_history_frame(ids, ev).drop(columns="mistakes"), HISTORY_SCHEMA[:-1])
    return history.withColumn("mistakes", F.lit(None).cast("long"))


# ---------------------------------------------------------- perceptron


def perceptron_pass(x, y, t, wx, wy, b, rate):
    """One ordered pass of the perceptron rule; returns (wx, wy, b, mistakes).

    Targets are 0 or 1.  Lists, which are faster to go through than arrays,
    are taken as they are, so that several passes can share them.
    """
    mistakes = 0
    for xi, yi, ti in zip(*(v if isinstance(v, list) else v.tolist() for v in (x, y, t))):
        if (wx * xi + wy * yi + b >= 0) != ti:
            mistakes += 1
            step = rate if ti else -rate
            wx = wx + step * xi
            wy = wy + step * yi
            b = b + step
    return wx, wy, b, mistakes


STATE_SCHEMA = "dataset_id long, w_x double, w_y double, bias double, mistakes long"


def perceptron_history(
    points: DataFrame,
    epochs: int = 25,
    rate: float = 0.01,
    start: tuple[float, float, float] = (0.0, 0.0, 0.0),
    max_rows_in_task: int = MAX_ROWS_IN_TASK,
) -> DataFrame:
    """Per dataset and epoch 1..E: parameters at the end of the epoch and the
    number of mistakes in it.  Rows are visited in ascending ``seq``."""
    spark = points.sparkSession
    ship_package(spark)
    pts = points.select("dataset_id", "seq", "x", "y", F.col("t").cast("double").alias("t"))
    small, big, big_ids, small_rows = split_by_size(pts, max_rows_in_task)

    def fit(batches):
        for chunk in whole_groups(batches, "dataset_id"):
            ids, first = np.unique(chunk["dataset_id"].to_numpy(), return_index=True)
            x, y, t = chunk["x"].to_numpy(), chunk["y"].to_numpy(), (chunk["t"] == 1).to_numpy()
            rows = []
            for d, low, high in zip(ids.tolist(), first, [*first[1:], len(chunk)]):
                own = [v[low:high].tolist() for v in (x, y, t)]
                w, mistakes = start, None
                for e in range(1, epochs + 1):
                    if mistakes != 0:  # a pass without mistakes changes nothing, nor do those after it
                        *w, mistakes = perceptron_pass(*own, *w, rate)
                    rows.append((d, e, None, None, *w, mistakes))
            yield _frame(rows)

    out = by_dataset(small, small_rows).sortWithinPartitions("dataset_id", "seq").mapInPandas(fit, HISTORY_SCHEMA)
    if big_ids is not None:
        out = out.unionByName(_perceptron_big(spark, big, big_ids, epochs, rate, start))
    return out


def perceptron_one_pass(
    points: DataFrame,
    start: tuple[float, float, float] = (0.5, 0.5, 0.5),
    rate: float = 0.01,
    max_rows_in_task: int = MAX_ROWS_IN_TASK,
) -> DataFrame:
    """One ordered pass per dataset from the given parameters."""
    h = perceptron_history(points, epochs=1, rate=rate, start=start, max_rows_in_task=max_rows_in_task)
    return h.select("dataset_id", "w_x", "w_y", "bias", "mistakes")


def _perceptron_big(spark, big, big_ids, epochs, rate, start) -> DataFrame:
    """Ordered passes over large datasets, one job per epoch.

    The rows are sorted by dataset and ``seq`` once.  A task streams its
    datasets and carries the three parameters from one batch to the next.
    """
    path = run_folder(spark, "perceptron_large")
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = (
        big.repartition(tasks, "dataset_id").sortWithinPartitions("dataset_id", "seq").persist(StorageLevel.MEMORY_AND_DISK)
    )
    state = big_ids.select("dataset_id", *[F.lit(float(v)).alias(c) for c, v in zip(("w_x", "w_y", "bias"), start)])

    def one_pass(batches):
        dataset, mistakes = None, 0
        for pdf in batches:
            for d, part in pdf.groupby("dataset_id", sort=False):
                if d != dataset:
                    if dataset is not None:
                        yield pd.DataFrame([(dataset, *w, mistakes)], columns=names)
                    dataset, mistakes = d, 0
                    w = tuple(float(part[c].iloc[0]) for c in ("w_x", "w_y", "bias"))
                *w, m = perceptron_pass(part["x"], part["y"], part["t"] == 1, *w, rate)
                mistakes += m
        if dataset is not None:
            yield pd.DataFrame([(dataset, *w, mistakes)], columns=names)

    names = ["dataset_id", "w_x", "w_y", "bias", "mistakes"]
    try:
        for e in range(1, epochs + 1):
            # The stored order outlives a broadcast join; the sort only runs when the join is another.
            ordered = rows.join(state, "dataset_id").sortWithinPartitions("dataset_id", "seq")
            ordered.mapInPandas(one_pass, STATE_SCHEMA).write.parquet(f"{path}/epoch={e}")
            state = spark.read.parquet(f"{path}/epoch={e}").drop("mistakes")
    finally:
        rows.unpersist()
    nothing = F.lit(None).cast("double")
    return spark.read.parquet(path).select(
        "dataset_id", "epoch", nothing.alias("loss"), nothing.alias("accuracy"), "w_x", "w_y", "bias", "mistakes"
    )
