"""Full-batch linear models: logistic descent, scoring and gradients.

Training rows never leave the executors.  They are compressed to one weighted
row per distinct (feature vector, label) and cached as matrices.  Each epoch is
one pass over these: every partition gives one row of sums (losses and
gradients), however many models are trained side by side, and the new weights
travel with the next pass.  For features drawn from a small domain the matrices
stay small however large the table grows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.core import sigmoid
from kestrel.session import ship_package

#: Of labels and predicted probabilities (arrays): the loss of each row.
LossFn = Callable[[np.ndarray, np.ndarray], np.ndarray]
#: Of labels, probabilities and scores: the loss's slope by the score.
DeltaFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def bce_loss(y: np.ndarray, p: np.ndarray) -> np.ndarray:
    """-(y ln p + (1 - y) ln(1 - p)), unguarded: a certain wrong answer is +Infinity."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return -(np.where(y == 0, 0.0, y * np.log(p)) + np.where(y == 1, 0.0, (1.0 - y) * np.log(1.0 - p)))


def bce_delta(y, p, z):
    """Cross-entropy with a sigmoid output: dL/dz = p - y (also of Columns)."""
    return p - y


def half_mse_loss(y: np.ndarray, p: np.ndarray) -> np.ndarray:
    return 0.5 * (p - y) * (p - y)


def mse_delta(y, p, z):
    """Squared error with a sigmoid output: (p - y) p (1 - p) (also of Columns)."""
    return (p - y) * p * (1.0 - p)


LOSSES: dict[str, tuple[LossFn, DeltaFn]] = {
    "bce": (bce_loss, bce_delta),
    "mse": (half_mse_loss, mse_delta),
}


def linear_score(features: list[str], weights: list[float]) -> Column:
    """x . w as an unrolled sum, evaluated left to right."""
    z = None
    for c, w in zip(features, weights):
        t = F.col(c) * F.lit(float(w))
        z = t if z is None else z + t
    return z if z is not None else F.lit(0.0)


@dataclass
class LinearFit:
    weights: list[float]
    losses: list[float] = field(default_factory=list)
    weight_history: list[list[float]] = field(default_factory=list)


@dataclass(frozen=True)
class Objective:
    """What one model minimises, over all rows but those of the fold ``without``."""

    loss: LossFn
    delta: DeltaFn
    without: int | None = None


def compress(df: DataFrame, features: list[str], label: str, *more: str) -> DataFrame:
    """One row per distinct (features, label, more) with its multiplicity ``_n``."""
    return df.groupBy(*features, label, *more).agg(F.count(F.lit(1)).cast("double").alias("_n"))


ROWS_PER_PARTITION = 500_000


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            rows = np.column_stack([c.cast(pa.float64()).to_numpy(zero_copy_only=False) for c in batch.columns])
            yield pa.record_batch([pa.array([rows.tobytes()], pa.binary())], names=["block"])


def training_blocks(df: DataFrame, features: list[str], label: str, fold: str | None = None) -> DataFrame:
    """The compressed training rows (features, label, fold, multiplicity) as matrices, cached.

    A pass pays a scheduling cost per task, so the partitions are sized to
    hold about ``ROWS_PER_PARTITION`` compressed rows each.
    """
    ship_package(df.sparkSession)
    rows = compress(df.withColumn("_fold", F.col(fold) if fold else F.lit(-1)), features, label, "_fold")
    rows = rows.select(*features, label, "_fold", "_n").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parts = max(1, -(-rows.count() // ROWS_PER_PARTITION))
        blocks = rows.coalesce(parts).mapInArrow(_blocks, "block binary").persist(StorageLevel.MEMORY_AND_DISK)
        blocks.count()
    finally:
        rows.unpersist()
    return blocks


def summed(blocks: DataFrame, width: int, of_rows: Callable[..., np.ndarray]) -> np.ndarray | None:
    """The sum over all blocks of ``of_rows(x, y, fold, n)``, an array of fixed shape; None without rows.

    Only one row per partition reaches Spark's driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column("block"):
                rows = np.frombuffer(block.as_buffer()).reshape(-1, width + 3)
                with np.errstate(over="ignore", invalid="ignore"):
                    part = of_rows(rows[:, :width], rows[:, width], rows[:, width + 1], rows[:, width + 2])
                    total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array([total.ravel().tolist()], pa.list_(pa.float64())), pa.array([list(total.shape)], pa.list_(pa.int32()))], names=["sums", "shape"])

    parts = blocks.mapInArrow(run, "sums array<double>, shape array<int>").collect()
    return np.sum([p.sums for p in parts], axis=0).reshape(parts[0].shape) if parts else None


def _sums(blocks: DataFrame, objectives: list[Objective], weights: np.ndarray) -> np.ndarray:
    """For each model: rows, summed loss, and summed gradient at its weights."""

    def of_rows(x: np.ndarray, y: np.ndarray, fold: np.ndarray, n: np.ndarray) -> np.ndarray:
        scores = x @ weights.T
        out = []
        for k, model in enumerate(objectives):
            used = slice(None) if model.without is None else fold != model.without
            own, z, times = y[used], scores[used, k], n[used]
            p = 1.0 / (1.0 + np.exp(-z))
            out.append([times.sum(), (times * model.loss(own, p)).sum(), *((times * model.delta(own, p, z)) @ x[used])])
        return np.array(out)

    found = summed(blocks, weights.shape[1], of_rows)
    return np.zeros((len(objectives), 2 + weights.shape[1])) if found is None else found


def descend(
    blocks: DataFrame, objectives: list[Objective], weights: np.ndarray, epochs: int, rate: float | None = None, mean_rate: float = 0.15
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Train all models side by side, one pass over the blocks per epoch: ``w -= rate * sum(delta * x)``.

    ``weights``: a row for each model.  ``rate`` defaults to ``mean_rate`` divided by the model's training rows.  Returns
    the weights and the mean losses after each epoch (epoch, model, ...), and the models' training rows.
    """
    width = weights.shape[1]
    now = _sums(blocks, objectives, weights)
    rows = now[:, 0]
    rates = np.full(len(rows), rate) if rate is not None else np.divide(mean_rate, rows, out=np.zeros(len(rows)), where=rows > 0)
    history, losses = np.zeros((epochs, len(rows), width)), np.full((epochs, len(rows)), np.nan)
    for e in range(epochs):
        with np.errstate(over="ignore", invalid="ignore"):
            weights = weights - rates[:, None] * now[:, 2:]
        now = _sums(blocks, objectives, weights)
        history[e] = weights
        np.divide(now[:, 1], rows, out=losses[e], where=rows > 0)
    return history, losses, rows


def fit_full_batch(
    df: DataFrame,
    features: list[str],
    label: str,
    epochs: int = 10,
    rate: float | None = None,
    mean_rate: float = 0.15,
    loss: str | tuple[LossFn, DeltaFn] = "bce",
    weights: list[float] | None = None,
) -> LinearFit:
    """Full-batch descent ``w -= rate * sum(delta * x)`` with a sigmoid output.

    ``rate`` defaults to ``mean_rate / n``: a summed gradient grows with the
    row count, so a fixed rate per row keeps the step size stable as the
    table grows.  ``loss`` is 'bce', 'mse' or a caller's (loss, delta) pair
    of functions on arrays.  The history holds, per epoch, the mean loss at
    the weights after that epoch's update, None without rows.
    """
    start = np.zeros(len(features)) if weights is None else np.array(weights, np.float64)
    blocks = training_blocks(df, features, label)
    try:
        objective = Objective(*(LOSSES[loss] if isinstance(loss, str) else loss))
        history, losses, rows = descend(blocks, [objective], start[None], epochs, rate, mean_rate)
    finally:
        blocks.unpersist()
    steps = [w.tolist() for w in history[:, 0]]
    return LinearFit(steps[-1] if steps else start.tolist(), [float(v) if rows[0] else None for v in losses[:, 0]], steps)


def logistic_scores(df: DataFrame, w_x: float, w_y: float, b: float) -> DataFrame:
    """p = sigmoid(w_x x + w_y y + b), dp = p (1 - p), pred = (p >= 0.5)."""
    z = F.col("x") * F.lit(float(w_x)) + F.col("y") * F.lit(float(w_y)) + F.lit(float(b))
    p = sigmoid(z)
    return df.select(
        "*",
        p.alias("p"),
    ).withColumn("dp", F.col("p") * (F.lit(1.0) - F.col("p"))).withColumn(
        "pred", (F.col("p") >= 0.5).cast("int")
    )


def perceptron_scores(df: DataFrame, w_x: float, w_y: float, b: float) -> DataFrame:
    """score = w_x x + w_y y + b and its step output (NaN scores give 0)."""
    z = F.col("x") * F.lit(float(w_x)) + F.col("y") * F.lit(float(w_y)) + F.lit(float(b))
    return df.select("*", z.alias("score")).withColumn(
        "pred",
        F.when(~F.isnan("score") & (F.col("score") >= 0), F.lit(1)).otherwise(F.lit(0)),
    )
