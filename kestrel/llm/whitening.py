"""Whiten vectors: project them on their main components, each scaled to unit deviation.

The components are right singular vectors of the centred rows X, found by
Golub-Kahan-Lanczos bidiagonalisation.  Each step is one distributed pass that
gives X'(Xv) for the newest direction v; Spark's driver only holds vectors as
wide as the table's.  The left vectors u have one entry for each row, so they
are kept as the combinations of X's columns that they are, and both sides are
made orthogonal to all vectors before them.  A small bidiagonal matrix then
gives the components and deviations.

One sequence finds each deviation once.  So another one starts, orthogonal to
the components found, until its largest deviation is below theirs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import run_folder, ship_package

BLOCK_ROWS = 4096
#: Beyond this error, in units of the largest deviation, a component isn't settled.
TOLERANCE = 1e-14


def whole_steps(vector_col: str, steps: float) -> F.Column:
    """A vector's entries in whole steps of 1 / ``steps``, rounded down; null if it is null or holds null or non-finite entries."""
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    good = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(good, F.transform(vector, lambda v: F.floor(v * steps)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _blocks(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), BLOCK_ROWS):
                yield pa.record_batch([pa.array([_matrix(batch.column("x").slice(k, BLOCK_ROWS), width).tobytes()], pa.binary())], names=["block"])

    return run


def _summed(blocks: DataFrame, of_block: Callable[[np.ndarray], np.ndarray], width: int, kind: str) -> np.ndarray:
    """The sum of ``of_block`` over all blocks of rows; tasks add up their own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column("block"):
                part = of_block(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    rows = blocks.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r.value for r in sorted(rows)])


def _orthogonal(x: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """``x`` without its parts along the unit vectors of ``basis``; twice, as once leaves rounding errors."""
    if basis:
        b = np.array(basis)
        for _ in range(2):
            x = x - (b @ x) @ b
    return x


def bidiagonalised(product: Callable[[np.ndarray], np.ndarray], width: int, components: int, known: list[np.ndarray], floor: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values, and their right vectors, of a matrix X that has no part along ``known``; ``product``: v -> X'(Xv).

    Ends when the first ``components`` are settled, or the largest is sure to be below ``floor``.
    """
    v = _orthogonal(np.random.default_rng(seed).normal(size=width), known)
    v /= np.linalg.norm(v)
    right, left, images = [], [], []  # v; u = X a as its a; X'u
    diagonal, above = [], []
    while True:
        right.append(v)
        a, image = v, _orthogonal(product(v), known)
        for _ in range(2 if left else 0):
            shares = np.array(left) @ image
            a, image = a - shares @ np.array(left), image - shares @ np.array(images)
        size = np.sqrt(max(0.0, a @ image))
        diagonal.append(size)
        ended = size <= TOLERANCE * max(diagonal)
        if not ended:
            left.append(a / size)
            images.append(image / size)
            rest = _orthogonal(images[-1] - size * v, [*known, *right])
            above.append(np.linalg.norm(rest))
            ended = len(known) + len(right) == width or above[-1] <= TOLERANCE * max(diagonal)
        small = np.diag(diagonal) + np.diag(above[: len(diagonal) - 1], 1)
        p, values, q = np.linalg.svd(small)
        errors = np.zeros(len(values)) if ended else above[-1] * np.abs(p[-1])
        settled = errors[:components].max() <= TOLERANCE * values[0] and len(values) >= components
        if ended or settled or values[0] + errors[0] < floor * (1 - 1e-9):
            return values[:components], q[:components] @ np.array(right)
        v = rest / above[-1]


def main_components(product: Callable[[np.ndarray], np.ndarray], width: int, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``components`` largest singular values and their right vectors, equal ones as often as they occur; fewer if the others are 0."""
    values, vectors = np.zeros(0), np.zeros((0, width))
    while len(vectors) < width:
        floor = values[components - 1] if len(values) >= components else 0.0
        more, found = bidiagonalised(product, width, components, list(vectors), floor, seed=len(vectors))
        new = more > max(1e-7 * max([*values, *more]), floor * (1 - 1e-9))
        if not new.any():
            break
        values, vectors = np.append(values, more[new]), np.concatenate([vectors, found[new]])
        order = np.argsort(-values, kind="stable")
        values, vectors = values[order], vectors[order]
    return values[:components], vectors[:components]


def _whitened(n: int, sums: np.ndarray, directions: np.ndarray):
    width = len(sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x, k = _matrix(batch.column("x"), width), directions.shape[1]
            exact = n * (float(np.abs(x).max()) + 1) + float(np.abs(sums).max()) < np.sqrt(2.0**62 / width)
            apart = n * x - sums if exact else n * x.astype(object) - sums.astype(object)
            deviation = (apart * apart).sum(axis=1)
            projected = (x - sums / n) @ directions
            rows = batch.column("row").take(pa.array(np.repeat(np.arange(len(x)), k)))
            yield pa.record_batch(
                [rows, pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.repeat(deviation, k), pa.int64()), pa.array(projected.ravel())],
                names=["row", "component", "deviation", "whitened"],
            )

    return run


def whitened_vectors(table: DataFrame, vector_col: str = "embedding", components: int = 4, steps: float = 256) -> DataFrame:
    """Each vector's place along the main components of all distinct ones, one row for each component, in units of its deviation.

    Vectors count in whole steps of 1 / ``steps``, so that equal ones are found and sums are exact.  Returns ``row`` (the
    other columns), ``component`` (1 has the largest deviation), ``n`` (distinct vectors), ``deviation`` (squared distance
    of n times the vector from the sum of all; fails if it needs more than 63 bits), ``whitened``, ``explained`` (the
    component's share of the total variance) and ``identity_error`` (how far the covariance of the whitened distinct
    vectors is from the identity at most).

    Vectors that are null, empty, hold null or non-finite entries, or aren't of the most frequent length get no rows.
    Repeated vectors are fitted once and all returned.  Vectors that vary along fewer directions have fewer components;
    an empty table, or a single distinct vector, gives none.
    """
    spark = table.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "whitening")
    rows = table.select(F.struct(*[F.col(f"`{c}`") for c in table.columns if c != vector_col]).alias("row"), whole_steps(vector_col, steps).alias("x"))
    rows.where("size(x) > 0").select("x").distinct().write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    common = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width, n = (common["width"], common["count"]) if common else (1, 0)
    blocks = distinct.where(F.size("x") == width).mapInArrow(_blocks(width), "block binary").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        directions, explained, error = np.zeros((width, 0)), np.zeros(0), 0.0
        sums = np.zeros(width, np.int64)
        if n > 1:
            sums = _summed(blocks, lambda x: x.sum(axis=0), width, "long")
            mean = sums / n

            def product(v: np.ndarray) -> np.ndarray:
                return _summed(blocks, lambda x: ((x - mean) @ v) @ (x - mean), width, "double")

            total = _summed(blocks, lambda x: ((x - mean) ** 2).sum(axis=0), width, "double").sum()
            values, vectors = main_components(product, width, components)
            directions, explained = vectors.T * (np.sqrt(n) / values), values**2 / total
            k = len(values)
            if k:
                products = _summed(blocks, lambda x: (lambda w: np.append(w.sum(axis=0), w.T @ w))((x - mean) @ directions), width, "double") / n
                error = float(np.abs(products[k:].reshape(k, k) - np.outer(products[:k], products[:k]) - np.eye(k)).max())
    finally:
        blocks.unpersist()
    found = rows.where(F.size("x") == width).mapInArrow(_whitened(max(n, 1), sums, directions), f"row {rows.schema['row'].dataType.simpleString()}, component int, deviation long, whitened double")
    share = F.element_at(F.array(*[F.lit(float(x)) for x in explained], F.lit(None).cast("double")), F.col("component"))
    return found.select("row", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", share.alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every embedding its whitened place along each of the four main components of all embeddings."""
    found = whitened_vectors(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding"))
    return found.select("row.vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
