"""Find near-duplicate vectors: spherical k-means cells, blocked cosine products within them.

Several independent sets of centroids are fitted.  A vector belongs to one cell
of each set, that of the centroid with the largest dot product.  Two close
vectors can lie on both sides of a border, but hardly in every set; they are
compared in the first set where they share a cell.

The exact way needs one set only.  If two unit vectors x and y have a cosine of
t or more, and y lies in the cell of c2 while x lies in that of c1, then
x.(c1 - c2) <= sqrt(1 - t^2) |c1 - c2|.  So each vector is a guest in every
lower-numbered cell for which that holds, and each linked pair meets in exactly
one cell whatever the centroids are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.links import compared, grouped, in_block_pairs
from kestrel.session import run_folder, ship_package

BLOCK_ROWS = 2048


def spherical_centroids(vectors: DataFrame, width: int, rows: int, sample_rows: int, seed: int) -> np.ndarray:
    """Unit centroids of the vectors of length ``width`` (``rows`` in all), fitted on about ``sample_rows`` of them.

    There are half as many as the root of ``rows``, so the cells and their members grow alike; at least 20 rows are
    sampled for each.
    """
    cells = max(2, math.ceil(rows**0.5 / 2))
    share = min(1.0, max(sample_rows, 20 * cells) / rows)
    drawn = F.xxhash64("vector", F.lit(seed)).bitwiseAND((1 << 40) - 1) <= int(share * (1 << 40))
    sample = vectors.where(F.size("vector") == width).where(drawn).select(array_to_vector("vector").alias("features"))
    centers = np.array(KMeans(k=cells, distanceMeasure="cosine", initMode="random", maxIter=8, seed=seed).fit(sample).clusterCenters())
    return centers / np.linalg.norm(centers, axis=1, keepdims=True)


def _units(column: pa.Array) -> np.ndarray:
    x = np.stack(column.to_numpy(zero_copy_only=False))
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _nearest(sets: list[np.ndarray]):
    """Each vector once for every set: its cell there, and its cells in the sets before, each NaN from the set itself on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            fits = np.flatnonzero(batch.column("vector").value_lengths().to_numpy() == sets[0].shape[1])
            cells = np.zeros((len(batch), len(sets)), np.int64)
            if len(fits):
                x = _units(batch.column("vector").take(pa.array(fits)))
                cells[fits] = np.stack([(x @ centers.T).argmax(axis=1) for centers in sets], axis=1)
            for k in range(len(sets)):
                before = np.where(np.arange(len(sets)) < k, cells, np.nan)
                rows = np.arange(len(batch)) if not k else fits  # vectors of other lengths share one cell of their length
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, before[rows].size + 1, len(sets), dtype=np.int32)), pa.array(before[rows].ravel(), from_pandas=False))
                own = batch.take(pa.array(rows))
                yield pa.record_batch([*own.columns, pa.array(cells[rows, k] * len(sets) + k), pa.array(np.ones(len(rows), bool)), lists], names=[*own.schema.names, "cell", "home", "before"])

    return run


def _cells(centers: np.ndarray, threshold: float):
    apart = np.linalg.norm(centers[:, None] - centers[None], axis=2) * np.sqrt(1 - threshold**2) + 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            column = batch.column("vector")
            sizes = column.value_lengths().to_numpy()
            near = np.zeros((len(batch), len(centers)), bool)
            cell = np.zeros(len(batch), np.int64)
            fits = np.flatnonzero(sizes == centers.shape[1]) if len(centers) > 1 else []
            if len(fits):  # vectors of other lengths stay in the first cell of their length
                x = _units(column.take(pa.array(fits)))
                dots = x @ centers.T
                cell[fits] = dots.argmax(axis=1)
                own = cell[fits]
                near[fits] = (dots[np.arange(len(x)), own][:, None] - dots <= apart[own]) & (np.arange(len(centers)) < own[:, None])
            near[np.arange(len(batch)), cell] = True
            row, at = np.nonzero(near)
            rows = batch.take(pa.array(row))
            none = pa.array([[]] * len(row), pa.list_(pa.float64()))
            yield pa.record_batch([*rows.columns, pa.array(at), pa.array(cell[row] == at), none], names=[*rows.schema.names, "cell", "home", "before"])

    return run


def _similar(threshold: float, sets: int):
    """Compare vectors that follow their cells in the sets before; pairs that share one of these have been compared there."""

    def compare(vectors: list) -> np.ndarray:
        x = np.array(vectors, np.float64)
        before, x = x[:, :sets], x[:, sets:]
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        linked = np.empty((len(x), len(x)), bool)
        for k in range(0, len(x), 256):
            linked[k : k + 256] = x[k : k + 256] @ x.T >= threshold
        for cell in before.T:
            linked &= cell[:, None] != cell
        return linked

    return compare


def near_duplicate_vectors(
    table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", block_col: str = "label", threshold: float = 0.98, sets: int = 3, exact: bool = False, sample_rows: int = 50_000
) -> DataFrame:
    """For each row its id, the number of other vectors of equal ``block_col`` with a cosine of ``threshold`` or more, and its group.

    Returns ``node`` (the id), ``links``, ``component`` (smallest id reached over links, its own if there are none) and
    ``kept`` (true for that representative).  Vectors that are null, zero, or hold null or non-finite components, rows of
    null block or id, and vectors of different lengths link with nothing.  Equal vectors link with each other and count
    one by one; rows that share an id are one node.

    Each vector is compared in one cell for each of ``sets`` sets of centroids, which finds over 99 in 100 pairs right at
    the threshold and nearly all others; with ``exact``, in as many cells as it takes to find all.  The centroids are
    fitted on samples of about ``sample_rows``.
    """
    spark = table.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "near-duplicate-vectors")
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    good = F.size("vector") > 0
    good &= F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
    rows = table.select(F.col(f"`{id_col}`").cast("long").alias("node"), F.col(f"`{block_col}`").alias("block_key"), vector.alias("vector"))
    rows = rows.withColumn("vector", F.when(good & F.col("node").isNotNull() & F.col("block_key").isNotNull(), F.col("vector")))
    rows.where("vector is not null").groupBy("block_key", "vector").agg(F.min("node").alias("first"), F.count("*").alias("copies")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    common = distinct.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    sets = 1 if exact else sets
    centers = [spherical_centroids(distinct, common["width"], common["count"], sample_rows, seed) if common else np.ones((1, 1)) for seed in range(sets)]
    items = distinct.select("block_key", F.size("vector").alias("width"), F.col("first").alias("node"), "copies", "vector")
    items = items.mapInArrow(_cells(centers[0], threshold) if exact else _nearest(centers), f"block_key {distinct.schema['block_key'].dataType.simpleString()}, width int, node long, copies long, vector array<double>, cell long, home boolean, before array<double>")
    keys = ["block_key", "width", "cell"]
    sizes = items.groupBy(*keys).agg(F.count("*").alias("size"))
    units = in_block_pairs(items.join(sizes, keys), keys, F.ceil(F.col("size") / BLOCK_ROWS))
    units.select(*keys, "low", "high", "block", "node", "copies", "home", F.concat("before", "vector")).mapInArrow(compared(len(keys), _similar(threshold, 0 if exact else sets)), "a long, b long, links long").write.parquet(f"{folder}/links")
    groups = grouped(spark.read.parquet(f"{folder}/links")).withColumnRenamed("node", "first")
    firsts = distinct.join(groups, "first", "left").select("block_key", "vector", "copies", "links", F.coalesce("component", "first").alias("component"))
    links = F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0))
    component = F.coalesce("component", "node")
    return rows.join(firsts, ["block_key", "vector"], "left").select("node", links.alias("links"), component.alias("component"), F.col("node").eqNullSafe(component).alias("kept"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every embedding its near duplicates of the same label, their group, and whether it represents the group."""
    found = near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.select(F.col("node").alias("vec_id"), F.col("links").alias("n_links"), F.col("component").alias("component_id"), "kept")
