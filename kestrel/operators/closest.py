"""The closest reference image of every image, by the summed squares of their bytes' differences.

Reference images are dealt to cells around some of themselves.  An image is
compared only with cells that may hold a closer one than those centres: no
image of a cell can be nearer than the distance to its centre less the cell's
radius.  Neighbouring cells form groups, and an image is sent to a group once,
however many of its cells it is compared with.  Large cells are cut into parts,
and the images to compare into blocks, so that each task compares two sets of
bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import ship_package

CLOSEST = "image_id long, distance long, nearest_id long, nearest_label int"
COMPARED_ROWS = 1024  # images of either kind whose distances a task holds at a time
GROUP_ROWS = 8192  # reference images in a group of several cells
ROUNDING = 1e-3  # more than the error of a distance, whose square is exact


def _matrix(pixels: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(pixels), np.uint8).reshape(len(pixels), -1).astype(np.float64)


def _in_slices(batches: Iterator[pd.DataFrame], rows: int = COMPARED_ROWS) -> Iterator[pd.DataFrame]:
    """The rows of all batches in frames of at most ``rows``."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start : start + rows]


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact for bytes: all sums are whole numbers below 2^53."""
    return (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * (a @ b.T)


def grouped_cells(centres: np.ndarray, sizes: np.ndarray, rows: int) -> np.ndarray:
    """Per cell the number of its group: from each cell on to the nearest one left, a new group once ``rows`` would be exceeded."""
    apart = squared_distances(centres, centres)
    groups, group, held, cell = np.zeros(len(sizes), np.int64), 0, 0, 0
    for _ in sizes:
        if held and held + sizes[cell] > rows:
            group, held = group + 1, 0
        groups[cell], held = group, held + sizes[cell]
        apart[:, cell] = np.inf
        cell = apart[cell].argmin()
    return groups


def _compared(images: pd.DataFrame, references: pd.DataFrame, centres: np.ndarray, radius: np.ndarray) -> pd.DataFrame:
    """The closest reference of each image in the cells that may hold it, the one with the lowest id on ties."""
    rows = COMPARED_ROWS
    if images.empty or references.empty:
        return pd.DataFrame(columns=[c.split()[0] for c in CLOSEST.split(", ")])
    references = references.sort_values(["cell", "image_id"])
    ids, labels = references["image_id"].to_numpy(), references["label"].to_numpy()
    cells, starts = np.unique(references["cell"], return_index=True)
    away = np.concatenate([np.sqrt(squared_distances(_matrix(part["pixels"]), centres[cells])) for part in _in_slices(iter([images]))])
    reach = images["reach"].to_numpy()
    best, at = np.full(len(images), np.inf), np.zeros(len(images), np.int64)
    for k, (first, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
        near = np.flatnonzero(away[:, k] - radius[cells[k]] <= np.minimum(reach, np.sqrt(best)) + ROUNDING)
        for start in range(0, len(near), rows):
            own = near[start : start + rows]
            pixels = _matrix(images["pixels"].iloc[own])
            for low in range(first, end, rows):
                distances = squared_distances(pixels, _matrix(references["pixels"].iloc[low : min(low + rows, end)]))
                place = distances.argmin(axis=1)
                least, place = distances[np.arange(len(own)), place], low + place
                closer = (least < best[own]) | ((least == best[own]) & (ids[place] < ids[at[own]]))
                best[own[closer]], at[own[closer]] = least[closer], place[closer]
    met = np.isfinite(best)
    return pd.DataFrame({"image_id": images["image_id"][met], "distance": best[met].astype(np.int64), "nearest_id": ids[at[met]], "nearest_label": labels[at[met]]})


def closest_images(images: DataFrame, references: DataFrame, max_cells: int = 1024, part_rows: int = 50_000) -> DataFrame:
    """Per image the distance, id and label of its closest reference; no rows without references.

    Both tables have image_id (unique), label and pixels, of one length.
    They are read several times and should be stored.  The centres, at most
    ``max_cells`` images, and the cells' sizes and radii pass through the
    driver; ``part_rows`` bounds the images of either kind in a task.
    """
    spark = images.sparkSession
    ship_package(spark)
    cells = min(max_cells, math.isqrt(references.count()))
    if not cells:
        return spark.createDataFrame([], CLOSEST)
    centres = _matrix(references.orderBy(F.xxhash64("image_id"), "image_id").select("pixels").limit(cells).toPandas()["pixels"])

    def in_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _in_slices(batches):
            distances = squared_distances(_matrix(batch["pixels"]), centres)
            yield batch.assign(cell=distances.argmin(axis=1).astype(np.int32), away=np.sqrt(distances.min(axis=1)))

    fields = "image_id long, label int, pixels binary"
    dealt = references.select("image_id", "label", "pixels").mapInPandas(in_cells, fields + ", cell int, away double")
    sizes, radius = np.zeros(cells, np.int64), np.zeros(cells)
    for s in dealt.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("radius")).collect():
        sizes[s.cell], radius[s.cell] = s.n, s.radius
    groups = grouped_cells(centres, sizes, min(GROUP_ROWS, part_rows))
    parts = np.maximum(1, np.ceil(np.bincount(groups, sizes) / part_rows)).astype(int)
    blocks = max(1, math.ceil(images.count() / part_rows))

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _in_slices(batches):
            away = np.sqrt(squared_distances(_matrix(batch["pixels"]), centres))
            reach = away.min(axis=1)
            near = (away - radius <= reach[:, None] + ROUNDING) & (sizes > 0)
            yield batch.assign(reach=reach, groups=[np.unique(groups[row]).tolist() for row in near])

    def compared(images: pd.DataFrame, references: pd.DataFrame) -> pd.DataFrame:
        return _compared(images, references, centres, radius)

    part_count = F.lit(parts.tolist())[F.col("group")]
    place = F.xxhash64("image_id")
    left = images.select("image_id", "pixels").mapInPandas(candidates, "image_id long, pixels binary, reach double, groups array<int>")
    left = left.select("image_id", "pixels", "reach", F.pmod(place, F.lit(blocks)).alias("block"), F.explode("groups").alias("group"))
    left = left.withColumn("part", F.explode(F.sequence(F.lit(0), part_count - 1)))
    right = dealt.withColumn("group", F.lit(groups.tolist())[F.col("cell")]).withColumn("part", F.pmod(place, part_count).cast("int"))
    right = right.drop("away").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    keys = ["group", "part", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compared, CLOSEST)
    best = F.min(F.struct("distance", "nearest_id", "nearest_label")).alias("best")
    return found.groupBy("image_id").agg(best).select("image_id", "best.*")
