"""Sparse matrix jobs over (product_id, side, i, j, value) cells: multiply
each product's left and right matrices, transpose, sum along axes, and
draw seeded random values for the stored cells.

Matrices are stored as coordinate cells, so a product is a join on the
inner index followed by a grouped sum -- the partial sums are combined
map-side before the shuffle on the output cell."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.core import keyed_uniform
from kestrel.sources import clean
from kestrel.sources.tables import read_table


def _cells(spark, folder) -> DataFrame:
    return read_table(spark, folder, "matrix_cells")


def multiply(cells: DataFrame) -> DataFrame:
    """C = left x right per product, one row per (product_id, i, j) reached by
    at least one present pair; absent and NULL cells are zeros."""
    present = clean.matrix_cells_present(cells)
    left = present.where(F.col("side") == "left").select(
        "product_id", "i", F.col("j").alias("k"), F.col("value").alias("a")
    )
    right = present.where(F.col("side") == "right").select(
        "product_id", F.col("i").alias("k"), "j", F.col("value").alias("b")
    )
    return (
        left.join(right, ["product_id", "k"])
        .groupBy("product_id", "i", "j")
        .agg(F.sum(F.col("a") * F.col("b")).alias("value"))
    )


def matrix_multiply(spark: SparkSession, folder: str) -> DataFrame:
    return multiply(_cells(spark, folder)).select(
        "product_id", F.col("i").cast("int"), F.col("j").cast("int"), "value"
    )


MATRIX_MULTIPLY_SQL = """
WITH c AS (SELECT DISTINCT * FROM matrix_cells WHERE value IS NOT NULL),
l AS (SELECT product_id, i, j AS k, value AS a FROM c WHERE side = 'left'),
r AS (SELECT product_id, i AS k, j, value AS b FROM c WHERE side = 'right')
SELECT l.product_id, CAST(l.i AS INTEGER) AS i, CAST(r.j AS INTEGER) AS j, sum(a * b) AS value
FROM l JOIN r ON l.product_id = r.product_id AND l.k = r.k GROUP BY 1, 2, 3
"""


def matrix_transpose(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored cell with i and j swapped; values unchanged."""
    d = clean.matrix_cells_distinct(_cells(spark, folder))
    return d.select("product_id", "side", F.col("j").alias("i"), F.col("i").alias("j"), "value")


MATRIX_TRANSPOSE_SQL = """
SELECT product_id, side, j AS i, i AS j, value FROM (SELECT DISTINCT * FROM matrix_cells)
"""


def axis_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Row sums, column sums and the total of every matrix.

    Each present cell is fanned out to its row, its column and the total,
    so one scan and one grouped aggregate (combined map-side) give all three:
    axis 'row' per row index, 'col' per column index, 'all' with index NULL.
    """
    p = clean.matrix_cells_present(_cells(spark, folder))
    keys = F.array(
        F.struct(F.lit("row").alias("axis"), F.col("i").cast("int").alias("index")),
        F.struct(F.lit("col").alias("axis"), F.col("j").cast("int").alias("index")),
        F.struct(F.lit("all").alias("axis"), F.lit(None).cast("int").alias("index")),
    )
    fanned = p.select("product_id", "side", "value", F.explode(keys).alias("k"))
    return fanned.groupBy("product_id", "side", F.col("k.axis").alias("axis"), F.col("k.index").alias("index")).agg(
        F.sum("value").alias("sum")
    )


AXIS_SUM_SQL = """
WITH c AS (SELECT DISTINCT * FROM matrix_cells WHERE value IS NOT NULL)
SELECT product_id, side, 'row' AS axis, CAST(i AS INTEGER) AS index, sum(value) AS sum FROM c GROUP BY 1, 2, 4
UNION ALL
SELECT product_id, side, 'col', CAST(j AS INTEGER), sum(value) FROM c GROUP BY product_id, side, j
UNION ALL
SELECT product_id, side, 'all', CAST(NULL AS INTEGER), sum(value) FROM c GROUP BY product_id, side
"""


def random_matrix(
    spark: SparkSession,
    folder: str,
    lo: float = -1.0,
    hi: float = 1.0,
    mean: float = 0.0,
    std: float = 1.0,
    seed: int = 42,
) -> DataFrame:
    """Seeded random values for every stored cell of each matrix.

    Each cell gets a uniform draw in [lo, hi) and a normal draw
    N(mean, std^2) by the Box-Muller transform of two further uniform draws,
    all keyed by (product_id, side, i, j): the values depend only on the
    seed and the cell, never on partitioning, so reruns and retried tasks
    agree.  Cells with a NULL in their key are left out.
    """
    cells = _cells(spark, folder).select("product_id", "side", "i", "j").dropna().distinct()
    key = F.concat_ws(":", F.col("product_id").cast("string"), "side", F.col("i").cast("string"), F.col("j").cast("string"))
    u = keyed_uniform("uniform", key, seed)
    u1 = keyed_uniform("normal1", key, seed)
    u2 = keyed_uniform("normal2", key, seed)
    normal = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return cells.select(
        "product_id",
        "side",
        F.col("i").cast("int"),
        F.col("j").cast("int"),
        (F.lit(float(lo)) + F.lit(float(hi - lo)) * u).alias("uniform"),
        (F.lit(float(mean)) + F.lit(float(std)) * normal).alias("normal"),
    )


def _draw(tag: str, key: str, seed: int = 42) -> str:
    return f"(CAST(('0x' || substr(md5('{seed}:{tag}:' || {key}), 1, 13)) AS BIGINT) / 4503599627370496.0)"


_CELL_KEY = "(CAST(product_id AS VARCHAR) || ':' || side || ':' || CAST(i AS VARCHAR) || ':' || CAST(j AS VARCHAR))"

RANDOM_MATRIX_SQL = f"""
WITH cells AS (
  SELECT DISTINCT product_id, side, CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j FROM matrix_cells
  WHERE product_id IS NOT NULL AND side IS NOT NULL AND i IS NOT NULL AND j IS NOT NULL)
SELECT product_id, side, i, j,
  -1.0 + 2.0 * {_draw('uniform', _CELL_KEY)} AS uniform,
  0.0 + 1.0 * sqrt(-2.0 * ln(1.0 - {_draw('normal1', _CELL_KEY)})) * cos(2.0 * pi() * {_draw('normal2', _CELL_KEY)}) AS normal
FROM cells
"""
