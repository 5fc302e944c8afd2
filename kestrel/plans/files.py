"""File jobs: generate labelled points from a known boundary and write them
as CSV, write clean points as CSV per dataset and read them back, and read
typed or headerless CSV inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.core import keyed_uniform
from kestrel.session import run_folder
from kestrel.sources import clean
from kestrel.sources import csv as C
from kestrel.sources.tables import read_table

# Boundary of the generated points, bias first.
THETA = (3.40318325, -3.18416003, -3.31863705)


def generate_points(spark: SparkSession, n: int, seed: int = 42, theta=THETA) -> DataFrame:
    """n points with x, y uniform in [0, 1) from keyed draws on the id, and
    label = 1 when theta0 + theta1 x + theta2 y >= 0.  Draws depend only on
    (seed, id), so they do not change with partitioning."""
    ids = spark.range(n)
    x = keyed_uniform("x", F.col("id"), seed)
    y = keyed_uniform("y", F.col("id"), seed)
    pts = ids.select("id", x.alias("x"), y.alias("y"))
    s = F.lit(float(theta[0])) + F.lit(float(theta[1])) * F.col("x") + F.lit(float(theta[2])) * F.col("y")
    return pts.withColumn("label", F.when(s >= 0, F.lit(1)).otherwise(F.lit(0)))


def synthetic_points(
    spark: SparkSession, folder: str, n: int | None = None, seed: int = 42, out: str | None = None
) -> DataFrame:
    """As many points as labeled_points has rows (or n), written as CSV with
    header x,y,label; returns the generated points."""
    if n is None:
        n = read_table(spark, folder, "labeled_points").count()
    pts = generate_points(spark, n, seed)
    base = run_folder(spark, "synthetic_points", out)
    pts.write.parquet(base + "/points")
    saved = spark.read.parquet(base + "/points")
    saved.select("x", "y", "label").write.option("header", True).csv(base + "/csv")
    return saved


SYNTHETIC_POINTS_SQL = """
WITH n AS (SELECT count(*) AS n FROM labeled_points),
p AS (SELECT range AS id,
  CAST(('0x' || substr(md5('42:x:' || CAST(range AS VARCHAR)), 1, 13)) AS BIGINT) / 4503599627370496.0 AS x,
  CAST(('0x' || substr(md5('42:y:' || CAST(range AS VARCHAR)), 1, 13)) AS BIGINT) / 4503599627370496.0 AS y
  FROM range((SELECT n FROM n)))
SELECT id, x, y, CAST(3.40318325 + -3.18416003 * x + -3.31863705 * y >= 0 AS INTEGER) AS label FROM p
"""


def csv_sink(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write x, y and t of every clean point as CSV (header x,y,label), one
    folder per dataset, and return the rows read back."""
    pts = clean.points_clean(read_table(spark, folder, "labeled_points")).withColumnRenamed("t", "label")
    path = run_folder(spark, "csv_sink", out) + "/points"
    C.write_points_csv(pts, path)
    return C.read_points_csv(spark, path)


CSV_SINK_SQL = """
SELECT dataset_id, x, y, CAST(label = 1 AS INTEGER) AS label
FROM (SELECT DISTINCT * FROM labeled_points)
WHERE x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)
  AND y IS NOT NULL AND NOT isnan(y) AND NOT isinf(y) AND label IS NOT NULL
"""

ADMISSIONS_CSV_SCHEMA = T.StructType(
    [
        T.StructField("admit", T.IntegerType(), False),
        T.StructField("gre", T.IntegerType(), False),
        T.StructField("gpa", T.DoubleType(), False),
        T.StructField("rank", T.IntegerType(), False),
    ]
)


def read_admissions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Admissions CSV (header admit,gre,gpa,rank in any order) as typed rows."""
    return C.read_typed_csv(spark, path, ADMISSIONS_CSV_SCHEMA)


def read_points_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Headerless per-dataset CSV files as (dataset_id, ordinal, features, label)."""
    return C.read_matrix_csv(spark, path)
