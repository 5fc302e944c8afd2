"""Named Parquet tables under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame (lazy; columns are pruned
    and filters pushed into the scan by the optimizer)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
