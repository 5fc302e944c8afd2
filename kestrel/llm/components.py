"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import run_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (a, b: long) its component, named by the smallest node in it; columns node, component.

    Every round joins each node to the neighbour, or itself, that comes first in an order drawn for the round, and
    goes on with the edges between the joined nodes, so the edges shrink by a constant share whatever the graph's
    shape.  The rounds' tables are written below ``spark.checkpoint.dir``; only counts reach Spark's driver.
    Self-loops name a node without joining it.  No edges give no rows.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "components")
    edges.select("a", "b").distinct().write.parquet(f"{folder}/edges-0")
    left, steps = spark.read.parquet(f"{folder}/edges-0"), []
    nodes = left.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    while left.where("a != b").limit(1).count():
        seed = F.lit(len(steps))
        both = left.where("a != b").select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")
        order = F.struct(F.xxhash64("b", seed).alias("h"), F.col("b").alias("to"))
        own = F.struct(F.xxhash64("a", seed).alias("h"), F.col("a").alias("to"))
        step = both.groupBy("a").agg(F.min(order).alias("near")).select(F.col("a").alias("node"), F.least("near", own)["to"].alias("to"))
        step.write.parquet(f"{folder}/steps-{len(steps)}")
        step = spark.read.parquet(f"{folder}/steps-{len(steps)}")
        steps.append(step)
        joined = left.where("a != b")
        for end in ("a", "b"):
            joined = joined.join(step.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("to", end)
        joined.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().write.parquet(f"{folder}/edges-{len(steps)}")
        left = spark.read.parquet(f"{folder}/edges-{len(steps)}")
    found = nodes.withColumn("at", F.col("node"))
    for step in steps:
        found = found.join(step.select(F.col("node").alias("at"), "to"), "at", "left").select("node", F.coalesce("to", "at").alias("at"))
    smallest = found.groupBy("at").agg(F.min("node").alias("component"))
    return found.join(smallest, "at").select("node", "component")
