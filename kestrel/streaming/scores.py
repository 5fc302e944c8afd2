"""Streaming jobs over logged scores that arrive as files in arrival order.

* ``upsert_score_log`` merges each micro-batch into a table keyed by
  score_id and partitioned by day of arrival.  Rows sharing a score_id are
  identical, so a batch appends only keys the day partitions it touches do
  not hold yet; replaying a batch after a failure or restart therefore adds
  nothing twice.
* ``binary_daily_accuracy`` and ``class_hourly_accuracy`` keep running
  counts per (run, UTC day) or (network, UTC hour) of scoring.  Copies are
  dropped by score_id within a watermark on the scoring time that is wider
  than the longest arrival delay, so late rows still count; the aggregate
  state (one row per group) is restored from the checkpoint on restart and
  the full result is rewritten after every batch, so a restart never counts
  a row twice.

All jobs run until the available input is consumed (``availableNow``) and
return the resulting table.  Calling them again with the same ``out``
folder resumes from the checkpoint kept there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.core import argmax, is_finite

BINARY_LOG_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("example_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("prob", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

CLASS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("model_id", T.LongType()),
        T.StructField("image_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("logits", T.ArrayType(T.DoubleType())),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)


def arriving(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    """The Parquet files of a folder as a stream, oldest first; without ``files_per_batch`` a batch takes all that are there."""
    stream = spark.readStream.schema(schema)
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(source)


def run_available(query_builder, checkpoint: str) -> None:
    """Run a query until the available input is consumed; one with the same checkpoint goes on from there."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def utc_day(ts: str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_seconds(F.col(ts)) / F.lit(86400))
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))


def utc_hour(ts: str) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / F.lit(3600)) * F.lit(3600))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any store that Spark can read."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at)


LOG_COLUMNS = [f.name for f in BINARY_LOG_SCHEMA.fields]


def upsert_score_log(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Merge the arriving log into ``out/table`` keyed by score_id.

    The table is partitioned by the UTC day of ``logged_at``.  Rows sharing
    a score_id are identical, so they share that day: a batch is checked
    against the day partitions it touches (partition pruning), not the
    whole table, so the cost of a batch follows its own size however long
    the table grows.  Keys already held are skipped, which also makes a
    replayed batch (after a failure between writing and committing the
    checkpoint) add nothing.  Files re-delivered long after their first
    arrival are still caught, since their day partitions are read too.
    """
    target = out + "/table"

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.withColumn("logged_day", utc_day("logged_at")).dropDuplicates(["score_id"])
        fresh = fresh.persist()
        try:
            # Days present in one batch: bounded by the calendar span of its files.
            days = [r[0] for r in fresh.select("logged_day").distinct().collect()]
            if not days:
                return
            # Only the folders of these days are listed, however many the table has.
            folders = [f"{target}/logged_day={day}" for day in days if exists(batch.sparkSession, f"{target}/logged_day={day}")]
            new = fresh
            if folders:
                held = batch.sparkSession.read.option("basePath", target).parquet(*folders)
                new = fresh.join(held.select("score_id", "logged_day"), ["score_id", "logged_day"], "left_anti")
            # Rows of a day meet before they are written, else every task writes a file for every day.
            new.hint("rebalance", "logged_day").write.mode("append").partitionBy("logged_day").parquet(target)
        finally:
            fresh.unpersist()

    s = arriving(spark, source, BINARY_LOG_SCHEMA, files_per_batch)
    run_available(s.writeStream.foreachBatch(merge), out + "/checkpoint")
    return spark.read.parquet(target).select(*LOG_COLUMNS)


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def binary_daily_accuracy(
    spark: SparkSession, source: str, out: str, late_days: int = 5, files_per_batch: int | None = None
) -> DataFrame:
    """n, accuracy (p >= 0.5) and mean clamped cross-entropy of valid scores
    per run and UTC day of scoring."""
    s = arriving(spark, source, BINARY_LOG_SCHEMA, files_per_batch)
    valid = s.where(
        F.col("label").isin(0, 1)
        & F.col("prob").isNotNull()
        & ~F.isnan("prob")
        & (F.col("prob") >= 0)
        & (F.col("prob") <= 1)
    )
    d = valid.withWatermark("scored_at", f"{late_days + 1} days").dropDuplicatesWithinWatermark(["score_id"])
    y, p = F.col("label").cast("double"), F.col("prob")
    q = F.least(F.greatest(p, F.lit(1e-10)), F.lit(1.0 - 1e-10))
    agg = d.groupBy("run_id", utc_day("scored_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(((p >= 0.5).cast("double") == y).cast("double")).alias("acc"),
        F.avg(-(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))).alias("bce"),
    )
    result = out + "/result"
    run_available(agg.writeStream.outputMode("complete").foreachBatch(_overwrite(result)), out + "/checkpoint")
    return spark.read.parquet(result)


def hourly_hits(outputs: DataFrame, late_days: int) -> DataFrame:
    """The counts of ``class_hourly_accuracy`` for a stream of logged outputs."""
    valid = outputs.where(
        F.col("logits").isNotNull()
        & (F.size("logits") == 10)
        & F.forall("logits", lambda x: is_finite(x))
        & F.col("label").between(0, 9)
    )
    # Outputs are judged before copies are dropped, so their logits are never shuffled.
    judged = valid.select("score_id", "model_id", "scored_at", (argmax("logits") == F.col("label")).alias("correct"))
    d = judged.withWatermark("scored_at", f"{late_days + 1} days").dropDuplicatesWithinWatermark(["score_id"])
    return d.groupBy("model_id", utc_hour("scored_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("correct").alias("n_correct"),
    )


def class_hourly_accuracy(
    spark: SparkSession, source: str, out: str, late_days: int = 3, files_per_batch: int | None = None
) -> DataFrame:
    """n valid outputs and n_correct (first largest logit = label) per
    network and UTC hour of scoring."""
    agg = hourly_hits(arriving(spark, source, CLASS_LOG_SCHEMA, files_per_batch), late_days)
    result = out + "/result"
    run_available(agg.writeStream.outputMode("complete").foreachBatch(_overwrite(result)), out + "/checkpoint")
    return spark.read.parquet(result)
