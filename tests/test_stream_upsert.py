"""The keyed upsert of a score log read as a stream: copies, restarts and
re-delivered files leave exactly one row per score_id."""

import os
import shutil
from datetime import datetime

from pyspark.sql import functions as F

from kestrel.streaming import scores

SCHEMA = scores.BINARY_LOG_SCHEMA


def _t(day, hour=0):
    return datetime(2026, 3, day, hour)


def _write(spark, folder, name, rows, stamp):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            shutil.move(os.path.join(path, f), os.path.join(folder, name + ".parquet"))
            os.utime(os.path.join(folder, name + ".parquet"), (stamp, stamp))
    return os.path.join(folder, name + ".parquet")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_keeps_one_row_per_key_through_restarts(spark, scratch):
    src = os.path.join(scratch, "arrivals")
    os.makedirs(src)
    a = (1, 10, 100, 1, 0.9, _t(1), _t(1, 1))
    b = (2, 10, 101, None, None, _t(1), _t(1, 2))  # nulls are kept: validation is not the upsert's job
    c = (3, 11, 102, 3, 7.0, _t(1), _t(2, 23))  # invalid label and prob are kept too
    d = (4, 11, 103, 0, 0.2, _t(2), _t(3, 0))
    e = (5, 12, 104, 1, 0.4, _t(3), _t(3, 5))
    first = _write(spark, src, "f1", [a, b, a, c], 1_700_000_000)
    _write(spark, src, "f2", [c, d, d], 1_700_000_060)
    out = os.path.join(scratch, "upsert")
    got = scores.upsert_score_log(spark, src, out)
    assert _rows(got) == sorted([a, b, c, d])
    # Restart with nothing new: the table is unchanged.
    assert _rows(scores.upsert_score_log(spark, src, out)) == sorted([a, b, c, d])
    # A new file, and the first file delivered again under a new name.
    _write(spark, src, "f3", [e, b], 1_700_000_120)
    shutil.copy2(first, os.path.join(src, "f4-again.parquet"))
    got = scores.upsert_score_log(spark, src, out)
    assert _rows(got) == sorted([a, b, c, d, e])
    assert [f.name for f in got.schema.fields] == [f.name for f in SCHEMA.fields]


def test_a_batch_writes_few_files_a_day(spark, scratch):
    src = os.path.join(scratch, "arrivals")
    rows = spark.range(200_000).selectExpr("id AS score_id", "1L AS run_id", "id AS example_id", "1 AS label", "rand(1) AS prob", "timestamp_seconds(1772000000 + id % 10 * 86400) AS scored_at")
    rows.withColumn("logged_at", F.col("scored_at")).write.parquet(src)
    got = scores.upsert_score_log(spark, src, os.path.join(scratch, "upsert"))
    assert got.count() == 200_000
    assert 10 <= len(got.inputFiles()) <= 20


def test_replayed_batch_adds_nothing(spark, scratch):
    """A batch written before its checkpoint commit is replayed on restart."""
    src = os.path.join(scratch, "arrivals")
    os.makedirs(src)
    rows = [(k, 1, k, k % 2, 0.5, _t(4), _t(4, k % 24)) for k in range(30)]
    _write(spark, src, "f1", rows, 1_700_000_000)
    out = os.path.join(scratch, "upsert")
    scores.upsert_score_log(spark, src, out)
    # Drop the commit of the only batch, as if the job stopped after writing.
    commits = os.path.join(out, "checkpoint", "commits")
    for f in os.listdir(commits):
        if f.lstrip(".").split(".")[0] == "0":
            os.remove(os.path.join(commits, f))
    got = scores.upsert_score_log(spark, src, out)
    assert _rows(got) == sorted(rows)
