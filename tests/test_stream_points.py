"""Perceptrons that learn from a stream, against a plain loop over the points in order of arrival."""

import os
import shutil

from pyspark.sql import functions as F

from kestrel.streaming.points import online_perceptrons
from tests.oracle import duck

ARRIVALS = """
SELECT dataset_id, CAST(loaded_at AS DATE) AS day, x, y, CAST(label = 1 AS INTEGER) AS t FROM (SELECT DISTINCT * FROM labeled_points)
WHERE x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x) AND y IS NOT NULL AND NOT isnan(y) AND NOT isinf(y) AND label IS NOT NULL
ORDER BY loaded_at, seq, point_id
"""


def expected(folder):
    models, days = {}, {}
    for p in duck(folder, ARRIVALS).itertuples():
        w_x, w_y, b = models.get(p.dataset_id, (0.0, 0.0, 0.0))
        err = p.t - (1 if w_x * p.x + w_y * p.y + b >= 0 else 0)
        models[p.dataset_id] = w_x + 0.01 * err * p.x, w_y + 0.01 * err * p.y, b + 0.01 * err
        n, mistakes, *_ = days.get((p.dataset_id, p.day.date()), (0, 0))
        days[p.dataset_id, p.day.date()] = (n + 1, mistakes + (err != 0), *models[p.dataset_id])
    return days


def files_in_order(spark, folder, out, files):
    """The points as files by time of arrival, the oldest file first."""
    table = spark.read.parquet(folder + "/labeled_points.parquet")
    table.repartitionByRange(files, "loaded_at").write.parquet(out)
    names = sorted(f for f in os.listdir(out) if f.endswith(".parquet"))
    for k, name in enumerate(names):
        os.utime(os.path.join(out, name), (1_700_000_000 + 60 * k,) * 2)
    return names


def figures(frame):
    return {(r.dataset_id, r.day): tuple(r)[2:] for r in frame.collect()}


def test_batches_restarts_and_copies_change_nothing(spark, sf0001, scratch):
    want = expected(sf0001)
    names = files_in_order(spark, sf0001, scratch + "/all", 6)
    assert figures(online_perceptrons(spark, scratch + "/all", scratch + "/once")) == want
    os.makedirs(scratch + "/some")
    for step in (names[:2], names[2:3], [], names[3:]):
        for name in step:
            shutil.copy2(f"{scratch}/all/{name}", f"{scratch}/some/{name}")
        found = online_perceptrons(spark, scratch + "/some", scratch + "/steps", files_per_batch=1)
    assert figures(found) == want
    # A file that was read before is delivered again under a new name.
    shutil.copy(f"{scratch}/all/{names[1]}", f"{scratch}/some/again-{names[1]}")
    assert figures(online_perceptrons(spark, scratch + "/some", scratch + "/steps")) == want


def test_a_stream_without_points(spark, sf0001, scratch):
    spark.read.parquet(sf0001 + "/labeled_points.parquet").withColumn("label", F.lit(None).cast("int")).write.parquet(scratch + "/in")
    assert online_perceptrons(spark, scratch + "/in", scratch + "/out").count() == 0
