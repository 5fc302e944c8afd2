"""Scoring operators take a streaming frame unchanged: rows read with
readStream and written by a file sink equal the batch scores."""

import os

import numpy as np
from pyspark.sql import functions as F

from kestrel.operators import linear
from kestrel.operators import network as N
from kestrel.plans import images, networks
from kestrel.sources import clean


def _through_stream(spark, batch_df, score, scratch, name):
    src = os.path.join(scratch, name + "-in")
    batch_df.write.parquet(src)
    stream = spark.readStream.schema(batch_df.schema).parquet(src)
    sink = os.path.join(scratch, name + "-out")
    q = (
        score(stream)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", os.path.join(scratch, name + "-ckpt"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    assert q.exception() is None
    return spark.read.parquet(sink), score(spark.read.parquet(src))


def _same(a, b, key):
    x = a.toPandas().sort_values(key).reset_index(drop=True)
    y = b.toPandas().sort_values(key).reset_index(drop=True)
    assert len(x) == len(y) > 0
    for c in y.columns:
        if c.endswith("probs"):
            # Matrix products over differently sized Arrow batches may differ in the last bits.
            assert all(np.allclose(u, v, rtol=1e-12, atol=1e-12) for u, v in zip(x[c], y[c]))
        elif y[c].dtype == object:
            assert all(np.array_equal(u, v, equal_nan=True) for u, v in zip(x[c], y[c])), c
        else:
            assert x[c].equals(y[c]), c


def test_linear_scores_on_a_stream(spark, sf0001, scratch):
    pts = clean.points_clean(spark.read.parquet(sf0001 + "/labeled_points.parquet"))
    got, want = _through_stream(spark, pts, lambda d: linear.logistic_scores(d, 1.5, -2.0, 0.25), scratch, "logistic")
    _same(got, want, "point_id")
    got, want = _through_stream(spark, pts, lambda d: linear.perceptron_scores(d, 1.0, 1.0, -1.0), scratch, "perceptron")
    _same(got, want, "point_id")


def test_network_scores_on_a_stream(spark, sf0001, scratch):
    imgs = images.valid_images(spark, sf0001)
    net = N.load_network(spark.read.parquet(sf0001 + "/network_params.parquet"), 502)
    got, want = _through_stream(spark, imgs, lambda d: N.score_images(d, net, 502, keep=("label",)), scratch, "mlp")
    _same(got, want, "image_id")


def test_sigmoid_network_on_a_stream(spark, sf0001, scratch):
    rows = spark.read.parquet(sf0001 + "/labeled_points.parquet").select(
        F.col("point_id").alias("row_id"), F.array(F.coalesce("x", F.lit(0.0)), F.coalesce("y", F.lit(0.0)), F.lit(1.0)).alias("features")
    ).dropDuplicates(["row_id"])
    params = spark.read.parquet(sf0001 + "/network_params.parquet")
    got, want = _through_stream(spark, rows, lambda d: networks.sigmoid_network_scores(d, params, 503), scratch, "sigmoid")
    _same(got, want, "row_id")
