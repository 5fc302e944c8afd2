"""Network jobs over images: train, save, reload and evaluate a ReLU
classifier; score images with saved networks; compute losses of a saved
network over fixed batches; and round-trip parameter tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.core import argmax, sigmoid
from kestrel.functions.text import class_name
from kestrel.operators import network as N
from kestrel.operators import rank
from kestrel.plans.images import valid_images
from kestrel.session import run_folder, ship_package
from kestrel.sources import clean
from kestrel.sources.tables import read_table

TRAIN_SIZES = [784, 128, 64, 10]
TRAINED_MODEL_ID = 1


def _params(spark, folder) -> DataFrame:
    return read_table(spark, folder, "network_params")


def mlp_predict(spark: SparkSession, folder: str, model_id: int = 501) -> DataFrame:
    """Ten class log-probabilities per valid image under a saved network."""
    net = N.load_network(_params(spark, folder), model_id)
    return N.score_images(valid_images(spark, folder), net, model_id)


def dense_layer(spark: SparkSession, folder: str, model_id: int = 501) -> DataFrame:
    """First dense layer X W1 + b1 per valid image, before activation."""
    net = N.load_network(_params(spark, folder), model_id)
    return N.score_images(valid_images(spark, folder), net, model_id, output="first_layer")


def saved_network_inference(
    spark: SparkSession, folder: str, model_ids: tuple[int, ...] = (501,)
) -> DataFrame:
    """Predicted class, confidence and class names per valid image and model.

    Parameters come from the saved table; images are scored in place, with
    no shuffle.
    """
    return classified(valid_images(spark, folder), _params(spark, folder), model_ids).drop("label")


def classified(images: DataFrame, params: DataFrame, model_ids: tuple[int, ...]) -> DataFrame:
    """Per image and model its label, the predicted class, its confidence, both names, and whether they agree."""
    out = None
    for m in model_ids:
        s = N.score_images(images, N.load_network(params, m), m, keep=("label",))
        pred = argmax("log_probs")
        r = s.select(
            "model_id",
            "image_id",
            "label",
            pred.alias("predicted"),
            F.exp(F.array_max("log_probs")).alias("confidence"),
            class_name(pred).alias("predicted_name"),
            class_name("label").alias("true_name"),
            (pred == F.col("label")).alias("correct"),
        )
        out = r if out is None else out.unionByName(r)
    return out


def mistake_gallery(
    spark: SparkSession, folder: str, model_ids: tuple[int, ...] = (501, 502), top: int = 25, out: str | None = None
) -> DataFrame:
    """Per network and true class the ``top`` test images it gets wrong with most confidence, captioned for review.

    Each task keeps its own ``top`` mistakes per network and class before the
    shuffle.  Pixels are then fetched for the few images taken; until there
    they only travel to the tasks that score them.
    """
    base = run_folder(spark, "mistake_gallery", out)
    usable = clean.images_usable(read_table(spark, folder, "image_records")).where(F.col("split") == "test")
    mistakes = classified(usable, _params(spark, folder), model_ids).where(~F.col("correct")).dropDuplicates(["model_id", "image_id"])
    by_confidence = Window.partitionBy("model_id", "label").orderBy(F.desc("confidence"), "image_id")
    taken = mistakes.withColumn("pos", F.row_number().over(by_confidence)).where(F.col("pos") <= top)
    taken.write.parquet(base + "/taken")
    taken = spark.read.parquet(base + "/taken")
    # At most ``top`` rows per network and class.
    pixels = usable.join(F.broadcast(taken.select("image_id").distinct()), "image_id", "left_semi").select("image_id", "pixels").dropDuplicates(["image_id"])
    caption = F.format_string("Pred: %s (%d), True: %s (%d)", "predicted_name", "predicted", "true_name", "label")
    return taken.join(pixels, "image_id").select("model_id", "label", "pos", "image_id", "predicted", "confidence", caption.alias("caption"), "pixels")


def image_networks(params: DataFrame, inputs: int = TRAIN_SIZES[0], outputs: int = TRAIN_SIZES[-1]) -> list[int]:
    """The models that take ``inputs`` numbers and give ``outputs``."""
    biases = F.when(F.col("kind") == "bias", F.struct("layer", (F.col("i") + 1).alias("units")))
    first = F.max(F.when((F.col("layer") == 1) & (F.col("kind") == "weight"), F.col("i") + 1))
    sizes = params.groupBy("model_id").agg(first.alias("inputs"), F.max(biases)["units"].alias("outputs"))
    return sorted(r.model_id for r in sizes.where((F.col("inputs") == inputs) & (F.col("outputs") == outputs)).collect())


BACKFILL_SCHEMA = "model_id long, image_id long, label int, log_probs array<double>"


def unscored_image_backfill(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Score, with each saved image network, the valid images without a usable score so far; write and return the new scores.

    Usable is a logged output of ten finite numbers.  Scores that earlier runs
    wrote to ``out`` count too, so a second run finds nothing left to do.
    Without ``out`` every run starts anew.
    """
    store = out.rstrip("/") + "/scores" if out else run_folder(spark, "unscored_image_backfill") + "/scores"
    spark.createDataFrame([], BACKFILL_SCHEMA).write.mode("ignore").parquet(store + "/run=none")  # so that there is a table to read
    earlier = spark.read.schema(BACKFILL_SCHEMA).parquet(store).select("model_id", "image_id")
    logged = read_table(spark, folder, "class_score_logs").where(clean.usable_logits()).select("model_id", "image_id")
    scored = logged.unionByName(earlier).distinct()
    params, images = _params(spark, folder), valid_images(spark, folder)
    run = f"{store}/run={uuid.uuid4().hex}"
    new = spark.createDataFrame([], BACKFILL_SCHEMA)
    for m in image_networks(params):
        due = images.join(scored.where(F.col("model_id") == m), "image_id", "left_anti")
        new = new.unionByName(N.score_images(due, N.load_network(params, m), m, keep=("label",)))
    new.write.parquet(run)
    return spark.read.schema(BACKFILL_SCHEMA).parquet(run)


def epoch_loss(
    spark: SparkSession, folder: str, model_id: int = 501, batch_size: int = 64, out: str | None = None
) -> DataFrame:
    """Mean of batch-mean NLL over fixed batches (training images in
    image_id order, batch = rank div batch_size), and the mean over rows.

    The images are scored first; only their ids and losses are written,
    counted and ranked.
    """
    base = run_folder(spark, "epoch_loss", out)
    train = valid_images(spark, folder).where(F.col("split") == "train").select("image_id", "label", "pixels")
    net = N.load_network(_params(spark, folder), model_id)
    scored = N.score_images(train, net, model_id, keep=("label",))
    loss = -F.element_at("log_probs", F.col("label") + 1)
    scored.select("model_id", "image_id", loss.alias("l")).write.parquet(base + "/losses")
    ranked = rank.key_rank(spark.read.parquet(base + "/losses"), "image_id", rank_col="_r")
    row = ranked.withColumn("batch_id", (F.col("_r") / batch_size).cast("long"))
    per_batch = row.groupBy("model_id", "batch_id").agg(F.sum("l").alias("s"), F.count(F.lit(1)).alias("n"))
    return per_batch.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.avg(F.col("s") / F.col("n")).alias("epoch_loss"),
        (F.sum("s") / F.sum("n")).alias("row_loss"),
    )


def _stored_images(spark, folder, base) -> DataFrame:
    """The valid images written once under ``base`` and read back, so the
    de-duplication shuffle of the image bytes runs once for training,
    counting and evaluation."""
    valid_images(spark, folder).select("image_id", "split", "label", "pixels").write.parquet(base + "/images")
    return spark.read.parquet(base + "/images")


def _train(images, epochs, rate, seed):
    train = images.where(F.col("split") == "train")
    return N.fit_mlp(train, TRAIN_SIZES, epochs=epochs, rate=rate, seed=seed)


def _loss_frame(spark, losses) -> DataFrame:
    return spark.createDataFrame(
        [(e, float(l)) for e, l in enumerate(losses, start=1)],
        T.StructType([T.StructField("epoch", T.IntegerType(), False), T.StructField("loss", T.DoubleType(), False)]),
    )


def mlp_fit(
    spark: SparkSession, folder: str, epochs: int = 10, rate: float = 0.003, seed: int = 42, out: str | None = None
) -> DataFrame:
    """Loss per epoch (1-based) of the mini-batch classifier."""
    images = _stored_images(spark, folder, run_folder(spark, "mlp_fit", out))
    _, losses = _train(images, epochs, rate, seed)
    return _loss_frame(spark, losses)


def image_classifier_train_eval(
    spark: SparkSession,
    folder: str,
    epochs: int = 10,
    rate: float = 0.003,
    seed: int = 42,
    out: str | None = None,
) -> DataFrame:
    """Train, write the parameters as a table, reload them, and report
    images, correct predictions and accuracy per split."""
    base = run_folder(spark, "image_classifier_train_eval", out)
    images = _stored_images(spark, folder, base)
    net, losses = _train(images, epochs, rate, seed)
    _loss_frame(spark, losses).write.parquet(base + "/loss")
    save_network(spark, net, TRAINED_MODEL_ID, base + "/model")
    reloaded = N.load_network(spark.read.parquet(base + "/model"), TRAINED_MODEL_ID)
    s = N.score_images(images, reloaded, TRAINED_MODEL_ID, keep=("split", "label"))
    return s.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_images"),
        F.count_if(argmax("log_probs") == F.col("label")).alias("n_correct"),
    ).withColumn("accuracy", F.col("n_correct") / F.col("n_images"))


def save_network(spark: SparkSession, net: N.Network, model_id: int, path: str) -> None:
    """Write a network as a parameter table."""
    spark.createDataFrame(N.network_rows(net, model_id), N.PARAM_SCHEMA).write.parquet(path)


def model_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every parameter of every model as a table and read it back."""
    p = _params(spark, folder).select("model_id", "layer", "kind", "i", "j", "value")
    path = run_folder(spark, "model_roundtrip", out) + "/params"
    p.write.parquet(path)
    return spark.read.parquet(path)


MODEL_ROUNDTRIP_SQL = "SELECT model_id, layer, kind, i, j, value FROM network_params"


def sigmoid_network_scores(rows: DataFrame, params: DataFrame, model_id: int = 503) -> DataFrame:
    """out = sigmoid(sigmoid(x W1 + b1) W2 + b2) per row of ``features``.

    The network is tiny, so it is unrolled into native expressions with the
    parameters as literals: no Python runs per row.
    """
    net = N.load_network(params, model_id)
    h: list[Column] = [F.col("features")[i] for i in range(net.layers[0][0].shape[0])]
    for w, b in net.layers:
        nxt = []
        for j in range(w.shape[1]):
            z = None
            for i in range(w.shape[0]):
                t = h[i] * F.lit(float(w[i, j]))
                z = t if z is None else z + t
            nxt.append(sigmoid(z + F.lit(float(b[j]))))
        h = nxt
    return rows.select("row_id", "features", h[0].alias("out"))


def custom_batch_map(
    spark: SparkSession,
    folder: str,
    item_fn: Callable[[Column], Column] | None = None,
    batch_fn: Callable | None = None,
    schema: str | T.StructType | None = None,
) -> DataFrame:
    """Apply a caller's transform to the valid images.

    ``item_fn`` maps the pixels column to a new column per image (a native
    expression); ``batch_fn`` maps an iterator of Arrow record batches to
    record batches of ``schema`` (``mapInArrow``).  Without either, each
    batch is summarised per image: mean pixel value and number of ink pixels.
    """
    imgs = valid_images(spark, folder)
    if item_fn is not None:
        return imgs.select("image_id", "label", item_fn(F.col("pixels")).alias("value"))
    if batch_fn is None:
        import pyarrow as pa

        def batch_fn(batches):
            for rb in batches:
                px = rb.column("pixels").to_pylist()
                raw = np.frombuffer(b"".join(px), dtype=np.uint8).reshape(len(px), -1) if px else np.zeros((0, 784))
                yield pa.RecordBatch.from_arrays(
                    [
                        rb.column("image_id"),
                        rb.column("label"),
                        pa.array(raw.mean(axis=1) if len(px) else [], type=pa.float64()),
                        pa.array((raw > 0).sum(axis=1) if len(px) else [], type=pa.int64()),
                    ],
                    names=["image_id", "label", "mean_pixel", "ink_pixels"],
                )

        schema = "image_id long, label int, mean_pixel double, ink_pixels long"
    ship_package(imgs.sparkSession)
    return imgs.select("image_id", "label", "pixels").mapInArrow(batch_fn, schema)
