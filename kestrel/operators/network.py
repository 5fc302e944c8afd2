"""Dense ReLU and sigmoid networks over image and feature tables.

Parameters live in a table ``(model_id, layer, kind, i, j, value)``: a
weight row is W_l[i][j], a bias row b_l[i] (j NULL).  A network is a few
dense layers whose size is fixed by its architecture, not by the data, so
one model's parameters are gathered once and shipped to every task with
the function that scores it.  Scoring runs per Arrow batch with NumPy
matrix products (``mapInArrow``): a batch of images is decoded from its
bytes, normalised and pushed through all layers without leaving the task.

Training is mini-batch gradient descent on the mean negative
log-likelihood with hand-written backpropagation.  The training images
are dealt to a fixed number of shards in whole batches.  In each epoch every
shard reads its images in a new order and updates its own copy of the
parameters batch by batch; the sum of all shards' changes gives the next
parameters.  Shards of many images take several turns in an epoch, with the
changes summed after each, so a task never reads more than a bounded number.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.core import keyed_uniform
from kestrel.operators import rank
from kestrel.session import run_folder, ship_package

PIXEL_SCALE = 255.0
PIXEL_MEAN = 0.1307
PIXEL_STD = 0.3081
IMAGE_BYTES = 784


@dataclass
class Network:
    """Dense layers as (W [in, out], b [out]) pairs."""

    layers: list[tuple[np.ndarray, np.ndarray]]

    @property
    def sizes(self) -> list[int]:
        return [self.layers[0][0].shape[0]] + [w.shape[1] for w, _ in self.layers]

    def flat(self) -> np.ndarray:
        return np.concatenate([np.concatenate([w.ravel(), b.ravel()]) for w, b in self.layers])

    @staticmethod
    def from_flat(sizes: list[int], v: np.ndarray) -> "Network":
        layers, o = [], 0
        for a, b in zip(sizes, sizes[1:]):
            w = v[o : o + a * b].reshape(a, b)
            o += a * b
            bias = v[o : o + b]
            o += b
            layers.append((w.copy(), bias.copy()))
        return Network(layers)


def init_network(sizes: list[int], seed: int = 42) -> Network:
    """Weights and biases uniform in +-1/sqrt(fan_in), seeded."""
    rng = np.random.default_rng(seed)
    layers = []
    for a, b in zip(sizes, sizes[1:]):
        k = 1.0 / math.sqrt(a)
        layers.append((rng.uniform(-k, k, size=(a, b)), rng.uniform(-k, k, size=b)))
    return Network(layers)


def network_from_rows(rows) -> Network:
    """Build a network from parameter rows (layer, kind, i, j, value)."""
    by_layer: dict[int, dict] = {}
    for r in rows:
        d = by_layer.setdefault(int(r["layer"]), {"w": [], "b": []})
        if r["kind"] == "weight":
            d["w"].append((int(r["i"]), int(r["j"]), float(r["value"])))
        else:
            d["b"].append((int(r["i"]), float(r["value"])))
    layers = []
    for layer in sorted(by_layer):
        d = by_layer[layer]
        n_in = 1 + max(i for i, _, _ in d["w"])
        n_out = 1 + max(j for _, j, _ in d["w"])
        w = np.zeros((n_in, n_out))
        for i, j, v in d["w"]:
            w[i, j] = v
        b = np.zeros(n_out)
        for i, v in d["b"]:
            b[i] = v
        layers.append((w, b))
    return Network(layers)


# Parameters one model may have: the model is gathered on the Spark driver
# and shipped with every scoring task (10M float64 values are 80 MB).
MAX_PARAMS = 10_000_000


def load_network(params: DataFrame, model_id: int, max_params: int = MAX_PARAMS) -> Network:
    """Gather one model's parameter rows.

    Their number is fixed by the architecture (about 110,000 for
    784-128-64-10), not by the data scored.  At most ``max_params + 1``
    rows are ever pulled, and a larger model is refused rather than
    gathered.
    """
    mine = params.where(F.col("model_id") == model_id).select("layer", "kind", "i", "j", "value")
    rows = mine.limit(max_params + 1).collect()
    if not rows:
        raise ValueError(f"no parameters for model {model_id}")
    if len(rows) > max_params:
        raise ValueError(
            f"model {model_id} has more than {max_params} parameters; "
            "raise max_params only if the Spark driver and every task can hold them"
        )
    return network_from_rows(rows)


def network_rows(net: Network, model_id: int) -> list[tuple]:
    """Parameter rows (model_id, layer, kind, i, j, value) of a network."""
    out = []
    for layer, (w, b) in enumerate(net.layers, start=1):
        for i in range(w.shape[0]):
            for j in range(w.shape[1]):
                out.append((model_id, layer, "weight", i, j, float(w[i, j])))
        for i in range(b.shape[0]):
            out.append((model_id, layer, "bias", i, None, float(b[i])))
    return out


PARAM_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType(), False),
        T.StructField("layer", T.IntegerType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("i", T.IntegerType(), False),
        T.StructField("j", T.IntegerType(), True),
        T.StructField("value", T.FloatType(), False),
    ]
)


def decode_normalize(pixels: list, scale=PIXEL_SCALE, mean=PIXEL_MEAN, std=PIXEL_STD) -> np.ndarray:
    """Rows of 784 unsigned bytes to normalised float64 vectors."""
    raw = np.frombuffer(b"".join(pixels), dtype=np.uint8).reshape(len(pixels), -1)
    return (raw.astype(np.float64) / scale - mean) / std


#: Images that one task sorts or trains on, about 40 MB.
IMAGES_PER_TASK = 50_000

#: Images decoded at a time: an image takes 8 times its bytes as numbers, and as much again while they are normalised.
DECODED_ROWS = 1024


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = DECODED_ROWS) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in batches of at most ``rows``, without copying them."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def relu_forward(net: Network, x: np.ndarray) -> np.ndarray:
    """Logits of a ReLU network: ReLU after every layer but the last."""
    h = x
    for w, b in net.layers[:-1]:
        h = np.maximum(h @ w + b, 0.0)
    w, b = net.layers[-1]
    return h @ w + b


def sigmoid_forward(net: Network, x: np.ndarray) -> np.ndarray:
    h = x
    for w, b in net.layers:
        h = 1.0 / (1.0 + np.exp(-(h @ w + b)))
    return h


def log_softmax_rows(z: np.ndarray) -> np.ndarray:
    m = z.max(axis=1, keepdims=True)
    return z - m - np.log(np.exp(z - m).sum(axis=1, keepdims=True))


def _list_array(values: np.ndarray, width: int) -> pa.Array:
    offsets = pa.array(np.arange(0, (len(values) + 1) * width, width, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel(), type=pa.float64()))


def score_images(
    images: DataFrame, net: Network, model_id: int, output: str = "log_probs", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Per image: ``log_probs`` (class log-probabilities) or ``z`` (the first
    layer X W1 + b1), beside model_id, image_id and the ``keep`` columns.

    ``images`` has image_id and pixels (784 bytes each, already checked).
    Runs per Arrow batch with no shuffle; input order and partitioning are kept.
    """
    width = net.layers[0][0].shape[1] if output == "first_layer" else net.layers[-1][0].shape[1]
    col = "z" if output == "first_layer" else "log_probs"
    kept = [images.schema[c] for c in keep]
    schema = T.StructType(
        [
            T.StructField("model_id", T.LongType(), False),
            T.StructField("image_id", T.LongType(), False),
            *kept,
            T.StructField(col, T.ArrayType(T.DoubleType(), False), False),
        ]
    )

    def run(batches):
        for rb in in_slices(batches):
            x = decode_normalize(rb.column("pixels").to_pylist())
            if output == "first_layer":
                w, b = net.layers[0]
                out = x @ w + b
            else:
                out = log_softmax_rows(relu_forward(net, x))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(rb.num_rows, model_id, dtype=np.int64)), rb.column("image_id")]
                + [rb.column(c) for c in keep]
                + [_list_array(out, width)],
                names=["model_id", "image_id", *keep, col],
            )

    ship_package(images.sparkSession)
    return images.select("image_id", "pixels", *keep).mapInArrow(run, schema)


# ----------------------------------------------------------------- training


def _nll_and_grads(net: Network, x: np.ndarray, y: np.ndarray):
    """Mean NLL of a batch and the gradients of every layer."""
    hs = [x]
    h = x
    for w, b in net.layers[:-1]:
        h = np.maximum(h @ w + b, 0.0)
        hs.append(h)
    w, b = net.layers[-1]
    z = h @ w + b
    lp = log_softmax_rows(z)
    n = x.shape[0]
    loss = float(-lp[np.arange(n), y].mean())
    d = np.exp(lp)
    d[np.arange(n), y] -= 1.0
    d /= n
    grads = []
    for k in range(len(net.layers) - 1, -1, -1):
        w, _ = net.layers[k]
        grads.append((hs[k].T @ d, d.sum(axis=0)))
        if k > 0:
            d = (d @ w.T) * (hs[k] > 0)
    grads.reverse()
    return loss, grads


def _shard_changes(current: Network, rate: float, batch_size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Images (_shard, label, pixels), sorted by shard -> each shard's sum of batch losses, batches, and change of the parameters."""

    def images(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in in_slices(batches):
            yield from zip(*(batch.column(k).to_pylist() for k in ("_shard", "label", "pixels")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, own in groupby(images(batches), key=lambda r: r[0]):
            net, losses = current, []
            while rows := list(islice(own, batch_size)):
                _, labels, pixels = zip(*rows)
                loss, grads = _nll_and_grads(net, decode_normalize(pixels), np.array(labels, np.int64))
                net = Network([(w - rate * gw, b - rate * gb) for (w, b), (gw, gb) in zip(net.layers, grads)])
                losses.append(loss)
            change = net.flat() - current.flat()
            yield pa.record_batch([pa.array([sum(losses)]), pa.array([len(losses)]), _list_array(change[None], len(change))], names=["loss", "batches", "change"])

    return run


def dealt_images(train: DataFrame, shards: int, batch_size: int, seed: int, images_per_task: int = IMAGES_PER_TASK) -> DataFrame:
    """image_id, label, pixels, ``_turn`` and ``_shard``: shuffled once, then dealt in whole batches, so that only one batch of all is short.

    There are as many turns, of about equal size, as it takes for a shard to have at most ``images_per_task`` images in one.
    """
    n = train.count()
    ranked = rank.uniform_rank(train.select("image_id", "label", "pixels"), "image_id", "shard", seed, n, "_rank", images_per_task)
    each = math.ceil(n / batch_size / shards)  # batches of a shard
    turns = max(1, math.ceil(each / max(1, images_per_task // batch_size)))
    batch = F.floor(F.col("_rank") / batch_size)
    turn = F.floor(batch / (shards * max(1, math.ceil(each / turns))))
    return ranked.withColumn("_turn", turn.cast("int")).withColumn("_shard", (batch % shards).cast("int")).drop("_rank")


def fit_mlp(
    train: DataFrame,
    sizes: list[int],
    epochs: int = 10,
    rate: float = 0.003,
    seed: int = 42,
    batch_size: int = 64,
    shards: int = 4,
    images_per_task: int = IMAGES_PER_TASK,
) -> tuple[Network, list[float]]:
    """Mini-batch descent on mean NLL; returns the network and the epoch losses.

    ``train`` has image_id, label and pixels.  ``shards`` tasks train side by
    side; more of them are faster, but learn less in a turn, as each sees
    the others' changes only after it.  An epoch has as many turns as it takes
    for a task to train on at most ``images_per_task`` images in each.  The
    epoch loss is the unweighted mean of all batch losses, each taken before
    its batch's update.  The images are shuffled into their turns and shards
    once.  Without images there are no losses.
    """
    spark = train.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "network_training")
    dealt_images(train, shards, batch_size, seed, images_per_task).write.partitionBy("_turn").parquet(folder)
    images = spark.read.schema("image_id long, label int, pixels binary, _shard int, _turn int").parquet(folder)
    numbers = sorted(r._turn for r in images.select("_turn").distinct().collect())
    turns = [images.where(F.col("_turn") == k).repartitionById(shards, "_shard").persist(StorageLevel.MEMORY_AND_DISK) for k in numbers]
    net = init_network(sizes, seed)
    losses: list[float] = []
    try:
        for e in range(1, epochs + 1) if turns else ():
            loss = batches = 0
            for turn in turns:
                ordered = turn.withColumn("_u", keyed_uniform(f"epoch{e}", F.col("image_id"), seed)).sortWithinPartitions("_shard", "_u", "image_id")
                changes = ordered.select("_shard", "label", "pixels").mapInArrow(_shard_changes(net, rate, batch_size), "loss double, batches long, change array<double>").persist(StorageLevel.MEMORY_AND_DISK)
                try:
                    total = changes.agg(F.sum("loss"), F.sum("batches")).first()
                    loss, batches = loss + total[0], batches + total[1]
                    # One row per network parameter: their number is fixed by the architecture.
                    summed = changes.select(F.posexplode("change").alias("pos", "v")).groupBy("pos").agg(F.sum("v").alias("v")).orderBy("pos")
                    net = Network.from_flat(net.sizes, net.flat() + np.array([r.v for r in summed.collect()]))
                finally:
                    changes.unpersist()
            losses.append(loss / batches)
    finally:
        for turn in turns:
            turn.unpersist()
    return net, losses
