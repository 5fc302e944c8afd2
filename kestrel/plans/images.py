"""Image jobs: load labelled images into clean train and test splits,
decode, normalise and reshape their bytes, list ink pixels, cut seeded
shuffled batches, and look images up by position."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions import arrays as A
from kestrel.operators import network, rank
from kestrel.operators.closest import closest_images
from kestrel.session import run_folder, ship_package
from kestrel.sources import clean
from kestrel.sources.tables import read_table

SIDE = clean.IMAGE_SIDE


def _raw(spark, folder) -> DataFrame:
    return read_table(spark, folder, "image_records")


def valid_images(spark: SparkSession, folder: str) -> DataFrame:
    """image_id, split ('train'/'test'), label 0-9, pixels of exactly 784 bytes."""
    return clean.images_clean(_raw(spark, folder))


VALID_IMAGES_SQL = """
SELECT image_id, lower(trim(split)) AS split, label, pixels FROM (SELECT DISTINCT * FROM image_records)
WHERE lower(trim(split)) IN ('train', 'test') AND label BETWEEN 0 AND 9 AND pixels IS NOT NULL
  AND octet_length(pixels) = 784
"""


def _byte_sql(k: str) -> str:
    """DuckDB: unsigned value of byte ``k`` (0-based) of ``pixels``."""
    return f"CAST(('0x' || substr(hex(pixels), 2 * ({k}) + 1, 2)) AS INTEGER)"


def image_dataset_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write one table per split and the quarantine; return both splits."""
    checked = clean.images_checked(_raw(spark, folder)).persist()
    base = run_folder(spark, "image_dataset_load", out)
    try:
        ok = checked.where(F.col("reason").isNull()).select("image_id", "split", "label", "pixels")
        for s in ("train", "test"):
            ok.where(F.col("split") == s).write.parquet(f"{base}/{s}")
        checked.where(F.col("reason").isNotNull()).write.parquet(base + "/quarantine")
    finally:
        checked.unpersist()
    return spark.read.parquet(base + "/train").unionByName(spark.read.parquet(base + "/test"))


def image_decode(spark: SparkSession, folder: str) -> DataFrame:
    """28 x 28 array of pixel values 0-255 per valid image, row-major."""
    v = valid_images(spark, folder)
    px = F.transform(A.bytes_to_ints("pixels"), lambda x: x.cast("double"))
    return v.select("image_id", A.reshape_rows(px, SIDE, SIDE).alias("image"))


IMAGE_DECODE_SQL = f"""
SELECT image_id, list_transform(range(28), lambda r: list_transform(range(28),
  lambda c: CAST({_byte_sql('r * 28 + c')} AS DOUBLE))) AS image FROM ({VALID_IMAGES_SQL})
"""


def image_normalize(
    spark: SparkSession,
    folder: str,
    scale: float = network.PIXEL_SCALE,
    mean: float = network.PIXEL_MEAN,
    std: float = network.PIXEL_STD,
) -> DataFrame:
    """(v / scale - mean) / std for each of the 784 pixels."""
    v = valid_images(spark, folder)
    px = F.transform(
        A.bytes_to_ints("pixels"), lambda x: (x.cast("double") / F.lit(scale) - F.lit(mean)) / F.lit(std)
    )
    return v.select("image_id", px.alias("pixels_n"))


IMAGE_NORMALIZE_SQL = f"""
SELECT image_id, list_transform(range(784), lambda k: ({_byte_sql('k')} / 255.0 - 0.1307) / 0.3081) AS pixels_n
FROM ({VALID_IMAGES_SQL})
"""


def _pixel_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of each image's pixels and of their squares, as whole numbers."""
    for batch in batches:
        pixels = np.frombuffer(b"".join(batch.column("pixels").to_pylist()), np.uint8).reshape(len(batch), -1).astype(np.int64)
        yield pa.record_batch([batch.column("image_id"), pa.array(pixels.sum(axis=1)), pa.array((pixels**2).sum(axis=1))], names=["image_id", "total", "squares"])


def image_normalization_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population deviation of all pixels of the valid training images, scaled to [0, 1].

    Each image becomes two whole numbers where it is read; only these are
    shuffled, to count copies once, and added up exactly.  Without training
    images both figures are NULL.
    """
    ship_package(spark)
    train = clean.images_usable(_raw(spark, folder)).where(F.col("split") == "train").select("image_id", "pixels")
    images = clean.distinct_by_key(train.mapInArrow(_pixel_sums, "image_id long, total long, squares long"), ["image_id"])
    sums = images.agg(F.count(F.lit(1)).alias("n_images"), F.sum("total").cast("decimal(19,0)").alias("total"), F.sum("squares").cast("decimal(19,0)").alias("squares"))
    n = (F.col("n_images") * clean.IMAGE_BYTES).cast("decimal(19,0)")
    spread = F.sqrt((n * F.col("squares") - F.col("total") * F.col("total")).cast("double"))
    scale = F.nullif(n.cast("double"), F.lit(0.0)) * network.PIXEL_SCALE
    return sums.select("n_images", (F.col("total").cast("double") / scale).alias("mean"), (spread / scale).alias("deviation"))


IMAGE_NORMALIZATION_FIT_SQL = f"""
WITH p AS (SELECT {_byte_sql('k')} / 255.0 AS u FROM ({VALID_IMAGES_SQL}), range(784) t(k) WHERE split = 'train')
SELECT (SELECT count(*) FROM ({VALID_IMAGES_SQL}) WHERE split = 'train') AS n_images, avg(u) AS mean, stddev_pop(u) AS deviation FROM p
"""


def pixel_table(spark: SparkSession, folder: str, all_pixels: bool = False) -> DataFrame:
    """(x, y, shade = floor(255 - v)) per ink pixel (v > 0), or per pixel."""
    v = valid_images(spark, folder)
    e = v.select("image_id", F.posexplode(A.bytes_to_ints("pixels")).alias("k", "v"))
    if not all_pixels:
        e = e.where(F.col("v") > 0)
    return e.select(
        "image_id",
        (F.col("k") % SIDE).cast("int").alias("x"),
        F.floor(F.col("k") / SIDE).cast("int").alias("y"),
        F.floor(F.lit(255.0) - F.col("v")).cast("int").alias("shade"),
    )


PIXEL_TABLE_SQL = f"""
WITH e AS (SELECT image_id, k, {_byte_sql('k')} AS v FROM ({VALID_IMAGES_SQL}), range(784) t(k))
SELECT image_id, CAST(k % 28 AS INTEGER) AS x, CAST(k // 28 AS INTEGER) AS y, CAST(floor(255 - v) AS INTEGER) AS shade
FROM e WHERE v > 0
"""


def shuffled_batches(
    spark: SparkSession, folder: str, epochs: int = 1, batch_size: int = 64, seed: int = 42
) -> DataFrame:
    """Per epoch 1..E, each training image's batch and position.

    The rank of an image in epoch e is its place in the order of the keyed
    draw u('epoch<e>', image_id); ranks are exact and computed without a
    single-partition window, so batches do not depend on partitioning.
    """
    train = valid_images(spark, folder).where(F.col("split") == "train").select("image_id").persist()
    try:
        n = train.count()
        parts = []
        for e in range(1, epochs + 1):
            r = rank.uniform_rank(train, "image_id", f"epoch{e}", seed, n_rows=n, rank_col="_r")
            parts.append(
                r.select(
                    F.lit(e).cast("int").alias("epoch"),
                    "image_id",
                    (F.col("_r") / batch_size).cast("long").alias("batch_id"),
                    (F.col("_r") % batch_size).cast("int").alias("position"),
                )
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        base = run_folder(spark, "shuffled_batches")
        out.write.parquet(base + "/batches")
    finally:
        train.unpersist()
    return spark.read.parquet(base + "/batches")


SHUFFLED_BATCHES_SQL = f"""
WITH t AS (SELECT image_id FROM ({VALID_IMAGES_SQL}) WHERE split = 'train'),
r AS (SELECT image_id, row_number() OVER (
  ORDER BY CAST(('0x' || substr(md5('42:epoch1:' || CAST(image_id AS VARCHAR)), 1, 13)) AS BIGINT), image_id) - 1 AS r FROM t)
SELECT CAST(1 AS INTEGER) AS epoch, image_id, CAST(r // 64 AS BIGINT) AS batch_id, CAST(r % 64 AS INTEGER) AS position FROM r
"""


def array_reshape(spark: SparkSession, folder: str, rows: int = SIDE, cols: int = SIDE) -> DataFrame:
    """Bytes reshaped row-major into rows x cols, and flattened back."""
    v = valid_images(spark, folder)
    flat = A.bytes_to_ints("pixels")
    ok = F.size(flat) == F.lit(rows * cols)
    shaped = F.when(ok, A.reshape_rows(flat, rows, cols)).otherwise(
        F.raise_error(F.lit(f"cannot reshape: length is not {rows} x {cols}"))
    )
    r = v.select("image_id", shaped.alias("rows"))
    return r.select("image_id", "rows", F.flatten("rows").alias("flat"))


ARRAY_RESHAPE_SQL = f"""
WITH r AS (SELECT image_id, list_transform(range(28), lambda r: list_transform(range(28),
  lambda c: {_byte_sql('r * 28 + c')})) AS rows FROM ({VALID_IMAGES_SQL}))
SELECT image_id, rows, flatten(rows) AS flat FROM r
"""


def row_lookup(
    spark: SparkSession, folder: str, split: str = "test", indices: tuple[int, ...] = (0, 7, 1000000)
) -> DataFrame:
    """Images at 0-based positions of a split in image_id order; missing positions give no row."""
    v = valid_images(spark, folder).where(F.col("split") == split).select("image_id", "label")
    return rank.rows_at(v, "image_id", list(indices), "idx").select("idx", "image_id", "label")


ROW_LOOKUP_SQL = f"""
SELECT idx, image_id, label FROM (
  SELECT row_number() OVER (ORDER BY image_id) - 1 AS idx, image_id, label FROM ({VALID_IMAGES_SQL}) WHERE split = 'test')
WHERE idx IN (0, 7, 1000000)
"""


def head_rows(spark: SparkSession, folder: str, split: str = "train", n: int = 25) -> DataFrame:
    """The first n valid images of a split in image_id order, with pos 0..n-1."""
    v = valid_images(spark, folder).where(F.col("split") == split).select("image_id", "label")
    top = v.orderBy("image_id").limit(n)
    # At most n rows remain, so the window below orders a bounded set.
    return top.select(
        (F.row_number().over(Window.orderBy("image_id")) - 1).cast("int").alias("pos"), "image_id", "label"
    )


HEAD_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY image_id) - 1 AS INTEGER) AS pos, image_id, label
FROM ({VALID_IMAGES_SQL}) WHERE split = 'train' ORDER BY image_id LIMIT 25
"""


def image_leak_check(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per valid test image the closest valid training image, its label, and the sum of their pixels' squared differences.

    Of equally close images the one with the lowest id counts; without
    training images the three are NULL.  Test images that are also training
    images are written as ``leaks``, and as ``baseline`` the share of test
    images whose label their closest training image gives.
    """
    base = run_folder(spark, "image_leak_check", out)
    valid_images(spark, folder).write.partitionBy("split").parquet(base + "/images")
    images = spark.read.schema("image_id long, label int, pixels binary, split string").parquet(base + "/images")
    test, train = (images.where(F.col("split") == s).drop("split") for s in ("test", "train"))
    found = test.select("image_id", "label").join(closest_images(test, train), "image_id", "left")
    found.select("image_id", "label", "nearest_id", "nearest_label", "distance").write.parquet(base + "/closest")
    closest = spark.read.parquet(base + "/closest")
    closest.where("distance = 0").write.parquet(base + "/leaks")
    closest.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("nearest_label") == F.col("label")).cast("double")).alias("accuracy")).write.parquet(base + "/baseline")
    return closest
