"""IDX image and label files as a Spark data source.

An IDX image file is a 16-byte big-endian header (magic 2051, record
count, rows, columns) followed by rows x columns bytes per image; a label
file is an 8-byte header (magic 2049, count) followed by one byte per
label.  Files for a split are named ``<split>-images-idx3-ubyte`` and
``<split>-labels-idx1-ubyte`` under a root folder.

The reader checks every header and file length while planning, so a
missing file, a wrong magic number, a count larger than the records
present or a cut record fails the read before any row is produced.  Each
file is then cut into record ranges that become separate input
partitions; a task seeks to its range and emits Arrow batches, so no task
reads a whole file.  Paths must be readable from every executor (a local
or mounted file system).
"""

from __future__ import annotations

import os
import struct
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from kestrel.session import ship_package

IMAGE_MAGIC = 2051
LABEL_MAGIC = 2049
RECORDS_PER_PARTITION = 20_000
BATCH_RECORDS = 2_048


class IdxFormatError(ValueError):
    """An IDX file is missing, malformed or shorter than its header says."""


def image_file(root: str, split: str) -> str:
    return os.path.join(root, f"{split}-images-idx3-ubyte")


def label_file(root: str, split: str) -> str:
    return os.path.join(root, f"{split}-labels-idx1-ubyte")


def _local(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


def read_header(path: str, kind: str) -> tuple[int, int, int]:
    """(header bytes, record count, record bytes) after checking the file."""
    p = _local(path)
    if not os.path.isfile(p):
        raise IdxFormatError(f"{path}: file not found")
    size = os.path.getsize(p)
    with open(p, "rb") as f:
        if kind == "images":
            head = f.read(16)
            if len(head) < 16:
                raise IdxFormatError(f"{path}: header cut short")
            magic, count, rows, cols = struct.unpack(">iiii", head)
            if magic != IMAGE_MAGIC:
                raise IdxFormatError(f"{path}: magic {magic}, expected {IMAGE_MAGIC}")
            if rows <= 0 or cols <= 0:
                raise IdxFormatError(f"{path}: bad dimensions {rows} x {cols}")
            header, rec = 16, rows * cols
        else:
            head = f.read(8)
            if len(head) < 8:
                raise IdxFormatError(f"{path}: header cut short")
            magic, count = struct.unpack(">ii", head)
            if magic != LABEL_MAGIC:
                raise IdxFormatError(f"{path}: magic {magic}, expected {LABEL_MAGIC}")
            header, rec = 8, 1
    if count < 0 or size < header + count * rec:
        raise IdxFormatError(f"{path}: header says {count} records, file holds {(size - header) // rec}")
    return header, count, rec


@dataclass
class IdxRange(InputPartition):
    split: str
    path: str
    header: int
    rec: int
    start: int
    end: int


class IdxReader(DataSourceReader):
    def __init__(self, options: dict, kind: str):
        self.root = options["path"]
        self.splits = [s.strip() for s in options.get("splits", "train,test").split(",") if s.strip()]
        self.kind = kind
        self.per_part = int(options.get("recordsPerPartition", RECORDS_PER_PARTITION))

    def partitions(self):
        parts = []
        for s in self.splits:
            path = image_file(self.root, s) if self.kind == "images" else label_file(self.root, s)
            header, count, rec = read_header(path, self.kind)
            for a in range(0, count, self.per_part):
                parts.append(IdxRange(s, path, header, rec, a, min(count, a + self.per_part)))
        return parts

    def read(self, partition: IdxRange):
        import pyarrow as pa

        p = partition
        with open(_local(p.path), "rb") as f:
            f.seek(p.header + p.start * p.rec)
            for a in range(p.start, p.end, BATCH_RECORDS):
                b = min(p.end, a + BATCH_RECORDS)
                data = f.read((b - a) * p.rec)
                if len(data) != (b - a) * p.rec:
                    raise IdxFormatError(f"{p.path}: record cut short near {a}")
                n = b - a
                idx = pa.array(range(a, b), type=pa.int64())
                split = pa.array([p.split] * n, type=pa.string())
                if self.kind == "images":
                    offsets = pa.array(range(0, (n + 1) * p.rec, p.rec), type=pa.int32())
                    vals = pa.BinaryArray.from_buffers(pa.binary(), n, [None, offsets.buffers()[1], pa.py_buffer(data)])
                    yield pa.RecordBatch.from_arrays([split, idx, vals], names=["split", "idx", "image_bytes"])
                else:
                    labels = pa.array(list(data), type=pa.int32())
                    yield pa.RecordBatch.from_arrays([split, idx, labels], names=["split", "idx", "label"])


class IdxImages(DataSource):
    """``spark.read.format('idx_images').option('splits', 'train,test').load(root)``."""

    @classmethod
    def name(cls):
        return "idx_images"

    def schema(self):
        return "split string, idx long, image_bytes binary"

    def reader(self, schema):
        return IdxReader(self.options, "images")


class IdxLabels(DataSource):
    """``spark.read.format('idx_labels').option('splits', 'train,test').load(root)``."""

    @classmethod
    def name(cls):
        return "idx_labels"

    def schema(self):
        return "split string, idx long, label int"

    def reader(self, schema):
        return IdxReader(self.options, "labels")


def register(spark: SparkSession) -> None:
    ship_package(spark)
    spark.dataSource.register(IdxImages)
    spark.dataSource.register(IdxLabels)


def read_images(spark: SparkSession, root: str, splits=("train", "test")) -> DataFrame:
    """(split, idx, image_bytes) of every record of the split image files."""
    register(spark)
    return spark.read.format("idx_images").option("splits", ",".join(splits)).load(root)


def read_labels(spark: SparkSession, root: str, splits=("train", "test")) -> DataFrame:
    """(split, idx, label) of every record of the split label files."""
    register(spark)
    return spark.read.format("idx_labels").option("splits", ",".join(splits)).load(root)


def zip_by_position(images: DataFrame, labels: DataFrame, strict: bool = False) -> DataFrame:
    """Pair images and labels by (split, idx).

    Pairing stops at the shorter side.  In strict mode an index present on
    only one side fails the job.
    """
    from pyspark.sql import functions as F

    if not strict:
        return images.join(labels, ["split", "idx"], "inner").select("split", "idx", "image_bytes", "label")
    j = images.join(labels, ["split", "idx"], "full_outer")
    unmatched = F.col("image_bytes").isNull() | F.col("label").isNull()
    checked = j.withColumn(
        "label",
        F.when(unmatched, F.raise_error(F.concat(F.lit("unmatched record at index "), F.col("idx").cast("string")))).otherwise(
            F.col("label")
        ),
    )
    return checked.select("split", "idx", "image_bytes", F.col("label").cast("int").alias("label"))
