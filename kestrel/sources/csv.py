"""CSV readers and writers.

* ``read_typed_csv`` reads a CSV with a header into typed columns bound by
  header name (any column order).  Every field is read as text and cast
  strictly; one empty or unparseable field fails the whole read before any
  row is returned.
* ``read_matrix_csv`` reads headerless CSV files whose last field is an
  integer label and the others are features, trimming every field, and
  numbers each line within its file.  Empty files, one-column lines,
  ragged files and non-integer labels fail the whole read.
* ``write_points_csv`` writes (x, y, label) rows under a header, one folder
  per dataset.

Line numbers are exact without reading a file in one task: the scan's
hidden ``_metadata.file_block_start`` orders the splits of a file, a
monotonically increasing id orders lines within a split, and split line
counts give each split's first line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_PATTERN = r"^[+-]?[0-9]+$"


class CsvFormatError(ValueError):
    """A CSV input breaks the expected format; nothing is returned."""


def _strict_cast(col: str, dtype: T.DataType):
    raw = F.trim(F.col(col))
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        ok = raw.rlike(INT_PATTERN)
        val = F.when(ok, raw.try_cast(dtype))
    else:
        val = raw.try_cast(dtype)
    return val


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of a headered CSV, columns bound by name.

    The header may list the columns in any order, the same one in all files of
    a folder; every column of ``schema`` must be present.  The check runs as one aggregate before the
    frame is returned, so a bad field means no output at all.
    """
    text = spark.read.option("header", True).option("inferSchema", False).option("mode", "FAILFAST").option("enforceSchema", False).csv(path)
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise CsvFormatError(f"CSV header lacks columns {missing}")
    typed = text.select(*keep, *[_strict_cast(f.name, f.dataType).alias(f.name) for f in schema.fields])
    bad = None
    for f in schema.fields:
        b = F.col(f.name).isNull()
        bad = b if bad is None else bad | b
    n_bad = typed.where(bad).limit(1).count()
    if n_bad:
        raise CsvFormatError(f"{path}: empty or unparseable field")
    return typed


def with_line_numbers(lines: DataFrame, file_col: str = "_file", line_col: str = "ordinal") -> DataFrame:
    """0-based line number of every row of a text scan within its file.

    ``lines`` must come straight from a file scan with the columns
    ``_file`` and ``_block`` (the hidden file path and split start) and
    ``_mid`` (a monotonically increasing id taken in the scan's tasks).
    """
    per_block = lines.groupBy(file_col, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(file_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_block.select(
        file_col, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long").alias("_start")
    )
    within = Window.partitionBy(file_col, "_block").orderBy("_mid")
    # The starts table has one row per file split, so it grows with the input;
    # the join strategy is left to the optimizer, which broadcasts it only
    # while its measured size is under the broadcast threshold.  Each window
    # partition is one split, bounded by the split size.
    return (
        lines.join(starts, [file_col, "_block"])
        .withColumn(line_col, (F.col("_start") + F.row_number().over(within) - 1).cast("long"))
        .drop("_start")
    )


def read_matrix_csv(spark: SparkSession, path: str, dataset_col: str = "dataset_id") -> DataFrame:
    """dataset_id, ordinal, features array<double>, label int per line.

    ``path`` is a folder of ``dataset_id=<id>`` sub-folders, each holding the
    headerless file of one dataset.
    """
    scan = spark.read.text(path)
    lines = scan.select(
        F.col("value"),
        F.col(dataset_col).cast("long").alias(dataset_col),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    fields = F.transform(F.split(F.col("value"), ","), lambda s: F.trim(s))
    parsed = lines.select(
        dataset_col, "_file", "_block", "_mid", fields.alias("_f"), F.size(fields).alias("_w")
    )
    label = F.element_at("_f", -1)
    feats = F.slice("_f", 1, F.col("_w") - 1)
    typed = parsed.select(
        dataset_col,
        "_file",
        "_block",
        "_mid",
        "_w",
        F.when(label.rlike(INT_PATTERN), label.try_cast("int")).alias("label"),
        F.transform(feats, lambda s: s.try_cast("double")).alias("features"),
    )
    bad_row = (F.col("_w") < 2) | F.col("label").isNull() | F.exists("features", lambda v: v.isNull())
    checks = typed.groupBy("_file").agg(
        F.count_if(bad_row).alias("bad"), F.min("_w").alias("wmin"), F.max("_w").alias("wmax")
    )
    problems = checks.where((F.col("bad") > 0) | (F.col("wmin") != F.col("wmax"))).limit(1).collect()
    if problems:
        p = problems[0]
        raise CsvFormatError(f"{p['_file']}: bad, one-column or ragged lines")
    # The listing names every file, empty ones included (scans skip those).
    n_files = len(scan.inputFiles())
    n_with_lines = checks.count()
    if n_files != n_with_lines:
        raise CsvFormatError(f"{path}: {n_files - n_with_lines} empty file(s)")
    numbered = with_line_numbers(typed)
    return numbered.select(dataset_col, "ordinal", "features", "label")


def write_points_csv(points: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write x, y and label under a header, one folder per dataset with a file per ``rows_per_file`` rows."""
    files = points.groupBy("dataset_id").agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_files"))
    rows = points.select("dataset_id", "x", "y", "label").join(files, "dataset_id")
    rows = rows.withColumn("_file", F.pmod(F.xxhash64("x", "y", "label"), F.col("_files"))).repartition("dataset_id", "_file")
    rows.drop("_files", "_file").write.partitionBy("dataset_id").option("header", True).csv(path)


POINTS_SCHEMA = T.StructType(
    [
        T.StructField("x", T.DoubleType(), True),
        T.StructField("y", T.DoubleType(), True),
        T.StructField("label", T.IntegerType(), True),
    ]
)


def read_points_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read back folders written by ``write_points_csv``."""
    df = read_typed_csv(spark, path, POINTS_SCHEMA, keep=("dataset_id",))
    return df.select(F.col("dataset_id").cast("long").alias("dataset_id"), "x", "y", "label")
