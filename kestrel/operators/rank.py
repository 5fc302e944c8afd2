"""Exact global ranks and seeded splits without a single-partition window.

A global ``row_number()`` over a whole table moves every row into one
task.  Instead rows are cut into ordered buckets (a bucket id that is
monotone in the ordering), each bucket is counted, the running offsets of
the (few) buckets are broadcast, and a ``row_number()`` within each bucket
is added to its offset.  The result equals a global row number over the
same order and is independent of partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.core import keyed_uniform

ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 100_000


def bucket_count(n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Buckets needed so that each holds about ``rows_per_bucket`` rows."""
    return max(1, min(MAX_BUCKETS, math.ceil(max(n_rows, 1) / rows_per_bucket)))


def uniform_bucket(u: Column, n_buckets: int) -> Column:
    """Bucket of a uniform draw in [0, 1): equal-sized buckets in expectation."""
    if n_buckets <= 1:
        return F.lit(0).cast("long")
    return F.least(F.floor(u * F.lit(n_buckets)), F.lit(n_buckets - 1)).cast("long")


def with_quantile_bucket(df: DataFrame, col: str, n_buckets: int, out_col: str = "_bucket") -> DataFrame:
    """Add a bucket id for a numeric key from approximate quantiles of its values.

    One small action computes ``n_buckets - 1`` cut points; the bucket is
    the number of cut points at or below the value, which is monotone in
    the key, so keys of any distribution give buckets of similar size.
    """
    if n_buckets <= 1:
        return df.withColumn(out_col, F.lit(0).cast("long"))
    probs = [k / n_buckets for k in range(1, n_buckets)]
    cuts = sorted(set(df.approxQuantile(col, probs, 1.0 / (10 * n_buckets))))
    if not cuts:
        return df.withColumn(out_col, F.lit(0).cast("long"))
    if len(cuts) <= 32:
        b = F.lit(0)
        for c in cuts:
            b = b + (F.col(col) >= F.lit(c)).cast("int")
        return df.withColumn(out_col, b.cast("long"))
    from pyspark.ml.feature import Bucketizer

    splits = [-float("inf")] + [float(c) for c in cuts] + [float("inf")]
    tmp = "_qb_in"
    bz = Bucketizer(splits=splits, inputCol=tmp, outputCol=out_col + "_d")
    out = bz.transform(df.withColumn(tmp, F.col(col).cast("double")))
    return out.withColumn(out_col, F.col(out_col + "_d").cast("long")).drop(tmp, out_col + "_d")


def with_global_rank(
    df: DataFrame, bucket: Column, order: list, rank_col: str = "rank"
) -> DataFrame:
    """Add the exact 0-based rank of each row ordered by (bucket, *order)."""
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long").alias("_offset")
    )
    within = Window.partitionBy("_bucket").orderBy(*order)
    ranked = b.withColumn("_rn", F.row_number().over(within))
    # The offsets table has one row per bucket, bounded by MAX_BUCKETS.
    return (
        ranked.join(F.broadcast(offsets), "_bucket")
        .withColumn(rank_col, (F.col("_offset") + F.col("_rn") - 1).cast("long"))
        .drop("_bucket", "_n", "_offset", "_rn")
    )


def with_totals_before(df: DataFrame, key: str, order: str, sums: list[str], folder: str, ranges: int | None = None) -> DataFrame:
    """Add, for each column of ``sums``, ``before_<column>``: its total over the rows of equal ``key`` that come earlier in ``order``.

    ``order`` is unique within a key.  Rows are cut into ranges of (key,
    order) and written with their range to ``folder``, so a key with a large
    share of all rows is added up by many tasks: each range by itself, on top
    of the totals of the key's ranges before it.  Without ``ranges`` Spark
    chooses their number by the size of the table.
    """
    df.repartitionByRange(*([ranges] if ranges else []), key, order).withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    rows = df.sparkSession.read.parquet(folder)
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(key, "_range").agg(*[F.sum(c).alias(c) for c in sums])
    totals = totals.select(key, "_range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_from_{c}") for c in sums])
    within = Window.partitionBy(key, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    own = rows.select("*", *[F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"_own_{c}") for c in sums])
    return own.join(totals, [key, "_range"]).select(*df.columns, *[(F.col(f"_from_{c}") + F.col(f"_own_{c}")).alias(f"before_{c}") for c in sums])


def uniform_rank(
    df: DataFrame,
    key: str,
    tag: str,
    seed: int = 42,
    n_rows: int | None = None,
    rank_col: str = "rank",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Rank rows by a seeded keyed draw ``u(tag, key)``, ties by key.

    A task ranks whole buckets, so wide rows need fewer in each.
    """
    n = df.count() if n_rows is None else n_rows
    u = keyed_uniform(tag, F.col(key), seed)
    d = df.withColumn("_u", u)
    out = with_global_rank(d, uniform_bucket(F.col("_u"), bucket_count(n, rows_per_bucket)), [F.col("_u"), F.col(key)], rank_col)
    return out.drop("_u")


def key_rank(
    df: DataFrame, key: str, n_rows: int | None = None, rank_col: str = "rank", rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Rank rows by a unique numeric key (0 for the smallest key).

    A task ranks whole buckets, so wide rows need fewer in each.
    """
    n = df.count() if n_rows is None else n_rows
    b = with_quantile_bucket(df, key, bucket_count(n, rows_per_bucket), "_kb")
    return with_global_rank(b, F.col("_kb"), [F.col(key)], rank_col).drop("_kb")


def test_count(n: int, fraction: float) -> int:
    """min(n, max(1, round(n * fraction))) with halves rounded away from zero; 0 when n = 0."""
    if n <= 0:
        return 0
    x = n * fraction
    r = math.floor(abs(x) + 0.5) * (1 if x >= 0 else -1)
    return int(min(n, max(1, r)))


def exact_split(
    df: DataFrame,
    key: str,
    fraction: float = 0.25,
    seed: int = 42,
    n_rows: int | None = None,
    split_col: str = "split",
) -> tuple[DataFrame, int, int]:
    """Seeded split with an exact test count.

    The test side is the ``k`` rows with the smallest draw ``u('split', key)``.
    Returns the frame with a ``split`` column ('train'/'test'), n_train and n_test.
    """
    n = df.count() if n_rows is None else n_rows
    k = test_count(n, fraction)
    ranked = uniform_rank(df, key, "split", seed, n_rows=n, rank_col="_split_rank")
    out = ranked.withColumn(
        split_col, F.when(F.col("_split_rank") < k, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_split_rank")
    return out, n - k, k


def rows_at(df: DataFrame, key: str, positions: list[int], rank_col: str = "idx") -> DataFrame:
    """The rows at the given 0-based positions of the ``key`` order.

    Rows are cut into key-ordered buckets and counted; only the buckets
    that hold a requested position are ranked, so a lookup does not sort
    the whole table.  Positions that are negative or past the end give no row.
    """
    n = df.count()
    wanted = sorted({int(p) for p in positions if 0 <= int(p) < n})
    if not wanted:
        return df.withColumn(rank_col, F.lit(None).cast("long")).limit(0)
    b = with_quantile_bucket(df, key, bucket_count(n), "_kb")
    counts = sorted((r[0], r[1]) for r in b.groupBy("_kb").count().collect())
    offsets, start = {}, 0
    for kb, c in counts:
        offsets[kb] = (start, c)
        start += c
    need = sorted({kb for kb, (o, c) in offsets.items() for p in wanted if o <= p < o + c})
    sub = b.where(F.col("_kb").isin(need))
    off = F.create_map(*[x for kb in need for x in (F.lit(kb), F.lit(offsets[kb][0]))])
    within = Window.partitionBy("_kb").orderBy(key)
    ranked = sub.withColumn(rank_col, (off[F.col("_kb")] + F.row_number().over(within) - 1).cast("long"))
    return ranked.where(F.col(rank_col).isin(wanted)).drop("_kb")
