"""Check replicas of web archives against the original with hash trees.

Every record of an archive is hashed.  Ordered ranges of offsets are hashed
over their records, wider ranges over those, up to one root for each archive.
Replicas are compared at the roots first; only ranges that differ are opened,
down to the damaged records.  A replica's records are placed in the original's
ranges by their ids, so damage that changes a length moves no other record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import run_folder

#: Bytes of the offset ranges from the narrowest up; each holds at most 16 of the one below.  The root holds the widest.
RANGES = (1 << 20, 1 << 24, 1 << 28)


def archived(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html", records: int = 1000) -> DataFrame:
    """Pages as WARC response records: archive, record_id, record (text).

    An archive holds the pages of ``records`` consecutive ids; pages of null id share one.  A null address or body is empty.
    """
    page, body = F.col(f"`{id_col}`").cast("long"), F.coalesce(F.col(f"`{body_col}`").cast("string"), F.lit(""))
    lines = [
        F.lit("WARC/1.1"),
        F.lit("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.coalesce(F.col(f"`{url_col}`").cast("string"), F.lit(""))),
        F.concat(F.lit("Content-Length: "), F.octet_length(body)),
    ]
    record = F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))
    return pages.select(F.coalesce(F.floor(page / records), F.lit(-1)).alias("archive"), page.alias("record_id"), record.alias("record"))


def fixity(records: DataFrame) -> DataFrame:
    """The digest and place of every record: archive, record_id, offset, length, digest.  Only digests are shuffled."""
    digests = records.select("archive", "record_id", F.octet_length("record").cast("long").alias("length"), F.sha2(F.col("record").cast("binary"), 256).alias("digest"))
    upto = F.sum("length").over(Window.partitionBy("archive").orderBy("record_id", "digest").rowsBetween(Window.unboundedPreceding, 0))
    return digests.withColumn("offset", upto - F.col("length"))


def _node(*parts: Column) -> Column:
    """One digest over all children of a range, in order."""
    return F.sha2(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(*parts))), lambda x: F.concat_ws(":", *[x[f"c{k}"].cast("string") for k in range(len(parts))])), "\n"), 256)


def _placed(records: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """The records with ``content`` (the digest of a record without an id, which nothing else tells apart) and the ``range`` that their ids fall in.

    ``starts``: the first id and content of each range of the original; None for the original itself.  Records before
    all of its ids, or in archives that it lacks, are placed by their own offsets.
    """
    offsets = F.floor(F.col("offset") / RANGES[0])
    rows = records.withColumn("content", F.when(F.col("record_id").isNull(), F.col("digest")).otherwise(""))
    rows = rows.withColumn("start", offsets) if starts is None else rows.unionByName(starts, allowMissingColumns=True)
    upto = F.max("start").over(Window.partitionBy("archive").orderBy("record_id", "content"))
    return rows.withColumn("range", F.coalesce(upto, offsets)).where("digest is not null").drop("start")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The tree's levels, from the records' ranges up to the roots: archive, range, digest."""
    level = leaves.groupBy("archive", "range").agg(_node(F.col("record_id").alias("c0"), F.col("length").alias("c1"), F.col("digest").alias("c2")).alias("digest"))
    levels = [level]
    for below, width in zip(RANGES, (*RANGES[1:], None)):
        number = F.floor(F.col("range") * below / width) if width else F.lit(0).cast("long")
        level = level.withColumn("_upper", number).groupBy("archive", F.col("_upper").alias("range")).agg(_node(F.col("range").alias("c0"), F.col("digest").alias("c1")).alias("digest"))
        levels.append(level)
    return levels


def _differing(own: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digests differ or that one side lacks."""
    both = own.select(*keys, F.col("digest").alias("own")).join(other.select(*keys, F.col("digest").alias("other")), keys, "full")
    return both.where(~F.col("own").eqNullSafe(F.col("other")))


def _compared(own: DataFrame, other: DataFrame) -> DataFrame:
    """The records that one side lacks or holds differently; of records that share an id, equal ones are matched first."""
    keys = ["archive", "record_id", "content"]
    order = lambda *by: F.row_number().over(Window.partitionBy(*keys, *by).orderBy("offset"))
    own, other = (x.withColumn("record_id", F.coalesce("record_id", F.lit(-1))).withColumn("copy", order("digest")) for x in (own, other))
    same = [*keys, "digest", "copy"]
    left = [x.join(y.select(*same), same, "left_anti").select(*keys, order().alias("n"), F.struct("offset", "length").alias(name)) for x, y, name in ((own, other, "own"), (other, own, "other"))]
    state = F.when(F.col("other").isNull(), "missing").when(F.col("own").isNull(), "extra").otherwise("changed")
    place = F.coalesce("own", "other")
    return left[0].join(left[1], [*keys, "n"], "full").select("archive", place["offset"].alias("offset"), "record_id", place["length"].alias("length"), state.alias("state"))


def audited(original: DataFrame, replica: DataFrame) -> DataFrame:
    """The records (see ``fixity``) that differ: archive, offset, record_id, length, state ("changed", "missing" or "extra" in the replica).

    Records are compared by id, wherever they stand in their archive; offset and length are those of the original, or of
    the replica for an extra record.  A record without an id (-1 in the result) is known by its content only, so a change
    to it shows as one missing and one extra.  Equal copies, and two empty tables, give no rows.
    """
    spark = original.sparkSession
    folder = run_folder(spark, "fixity")
    sides, starts = [], None
    for name, records in (("original", original), ("replica", replica)):
        _placed(records, starts).write.parquet(f"{folder}/{name}/records")
        records = spark.read.parquet(f"{folder}/{name}/records")
        first = F.min(F.struct("record_id", "content")).alias("first")
        starts = records.groupBy("archive", F.col("range").alias("start")).agg(first).select("archive", "start", "first.*")
        levels = []
        for k, level in enumerate(_levels(records)):
            level.write.parquet(f"{folder}/{name}/level-{k}")
            levels.append(spark.read.parquet(f"{folder}/{name}/level-{k}"))
        sides.append((records, levels))
    (own, own_levels), (other, other_levels) = sides
    found = _differing(own_levels[-1], other_levels[-1], ["archive", "range"]).select("archive", "range")
    for k in reversed(range(len(RANGES))):
        upper = F.floor(F.col("range") * RANGES[k] / RANGES[k + 1]) if k + 1 < len(RANGES) else F.lit(0).cast("long")
        opened = [x[k].withColumn("upper", upper).join(found.withColumnRenamed("range", "upper"), ["archive", "upper"], "left_semi") for x in (own_levels, other_levels)]
        found = _differing(*opened, ["archive", "range"]).select("archive", "range")
    return _compared(*(x.join(found, ["archive", "range"], "left_semi") for x in (own, other)))
