"""Mix sources to target weights, in blocks of equal numbers of words, with built-in functions only.

Targets come from the sources' weights, up to a number of repeats of each
source.  Blocks go to the sources, and within a source to its shards, by
highest quotients (votes divided by 1, 3, 5, ...).  Each shard then fills its
blocks with its documents in a seeded order, whole passes first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import run_folder

WORD = "[^\\x20\\x09-\\x0D]+"


def apportioned(parts: DataFrame, group: list[str], votes: str, seats: str, name: str) -> DataFrame:
    """``parts`` with ``name``: its share of the group's ``seats``, given one by one to the highest quotient votes / (2 n + 1).

    Rounding votes * seats / all votes is right but for at most half as many seats as there are parts.  Only the
    quotients next to that cut are ranked, a few for each part.  Parts are told apart by ``part``, which also breaks ties.
    """
    whole = Window.partitionBy(*group)
    share = F.coalesce(F.col(votes) / F.nullif(F.sum(votes).over(whole), F.lit(0)), F.lit(0.0))
    parts = parts.withColumn("_share", share).withColumn("_near", F.floor(F.col("_share") * F.col(seats) + 0.5)).withColumn("_parts", F.count("*").over(whole))
    parts = parts.withColumn("_left", F.when(F.col("_share") > 0, F.col(seats) - F.sum("_near").over(whole)).otherwise(0))
    more = F.col("_left") > 0
    seat = F.when(more, F.col("_near") + F.col("_k")).otherwise(F.col("_near") - 1 - F.col("_k"))
    quotients = parts.where("_left != 0").withColumn("_k", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("_parts") * F.col("_share")) + 1)))
    quotients = quotients.withColumn("_seat", seat).where("_seat >= 0").withColumn("_order", F.when(more, -F.col(votes)).otherwise(F.col(votes)) / (2 * F.col("_seat") + 1))
    ranked = quotients.withColumn("_rank", F.row_number().over(whole.orderBy("_order", "part")))
    changed = ranked.where(F.col("_rank") <= F.abs("_left")).groupBy(*group, "part").agg(F.sum(F.signum("_left")).cast("long").alias("_change"))
    return parts.join(changed, [*group, "part"], "left").withColumn(name, F.col("_near") + F.coalesce("_change", F.lit(0))).drop("_share", "_near", "_parts", "_left", "_change")


def source_targets(sources: DataFrame, weights: tuple[float, ...], budget: float, repeats: float) -> DataFrame:
    """``sources`` (part, source, size) with ``target``: words by weight, at most ``repeats`` times the size, the excess shared anew by weight."""
    in_order = Window.partitionBy("all").orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1).cast("int"))
    everything = Window.partitionBy("all")
    sources = sources.withColumn("weight", weight).withColumn("most", F.col("size") * repeats).withColumn("words", F.sum("size").over(everything) * budget)
    by_ratio = Window.partitionBy("all").orderBy(F.col("most") / F.col("weight"), "part")
    before = F.coalesce(F.sum("most").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.col("words") - before) / F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return sources.withColumn("target", F.least("most", F.col("weight") * F.col("level"))).drop("weight", "most", "level")


def _key(source: Column) -> Column:
    return F.when(source.isNull(), "").otherwise(F.concat(F.lit("="), source))


def mixed_documents(
    docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5, repeats: float = 2, block_words: int = 64, shard_rows: int = 50_000, seed: int = 17
) -> DataFrame:
    """Each document as ``row`` (all its columns) with ``size`` (words), ``source_size``, ``target`` (of its source) and ``taken`` (words that the mix takes of it, repeats counted).

    ``weights`` go to the sources by code point, null last, over and over; the mix has ``budget`` times the words of all
    documents, if ``repeats`` of each source allow it.  A document that ends a shard's last pass is taken in part.  A null
    text has no words and nothing is taken of it; rows that share an id are taken alike.  The same rows give the same mix.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "mixing")
    source = F.col(f"`{source_col}`").cast("string")
    size = F.coalesce(F.regexp_count(F.col(f"`{text_col}`").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.struct("*").alias("row"), _key(source).alias("part"), source.alias("source"), size.alias("size"), F.xxhash64(F.lit(seed), F.col(f"`{id_col}`")).alias("place"))
    rows.select("part", "source", "size", "place").write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")

    sources = sizes.groupBy("part", "source").agg(F.sum("size").alias("size"), F.ceil(F.count("*") / shard_rows).alias("shards")).withColumn("all", F.lit(0))
    sources = source_targets(sources, weights, budget, repeats).withColumn("blocks", F.round(F.sum("target").over(Window.partitionBy("all")) / block_words).cast("long"))
    sources = apportioned(sources, ["all"], "target", "blocks", "source_blocks")
    sources.select("part", "shards", F.col("size").alias("source_size"), "target", "source_blocks").write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")

    shard = F.pmod("place", "shards").alias("shard")
    places = sizes.join(sources.select("part", "shards"), "part").groupBy("part", shard, "place").agg(F.sum("size").alias("size"))
    shards = places.groupBy("part", "shard").agg(F.sum("size").alias("shard_size")).join(sources.select("part", "source_blocks"), "part")
    shards = apportioned(shards.withColumnRenamed("part", "of").withColumnRenamed("shard", "part"), ["of"], "shard_size", "source_blocks", "shard_blocks")
    quota = F.least(F.col("shard_blocks") * block_words, (F.col("shard_size") * repeats).cast("long"))
    shards = shards.where("shard_size > 0").select(F.col("of").alias("part"), F.col("part").alias("shard"), F.expr("shard_size").alias("shard_size"), quota.alias("quota"))
    shards = shards.select("part", "shard", F.floor(F.col("quota") / F.col("shard_size")).alias("passes"), F.expr("quota % shard_size").alias("rest"))
    upto = F.sum("size").over(Window.partitionBy("part", "shard").orderBy("place"))
    last = F.when((F.col("upto") >= F.col("rest")) & (F.col("rest") > 0), F.struct("place", (F.col("rest") - F.col("upto") + F.col("size")).alias("words"), "size"))
    cuts = places.withColumn("upto", upto).join(shards, ["part", "shard"]).groupBy("part", "shard", "passes").agg(F.min(last).alias("last"))
    cuts.write.parquet(f"{folder}/cuts")
    cuts = spark.read.parquet(f"{folder}/cuts")

    found = rows.drop("source").join(sources.drop("source_blocks"), "part").withColumn("shard", shard).join(cuts, ["part", "shard"], "left")
    part = F.when(F.col("place") < F.col("last.place"), F.col("size")).when(F.col("place") == F.col("last.place"), F.floor(F.col("size") * F.col("last.words") / F.col("last.size"))).otherwise(0)
    taken = F.coalesce(F.col("size") * F.col("passes") + part, F.lit(0)).cast("long")
    return found.select("row", "size", "source_size", "target", taken.alias("taken"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For every document how many of its words the training mix takes, beside its source's size and target."""
    mix = mixed_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return mix.select("row.doc_id", "size", "source_size", "target", "taken")
