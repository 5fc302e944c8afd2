"""Join texts whose sets of word n-grams are similar (Jaccard), with a forest of MinHash signatures.

Each tree sorts the texts by a signature of its own, a sequence of minimum
hashes.  Texts with a common prefix share a node.  The prefixes are shortened
from the full depth until two texts at the threshold share a node in some tree
with the wanted recall.

Pages made from one template can share nodes without being similar.  So the
members of a node are first compared by sketches, one byte of every minimum
hash.  Only groups of texts that are alike by these are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.links import compared, grouped, in_block_pairs
from kestrel.llm.textarrays import gram_hashes, mixed, slices, span_hashes, utf8, word_spans
from kestrel.session import run_folder, ship_package

BLOCK_TEXTS, BLOCK_GRAMS, BLOCK_SKETCHES = 512, 1_000_000, 1024


def prefix_length(threshold: float, trees: int, depth: int, recall: float) -> int:
    """The longest prefix, up to ``depth`` hashes, at which texts at the threshold share a node in one of the trees with probability ``recall``."""
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def _text_grams(data: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all texts' word n-grams, and the text of each; a shorter text is one n-gram."""
    starts, ends, first = word_spans(data, bounds)
    values = span_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    grams = gram_hashes(values, words)
    whole = text[: len(grams)] == text[words - 1 :] if len(grams) else np.zeros(0, bool)
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < words))
    all_grams = np.concatenate([grams[whole], span_hashes(values, first[short], first[short + 1])])
    text = np.concatenate([text[: len(grams)][whole], short])
    order = np.argsort(text, kind="stable")
    return all_grams[order], text[order]


def _signatures(words: int, trees: int, prefix: int):
    factors = np.random.default_rng(11).integers(1, 2**63, trees * prefix, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column("text"))
            for i, j in slices(bounds, 1 << 19):
                grams, text = _text_grams(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i], words)
                some, at = np.unique(text, return_index=True)
                counts = np.zeros(j - i, np.int64)
                counts[some] = np.diff(np.append(at, len(text)))
                keys, sketch = np.zeros((j - i, trees), np.uint64), np.zeros((j - i, trees * prefix), np.uint8)
                if len(some):
                    for tree in range(trees):
                        for level in range(prefix):
                            lowest = np.minimum.reduceat(grams * factors[tree * prefix + level], at)
                            keys[some, tree] = mixed(keys[some, tree] ^ lowest) + np.uint64(tree)
                            sketch[some, tree * prefix + level] = lowest & np.uint64(255)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, (j - i + 1) * trees, trees, dtype=np.int32)), pa.array(keys.ravel().view(np.int64)))
                rows = batch.slice(i, j - i)
                sketches = pa.array([x.tobytes() for x in sketch], pa.binary())
                yield pa.record_batch([rows.column("id"), rows.column("text_key"), pa.array(counts), lists, sketches], names=["id", "text_key", "grams", "prefixes", "sketch"])

    return run


def _gram_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column("text"))
            for i, j in slices(bounds, 1 << 20):
                grams, text = _text_grams(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i], words)
                at = np.searchsorted(text, np.arange(j - i + 1))
                sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(at, at[1:])]
                rows = batch.slice(i, j - i).drop_columns(["text"])
                yield pa.record_batch([*rows.columns, pa.array(sets, pa.binary())], names=[*rows.schema.names, "payload"])

    return run


def least_agreement(threshold: float, hashes: int) -> float:
    """The share of equal minimum hashes that texts at the threshold stay below once in 30,000 times."""
    return threshold - 4 * (threshold * (1 - threshold) / hashes) ** 0.5


def _alike(least: float):
    def compare(sketches: list[bytes]) -> np.ndarray:
        x = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1)
        alike = np.empty((len(x), len(x)), bool)
        rows = max(1, (1 << 23) // x.size)
        for k in range(0, len(x), rows):
            alike[k : k + rows] = (x[k : k + rows, None] == x).sum(axis=2) >= least * x.shape[1]
        return alike

    return compare


def candidate_pairs(distinct: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that join all texts alike by their sketches which share a node; distinct: id, prefixes, sketch."""
    leaves = distinct.select(F.col("id").alias("node"), F.explode("prefixes").alias("prefix"))
    shared = leaves.groupBy("prefix").agg(F.count("*").alias("size")).where("size > 1")
    members = leaves.join(shared, "prefix").join(distinct.select(F.col("id").alias("node"), "sketch"), "node")
    units = in_block_pairs(members, ["prefix"], F.ceil(F.col("size") / BLOCK_SKETCHES))
    units = units.select("prefix", "low", "high", "block", "node", F.lit(1).alias("copies"), F.lit(True).alias("home"), "sketch")
    return units.mapInArrow(compared(1, _alike(least)), "a long, b long, links long").where("b is not null").select("a", "b")


def _similar(threshold: float):
    def compare(sets: list[bytes]) -> np.ndarray:
        sets = [np.frombuffer(s, np.uint64) for s in sets]
        sizes = np.array([len(s) for s in sets], np.float64)
        owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
        _, gram, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner, gram = owner[times[gram] > 1], gram[times[gram] > 1]
        order = np.argsort(gram, kind="stable")
        owner, gram = owner[order], gram[order]
        shared = np.zeros((len(sets), len(sets)), np.float64)
        number = np.cumsum(np.append(True, gram[1:] != gram[:-1]))[: len(gram)] - 1
        width = max(64, (1 << 22) // len(sets))
        for low in range(0, int(number[-1]) + 1 if len(number) else 0, width):
            a, b = np.searchsorted(number, (low, low + width))
            has = np.zeros((len(sets), int(number[b - 1]) - low + 1), np.float32)
            has[owner[a:b], number[a:b] - low] = 1
            shared += has @ has.T
        return shared >= threshold * (sizes[:, None] + sizes - shared) - 1e-9

    return compare


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, threshold: float = 0.8, trees: int = 24, depth: int = 8, recall: float = 0.999) -> DataFrame:
    """For each row its id, how many other texts have a Jaccard similarity of ``threshold`` or more over sets of ``words``-word n-grams, and its group.

    Returns ``node`` (the id), ``links``, ``component`` (smallest id reached over links) and ``kept`` (true for that
    representative).  Words are runs of other characters than ASCII white space.  A text of fewer words is one n-gram;
    null texts and texts without words are similar to nothing.  Equal texts link with each other.  Rows of null id take
    no part and are kept; rows that share an id are one node.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "similar-texts")
    prefix = prefix_length(threshold, trees, depth, recall)
    text = F.col(f"`{text_col}`").cast("string")
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), text.alias("text"), F.unhex(F.md5(text.cast("binary"))).alias("text_key"))
    rows.mapInArrow(_signatures(words, trees, prefix), "id long, text_key binary, grams long, prefixes array<long>, sketch binary").write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    usable = signed.where("grams > 0 and id is not null")
    usable.groupBy("text_key").agg(F.min(F.struct("id", "grams", "prefixes", "sketch")).alias("s"), F.count("*").alias("copies")).select("text_key", "copies", "s.*").write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    candidates = connected_components(candidate_pairs(distinct, least_agreement(threshold, trees * prefix)))
    candidates = candidates.join(distinct.select(F.col("id").alias("node"), "text_key", "copies", "grams"), "node")
    sizes = candidates.groupBy("component").agg(F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("grams") / BLOCK_GRAMS)).alias("blocks"))
    candidates = candidates.join(sizes, "component").select(F.col("node").alias("id"), "text_key", "component", "copies", "blocks")

    sets = rows.join(candidates, ["id", "text_key"]).dropDuplicates(["id", "text_key"]).select("text", F.col("id").alias("node"), "component", "copies", "blocks")
    sets = sets.mapInArrow(_gram_sets(words), "node long, component long, copies long, blocks long, payload binary")
    units = in_block_pairs(sets, ["component"], F.col("blocks")).withColumn("home", F.lit(True))
    units.select("component", "low", "high", "block", "node", "copies", "home", "payload").mapInArrow(compared(1, _similar(threshold)), "a long, b long, links long").write.parquet(f"{folder}/links")

    groups = grouped(spark.read.parquet(f"{folder}/links")).withColumnRenamed("node", "id")
    firsts = distinct.join(groups, "id", "left").select("text_key", "copies", "links", F.coalesce("component", "id").alias("component"))
    alone = F.col("grams").eqNullSafe(0) | F.col("id").isNull()
    links = F.when(alone, 0).otherwise(F.col("copies") - 1 + F.coalesce("links", F.lit(0))).cast("long")
    component = F.when(alone, F.col("id")).otherwise(F.col("component"))
    return signed.select("id", "text_key", "grams").join(firsts, "text_key", "left").select(F.col("id").alias("node"), links.alias("links"), component.alias("component"), F.col("id").eqNullSafe(component).alias("kept"))


def text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the number of near duplicates, the group it belongs to, and whether it represents the group."""
    found = similar_texts(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(F.col("node").alias("doc_id"), F.col("links").alias("n_links"), F.col("component").alias("group_id"), "kept")
