"""Score texts with a logistic regression over hashed word n-grams, trained online (follow the regularised leader).

Letters and digits make words, and so do runs of other signs.  A text's
features are the hashes of its words and word pairs; a word that repeats the
one before it counts as one common mark.  The score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.textarrays import mixed, slices, span_hashes, utf8
from kestrel.session import ship_package

BITS = 18
#: Of each byte: 0 white space, 1 letters, digits and non-ASCII characters, 2 other signs.
_KIND = np.array([1 if b >= 128 or chr(b).isalnum() else 0 if b <= 32 else 2 for b in range(256)], np.uint8)
_SAME = np.uint64(0x5851F42D4C957F2D)


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The feature numbers of all texts, and where each text's begin (one more at the end)."""
    kind = np.append(_KIND[data], 0)
    new = np.append(True, kind[1:] != kind[:-1])
    new[bounds] = True
    edges = np.flatnonzero(new)
    word = kind[edges[:-1]] > 0
    starts, ends = edges[:-1][word], edges[1:][word]
    words = span_hashes(data, starts, ends)
    text = np.searchsorted(bounds, starts, "right") - 1
    follows = np.append(False, text[1:] == text[:-1])[: len(text)]
    before = np.append(np.zeros(1, np.uint64), words[:-1])[: len(words)]
    words = np.where(follows & (words == before), _SAME, words)
    pairs = mixed(np.append(np.zeros(1, np.uint64), words[:-1])[: len(words)] * np.uint64(3) + words) * follows
    both = np.stack([words, pairs], axis=1).ravel() & np.uint64((1 << BITS) - 1)
    return both.astype(np.int64), 2 * np.searchsorted(text, np.arange(len(bounds)))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = utf8(batch.column("text"))
        for i, j in slices(bounds):
            number, at = features(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
            rows = [np.unique(number[a:b], return_counts=True) for a, b in zip(at, at[1:])]
            shares = [(c / max(1, c.sum())).astype(np.float32) for _, c in rows]
            yield pa.record_batch(
                [batch.column("place").slice(i, j - i), batch.column("label").slice(i, j - i), pa.array([k.astype(np.int32).tobytes() for k, _ in rows], pa.binary()), pa.array([s.tobytes() for s in shares], pa.binary())],
                names=["place", "label", "numbers", "shares"],
            )


def _trained(passes: int, rate: float, l1: float, l2: float, scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [(np.frombuffer(n, np.int32), np.frombuffer(s, np.float32) * scale, y) for b in batches for y, n, s in zip(*(b.column(k).to_pylist() for k in ("label", "numbers", "shares")))]
        z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

        def weights(k: np.ndarray | slice) -> np.ndarray:
            return np.where(np.abs(z[k]) <= l1, 0, -(z[k] - np.sign(z[k]) * l1) / ((1 + np.sqrt(n[k])) / rate + l2))

        for _ in range(passes):
            for numbers, x, label in examples:
                k, x = np.append(numbers, 1 << BITS), np.append(x, 1)
                w = weights(k)
                slope = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
                z[k] += slope - (np.sqrt(n[k] + slope**2) - np.sqrt(n[k])) / rate * w
                n[k] += slope**2
        yield pa.record_batch([pa.array([weights(slice(None)).astype(np.float32).tobytes()], pa.binary())], names=["weights"])

    return run


def _scored(weights: np.ndarray, scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column("text"))
            sums, counts = np.zeros(len(batch)), np.ones(len(batch))
            for i, j in slices(bounds):
                number, at = features(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
                full = np.flatnonzero(np.diff(at))
                if len(full):
                    sums[i + full] = np.add.reduceat(weights[number].astype(np.float64), at[full])
                    counts[i + full] = np.diff(at)[full]
            score = 1 / (1 + np.exp(-np.clip(weights[-1] + scale * sums / counts, -30, 30)))
            yield pa.record_batch([batch.column("row"), pa.array(score)], names=["row", "score"])

    return run


def train_classifier(labelled: DataFrame, sample_rows: int = 20_000, passes: int = 3, rate: float = 0.5, l1: float = 0.01, l2: float = 0.1, scale: float = 20.0) -> np.ndarray:
    """Weights of 2^18 features and an intercept, from rows (id, text, label: 0 or 1) in a seeded order.

    At most about ``sample_rows`` rows are used, chosen by a hash of their id, so one task can train on them in order.
    Rows of null label don't count; with no rows at all every score is 0.5.
    """
    ship_package(labelled.sparkSession)
    ordered = labelled.select(F.xxhash64("id", F.lit(5)).alias("place"), F.col("label").cast("int").alias("label"), F.col("text").cast("string").alias("text"))
    examples = ordered.mapInArrow(_examples, "place long, label int, numbers binary, shares binary").repartition(1).sortWithinPartitions("place", "label", "numbers")
    trained = examples.mapInArrow(_trained(passes, rate, l1, l2, scale), "weights binary").first()
    return np.frombuffer(trained["weights"], np.float32) if trained else np.zeros((1 << BITS) + 1, np.float32)


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """At most about ``sample_rows`` of the labelled documents that aren't held out (id, text, label), chosen by a hash of the id."""
    usable = labels.where("quality in (0, 1)").where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    share = min(1.0, sample_rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(chosen), "id")


def held_out(doc_id) -> F.Column:
    """True for a fifth of the ids, which no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def scored_texts(docs: DataFrame, weights: np.ndarray, text_col: str = "text", scale: float = 20.0) -> DataFrame:
    """Each document as ``row`` (all its columns but the text) with ``score``, from 0 to 1; a null or empty text gets the intercept's score."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row"), F.col(f"`{text_col}`").cast("string").alias("text"))
    return rows.mapInArrow(_scored(weights, scale), f"row {rows.schema['row'].dataType.simpleString()}, score double")


def quality_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """For every document the likelihood that a reviewer would call it good, learned from the labelled ones that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    weights = train_classifier(labelled_sample(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    scores = scored_texts(docs.select("doc_id", "text"), weights).select("row.doc_id", "score")
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
