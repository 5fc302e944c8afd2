"""Near-duplicate texts among pages of one template; all texts are made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import similartexts


def templated(r: random.Random, n: int) -> list[str]:
    """Pages that share half of their words, in one long passage."""
    common = " ".join(f"menu{k}" for k in range(60))
    return [f"{common} " + " ".join(f"w{r.randrange(10**6)}" for _ in range(60)) for _ in range(n)]


def sent_rows(spark, n: int) -> int:
    """How many rows reach the comparison by sketches, and by texts."""
    docs = spark.createDataFrame(list(enumerate(templated(random.Random(n), n))), "id long, text string").withColumn("text_key", F.lit(b""))
    prefix = similartexts.prefix_length(0.8, 24, 8, 0.999)
    signed = docs.mapInArrow(similartexts._signatures(5, 24, prefix), "id long, text_key binary, grams long, prefixes array<long>, sketch binary").cache()
    leaves = signed.select(F.explode("prefixes").alias("prefix")).groupBy("prefix").count().where("count > 1")
    blocks = F.ceil(F.col("count") / similartexts.BLOCK_SKETCHES)
    assert similartexts.candidate_pairs(signed, similartexts.least_agreement(0.8, 24 * prefix)).count() == 0
    return leaves.agg(F.sum(F.col("count") * blocks)).first()[0]


def test_work_grows_with_the_number_of_templated_pages(spark):
    few, many = sent_rows(spark, 3000), sent_rows(spark, 6000)
    assert 0 < many <= 2.2 * few


def test_recall_at_the_threshold(spark):
    r = random.Random(7)
    texts = templated(r, 500)
    for k in range(400):  # the hardest pairs: a similarity of just over 0.8
        words = [f"x{r.randrange(10**6)}" for _ in range(150)]
        other = list(words)
        other[r.randrange(20, 130)] = "changed"
        end = r.randrange(10, 12)
        texts += [" ".join(words), " ".join([*other, *(f"y{r.randrange(10**6)}" for _ in range(end))])]
    grams = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    similarity = [len(a & b) / len(a | b) for a, b in zip(grams[500::2], grams[501::2])]
    want = {500 + 2 * k for k, s in enumerate(similarity) if s >= 0.8}
    assert len(want) > 300 and np.mean(similarity) < 0.9
    found = {x.node for x in similartexts.similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("links > 0 and kept").collect()}
    assert found <= want and len(found) >= 0.99 * len(want)
