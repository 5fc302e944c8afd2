"""Link similar items inside blocks of bounded size, and turn the links into groups.

A group of candidates may hold a third of all items.  Its items are dealt
into blocks; each pair of blocks is one unit of work, and gives counts and a
spanning forest instead of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components

#: Of one unit of work: the rows' payloads and homes -> which of them are similar, as a square Boolean array.
Compare = Callable[[list], np.ndarray]


def in_block_pairs(items: DataFrame, group: list[str], blocks: Column) -> DataFrame:
    """``items`` (with ``node``) once for each pair of blocks of their group that their block is part of; ``blocks``: how many the group has."""
    own = F.pmod(F.xxhash64("node"), F.col("_blocks"))
    return (
        items.withColumn("_blocks", blocks.cast("long"))
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("_blocks", "other")
        .repartition(*group, "low", "high")
        .sortWithinPartitions(*group, "low", "high", "node")
    )


def _forest(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """A tree of links for each component, as (smallest index, index)."""
    free = linked.any(axis=1)
    for seed in range(len(linked)):
        if not free[seed]:
            continue
        free[seed] = False
        edge = np.array([seed])
        while len(edge):
            edge = np.flatnonzero(linked[edge].any(axis=0) & free)
            free[edge] = False
            yield from ((seed, k) for k in edge.tolist())


def compared(n_keys: int, compare: Compare) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (group keys, low, high, block, node, copies, home, payload) -> (a, b, links): b is null where a's links are counted.

    ``home``: false for a guest, which is compared with those at home only.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(k).to_pylist() for k in range(batch.num_columns)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for key, group in groupby(rows(batches), key=lambda r: r[: n_keys + 2]):
            block, node, copies, home, payload = zip(*(r[n_keys + 2 :] for r in group))
            if len(node) < 2:
                continue
            linked = compare(list(payload))
            np.fill_diagonal(linked, False)
            guest = ~np.array(home)
            linked[np.ix_(guest, guest)] = False
            if key[-1] != key[-2]:
                side = np.array(block) == key[-1]
                linked[np.ix_(side, side)] = False
                linked[np.ix_(~side, ~side)] = False
            counts = linked @ np.array(copies, np.float64)
            out += [(node[k], None, int(counts[k])) for k in np.flatnonzero(counts).tolist()]
            out += [(node[a], node[b], 0) for a, b in _forest(linked)]
            if len(out) > 20_000:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out)], names=["a", "b", "links"])
                out = []
        if out:
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out)], names=["a", "b", "links"])

    return run


def grouped(found: DataFrame) -> DataFrame:
    """Written rows (a, b, links) -> node, links to others than its own copies, and the smallest node it is linked with over any number of links."""
    counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("b is not null").select("a", "b"))
    return counts.join(groups, "node")
