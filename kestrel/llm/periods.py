"""Find periodic runs of words (a phrase, line or page over and over) and keep each run's first period only.

Short periods are found by comparing the words with themselves at every lag.
For longer ones there is a scale for each doubling.  A scale picks, from every
window of a text, the phrase with the smallest hash.  Inside a run the windows
recur at the distance of the period, and so do the phrases picked; each pair of
equal phrases at such a distance is a seed, which is extended as far as the
words agree.

A phrase that is itself periodic is no seed, as it would pair with too many
others.  A run may consist of such phrases only: two runs of one shorter period
that touch.  The periods that these two make together follow from their ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from kestrel.llm.textarrays import gram_hashes, mixed, sliding_min, slices, span_hashes, utf8, word_spans
from kestrel.session import ship_package

#: Words in the phrases of the first scale; lags of up to twice as many words are scanned directly.
FIRST = 16

#: Runs as columns: first word, word after the last, period.
Runs = np.ndarray
_NONE = np.zeros((0, 3), np.int64)


def _scanned(words: np.ndarray, shortest: int) -> Runs:
    """All runs of periods up to 2 * FIRST, by direct comparison at each lag."""
    found = [_NONE]
    for lag in range(1, min(2 * FIRST, len(words) // 2) + 1):
        least = max(shortest - lag, lag)
        same = np.flatnonzero(words[lag:] == words[:-lag])
        if len(same) < least or not (same[least - 1 :] - same[: len(same) - least + 1] == least - 1).any():
            continue
        edges = np.flatnonzero(np.diff(same) != 1)
        low, high = same[np.append(0, edges + 1)], same[np.append(edges, len(same) - 1)] + 1
        long = high - low >= least
        found.append(np.stack([low[long], high[long] + lag, np.full(long.sum(), lag)], axis=1))
    return np.concatenate(found)


def _phrase_names(words: np.ndarray) -> list[np.ndarray]:
    """For 1, 2, 4, ... words a number for the phrase at each place, equal for equal phrases only; up to the longest that repeats."""
    names = [np.unique(words, return_inverse=True)[1].astype(np.int64)]
    while len(names[-1]) > (width := 1 << (len(names) - 1)):
        last = names[-1]
        kinds, name = np.unique(last[:-width] * (len(words) + 1) + last[width:], return_inverse=True)
        if len(kinds) == len(name):
            break
        names.append(name.astype(np.int64))
    return names


def _agreement(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
    """How many words agree from the places a and b on, or before them; a < b."""
    size = np.zeros(len(a), np.int64)
    for k in reversed(range(len(names))):
        name, width = names[k], 1 << k
        i, j = (a + size, b + size) if forward else (a - size - width, b - size - width)
        inside = (i >= 0) & (j < len(name))
        size += width * (inside & (name[np.where(inside, i, 0)] == name[np.where(inside, j, 0)]))
    return size


def _extended(names: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> Runs:
    """The runs that hold the places ``at`` and those a period later."""
    low = at - _agreement(names, at, at + period, forward=False)
    high = at + period + _agreement(names, at, at + period, forward=True)
    runs = np.stack([low, high, period], axis=1)
    return np.unique(runs[high - low >= 2 * period], axis=0)


def _touching(names: list[np.ndarray], runs: Runs) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods of the longer runs that two runs of equal period and phrase make where they touch."""
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    one, two = runs[:-1], runs[1:]
    size = np.minimum(one[:, 1] - one[:, 0], two[:, 1] - two[:, 0])
    at, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for k in np.flatnonzero((one[:, 2] == two[:, 2]) & (two[:, 0] <= one[:, 1]) & (size > np.maximum(2 * FIRST, 6 * one[:, 2]))):
        (low, middle, period), (start, high, _) = one[k].tolist(), two[k].tolist()
        name = names[(period - 1).bit_length()]
        turn = np.flatnonzero(name[low : low + period] == name[start])
        if len(turn):
            first = (start - low - int(turn[0])) % period or period
            found = np.arange(first, min(size[k], (high - low) // 2) + 1, period)
            at.append(np.maximum(low, start - found))
            periods.append(found)
    return np.concatenate(at), np.concatenate(periods)


def _seeds(name: np.ndarray, width: int, runs: Runs) -> tuple[np.ndarray, np.ndarray]:
    """Equal picked phrases of ``width`` words that lie more than 2, at most 4 widths apart: places and distances."""
    inner = runs[(runs[:, 2] <= width // 3) & (runs[:, 1] - runs[:, 0] >= width)]
    change = np.zeros(len(name) + 1, np.int64)
    np.add.at(change, inner[:, 0], 1)
    np.add.at(change, inner[:, 1] - width + 1, -1)
    usable = (np.cumsum(change[:-1]) == 0) & (np.bincount(name)[name] > 1)
    low = np.uint64((1 << len(name).bit_length()) - 1)
    order = np.where(usable, (mixed(name.astype(np.uint64) + np.uint64(width)) & ~low) | np.arange(len(name), dtype=np.uint64), ~np.uint64(0))
    picked = np.unique(sliding_min(order, width + 1)) if len(order) > width else order[:0]
    picked = np.sort((picked[picked != ~np.uint64(0)] & low).astype(np.int64))
    picked = picked[np.argsort(name[picked], kind="stable")]
    at, distances = [picked[:0]], [picked[:0]]
    for k in range(1, len(picked)):  # equal phrases without a short period lie over a third of their width apart, so 12 rounds do
        distance = picked[k:] - picked[:-k]
        near = (name[picked[k:]] == name[picked[:-k]]) & (distance <= 4 * width)
        if not near.any():
            break
        near &= distance > 2 * width
        at.append(picked[:-k][near])
        distances.append(distance[near])
    return np.concatenate(at), np.concatenate(distances)


def _smallest(runs: Runs) -> Runs:
    """Each stretch with its smallest period only; a long one also has the multiples of it."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def word_runs(words: np.ndarray, shortest: int = 12) -> Runs:
    """All longest stretches of at least ``shortest`` words and two periods in which words a period apart are equal, with their smallest period."""
    runs = _scanned(words, min(shortest, FIRST))
    names = _phrase_names(words)
    for k in range(FIRST.bit_length() - 1, len(names)):
        width = 1 << k
        new = runs[(runs[:, 2] <= width // 3) & ((runs[:, 2] > width // 6) | (width == FIRST))]
        runs = _smallest(np.concatenate([runs, _extended(names, *_touching(names, new))]))
        runs = _smallest(np.concatenate([runs, _extended(names, *_seeds(names[k], width, runs))]))
    return _smallest(runs[runs[:, 1] - runs[:, 0] >= shortest])


def text_runs(values: np.ndarray, first: np.ndarray, shortest: int = 12) -> tuple[np.ndarray, Runs]:
    """The runs of many texts at once: the text of each, and the run by the text's own words.

    ``values``: a number for each word; ``first``: the first word of each text, one more at the end.
    """
    sizes = np.diff(first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    # Only a text that holds some phrase twice can have a run of a longer period.
    again = np.zeros(len(sizes), bool)
    grams = gram_hashes(values, FIRST)
    if len(grams):
        whole = text[: len(grams)] == text[FIRST - 1 :]
        grams = mixed(grams ^ mixed(text[: len(grams)].astype(np.uint64)))[whole]
        order = np.argsort(grams)
        again[text[: len(whole)][whole][order[1:][grams[order[1:]] == grams[order[:-1]]]]] = True
    found, owner = [_NONE], [np.zeros(0, np.int64)]
    for longer in (False, True):
        some = np.flatnonzero((again == longer) & (sizes > 0))
        if not len(some):
            continue
        # A number of its own ends each text, so no run crosses over.
        at = np.append(0, np.cumsum(sizes[some] + 1))
        own = np.empty(at[-1], np.uint64)
        inside = np.ones(at[-1], bool)
        inside[at[1:] - 1] = False
        own[inside] = values[(again == longer)[text]]
        own[~inside] = mixed(np.arange(len(some), dtype=np.uint64) + np.uint64(0xA5A5A5A5 << 20))
        runs = word_runs(own, shortest) if longer else _smallest(_scanned(own, shortest))
        number = np.searchsorted(at, runs[:, 0], "right") - 1
        found.append(runs - np.stack([at[number], at[number], np.zeros_like(number)], axis=1))
        owner.append(some[number])
    runs, owner = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((runs[:, 2], runs[:, 0], owner))
    return owner[order], runs[order]


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _collapsed(shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column("text"))
            for i, j in slices(bounds):
                own = data[bounds[i] : bounds[j]]
                starts, ends, first = word_spans(own, bounds[i : j + 1] - bounds[i])
                owner, runs = text_runs(span_hashes(own, starts, ends), first, shortest)
                at = np.searchsorted(owner, np.arange(j - i + 1))
                columns = [pa.array(c) for c in (runs[:, 0], runs[:, 1] - runs[:, 0], runs[:, 2])]
                lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.StructArray.from_arrays(columns, fields=list(_RUN)))
                texts, raw = [], own.tobytes()
                for k, (a, b) in enumerate(zip((bounds[i:j] - bounds[i]).tolist(), (bounds[i + 1 : j + 1] - bounds[i]).tolist())):
                    words = raw[a:b].split()
                    if at[k] < at[k + 1]:
                        drop = np.zeros(len(words) + 1, np.int64)
                        low, high, period = runs[at[k] : at[k + 1]].T
                        np.add.at(drop, low + period, 1)
                        np.add.at(drop, high, -1)
                        words = [words[w] for w in np.flatnonzero(np.cumsum(drop[:-1]) == 0).tolist()]
                    texts.append(b" ".join(words))
                yield pa.record_batch([batch.column("row").slice(i, j - i), pa.array(np.diff(first)), lists, pa.array(texts, pa.binary()).cast(pa.string())], names=["row", "n_words", "runs", "collapsed"])

    return run


def collapsed_texts(docs: DataFrame, text_col: str = "text", shortest: int = 12) -> DataFrame:
    """Each document with its periodic runs, and without the words that only repeat a run's first period.

    A run is a stretch of at least ``shortest`` words and two periods in which all words a period apart are equal, as
    long as it can be; its period is the smallest possible.  Returns ``row`` (the document's other columns), ``n_words``,
    ``runs`` (start, length and period in words, by start, then period) and ``collapsed`` (the words left, joined by one
    space).  Runs may overlap.  Null and empty texts have no words and no runs; equal rows are treated alike; an empty
    table gives an empty result.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row"), F.col(f"`{text_col}`").cast("string").alias("text"))
    run = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())
    schema = StructType().add("row", rows.schema["row"].dataType).add("n_words", LongType()).add("runs", ArrayType(run)).add("collapsed", StringType())
    return rows.mapInArrow(_collapsed(shortest), schema)


def run_report(docs: DataFrame) -> DataFrame:
    """For every document how many periodic runs it has, the longest one, and digests of all runs and of the collapsed text."""
    found = collapsed_texts(docs.select("doc_id", "text"))
    order = F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"].alias("length")))
    longest = F.array_min(order)
    lines = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    found = found.select("row.doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.array_join(lines, "").alias("lines"), "collapsed")
    return found.select(
        "doc_id",
        "n_runs",
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
