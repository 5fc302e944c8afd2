"""Remove passages that an earlier document already holds, word by word.

Runs of windows that may repeat are dealt into reference shards of bounded
size.  For each shard a suffix automaton holds the word sequences of all
smaller ids; the next document streams through it for matching statistics
(the longest match ending at each word), and every window of ``length``
matched words counts as repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from kestrel.llm.repeats import Found, Shard, Windows, covered, prepared, with_repeats


class SuffixAutomaton:
    """All subsequences of the sequences added so far."""

    def __init__(self) -> None:
        self.steps: list[dict[bytes, int]] = [{}]
        self.links, self.longest = [-1], [0]

    def _state(self, steps: dict[bytes, int], link: int, longest: int) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.longest.append(longest)
        return len(self.links) - 1

    def _target(self, state: int, word: bytes) -> int:
        """The state after ``word`` that holds nothing longer than state's longest sequence and the word; split off if need be."""
        steps, links, longest = self.steps, self.links, self.longest
        old = steps[state][word]
        if longest[old] == longest[state] + 1:
            return old
        new = self._state(dict(steps[old]), links[old], longest[state] + 1)
        links[old] = new
        while state >= 0 and steps[state].get(word) == old:
            steps[state][word] = new
            state = links[state]
        return new

    def add(self, words: list[bytes]) -> None:
        steps, links = self.steps, self.links
        last = 0
        for word in words:
            if word in steps[last]:
                last = self._target(last, word)
                continue
            new, state = self._state({}, 0, self.longest[last] + 1), last
            while state >= 0 and word not in steps[state]:
                steps[state][word] = new
                state = links[state]
            if state >= 0:
                links[new] = self._target(state, word)
            last = new

    def matches(self, words: list[bytes]) -> list[int]:
        """For each word, how many words up to it occur together in what was added."""
        steps, links, longest = self.steps, self.links, self.longest
        state = size = 0
        out = []
        for word in words:
            after = steps[state].get(word)
            while after is None and state:
                state = links[state]
                size = longest[state]
                after = steps[state].get(word)
            if after is not None:
                state = after
                size += 1
            out.append(size)
        return out


def _find(length: int):
    def find(shards: Iterator[Shard]) -> Iterator[Found]:
        for shard in shards:
            automaton, known = SuffixAutomaton(), {}
            distinct = len({r.piece for r in shard.runs} - {None})
            for _, own in groupby(shard.runs, key=lambda r: r.id):
                new = []
                for run in own:
                    if run.piece is None or run.piece in known:
                        yield run, 0, run.count, None
                        continue
                    words = run.piece.split()
                    new.append((run.piece, words))
                    long = [m >= length for m in automaton.matches(words)[length - 1 :]] if known else [False] * run.count
                    at = 0
                    for repeated, group in groupby(long):
                        size = len(list(group))
                        if repeated:
                            yield run, at, at + size, None
                        elif shard.split:
                            for k in range(at, at + size):
                                yield run, k, k + 1, md5(b" ".join(words[k : k + length])).digest()
                        at += size
                for piece, words in new:
                    if piece not in known:
                        known[piece] = True
                        if distinct > 1:
                            automaton.add(words)

    return find


def _kept_words(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, hashes, copies, repeats = (batch.column(k) for k in ("text", "text_hash", "copy", "repeats"))
            kept, n_words, n_removed = [], [], []
            for k in range(len(batch)):
                words = (texts[k].as_py() or "").encode().split()
                spans, gone = repeats[k].as_py(), 0
                n_words.append(len(words))
                if spans or copies[k].as_py():
                    drop = covered(spans, copies[k].as_py(), hashes[k].as_py(), len(words), length)
                    gone = int(drop.sum())
                    words = [words[w] for w in np.flatnonzero(~drop)]
                kept.append(b" ".join(words))
                n_removed.append(gone)
            yield pa.record_batch([batch.column("row"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], names=["row", "n_words", "n_removed", "kept_text"])

    return run


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, shard_runs: int = 1000) -> DataFrame:
    """Each document without the words that lie in a window of ``length`` words which a document of smaller id also holds.

    Returns ``row`` (the other columns of the document), ``n_words``, ``n_removed`` and ``kept_text`` (the words left,
    joined by one space).  Windows are judged on the input.  Null and empty texts have no words; a null id orders after
    all others; rows of equal id never remove each other's words.  An empty table gives an empty result.
    """
    spec = Windows("words", length, max(1, length // 2), shard_runs)
    rows = with_repeats(prepared(docs, id_col, text_col), spec, _find(length), within_text=False)
    schema = StructType().add("row", rows.schema["row"].dataType).add("n_words", LongType()).add("n_removed", LongType()).add("kept_text", StringType())
    return rows.mapInArrow(_kept_words(length), schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words repeat passages of earlier ones, and a digest of what is left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return drop_repeated_passages(docs).select("row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
