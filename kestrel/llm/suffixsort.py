"""Remove byte strings that occur earlier in the corpus, by sorting suffixes to a fixed depth.

Suffixes that may repeat are sorted by their next eight bytes at a time, most
significant first, inside the groups left by the passes before.  A suffix
alone in its group is unique and drops out; after ``length`` bytes the groups
are exactly the repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from kestrel.llm.repeats import Found, Run, Shard, Windows, covered, prepared, with_repeats

_DIGIT = 8
_BATCH = 1 << 19


def equal_windows(data: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the suffixes at ``starts``, those whose first ``length`` bytes others of their group share, and the number of their set; in order of set and start."""
    padded = np.append(data, np.zeros(_DIGIT + length, np.uint8)).astype(np.uint64)
    digits = np.zeros(len(data) + length, np.uint64)
    for k in range(_DIGIT):
        digits = (digits << np.uint64(8)) | padded[k : k + len(digits)]
    for depth in range(0, length, _DIGIT):
        digit = digits[starts + depth] >> np.uint64(8 * max(0, depth + _DIGIT - length))
        order = np.lexsort((starts, digit, group)) if depth + _DIGIT >= length else np.lexsort((digit, group))
        starts, digit, group = starts[order], digit[order], group[order]
        new = np.append(True, (digit[1:] != digit[:-1]) | (group[1:] != group[:-1]))[: len(starts)]
        shared = ~(new & np.append(new[1:], True)[: len(starts)])
        starts, group = starts[shared], np.cumsum(new)[shared]
        if not len(starts):
            break
    return starts, group


def _sorted(runs: list[tuple[int, Run, bool]], length: int) -> Iterator[Found]:
    """Compare the distinct runs of many shards at once; runs: (number of the shard, run, split)."""
    if not runs:
        return
    data = np.frombuffer(b"".join(r.piece for _, r, _ in runs), np.uint8)
    at = np.append(0, np.cumsum([len(r.piece) for _, r, _ in runs]))
    counts = np.array([r.count for _, r, _ in runs])
    owner = np.repeat(np.arange(len(runs)), counts)
    starts = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + at[owner]
    same, group = equal_windows(data, starts, np.array([s for s, _, _ in runs])[owner], length)
    repeated = np.zeros(len(data) + 1, bool)
    if len(same):
        repeated[same[np.append(False, group[1:] == group[:-1])]] = True
    for k in np.unique(np.searchsorted(at, np.flatnonzero(repeated), "right") - 1).tolist():
        run = runs[k][1]
        edges = np.flatnonzero(np.diff(np.concatenate(([0], repeated[at[k] : at[k] + run.count].view(np.int8), [0])))).tolist()
        for low, high in zip(edges[::2], edges[1::2]):
            yield run, low, high, None
    for k, (_, run, split) in enumerate(runs):
        if split:
            for w in np.flatnonzero(~repeated[at[k] : at[k] + run.count]).tolist():
                yield run, w, w + 1, md5(run.piece[w : w + length]).digest()


def _find(length: int):
    def find(shards: Iterator[Shard]) -> Iterator[Found]:
        waiting: list[tuple[int, Run, bool]] = []
        size = 0
        for number, shard in enumerate(shards):
            known: dict[bytes, Run] = {}
            for run in shard.runs:
                if run.piece is None:
                    yield run, 0, run.count, None
                    continue
                first = known.setdefault(run.piece, run)
                if first is run:
                    waiting.append((number, run, shard.split))
                    size += len(run.piece)
                elif (first.id, first.text_hash, first.start) != (run.id, run.text_hash, run.start):
                    yield run, 0, run.count, None
            if size >= _BATCH:
                yield from _sorted(waiting, length)
                waiting, size = [], 0
        yield from _sorted(waiting, length)

    return find


def _kept_bytes(length: int, whole_characters: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, hashes, copies, repeats = (batch.column(k) for k in ("text", "text_hash", "copy", "repeats"))
            kept, n_bytes, n_removed, n_spans = [], [], [], []
            for k in range(len(batch)):
                data, spans = (texts[k].as_py() or "").encode(), repeats[k].as_py()
                n_bytes.append(len(data))
                gone = runs = 0
                if spans or copies[k].as_py():
                    raw = np.frombuffer(data, np.uint8)
                    drop = covered(spans, copies[k].as_py(), hashes[k].as_py(), len(raw), length)
                    if whole_characters:
                        begin = np.flatnonzero((raw & 0xC0) != 0x80)
                        drop = np.repeat(np.logical_and.reduceat(drop, begin) if len(raw) else drop, np.diff(np.append(begin, len(raw))))
                    gone, runs = int(drop.sum()), int((drop & ~np.append(False, drop[:-1])).sum())
                    data = raw[~drop].tobytes()
                kept.append(data)
                n_removed.append(gone)
                n_spans.append(runs)
            yield pa.record_batch([batch.column("row"), *(pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans)), pa.array(kept, pa.binary())], names=["row", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100, whole_characters: bool = False, shard_runs: int = 20_000) -> DataFrame:
    """Each document without the bytes that lie in a string of ``length`` bytes which also starts earlier in the corpus.

    Earlier means in a document of smaller id, or further to the front of the same document.  Returns ``row`` (the
    other columns), ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (binary).  With
    ``whole_characters`` a character stays unless all its bytes are covered, so that ``kept`` is valid UTF-8.  Strings
    are judged on the input and never cross documents.  A null text is empty; a null id orders after all others; of
    rows that share an id, the one whose text has the smaller hash counts as earlier, and equal rows count as one.
    """
    spec = Windows("bytes", length, max(1, length // 4), shard_runs)
    rows = with_repeats(prepared(docs, id_col, text_col), spec, _find(length), within_text=True)
    schema = StructType().add("row", rows.schema["row"].dataType)
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, LongType())
    return rows.mapInArrow(_kept_bytes(length, whole_characters), schema.add("kept", BinaryType()))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its bytes repeat earlier strings, in how many places, and a digest of what is left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return drop_repeated_strings(docs).select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
