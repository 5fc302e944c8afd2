"""Find passages that occur more than once in a corpus, without comparing all documents.

A window is ``length`` consecutive units (words or bytes) of one text.  Each
window names one of its short grams, the one with the smallest hash; equal
windows name the same gram, and neighbouring windows mostly share theirs, so
a text becomes a few runs of windows per ``length`` units.  Grams named only
once in the corpus are dropped by counting.  The runs of the others are sent,
with their piece of text, to one task per gram, where ``find`` compares them
exactly.

A gram that very many runs name (a common line, a passage in a third of all
texts) is dealt over several shards of bounded size.  Windows that are the
first of their kind in such a shard meet once more by a 128-bit digest, so
nothing is lost and no task gets an unbounded group.

A run whose piece of text the same task has sent before, from an earlier
place, repeats in full.  It goes on without its text, merged with such runs
next to it.

Of whole texts that are equal, only the one with the smallest id is searched:
all windows of the others repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import md5
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.textarrays import gram_hashes, mixed, sliding_min, slices, span_hashes, utf8, word_spans
from kestrel.session import run_folder, ship_package

_BLOCK = 1 << 18
_LOW = np.uint64((1 << 20) - 1)
#: Grams are named by 48 bits: zeros shuffle for free, and grams that share a name are told apart when their texts are compared.
_NAME = ~np.uint64((1 << 16) - 1)
#: Stands for a null id, so that it orders after all others.
LAST_ID = (1 << 63) - 1
#: How many pieces of text a task remembers to have sent.
SENT_PIECES = 1 << 18


@dataclass(frozen=True)
class Windows:
    """What a window is.  ``gram``: units in the gram that windows are routed by; ``shard_runs``: runs of one gram that one shard compares."""

    unit: str
    length: int
    gram: int
    shard_runs: int


@dataclass
class Run:
    """A run of windows of one text: ``count`` windows from unit ``start``; ``piece``: the text they cover, None if all windows repeat earlier ones."""

    id: int
    text_hash: int
    start: int
    count: int
    piece: bytes | None


@dataclass
class Shard:
    """Runs that name the same gram, by id, text hash and start; ``split``: the gram has more shards."""

    runs: list[Run]
    split: bool


#: What ``find`` gives for a shard: (run, first window, window after the last, digest).  Without a digest the windows
#: repeat earlier ones; with one, the single window is the first of its kind in a shard of a split gram.
Found = tuple[Run, int, int, bytes | None]


def _units(data: np.ndarray, bounds: np.ndarray, spec: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray | None, np.ndarray | None]:
    if spec.unit == "bytes":
        return data, bounds, None, None
    starts, ends, first = word_spans(data, bounds)
    return span_hashes(data, starts, ends), first, starts, ends


def window_runs(values: np.ndarray, bounds: np.ndarray, spec: Windows) -> tuple[np.ndarray, ...]:
    """For each run: its text's number, start within all values, count of windows, gram hash, and whether the gram occurs again in the run."""
    found = []
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for low in range(0, len(values) - spec.length + 1, _BLOCK):
        part = values[low : low + _BLOCK + spec.length - 1]
        grams = gram_hashes(part, spec.gram)
        at = sliding_min((grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64), spec.length - spec.gram + 1) & _LOW
        key, text = mixed(grams[at]) & _NAME, text_of[low : low + len(at)]
        whole = text == text_of[low + spec.length - 1 : low + spec.length - 1 + len(at)]
        new = np.ones(len(at), bool)
        new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1]) | ~whole[1:]
        edges = np.flatnonzero(new)
        ends = np.append(edges[1:], len(at))
        edges, ends = edges[whole[edges]], ends[whole[edges]]
        found.append((text[edges], edges + low, ends - edges, key[edges].view(np.int64), at[edges] != at[ends - 1]))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, bool))
    return tuple(np.concatenate(x) for x in zip(*found))


def _searched(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The texts of a batch as ``utf8`` gives them, those of later copies empty."""
    return utf8(pc.if_else(batch.column("copy"), pa.scalar(None, pa.string()), batch.column("text")))


def _named_grams(spec: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = _searched(batch)
            keys = batch.column("key").to_numpy()
            for i, j in slices(bounds):
                values, first, _, _ = _units(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i], spec)
                text, _, _, key, again = window_runs(values, first, spec)
                order = np.lexsort((key, text))
                text, key, again = text[order], key[order], again[order]
                edges = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (key[1:] != key[:-1]))) if len(key) else order
                runs = np.add.reduceat(1 + again.astype(np.int64), edges) if len(key) else edges
                yield pa.record_batch([pa.array(key[edges]), pa.array(keys[i:j][text[edges]]), pa.array(runs.astype(np.int32))], names=["gram", "key", "runs"])

    return run


def _sent_before(sent: dict[bytes, tuple], pieces: list[bytes], places: Iterator[tuple]) -> np.ndarray:
    """Whether an earlier place holds the same piece; ``sent``: the earliest place seen of each piece's digest."""
    before = np.zeros(len(pieces), bool)
    for k, (piece, place) in enumerate(zip(pieces, places)):
        digest = md5(piece).digest()
        first = sent.get(digest)
        if first is not None and first < place:
            before[k] = True
        else:
            sent[digest] = place
    return before


def _routed_runs(spec: Windows, within_text: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[bytes, tuple] = {}
        for batch in batches:
            data, bounds = _searched(batch)
            ids, hashes = batch.column("id").to_numpy(), batch.column("text_hash").to_numpy()
            grams = batch.column("grams")
            near = np.append(0, np.cumsum(np.nan_to_num(np.asarray(grams.value_lengths().to_numpy(zero_copy_only=False), float)).astype(np.int64)))
            flat = grams.flatten()
            named, shards = (flat.field(k).to_numpy() for k in (0, 1))
            for i, j in slices(bounds):
                if near[i] == near[j]:
                    continue
                own = data[bounds[i] : bounds[j]]
                values, first, starts, ends = _units(own, bounds[i : j + 1] - bounds[i], spec)
                text, start, count, key, _ = window_runs(values, first, spec)
                wanted, at = np.unique(named[near[i] : near[j]], return_index=True)
                spot = np.minimum(np.searchsorted(wanted, key), len(wanted) - 1)
                keep = wanted[spot] == key
                text, start, count, key, of = text[keep], start[keep], count[keep], key[keep], shards[near[i] : near[j]][at[spot[keep]]]
                last = start + count + spec.length - 2
                low, high = (start, last + 1) if starts is None else (starts[start], ends[last])
                raw = own.tobytes()
                pieces = [raw[a:b] for a, b in zip(low.tolist(), high.tolist())]
                place = (ids[i:j][text], hashes[i:j][text], start - first[text]) if within_text else (ids[i:j][text],)
                if len(sent) > SENT_PIECES:
                    sent.clear()
                before = _sent_before(sent, pieces, zip(*(p.tolist() for p in place)))
                joined = before[1:] & before[:-1] & (text[1:] == text[:-1]) & (start[1:] == start[:-1] + count[:-1])
                rows = np.flatnonzero(np.append(True, ~joined)[: len(text)])
                count = np.diff(np.append(0, np.cumsum(count))[np.append(rows, len(text))])
                text, start, key, of = text[rows], start[rows], key[rows], of[rows]
                salt = (hashes[i:j][text].astype(np.uint64) + start.astype(np.uint64)) % of.astype(np.uint64)
                yield pa.record_batch(
                    [
                        pa.array(key), pa.array(salt.astype(np.int64)), pa.array(of > 1), pa.array(ids[i:j][text]), pa.array(hashes[i:j][text]),
                        pa.array(start - first[text]), pa.array(count), pa.array([None if before[k] else pieces[k] for k in rows.tolist()], pa.binary()),
                    ],
                    names=["gram", "shard", "split", "id", "text_hash", "start", "count", "piece"],
                )

    return run


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(k).to_pylist() for k in range(batch.num_columns)))

    for _, group in groupby(rows(), key=lambda r: r[:2]):
        group = list(group)
        yield Shard([Run(*r[3:]) for r in group], group[0][2])


def _compared(find: Callable[[Iterator[Shard]], Iterator[Found]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["id", "text_hash", "first", "last", "digest"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for r, low, high, digest in find(_shards(batches)):
            rows.append((r.id, r.text_hash, r.start + low, r.start + high, digest))
            if len(rows) >= 20_000:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                rows = []
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return run


def row_key(id: Column, text_hash: Column) -> Column:
    """A number that rows of equal id and text share, and others seldom, however many rows have the same id or none.

    It keeps the order of ids within 2^46 of 0; other ids, and then rows without an id (null or ``LAST_ID``), come after them.
    """
    bits = lambda hashed: hashed.bitwiseAND(F.lit((1 << 61) - 1))
    small = F.shiftleft(id, 16).bitwiseOR(text_hash.bitwiseAND(F.lit(0xFFFF)))
    large = bits(F.xxhash64(id, text_hash)).bitwiseOR(F.lit(1 << 62))
    none = bits(text_hash).bitwiseOR(F.lit(3 << 61))
    return F.when(id.isNull() | (id == LAST_ID), none).when(id.between(-(1 << 46), (1 << 46) - 1), small).otherwise(large)


def prepared(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The id (null: after all others), the text, its hash, and all columns but the text in ``row``."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    text = F.col(f"`{text_col}`").cast("string")
    return docs.select(F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(LAST_ID)).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash"), F.struct(*rest).alias("row"))


def _later_copies(rows: DataFrame) -> DataFrame:
    """key and ``copies``: the hashes of this key's texts that a smaller id holds in full."""
    digests = rows.select("key", "id", "text_hash", F.md5(F.col("text").cast("binary")).alias("whole")).where("whole is not null")
    first = digests.groupBy("whole").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return digests.join(first, "whole").where("id > first").groupBy("key").agg(F.collect_set("text_hash").alias("copies"))


def with_repeats(rows: DataFrame, spec: Windows, find: Callable[[Iterator[Shard]], Iterator[Found]], within_text: bool) -> DataFrame:
    """``rows`` (see ``prepared``) with ``repeats`` and ``copy``.

    ``repeats``: the ranges of windows [first, last) that repeat earlier ones, with the text hash of the row that each is
    for.  ``copy``: a smaller id has the same text, so all windows repeat.  Earlier means a smaller id; with
    ``within_text`` also the same text, further to the front.
    """
    ship_package(rows.sparkSession)
    copy = F.coalesce(F.array_contains("copies", F.col("text_hash")), F.lit(False))
    folder = run_folder(rows.sparkSession, "repeats")
    # What is found for a row comes back to it by its key, so that rows without an id don't share one list.
    rows = rows.withColumn("key", row_key(F.col("id"), F.col("text_hash")))
    _later_copies(rows).write.parquet(f"{folder}/copies")
    rows = rows.join(rows.sparkSession.read.parquet(f"{folder}/copies"), "key", "left").select("key", "id", "text", "text_hash", "row", copy.alias("copy"))
    # Every step reads the same columns, so that Spark shuffles the texts once and reads them again.
    named = rows.mapInArrow(_named_grams(spec), "gram long, key long, runs int")
    common = named.groupBy("gram").agg(F.sum("runs").alias("runs")).where("runs > 1").select("gram", F.ceil(F.col("runs") / spec.shard_runs).cast("long").alias("shards"))
    grams = named.select("gram", "key").join(common, "gram").groupBy("key").agg(F.collect_list(F.struct("gram", "shards")).alias("grams"))
    routed = (
        rows.join(grams, "key", "left")
        .select("id", "text", "text_hash", "row", "copy", "grams")
        .mapInArrow(_routed_runs(spec, within_text), "gram long, shard long, split boolean, id long, text_hash long, start long, count long, piece binary")
        .repartition("gram", "shard")
        .sortWithinPartitions("gram", "shard", "id", "text_hash", "start")
    )
    found = routed.mapInArrow(_compared(find), "id long, text_hash long, first long, last long, digest binary")
    found = found.select(F.struct("id", "text_hash", "first").alias("place"), "last", "digest")
    key = row_key(F.col("place.id"), F.col("place.text_hash"))
    same = Window.partitionBy("digest", F.when(F.col("digest").isNull(), key.bitwiseXOR(F.col("place.first"))))
    later = F.col("place") > F.col("earliest") if within_text else F.col("place.id") > F.col("earliest.id")
    found = found.withColumn("earliest", F.min("place").over(same)).where(F.col("digest").isNull() | later)
    spans = found.groupBy(key.alias("key")).agg(F.collect_list(F.struct("place.text_hash", "place.first", "last")).alias("repeats"))
    return rows.join(spans, "key", "left").select("id", "text", "text_hash", "row", "copy", "repeats")


def covered(repeats: list[dict] | None, copy: bool, text_hash: int, size: int, length: int) -> np.ndarray:
    """True for each unit of a text that a repeated window covers."""
    if copy:
        return np.full(size, size >= length)
    change = np.zeros(size + 1, np.int64)
    for r in repeats or ():
        if r["text_hash"] == text_hash:
            change[r["first"]] += 1
            change[r["last"] + length - 1] -= 1
    return np.cumsum(change[:-1]) > 0
