"""Cut texts into subword pieces and join them again.

The vocabulary's pieces have log scores; a text's pieces are the sequence of
the highest sum (Viterbi), found over a double-array trie.  Characters that no
piece holds become their bytes.  A space is the vocabulary's white-space
marker, and one is put before each text, so decoding gives back every text
exactly.

Pieces never reach from a word into the next, so each distinct word of a
batch is solved once, all of them side by side in NumPy.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.textarrays import slices, span_hashes, utf8
from kestrel.session import ship_package

MARKER = "▁"
#: What a byte that stands for itself costs more than the rarest piece.
BYTE_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """A double-array trie (``base``, ``check``) whose nodes name pieces (``node_piece``, -1: none), with the pieces' log scores and bytes."""

    base: np.ndarray
    check: np.ndarray
    node_piece: np.ndarray
    scores: np.ndarray
    byte_pieces: np.ndarray
    spelling: np.ndarray
    spelling_at: np.ndarray


def double_array(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """base, check and the word of each node: from node n, byte b leads to base[n] + b if check there is n."""
    size = 1 << 16
    base, check, word = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    check[0] = 0
    keys = sorted(words)
    waiting, free, dense = [(0, 0, len(keys), 0)], 256, 256  # below ``dense`` only single children still look for room
    while waiting:
        node, low, high, depth = waiting.pop()
        if len(keys[low]) == depth:
            word[node] = words[keys[low]]
            low += 1
        children, k = [], low
        while k < high:
            first, k = k, k + 1
            while k < high and keys[k][depth] == keys[first][depth]:
                k += 1
            children.append((keys[first][depth], first, k))
        if not children:
            continue
        codes = np.array([c for c, _, _ in children])
        while check[free] >= 0:
            free += 1
        at = first_try = (free if len(codes) == 1 else max(free, dense)) - int(codes[0])
        while check[at + codes[0]] >= 0 or (check[at + codes] >= 0).any():
            at += 1
            if at + 512 > size:
                base, check, word = (np.append(x, np.full(size, v, np.int32)) for x, v in ((base, 0), (check, -1), (word, -1)))
                size *= 2
        if len(codes) > 1 and at - first_try > 20:
            dense = at + int(codes[0])
        base[node] = at
        check[at + codes] = node
        waiting += [(at + c, a, b, depth + 1) for c, a, b in children]
        if at + 1024 > size:
            base, check, word = (np.append(x, np.full(size, v, np.int32)) for x, v in ((base, 0), (check, -1), (word, -1)))
            size *= 2
    return base, check, word


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """The pieces of a SentencePiece model file with byte pieces (default: piece_bpe_32k.model in the folder TOKENIZER_DIR).

    Pieces keep the log scores that the file holds.  A file of merged pieces has ranks instead, in whole numbers, the most
    frequent first; there a piece of rank r gets the log probability that Zipf's law gives r.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    n = len(model)
    spelling, words, byte_pieces = [], {}, np.zeros(256, np.int64)
    scores = np.array([model.get_score(k) for k in range(n)])
    if (scores == np.floor(scores)).all():
        ranks = np.arange(1, n + 1)
        scores = -np.log(ranks) - np.log((1 / ranks).sum())
    rarest = scores.min()
    for k in range(n):
        piece = model.id_to_piece(k)
        if model.is_byte(k):
            value = int(piece[3:5], 16)
            byte_pieces[value] = k
            spelling.append(bytes([value]))
            scores[k] = rarest - BYTE_PENALTY
        elif model.is_control(k) or model.is_unknown(k):
            spelling.append(b"")
        else:
            spelling.append(piece.replace(MARKER, " ").encode())
            if MARKER not in piece.lstrip(MARKER) and (len(piece) == 1 or min(piece) > " "):  # within a word
                words[spelling[-1]] = k
    base, check, word = double_array(words)
    at = np.append(0, np.cumsum([len(s) for s in spelling]))
    return Vocabulary(base, check, word, scores, byte_pieces, np.frombuffer(b"".join(spelling), np.uint8), at)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of each range, one range after the other."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - np.append(0, np.cumsum(sizes)[:-1]), sizes)


def best_pieces(data: np.ndarray, starts: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The best pieces of every stretch of ``data`` (from each start to the next), and how many each stretch has."""
    v, n = vocabulary, len(data)
    ends = np.append(starts[1:], n)
    stop = np.repeat(ends, ends - starts)
    at, node, reach = np.arange(n), np.zeros(n, np.int32), np.arange(n)
    matches = [(at, at + 1, v.byte_pieces[data])]
    while len(at):
        after = v.base[node] + data[reach]
        on = v.check[after] == node
        at, node, reach = at[on], after[on], reach[on] + 1
        full = v.node_piece[node] >= 0
        matches.append((at[full], reach[full], v.node_piece[node[full]].astype(np.int64)))
        more = (reach < stop[at]) & (v.base[node] > 0)
        at, node, reach = at[more], node[more], reach[more]
    begin, end, piece = (np.concatenate(x) for x in zip(*matches))
    depth = end - np.repeat(starts, ends - starts)[begin]
    order = np.lexsort((end, depth))
    begin, end, piece, depth = begin[order], end[order], piece[order], depth[order]
    score = v.scores[piece]
    best, chosen, back = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    fresh = np.zeros(n + 1, bool)
    fresh[starts] = True
    steps = np.append(np.flatnonzero(np.append(True, depth[1:] != depth[:-1])), len(depth))
    for low, high in zip(steps[:-1].tolist(), steps[1:].tolist()):
        b, e = begin[low:high], end[low:high]
        total = np.where(fresh[b], 0.0, best[b]) + score[low:high]
        groups = np.flatnonzero(np.append(True, e[1:] != e[:-1]))
        most = np.maximum.reduceat(total, groups)
        top = np.flatnonzero(total == np.repeat(most, np.diff(np.append(groups, high - low))))  # of equal scores the last, longest piece stays
        best[e[groups]] = most
        chosen[e[top]], back[e[top]] = piece[low:high][top], b[top]
    used = np.zeros(n + 1, bool)
    place, first = ends, starts
    while len(place):
        used[place] = True
        place = back[place]
        place, first = place[place > first], first[place > first]
    places = np.flatnonzero(used)
    return chosen[places], np.diff(np.append(np.searchsorted(places, starts, "right"), len(places)))


def _encoded(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column("text"))
            known = batch.column("text").is_valid().to_numpy(zero_copy_only=False)
            for i, j in slices(bounds):
                own, at = data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i]
                full = np.diff(at) > 0
                own = np.insert(own, at[:-1][full], 32)
                at = at + np.append(0, np.cumsum(full))
                rows = batch.slice(i, j - i)
                counts, ids = np.zeros(j - i, np.int64), np.zeros(0, np.int64)
                if len(own):
                    space, other = own == 32, own < 32
                    cut = other | (space & ~np.append(False, space[:-1])) | np.append(False, other[:-1])
                    cut[at[:-1][full]] = True
                    starts = np.flatnonzero(cut)
                    sizes = np.diff(np.append(starts, len(own)))
                    _, one, kind = np.unique(span_hashes(own, starts, starts + sizes), return_index=True, return_inverse=True)
                    words = own[_ranges(starts[one], sizes[one])]
                    pieces, n = best_pieces(words, np.append(0, np.cumsum(sizes[one])[:-1]), vocabulary)
                    ids = pieces[_ranges((np.cumsum(n) - n)[kind], n[kind])]
                    upto = np.append(0, np.cumsum(n[kind]))
                    counts = np.diff(upto[np.searchsorted(starts, at)])
                offsets = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
                lists = pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32)), mask=pa.array(~known[i:j]))
                yield pa.record_batch([rows.column("row"), rows.column("text"), lists], names=["row", "text", "pieces"])

    return run


def _decoded(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.diff(vocabulary.spelling_at)
        for batch in batches:
            lists = batch.column("pieces")
            bytes_of = []
            for k in range(0, len(batch), 500):
                part = lists.slice(k, 500)
                ids = part.flatten().to_numpy()
                raw = vocabulary.spelling[_ranges(vocabulary.spelling_at[ids], sizes[ids])].tobytes()
                counts = part.value_lengths().fill_null(0).to_numpy()
                ends = np.append(0, np.cumsum(sizes[ids]))[np.append(0, np.cumsum(counts))].tolist()
                bytes_of += [None if null else raw[a + 1 : b] for a, b, null in zip(ends, ends[1:], part.is_null().to_pylist())]
            names = [n for n in batch.schema.names if n != "pieces"]
            yield pa.record_batch([*(batch.column(n) for n in names), lists, pa.array(bytes_of, pa.binary()).cast(pa.string())], names=[*names, "pieces", "decoded"])

    return run


def _prepared(docs: DataFrame, text_col: str) -> tuple[DataFrame, str]:
    """The text, all other columns in ``row``, and the schema of these with ``pieces``."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row"), F.col(f"`{text_col}`").cast("string").alias("text"))
    return rows, f"row {rows.schema['row'].dataType.simpleString()}, text string, pieces array<int>"


def encoded_texts(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """Each document as ``row`` (its other columns), its ``text`` and ``pieces`` (piece numbers); a null text gives null, an empty one no pieces."""
    rows, schema = _prepared(docs, text_col)
    return rows.mapInArrow(_encoded(vocabulary), schema)


def decoded_texts(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``rows`` (with ``pieces``) and the text that the pieces spell, in ``decoded``."""
    ship_package(rows.sparkSession)
    rows = rows.select(*[c for c in rows.columns if c != "pieces"], "pieces")
    return rows.mapInArrow(_decoded(vocabulary), ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), "decoded string"]))


def round_trips(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """``encoded_texts`` with ``decoded``, in one pass: a task decodes each small batch as soon as it is encoded."""
    encode, decode = _encoded(vocabulary), _decoded(vocabulary)
    rows, schema = _prepared(docs, text_col)
    return rows.mapInArrow(lambda batches: decode(encode(batches)), f"{schema}, decoded string")


def text_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its pieces, how many there are, and whether decoding them gives back its text."""
    found = round_trips(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), load_vocabulary())
    return found.select("row.doc_id", F.coalesce(F.array_size("pieces"), F.lit(0)).alias("n_pieces"), "pieces", F.col("text").eqNullSafe(F.col("decoded")).alias("round_trip"))
