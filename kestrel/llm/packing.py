"""Pack tokenised texts into windows of fixed size, longest pieces first, each into the tightest window that fits.

Every task packs the documents that it reads, a bounded number of tokens at a
time, so nothing is shuffled.  Documents longer than a window are first cut
into full windows; only what is left over is packed.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm.textarrays import slices, span_hashes, utf8, word_spans
from kestrel.session import ship_package

#: How many words a task remembers the tokens of.
KNOWN_WORDS = 1_000_000
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_SIGN = np.array([32 < b < 127 and not chr(b).isalnum() and chr(b) != "'" for b in range(256)])
#: How many tokens one Arrow batch of results holds at most, unless a single piece has more.
BATCH_TOKENS = 1 << 20

#: Part of a document: its number, first token, and number of tokens.
Piece = tuple[int, int, int]


class WordTokens:
    """Tokenises texts word by word, each new word once.

    For tokenizers that never join text across white space, nor a letter with a sign after it other than an apostrophe.
    """

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[int, bytes] = {}

    def _learn(self, words: dict[int, bytes]) -> None:
        """Words of letters are tokenised together and told apart by the tokenizer's own word numbers, all others alone."""
        encoded = lambda texts: self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        text = {k: w.decode() for k, w in words.items()}
        plain = [k for k, w in text.items() if w.isalpha()]
        together = self.tokenizer.encode(" ".join(text[k] for k in plain), add_special_tokens=False)
        edges = np.flatnonzero(np.diff(np.array(together.word_ids, np.int64), prepend=-1, append=-1)).tolist()
        if len(edges) == len(plain) + 1:  # else it cuts some of them
            raw = np.array(together.ids, "<u4").tobytes()
            self.known.update((k, raw[4 * a : 4 * b]) for k, a, b in zip(plain, edges, edges[1:]))
        rest = [k for k in text if k not in self.known]
        self.known.update((k, np.array(e.ids, "<u4").tobytes()) for k, e in zip(rest, encoded([text[k] for k in rest])))

    def _words(self, data: np.ndarray, raw: bytes, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``word_spans``, also cut between a letter and a sign after it, but not within special tokens."""
        starts, ends, _ = word_spans(data, bounds)
        cut = np.append(False, _LETTER[data[:-1]] & _SIGN[data[1:]])[: len(data)]
        for token in self.special:
            at = raw.find(token)
            while at >= 0:
                cut[at + 1 : at + len(token)] = False
                at = raw.find(token, at + 1)
        cut[bounds[:-1][np.diff(bounds) > 0]] = False
        cuts = np.flatnonzero(cut)
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        return starts, ends, np.searchsorted(starts, bounds)

    def of(self, data: np.ndarray, bounds: np.ndarray, end: int) -> list[bytes]:
        """The tokens of each text and ``end``, as little-endian unsigned 32-bit numbers."""
        raw = data.tobytes()
        starts, ends, first = self._words(data, raw, bounds)
        hashes, one, kind = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        hashes = hashes.tolist()
        self._learn({k: raw[a:b] for k, a, b in zip(hashes, starts[one].tolist(), ends[one].tolist()) if k not in self.known})
        words = [self.known[k] for k in hashes]
        sizes = np.fromiter(map(len, words), np.int64, len(words)) // 4
        at = (np.cumsum(sizes) - sizes)[kind]
        upto = np.append(0, np.cumsum(sizes[kind]))
        tokens = np.frombuffer(b"".join(words), "<u4")[np.arange(upto[-1]) + np.repeat(at - upto[:-1], sizes[kind])].tobytes()
        last, cuts = np.array([end], "<u4").tobytes(), (4 * upto[first]).tolist()
        return [tokens[a:b] + last for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def _word_tokens(vocabulary: str) -> WordTokens:
    return WordTokens(vocabulary)


class OpenWindows:
    """Windows by the room they have left; a segment tree over all rooms finds the tightest that a piece fits in."""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The window with the least room of ``length`` or more, and its room; None if no window has as much."""
        counts, node = self.counts, length + self.leaves
        while not counts[node]:
            while node & 1:  # the last of its parent's halves: what follows is further up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.windows[room].pop(), room


def best_fit(pieces: list[Piece], size: int) -> list[list[Piece]]:
    """The pieces in windows of at most ``size`` tokens: in falling order of length, each where it leaves the least room."""
    windows: list[list[Piece]] = []
    free = OpenWindows(size)
    for piece in sorted(pieces, key=lambda p: (-p[2], p)):
        found = free.take(piece[2])
        if found is None:
            found = len(windows), size
            windows.append([])
        window, room = found
        windows[window].append(piece)
        if room > piece[2]:
            free.put(window, room - piece[2])
    return windows


def topped_up(windows: list[list[Piece]], size: int, slack: int) -> list[list[Piece]]:
    """The windows with at most ``slack`` tokens of padding each.

    The emptiest windows are taken apart to fill the others, whose last piece is then a cut one.  What is left of them
    goes into windows whose lengths are powers of two, which need no padding.
    """
    filled = lambda w: sum(p[2] for p in w)
    order = sorted(windows, key=filled)
    full: list[list[Piece]] = []
    spare: list[Piece] = []

    def cut(length: int) -> list[Piece]:
        out = []
        while length:
            number, start, n = spare.pop()
            out.append((number, start, min(n, length)))
            if n > length:
                spare.append((number, start + length, n - length))
            length -= out[-1][2]
        return out

    low, high, held = 0, len(order), 0
    while low < high:
        room = size - filled(order[high - 1])
        if room <= slack:
            high -= 1
            full.append(order[high])
        elif held >= room:
            high -= 1
            full.append(order[high] + cut(room))
            held -= room
        else:
            spare = order[low] + spare
            held += filled(order[low])
            low += 1
    while held:
        length = min(size, 1 << (held.bit_length() - 1))
        full.append(cut(length))
        held -= length
    return full


def packed_pieces(lengths: list[int], size: int, slack: int) -> list[list[Piece]]:
    """Documents of the given lengths as windows of pieces."""
    whole = [[(k, start, size)] for k, n in enumerate(lengths) for start in range(0, n - size + 1, size)]
    rest = [(k, n - n % size, n % size) for k, n in enumerate(lengths) if n % size]
    return whole + topped_up(best_fit(rest, size), size, slack)


_COLUMNS = {"start": pa.int64(), "length": pa.int64(), "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64(), "tokens": pa.binary()}


def _packed(vocabulary: str, end: int, size: int, slack: int, buffer_tokens: int):
    def results(rows: list[pa.Array], texts: list[bytes], first: int) -> Iterator[pa.RecordBatch]:
        row = pa.concat_arrays(rows)
        out: list[tuple] = []
        held = 0
        windows = packed_pieces([len(t) // 4 for t in texts], size, slack)
        for k, window in enumerate(windows):
            offset = 0
            for number, start, n in window:
                out.append((number, start, n, len(texts[number]) // 4, first + k, offset, texts[number][4 * start : 4 * (start + n)]))
                offset += n
            held += offset
            if held >= BATCH_TOKENS or k + 1 == len(windows):
                numbers, *columns = zip(*out)
                yield pa.record_batch([row.take(pa.array(numbers)), *(pa.array(c, t) for c, t in zip(columns, _COLUMNS.values()))], names=["row", *_COLUMNS])
                out, held = [], 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_tokens(vocabulary)
        first = TaskContext.get().partitionId() << 36
        rows: list[pa.Array] = []
        texts: list[bytes] = []
        for batch in batches:
            data, bounds = utf8(batch.column("text"))
            for i, j in slices(bounds, 1 << 21):
                texts += words.of(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i], end)
                rows.append(batch.column("row").slice(i, j - i))
                held = sum(map(len, texts)) // 4
                if held >= buffer_tokens:
                    yield from results(rows, texts, first)
                    first += held  # at least one token a window
                    rows, texts = [], []
        if texts:
            yield from results(rows, texts, first)

    return run


def packed_texts(docs: DataFrame, tokenizer: str, text_col: str = "text", end: int = 2, size: int = 4096, slack: int = 16, buffer_tokens: int = 1 << 22) -> DataFrame:
    """Each document's tokens, and ``end`` after them, in pieces that fill windows of ``size`` tokens.

    ``tokenizer``: the path of a tokenizers file that never joins text across white space.  Returns for each piece
    ``row`` (the document's other columns), ``start`` and ``length`` within the document, ``doc_tokens`` (of the whole
    document), ``sequence_id`` (the window), ``offset`` there, and ``tokens`` (little-endian unsigned 32-bit numbers).
    A window lacks at most ``slack`` tokens, unless its length is a power of two.  A null or empty text is its ``end``
    alone; rows that are equal or share an id are packed one by one.  An empty table gives no rows.  Tasks pack
    about ``buffer_tokens`` at a time; how Spark splits the input decides which documents share windows.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row"), F.col(f"`{text_col}`").cast("string").alias("text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"
    return rows.mapInArrow(_packed(Path(tokenizer).read_text(), end, size, slack, buffer_tokens), schema)


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """For every piece of a document its place in the training sequences, with a checksum of its tokens.

    ``tokenizer`` defaults to word_bpe_49k.json in the folder that the environment variable TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = packed_texts(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return found.select("row.doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
