"""Packed windows: every token once, in order, and little padding; rows are made up for the test."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from kestrel.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_best_fit_takes_the_tightest_window():
    r = random.Random(2)
    for _ in range(30):
        pieces = [(k, 0, r.randint(1, 100)) for k in range(r.randint(1, 80))]
        rooms: list[int] = []
        windows: list[list[tuple]] = []
        for piece in sorted(pieces, key=lambda p: (-p[2], p)):
            fitting = [k for k, room in enumerate(rooms) if room >= piece[2]]
            if not fitting:
                rooms.append(100)
                windows.append([])
                fitting = [len(rooms) - 1]
            best = min(fitting, key=lambda k: rooms[k])
            rooms[best] -= piece[2]
            windows[best].append(piece)
        found = packing.best_fit(pieces, 100)
        assert sorted(sum(p[2] for p in w) for w in found) == sorted(100 - room for room in rooms)
        assert sorted(p for w in found for p in w) == pieces


@pytest.mark.parametrize("slack", [0, 3])
def test_windows_are_full_or_powers_of_two(slack):
    r = random.Random(3)
    for most in (5, 64, 300):
        lengths = [r.randint(1, most) for _ in range(r.randint(1, 200))]
        windows = packing.packed_pieces(lengths, 64, slack)
        sizes = [sum(n for _, _, n in w) for w in windows]
        assert all(64 - slack <= n <= 64 or n & (n - 1) == 0 for n in sizes)
        for k, length in enumerate(lengths):
            at = 0
            for start, n in sorted((start, n) for w in windows for number, start, n in w if number == k):
                assert start == at and n > 0
                at += n
            assert at == length
    assert packing.packed_pieces([], 64, slack) == []


def test_packed_texts_hold_the_tokenizers_tokens(spark):
    r = random.Random(1)
    words = ["It's", "naïve", "don't,", "A.B.C", "x'S", "“q”", "<|endoftext|>", "a<|endoftext|>b|c", "12,5€", "é", "́", "ΑΣ", "漢字", "!!…?", "\x1f", "under_score", "I'", "≮x"]
    texts = [None, "", " \x0b\n", "x" * 9000, *(" ".join(r.choice(words) for _ in range(r.randint(1, 3000))) for _ in range(20))]
    rows = [(k, t, k % 3, "z") for k, t in enumerate([*texts, texts[-1]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, tokens string").repartition(3)
    library = Tokenizer.from_file(TOKENIZER)
    want = {k: np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for k, t, *_ in rows}
    for size, buffer_tokens in ((4096, 1 << 22), (64, 1000)):
        found = packing.packed_texts(docs, TOKENIZER, size=size, buffer_tokens=buffer_tokens).collect()
        got, windows = {}, {}
        for p in sorted(found, key=lambda p: p.start):
            assert p.row.start == p.row.doc_id % 3 and 4 * p.length == len(p.tokens) and 4 * p.doc_tokens == len(want[p.row.doc_id])
            assert 4 * p.start == len(got.setdefault(p.row.doc_id, b""))
            got[p.row.doc_id] += p.tokens
            windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
        assert got == want
        for pieces in windows.values():
            at = 0
            for offset, length in sorted(pieces):
                assert offset == at
                at += length
            assert size - 16 <= at <= size or at & (at - 1) == 0
    assert packing.packed_texts(docs.limit(0), TOKENIZER).count() == 0


def test_report_of_whole_documents(spark, sf0001):
    found = packing.packed_documents(spark, sf0001)
    assert found.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    library = Tokenizer.from_file(TOKENIZER)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = found.collect()
    assert {r.doc_id for r in rows} == texts.keys()
    for r in rows[:40]:
        tokens = np.array([*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (len(tokens), zlib.crc32(tokens[r.start : r.start + r.length].tobytes())) == (r.doc_tokens, r.ids_crc32)
