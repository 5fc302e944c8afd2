"""Periodic runs against a search over all periods, on rows made up for the test."""

import hashlib
import random

import numpy as np

from kestrel.llm import periods
from kestrel.llm.textarrays import mixed

SHORTEST = 12


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, end, smallest period) of every run, by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(SHORTEST, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((a, b, p) for (a, b), p in found.items())


def made_up_words(r: random.Random) -> list[int]:
    """Words that were repeated, cut, changed and joined at random, so that runs lie in and across runs."""
    kinds = r.choice([2, 2, 3, 50])
    words = [r.randrange(kinds) for _ in range(r.randint(1, 30))]
    for _ in range(r.randint(1, 6)):
        what = r.random()
        if what < 0.5:
            words = words * r.randint(2, 4)
        elif what < 0.7:
            words = words + [r.randrange(kinds) for _ in range(r.randint(1, 20))]
        elif what < 0.8:
            words = words[r.randrange(len(words)) :] + words
        else:
            words[r.randrange(len(words))] = r.randrange(kinds)
        words = words[:500]
    return words


def fibonacci(n: int) -> list[int]:
    a, b = [1], [1, 2]
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


def found_runs(texts: list[list[int]]) -> list[list[tuple]]:
    values = mixed(np.array([w for t in texts for w in t], np.uint64))
    owner, runs = periods.text_runs(values, np.append(0, np.cumsum([len(t) for t in texts])))
    return [sorted(map(tuple, runs[owner == k].tolist())) for k in range(len(texts))]


def test_all_runs_are_found():
    r = random.Random(4)
    texts = [made_up_words(r) for _ in range(150)] + [[], [1], [1] * 11, [1] * 12, fibonacci(600)]
    assert found_runs(texts) == [all_runs(t) for t in texts]


def test_runs_of_runs():
    # Each half is periodic itself, so that no phrase in them is a seed.
    texts = [([1, 2] * 150 + [1]) * 2, [1, 2, 2] * 100 + [2, 1, 2] * 110, ([1] * 100 + [2]) * 5]
    found = found_runs(texts)
    assert found == [all_runs(t) for t in texts] and len(found[0]) > 100


def test_a_very_long_text_in_one_run():
    page = list(range(100_000))
    assert found_runs([page * 3, page]) == [[(0, 300_000, 100_000)], []]


def test_reports(spark):
    loop = "a b c d e f g " * 3
    # Made up for the test: texts that loop, odd white space, a null, an empty and a repeated row.
    rows = [(1, f"x {loop} y", 5), (2, None, 5), (3, " \t\n", 5), (4, "no\x0bloop", None), (4, "no\x0bloop", None), (5, "é " * 12, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    texts = {r.row.doc_id: (r.row.runs, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periods.collapsed_texts(docs).collect()}
    assert texts == {1: (5, 23, [(1, 21, 7)], "x a b c d e f g y"), 2: (5, 0, [], ""), 3: (5, 0, [], ""), 4: (None, 2, [], "no loop"), 5: (1, 12, [(0, 12, 1)], "é")}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    report = periods.run_report(docs)
    assert report.columns == ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"]
    found = {r.doc_id: tuple(r)[1:] for r in report.collect()}
    assert found[1] == (1, 1, 21, 7, 3000, digest("1,21,7\n"), digest("x a b c d e f g y"))
    assert found[2] == (0, None, None, None, None, digest(""), digest("")) and report.count() == 6
    assert periods.run_report(docs.limit(0)).count() == 0


def test_the_longest_run_comes_first_and_then_the_earliest(spark):
    text = " ".join(["a b"] * 6 + ["x"] + ["c d e"] * 4 + ["y"] + ["f"] * 12)
    assert tuple(periods.run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first())[1:6] == (3, 0, 12, 2, 6000)
