"""Each corpus operator against a plain version of itself, on rows made up for the test."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from kestrel.llm import embeddings, licences, mixing, pieces, qualitymodel, qualityrules, repeats, similartexts, substring, suffixsort, warc

DOCS = "doc_id long, text string, source string, row int, id string, size string"


def made_up_texts(n: int = 60, seed: int = 3) -> list[str | None]:
    """Random words with shared passages, copies, near copies, repeats within a text, odd white space and odd rows."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice(["ka", "lo", "é", "mi", "ru"]) for _ in range(r.randint(1, 3)))
    passage = [word() for _ in range(12)]
    texts: list[str | None] = [None, "", " \n\t", "one", "ab " * 200, "word"]
    while len(texts) < n:
        words = [word() for _ in range(r.randint(3, 90))]
        if r.random() < 0.5:
            words[5:5] = passage
        if r.random() < 0.3 and texts[-1]:
            words = texts[-1].split()
            words[len(words) // 2] = "changed"
        texts.append(texts[-1] if r.random() < 0.1 else r.choice([" ", "\n", " \x0b "]).join(words))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts()
    rows = [(k, t, ["a", "b", None, "é"][k % 4], k, "x", "y") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def split(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


@pytest.mark.parametrize("shard_runs", [2, 1000])
def test_repeated_passages(docs, texts, shard_runs):
    length, first = 6, {}
    windows = {i: [tuple(split(t)[k : k + length]) for k in range(len(split(t)) - length + 1)] for i, t in texts.items()}
    for i in sorted(windows):
        for w in windows[i]:
            first.setdefault(w, i)
    for r in substring.drop_repeated_passages(docs, length=length, shard_runs=shard_runs).collect():
        words = split(texts[r.row.doc_id])
        gone = {k + j for k, w in enumerate(windows[r.row.doc_id]) if first[w] < r.row.doc_id for j in range(length)}
        assert (r.n_words, r.n_removed, r.kept_text) == (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))


@pytest.mark.parametrize("shard_runs", [2, 1000])
def test_repeated_strings(docs, texts, shard_runs):
    length, seen, want = 20, set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = set()
        for k in range(len(data) - length + 1):
            if data[k : k + length] in seen:
                gone |= set(range(k, k + length))
            seen.add(data[k : k + length])
        want[i] = (len(data), len(gone), len([k for k in gone if k - 1 not in gone]), bytes(b for k, b in enumerate(data) if k not in gone))
    found = suffixsort.drop_repeated_strings(docs, length=length, shard_runs=shard_runs).collect()
    assert {r.row.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == want
    for r in suffixsort.drop_repeated_strings(docs, length=length, whole_characters=True).collect():
        bytes(r.kept).decode()


def test_rows_that_share_an_id_or_have_none_get_their_own_repeats(spark):
    rows = [(None if k % 2 else 7, f"{k} passage that stands twice " * 2) for k in range(20)]
    table = repeats.prepared(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")
    found = repeats.with_repeats(table, repeats.Windows("bytes", 20, 5, 1000), suffixsort._find(20), within_text=True).collect()
    assert len(found) == 20 and all(r.repeats and {x.text_hash for x in r.repeats} == {r.text_hash} for r in found)


def groups(ids, pairs):
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_vectors(spark):
    r = np.random.default_rng(1)
    base = r.normal(size=(12, 8))
    vectors = [(base[k % 12] + r.normal(size=8) * 0.05 * (k % 3)).tolist() for k in range(150)]
    vectors += [vectors[5], None, [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0], [2.0, 4.0], []]
    rows = [(k, v, None if k % 29 == 7 else k % 2) for k, v in enumerate(vectors)]
    good = {k: np.array(v, float) for k, v, label in rows if v and label is not None and None not in v and np.isfinite(v).all() and any(v)}
    cosine = lambda a, b: len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98
    pairs = [(a, b) for a in good for b in good if a < b and rows[a][2] == rows[b][2] and cosine(good[a], good[b])]
    links, group = Counter(x for p in pairs for x in p), groups(range(len(rows)), pairs)
    assert len(pairs) > 100
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for exact in (True, False):
        found = {x.node: (x.links, x.component, x.kept) for x in embeddings.near_duplicate_vectors(table, exact=exact).collect()}
        assert found == {k: (links[k], group[k], group[k] == k) for k in range(len(rows))}


def test_vectors_right_at_the_threshold(spark):
    r = np.random.default_rng(5)
    x = r.normal(size=(3000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = r.normal(size=x.shape)
    aside -= (aside * x).sum(axis=1, keepdims=True) * x
    y = 0.9801 * x + np.sqrt(1 - 0.9801**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    rows = [(k, v.tolist(), 0) for k, v in enumerate(np.concatenate([x, y]))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(4)
    found = embeddings.near_duplicate_vectors(table).where("links = 1 and kept and node < 3000").count()
    assert found >= 0.99 * 3000


def test_similar_texts(docs, texts):
    grams = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := split(t)) else set() for i, t in texts.items()}
    pairs = [(a, b) for a in grams for b in grams if a < b and grams[a] and grams[b] and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])]
    links, group = Counter(x for p in pairs for x in p), groups(grams, pairs)
    assert pairs
    found = {x.node: (x.links, x.component, x.kept) for x in similartexts.similar_texts(docs).collect()}
    assert found == {i: (links[i], group[i], group[i] == i) for i in grams}


def test_pieces_spell_the_text_at_the_best_score(docs):
    v = pieces.load_vocabulary()

    def best(text):
        data = (" " + text).encode()
        scores = [0.0] + [-np.inf] * len(data)
        words = {bytes(v.spelling[v.spelling_at[k] : v.spelling_at[k + 1]]): v.scores[k] for k in v.node_piece[v.node_piece >= 0]}
        for low in range(len(data)):
            scores[low + 1] = max(scores[low + 1], scores[low] + v.scores[v.byte_pieces[data[low]]])
            for high in range(low + 1, min(len(data), low + 48) + 1):
                scores[high] = max(scores[high], scores[low] + words.get(data[low:high], -np.inf))
        return scores[-1]

    odd = docs.sparkSession.createDataFrame([(-1, "  a ▁ b\r\n\t漢字 hello  "), (-2, "x" * 3000)], "doc_id long, text string")
    for rows, checked in ((docs, 12), (odd, 1)):
        found = pieces.decoded_texts(pieces.encoded_texts(rows, v), v).collect()
        assert pieces.round_trips(rows, v).collect() == found
        for k, r in enumerate(found):
            assert r.decoded == r.text and (r.pieces is None) == (r.text is None)
            if r.text and k < checked:
                assert sum(v.scores[k] for k in r.pieces) == pytest.approx(best(r.text))


def test_scores_of_a_unigram_model(spark, scratch):
    r = random.Random(8)
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = model.trainer_spec.UNIGRAM, True
    model.normalizer_spec.name, model.normalizer_spec.add_dummy_prefix, model.normalizer_spec.remove_extra_whitespaces = "identity", True, False
    kinds = model.SentencePiece
    syllables = ["".join(r.choice("abcdeé") for _ in range(r.randint(1, 5))) for _ in range(300)]
    words = {"▁", *"abcdeé", *syllables, *("▁" + s for s in syllables[:150])}
    for piece, score, kind in [("<unk>", 0, kinds.UNKNOWN), *((f"<0x{b:02X}>", 0, kinds.BYTE) for b in range(256)), *((w, -r.randint(64, 600) / 64, kinds.NORMAL) for w in sorted(words))]:
        model.pieces.add(piece=piece, score=score, type=kind)
    with open(scratch + "/made-up.model", "wb") as f:
        f.write(model.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_file=scratch + "/made-up.model")
    texts = [" ".join("".join(r.choice("abcdeéx漢") for _ in range(r.randint(1, 12))) for _ in range(20)) for _ in range(40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pieces.encoded_texts(rows, pieces.load_vocabulary(scratch + "/made-up.model")).collect()
    assert [x.pieces for x in sorted(found, key=lambda x: x.row.doc_id)] == library.encode(texts)


def test_mix(docs, texts):
    found = mixing.mixed_documents(docs, block_words=1, shard_rows=4).collect()
    again = mixing.mixed_documents(docs.repartition(5), block_words=1, shard_rows=4).collect()
    assert {r.row.doc_id: r.taken for r in found} == {r.row.doc_id: r.taken for r in again}
    size, taken, target = Counter(), Counter(), {}
    for r in found:
        assert r.size == len(split(texts[r.row.doc_id])) and 0 <= r.taken <= 2 * r.size
        size[r.row.source] += r.size
        taken[r.row.source] += r.taken
        target[r.row.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(target[s] <= 2 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= 2 for s in size)
    free = [s for s in size if target[s] < 2 * size[s] - 1e-6]
    weight = dict(zip(["a", "b", "é", None], (3, 1, 2, 3)))
    assert len({round(target[s] / weight[s], 6) for s in free}) == 1


def test_seats_by_highest_quotients(spark):
    votes = [53, 24, 23, 1, 0, 7, 7]
    table = spark.createDataFrame([(0, k, v, 17) for k, v in enumerate(votes)], "g int, part int, votes long, seats long")
    won = [0] * len(votes)
    for _ in range(17):
        won[max(range(len(votes)), key=lambda k: (votes[k] / (2 * won[k] + 1), -k))] += 1
    assert [r.n for r in mixing.apportioned(table, ["g"], "votes", "seats", "n").orderBy("part").collect()] == won


def test_audit_finds_damage(spark):
    records = warc.fixity(warc.archived(spark.createDataFrame([(k, f"http://a/{k}", "x" * k * 99 if k % 9 else None) for k in range(90)], "page_id long, url string, html string"), records=30))
    assert warc.audited(records, records).count() == 0
    damaged = records.selectExpr("archive", "record_id", "length", "if(record_id = 41, 'bad', digest) digest", "offset").where("record_id != 89")
    assert sorted((r.record_id, r.state) for r in warc.audited(records, damaged).collect()) == [(41, "changed"), (89, "missing")]
    assert [r.state for r in warc.audited(damaged, records).where("record_id = 89").collect()] == ["extra"]


def test_audit_locates_damage_that_changes_lengths(spark, monkeypatch):
    monkeypatch.setattr(warc, "RANGES", (1 << 10, 1 << 12, 1 << 14))
    # Pages and damage are made up for the test; two pages share id 50, and three have no id.
    pages = [(k, "x" * (k * 7)) for k in range(90)] + [(50, "second"), (None, "first"), (None, "b"), (None, "b")]
    records = warc.archived(spark.createDataFrame([(k, "http://a", h) for k, h in pages], "page_id long, url string, html string"), records=30).cache()
    replica = records.where("record_id is null or record_id not in (7, 60)").selectExpr(
        "archive", "record_id", "case when record_id in (3, 41) then left(record, 20) when record_id = 65 then repeat(record, 9) when record like '%second%' then 'bad' when record_id is null then replace(record, 'first', 'fir') else record end record"
    )
    more = spark.createDataFrame([(0, -5, "y" * 3000), (1, 1000, "z"), (9, 300, "new")], "archive long, record_id long, record string")
    found = warc.audited(warc.fixity(records), warc.fixity(replica.union(more))).collect()
    want = [(3, "changed"), (7, "missing"), (41, "changed"), (50, "changed"), (60, "missing"), (65, "changed"), (-5, "extra"), (1000, "extra"), (300, "extra"), (-1, "extra"), (-1, "missing")]
    assert sorted((r.record_id, r.state) for r in found) == sorted(want)
    own = {(r.record_id, r.offset, r.length) for r in warc.fixity(records).collect()}
    assert all((r.record_id, r.offset, r.length) in own for r in found if r.state != "extra" and r.record_id >= 0)


def test_licences():
    assert licences.evaluate("(GPL-3.0 OR MIT) AND Apache-2.0 WITH LLVM-exception") == ({"gpl-3.0", "mit", "apache-2.0"}, True)
    assert licences.evaluate("MIT AND GPL-3.0 OR GPL-2.0")[1] is False
    assert [licences.evaluate(x) for x in ("", "MIT AND", "(MIT", "MIT)", "MIT ISC")] == [None] * 5
    text = "É CC-BY cc by, General public-license.\n// SPDX-License-Identifier: MIT OR GPL-2.0\nAll rights reserved"
    assert licences.scan(text) == (19, 4, 1, 16, "cc-by,gpl,reserved", "cc-by,gpl,gpl-2.0,mit,reserved", 1.0, True)
    assert licences.scan("") == (0, 0, None, None, "", "", 0.0, None)


def test_licence_tags_within_a_line():
    tag = "SPDX-License-Identifier:"
    for text, labels, permissive in (
        (f"{tag} MIT Copyright 2024 Someone", "mit", True),
        (f"/* {tag} (MIT OR GPL-2.0+) AND ISC */ int main() {{", "gpl-2.0+,isc,mit", True),
        (f"{tag} GPL-3.0. And more (see {tag} MIT) {tag}\nISC", "gpl-3.0,mit", False),
        (f'{tag} "Apache-2.0" or so', "apache-2.0", True),
        (f"{tag} MIT AND", "", None),
    ):
        assert licences.scan(text)[5:] == (labels, 1.0 if labels else 0.0, permissive)


def test_licence_texts_and_unknown_identifiers():
    opening = 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software ("the Software")'
    assert licences.scan(opening)[4:] == ("", "mit", 0.5, None)
    assert licences.scan("Redistribution and use in source\nand binary forms, with or without modification")[5] == "bsd"
    assert licences.scan("SPDX-License-Identifier: whatever")[5:] == ("whatever", 0.5, False)
    assert licences.scan("SPDX-License-Identifier: GPL-2.0-or-later")[5:] == ("gpl-2.0-or-later", 1.0, False)


def test_places_of_notices(spark):
    r = random.Random(6)
    # Made-up texts of the words that notices consist of.
    texts = ["".join(r.choice(["CC", "by", "General", "public", "license", "ALL", "rights", "reserved", "é"]) + r.choice([" ", "-", ", ", "\n"]) for _ in range(60)) for _ in range(50)]
    docs = spark.createDataFrame(list(enumerate([*texts, None, ""])), "doc_id long, text string")
    for x in licences.licence_findings(docs).collect():
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), ([*texts, "", ""])[x.row.doc_id]))
        places = [(k, label) for phrase, label in licences.PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        at = [k for k, _ in places]
        assert (x.n_words, x.n_base, x.first_word, x.last_word) == (len(words), len(at), min(at, default=None), max(at, default=None))
        assert x.base_labels == ",".join(sorted({label for _, label in places}))


def test_quality_rules(docs, texts):
    for r in qualityrules.judged_texts(docs).collect():
        text = texts[r.row.doc_id] or ""
        words, lines = split(text), [x for x in text.split("\n") if split(x)]
        times = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if times[tuple(words[k : k + 3])] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words)) and not (r.base_failed and r.kept)


def test_bad_lines_go(spark):
    good = " ".join(f"word{k}" for k in range(60))
    menu = "Home | News | Sport | Weather | Travel"
    found = qualityrules.judged_texts(spark.createDataFrame([(f"{good}\n{menu}",), ("\n".join([good] + [menu.replace("e", str(k)) for k in range(30)]),)], "text string")).collect()
    assert [(r.kept, r.clean_text) for r in found] == [(True, good), (False, good)]


def test_long_lines_are_judged_by_repeated_phrases(spark):
    r = random.Random(5)
    long = " ".join(f"word{r.randrange(2000)}" for _ in range(20_000))
    good = " ".join(f"word{k}" for k in range(60))
    phrase = " ".join(["buy these cheap shoes"] * 4)
    found = qualityrules.judged_texts(spark.createDataFrame([(long,), (f"{good}\n{phrase}",)], "text string")).collect()
    assert [(r.kept, r.clean_text) for r in found] == [(True, long), (True, good)]


def test_scores_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    rows = qualitymodel.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.9 * len(rows)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    v = pieces.load_vocabulary()
    assert not any(
        x.count()
        for x in (
            substring.drop_repeated_passages(none), suffixsort.drop_repeated_strings(none), similartexts.similar_texts(none), mixing.mixed_documents(none), pieces.encoded_texts(none, v),
            licences.licence_findings(none), qualityrules.judged_texts(none), qualitymodel.scored_texts(none, np.zeros((1 << qualitymodel.BITS) + 1, np.float32)),
            embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")),
        )
    )


def test_equal_rows_and_null_ids(spark):
    text = " ".join(f"w{k}" for k in range(80))
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    assert sorted((r.row.doc_id or 9, r.n_removed) for r in substring.drop_repeated_passages(rows).collect()) == [(1, 0), (1, 0), (2, 80), (9, 80)]
    digest = hashlib.sha256(text.encode()).digest()
    kept = [r for r in suffixsort.drop_repeated_strings(rows).collect() if r.n_removed == 0]
    assert [hashlib.sha256(r.kept).digest() for r in kept] == [digest] * 2
    assert sorted((r.node or 9, r.kept) for r in similartexts.similar_texts(rows).collect()) == [(1, True), (1, True), (2, False), (9, True)]
