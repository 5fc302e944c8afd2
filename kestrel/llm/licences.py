"""Find licence notices and identifier tags in texts, and evaluate licence expressions.

One Aho-Corasick automaton holds every phrase and is run once over the words
of each text.  Where it meets an identifier tag, the expression after the tag
is parsed (shunting-yard: with binds closest, then and, then or).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import ship_package

#: Phrases and the label that each stands for.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Further notices, which give labels but don't count as places.
NOTICES = {
    "affero general public license": "agpl",
    "apache license": "apache",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "creative commons attribution": "cc-by",
    "eclipse public license": "epl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "public domain": "public-domain",
    # Opening words of licence texts, which often stand without the licence's name.
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "redistribution and use in source and binary forms": "bsd",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "this software is provided as is without any express or implied warranty": "zlib",
}

TAG = "spdx license identifier"
_EXPRESSION = re.compile(r"spdx-license-identifier:[^\r\nA-Za-z0-9()]*", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?")
_NEXT = re.compile(rf"[ \t]*({_TOKEN.pattern})")

#: Licences that let a text be used without sharing what is made from it.
PERMISSIVE = frozenset({"0bsd", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "cc-by-4.0", "cc0-1.0", "isc", "mit", "unlicense", "zlib"})

#: Other identifiers in common use; with the permissive ones, those that a tag is trusted for.
OTHERS = frozenset(
    {
        *("agpl-3.0", "artistic-2.0", "bsl-1.0", "cddl-1.0", "epl-1.0", "epl-2.0", "eupl-1.2", "gpl-2.0", "gpl-3.0", "lgpl-2.0", "lgpl-2.1", "lgpl-3.0"),
        *("cc-by-3.0", "cc-by-nc-4.0", "cc-by-nc-nd-4.0", "cc-by-nc-sa-4.0", "cc-by-nd-4.0", "cc-by-sa-3.0", "cc-by-sa-4.0", "mpl-1.1", "mpl-2.0", "ofl-1.1", "psf-2.0", "wtfpl"),
    }
)


def known(identifier: str) -> bool:
    """Whether a licence identifier, in lower case, is in common use; it may name later versions too."""
    return re.sub(r"\+$|-only$|-or-later$", "", identifier) in PERMISSIVE | OTHERS


_BINDS = {"or": 1, "and": 2, "with": 3}

#: Each byte as part of a word: A-Z lower-cased, letters, digits and non-ASCII bytes kept, everything else a space.
_WORDS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def evaluate(expression: str, permitted: frozenset[str] = PERMISSIVE) -> tuple[set[str], bool] | None:
    """The licences that an expression names, and whether it can be met with permitted ones alone; None if it is malformed.

    An exception after ``with`` neither adds a licence nor changes what is permitted.
    """
    output: list[tuple[set[str], bool]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator = waiting.pop()
        (right, right_ok), (left, left_ok) = output.pop(), output.pop()
        if operator == "with":
            output.append((left, left_ok))
        else:
            output.append((left | right, left_ok or right_ok if operator == "or" else left_ok and right_ok))

    operand_next = True
    for token in _TOKEN.findall(expression):
        token = token.lower()
        if (token == "(" or token not in _BINDS and token != ")") != operand_next:
            return None
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                apply()
            if not waiting:
                return None
            waiting.pop()
        elif token in _BINDS:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[token]:
                apply()
            waiting.append(token)
            operand_next = True
        else:
            output.append(({token}, token in permitted))
            operand_next = False
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply()
    return output[0]


def expression_at(text: str, start: int) -> str:
    """The part of ``text`` from ``start`` up to the first token, other character or line end that can't continue a licence expression."""
    end, depth, operand_next = start, 0, True
    while found := _NEXT.match(text, end):
        token = found[1].lower()
        if (token == "(" or token not in _BINDS and token != ")") != operand_next or token == ")" and not depth:
            break
        depth += (token == "(") - (token == ")")
        operand_next = token == "(" or token in _BINDS
        end = found.end()
    return text[start:end]


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    """All phrases between spaces, in the bytes of UTF-8 as characters: (words, label, whether its places count)."""
    automaton = ahocorasick.Automaton()
    for phrases, counts in ((NOTICES, False), ({TAG: ""}, False), (PHRASES, True)):
        for phrase, label in phrases.items():
            automaton.add_word(f" {phrase} ", (phrase.count(" ") + 1, label, counts))
    automaton.make_automaton()
    return automaton


def scan(text: str) -> tuple[int, int, int | None, int | None, str, str, float, bool | None]:
    """Of one text: words, places of ``PHRASES``, the first and last word that one starts at, their labels, all labels, score, and whether its expressions permit use."""
    words = text.encode().translate(_WORDS).split()
    joined = b" " + b" ".join(words) + b" "
    starts, base, labels, tagged, at, spaces, notices = [], set(), set(), False, 0, 0, 0
    for end, (size, label, counts) in _automaton().iter(joined.decode("latin-1")):
        spaces, at = spaces + joined.count(b" ", at, end), end
        if counts:
            starts.append(spaces - size)
            base.add(label)
        tagged |= not label
        notices += bool(label)
        labels.add(label)
    found = [x for m in _EXPRESSION.finditer(text) if (x := evaluate(expression_at(text, m.end())))] if tagged else []
    labels = (labels - {""}).union(*(names for names, _ in found))
    sure = any(all(map(known, names)) for names, _ in found)
    score = 1.0 if sure else 1 - 0.5 ** (notices + len(found))
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), score, all(ok for _, ok in found) if found else None


_RESULT = {"n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long", "base_labels": "string", "labels": "string", "score": "double", "permissive": "boolean"}
_TYPES = {"long": pa.int64(), "string": pa.string(), "double": pa.float64(), "boolean": pa.bool_()}


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [scan(t.as_py() or "") for t in batch.column("text")]
        columns = zip(*found) if found else [[] for _ in _RESULT]
        yield pa.record_batch([batch.column("row"), *(pa.array(c, _TYPES[t]) for c, t in zip(columns, _RESULT.values()))], names=["row", *_RESULT])


def licence_findings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each document as ``row`` (all its columns but the text) with what ``scan`` finds.

    Words are runs of letters, digits and non-ASCII characters.  ``score`` is 1 for a text with a valid expression of
    known licences; without one it nears 1 with each notice and other expression, and is 0 with none.  ``permissive`` is null without an
    expression.  A null text is empty.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row"), F.col(f"`{text_col}`").cast("string").alias("text"))
    return rows.mapInArrow(_scanned, ", ".join([f"row {rows.schema['row'].dataType.simpleString()}", *(f"{k} {t}" for k, t in _RESULT.items())]))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the licences that it names, where its notices stand, and how sure the finding is."""
    found = licence_findings(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return found.select("row.doc_id", *_RESULT)
