"""Clean texts line by line, then reject those that lose too much, with built-in functions only.

A line is removed when it is made of menu separators, shouting or symbols, of
one phrase over and over, or of site boilerplate.  A text is rejected when it
is short, repeats itself, or loses more than a given share of its characters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE = "[\\x20\\x09-\\x0D]"
WHITE_CHARACTERS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Short lines that hold one of these are site furniture, not text.
BOILERPLATE = (
    "accept all cookies",
    "click here to",
    "cookie policy",
    "enable javascript",
    "privacy policy",
    "sign up for our newsletter",
    "skip to content",
    "terms of service",
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value evaluated once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.filter(F.split(text, f"{WHITE}+"), lambda w: w != "")


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that the list holds twice or more.

    Each window becomes one number: its hash, with the low bits replaced by its position.  After sorting, equal
    windows stand side by side.
    """

    def positions(w: Column, mask: Column) -> Column:
        window = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).bitwiseAND(mask).bitwiseOR(i.cast("long")))

        def twice(s: Column) -> Column:
            same = lambda x, i: F.coalesce(F.get(s, i).bitwiseXOR(x).bitwiseAND(mask) == 0, F.lit(False))
            return F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1))

        return F.sort_array(F.transform(_let(F.sort_array(window), twice), lambda x: x.bitwiseAND(F.bitwise_not(mask))))

    mask = lambda w: F.call_function("shiftleft", F.lit(-1).cast("long"), F.length(F.bin(F.size(w))))
    found = _let(words, lambda w: _let(mask(w), lambda m: positions(w, m)))
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    step = lambda a, p: F.struct((p + 3).alias("end"), (a["n"] + p + 3 - F.greatest(a["end"], p)).alias("n"))
    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(F.aggregate(found, start, step, lambda a: a["n"]))


def bad_line(line: Column) -> Column:
    """True for a line that is navigation, symbols, shouting, one phrase repeated, or boilerplate.

    A phrase counts as repeated if more than half of the words lie in repeated three-word windows.  The share of distinct
    words doesn't show that, as it falls with the length of any text; but at three quarters or more it rules it out, and
    the windows need no search.
    """

    def judged(w: Column) -> Column:
        n = F.size(w)
        separators = _count(line, "|>") * 3 >= n
        noise = _count(line, SYMBOLS + "!{}=~^") * 2 >= n
        repeats = (F.size(F.array_distinct(w)) * 4 < n * 3) & (repeated_words(w) * 2 > n)
        furniture = F.lower(line).rlike("|".join(BOILERPLATE)) & (n <= 25)
        return ((n >= 4) & (separators | noise)) | ((n >= 12) & repeats) | furniture

    return _let(_words(line), judged)


def judged_texts(docs: DataFrame, text_col: str = "text", min_words: int = 50, max_repeated: int = 50, max_lost: float = 0.3) -> DataFrame:
    """Each document as ``row`` (all its columns), with counts, the verdict and the cleaned text.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated`` per cent of them in repeated
    three-word windows.  ``kept``: not failed, and the bad lines hold at most the share ``max_lost`` of the characters.
    ``clean_text``: the text without bad lines.  A null text has no words and fails.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"))
    rows = rows.select("row", "text", _words(F.col("text")).alias("words"), F.split("text", "\n", -1).alias("lines"))
    rows = rows.withColumn("good", F.filter("lines", lambda x: ~bad_line(x)))
    with_words = F.filter("lines", lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    rows = rows.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", WHITE_CHARACTERS, "")).cast("long").alias("word_chars"),
        _count(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        _let(with_words, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.length("text").alias("n_before"),
        F.array_join("good", "\n").alias("clean_text"),
    )
    rows = rows.withColumn("base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words")))
    lost = F.col("n_before") - F.length("clean_text")
    return rows.withColumn("kept", ~F.col("base_failed") & (lost <= max_lost * F.col("n_before"))).drop("n_before")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its length, symbols and repetition, and whether it is good enough to train on."""
    judged = judged_texts(spark.read.parquet(f"{folder}/documents.parquet"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
