"""From raw documents to training pieces: clean, remove near duplicates and repeats, mix sources, encode.

Each stage takes (spark, docs, folder) and returns a DataFrame.  All but the
last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.mixing import mixed_documents
from kestrel.llm.pieces import encoded_texts, load_vocabulary
from kestrel.llm.qualityrules import judged_texts
from kestrel.llm.repeats import row_key
from kestrel.llm.similartexts import similar_texts
from kestrel.llm.suffixsort import drop_repeated_strings
from kestrel.session import run_folder


def _with_text(rows: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs`` from ``rows.row``, with a new text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without their bad lines."""
    return _with_text(judged_texts(docs).where("kept"), docs, F.col("clean_text"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, also among rows that share an id or have none."""
    rows = docs.select(row_key(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("key"), "text", F.struct("*").alias("row"))
    dropped = similar_texts(rows.select("key", "text"), id_col="key").where("not kept").select(F.col("node").alias("key")).distinct()
    left = rows.join(dropped, "key", "left_anti").withColumn("digest", F.md5(F.col("text").cast("binary")))
    return left.dropDuplicates(["key", "digest"]).select("row.*")


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the strings that occur earlier in the corpus."""
    return _with_text(drop_repeated_strings(docs, whole_characters=True), docs, F.col("kept").cast("string"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them; one that is taken in part counts as whole from half on."""
    times = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    rows = mixed_documents(docs).where("taken > 0").withColumn("time", F.explode(F.array_repeat(F.lit(0), times)))
    return rows.select(*[F.col(f"row.`{c}`") for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the pieces that a model is trained on."""
    rows = encoded_texts(docs, load_vocabulary())
    return rows.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns], "pieces")


STAGES = [
    ("quality rules", clean),
    ("near duplicates", one_of_each_group),
    ("repeated strings", without_repeats),
    ("source mix", mix),
    ("subword pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each written and read again."""
    out = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
