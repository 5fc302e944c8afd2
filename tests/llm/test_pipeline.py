import os

from pyspark.sql import functions as F

import corpus_pipeline
from kestrel.llm.repeats import row_key


def test_stages_keep_the_columns_and_encode_what_is_left(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:2]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns and 0 < left.count() < docs.count()
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "pieces"]
    assert out.where("size(pieces) = 0 or n_chars != length(text)").count() == 0 < out.count()


def test_one_row_is_left_of_copies_that_share_an_id_or_have_none(spark):
    text = lambda name: " ".join(f"{name}{k}" for k in range(80))
    rows = [(1, text("a")), (1, text("a")), (1, text("b")), (2, text("a")), (None, text("c")), (None, text("c")), (None, text("c") + " end"), (None, text("b")), (None, text("d"))]
    left = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted((r.doc_id or 9, r.text[0]) for r in left.collect()) == [(1, "a"), (1, "b"), (9, "c"), (9, "d")]


def test_ids_of_any_size_are_told_apart(spark):
    text = " ".join(f"a{k}" for k in range(80))
    ids = [s * ((k << 48) + 5) for k in range(1, 9) for s in (1, -1)] + [5, (1 << 46) - 1, 1 << 46, -(1 << 63)]
    rows = spark.createDataFrame([(i, text) for i in ids] + [(None, text)], "id long, text string")
    keys = {r.id: r.key for r in rows.select("id", row_key(F.col("id"), F.xxhash64("text")).alias("key")).collect()}
    assert len(set(keys.values())) == len(ids) + 1 and keys[5] < keys[(1 << 46) - 1] < keys[1 << 46] < keys[None] == max(keys.values())


def test_columns_of_any_name_are_returned_unchanged(spark):
    text = " ".join(f"a{k}" for k in range(80))
    docs = spark.createDataFrame([(1, text, 5, "x"), (2, text, 6, "y"), (3, None, 7, "z")], "doc_id long, text string, _key int, key string")
    left = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert left.columns == docs.columns and sorted(tuple(r) for r in left.collect()) == [(1, text, 5, "x"), (3, None, 7, "z")]


def test_no_documents(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/documents.parquet").limit(0).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
