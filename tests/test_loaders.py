"""Loaders on files and rows made up for the test."""

import os

import pytest
from pyspark.sql import types as T

from kestrel.sources.clean import images_checked
from kestrel.sources.csv import read_matrix_csv, read_typed_csv


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def test_files_with_other_column_order_fail(spark, scratch):
    schema = T.StructType([T.StructField("admit", T.IntegerType()), T.StructField("rank", T.IntegerType())])
    write(scratch, "a.csv", "admit,rank\n1,4\n")
    assert read_typed_csv(spark, scratch, schema).collect() == [(1, 4)]
    write(scratch, "b.csv", "rank,admit\n4,1\n")
    with pytest.raises(Exception):
        read_typed_csv(spark, scratch, schema).collect()


def test_blank_line_fails(spark, scratch):
    write(f"{scratch}/dataset_id=1", "a.csv", "1,2,0\n3,4,1\n")
    assert read_matrix_csv(spark, scratch).count() == 2
    write(f"{scratch}/dataset_id=2", "a.csv", "1,2,0\n\n3,4,1\n")
    with pytest.raises(Exception):
        read_matrix_csv(spark, scratch).collect()


def test_split_is_trimmed_of_all_white_space_and_not_null(spark):
    rows = [(k, split, 1, bytearray(784)) for k, split in enumerate(["train", "\tTrain", "test \n", None, "dev"])]
    found = images_checked(spark.createDataFrame(rows, "image_id long, split string, label int, pixels binary"))
    assert [(r.split, r.reason is None) for r in found.orderBy("image_id").collect()] == [("train", True), ("train", True), ("test", True), (None, False), ("dev", False)]
