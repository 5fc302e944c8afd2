import pytest
from pyspark.sql import functions as F

from kestrel.plans import files as Fi
from kestrel.sources import csv as C
from tests.oracle import assert_same


def test_synthetic_points_match_sql(spark, sf0001):
    assert_same(Fi.synthetic_points(spark, sf0001), sf0001, Fi.SYNTHETIC_POINTS_SQL)


def test_synthetic_points_independent_of_partitioning(spark):
    a = Fi.generate_points(spark, 500).toPandas()
    b = Fi.generate_points(spark, 500).repartition(7).orderBy("id").toPandas()
    assert a.equals(b)


def test_csv_sink_round_trip(spark, sf001):
    assert_same(Fi.csv_sink(spark, sf001), sf001, Fi.CSV_SINK_SQL, tol=0.0)


def test_typed_csv_binds_by_name_and_rejects_bad_fields(spark, scratch):
    good = scratch + "/good"
    spark.createDataFrame([("3.5", "2", "1", "700")], "gpa string, rank string, admit string, gre string").write.option(
        "header", True
    ).csv(good)
    r = Fi.read_admissions_csv(spark, good).first()
    assert (r.admit, r.gre, r.gpa, r["rank"]) == (1, 700, 3.5, 2)
    for bad_row in [("3.5", "", "1", "700"), ("x", "2", "1", "700"), ("3.5", "2.5", "1", "700")]:
        path = scratch + "/bad" + str(abs(hash(bad_row)))
        spark.createDataFrame([("3.0", "1", "0", "500"), bad_row], "gpa string, rank string, admit string, gre string").write.option(
            "header", True
        ).csv(path)
        with pytest.raises(C.CsvFormatError):
            Fi.read_admissions_csv(spark, path)


def _write_lines(spark, path, dataset, lines):
    spark.createDataFrame([(dataset, l) for l in lines], "dataset_id long, value string").coalesce(1).write.mode(
        "append"
    ).partitionBy("dataset_id").text(path)


def test_matrix_csv_reads_and_numbers_lines(spark, scratch):
    path = scratch + "/m"
    _write_lines(spark, path, 1, [" 0.5 , 0.25, 1", "1e-3,2.0 ,0"])
    _write_lines(spark, path, 2, ["7.0, 8.0, 1"])
    got = sorted(tuple(r) for r in Fi.read_points_matrix(spark, path).collect())
    assert got == [(1, 0, [0.5, 0.25], 1), (1, 1, [0.001, 2.0], 0), (2, 0, [7.0, 8.0], 1)]


@pytest.mark.parametrize("lines", [["0.5"], ["0.5, 1", "0.5, 0.5, 1"], ["0.5, 0.5, 1.5"], ["0.5, abc, 1"]])
def test_matrix_csv_rejects_bad_files(spark, scratch, lines):
    path = scratch + "/bad"
    _write_lines(spark, path, 1, lines)
    with pytest.raises(C.CsvFormatError):
        Fi.read_points_matrix(spark, path).collect()


def test_matrix_csv_rejects_empty_file(spark, scratch):
    import os

    path = scratch + "/e"
    _write_lines(spark, path, 1, ["1.0, 2.0, 1"])
    os.makedirs(path + "/dataset_id=2")
    open(path + "/dataset_id=2/part-empty.txt", "w").close()
    with pytest.raises(C.CsvFormatError):
        Fi.read_points_matrix(spark, path)


def test_line_numbers_across_splits(spark, scratch):
    path = scratch + "/big"
    lines = [f"{k}.0, {k}.5, {k % 2}" for k in range(20000)]
    _write_lines(spark, path, 5, lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = Fi.read_points_matrix(spark, path)
        assert df.rdd.getNumPartitions() >= 1
        pdf = df.toPandas()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(pdf.ordinal) == list(range(20000))
    assert all(f[0] == float(o) for f, o in zip(pdf.features, pdf.ordinal))
