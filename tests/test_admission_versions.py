"""Versions of admission records, their drift, audits of their files, and cross-validation."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.plans import admissions as A
from kestrel.sources import clean
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job, sql", [(A.admissions_history, A.ADMISSIONS_HISTORY_SQL), (A.admissions_file_audit, A.ADMISSIONS_FILE_AUDIT_SQL), (A.admissions_drift, A.ADMISSIONS_DRIFT_SQL)])
def test_matches_sql(spark, sf001, odd, job, sql):
    assert_same(job(spark, sf001), sf001, sql)
    assert_same(job(spark, odd), odd, sql)


def test_the_clean_table_of_any_moment_is_rebuilt(spark, sf001):
    history = A.admissions_history(spark, sf001)
    applicants = spark.read.parquet(sf001 + "/applicants.parquet")
    for moment in (datetime.datetime(2025, 12, 1), datetime.datetime(2026, 3, 3, 12), datetime.datetime(2026, 12, 1)):
        want = clean.admissions_clean(applicants.where(F.col("received_at") <= F.lit(moment))).collect()
        assert sorted(clean.admissions_as_of(history, moment).collect()) == sorted(want)
    assert history.where("valid_to is null").count() == applicants.select("applicant_id").distinct().count()


def test_versions_of_odd_records(spark, scratch):
    t = [datetime.datetime(2026, 1, day) for day in (1, 2, 3)]
    nan = float("nan")
    # Made up for the test: ties with NaN and null, a copy, and a resubmission that changes nothing.
    rows = [(1, 500, nan, 1, 1, t[1]), (1, 300, 2.0, 1, 1, t[1]), (1, 900, None, 1, 1, t[1]), (1, 300, 2.0, 1, 1, t[1]), (1, 300, 2.0, 1, 1, t[0]), (2, None, None, None, None, t[2])]
    table = spark.createDataFrame(rows, "applicant_id long, gre int, gpa double, rank int, admit int, received_at timestamp")
    table.withColumn("submitted_at", F.col("received_at")).withColumn("source_file", F.lit(" A.csv\n")).write.parquet(scratch + "/applicants.parquet")
    found = [tuple(r) for r in A.admissions_history(spark, scratch, out=scratch).orderBy("applicant_id", "version").collect()]
    assert found == [(1, 1, 300, 2.0, 1, 1, t[0], t[1]), (1, 2, 300, 2.0, 1, 1, t[1], None), (2, 1, None, None, None, None, t[2], None)]
    assert [tuple(r) for r in A.admissions_file_audit(spark, scratch).collect()] == [("a.csv", 6, 1, 1, 2, 3, 1, 1, 2)]


def test_cross_validation_matches_numpy(spark, sf001):
    rows = duck(sf001, f"SELECT gre / 800 a, gpa / 4 b, rank, admit FROM ({A.ADMISSIONS_CLEAN_SQL}) ORDER BY applicant_id")
    x = np.column_stack([rows.a, rows.b, *[(rows["rank"] == k).astype(float) for k in (1, 2, 3, 4)], np.ones(len(rows))])
    y, fold = rows.admit.to_numpy(float), np.arange(len(rows)) % 4
    found = {(r.loss, r.fold): r for r in A.admissions_cross_validation(spark, sf001, epochs=7).collect()}
    assert len(found) == 8
    for (loss, k), r in found.items():
        xt, yt, w = x[fold != k], y[fold != k], np.zeros(7)
        for _ in range(7):
            p = 1 / (1 + np.exp(-xt @ w))
            w = w - 0.15 / len(yt) * ((p - yt) * (p * (1 - p) if loss == "mse" else 1)) @ xt
        p, own = 1 / (1 + np.exp(-x[fold == k] @ w)), y[fold == k]
        assert (r.epochs, r.n_test, r.n_correct) == (7, len(own), ((p > 0.5) == (own == 1)).sum())
        assert r.log_loss == pytest.approx(-np.mean(own * np.log(p) + (1 - own) * np.log(1 - p)), rel=1e-9)


def test_cross_validation_of_few_rows(spark, sf001, scratch):
    table = spark.read.parquet(sf001 + "/applicants.parquet")
    table.where("gre = 500 and gpa = 3.0").limit(0).write.parquet(scratch + "/0/applicants.parquet")
    assert A.admissions_cross_validation(spark, scratch + "/0", epochs=2).count() == 0
    one = A.admissions_clean_load(spark, sf001).orderBy("applicant_id").limit(1)
    table.join(one.select("applicant_id"), "applicant_id", "left_semi").write.parquet(scratch + "/1/applicants.parquet")
    assert A.admissions_cross_validation(spark, scratch + "/1", epochs=2).count() == 0
