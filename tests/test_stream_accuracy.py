"""Running accuracy of logged outputs that arrive as files."""

import datetime as dt
import re

from kestrel.streaming import scores

NOON = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def shuffled_to_find_copies(stream, capsys):
    """The columns that are dealt out by score_id."""
    stream.explain("formatted")
    columns = re.search(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(score_id", capsys.readouterr().out)[1]
    return {re.sub(r"#.*", "", c) for c in columns.split(", ")}


def test_logits_are_not_shuffled(spark, scratch, capsys):
    counts = scores.hourly_hits(scores.arriving(spark, scratch, scores.CLASS_LOG_SCHEMA, 1), 3)
    assert shuffled_to_find_copies(counts, capsys) == {"score_id", "model_id", "scored_at", "correct"}


def test_hourly_accuracy_of_odd_rows(spark, scratch):
    def row(score_id, model_id=1, label=3, logits=None, hours=0):
        at = NOON + dt.timedelta(hours=hours)
        return score_id, model_id, 7, label, logits or [0.0] * 3 + [2.0] + [1.0] * 6, at, at

    nan, inf = float("nan"), float("inf")
    first = [
        row(1),
        row(1),
        row(2, label=4),
        row(3, label=None),
        row(4, label=10),
        row(5, logits=[1.0] * 9),
        row(6, logits=[nan] + [1.0] * 9),
        row(7, logits=[-inf] + [1.0] * 9),
        row(8, logits=[None] + [1.0] * 9),
        row(9, label=0, logits=[1.0] * 10),
        row(10, model_id=None),
        (11, 1, 7, 3, None, NOON, NOON),
    ]
    later = [row(1), row(12, hours=30), row(13, hours=-40)]  # a copy of an earlier row, and a late one
    for rows in (first, later):
        spark.createDataFrame(rows, scores.CLASS_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(scratch + "/in")
        counts = scores.class_hourly_accuracy(spark, scratch + "/in", scratch + "/out")
    found = {(r.model_id, r.hour.astimezone(dt.timezone.utc)): (r.n, r.n_correct) for r in counts.collect()}
    hour = lambda h: NOON + dt.timedelta(hours=h)
    assert found == {(1, hour(0)): (3, 2), (None, hour(0)): (1, 1), (1, hour(30)): (1, 1), (1, hour(-40)): (1, 1)}
