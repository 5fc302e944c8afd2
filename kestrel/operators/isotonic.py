"""Calibrated probabilities: the rising step function closest to the labels of each group.

Neighbouring probabilities are pooled while the share of positives does not
rise.  Pooling ranges of a group first and their results afterwards gives the
same steps as pooling the group at once, so a group with a large share of all
scores is worked on by many tasks.  What is left of it for the last one grows
at most with the two-thirds power of its scores, as steps of counts that rise
can't all be short.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import ship_package

STEP_COLUMNS = ["run_id", "prob_from", "prob_to", "n", "n_pos"]
STEPS = "run_id long, level int, prob_from double, prob_to double, n long, n_pos long"


def pooled_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The steps of each run, numbered from 1, from rows in order of run and probability.

    Counts are multiplied as Python's whole numbers, which don't overflow.
    """
    run, steps = None, []

    def finished() -> list[tuple]:
        return [(run, level, *step) for level, step in enumerate(steps, 1)]

    for batch in batches:
        done = []
        for row_run, low, high, n, n_pos in zip(*(batch[c].tolist() for c in STEP_COLUMNS)):
            if row_run != run:
                done += finished()
                run, steps = row_run, []
            while steps and steps[-1][3] * n >= n_pos * steps[-1][2]:
                low, _, n_before, pos_before = steps.pop()
                n, n_pos = n + n_before, n_pos + pos_before
            steps.append((low, high, n, n_pos))
        if done:
            yield _frame(done)
    if steps:
        yield _frame(finished())


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["run_id", "level", *STEP_COLUMNS[1:]])


def calibration_steps(counts: DataFrame, ranges: int | None = None) -> DataFrame:
    """Per run its steps: their number, first and last probability, scores, and positives among them.

    ``counts`` has one row per run_id and prob with the columns n and n_pos.
    Without ``ranges`` Spark chooses their number by the size of the table.
    """
    ship_package(counts.sparkSession)
    rows = counts.select("run_id", F.col("prob").alias("prob_from"), F.col("prob").alias("prob_to"), "n", "n_pos")
    order = ["run_id", "prob_from"]
    parts = rows.repartitionByRange(*([ranges] if ranges else []), *order).sortWithinPartitions(*order).mapInPandas(pooled_steps, STEPS)
    return parts.repartition("run_id").sortWithinPartitions(*order).mapInPandas(pooled_steps, STEPS)
