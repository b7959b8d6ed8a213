"""Isotonic calibration: the probability of an event as a function that never falls as a score rises.

The least-squares fit is found by pooling adjacent violators: neighbouring scores
are merged while a higher one has a lower mean.  The order of merging doesn't
matter, so score ranges are pooled in parallel first, and what is left of them is
pooled once more across their borders.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEP = "score_from double, score_to double, events long, n long"


def _pool(batches):
    """Steps with rising means, from steps in the order of their scores."""
    low, high, events, n = [], [], [], []
    for batch in batches:
        for a, b, e, m in zip(*(batch.column(c).to_pylist() for c in ("score_from", "score_to", "events", "n"))):
            while n and events[-1] * m >= e * n[-1]:  # whole numbers, so exactly
                a, e, m = low.pop(), e + events.pop(), m + n.pop()
                high.pop()
            low.append(a)
            high.append(b)
            events.append(e)
            n.append(m)
    columns = [pa.array(low, pa.float64()), pa.array(high, pa.float64()), pa.array(events, pa.int64()), pa.array(n, pa.int64())]
    yield pa.RecordBatch.from_arrays(columns, names=["score_from", "score_to", "events", "n"])


def isotonic_steps(df: DataFrame, score: str, label: str, ranges: int | None = None) -> DataFrame:
    """(score_from, score_to, events, n) of each step of the fit; its value is events / n.

    ``label`` is 0 or 1; rows with a null score or label are left out.  ``ranges``
    sets how many score ranges are pooled apart, by default as many as shuffles
    have partitions.  One task gets what is left of all ranges.  That is little:
    values of steps all differ, and as fractions with small denominators are
    few, k steps need at least about k ** 1.5 rows.
    """
    rows = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    counts = rows.groupBy(F.col(score).cast("double").alias("score_from")).agg(
        F.sum(F.col(label).cast("long")).alias("events"), F.count(F.lit(1)).alias("n")
    )
    counts = counts.select("score_from", F.col("score_from").alias("score_to"), "events", "n")
    split = counts.repartitionByRange(ranges, "score_from") if ranges else counts.repartitionByRange("score_from")
    pooled = split.sortWithinPartitions("score_from").mapInArrow(_pool, STEP)
    return pooled.repartition(1).sortWithinPartitions("score_from").mapInArrow(_pool, STEP)


def calibrate(df: DataFrame, score: str, steps: DataFrame, name: str = "calibrated") -> DataFrame:
    """``df`` with the fitted probability of each score.

    A score between two steps takes the lower one's value, a score below all steps
    the first one's.  A null score, or a fit without rows, gives null.
    """
    found = steps.select("score_from", (F.col("events") / F.col("n")).alias("value")).toPandas().sort_values("score_from")
    if found.empty:
        return df.withColumn(name, F.lit(None).cast("double"))
    sent = df.sparkSession.sparkContext.broadcast((found["score_from"].to_numpy(), found["value"].to_numpy()))

    @F.pandas_udf("double")
    def value(scores: pd.Series) -> pd.Series:
        starts, values = sent.value
        at = np.maximum(np.searchsorted(starts, scores.to_numpy(), "right") - 1, 0)
        return pd.Series(values[at]).where(scores.notna().to_numpy())

    return df.withColumn(name, value(F.col(score).cast("double")))
