"""Competing exits on a hand-worked table, and isotonic calibration against a plain version."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from prepaylens.operators.isotonic import calibrate, isotonic_steps
from prepaylens.operators.vintages import exits_by_age
from prepaylens.plans.model import isotonic_score_calibration, score_panel_frozen


def test_exits_of_all_kinds_and_survival_add_up(spark):
    rows = [
        ("a", "012022", None, None), ("a", "32022", "1", "032022"), ("a", "042022", "09", "042022"),  # prepaid after 2 months
        ("b", "022022", "", None), ("b", "052022", "9", "052022"),  # leaves otherwise after 3
        ("c", "032022", None, None), ("c", "052022", "01", "062022"),  # the code is for another month: still there after 2
        ("d", "012022", None, None), ("d", "052022", None, None),  # still there after 4
        ("e", "042022", "03", "042022"),  # another vintage, leaves at once
        ("f", "132022", None, None), (None, "012022", "01", "012022"),
    ]
    tape = spark.createDataFrame(rows, "LOAN_ID string, ACT_PERIOD string, Zero_Bal_Code string, ZB_DTE string")
    tape = tape.withColumn("PRODUCT", F.lit("FRM"))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in exits_by_age(tape.unionByName(tape)).collect()}
    assert len(got) == 5 * 3 + 3
    assert got["2022Q1", 1, "01"] == (4, 0, 1.0, 0.0)
    assert got["2022Q1", 2, "01"] == (4, 1, 0.75, 0.25)
    assert got["2022Q1", 3, "09"] == pytest.approx((2, 1, 0.375, 0.375))
    assert got["2022Q1", 4, "01"] == pytest.approx((1, 0, 0.375, 0.25))
    assert got["2022Q1", 4, "03"] == pytest.approx((1, 0, 0.375, 0.0))
    assert got["2022Q2", 0, "03"] == (1, 1, 0.0, 1.0)
    assert exits_by_age(tape.limit(0)).count() == 0


def plain_isotonic(pairs):
    """The fit by its definition: at each score, the highest over starts of the lowest mean over ends."""
    scores = sorted({s for s, _ in pairs})
    events = [sum(y for t, y in pairs if t == s) for s in scores]
    n = [sum(t == s for t, _ in pairs) for s in scores]
    ends = range(len(scores))
    mean = {(a, b): Fraction(sum(events[a : b + 1]), sum(n[a : b + 1])) for a in ends for b in ends if a <= b}
    return {s: float(max(min(mean[a, b] for b in ends if b >= i) for a in ends if a <= i)) for i, s in enumerate(scores)}


@pytest.mark.parametrize("ranges", [1, 3, 20])
def test_isotonic_fit_is_the_same_for_any_number_of_ranges(spark, ranges):
    draw = np.random.default_rng(2)
    scores = (draw.integers(0, 40, 500) / 40).tolist()
    pairs = [(s, int(draw.random() < 0.2 + 0.5 * s * s)) for s in scores]
    df = spark.createDataFrame([*pairs, (None, 1), (0.5, None)], "score double, y int")
    steps = isotonic_steps(df, "score", "y", ranges)
    got = calibrate(df, "score", steps).collect()
    expected = plain_isotonic(pairs)
    assert {r.score: r.calibrated for r in got} == pytest.approx(expected | {None: None})
    assert sum(r.calibrated for r in got if None not in (r.y, r.score)) == pytest.approx(sum(y for _, y in pairs))


def test_scores_outside_the_fit_and_an_empty_fit(spark):
    df = spark.createDataFrame([(0.2, 0), (0.6, 1)], "score double, y int")
    other = spark.createDataFrame([(0.1,), (0.4,), (0.9,), (None,)], "score double")
    assert [r.calibrated for r in calibrate(other, "score", isotonic_steps(df, "score", "y")).collect()] == [0.0, 0.0, 1.0, None]
    assert {r.calibrated for r in calibrate(other, "score", isotonic_steps(df.limit(0), "score", "y")).collect()} == {None}


def test_calibrated_panel_keeps_every_row(spark, sf_small):
    rows = isotonic_score_calibration(spark, sf_small).orderBy("score").collect()
    assert len(rows) == score_panel_frozen(spark, sf_small).count()
    values = [r.calibrated for r in rows]
    assert values == sorted(values) and sum(values) == pytest.approx(sum(r.y_next for r in rows))
