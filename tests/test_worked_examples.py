"""Jobs on tables small enough to work out by hand."""

from datetime import date

import pytest

from prepaylens.operators.model import FitResult, LinearScorer, split_summary, with_split
from prepaylens.operators.pools import cpr_scatter_range, with_cpr_error
from prepaylens.plans.actual import stage_summary
from prepaylens.plans.model import balanced_and_corrected, distribution


def test_quarter_stages(spark):
    tape = spark.createDataFrame(
        [
            ("A", "012022", "3.0", None, None, "FRM", "2022Q1"),
            ("A", "012022", "3.0", None, None, "FRM", "2022Q1"),  # a copy
            ("A", "022022", "3.0", "01", "022022", "frm", "2022Q1"),  # prepaid
            ("B", "012022", "3.0", None, None, "ARM", "2022Q1"),
            ("A", "042022", "3.0", None, None, "FRM", "2022Q2"),
            (None, "042022", "3.0", None, None, "FRM", "2022Q2"),  # belongs to no loan
            ("B", "072022", "3.0", None, None, None, "2022Q3"),
        ],
        "LOAN_ID string, ACT_PERIOD string, ORIG_RATE string, Zero_Bal_Code string, ZB_DTE string, "
        "PRODUCT string, quarter string",
    )
    assert sorted(tuple(r) for r in stage_summary(tape).collect()) == [
        ("2022Q1", 4, 2, 2, 0.5),
        ("2022Q2", 2, 2, 1, 0.0),
        ("2022Q3", 1, 0, 0, None),
    ]


def _ten_months(spark):
    rows = [(date(2021 + (m > 7), (m + 4) % 12 + 1, 1), int(m in (2, 9))) for m in range(10)]
    return spark.createDataFrame(rows, "act_period_dt date, y_next int")


def test_last_fifth_of_the_months_is_held_out(spark):
    got = {r["split"]: tuple(r)[1:] for r in split_summary(_ten_months(spark)).collect()}
    assert got == {"train": (8, 1, date(2021, 12, 1)), "test": (2, 1, date(2022, 2, 1))}


def test_split_filter_reaches_the_scan(spark, tmp_path):
    _ten_months(spark).write.parquet(str(tmp_path / "panel"))
    held_out = with_split(spark.read.parquet(str(tmp_path / "panel"))).where("NOT is_train")
    plan = held_out._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(act_period_dt,2022-01-01)" in plan


def test_scores_with_the_observed_odds(spark):
    # One event to three others: the corrected odds are a third of the balanced ones.
    fit = FitResult(LinearScorer(0.0, (("refi_incentive", 1.0, 2.0, 1.0),)), 4, 1, 3, 1)
    row = balanced_and_corrected(spark.createDataFrame([(2.0,)], "refi_incentive double"), fit).first()
    assert (row["smm_balanced"], row["smm_corrected"]) == (0.5, pytest.approx(0.25))


def test_cpr_errors_and_common_range(spark):
    pools = spark.createDataFrame(
        [("2022-01", 3.0, 10.0, 8.0), ("2022-01", 3.5, 4.0, 14.0), ("2022-02", 3.0, 6.0, 6.0)],
        "year_month string, coupon_bucket double, cpr_model double, cpr_actual double",
    )
    assert {(r["lo"], r["hi"]) for r in cpr_scatter_range(pools).collect()} == {(4.0, 14.0)}
    errors = with_cpr_error(pools)
    assert sorted(r["cpr_error"] for r in errors.collect()) == [-10.0, 0.0, 2.0]
    bars = distribution(errors, "cpr_error", bins=2).where("series = 'histogram'").orderBy("i").collect()
    assert [(r["x"], r["x_hi"], r["value"]) for r in bars] == [(-10.0, -4.0, 1.0), (-4.0, 2.0, 2.0)]
