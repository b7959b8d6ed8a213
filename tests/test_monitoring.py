"""Balance roll-forward and servicer speeds on hand-worked tables; input drift against its definition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from prepaylens.operators.balances import balance_changes, pool_rollforward
from prepaylens.operators.cashflows import balances_to_repay, project_cashflows
from prepaylens.operators.drift import monthly_drift, training_cutoff
from prepaylens.operators.servicers import servicer_records, speed_ratios
from prepaylens.plans import monitoring
from tests.compare import assert_same_rows

CASES = [
    (monitoring.pool_balance_rollforward, monitoring.POOL_BALANCE_ROLLFORWARD_SQL),
    (monitoring.coupon_cashflow_projection, monitoring.COUPON_CASHFLOW_PROJECTION_SQL),
    (monitoring.servicer_speed_ratio, monitoring.SERVICER_SPEED_RATIO_SQL),
    (monitoring.input_drift, monitoring.INPUT_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_parts_of_a_falling_balance(spark):
    # Without interest 1,200 over 12 months is 100 a month.
    rows = [
        ("a", "012022", "0", "1200", "12", "1200", None, None),
        ("a", "22022", "0", "1200", "12", "1050", "", None),  # 50 more than due
        ("a", "032022", "0", "1200", "12", "0", "1", "032022"),  # pays off 950
        ("b", "012022", "0", "1200", "12", "600", None, None),
        ("b", "022022", "0", "1200", "12", "600", None, None),  # misses a payment
        ("b", "042022", "0", "1200", "12", "100", None, None),  # a month is missing before it
        ("c", "022022", "0", "1200", "12", "80", None, None),
        ("c", "032022", "0", "1200", "12", "0", "09", "032022"),  # owes less than a payment
        ("d", "022022", "0", "1200", "0", "80", None, None),
        ("d", "032022", "0", "1200", "0", "70", None, None),  # has no term
    ]
    names = ["LOAN_ID", "ACT_PERIOD", "ORIG_RATE", "ORIG_UPB", "ORIG_TERM", "CURRENT_UPB", "Zero_Bal_Code", "ZB_DTE"]
    tape = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)).withColumn("PRODUCT", F.lit("frm"))
    got = {r[0]: tuple(r)[1:] for r in pool_rollforward(balance_changes(tape.unionByName(tape))).collect()}
    assert set(got) == {"2022-02", "2022-03"}
    # coupon, loans, opening, scheduled, curtailed, prepaid, other exits, closing, CPR
    assert got["2022-02"] == pytest.approx((0.0, 2, 1800.0, 200.0, -50.0, 0.0, 0.0, 1650.0, 100 * (1 - (1 + 50 / 1600) ** 12)))
    assert got["2022-03"] == pytest.approx((0.0, 2, 1130.0, 180.0, 0.0, 950.0, 0.0, 0.0, 100.0))
    assert pool_rollforward(balance_changes(tape.limit(0))).count() == 0


def test_cashflows_until_the_last_loan_is_repaid(spark):
    rows = [
        ("a", "012022", "0", "4", "300", None, None),
        ("a", "22022", "0", "4", "200", None, None),  # two months left
        ("b", "022022", "0", "1", "100", None, None),  # due now
        ("c", "012022", "0", "9", "500", None, None),
        ("c", "022022", "0", "9", "0", "01", "022022"),  # one prepayment in five loan-months
        ("d", "022022", "12", "3", "1000", None, None),  # two months left at 1 % a month
        ("e", "022022", "n/a", "3", "1000", None, None),
    ]
    names = ["LOAN_ID", "ACT_PERIOD", "ORIG_RATE", "ORIG_TERM", "CURRENT_UPB", "Zero_Bal_Code", "ZB_DTE"]
    tape = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)).withColumn("PRODUCT", F.lit("FRM"))
    got = {(r[0], r[1]): tuple(r)[2:] for r in project_cashflows(balances_to_repay(tape.unionByName(tape))).collect()}
    # opening, interest, scheduled, prepaid
    assert got == {
        (0.0, 1): (300.0, 0.0, 200.0, 20.0),
        (0.0, 2): (80.0, 0.0, 80.0, 0.0),
        (12.0, 1): (1000.0, 10.0, 497.51, 0.0),
        (12.0, 2): (502.49, 5.02, 502.49, 0.0),
    }
    assert project_cashflows(balances_to_repay(tape.limit(0))).count() == 0


def record(loan, month, servicer, rate="6.0", code="", left=""):
    fields = [""] * 50
    for at, value in {1: loan, 2: month, 5: servicer, 7: rate, 34: "FRM", 43: code, 44: left}.items():
        fields[at] = value
    return ("|".join(fields),)


def test_servicers_are_compared_within_pools(spark):
    lines = [
        record("a", "012022", "Fast"), record("a", "022022", "Fast", code="01", left="022022"),
        record("b", "012022", "Slow"), record("b", "022022", "Slow"),
        record("c", "012022", "Slow", rate="3.0"),  # nobody prepays at that coupon
        record("d", "012022", "Idle", rate="3.0"),
        record("e", "012022", ""), record("f", "012022", "Slow", rate="n/a"),
    ]
    df = spark.createDataFrame(lines * 2, "line string")
    got = {r.servicer: tuple(r)[1:] for r in speed_ratios(servicer_records(df)).collect()}
    assert got == {"Fast": (2, 1, 0.5, 2.0), "Slow": (3, 0, 0.5, 0.0), "Idle": (1, 0, 0.0, None)}


@pytest.mark.parametrize("ranges", [1, 7])
def test_drift_is_the_largest_gap_of_the_distributions(spark, ranges):
    draw = np.random.default_rng(5)
    rows = [(m, float(draw.integers(0, 30)) + m, None if draw.random() < 0.2 else float(draw.random())) for m in range(6) for _ in range(40)]
    rows += [(6, None, None), (6, None, 0.5)]
    got = monthly_drift(spark.createDataFrame(rows, "month_idx int, a double, b double"), ["a", "b"], ranges).collect()
    cutoff = sorted(m for m, _, _ in rows)[int(0.8 * (len(rows) - 1))]
    assert len(got) == 14
    for r in got:
        column, month = {"a": 1, "b": 2}[r.feature], int(r.year_month[-2:]) - 1
        own = np.array([x[column] for x in rows if x[0] == month and x[column] is not None])
        train = np.array([x[column] for x in rows if x[0] <= cutoff and x[column] is not None])
        points = np.concatenate([own, train])
        expected = max((abs((own <= p).mean() - (train <= p).mean()) for p in points), default=None) if len(own) else None
        assert r.drift == (None if expected is None else pytest.approx(expected))
        assert r.n_missing == sum(x[0] == month for x in rows) - len(own)


def test_training_months_of_an_empty_table(spark):
    assert training_cutoff(spark.createDataFrame([], "month_idx int, n long")) is None
    assert monthly_drift(spark.createDataFrame([], "month_idx int, a double"), ["a"]).count() == 0
