"""Pool matrices, monthly means, rates by age and monthly P&L, worked out by hand."""

import pytest

from prepaylens.operators.backtest import monthly_pnl
from prepaylens.operators.pools import cpr_by_month, pivot_pools, pool_matrix_long
from prepaylens.plans.features import age_rates


@pytest.fixture(scope="module")
def pools(spark):
    rows = [("2022-01", 3.0, 10.0, 8.0), ("2022-01", 5.5, 4.0, None), ("2022-02", 3.0, 6.0, 7.0)]
    return spark.createDataFrame(rows, "year_month string, coupon_bucket double, cpr_model double, cpr_actual double")


def test_months_by_coupons(pools):
    wide = pivot_pools(pools, "cpr_model")
    assert wide.columns == ["year_month", "c_3_0", "c_5_5"]
    assert sorted(tuple(r) for r in wide.collect()) == [("2022-01", 10.0, 4.0), ("2022-02", 6.0, None)]
    long = sorted(tuple(r) for r in pool_matrix_long(pools, "cpr_model").where("year_month = '2022-02'").collect())
    assert long == [("2022-02", 3.0, 6.0), ("2022-02", 5.5, None)]


def test_months_average_their_pools_plainly(pools):
    # A pool without a value counts as a pool but not in the mean.
    assert sorted(tuple(r) for r in cpr_by_month(pools).collect()) == [("2022-01", 7.0, 8.0, 2), ("2022-02", 6.0, 7.0, 1)]


def test_rates_by_age(spark):
    panel = spark.createDataFrame([(0, 0), (0, 1), (0, 0), (0, 0), (7, 1), (8, 0)], "age_m int, y_next int")
    assert sorted(tuple(r) for r in age_rates(panel).collect()) == [(0, 0.25, 4), (7, 1.0, 1), (8, 0.0, 1)]


def test_monthly_pnl_counts_missing_as_nothing(spark):
    rows = [("2022-01", None), ("2022-02", 1.5), ("2022-02", None), ("2022-02", -0.5), ("2022-03", -2.0)]
    trades = spark.createDataFrame(rows, "year_month string, pnl double")
    assert sorted(tuple(r) for r in monthly_pnl(trades).collect()) == [("2022-01", 0.0), ("2022-02", 1.0), ("2022-03", -2.0)]
