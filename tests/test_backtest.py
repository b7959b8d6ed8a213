"""The relative-value rule on small made-up price paths."""

import pytest

from prepaylens.operators.backtest import backtest_stats, portfolio_curves, relative_value_trades
from prepaylens.operators.prices import coupon_zscores, monthly_prices, normalise_price_columns


def test_positions_returns_and_pnl(spark):
    # Price z-scores -1, 1, 0 and a mean model CPR of 12 imply CPRs of 17, 7 and 12.
    merged = spark.createDataFrame(
        [("2022-01", 5.0, 10.0, 100.0), ("2022-02", 5.0, 10.0, 102.0), ("2022-03", 5.0, 16.0, 101.0)],
        "year_month string, coupon_bucket double, cpr_model double, price double",
    )
    trades = relative_value_trades(merged).orderBy("year_month")
    rows = trades.collect()
    assert [r["cpr_implied_market"] for r in rows] == pytest.approx([17.0, 7.0, 12.0])
    assert [r["position"] for r in rows] == [1, -1, -1]
    assert rows[0]["pnl"] is None and rows[0]["cum_pnl"] is None
    assert [r["pnl"] for r in rows[1:]] == pytest.approx([0.02, 1 / 102])
    assert rows[2]["cum_pnl"] == pytest.approx(0.02 + 1 / 102)
    stats = backtest_stats(trades).first()
    assert (stats["trades"], stats["wins"]) == (3, 2) and stats["win_pct"] == pytest.approx(200 / 3)


def test_constant_and_single_prices_score_zero(spark):
    prices = spark.createDataFrame(
        [("2022-01", 3.0, 99.0), ("2022-02", 3.0, 99.0), ("2022-01", 4.0, 101.0)],
        "year_month string, coupon_bucket double, price double",
    )
    assert {r["price_z"] for r in coupon_zscores(prices).collect()} == {0.0}


def test_signal_band(spark):
    # cpr_model chosen so that signal = cpr_model - mean(cpr_model) with z = 0.
    pools = spark.createDataFrame(
        [("2022-01", 2.5, 100.0, -2.1), ("2022-01", 3.0, 100.0, -2.0), ("2022-01", 3.5, 100.0, 2.0), ("2022-01", 4.0, 100.0, 2.1)],
        "year_month string, coupon_bucket double, price double, cpr_model double",
    )
    got = {r["coupon_bucket"]: r["position"] for r in relative_value_trades(pools).collect()}
    assert got == {2.5: 1, 3.0: 0, 3.5: 0, 4.0: -1}


def test_no_trades_gives_null_win_rate(spark):
    df = spark.createDataFrame([(0, None)], "position int, pnl double")
    row = backtest_stats(df).first()
    assert row["trades"] == 0 and row["win_pct"] is None and row["total_pnl"] == 0.0 and row["sharpe"] == 0.0


def test_rolling_sharpe_needs_full_window(spark):
    nineteen = spark.createDataFrame(
        [(f"2022-{i:02d}" if i < 13 else f"2023-{i - 12:02d}", 5.0, float(i)) for i in range(1, 20)],
        "year_month string, coupon_bucket double, pnl double",
    )
    assert all(r["rolling_sharpe"] is None for r in portfolio_curves(nineteen).collect())
    flat = spark.createDataFrame([("2022-01", float(c), 1.0) for c in range(20)], "year_month string, coupon_bucket double, pnl double")
    rows = portfolio_curves(flat).collect()
    assert all(r["rolling_sharpe"] is None for r in rows)
    assert max(r["cum_pnl"] for r in rows) == 20.0


def test_vendor_headers_and_monthly_prices(spark):
    wide = spark.createDataFrame(
        [("01/03/2022", 100.0, 101.0, 5.0), ("01/04/2022", 102.0, None, 6.0), ("#N/A N/A", 1.0, 1.0, 1.0)],
        "`Date` string, `FNCL 2.5 ALL Mtge` double, `FNCL 7 ALL Mtge` double, `FNCL 6.5 ALL Mtge` double",
    )
    norm = normalise_price_columns(wide)
    assert norm.columns == ["quote_date", "fncl_2_5", "fncl_7_0", "fncl_6_5"]
    got = {(r["year_month"], r["coupon_bucket"]): r["price"] for r in monthly_prices(norm).collect()}
    assert got == {("2022-01", 2.5): 101.0, ("2022-01", 7.0): 101.0, (None, 2.5): 1.0, (None, 7.0): 1.0}
