"""Relative-value backtest on month x coupon pools with prices.

The market-implied CPR is a stylised mirror of the price z-score around the
model's mean CPR; the rule goes long a coupon whose model CPR sits well below
the implied one, short when well above, and earns next month's price return.
Every table here is pool-sized (months x coupons), so windows over coupons, or
over the whole table for portfolio curves, see a bounded number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepaylens.functions import year_month_to_index
from prepaylens.operators.prices import coupon_returns, coupon_zscores

# Band on the signal (CPR points) and the CPR points per unit of price z-score.
SIGNAL_BAND = 2.0
Z_TO_CPR = 5.0
ROLLING_WINDOW = 20


def relative_value_trades(
    merged: DataFrame, band: float = SIGNAL_BAND, z_to_cpr: float = Z_TO_CPR, lookahead: bool = True
) -> DataFrame:
    """Signals, positions, returns and P&L from pools joined to prices.

    ``merged`` needs year_month, coupon_bucket, cpr_model and price.  With
    ``lookahead=False`` the z-score and the mean model CPR use only months up
    to the current one.
    """
    df = coupon_zscores(merged, expanding=not lookahead)
    if lookahead:
        mean_cpr = F.avg("cpr_model").over(Window.partitionBy(F.lit(1)))
    else:
        upto = Window.orderBy(year_month_to_index("year_month")).rangeBetween(Window.unboundedPreceding, 0)
        mean_cpr = F.avg("cpr_model").over(upto)
    df = df.withColumn("cpr_implied_market", mean_cpr - z_to_cpr * F.col("price_z"))
    df = df.withColumn("signal", F.col("cpr_model") - F.col("cpr_implied_market"))
    df = df.withColumn(
        "position", F.when(F.col("signal") < -band, 1).when(F.col("signal") > band, -1).otherwise(0).cast("int")
    )
    df = coupon_returns(df)
    by_coupon = Window.partitionBy("coupon_bucket").orderBy("year_month")
    # No position earns nothing of an infinite return either: 0 x infinity is left out.
    earned = F.lag("position").over(by_coupon) * F.col("price_return")
    df = df.withColumn("pnl", F.nanvl(earned, F.lit(None).cast("double")))
    running = by_coupon.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("cum_pnl", F.when(F.col("pnl").isNotNull(), F.sum("pnl").over(running)))


def backtest_stats(trades: DataFrame) -> DataFrame:
    """One row: trades, wins, win %, total and mean P&L, annualised Sharpe.

    A trade is a row holding a position; a win a row with positive P&L.  Sharpe
    is ``sqrt(12) * mean / sample sd`` of P&L, 0 unless the deviation is > 0.
    """
    trades_n = F.count_if(F.col("position") != 0)
    wins = F.count_if(F.col("pnl") > 0)
    mean, sd = F.avg("pnl"), F.stddev_samp("pnl")
    one = trades.agg(
        trades_n.cast("long").alias("trades"),
        wins.cast("long").alias("wins"),
        F.coalesce(F.sum("pnl"), F.lit(0.0)).alias("total_pnl"),
        mean.alias("mean_pnl"),
        sd.alias("_sd"),
    )
    return one.select(
        "trades",
        "wins",
        F.when(F.col("trades") > 0, 100.0 * F.col("wins") / F.col("trades")).alias("win_pct"),
        "total_pnl",
        "mean_pnl",
        F.when(F.col("_sd") > 0, math.sqrt(12.0) * F.col("mean_pnl") / F.col("_sd")).otherwise(F.lit(0.0)).alias("sharpe"),
    )


def monthly_pnl(trades: DataFrame) -> DataFrame:
    """P&L per month summed over coupons, missing P&L counted as 0."""
    return trades.groupBy("year_month").agg(F.sum(F.coalesce("pnl", F.lit(0.0))).alias("pnl"))


def portfolio_curves(trades: DataFrame, window: int = ROLLING_WINDOW) -> DataFrame:
    """Zero-filled P&L, its running sum and a rolling Sharpe in (month, coupon) order.

    The rolling Sharpe is the mean over the sample deviation of the last
    ``window`` rows (not annualised); NULL until the window is full or when the
    deviation is 0.
    """
    order = Window.orderBy("year_month", "coupon_bucket")
    df = trades.withColumn("pnl_filled", F.coalesce("pnl", F.lit(0.0)))
    last_n = order.rowsBetween(-(window - 1), Window.currentRow)
    n, mean, sd = F.count(F.lit(1)).over(last_n), F.avg("pnl_filled").over(last_n), F.stddev_samp("pnl_filled").over(last_n)
    return df.select(
        "year_month",
        "coupon_bucket",
        "pnl_filled",
        F.sum("pnl_filled").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum_pnl"),
        F.when((n == window) & (sd > 0), mean / sd).alias("rolling_sharpe"),
    )


def monthly_curve_mean(curve: DataFrame, value: str) -> DataFrame:
    """Mean of ``value`` over the rows of each month (the curve drawn per month)."""
    return curve.groupBy("year_month").agg(F.avg(value).alias(value))
