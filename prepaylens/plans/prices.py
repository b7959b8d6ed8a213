"""Price jobs and the stand-in backtest that runs on prices alone.

The stand-in backtest sets every pool's model CPR to 0, so the signal reduces
to five times the price z-score; it exercises the trading rule end to end
without a fitted model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepaylens.operators.backtest import backtest_stats, monthly_pnl, portfolio_curves, relative_value_trades
from prepaylens.operators.prices import coupon_quotes, coupon_returns, coupon_zscores, monthly_prices
from prepaylens.sources.external import read_price_csv
from prepaylens.sources.tables import fncl_prices


def monthly_coupon_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly average TBA price per coupon from the wide daily export."""
    return monthly_prices(fncl_prices(spark, data_dir))


def _dated_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_prices(fncl_prices(spark, data_dir), drop_undated=True)


def coupon_price_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's price as a z-score within its coupon."""
    return coupon_zscores(_dated_monthly(spark, data_dir)).select("year_month", "coupon_bucket", "price", "price_z")


def coupon_price_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month price return per coupon."""
    return coupon_returns(_dated_monthly(spark, data_dir)).select(
        "year_month", "coupon_bucket", "price", "price_return"
    )


def vendor_price_quotes(spark: SparkSession, path: str) -> DataFrame:
    """One quote per day and coupon from a vendor's delimited price export."""
    return coupon_quotes(read_price_csv(spark, path))


def standin_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    pools = _dated_monthly(spark, data_dir).withColumn("cpr_model", F.lit(0.0))
    return relative_value_trades(pools)


def price_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The relative-value rule on prices with a flat stand-in model CPR of 0."""
    return standin_trades(spark, data_dir).select(
        "year_month",
        "coupon_bucket",
        "price",
        "price_z",
        "cpr_implied_market",
        "signal",
        "position",
        "price_return",
        "pnl",
        "cum_pnl",
    )


def backtest_summary_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading statistics of the stand-in backtest."""
    return backtest_stats(standin_trades(spark, data_dir))


def monthly_pnl_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly P&L of the stand-in backtest summed across coupons."""
    return monthly_pnl(standin_trades(spark, data_dir))


def portfolio_curves_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio cumulative P&L and 20-row rolling Sharpe of the stand-in backtest."""
    return portfolio_curves(standin_trades(spark, data_dir))


# Expected-result SQL (DuckDB).
_PRICES_LONG_SQL = """
WITH d AS (
  SELECT strftime(try_strptime(quote_date, '%m/%d/%Y'), '%Y-%m') AS year_month, * EXCLUDE (quote_date)
  FROM fncl_prices
), long AS (
  SELECT year_month, 2.5 AS coupon_bucket, fncl_2_5 AS price FROM d UNION ALL
  SELECT year_month, 3.0, fncl_3_0 FROM d UNION ALL SELECT year_month, 3.5, fncl_3_5 FROM d UNION ALL
  SELECT year_month, 4.0, fncl_4_0 FROM d UNION ALL SELECT year_month, 4.5, fncl_4_5 FROM d UNION ALL
  SELECT year_month, 5.0, fncl_5_0 FROM d UNION ALL SELECT year_month, 5.5, fncl_5_5 FROM d UNION ALL
  SELECT year_month, 6.0, fncl_6_0 FROM d UNION ALL SELECT year_month, 7.0, fncl_7_0 FROM d
), monthly AS (
  SELECT year_month, CAST(coupon_bucket AS DOUBLE) AS coupon_bucket, avg(price) AS price
  FROM long WHERE price IS NOT NULL GROUP BY 1, 2
)
"""

MONTHLY_COUPON_PRICES_SQL = _PRICES_LONG_SQL + "SELECT * FROM monthly"

_DATED_SQL = _PRICES_LONG_SQL + ", m AS (SELECT * FROM monthly WHERE year_month IS NOT NULL)"

COUPON_PRICE_ZSCORES_SQL = (
    _DATED_SQL
    + """SELECT year_month, coupon_bucket, price,
  CASE WHEN stddev_samp(price) OVER (PARTITION BY coupon_bucket) > 0
       THEN (price - avg(price) OVER (PARTITION BY coupon_bucket)) / stddev_samp(price) OVER (PARTITION BY coupon_bucket)
       ELSE 0.0 END AS price_z
FROM m"""
)

COUPON_PRICE_RETURNS_SQL = (
    _DATED_SQL
    + """, b AS (SELECT *, lag(price) OVER (PARTITION BY coupon_bucket ORDER BY year_month) AS before FROM m)
SELECT year_month, coupon_bucket, price,
  CASE WHEN before <> 0 THEN price / before - 1
       WHEN before = 0 AND price <> 0 THEN sign(price) * CAST('infinity' AS DOUBLE) END AS price_return
FROM b"""
)

_STANDIN_SQL = (
    _DATED_SQL
    + """, z AS (
  SELECT *, CASE WHEN stddev_samp(price) OVER (PARTITION BY coupon_bucket) > 0
       THEN (price - avg(price) OVER (PARTITION BY coupon_bucket)) / stddev_samp(price) OVER (PARTITION BY coupon_bucket)
       ELSE 0.0 END AS price_z FROM m
), s AS (
  SELECT *, 0.0 - 5 * price_z AS cpr_implied_market, 5 * price_z AS signal,
    CAST(CASE WHEN 5 * price_z < -2 THEN 1 WHEN 5 * price_z > 2 THEN -1 ELSE 0 END AS INTEGER) AS position,
    price / nullif(lag(price) OVER (PARTITION BY coupon_bucket ORDER BY year_month), 0) - 1 AS price_return
  FROM z
), t AS (
  SELECT *, lag(position) OVER (PARTITION BY coupon_bucket ORDER BY year_month) * price_return AS pnl FROM s
), tr AS (
  SELECT *, CASE WHEN pnl IS NOT NULL THEN sum(pnl) OVER (PARTITION BY coupon_bucket ORDER BY year_month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cum_pnl FROM t
)
"""
)

PRICE_SIGNAL_BACKTEST_SQL = (
    _STANDIN_SQL
    + """SELECT year_month, coupon_bucket, price, price_z, cpr_implied_market, signal, position,
  price_return, pnl, cum_pnl FROM tr"""
)

BACKTEST_SUMMARY_STANDIN_SQL = (
    _STANDIN_SQL
    + """SELECT CAST(count_if(position <> 0) AS BIGINT) AS trades, CAST(count_if(pnl > 0) AS BIGINT) AS wins,
  CASE WHEN count_if(position <> 0) > 0 THEN 100.0 * count_if(pnl > 0) / count_if(position <> 0) END AS win_pct,
  coalesce(sum(pnl), 0.0) AS total_pnl, avg(pnl) AS mean_pnl,
  CASE WHEN stddev_samp(pnl) > 0 THEN sqrt(12) * avg(pnl) / stddev_samp(pnl) ELSE 0.0 END AS sharpe
FROM tr"""
)

MONTHLY_PNL_STANDIN_SQL = _STANDIN_SQL + "SELECT year_month, sum(coalesce(pnl, 0.0)) AS pnl FROM tr GROUP BY 1"

PORTFOLIO_CURVES_STANDIN_SQL = (
    _STANDIN_SQL
    + """, o AS (SELECT year_month, coupon_bucket, coalesce(pnl, 0.0) AS pnl_filled FROM tr)
SELECT year_month, coupon_bucket, pnl_filled,
  sum(pnl_filled) OVER (ORDER BY year_month, coupon_bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pnl,
  CASE WHEN count(*) OVER w = 20 AND stddev_samp(pnl_filled) OVER w > 0
       THEN avg(pnl_filled) OVER w / stddev_samp(pnl_filled) OVER w END AS rolling_sharpe
FROM o WINDOW w AS (ORDER BY year_month, coupon_bucket ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""
)
