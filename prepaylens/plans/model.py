"""Model jobs: frozen and fitted scorers, pools, pool diagnostics and the backtest.

A model run builds the panel once, writes it below the checkpoint root (the
fit iterates over it, and a lost executor then re-reads the written panel
rather than recomputing the tape windows), fits on the training months, and
scores every panel row into pools, which are written too.  Within one Spark
application a run is remembered per data folder, since the fit is a pure function
of the input files; pool, price and backtest jobs read its written pools.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepaylens.operators.backtest import (
    backtest_stats,
    monthly_curve_mean,
    monthly_pnl,
    portfolio_curves,
    relative_value_trades,
)
from prepaylens.operators.curves import calibration_table, pr_points, roc_auc, roc_points
from prepaylens.operators.features import NUMERIC_FEATURES, drop_incomplete
from prepaylens.operators.isotonic import calibrate, isotonic_steps
from prepaylens.operators.market import rate_lookup
from prepaylens.operators.model import (
    FitResult,
    LinearScorer,
    class_weights as class_weights_op,
    design_columns,
    dummy_levels,
    fit_logit,
    numeric_columns,
    rank_weights,
    score_rows,
    scorer_from_table,
    train_moments as train_moments_op,
    with_split,
)
from prepaylens.operators.pools import cpr_scatter_range as scatter_op
from prepaylens.operators.pools import cpr_by_month as cpr_by_month_op
from prepaylens.operators.pools import model_pools, pool_matrix_long, with_cpr_error
from prepaylens.operators.prices import monthly_prices
from prepaylens.operators.scenarios import shocked_pools
from prepaylens.operators.segments import crossed_fit
from prepaylens.operators.stats import histogram, kernel_density, pearson
from prepaylens.operators.uncertainty import drawn_auc, drawn_pool_correlation, spread
from prepaylens.operators.walk_forward import walk_forward
from prepaylens.plans.features import PANEL_COLUMNS_SQL
from prepaylens.plans.panel import featured_loan_months, input_key, prepared_panel
from prepaylens.session import broadcast_if_small, scratch_path
from prepaylens.sources.tables import fncl_prices, loan_months, market_rates, scorer_weights


@dataclass(frozen=True)
class ModelRun:
    panel_path: str
    levels: dict[str, list[str]]
    fit: FitResult


_RUNS: dict[tuple, ModelRun] = {}
_POOLS: dict[str, str] = {}  # written pools by the panel they were scored from


def model_run(spark: SparkSession, data_dir: str, c: float = 1.0) -> ModelRun:
    """Panel, category levels and the class-balanced logistic fit for a data folder."""
    key = input_key(spark, data_dir) + (c,)
    if key in _RUNS:
        return _RUNS[key]
    prep = prepared_panel(spark, data_dir)
    train = with_split(spark.read.parquet(prep.panel_path)).where(F.col("is_train"))
    fit = fit_logit(train, numeric_columns(), c=c, levels=prep.levels)
    run = ModelRun(prep.panel_path, prep.levels, fit)
    _RUNS[key] = run
    return run


def _panel(spark: SparkSession, run: ModelRun) -> DataFrame:
    return spark.read.parquet(run.panel_path)


def fitted_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pools of the data folder's model run, scored once and then read as written."""
    run = model_run(spark, data_dir)
    if run.panel_path not in _POOLS:
        path = scratch_path(spark, "model_pools")
        model_pools(score_rows(_panel(spark, run), run.fit.scorer)).write.parquet(path)
        _POOLS[run.panel_path] = path
    return spark.read.parquet(_POOLS[run.panel_path])


def _frozen_scorer(spark: SparkSession, data_dir: str) -> LinearScorer:
    return scorer_from_table(scorer_weights(spark, data_dir))


def _lazy_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(prepared_panel(spark, data_dir).panel_path)


# ---------------------------------------------------------------- frozen scorer


def top_weights(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The frozen scorer's k largest standardised weights by magnitude."""
    return rank_weights(scorer_weights(spark, data_dir), k).select(
        F.col("rank").cast("int"), "feature", "weight"
    )


def score_panel_frozen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model-panel row scored with the frozen scorer weights."""
    scored = score_rows(_lazy_panel(spark, data_dir), _frozen_scorer(spark, data_dir))
    return scored.select("loan_id", "act_period_dt", "year_month", "orig_rate", "y_next", "smm_pred")


def isotonic_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model-panel row's frozen score, and the monthly prepayment probability that the panel shows at such scores."""
    rows = featured_loan_months(loan_months(spark, data_dir), market_rates(spark, data_dir))
    scored = score_rows(drop_incomplete(rows, NUMERIC_FEATURES), _frozen_scorer(spark, data_dir), "score")
    path = scratch_path(spark, "frozen_scores")  # the fit and the result read the same scores
    scored.select("loan_id", "act_period", "y_next", "score").write.parquet(path)
    scored = spark.read.parquet(path)
    return calibrate(scored, "score", isotonic_steps(scored, "score", "y_next"))


def frozen_pool_cpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and actual pool CPR from the frozen scorer."""
    scored = score_rows(_lazy_panel(spark, data_dir), _frozen_scorer(spark, data_dir))
    return model_pools(scored)


# ---------------------------------------------------------------- fit


def train_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean and population deviation of every design column."""
    prep = prepared_panel(spark, data_dir)
    train = with_split(spark.read.parquet(prep.panel_path)).where(F.col("is_train"))
    return train_moments_op(train, design_columns(prep.levels))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the training rows."""
    prep = prepared_panel(spark, data_dir)
    train = with_split(spark.read.parquet(prep.panel_path)).where(F.col("is_train"))
    return class_weights_op(train)


def prepay_logit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised coefficients of the balanced L2 logistic fit, largest magnitude first."""
    run = model_run(spark, data_dir)
    table = run.fit.scorer.table(spark)
    ranked = rank_weights(table, weight="weight")
    return ranked.select("rank", "feature", F.col("weight").alias("coefficient"))


def crossed_segment_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of all combinations of state, purpose and channel beside the model's own features."""
    prep = prepared_panel(spark, data_dir)
    train = with_split(spark.read.parquet(prep.panel_path)).where(F.col("is_train"))
    return crossed_fit(train, numeric_columns(), prep.levels)


def holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact loan-level ROC area of the fit on the held-out months."""
    run = model_run(spark, data_dir)
    test = with_split(_panel(spark, run)).where(~F.col("is_train"))
    return roc_auc(score_rows(test, run.fit.scorer), "smm_pred", "y_next")


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of every month under a fit on the months before it."""
    return walk_forward(_lazy_panel(spark, data_dir))


def rate_shock_pool_cpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool CPR of the latest month when market rates move, by the frozen scorer."""
    rates = rate_lookup(market_rates(spark, data_dir))
    return shocked_pools(_lazy_panel(spark, data_dir), rates, _frozen_scorer(spark, data_dir))


def balanced_and_corrected(panel: DataFrame, fit: FitResult) -> DataFrame:
    scored = score_rows(panel, fit.scorer, "smm_balanced")
    return score_rows(scored, fit.scorer.shifted(fit.prior_shift), "smm_corrected")


def prior_corrected_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced scores and scores with ln(n_pos / n_neg) added to the intercept."""
    run = model_run(spark, data_dir)
    scored = balanced_and_corrected(_panel(spark, run), run.fit)
    return scored.select("loan_id", "act_period_dt", "year_month", "y_next", "smm_balanced", "smm_corrected")


# ---------------------------------------------------------------- pools


def pool_cpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and actual SMM and CPR per pool from the fitted scores."""
    return fitted_pools(spark, data_dir)


def pool_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of model and actual pool CPR."""
    return pearson(fitted_pools(spark, data_dir), "cpr_model", "cpr_actual")


def accuracy_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out ROC area and pool correlation of the fitted model, and their spread when loans are drawn anew."""
    run = model_run(spark, data_dir)
    scored = score_rows(with_split(_panel(spark, run)), run.fit.scorer)
    auc = spread(holdout_auc(spark, data_dir).select("auc"), drawn_auc(scored.where(~F.col("is_train")), "smm_pred", "y_next"), "auc")
    correlation = pool_correlation(spark, data_dir).select("correlation")
    return auc.union(spread(correlation, drawn_pool_correlation(scored, "smm_pred", "y_next"), "pool_correlation"))


def event_labels(pools: DataFrame) -> DataFrame:
    return pools.select(
        "year_month",
        "coupon_bucket",
        (F.col("smm_actual") > 0).cast("int").alias("label"),
        F.col("smm_model").alias("score"),
    )


def pool_event_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pool: any-prepayment label and the model SMM as its score."""
    return event_labels(fitted_pools(spark, data_dir))


def roc_with_area(labels: DataFrame) -> DataFrame:
    """ROC points with the trapezoid area repeated on each row (pool-sized input)."""
    pts = roc_points(labels, "score", "label")
    order = Window.orderBy(F.col("threshold").desc_nulls_first())
    step = (F.col("fpr") - F.lag("fpr").over(order)) * (F.col("tpr") + F.lag("tpr").over(order)) / 2.0
    with_step = pts.withColumn("_a", step)
    return with_step.select(
        "threshold", "fpr", "tpr", F.sum("_a").over(Window.partitionBy(F.lit(1))).alias("auc")
    )


def pool_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool-level ROC points and trapezoid area of model SMM against any prepayment."""
    return roc_with_area(event_labels(fitted_pools(spark, data_dir)))


def frozen_pool_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool ROC points and trapezoid area of frozen-scorer SMM against any prepayment."""
    return roc_with_area(event_labels(frozen_pool_cpr(spark, data_dir)))


def frozen_pool_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool precision-recall points of frozen-scorer SMM against any prepayment."""
    return pr_points(event_labels(frozen_pool_cpr(spark, data_dir)), "score", "label")


def frozen_pool_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin calibration of frozen-scorer pool SMM against any prepayment."""
    return calibration_table(event_labels(frozen_pool_cpr(spark, data_dir)), "score", "label")


def pool_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool-level precision-recall points of model SMM against any prepayment."""
    return pr_points(event_labels(fitted_pools(spark, data_dir)), "score", "label")


def pool_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin calibration of pool model SMM against the any-prepayment label."""
    return calibration_table(event_labels(fitted_pools(spark, data_dir)), "score", "label")


def cpr_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and actual CPR per month, plain mean over coupon pools."""
    return cpr_by_month_op(fitted_pools(spark, data_dir))


def cpr_scatter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool CPR pairs with their joint minimum and maximum."""
    return scatter_op(fitted_pools(spark, data_dir))


def distribution(df: DataFrame, col: str, bins: int = 40, points: int = 200) -> DataFrame:
    """Histogram and kernel density of one column as one long table.

    ``series`` is 'histogram' (i = bin, x..x_hi its range, value = count) or
    'density' (i = grid point, x, value = density scaled to counts per bin
    width, as drawn over the histogram).
    """
    hist = histogram(df, col, bins)
    width_row = hist.agg(F.first(F.col("bin_hi") - F.col("bin_lo")), F.sum("n_values")).first()
    width, n = (width_row[0] or 0.0), (width_row[1] or 0)
    dens = kernel_density(df, col, points)
    return hist.select(
        F.lit("histogram").alias("series"),
        F.col("bin").alias("i"),
        F.col("bin_lo").alias("x"),
        F.col("bin_hi").alias("x_hi"),
        F.col("n_values").cast("double").alias("value"),
    ).unionByName(
        dens.select(
            F.lit("density").alias("series"),
            F.col("point").alias("i"),
            "x",
            F.lit(None).cast("double").alias("x_hi"),
            (F.col("density") * F.lit(float(n) * width)).alias("value"),
        )
    )


def cpr_error_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram and density of pool CPR error (model minus actual)."""
    return distribution(with_cpr_error(fitted_pools(spark, data_dir)), "cpr_error")


def model_cpr_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month x coupon matrices of model CPR and residual (model minus actual), long form."""
    pools = with_cpr_error(fitted_pools(spark, data_dir))
    model = pool_matrix_long(pools, "cpr_model")
    resid = pool_matrix_long(pools, "cpr_error")
    return model.join(resid, ["year_month", "coupon_bucket"], "inner")


# ---------------------------------------------------------------- backtest


def join_prices(pools: DataFrame, prices: DataFrame) -> DataFrame:
    """Inner join of pools with monthly coupon prices; unpriced pools drop out."""
    return pools.join(broadcast_if_small(prices), ["year_month", "coupon_bucket"], "inner")


def pools_with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted pools with their monthly coupon price."""
    prices = monthly_prices(fncl_prices(spark, data_dir), drop_undated=True)
    return join_prices(fitted_pools(spark, data_dir), prices)


def fitted_trades(spark: SparkSession, data_dir: str, lookahead: bool = True) -> DataFrame:
    return relative_value_trades(pools_with_prices(spark, data_dir), lookahead=lookahead)


def relative_value_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coupon and month: z-score, implied CPR, signal, position, return and P&L."""
    return fitted_trades(spark, data_dir)


def trades_no_lookahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backtest with z-scores and mean model CPR from past and current months only."""
    return fitted_trades(spark, data_dir, lookahead=False)


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades, wins, win rate, total and mean P&L and annualised Sharpe."""
    return backtest_stats(fitted_trades(spark, data_dir))


def monthly_pnl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly P&L summed across coupons."""
    return monthly_pnl(fitted_trades(spark, data_dir))


def _curve_with_month_mean(curve: DataFrame, value: str) -> DataFrame:
    means = monthly_curve_mean(curve, value).withColumnRenamed(value, f"{value}_month_mean")
    return curve.join(means, "year_month", "left")


def portfolio_cum_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio cumulative P&L in (month, coupon) order and its monthly mean."""
    curves = portfolio_curves(fitted_trades(spark, data_dir)).drop("rolling_sharpe")
    return _curve_with_month_mean(curves, "cum_pnl")


def rolling_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-row rolling Sharpe of zero-filled P&L and its monthly mean."""
    curves = portfolio_curves(fitted_trades(spark, data_dir)).drop("cum_pnl")
    return _curve_with_month_mean(curves, "rolling_sharpe")


def frozen_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The relative-value backtest on frozen-scorer pools: reproducible without a fit."""
    prices = monthly_prices(fncl_prices(spark, data_dir), drop_undated=True)
    return relative_value_trades(join_prices(frozen_pool_cpr(spark, data_dir), prices))


def frozen_relative_value_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coupon and month: signal, position, return and P&L with frozen-scorer model CPR."""
    return frozen_trades(spark, data_dir)


def frozen_backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading statistics of the frozen-scorer backtest."""
    return backtest_stats(frozen_trades(spark, data_dir))


def pnl_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram and density of zero-filled P&L."""
    trades = fitted_trades(spark, data_dir).withColumn("pnl_filled", F.coalesce("pnl", F.lit(0.0)))
    return distribution(trades, "pnl_filled")


# Expected-result SQL (DuckDB) for the frozen scorer's ranking.
TOP_WEIGHTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY abs(weight) DESC, feature COLLATE C) AS INTEGER) AS rank, feature, weight
FROM scorer_weights WHERE feature <> 'intercept'
QUALIFY rank <= 15
"""

_NUMERIC_FEATURE_NAMES = [
    "refi_incentive", "refi_incentive_sigmoid", "rate_ratio", "burnout_months", "burnout_factor", "age_m",
    "seasoning_ramp", "ltv", "current_ltv", "log_orig_upb", "fico", "dti", "season_sin", "season_cos", "is_summer",
    "fico_x_incentive", "age_x_incentive", "upb_x_incentive", "ltv_bin", "rate_ratio_bin",
]

# Frozen scorer in expected-result SQL: every weighted feature contributes
# weight * (x - center) / scale, a dummy's x being 1 on its level and 0 otherwise.
_FROZEN_SQL = (
    PANEL_COLUMNS_SQL
    + """, rows AS (SELECT row_number() OVER () AS rid, * FROM pf),
long AS (
"""
    + "\n  UNION ALL ".join(
        f"SELECT rid, '{c}' AS feature, CAST({c} AS DOUBLE) AS x FROM rows" for c in _NUMERIC_FEATURE_NAMES
    )
    + """
  UNION ALL SELECT rid, 'state_' || state, 1.0 FROM rows WHERE state IS NOT NULL
  UNION ALL SELECT rid, 'purpose_' || purpose, 1.0 FROM rows WHERE purpose IS NOT NULL
  UNION ALL SELECT rid, 'channel_' || channel, 1.0 FROM rows WHERE channel IS NOT NULL
), w AS (SELECT * FROM scorer_weights WHERE feature <> 'intercept'),
lin AS (
  SELECT r.rid, sum(w.weight * (coalesce(l.x, 0.0) - w.center) / w.scale) AS z
  FROM rows r CROSS JOIN w LEFT JOIN long l ON l.rid = r.rid AND l.feature = w.feature GROUP BY r.rid
), scored AS (
  SELECT rows.*, 1 / (1 + exp(-((SELECT coalesce(sum(weight), 0) FROM scorer_weights WHERE feature = 'intercept')
                                 + lin.z))) AS smm_pred
  FROM rows JOIN lin USING (rid)
)
"""
)

SCORE_PANEL_FROZEN_SQL = (
    _FROZEN_SQL + "SELECT loan_id, act_period_dt, year_month, orig_rate, y_next, smm_pred FROM scored"
)

FROZEN_POOL_CPR_SQL = (
    _FROZEN_SQL
    + """SELECT year_month, CAST(round_even(orig_rate * 2, 0) / 2 AS DOUBLE) AS coupon_bucket,
  avg(smm_pred) AS smm_model, avg(y_next) AS smm_actual, CAST(count(loan_id) AS BIGINT) AS n_loans,
  100 * (1 - pow(1 - avg(smm_pred), 12)) AS cpr_model, 100 * (1 - pow(1 - avg(y_next), 12)) AS cpr_actual
FROM scored GROUP BY 1, 2"""
)

_FROZEN_TRADES_SQL = (
    _FROZEN_SQL
    + """, fp AS (
  SELECT year_month, CAST(round_even(orig_rate * 2, 0) / 2 AS DOUBLE) AS coupon_bucket,
    avg(smm_pred) AS smm_model, avg(y_next) AS smm_actual, CAST(count(loan_id) AS BIGINT) AS n_loans,
    100 * (1 - pow(1 - avg(smm_pred), 12)) AS cpr_model, 100 * (1 - pow(1 - avg(y_next), 12)) AS cpr_actual
  FROM scored GROUP BY 1, 2
), d AS (
  SELECT strftime(try_strptime(quote_date, '%m/%d/%Y'), '%Y-%m') AS ym, * EXCLUDE (quote_date) FROM fncl_prices
), quotes AS (
  SELECT ym, 2.5 AS cb, fncl_2_5 AS price FROM d UNION ALL SELECT ym, 3.0, fncl_3_0 FROM d
  UNION ALL SELECT ym, 3.5, fncl_3_5 FROM d UNION ALL SELECT ym, 4.0, fncl_4_0 FROM d
  UNION ALL SELECT ym, 4.5, fncl_4_5 FROM d UNION ALL SELECT ym, 5.0, fncl_5_0 FROM d
  UNION ALL SELECT ym, 5.5, fncl_5_5 FROM d UNION ALL SELECT ym, 6.0, fncl_6_0 FROM d
  UNION ALL SELECT ym, 7.0, fncl_7_0 FROM d
), mp AS (
  SELECT ym AS year_month, CAST(cb AS DOUBLE) AS coupon_bucket, avg(price) AS price
  FROM quotes WHERE price IS NOT NULL AND ym IS NOT NULL GROUP BY 1, 2
), merged AS (SELECT fp.*, mp.price FROM fp JOIN mp USING (year_month, coupon_bucket)
), z AS (
  SELECT *, CASE WHEN stddev_samp(price) OVER (PARTITION BY coupon_bucket) > 0
    THEN (price - avg(price) OVER (PARTITION BY coupon_bucket)) / stddev_samp(price) OVER (PARTITION BY coupon_bucket)
    ELSE 0.0 END AS price_z FROM merged
), s AS (
  SELECT *, avg(cpr_model) OVER () - 5 * price_z AS cpr_implied_market,
    price / nullif(lag(price) OVER (PARTITION BY coupon_bucket ORDER BY year_month), 0) - 1 AS price_return FROM z
), s2 AS (
  SELECT *, cpr_model - cpr_implied_market AS signal,
    CAST(CASE WHEN cpr_model - cpr_implied_market < -2 THEN 1 WHEN cpr_model - cpr_implied_market > 2 THEN -1
              ELSE 0 END AS INTEGER) AS position FROM s
), t AS (SELECT *, lag(position) OVER (PARTITION BY coupon_bucket ORDER BY year_month) * price_return AS pnl FROM s2
), tr AS (
  SELECT *, CASE WHEN pnl IS NOT NULL THEN sum(pnl) OVER (PARTITION BY coupon_bucket ORDER BY year_month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cum_pnl FROM t
)
"""
)

FROZEN_RELATIVE_VALUE_TRADES_SQL = (
    _FROZEN_TRADES_SQL
    + """SELECT year_month, coupon_bucket, smm_model, smm_actual, n_loans, cpr_model, cpr_actual, price, price_z,
  cpr_implied_market, signal, position, price_return, pnl, cum_pnl FROM tr"""
)

FROZEN_BACKTEST_SUMMARY_SQL = (
    _FROZEN_TRADES_SQL
    + """SELECT CAST(count_if(position <> 0) AS BIGINT) AS trades, CAST(count_if(pnl > 0) AS BIGINT) AS wins,
  CASE WHEN count_if(position <> 0) > 0 THEN 100.0 * count_if(pnl > 0) / count_if(position <> 0) END AS win_pct,
  coalesce(sum(pnl), 0.0) AS total_pnl, avg(pnl) AS mean_pnl,
  CASE WHEN stddev_samp(pnl) > 0 THEN sqrt(12) * avg(pnl) / stddev_samp(pnl) ELSE 0.0 END AS sharpe
FROM tr"""
)

# Training rows: panel months at or before the 0.8 quantile of months.
_TRAIN_SQL = (
    PANEL_COLUMNS_SQL
    + """, cut AS (SELECT quantile_cont(year(act_period_dt) * 12 + month(act_period_dt) - 1, 0.8) AS c FROM pf),
tr AS (SELECT pf.* FROM pf, cut WHERE year(act_period_dt) * 12 + month(act_period_dt) - 1 <= cut.c)
"""
)

TRAIN_MOMENTS_SQL = (
    _TRAIN_SQL
    + """, nums AS (
"""
    + "\n  UNION ALL ".join(
        f"SELECT '{c}' AS feature, avg(CAST({c} AS DOUBLE)) AS mean, stddev_pop(CAST({c} AS DOUBLE)) AS sd FROM tr"
        for c in _NUMERIC_FEATURE_NAMES
    )
    + """
), lv AS (
  SELECT 'state' AS col, state AS level FROM pf WHERE state IS NOT NULL
  UNION SELECT 'purpose', purpose FROM pf WHERE purpose IS NOT NULL
  UNION SELECT 'channel', channel FROM pf WHERE channel IS NOT NULL
), ref AS (SELECT col, min(level COLLATE C) AS r FROM lv GROUP BY col
), dummies AS (
  SELECT lv.col || '_' || lv.level AS feature,
    CASE WHEN lv.col = 'state' THEN t.state WHEN lv.col = 'purpose' THEN t.purpose ELSE t.channel END = lv.level AS hit
  FROM lv JOIN ref ON ref.col = lv.col AND lv.level <> ref.r CROSS JOIN tr t
), dums AS (
  SELECT feature, avg(CASE WHEN hit THEN 1.0 ELSE 0.0 END) AS mean,
         stddev_pop(CASE WHEN hit THEN 1.0 ELSE 0.0 END) AS sd FROM dummies GROUP BY feature
)
SELECT feature, mean, sd, CASE WHEN sd > 0 THEN sd ELSE 1.0 END AS scale FROM (SELECT * FROM nums UNION ALL SELECT * FROM dums)"""
)

CLASS_WEIGHTS_SQL = (
    _TRAIN_SQL
    + """SELECT CAST(y_next AS INTEGER) AS y_next, CAST(count(*) AS BIGINT) AS n_rows,
  (SELECT count(*) FROM tr) / ((SELECT count(DISTINCT y_next) FROM tr) * CAST(count(*) AS DOUBLE)) AS weight
FROM tr GROUP BY y_next"""
)

FROZEN_POOL_ROC_CURVE_SQL = (
    _FROZEN_SQL
    + """, fp AS (
  SELECT CASE WHEN avg(y_next) > 0 THEN 1 ELSE 0 END AS label, avg(smm_pred) AS score
  FROM scored GROUP BY year_month, round_even(orig_rate * 2, 0) / 2
), c AS (SELECT score AS s, count_if(label = 1) AS pos, count_if(label <> 1) AS neg FROM fp GROUP BY 1
), cum AS (
  SELECT s, sum(pos) OVER (ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS cp,
            sum(neg) OVER (ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS cn FROM c
), tot AS (SELECT sum(pos) AS np, sum(neg) AS nn FROM c
), pts AS (
  SELECT CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
  UNION ALL SELECT s, CASE WHEN nn > 0 THEN cn / nn END, CASE WHEN np > 0 THEN cp / np END FROM cum, tot
), steps AS (
  SELECT *, (fpr - lag(fpr) OVER w) * (tpr + lag(tpr) OVER w) / 2 AS a FROM pts
  WINDOW w AS (ORDER BY threshold DESC NULLS FIRST)
)
SELECT threshold, fpr, tpr, sum(a) OVER () AS auc FROM steps"""
)

_FROZEN_POOL_LABELS_SQL = (
    _FROZEN_SQL
    + """, fp AS (
  SELECT CASE WHEN avg(y_next) > 0 THEN 1 ELSE 0 END AS label, avg(smm_pred) AS score
  FROM scored GROUP BY year_month, round_even(orig_rate * 2, 0) / 2
)
"""
)

FROZEN_POOL_PR_CURVE_SQL = (
    _FROZEN_POOL_LABELS_SQL
    + """, c AS (SELECT score AS s, count_if(label = 1) AS pos, count_if(label <> 1) AS neg FROM fp GROUP BY 1
), cum AS (
  SELECT s, sum(pos) OVER (ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS cp,
            sum(neg) OVER (ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS cn FROM c
), tot AS (SELECT sum(pos) AS np FROM c)
SELECT CAST(NULL AS DOUBLE) AS threshold, 1.0 AS precision, 0.0 AS recall
UNION ALL SELECT s, cp / (cp + cn), CASE WHEN np > 0 THEN cp / np END FROM cum, tot"""
)

FROZEN_POOL_CALIBRATION_SQL = (
    _FROZEN_POOL_LABELS_SQL
    + """SELECT CAST(len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9], lambda e: e < score)) AS INTEGER) AS bin,
  avg(score) AS prob_pred, avg(CAST(label AS DOUBLE)) AS prob_true, CAST(count(*) AS BIGINT) AS n_rows
FROM fp GROUP BY 1"""
)
