"""Feature jobs: market rates, per-row model features, the panel and its profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepaylens.functions import decimal_number
from prepaylens.operators.cleaning import fixed_rate_rows, parse_rows
from prepaylens.operators.features import (
    CATEGORICAL_FEATURES,
    burnout_decay,
    interactions,
    loan_history,
    ltv_balance,
    rate_incentive,
    seasoning,
)
from prepaylens.operators.labels import loan_window
from prepaylens.operators.market import attach_market_rate, rate_lookup
from prepaylens.operators.market import market_rate_fill as market_rate_fill_op
from prepaylens.operators.stats import approx_quantiles, quantile_bin_rates
from prepaylens.plans.actual import _MONTH_SQL, _NUM_SQL
from prepaylens.plans.panel import PANEL_SOURCE_COLUMNS
from prepaylens.sources.tables import loan_months, market_rates

KEYS = ["loan_id", "act_period"]


def _dated_rows(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Distinct fixed-rate rows with a valid reporting month, typed."""
    rows = parse_rows(fixed_rate_rows(loan_months(spark, data_dir), columns))
    return rows.where(F.col("month_idx").isNotNull())


def _with_rates(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    return rate_incentive(attach_market_rate(rows, rate_lookup(market_rates(spark, data_dir))))


def market_rate_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market rate (and the rate month it came from) for every tape month."""
    return market_rate_fill_op(loan_months(spark, data_dir), market_rates(spark, data_dir))


def loan_age_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan age, seasoning ramp and calendar seasonality per fixed-rate loan-month."""
    rows = _dated_rows(spark, data_dir, ["LOAN_ID", "ACT_PERIOD"])
    whole = loan_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    df = rows.withColumn("age_m", (F.col("month_idx") - F.min("month_idx").over(whole)).cast("int"))
    return seasoning(df).select(*KEYS, "age_m", "seasoning_ramp", "season_sin", "season_cos", "is_summer")


def rate_incentive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refinancing incentive, its logistic transform, rate ratio and ratio bin."""
    rows = _dated_rows(spark, data_dir, ["LOAN_ID", "ACT_PERIOD", "ORIG_RATE"])
    df = _with_rates(spark, data_dir, rows)
    return df.select(*KEYS, "refi_incentive", "refi_incentive_sigmoid", "rate_ratio", "rate_ratio_bin")


def burnout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of in-the-money months per loan, capped, and its decay factor."""
    rows = _dated_rows(spark, data_dir, ["LOAN_ID", "ACT_PERIOD", "ORIG_RATE"])
    df = burnout_decay(loan_history(_with_rates(spark, data_dir, rows)))
    return df.select(*KEYS, "burnout_months", "burnout_factor")


def ltv_balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current LTV, log original balance and LTV bin for every fixed-rate loan-month."""
    cols = ["LOAN_ID", "ACT_PERIOD", "ORIG_UPB", "CURRENT_UPB", "OLTV"]
    rows = parse_rows(fixed_rate_rows(loan_months(spark, data_dir), cols))
    return ltv_balance(rows).select(*KEYS, "current_ltv", "log_orig_upb", "ltv_bin")


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incentive times credit score, loan age and log original balance."""
    rows = _dated_rows(spark, data_dir, ["LOAN_ID", "ACT_PERIOD", "ORIG_RATE", "ORIG_UPB", "CSCORE_B"])
    df = loan_history(_with_rates(spark, data_dir, rows)).withColumn("log_orig_upb", F.log1p("orig_upb"))
    return interactions(df).select(*KEYS, "fico_x_incentive", "age_x_incentive", "upb_x_incentive")


def model_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the 28-column model panel; returns the written table.

    The panel is written once per application and input state, below the
    checkpoint folder, and shared with the jobs that profile, score or fit it.
    """
    return lazy_panel(spark, data_dir)


def lazy_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data folder's model panel (written once per application and read back)."""
    from prepaylens.plans.panel import prepared_panel

    return spark.read.parquet(prepared_panel(spark, data_dir).panel_path)


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of state, purpose and channel on the panel and the dropped reference level."""
    from prepaylens.operators.model import category_levels as levels_op

    return levels_op(lazy_panel(spark, data_dir), CATEGORICAL_FEATURES)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test split of the panel at the 0.8 quantile of reporting months."""
    from prepaylens.operators.model import split_summary

    return split_summary(lazy_panel(spark, data_dir))


def age_rates(panel: DataFrame) -> DataFrame:
    """Mean next-month label and row count per loan age in months."""
    return panel.groupBy("age_m").agg(F.avg("y_next").alias("rate"), F.count(F.lit(1)).alias("n_rows"))


def rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-month prepayment rate per loan age on the model panel."""
    return age_rates(lazy_panel(spark, data_dir))


def rate_by_ltv_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-month prepayment rate per value decile of original LTV on the panel."""
    return quantile_bin_rates(lazy_panel(spark, data_dir), "ltv", "y_next", "ltv_decile")


def rate_by_incentive_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-month prepayment rate per value decile of refinancing incentive on the panel."""
    return quantile_bin_rates(lazy_panel(spark, data_dir), "refi_incentive", "y_next", "inc_bin")


INCENTIVE_BUCKET = 0.25


def incentive_s_curve(spark: SparkSession, data_dir: str, width: float = INCENTIVE_BUCKET) -> DataFrame:
    """Actual prepayment by refinancing-incentive bucket: the prepayment S-curve.

    Panel rows are grouped into left-closed incentive buckets of ``width``
    percentage points; each bucket reports its next-month prepayment rate,
    annualised CPR, rows and events.
    """
    from prepaylens.functions import smm_to_cpr

    panel = lazy_panel(spark, data_dir)
    bucket = (F.floor(F.col("refi_incentive") / width) * width).cast("double")
    agg = panel.groupBy(bucket.alias("incentive_bucket")).agg(
        F.avg("y_next").alias("smm_actual"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("y_next").cast("long").alias("n_events"),
    )
    return agg.select("incentive_bucket", "smm_actual", smm_to_cpr("smm_actual").alias("cpr_actual"), "n_rows", "n_events")


def panel_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, minimum and maximum of each numeric model feature on the panel.

    A delivery check before fitting: one tree aggregate over the panel.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.stat import Summarizer

    from prepaylens.operators.features import NUMERIC_FEATURES

    panel = lazy_panel(spark, data_dir).select(*[F.col(c).cast("double") for c in NUMERIC_FEATURES])
    vec = VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="v", handleInvalid="keep").transform(panel)
    s = vec.select(Summarizer.metrics("count", "mean", "min", "max").summary(F.col("v")).alias("s"))
    one = s.select(
        F.col("s.count").alias("n"),
        vector_to_array("s.mean").alias("mean"),
        vector_to_array("s.min").alias("mn"),
        vector_to_array("s.max").alias("mx"),
    )
    rows = one.select("*", F.posexplode(F.array(*[F.lit(c) for c in NUMERIC_FEATURES])).alias("i", "feature"))
    has = F.col("n") > 0
    return rows.select(
        "feature",
        F.col("n").cast("long").alias("n_rows"),
        F.when(has, F.col("mean")[F.col("i")]).alias("mean"),
        F.when(has, F.col("mn")[F.col("i")]).alias("min"),
        F.when(has, F.col("mx")[F.col("i")]).alias("max"),
    )


def approx_ltv_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate decile edges of original LTV over all fixed-rate loan-months."""
    rows = fixed_rate_rows(loan_months(spark, data_dir), ["LOAN_ID", "ACT_PERIOD", "OLTV"])
    vals = rows.select(decimal_number("OLTV").alias("ltv")).where(F.col("ltv").isNotNull())
    return approx_quantiles(vals, "ltv")


# Expected-result SQL (DuckDB).  Feature rows: distinct fixed-rate rows with a valid
# month, with the as-of market rate and the row-wise features.
_FEATURE_CTE = f"""
WITH frm AS (
  SELECT DISTINCT {", ".join(PANEL_SOURCE_COLUMNS)} FROM loan_months WHERE upper(PRODUCT) = 'FRM'
), typed AS (
  SELECT *, {_MONTH_SQL.format(c="ACT_PERIOD")} AS mi, {_MONTH_SQL.format(c="ZB_DTE")} AS zmi,
    {_NUM_SQL.format(c="ORIG_RATE")} AS rate, {_NUM_SQL.format(c="ORIG_UPB")} AS upb,
    {_NUM_SQL.format(c="CURRENT_UPB")} AS cur, {_NUM_SQL.format(c="OLTV")} AS ltv,
    {_NUM_SQL.format(c="DTI")} AS dti_num, {_NUM_SQL.format(c="CSCORE_B")} AS fico
  FROM frm
), rates AS (
  SELECT CAST(substr(year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month, 6, 2) AS INTEGER) - 1 AS rmi,
         market_rate, year_month AS rate_month FROM market_rates
), months AS (SELECT DISTINCT mi FROM typed WHERE mi IS NOT NULL
), mrate AS (
  SELECT m.mi,
    coalesce((SELECT r.market_rate FROM rates r WHERE r.rmi <= m.mi ORDER BY r.rmi DESC LIMIT 1),
             (SELECT r.market_rate FROM rates r WHERE r.rmi > m.mi ORDER BY r.rmi LIMIT 1)) AS mr
  FROM months m
), base AS (
  SELECT t.*, mr,
    CASE WHEN rate - mr < -5 THEN -5.0 WHEN rate - mr > 5 THEN 5.0 ELSE rate - mr END AS ri,
    CASE WHEN rate / mr < 0.5 THEN 0.5 WHEN rate / mr > 2 THEN 2.0 ELSE rate / mr END AS rr,
    CASE WHEN Zero_Bal_Code IN ('1', '01') AND zmi = mi THEN 1 ELSE 0 END AS event
  FROM typed t JOIN mrate USING (mi)
), hist AS (
  SELECT *,
    mi - min(mi) OVER (PARTITION BY LOAN_ID) AS age_m,
    least(120, sum(CASE WHEN ri > 0.5 THEN 1 ELSE 0 END) OVER (PARTITION BY LOAN_ID ORDER BY mi, ACT_PERIOD
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS burnout_months,
    coalesce(lead(event) OVER (PARTITION BY LOAN_ID ORDER BY mi, ACT_PERIOD), 0) AS y_next,
    sum(event) OVER (PARTITION BY LOAN_ID ORDER BY mi, ACT_PERIOD
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM base
), f AS (
  SELECT *, ln(1 + upb) AS log_upb, (mi % 12) + 1 AS mon,
    CASE WHEN isnan(100 * cur / (upb / (ltv / 100))) THEN NULL
         WHEN 100 * cur / (upb / (ltv / 100)) > 200 THEN 200.0 ELSE 100 * cur / (upb / (ltv / 100)) END AS cltv
  FROM hist
), panel AS (
  SELECT * FROM f WHERE cum <= 1 AND rate IS NOT NULL AND upb IS NOT NULL AND cur IS NOT NULL AND ltv IS NOT NULL
    AND dti_num IS NOT NULL AND fico IS NOT NULL AND ltv > 0 AND ltv <= 200 AND upb > -1 AND NOT (upb = 0 AND cur = 0)
)
"""

LOAN_AGE_FEATURES_SQL = (
    _FEATURE_CTE
    + """SELECT LOAN_ID AS loan_id, ACT_PERIOD AS act_period, CAST(age_m AS INTEGER) AS age_m,
  least(age_m / 30.0, 1.0) AS seasoning_ramp, sin(2 * pi() * mon / 12) AS season_sin,
  cos(2 * pi() * mon / 12) AS season_cos, CAST(CASE WHEN mon IN (6, 7, 8) THEN 1 ELSE 0 END AS INTEGER) AS is_summer
FROM f"""
)

RATE_INCENTIVE_FEATURES_SQL = (
    _FEATURE_CTE
    + """SELECT LOAN_ID AS loan_id, ACT_PERIOD AS act_period, ri AS refi_incentive,
  1 / (1 + exp(-2 * (ri - 0.5))) AS refi_incentive_sigmoid, rr AS rate_ratio,
  CASE WHEN rr > 0 AND rr <= 0.8 THEN 1.0 WHEN rr > 0.8 AND rr <= 0.9 THEN 2.0 WHEN rr > 0.9 AND rr <= 1.0 THEN 3.0
       WHEN rr > 1.0 AND rr <= 1.1 THEN 4.0 WHEN rr > 1.1 AND rr <= 2.0 THEN 5.0 END AS rate_ratio_bin
FROM f"""
)

BURNOUT_FEATURES_SQL = (
    _FEATURE_CTE
    + """SELECT LOAN_ID AS loan_id, ACT_PERIOD AS act_period, CAST(burnout_months AS INTEGER) AS burnout_months,
  1 / (1 + burnout_months / 12.0) AS burnout_factor FROM f"""
)

INTERACTION_FEATURES_SQL = (
    _FEATURE_CTE
    + """SELECT LOAN_ID AS loan_id, ACT_PERIOD AS act_period, fico * ri AS fico_x_incentive,
  age_m * ri AS age_x_incentive, log_upb * ri AS upb_x_incentive FROM f"""
)

LTV_BALANCE_FEATURES_SQL = f"""
WITH frm AS (SELECT DISTINCT LOAN_ID, ACT_PERIOD, ORIG_UPB, CURRENT_UPB, OLTV FROM loan_months WHERE upper(PRODUCT) = 'FRM'),
t AS (SELECT *, {_NUM_SQL.format(c="ORIG_UPB")} AS upb, {_NUM_SQL.format(c="CURRENT_UPB")} AS cur,
             {_NUM_SQL.format(c="OLTV")} AS ltv FROM frm),
v AS (SELECT *, 100 * cur / (upb / (ltv / 100)) AS x FROM t)
SELECT LOAN_ID AS loan_id, ACT_PERIOD AS act_period,
  CASE WHEN isnan(x) THEN NULL WHEN x > 200 THEN 200.0 ELSE x END AS current_ltv,
  CASE WHEN upb > -1 THEN ln(1 + upb) END AS log_orig_upb,
  CASE WHEN ltv > 0 AND ltv <= 60 THEN 1.0 WHEN ltv > 60 AND ltv <= 70 THEN 2.0 WHEN ltv > 70 AND ltv <= 80 THEN 3.0
       WHEN ltv > 80 AND ltv <= 90 THEN 4.0 WHEN ltv > 90 AND ltv <= 100 THEN 5.0 WHEN ltv > 100 AND ltv <= 200 THEN 6.0
  END AS ltv_bin
FROM v
"""

MARKET_RATE_FILL_SQL = f"""
WITH months AS (
  SELECT DISTINCT {_MONTH_SQL.format(c="ACT_PERIOD")} AS mi FROM loan_months
), rates AS (
  SELECT CAST(substr(year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month, 6, 2) AS INTEGER) - 1 AS rmi,
         market_rate, year_month AS rate_month FROM market_rates
), pick AS (
  SELECT m.mi,
    coalesce((SELECT max(r.rmi) FROM rates r WHERE r.rmi <= m.mi), (SELECT min(r.rmi) FROM rates r WHERE r.rmi > m.mi)) AS rmi
  FROM months m WHERE m.mi IS NOT NULL
)
SELECT printf('%04d-%02d', p.mi // 12, p.mi % 12 + 1) AS year_month, r.market_rate, r.rate_month
FROM pick p LEFT JOIN rates r ON r.rmi = p.rmi
"""

RATE_BY_AGE_SQL = (
    _FEATURE_CTE
    + "SELECT CAST(age_m AS INTEGER) AS age_m, avg(y_next) AS rate, CAST(count(*) AS BIGINT) AS n_rows FROM panel GROUP BY 1"
)

RATE_BY_LTV_DECILE_SQL = (
    _FEATURE_CTE
    + """, e AS (SELECT list_distinct(quantile_cont(ltv, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS edges FROM panel)
SELECT CAST(len(list_filter(e.edges, lambda x: x < panel.ltv)) AS INTEGER) AS ltv_decile, avg(y_next) AS rate,
       CAST(count(*) AS BIGINT) AS n_rows
FROM panel, e GROUP BY 1"""
)

CATEGORY_LEVELS_SQL = (
    _FEATURE_CTE
    + """, lv AS (
  SELECT DISTINCT 'state' AS "column", STATE AS level FROM panel WHERE STATE IS NOT NULL
  UNION SELECT DISTINCT 'purpose', PURPOSE FROM panel WHERE PURPOSE IS NOT NULL
  UNION SELECT DISTINCT 'channel', CHANNEL FROM panel WHERE CHANNEL IS NOT NULL
)
SELECT "column", level, "column" || '_' || level AS dummy,
  level = min(level COLLATE C) OVER (PARTITION BY "column") AS is_reference FROM lv"""
)

TIME_SPLIT_SQL = (
    _FEATURE_CTE
    + """, c AS (SELECT quantile_cont(mi, 0.8) AS cut FROM panel),
s AS (SELECT CASE WHEN mi <= c.cut THEN 'train' ELSE 'test' END AS split, mi, y_next FROM panel, c),
names AS (SELECT 'train' AS split UNION ALL SELECT 'test')
SELECT names.split, CAST(count(s.mi) AS BIGINT) AS n_rows, CAST(coalesce(sum(s.y_next), 0) AS BIGINT) AS n_events,
  CASE WHEN max(s.mi) IS NOT NULL THEN make_date(max(s.mi) // 12, max(s.mi) % 12 + 1, 1) END AS last_month
FROM names LEFT JOIN s USING (split) GROUP BY names.split"""
)

# The 28-column panel in expected-result SQL, feature names as in the library.
PANEL_COLUMNS_SQL = (
    _FEATURE_CTE
    + """, pf AS (
  SELECT LOAN_ID AS loan_id, make_date(mi // 12, mi % 12 + 1, 1) AS act_period_dt,
    printf('%04d-%02d', mi // 12, mi % 12 + 1) AS year_month, rate AS orig_rate, CAST(y_next AS INTEGER) AS y_next,
    ri AS refi_incentive, 1 / (1 + exp(-2 * (ri - 0.5))) AS refi_incentive_sigmoid, rr AS rate_ratio,
    CAST(burnout_months AS INTEGER) AS burnout_months, 1 / (1 + burnout_months / 12.0) AS burnout_factor,
    CAST(age_m AS INTEGER) AS age_m, least(age_m / 30.0, 1.0) AS seasoning_ramp, ltv, cltv AS current_ltv,
    log_upb AS log_orig_upb, fico, dti_num AS dti, sin(2 * pi() * mon / 12) AS season_sin,
    cos(2 * pi() * mon / 12) AS season_cos, CAST(CASE WHEN mon IN (6, 7, 8) THEN 1 ELSE 0 END AS INTEGER) AS is_summer,
    fico * ri AS fico_x_incentive, age_m * ri AS age_x_incentive, log_upb * ri AS upb_x_incentive,
    CASE WHEN ltv > 0 AND ltv <= 60 THEN 1.0 WHEN ltv <= 70 THEN 2.0 WHEN ltv <= 80 THEN 3.0 WHEN ltv <= 90 THEN 4.0
         WHEN ltv <= 100 THEN 5.0 WHEN ltv <= 200 THEN 6.0 END AS ltv_bin,
    CASE WHEN rr > 0 AND rr <= 0.8 THEN 1.0 WHEN rr <= 0.9 THEN 2.0 WHEN rr <= 1.0 THEN 3.0 WHEN rr <= 1.1 THEN 4.0
         WHEN rr <= 2.0 THEN 5.0 END AS rate_ratio_bin,
    STATE AS state, PURPOSE AS purpose, CHANNEL AS channel
  FROM panel
)
"""
)

MODEL_PANEL_SQL = PANEL_COLUMNS_SQL + "SELECT * FROM pf"

RATE_BY_INCENTIVE_DECILE_SQL = (
    PANEL_COLUMNS_SQL
    + """, e AS (SELECT list_distinct(quantile_cont(refi_incentive, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]))
          AS edges FROM pf)
SELECT CAST(len(list_filter(e.edges, lambda x: x < pf.refi_incentive)) AS INTEGER) AS inc_bin, avg(y_next) AS rate,
       CAST(count(*) AS BIGINT) AS n_rows
FROM pf, e GROUP BY 1"""
)

INCENTIVE_S_CURVE_SQL = (
    PANEL_COLUMNS_SQL
    + """SELECT CAST(floor(refi_incentive / 0.25) * 0.25 AS DOUBLE) AS incentive_bucket, avg(y_next) AS smm_actual,
  100 * (1 - pow(1 - avg(y_next), 12)) AS cpr_actual, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(sum(y_next) AS BIGINT) AS n_events
FROM pf GROUP BY 1"""
)

_SUMMARY_FEATURES = [
    "refi_incentive", "refi_incentive_sigmoid", "rate_ratio", "burnout_months", "burnout_factor", "age_m",
    "seasoning_ramp", "ltv", "current_ltv", "log_orig_upb", "fico", "dti", "season_sin", "season_cos", "is_summer",
    "fico_x_incentive", "age_x_incentive", "upb_x_incentive", "ltv_bin", "rate_ratio_bin",
]

PANEL_FEATURE_SUMMARY_SQL = PANEL_COLUMNS_SQL + "\nUNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST(count(*) AS BIGINT) AS n_rows, avg({c}) AS mean, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM pf"
    for c in _SUMMARY_FEATURES
)
