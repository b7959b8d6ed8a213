"""Jobs on the tape alone: cleaning, labels, and actual month x coupon CPR."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepaylens.operators.cleaning import clean_tape as clean_tape_op
from prepaylens.operators.cleaning import fixed_rate_rows, is_fixed_rate, parse_rows
from prepaylens.operators.labels import label_prepayments
from prepaylens.operators.pools import actual_pools, cpr_by_month, first_pools, pool_matrix_long
from prepaylens.session import store_table
from prepaylens.sources.tables import loan_months

# Delivered columns the labels and actual pools need.
LABEL_COLUMNS = ["LOAN_ID", "ACT_PERIOD", "ORIG_RATE", "Zero_Bal_Code", "ZB_DTE"]


def labelled_tape(tape: DataFrame, extra: tuple[str, ...] = (), strict: bool = False) -> DataFrame:
    """Distinct fixed-rate rows, typed and labelled with ``y_next``."""
    rows = parse_rows(fixed_rate_rows(tape, LABEL_COLUMNS + list(extra)))
    return label_prepayments(rows, strict=strict)


def actual_pool_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return actual_pools(labelled_tape(loan_months(spark, data_dir)))


def actual_pool_cpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual SMM, row count and CPR for every month and half-point coupon pool."""
    return actual_pool_table(spark, data_dir)


def first_pools_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten pools in month then coupon order."""
    return first_pools(actual_pool_table(spark, data_dir), 10)


def actual_cpr_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual CPR per month as the plain mean over its coupon pools."""
    return cpr_by_month(actual_pool_table(spark, data_dir), ("cpr_actual",))


def actual_cpr_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month x coupon matrix of actual CPR in long form, absent pools as NULL."""
    return pool_matrix_long(actual_pool_table(spark, data_dir), "cpr_actual")


def prepay_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event flag and next-month label of each tracked loan-month."""
    df = labelled_tape(loan_months(spark, data_dir))
    return df.select("loan_id", "act_period", "act_period_dt", "event_prepay", "y_next")


def strict_prepay_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-month labels tracking each loan only until the month before it prepays."""
    df = labelled_tape(loan_months(spark, data_dir), strict=True)
    return df.select("loan_id", "act_period", "act_period_dt", "y_next")


def clean_tape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, de-duplicated fixed-rate loan-months."""
    return clean_tape_op(loan_months(spark, data_dir))


def stage_summary(tape: DataFrame) -> DataFrame:
    """Per quarter: delivered rows, distinct fixed-rate rows, labelled rows and their label rate.

    The tape is reduced once to its distinct fixed-rate rows with their number of
    copies; all other rows collapse to one count per quarter.
    """
    frm = F.coalesce(is_fixed_rate(), F.lit(False))
    rows = tape.select("quarter", frm.alias("frm"), *[F.when(frm, F.col(c)).alias(c) for c in LABEL_COLUMNS])
    distinct = store_table(rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")), "distinct-rows")
    counts = distinct.groupBy("quarter").agg(
        F.sum("copies").alias("n_rows"), F.count_if("frm").cast("long").alias("n_frm")
    )
    labelled = label_prepayments(parse_rows(distinct.where("frm").drop("frm", "copies")))
    lab = labelled.groupBy("quarter").agg(
        F.count(F.lit(1)).alias("n_labelled"), F.avg("y_next").alias("prepay_rate")
    )
    return counts.join(lab, "quarter", "left").select(
        "quarter", "n_rows", "n_frm", F.coalesce("n_labelled", F.lit(0)).cast("long").alias("n_labelled"), "prepay_rate"
    )


def quarter_stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per delivered quarter at each cleaning stage, and the label rate."""
    return stage_summary(loan_months(spark, data_dir))


# Expected-result SQL (DuckDB, tables as views under their own names) for the jobs
# above.  The common part reads the reporting month with the same rules as the
# library: pad to six characters, take the first six, MM 01-12 and a year.
_MONTH_SQL = (
    "CASE WHEN regexp_full_match(substr(lpad({c}, 6, '0'), 1, 6), '(0[1-9]|1[0-2])[0-9]{{4}}') "
    "AND substr(lpad({c}, 6, '0'), 3, 4) <> '0000' "
    "THEN CAST(substr(lpad({c}, 6, '0'), 3, 4) AS INTEGER) * 12 "
    "+ CAST(substr(lpad({c}, 6, '0'), 1, 2) AS INTEGER) - 1 END"
)
_NUM_SQL = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST({c} AS DOUBLE) END"

LABELLED_ROWS_SQL = f"""
WITH frm AS (
  SELECT DISTINCT LOAN_ID, ACT_PERIOD, ORIG_RATE, Zero_Bal_Code, ZB_DTE, quarter
  FROM loan_months WHERE upper(PRODUCT) = 'FRM'
), typed AS (
  SELECT *, {_MONTH_SQL.format(c="ACT_PERIOD")} AS mi, {_MONTH_SQL.format(c="ZB_DTE")} AS zmi,
         {_NUM_SQL.format(c="ORIG_RATE")} AS rate
  FROM frm
), ev AS (
  SELECT *, CASE WHEN Zero_Bal_Code IN ('1', '01') AND zmi = mi THEN 1 ELSE 0 END AS event FROM typed
), lab AS (
  SELECT *,
    coalesce(lead(event) OVER (PARTITION BY LOAN_ID ORDER BY mi NULLS LAST, ACT_PERIOD NULLS LAST), 0) AS y_next,
    sum(event) OVER (PARTITION BY LOAN_ID ORDER BY mi NULLS LAST, ACT_PERIOD NULLS LAST
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM ev
), kept AS (SELECT * FROM lab WHERE cum <= 1)
"""

_POOLS_SQL = (
    LABELLED_ROWS_SQL
    + """, pools AS (
  SELECT mi, round_even(rate * 2, 0) / 2 AS coupon_bucket,
         avg(y_next) AS smm_actual, count(*) AS n_loans
  FROM kept WHERE mi IS NOT NULL AND rate IS NOT NULL GROUP BY 1, 2
), p AS (
  SELECT printf('%04d-%02d', mi // 12, mi % 12 + 1) AS year_month, CAST(coupon_bucket AS DOUBLE) AS coupon_bucket,
         CAST(smm_actual AS DOUBLE) AS smm_actual, CAST(n_loans AS BIGINT) AS n_loans,
         100 * (1 - pow(1 - smm_actual, 12)) AS cpr_actual
  FROM pools
)
"""
)

ACTUAL_POOL_CPR_SQL = _POOLS_SQL + "SELECT * FROM p"

FIRST_POOLS_SQL = _POOLS_SQL + "SELECT * FROM p ORDER BY year_month, coupon_bucket LIMIT 10"

ACTUAL_CPR_BY_MONTH_SQL = (
    _POOLS_SQL
    + "SELECT year_month, avg(cpr_actual) AS cpr_actual, CAST(count(*) AS BIGINT) AS n_pools FROM p GROUP BY 1"
)

ACTUAL_CPR_HEATMAP_SQL = (
    _POOLS_SQL
    + """SELECT m.year_month, c.coupon_bucket, p.cpr_actual
FROM (SELECT DISTINCT year_month FROM p) m CROSS JOIN (SELECT DISTINCT coupon_bucket FROM p) c
LEFT JOIN p ON p.year_month = m.year_month AND p.coupon_bucket = c.coupon_bucket"""
)

PREPAY_LABELS_SQL = (
    LABELLED_ROWS_SQL
    + """SELECT LOAN_ID AS loan_id, ACT_PERIOD AS act_period,
  CASE WHEN mi IS NOT NULL THEN make_date(mi // 12, mi % 12 + 1, 1) END AS act_period_dt,
  CAST(event AS INTEGER) AS event_prepay, CAST(y_next AS INTEGER) AS y_next FROM kept"""
)

STRICT_PREPAY_LABELS_SQL = (
    LABELLED_ROWS_SQL.replace("kept AS (SELECT * FROM lab WHERE cum <= 1)", "kept AS (SELECT * FROM lab WHERE cum = 0)")
    + """SELECT LOAN_ID AS loan_id, ACT_PERIOD AS act_period,
  CASE WHEN mi IS NOT NULL THEN make_date(mi // 12, mi % 12 + 1, 1) END AS act_period_dt,
  CAST(y_next AS INTEGER) AS y_next FROM kept"""
)

QUARTER_STAGE_SUMMARY_SQL = (
    LABELLED_ROWS_SQL
    + """, raw AS (SELECT quarter, count(*) AS n_rows FROM loan_months GROUP BY 1),
f AS (SELECT quarter, count(*) AS n_frm FROM frm GROUP BY 1),
l AS (SELECT quarter, count(*) AS n_labelled, avg(y_next) AS prepay_rate FROM kept GROUP BY 1)
SELECT raw.quarter, CAST(n_rows AS BIGINT) AS n_rows, CAST(coalesce(n_frm, 0) AS BIGINT) AS n_frm,
       CAST(coalesce(n_labelled, 0) AS BIGINT) AS n_labelled, CAST(prepay_rate AS DOUBLE) AS prepay_rate
FROM raw LEFT JOIN f USING (quarter) LEFT JOIN l USING (quarter)"""
)

CLEAN_TAPE_SQL = f"""
WITH frm AS (SELECT DISTINCT * EXCLUDE (PRODUCT) FROM loan_months WHERE upper(PRODUCT) = 'FRM'),
t AS (SELECT *, {_MONTH_SQL.format(c="ACT_PERIOD")} AS mi, {_MONTH_SQL.format(c="ZB_DTE")} AS zmi FROM frm)
SELECT LOAN_ID AS loan_id, ACT_PERIOD AS act_period,
  CASE WHEN mi IS NOT NULL THEN make_date(mi // 12, mi % 12 + 1, 1) END AS act_period_dt,
  CASE WHEN zmi IS NOT NULL THEN make_date(zmi // 12, zmi % 12 + 1, 1) END AS zb_date_dt,
  CASE WHEN mi IS NOT NULL THEN printf('%04d-%02d', mi // 12, mi % 12 + 1) END AS year_month,
  {_NUM_SQL.format(c="ORIG_RATE")} AS orig_rate, {_NUM_SQL.format(c="ORIG_UPB")} AS orig_upb,
  {_NUM_SQL.format(c="CURRENT_UPB")} AS current_upb, {_NUM_SQL.format(c="ORIG_TERM")} AS orig_term,
  {_NUM_SQL.format(c="OLTV")} AS ltv, {_NUM_SQL.format(c="DTI")} AS dti, {_NUM_SQL.format(c="CSCORE_B")} AS fico,
  CHANNEL AS channel, PURPOSE AS purpose, STATE AS state, Zero_Bal_Code AS zb_code, quarter
FROM t
"""
