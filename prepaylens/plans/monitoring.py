"""Jobs that watch the portfolio and the model: balances, servicers and drifting inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepaylens.operators.balances import balance_changes, pool_rollforward
from prepaylens.operators.cashflows import balances_to_repay, project_cashflows
from prepaylens.operators.drift import model_inputs, monthly_drift
from prepaylens.operators.market import rate_lookup
from prepaylens.operators.servicers import servicer_records, speed_ratios
from prepaylens.plans.actual import _MONTH_SQL, _NUM_SQL
from prepaylens.sources.tables import loan_months, market_rates, tape_lines


def pool_balance_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pool's monthly fall in balance by its causes, and its balance-weighted CPR."""
    return pool_rollforward(balance_changes(loan_months(spark, data_dir)))


def coupon_cashflow_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest and principal to come from the loans still active, per coupon and month until the last is repaid."""
    return project_cashflows(balances_to_repay(loan_months(spark, data_dir)))


def servicer_speed_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepayments per servicer against those expected from the month and coupon of its loans."""
    return speed_ratios(servicer_records(tape_lines(spark, data_dir)))


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each month's model inputs from those of the training months."""
    return monthly_drift(model_inputs(loan_months(spark, data_dir), rate_lookup(market_rates(spark, data_dir))))


# Expected-result SQL (DuckDB).
POOL_BALANCE_ROLLFORWARD_SQL = f"""
WITH r AS (
  SELECT DISTINCT LOAN_ID, Zero_Bal_Code AS code, {_MONTH_SQL.format(c="ACT_PERIOD")} AS mi, {_MONTH_SQL.format(c="ZB_DTE")} AS zi,
    {_NUM_SQL.format(c="ORIG_RATE")} AS rate, {_NUM_SQL.format(c="ORIG_UPB")} AS upb, {_NUM_SQL.format(c="ORIG_TERM")} AS term,
    {_NUM_SQL.format(c="CURRENT_UPB")} AS bal
  FROM loan_months WHERE upper(PRODUCT) = 'FRM'
), p AS (
  SELECT b.*, a.bal AS opening, b.bal AS closing, greatest(0, least(a.bal,
    CASE WHEN b.rate = 0 THEN b.upb / b.term ELSE b.upb * b.rate / 1200 / (1 - pow(1 + b.rate / 1200, -b.term)) END
    - a.bal * b.rate / 1200)) AS scheduled
  FROM r a JOIN r b ON a.LOAN_ID = b.LOAN_ID AND b.mi = a.mi + 1
  WHERE a.bal > 0 AND b.bal IS NOT NULL AND b.rate IS NOT NULL AND b.upb IS NOT NULL AND b.term > 0
), k AS (
  SELECT *, opening - scheduled - closing AS rest, CASE WHEN code IN ('1', '01') AND zi = mi THEN 'p' WHEN code <> '' THEN 'o' ELSE 'c' END AS kind
  FROM p
), s AS (
  SELECT printf('%04d-%02d', mi // 12, mi % 12 + 1) AS year_month, round_even(rate * 2, 0) / 2 AS coupon_bucket, count(*) AS n_loans,
    sum(opening) AS opening, sum(scheduled) AS scheduled, coalesce(sum(rest) FILTER (kind = 'c'), 0) AS curtailed,
    coalesce(sum(rest) FILTER (kind = 'p'), 0) AS prepaid, coalesce(sum(rest) FILTER (kind = 'o'), 0) AS other_exit, sum(closing) AS closing
  FROM k GROUP BY ALL
)
SELECT *, CASE WHEN opening <> scheduled THEN 100 * (1 - pow(1 - (curtailed + prepaid) / (opening - scheduled), 12)) END AS cpr FROM s"""

# Follows each loan month by month.
COUPON_CASHFLOW_PROJECTION_SQL = f"""
WITH RECURSIVE r AS (
  SELECT DISTINCT LOAN_ID, Zero_Bal_Code AS code, {_MONTH_SQL.format(c="ACT_PERIOD")} AS mi, {_MONTH_SQL.format(c="ZB_DTE")} AS zi,
    {_NUM_SQL.format(c="ORIG_RATE")} AS rate, {_NUM_SQL.format(c="ORIG_TERM")} AS term, {_NUM_SQL.format(c="CURRENT_UPB")} AS bal
  FROM loan_months WHERE upper(PRODUCT) = 'FRM'
), v AS (
  SELECT *, round_even(rate * 2, 0) / 2 AS coupon, min(mi) OVER (PARTITION BY LOAN_ID) AS first_mi, max(mi) OVER () AS last_mi
  FROM r WHERE mi IS NOT NULL AND rate IS NOT NULL AND term > 0
), s AS (
  SELECT coupon, count(DISTINCT LOAN_ID) FILTER (code IN ('1', '01') AND zi = mi) / count(*) AS smm FROM v GROUP BY 1
), f AS (
  SELECT coupon, smm, rate / 1200 AS i, 1 AS month_no, CAST(greatest(term - 1 - (mi - first_mi), 1) AS INTEGER) AS to_go, bal AS opening
  FROM v JOIN s USING (coupon) WHERE mi = last_mi AND bal > 0
  UNION ALL
  SELECT coupon, smm, i, month_no + 1, to_go - 1,
    (opening - CASE WHEN i = 0 THEN opening / to_go ELSE opening * i / (1 - pow(1 + i, -to_go)) - opening * i END) * (1 - smm)
  FROM f WHERE to_go > 1
), p AS (
  SELECT *, CASE WHEN i = 0 THEN opening / to_go ELSE opening * i / (1 - pow(1 + i, -to_go)) - opening * i END AS scheduled FROM f
)
SELECT coupon AS coupon_bucket, month_no, round(sum(opening), 2) AS opening, round(sum(opening * i), 2) AS interest,
  round(sum(scheduled), 2) AS scheduled, round(sum(smm * (opening - scheduled)), 2) AS prepaid
FROM p GROUP BY ALL"""

SERVICER_SPEED_RATIO_SQL = f"""
WITH f AS (SELECT DISTINCT string_split(regexp_replace(line, '\\r$', ''), '|') AS f FROM tape_lines),
c AS (SELECT f[2] AS loan, f[3] AS m, f[6] AS servicer, f[8] AS r, f[44] AS code, f[45] AS z FROM f
      WHERE f[2] <> '' AND f[6] <> '' AND upper(f[35]) = 'FRM'),
t AS (SELECT *, {_MONTH_SQL.format(c="m")} AS mi, {_MONTH_SQL.format(c="z")} AS zi, {_NUM_SQL.format(c="r")} AS rate FROM c),
e AS (SELECT *, CASE WHEN code IN ('1', '01') AND zi = mi THEN 1 ELSE 0 END AS event FROM t WHERE rate IS NOT NULL AND mi IS NOT NULL),
y AS (SELECT *, lead(event, 1, 0) OVER w AS y_next, sum(event) OVER w AS seen FROM e WINDOW w AS (PARTITION BY loan ORDER BY mi)),
p AS (SELECT *, avg(y_next) OVER (PARTITION BY mi, round_even(rate * 2, 0)) AS speed FROM y WHERE seen <= 1)
SELECT servicer, count(*) AS n_rows, CAST(sum(y_next) AS BIGINT) AS n_prepaid, sum(speed) AS expected,
  CASE WHEN sum(speed) <> 0 THEN sum(y_next) / sum(speed) END AS ratio
FROM p GROUP BY 1"""

INPUT_DRIFT_SQL = f"""
WITH r AS (
  SELECT DISTINCT LOAN_ID, ACT_PERIOD, ORIG_RATE, ORIG_UPB, CURRENT_UPB, OLTV, DTI, CSCORE_B FROM loan_months WHERE upper(PRODUCT) = 'FRM'
), t AS (
  SELECT *, {_MONTH_SQL.format(c="ACT_PERIOD")} AS mi, {_NUM_SQL.format(c="ORIG_RATE")} AS rate FROM r WHERE {_MONTH_SQL.format(c="ACT_PERIOD")} IS NOT NULL
), c AS (
  SELECT mi AS cutoff FROM (SELECT mi, row_number() OVER (ORDER BY mi) - 1 AS pos, count(*) OVER () AS n FROM t) WHERE pos = 4 * (n - 1) // 5
), q AS (
  SELECT CAST(left(year_month, 4) AS INTEGER) * 12 + CAST(right(year_month, 2) AS INTEGER) - 1 AS ri, market_rate FROM market_rates
), k AS (
  SELECT mi, coalesce((SELECT arg_max(market_rate, ri) FROM q WHERE ri <= mi), (SELECT arg_min(market_rate, ri) FROM q)) AS market
  FROM (SELECT DISTINCT mi FROM t)
), l AS (
  SELECT mi, unnest([
    {{'feature': 'orig_rate', 'x': rate}}, {{'feature': 'orig_upb', 'x': {_NUM_SQL.format(c="ORIG_UPB")}}},
    {{'feature': 'current_upb', 'x': {_NUM_SQL.format(c="CURRENT_UPB")}}}, {{'feature': 'ltv', 'x': {_NUM_SQL.format(c="OLTV")}}},
    {{'feature': 'dti', 'x': {_NUM_SQL.format(c="DTI")}}}, {{'feature': 'fico', 'x': {_NUM_SQL.format(c="CSCORE_B")}}},
    {{'feature': 'refi_incentive', 'x': CASE WHEN rate IS NOT NULL AND market IS NOT NULL
      THEN round(greatest(-5, least(5, rate - market)), 6) END}}
  ], recursive := true) FROM t JOIN k USING (mi)
), months AS (
  SELECT feature, mi, count(*) AS n_rows, count(*) - count(x) AS n_missing FROM l GROUP BY ALL
), g AS (SELECT feature, mi, x, count(*) AS n FROM l WHERE x IS NOT NULL GROUP BY ALL
), h AS (SELECT feature, x, coalesce(sum(n) FILTER (mi <= cutoff), 0) AS n FROM g, c GROUP BY ALL
), train AS (
  SELECT feature, x, sum(n) OVER (PARTITION BY feature ORDER BY x) / nullif(sum(n) OVER (PARTITION BY feature), 0) AS share FROM h
), own AS (
  SELECT m.feature, m.mi, t.x, t.share, sum(coalesce(g.n, 0)) OVER (PARTITION BY m.feature, m.mi ORDER BY t.x)
    / nullif(m.n_rows - m.n_missing, 0) AS own_share
  FROM months m JOIN train t USING (feature) LEFT JOIN g ON g.feature = m.feature AND g.mi = m.mi AND g.x = t.x
), d AS (SELECT feature, mi, max(abs(own_share - share)) AS drift FROM own GROUP BY ALL)
SELECT feature, printf('%04d-%02d', mi // 12, mi % 12 + 1) AS year_month, n_rows, n_missing, drift
FROM months LEFT JOIN d USING (feature, mi)"""
