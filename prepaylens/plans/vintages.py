"""Jobs that follow vintages: survival by age and the S-curve by origination quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepaylens.operators.market import rate_lookup
from prepaylens.operators.vintages import exits_by_age, origination_records, s_curve_by_vintage, survival_by_age
from prepaylens.plans.actual import _MONTH_SQL, _NUM_SQL
from prepaylens.sources.tables import loan_months, market_rates, tape_lines


def vintage_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each vintage's loans not yet prepaid, by age."""
    return survival_by_age(loan_months(spark, data_dir))


def competing_exits_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each vintage's loans that left by each age, by prepayment and by every other kind of exit."""
    return exits_by_age(loan_months(spark, data_dir))


def coupon_s_curve_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepayment rate per coupon, origination quarter and 25bp of refinancing incentive."""
    records = origination_records(tape_lines(spark, data_dir))
    return s_curve_by_vintage(records, rate_lookup(market_rates(spark, data_dir)))


# Expected-result SQL (DuckDB).
VINTAGE_SURVIVAL_SQL = f"""
WITH r AS (
  SELECT LOAN_ID, Zero_Bal_Code AS code, {_MONTH_SQL.format(c="ACT_PERIOD")} AS mi, {_MONTH_SQL.format(c="ZB_DTE")} AS zmi
  FROM loan_months WHERE upper(PRODUCT) = 'FRM'
), l AS (
  SELECT LOAN_ID, min(mi) AS s, max(mi) AS e, min(mi) FILTER (code IN ('1', '01') AND zmi = mi) AS p
  FROM r WHERE mi IS NOT NULL GROUP BY 1
), d AS (
  SELECT printf('%04dQ%d', s // 12, s % 12 // 3 + 1) AS vintage, coalesce(p, e) - s AS dur, p IS NOT NULL AS paid FROM l
), ages AS (SELECT vintage, unnest(range(max(dur) + 1)) AS age FROM d GROUP BY 1
), n AS (
  SELECT a.vintage, a.age, count(*) AS n_at_risk, count(*) FILTER (paid AND dur = age) AS n_prepaid
  FROM ages a JOIN d ON a.vintage = d.vintage AND d.dur >= a.age GROUP BY ALL
)
SELECT a.vintage, CAST(a.age AS INTEGER) AS age_m, a.n_at_risk, a.n_prepaid,
  product(1 - b.n_prepaid / b.n_at_risk) AS survival
FROM n a JOIN n b ON a.vintage = b.vintage AND b.age <= a.age GROUP BY ALL"""

COMPETING_EXITS_BY_VINTAGE_SQL = f"""
WITH r AS (
  SELECT LOAN_ID, lpad(Zero_Bal_Code, 2, '0') AS code, {_MONTH_SQL.format(c="ACT_PERIOD")} AS mi,
    Zero_Bal_Code <> '' AND {_MONTH_SQL.format(c="ZB_DTE")} = {_MONTH_SQL.format(c="ACT_PERIOD")} AS gone
  FROM loan_months WHERE upper(PRODUCT) = 'FRM'
), l AS (
  SELECT min(mi) AS s, coalesce(min(mi) FILTER (gone), max(mi)) - min(mi) AS dur, arg_min(code, mi) FILTER (gone) AS code
  FROM r WHERE mi IS NOT NULL GROUP BY LOAN_ID
), d AS (SELECT printf('%04dQ%d', s // 12, s % 12 // 3 + 1) AS vintage, dur, code FROM l),
ages AS (SELECT vintage, unnest(range(max(dur) + 1)) AS age FROM d GROUP BY 1),
n AS (
  SELECT a.vintage, a.age, count(*) AS risk, count(*) FILTER (code IS NOT NULL AND dur = age) AS gone
  FROM ages a JOIN d ON a.vintage = d.vintage AND d.dur >= a.age GROUP BY ALL
), v AS (
  SELECT a.vintage, a.age, a.risk, product(1 - b.gone / b.risk) AS survival
  FROM n a JOIN n b ON a.vintage = b.vintage AND b.age <= a.age GROUP BY ALL
), p AS (SELECT *, lag(survival, 1, 1) OVER (PARTITION BY vintage ORDER BY age) AS stayed FROM v),
c AS (SELECT '01' AS code UNION SELECT code FROM d WHERE code IS NOT NULL),
e AS (
  SELECT p.*, c.code, (SELECT count(*) FROM d WHERE d.vintage = p.vintage AND d.dur = p.age AND d.code = c.code) AS gone
  FROM p CROSS JOIN c
)
SELECT vintage, CAST(age AS INTEGER) AS age_m, code AS exit_code, risk AS n_at_risk, gone AS n_exits, survival,
  sum(gone / risk * stayed) OVER (PARTITION BY vintage, code ORDER BY age) AS exit_share
FROM e"""

COUPON_S_CURVE_BY_VINTAGE_SQL = f"""
WITH f AS (SELECT DISTINCT string_split(regexp_replace(line, '\\r$', ''), '|') AS f FROM tape_lines),
c AS (SELECT f[2] AS loan, f[3] AS m, f[8] AS r, f[14] AS o, f[44] AS code, f[45] AS z FROM f
      WHERE f[2] <> '' AND upper(f[35]) = 'FRM'),
t AS (SELECT *, {_MONTH_SQL.format(c="m")} AS mi, {_MONTH_SQL.format(c="o")} AS oi, {_MONTH_SQL.format(c="z")} AS zi,
      {_NUM_SQL.format(c="r")} AS rate FROM c),
e AS (SELECT *, CASE WHEN code IN ('1', '01') AND zi = mi THEN 1 ELSE 0 END AS event FROM t
      WHERE rate IS NOT NULL AND mi IS NOT NULL AND oi IS NOT NULL),
y AS (SELECT *, lead(event, 1, 0) OVER w AS y_next, sum(event) OVER w AS seen FROM e
      WINDOW w AS (PARTITION BY loan ORDER BY mi)),
q AS (SELECT CAST(left(year_month, 4) AS INTEGER) * 12 + CAST(right(year_month, 2) AS INTEGER) - 1 AS ri, market_rate
      FROM market_rates),
i AS (SELECT *, round(greatest(-5, least(5, rate - coalesce(
        (SELECT arg_max(market_rate, ri) FROM q WHERE ri <= mi), (SELECT arg_min(market_rate, ri) FROM q)))), 6) AS inc
      FROM y WHERE seen <= 1),
g AS (SELECT round_even(rate * 2, 0) / 2 AS coupon_bucket, printf('%04dQ%d', oi // 12, oi % 12 // 3 + 1) AS vintage,
      floor(inc * 4) / 4 AS incentive_from, count(*) AS n_rows, avg(y_next) AS smm FROM i GROUP BY ALL)
SELECT *, 100 * (1 - pow(1 - smm, 12)) AS cpr FROM g"""
