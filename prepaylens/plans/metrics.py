"""Loan-level ranking, calibration and distribution jobs that need no model.

The note rate serves as a stand-in score: higher-rate loans have more reason
to refinance, so it ranks next-month prepayment without any fitting.  The same
operators score fitted models elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepaylens.functions import clip, decimal_number
from prepaylens.operators.cleaning import fixed_rate_rows
from prepaylens.operators.curves import calibration_table, pr_points, roc_auc, roc_points
from prepaylens.operators.stats import histogram, kernel_density
from prepaylens.plans.actual import LABELLED_ROWS_SQL, labelled_tape
from prepaylens.sources.tables import loan_months


def _scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept labelled rows with a numeric note rate as the score ``s``."""
    rows = labelled_tape(loan_months(spark, data_dir))
    return rows.where(F.col("orig_rate").isNotNull()).select(
        F.col("orig_rate").alias("s"), F.col("y_next").alias("y")
    )


def loan_auc_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of the note rate against next-month prepayment, ties half."""
    return roc_auc(_scored_rows(spark, data_dir), "s", "y")


def loan_roc_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the note rate against next-month prepayment, one per distinct rate."""
    return roc_points(_scored_rows(spark, data_dir), "s", "y")


def loan_pr_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points of the note rate against next-month prepayment."""
    return pr_points(_scored_rows(spark, data_dir), "s", "y")


def loan_calibration_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin calibration of note rate / 10 (limited to [0, 1]) as a probability."""
    rows = _scored_rows(spark, data_dir).withColumn("p", clip(F.col("s") / 10.0, 0.0, 1.0))
    return calibration_table(rows, "p", "y")


def _note_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = fixed_rate_rows(loan_months(spark, data_dir), ["LOAN_ID", "ACT_PERIOD", "ORIG_RATE"])
    return rows.select(decimal_number("ORIG_RATE").alias("rate")).where(F.col("rate").isNotNull())


def note_rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty-bin equal-width histogram of note rates over fixed-rate loan-months."""
    return histogram(_note_rates(spark, data_dir), "rate", 40)


def note_rate_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of note rates on a 200-point grid."""
    return kernel_density(_note_rates(spark, data_dir), "rate", 200)


# Expected-result SQL (DuckDB).
_SCORED_SQL = LABELLED_ROWS_SQL + """, sc AS (SELECT rate AS s, y_next AS y FROM kept WHERE rate IS NOT NULL),
c AS (SELECT s, count_if(y = 1) AS pos, count_if(y <> 1) AS neg FROM sc GROUP BY 1),
cum AS (SELECT *, sum(pos) OVER (ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS cp,
                  sum(neg) OVER (ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS cn FROM c),
tot AS (SELECT sum(pos) AS np, sum(neg) AS nn FROM c)
"""

LOAN_AUC_STANDIN_SQL = _SCORED_SQL + """SELECT
  CASE WHEN tot.np > 0 AND tot.nn > 0 THEN sum(neg * (cp - pos + 0.5 * pos)) / (tot.np * tot.nn) END AS auc,
  CAST(coalesce(tot.np, 0) AS BIGINT) AS n_pos, CAST(coalesce(tot.nn, 0) AS BIGINT) AS n_neg
FROM cum, tot GROUP BY tot.np, tot.nn"""

LOAN_ROC_STANDIN_SQL = _SCORED_SQL + """SELECT CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL SELECT s, CASE WHEN tot.nn > 0 THEN cn / tot.nn END, CASE WHEN tot.np > 0 THEN cp / tot.np END FROM cum, tot"""

LOAN_PR_STANDIN_SQL = _SCORED_SQL + """SELECT CAST(NULL AS DOUBLE) AS threshold, 1.0 AS precision, 0.0 AS recall
UNION ALL SELECT s, cp / (cp + cn), CASE WHEN tot.np > 0 THEN cp / tot.np END FROM cum, tot"""

LOAN_CALIBRATION_STANDIN_SQL = LABELLED_ROWS_SQL + """, sc AS (
  SELECT CASE WHEN rate / 10 < 0 THEN 0.0 WHEN rate / 10 > 1 THEN 1.0 ELSE rate / 10 END AS p, y_next AS y
  FROM kept WHERE rate IS NOT NULL)
SELECT CAST(len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9], lambda e: e < p)) AS INTEGER) AS bin,
  avg(p) AS prob_pred, avg(y) AS prob_true, CAST(count(*) AS BIGINT) AS n_rows FROM sc GROUP BY 1"""

_NOTE_RATES_SQL = """
WITH frm AS (SELECT DISTINCT LOAN_ID, ACT_PERIOD, ORIG_RATE FROM loan_months WHERE upper(PRODUCT) = 'FRM'),
v AS (SELECT CAST(ORIG_RATE AS DOUBLE) AS v FROM frm WHERE regexp_full_match(ORIG_RATE, '[+-]?[0-9]+([.][0-9]+)?')),
st AS (SELECT min(v) AS lo0, max(v) AS hi0, count(*) AS n, stddev_samp(v) AS sd FROM v),
r AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi,
             n, sd FROM st)
"""

NOTE_RATE_HISTOGRAM_SQL = _NOTE_RATES_SQL + """, b AS (
  SELECT CAST(len(list_filter(range(1, 40), lambda i: r.lo + i * ((r.hi - r.lo) / 40) <= v.v)) AS INTEGER) AS bin
  FROM v, r),
cnt AS (SELECT bin, count(*) AS n FROM b GROUP BY 1),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(0, 40) t(i))
SELECT bins.bin, r.lo + bins.bin * ((r.hi - r.lo) / 40) AS bin_lo, r.lo + (bins.bin + 1) * ((r.hi - r.lo) / 40) AS bin_hi,
  CAST(coalesce(cnt.n, 0) AS BIGINT) AS n_values
FROM bins CROSS JOIN r LEFT JOIN cnt USING (bin)"""

NOTE_RATE_DENSITY_SQL = _NOTE_RATES_SQL + """, g AS (
  SELECT CAST(i AS INTEGER) AS point,
    CASE WHEN i = 199 THEN r.hi ELSE r.lo + i * ((r.hi - r.lo) / 199) END AS x,
    r.sd * pow(r.n, -0.2) AS h, r.n AS n
  FROM range(0, 200) t(i), r WHERE r.n >= 2 AND r.sd > 0)
SELECT point, x, sum(exp(-0.5 * ((x - v.v) / h) * ((x - v.v) / h))) / (n * h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY point, x, h, n"""
