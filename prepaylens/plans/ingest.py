"""Ingest and loading jobs: raw text to the quarter-partitioned tape, quarter
selection, and the seeded per-quarter sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepaylens.plans.actual import _MONTH_SQL
from prepaylens.session import scratch_path
from prepaylens.sources.sampling import sample_per_group
from prepaylens.sources.tables import loan_months, tape_lines
from prepaylens.sources.tape import DEFAULT_QUARTERS, ingest_lines, load_quarters as load_quarters_op
from prepaylens.sources.tape import origination_fields, quarantine_lines


def ingest_raw_tape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw quarterly tape lines and write them as a quarter-partitioned tape."""
    out = scratch_path(spark, "tape")
    return ingest_lines(tape_lines(spark, data_dir), out)


def tape_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the raw tape that can't be used, each with its reason; the usable ones are written as a tape."""
    return quarantine_lines(tape_lines(spark, data_dir), scratch_path(spark, "tape"), scratch_path(spark, "quarantine"))


def loan_origination_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origination, first-payment and maturity months and the true age of each loan-month of the raw tape."""
    return origination_fields(tape_lines(spark, data_dir))


def load_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the eight 2022-2023 quarters, repeats kept."""
    return load_quarters_op(loan_months(spark, data_dir), DEFAULT_QUARTERS)


def sample_tape(spark: SparkSession, data_dir: str, fraction: float = 0.03, seed: int = 42) -> DataFrame:
    """A seeded three-percent row sample of each quarter, without replacement."""
    return sample_per_group(loan_months(spark, data_dir), "quarter", fraction, seed)


# Expected-result SQL (DuckDB): the same parse of raw lines.
_FIELD = (
    "CASE WHEN len(f) > {p} AND f[{q}] NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') "
    "THEN f[{q}] END AS {name}"
)
_POSITIONS = [
    ("LOAN_ID", 1), ("ACT_PERIOD", 2), ("CHANNEL", 3), ("ORIG_RATE", 7), ("ORIG_UPB", 9), ("CURRENT_UPB", 11),
    ("ORIG_TERM", 12), ("OLTV", 19), ("DTI", 22), ("CSCORE_B", 23), ("PURPOSE", 26), ("STATE", 30),
    ("PRODUCT", 34), ("Zero_Bal_Code", 43), ("ZB_DTE", 44),
]

INGEST_RAW_TAPE_SQL = (
    "WITH l AS (SELECT regexp_replace(line, '\\r$', '') AS t, regexp_replace(file_name, '\\.csv$', '') AS quarter "
    "FROM tape_lines WHERE line <> ''), "
    "s AS (SELECT string_split(t, '|') AS f, quarter FROM l) SELECT "
    + ", ".join(_FIELD.format(p=p, q=p + 1, name=n) for n, p in _POSITIONS)
    + ", quarter FROM s"
)

LOAD_QUARTERS_SQL = """SELECT * FROM loan_months WHERE quarter IN
('2022Q1', '2022Q2', '2022Q3', '2022Q4', '2023Q1', '2023Q2', '2023Q3', '2023Q4')"""

TAPE_LINE_QUARANTINE_SQL = f"""
WITH t AS (SELECT *, regexp_replace(line, '\\r$', '') AS text FROM tape_lines),
f AS (SELECT *, string_split(text, '|') AS f FROM t),
r AS (SELECT *, CASE WHEN text = '' THEN 'blank' WHEN len(f) < 45 THEN 'short'
    WHEN f[2] IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN 'no_loan'
    WHEN ({_MONTH_SQL.format(c="f[3]")}) IS NULL THEN 'bad_month'
    WHEN row_number() OVER (PARTITION BY file_name, text ORDER BY line_no) > 1 THEN 'repeat' END AS reason FROM f)
SELECT line_no, file_name, reason, line FROM r WHERE reason IS NOT NULL"""
