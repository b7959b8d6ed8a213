"""From the delivered text tape to typed, de-duplicated fixed-rate loan-months.

The tape repeats whole loans and single rows.  Rows equal in (LOAN_ID,
ACT_PERIOD) are exact copies, so a ``distinct`` over any projection that keeps
those two columns equals the projection of the fully de-duplicated tape; callers
project first so only the columns they need are scanned and shuffled.  The
``distinct`` runs with map-side partial aggregation, so even a very large group
of copies collapses before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepaylens.functions import decimal_number, month_index, month_start, year_month_key
from prepaylens.sources.tables import TAPE_COLUMNS

# The tape's columns are used in lower case; these also get a plainer name.
PLAIN_NAMES = {"CSCORE_B": "fico", "OLTV": "ltv", "Zero_Bal_Code": "zb_code", "ZB_DTE": "zb_date"}
RENAME_MAP = {c: PLAIN_NAMES.get(c, c.lower()) for c in TAPE_COLUMNS if c != "quarter"}

# Columns of the clean tape that are numbers.
NUMERIC_COLUMNS = ["orig_rate", "orig_upb", "current_upb", "orig_term", "ltv", "dti", "fico"]


def harmonise_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename delivered columns to library names, ignoring absent ones."""
    mapping = RENAME_MAP if mapping is None else mapping
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def is_fixed_rate(product: str = "PRODUCT") -> F.Column:
    """Amortisation type 'FRM' in any letter case, without trimming blanks."""
    return F.upper(F.col(product)) == "FRM"


def require_columns(df: DataFrame, columns: Sequence[str], what: str = "table") -> DataFrame:
    """Return ``df`` unchanged, or raise ValueError naming the missing columns."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns {missing}")
    return df


def fixed_rate_rows(
    tape: DataFrame, columns: Sequence[str] | None = None, term: int | None = None
) -> DataFrame:
    """Distinct fixed-rate tape rows, projected to ``columns`` (delivered names).

    ``columns`` must keep LOAN_ID and ACT_PERIOD.  When the tape has no PRODUCT
    column every row is taken as fixed rate.  ``term`` optionally keeps only
    loans of that original term in months (e.g. 360 for 30-year loans).
    """
    df = tape.where(is_fixed_rate()) if "PRODUCT" in tape.columns else tape
    if term is not None:
        df = df.where(decimal_number("ORIG_TERM") == float(term))
    if columns is not None:
        missing = {"LOAN_ID", "ACT_PERIOD"} - set(columns)
        if missing:
            raise ValueError(f"projection must keep the row key, missing {sorted(missing)}")
        df = df.select(*columns)
    return df.distinct()


def crowded_loans(tape: DataFrame, share: float = 0.01) -> list[str]:
    """Loans that hold more than ``share`` of all rows, which only copies can bring about."""
    found = tape.freqItems(["LOAN_ID"], share).first()[0]  # every such loan, and others
    rows = tape.where(F.col("LOAN_ID").isin(found)).groupBy("LOAN_ID").count()
    return [r["LOAN_ID"] for r in rows.where(F.col("count") > share * tape.count()).collect()]


def distinct_by_loan(tape: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows of :func:`fixed_rate_rows` under library names, dealt out by loan.

    Windows over a loan need no further shuffle.  Tasks that read the tape hold no
    table of the rows they have met, which would spill on large files; only
    the copies of crowded loans are removed before the shuffle.
    """
    df = (tape.where(is_fixed_rate()) if "PRODUCT" in tape.columns else tape).select(*columns)
    crowded = crowded_loans(tape)
    if crowded:
        apart = F.coalesce(F.col("LOAN_ID").isin(crowded), F.lit(False))
        df = df.where(~apart).union(df.where(apart).distinct())
    return harmonise_columns(df.where(F.col("LOAN_ID").isNotNull())).repartition("loan_id").distinct()


def parse_rows(df: DataFrame) -> DataFrame:
    """Type a (de-duplicated) delivered tape.

    Renames columns, turns numbers into doubles (non-decimal text is NULL), and
    reads the reporting and zero-balance months.  Adds ``month_idx`` (reporting
    month as ``year * 12 + month - 1``), ``act_period_dt``, ``year_month``,
    ``zb_month_idx`` and ``zb_date_dt`` where their sources exist.
    """
    df = require_columns(harmonise_columns(df), ["act_period"], "the tape (ACT_PERIOD)")
    cols = set(df.columns)
    new = {c: decimal_number(c) for c in NUMERIC_COLUMNS if c in cols}
    new["month_idx"] = month_index("act_period")
    if "zb_date" in cols:
        new["zb_month_idx"] = month_index("zb_date")
    df = df.withColumns(new)
    derived = {
        "act_period_dt": month_start("month_idx"),
        "year_month": year_month_key("month_idx"),
    }
    if "zb_date" in cols:
        derived["zb_date_dt"] = month_start("zb_month_idx")
    return df.withColumns(derived)


def panel_summary(df: DataFrame, by: Sequence[str], label: str = "y_next") -> DataFrame:
    """Row count and mean label per group: a stage summary of a (labelled) table."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    if label in df.columns:
        aggs.append(F.avg(label).alias("prepay_rate"))
    return df.groupBy(*by).agg(*aggs)


def clean_tape(tape: DataFrame) -> DataFrame:
    """Typed, de-duplicated fixed-rate loan-months in the library's layout."""
    raw = [c for c in tape.columns if c != "PRODUCT"]
    df = parse_rows(fixed_rate_rows(tape, raw))
    return df.select(
        "loan_id",
        "act_period",
        "act_period_dt",
        "zb_date_dt",
        "year_month",
        "orig_rate",
        "orig_upb",
        "current_upb",
        "orig_term",
        "ltv",
        "dti",
        "fico",
        "channel",
        "purpose",
        "state",
        "zb_code",
        "quarter",
    )
