"""Prepayment events and next-month labels per loan.

All per-loan sequence logic shares one window: rows of a loan ordered by
reporting month (unknown months last) with the delivered period text breaking
ties.  A loan contributes at most one row per distinct reporting-period text
after de-duplication, so a window partition is bounded by the number of
reporting months, never by the size of the tape.  Operators that add columns
over this window (labels, loan age, burnout) share a single shuffle on
``loan_id`` and a single sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Zero-balance codes that mean the loan was prepaid ('1' is '01' without its zero).
PREPAID_CODES = ["1", "01"]


def loan_window() -> WindowSpec:
    return Window.partitionBy("loan_id").orderBy(
        F.col("month_idx").asc_nulls_last(), F.col("act_period").asc_nulls_last()
    )


def loan_running() -> WindowSpec:
    return loan_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def prepay_event() -> Column:
    """1 when the row reports a prepayment in its own month, else 0.

    Needs ``zb_code``, ``month_idx`` and, when the tape carries it,
    ``zb_month_idx``.
    """
    code = F.col("zb_code").isin(*PREPAID_CODES)
    return F.when(code & (F.col("zb_month_idx") == F.col("month_idx")), 1).otherwise(0)


def label_columns(rows: DataFrame) -> DataFrame:
    """Add ``event_prepay``, ``y_next`` and the running event count.

    ``y_next`` is the event flag of the loan's next row (0 on its last row).
    Rows without a loan id belong to no loan and are left out.
    """
    rows = rows.where(F.col("loan_id").isNotNull())
    if "zb_month_idx" in rows.columns:
        event = prepay_event()
    else:
        event = F.when(F.col("zb_code").isin(*PREPAID_CODES), 1).otherwise(0)
    df = rows.withColumn("event_prepay", event.cast("int"))
    return df.withColumns(
        {
            "y_next": F.lead("event_prepay", 1, 0).over(loan_window()).cast("int"),
            "_events_so_far": F.sum("event_prepay").over(loan_running()),
            "_has_next": F.lead(F.lit(1)).over(loan_window()).isNotNull(),
        }
    )


def censor(df: DataFrame, strict: bool = False, drop_last: bool = False) -> DataFrame:
    """Stop tracking loans after prepayment (needs ``label_columns``).

    By default a loan is kept up to and including its first event row and any
    later rows until a second event (running event count <= 1).  With
    ``strict=True`` only rows before the first event row are kept.  A loan's
    last row is labelled 0 although its next month is unknown; ``drop_last``
    leaves those rows out.
    """
    keep = F.col("_events_so_far") == 0 if strict else F.col("_events_so_far") <= 1
    if drop_last:
        keep = keep & F.col("_has_next")
    return df.where(keep).drop("_events_so_far", "_has_next")


def label_prepayments(rows: DataFrame, strict: bool = False, drop_last: bool = False) -> DataFrame:
    """Event flags and next-month labels, censored after prepayment."""
    return censor(label_columns(rows), strict=strict, drop_last=drop_last)
