"""Why pool balances fall: scheduled payments, extra payments, payoffs and other exits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepaylens.functions import clip, coupon_bucket, smm_to_cpr, year_month_key
from prepaylens.operators.cleaning import fixed_rate_rows, parse_rows
from prepaylens.operators.labels import loan_window, prepay_event

BALANCE_COLUMNS = ["LOAN_ID", "ACT_PERIOD", "ORIG_RATE", "ORIG_UPB", "ORIG_TERM", "CURRENT_UPB", "Zero_Bal_Code", "ZB_DTE"]


def level_payment(balance: Column, monthly_rate: Column, months: Column) -> Column:
    """The equal monthly payment that repays ``balance`` with interest over ``months``."""
    return F.when(monthly_rate == 0, balance / months).otherwise(
        balance * monthly_rate / (1.0 - F.pow(1.0 + monthly_rate, -months))
    )


def balance_changes(tape: DataFrame) -> DataFrame:
    """One row per loan and month that follows directly on a reported one, with the parts of its fall in balance.

    ``opening - scheduled - closing`` is prepaid when the loan prepays in that
    month, an other exit when it leaves by another code, and else curtailed (less
    than zero when a payment was missed).  Rows without a usable balance, note
    rate, original balance or term are left out.
    """
    rows = parse_rows(fixed_rate_rows(tape, BALANCE_COLUMNS)).where("loan_id IS NOT NULL AND month_idx IS NOT NULL")
    pairs = rows.withColumns(
        {
            "opening": F.lag("current_upb").over(loan_window()),
            "_months": F.col("month_idx") - F.lag("month_idx").over(loan_window()),
        }
    ).where("_months = 1 AND opening > 0 AND current_upb IS NOT NULL")
    pairs = pairs.where("orig_rate IS NOT NULL AND orig_upb IS NOT NULL AND orig_term > 0")
    rate = F.col("orig_rate") / 1200.0
    due = level_payment(F.col("orig_upb"), rate, F.col("orig_term")) - F.col("opening") * rate
    scheduled = F.when(due > F.col("opening"), F.col("opening")).otherwise(clip(due, lower=0.0))
    pairs = pairs.withColumn("scheduled", scheduled)
    rest = F.col("opening") - F.col("scheduled") - F.col("current_upb")
    kind = F.when(prepay_event() == 1, "prepaid").when(F.col("zb_code") != "", "other_exit").otherwise("curtailed")
    pairs = pairs.withColumn("_kind", kind)
    return pairs.select(
        "loan_id",
        "month_idx",
        "orig_rate",
        "opening",
        "scheduled",
        *[F.when(F.col("_kind") == k, rest).otherwise(0.0).alias(k) for k in ("curtailed", "prepaid", "other_exit")],
        F.col("current_upb").alias("closing"),
    )


def pool_rollforward(changes: DataFrame) -> DataFrame:
    """Sums of :func:`balance_changes` per month and coupon, with the CPR weighted by balance."""
    amounts = ["opening", "scheduled", "curtailed", "prepaid", "other_exit", "closing"]
    pools = changes.groupBy("month_idx", coupon_bucket("orig_rate").alias("coupon_bucket")).agg(
        F.count(F.lit(1)).alias("n_loans"), *[F.sum(a).alias(a) for a in amounts]
    )
    left = F.col("opening") - F.col("scheduled")
    smm = F.when(left != 0, (F.col("curtailed") + F.col("prepaid")) / left)
    return pools.select(year_month_key("month_idx").alias("year_month"), "coupon_bucket", "n_loans", *amounts, smm_to_cpr(smm).alias("cpr"))
