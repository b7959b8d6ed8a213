"""Future interest and principal of the loans still active, per coupon.

Every amount of a loan's schedule is proportional to its balance today, and the
factor depends on note rate, remaining months and prepayment speed alone.  So
loans are first summed by rate and remaining months, and only those few sums are
spread over the months to come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepaylens.functions import coupon_bucket
from prepaylens.operators.cleaning import fixed_rate_rows, parse_rows
from prepaylens.operators.labels import prepay_event
from prepaylens.session import store_table

CASHFLOW_COLUMNS = ["LOAN_ID", "ACT_PERIOD", "ORIG_RATE", "ORIG_TERM", "CURRENT_UPB", "Zero_Bal_Code", "ZB_DTE"]


def balances_to_repay(tape: DataFrame) -> DataFrame:
    """Loan-months summed by month, coupon, note rate and months left to repay.

    ``n_prepaid`` counts a loan once per coupon.  ``balance`` sums positive
    balances and is NULL without any.  A loan past its term has one month left.
    Rows without a valid month, note rate or term are left out.
    """
    rows = parse_rows(fixed_rate_rows(tape, CASHFLOW_COLUMNS)).withColumns(
        {"coupon_bucket": coupon_bucket("orig_rate"), "event": prepay_event()}
    )
    rows = rows.where("loan_id IS NOT NULL AND month_idx IS NOT NULL AND orig_rate IS NOT NULL AND orig_term > 0")
    alike = Window.partitionBy("loan_id", "coupon_bucket", "event").orderBy("month_idx")
    first_month = F.min("month_idx").over(Window.partitionBy("loan_id"))
    left = F.floor("orig_term") - 1 - (F.col("month_idx") - first_month)
    rows = rows.withColumns({"months_left": F.greatest(left, F.lit(1)).cast("int"), "_nth": F.row_number().over(alike)})
    return rows.groupBy("month_idx", "coupon_bucket", "orig_rate", "months_left").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if((F.col("event") == 1) & (F.col("_nth") == 1)).alias("n_prepaid"),
        F.sum(F.when(F.col("current_upb") > 0, F.col("current_upb"))).alias("balance"),
    )


def project_cashflows(balances: DataFrame) -> DataFrame:
    """Opening balance, interest, scheduled and prepaid principal per coupon and future month.

    Takes :func:`balances_to_repay` and starts from its latest month.  Each month
    a loan pays interest and its part of a level payment, then the coupon's share
    of loans that prepaid per loan-month over all months repays the rest.  Amounts
    are rounded to the cent after summing.  An empty table gives no rows.
    """
    balances = store_table(balances, "balances_to_repay")
    latest = balances.agg(F.max("month_idx")).first()[0]
    speeds = balances.groupBy("coupon_bucket").agg((F.sum("n_prepaid") / F.sum("n_rows")).alias("smm"))
    active = balances.where((F.col("month_idx") == F.lit(latest)) & F.col("balance").isNotNull()).join(speeds, "coupon_bucket")

    months = active.withColumns(
        {"month_no": F.explode(F.sequence(F.lit(1), "months_left")), "_rate": F.col("orig_rate") / 1200.0}
    ).withColumn("_to_go", F.col("months_left") - F.col("month_no") + 1)
    rate, to_go = F.col("_rate"), F.col("_to_go")

    def annuity(n):  # what a payment of 1 a month is worth over n months
        return F.when(rate == 0, n.cast("double")).otherwise((1.0 - F.pow(1.0 + rate, -n)) / rate)

    unpaid = annuity(to_go) / annuity(F.col("months_left")) * F.pow(1.0 - F.col("smm"), F.col("month_no") - 1)
    flows = months.withColumn("opening", F.col("balance") * unpaid)
    flows = flows.withColumns(
        {"interest": F.col("opening") * rate, "scheduled": F.col("opening") * (1.0 / annuity(to_go) - rate)}
    ).withColumn("prepaid", F.col("smm") * (F.col("opening") - F.col("scheduled")))
    amounts = ["opening", "interest", "scheduled", "prepaid"]
    return flows.groupBy("coupon_bucket", "month_no").agg(*[F.round(F.sum(a), 2).alias(a) for a in amounts])
