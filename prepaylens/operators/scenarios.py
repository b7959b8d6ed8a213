"""What the pools would prepay if market rates moved: parallel shifts of the latest month's rate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepaylens.functions import coupon_bucket, smm_to_cpr
from prepaylens.operators.features import BURNOUT_CAP, IN_THE_MONEY, burnout_decay, interactions, rate_incentive
from prepaylens.operators.market import RateLookup, attach_market_rate
from prepaylens.operators.model import LinearScorer, month_of, score_rows

SHIFTS_BP = (-200, -150, -100, -50, -25, 0, 25, 50, 100, 150, 200)


def shocked_pools(
    panel: DataFrame, rates: RateLookup, scorer: LinearScorer, shifts_bp: Sequence[int] = SHIFTS_BP
) -> DataFrame:
    """Model SMM and CPR per shift and coupon in the panel's latest month.

    The shift moves that month's market rate only; the past stays as it was.  So
    the incentive, what derives from it, and this month's part in the burnout
    count are computed anew (a loan at the burnout cap stays there).
    ``cpr_change`` is the CPR less that without a shift; NULL unless 0 is among the shifts.
    """
    latest = panel.agg(F.max("act_period_dt")).first()[0]  # from the Parquet statistics
    rows = panel.where(F.col("act_period_dt") == F.lit(latest)).withColumn("month_idx", month_of())
    in_money = F.when(F.col("refi_incentive") > IN_THE_MONEY, 1).otherwise(0)
    earlier = F.when(F.col("burnout_months") < BURNOUT_CAP, F.col("burnout_months") - in_money).otherwise(BURNOUT_CAP)
    rows = attach_market_rate(rows.withColumn("earlier", earlier), rates)
    rows = rows.withColumn("shift_bp", F.explode(F.array(*[F.lit(int(s)) for s in shifts_bp])))
    rows = rate_incentive(rows.withColumn("market_rate", F.col("market_rate") + F.col("shift_bp") / 100.0))
    rows = rows.withColumn("burnout_months", F.least(F.col("earlier") + in_money, F.lit(BURNOUT_CAP)))
    scored = score_rows(interactions(burnout_decay(rows)), scorer)
    pools = scored.groupBy("year_month", coupon_bucket("orig_rate").alias("coupon_bucket"), "shift_bp").agg(
        F.first("market_rate").alias("market_rate"),
        F.count(F.lit(1)).alias("n_loans"),
        F.avg("smm_pred").alias("smm_model"),
    )
    pools = pools.withColumn("cpr_model", smm_to_cpr("smm_model"))
    unmoved = pools.where("shift_bp = 0").select("coupon_bucket", F.col("cpr_model").alias("unmoved"))
    return pools.join(unmoved, "coupon_bucket", "left").select(
        "year_month",
        "coupon_bucket",
        "shift_bp",
        "market_rate",
        "n_loans",
        "smm_model",
        "cpr_model",
        (F.col("cpr_model") - F.col("unmoved")).alias("cpr_change"),
    )
