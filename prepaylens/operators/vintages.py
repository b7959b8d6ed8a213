"""How loans of one vintage prepay: survival by age, and the S-curve by incentive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepaylens.functions import clip, coupon_bucket, decimal_number, month_index, quarter_key, smm_to_cpr
from prepaylens.operators.cleaning import is_fixed_rate
from prepaylens.operators.labels import label_prepayments, prepay_event
from prepaylens.operators.market import RateLookup, attach_market_rate
from prepaylens.sources.tape import record_fields, record_text


def survival_by_age(tape: DataFrame) -> DataFrame:
    """Share of each vintage's fixed-rate loans not yet prepaid, by months since their first report.

    A loan counts as observed up to its first prepayment, else up to its last
    report (a product-limit estimate).  The tape is reduced to one row per loan
    by partial aggregates, which repeated rows don't change; everything after
    the counts per vintage and duration has a row per vintage and month.
    """
    rows = tape.where(is_fixed_rate() & F.col("LOAN_ID").isNotNull()).select(
        F.col("LOAN_ID").alias("loan_id"),
        F.col("Zero_Bal_Code").alias("zb_code"),
        month_index("ACT_PERIOD").alias("month_idx"),
        month_index("ZB_DTE").alias("zb_month_idx"),
    )
    loans = (
        rows.where(F.col("month_idx").isNotNull())
        .groupBy("loan_id")
        .agg(
            F.min("month_idx").alias("start"),
            F.max("month_idx").alias("last"),
            F.min(F.when(prepay_event() == 1, F.col("month_idx"))).alias("prepaid"),
        )
    )
    ended = loans.groupBy(
        quarter_key("start").alias("vintage"), (F.coalesce("prepaid", "last") - F.col("start")).alias("age_m")
    ).agg(F.count(F.lit(1)).alias("n_ended"), F.count("prepaid").alias("n_prepaid"))
    # Ages at which no loan ended get a row too: each count also fills the gap before it.
    by_age = Window.partitionBy("vintage").orderBy("age_m")
    gap = F.sequence(F.coalesce(F.lag("age_m").over(by_age) + 1, F.lit(0)), F.col("age_m"))
    ages = ended.withColumn("gap", gap).select(
        "vintage", F.col("age_m").alias("end"), "n_ended", "n_prepaid", F.explode("gap").alias("age_m")
    )
    here = F.col("age_m") == F.col("end")
    ages = ages.select(
        "vintage",
        "age_m",
        F.when(here, F.col("n_ended")).otherwise(0).alias("n_ended"),
        F.when(here, F.col("n_prepaid")).otherwise(0).alias("n_prepaid"),
    )
    at_risk = F.sum("n_ended").over(by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    staying = F.product(1.0 - F.col("n_prepaid") / F.col("n_at_risk"))
    return ages.withColumn("n_at_risk", at_risk).select(
        "vintage",
        F.col("age_m").cast("int"),
        "n_at_risk",
        "n_prepaid",
        staying.over(by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("survival"),
    )


def exits_by_age(tape: DataFrame) -> DataFrame:
    """Share of each vintage's fixed-rate loans that left by each age, per kind of exit.

    A loan leaves with its first row that has a zero-balance code for its own month;
    others are observed up to their last report.  Shares are those of an
    Aalen-Johansen estimate: exits of one kind among the loans still observed, times
    the share of loans that had stayed until then.  At every age they add up to 1 with
    ``survival``.  Every code found has a row at every age, and prepayment ('01') in
    any case.

    The tape is reduced to one row per loan by partial aggregates; after the counts
    per vintage, duration and code, tables have a row per vintage and month.
    """
    rows = tape.where(is_fixed_rate() & F.col("LOAN_ID").isNotNull()).select(
        F.col("LOAN_ID").alias("loan_id"),
        F.lpad("Zero_Bal_Code", 2, "0").alias("code"),
        (F.col("Zero_Bal_Code") != "").alias("coded"),
        month_index("ACT_PERIOD").alias("month_idx"),
        month_index("ZB_DTE").alias("zb_month_idx"),
    )
    left = F.when(F.col("coded") & (F.col("zb_month_idx") == F.col("month_idx")), F.struct("month_idx", "code"))
    loans = (
        rows.where(F.col("month_idx").isNotNull())
        .groupBy("loan_id")
        .agg(F.min("month_idx").alias("start"), F.max("month_idx").alias("last"), F.min(left).alias("exit"))
    )
    age = F.coalesce("exit.month_idx", "last") - F.col("start")
    ended = loans.groupBy(quarter_key("start").alias("vintage"), age.alias("age_m"), F.col("exit.code").alias("code")).agg(
        F.count(F.lit(1)).alias("n")
    )
    by_code = F.map_from_entries(F.collect_list(F.when(F.col("code").isNotNull(), F.struct("code", "n"))))
    ended = ended.groupBy("vintage", "age_m").agg(F.sum("n").alias("n_ended"), by_code.alias("exits"))

    # Ages at which no loan ended get a row too: each count also fills the gap before it.
    by_age = Window.partitionBy("vintage").orderBy("age_m")
    so_far = by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap = F.sequence(F.coalesce(F.lag("age_m").over(by_age) + 1, F.lit(0)), F.col("age_m"))
    ages = ended.withColumn("gap", gap).select("*", F.explode("gap").alias("age")).withColumn("here", F.expr("age = age_m"))
    codes = F.flatten(F.collect_set(F.map_keys("exits")).over(Window.partitionBy(F.lit(0))))
    ages = ages.select(
        "vintage",
        F.col("age").alias("age_m"),
        F.expr("IF(here, n_ended, 0)").alias("n_ended"),
        F.expr("IF(here, exits, map_filter(exits, (k, v) -> false))").alias("exits"),
        F.array_union(F.array(F.lit("01")), codes).alias("codes"),
    )
    at_risk = F.sum("n_ended").over(by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    all_exits = F.aggregate(F.map_values("exits"), F.lit(0).cast("long"), lambda a, b: a + b)
    ages = ages.withColumn("n_at_risk", at_risk)
    ages = ages.withColumn("survival", F.product(1.0 - all_exits / F.col("n_at_risk")).over(so_far))
    ages = ages.withColumn("stayed", F.lag("survival", 1, 1.0).over(by_age))

    kinds = ages.select("*", F.explode("codes").alias("exit_code"))
    kinds = kinds.withColumn("n_exits", F.coalesce(F.try_element_at("exits", F.col("exit_code")), F.lit(0)))
    leaving = F.sum(F.col("n_exits") / F.col("n_at_risk") * F.col("stayed"))
    share = leaving.over(Window.partitionBy("vintage", "exit_code").orderBy("age_m").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return kinds.select("vintage", F.col("age_m").cast("int"), "exit_code", "n_at_risk", "n_exits", "survival", share.alias("exit_share"))


def origination_records(lines: DataFrame) -> DataFrame:
    """Fixed-rate loan-months of raw tape lines with their note rate and origination month, repeats removed."""
    f = record_fields(record_text())
    at = {"loan_id": 1, "act_period": 2, "rate": 7, "orig": 13, "PRODUCT": 34, "zb_code": 43, "zb_date": 44}
    raw = lines.select(*[F.get(f, F.lit(i)).alias(name) for name, i in at.items()])
    rows = raw.where(is_fixed_rate() & (F.col("loan_id") != "")).drop("PRODUCT").distinct()
    return rows.select(
        "loan_id",
        "act_period",
        "zb_code",
        decimal_number("rate").alias("orig_rate"),
        month_index("act_period").alias("month_idx"),
        month_index("orig").alias("orig_month_idx"),
        month_index("zb_date").alias("zb_month_idx"),
    ).where("orig_rate IS NOT NULL AND month_idx IS NOT NULL AND orig_month_idx IS NOT NULL")


def s_curve_by_vintage(records: DataFrame, rates: RateLookup, step: float = 0.25) -> DataFrame:
    """Next-month prepayment rate per coupon, origination quarter and step of refinancing incentive.

    ``records`` comes from :func:`origination_records`.  Comparing vintages at
    one incentive shows burnout: older loans that stayed react less.
    """
    df = attach_market_rate(label_prepayments(records), rates)
    incentive = F.round(clip(F.col("orig_rate") - F.col("market_rate"), -5.0, 5.0), 6)
    curve = df.groupBy(
        coupon_bucket("orig_rate").alias("coupon_bucket"),
        quarter_key("orig_month_idx").alias("vintage"),
        (F.floor(incentive / step) * step).alias("incentive_from"),
    ).agg(F.count(F.lit(1)).alias("n_rows"), F.avg("y_next").alias("smm"))
    return curve.withColumn("cpr", smm_to_cpr("smm"))
