"""Month x coupon pools: mean prepayment rates and their annualised CPR.

Pools are built with one hash aggregate whose partial step runs map-side, so a
pool holding a large share of all loans costs no more to shuffle than a small
one.  Everything downstream of a pool table is pool-sized (months x coupons).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepaylens.functions import coupon_bucket, smm_to_cpr, year_month_key
from prepaylens.session import cut_lineage


def actual_pools(labelled: DataFrame) -> DataFrame:
    """Actual SMM, row count and CPR per (year_month, coupon_bucket).

    Takes labelled rows with ``month_idx``, ``orig_rate`` and ``y_next``; rows
    without a month or a note rate belong to no pool.
    """
    rows = labelled.where(F.col("month_idx").isNotNull() & F.col("orig_rate").isNotNull())
    agg = rows.groupBy("month_idx", coupon_bucket("orig_rate").alias("coupon_bucket")).agg(
        F.avg("y_next").alias("smm_actual"), F.count(F.lit(1)).alias("n_loans")
    )
    return agg.select(
        year_month_key("month_idx").alias("year_month"),
        "coupon_bucket",
        "smm_actual",
        "n_loans",
        smm_to_cpr("smm_actual").alias("cpr_actual"),
    )


def model_pools(scored: DataFrame, score: str = "smm_pred") -> DataFrame:
    """Model and actual SMM and CPR per pool from scored panel rows.

    The model SMM is the plain mean score, the actual SMM the mean label, and
    ``n_loans`` the row count (neither balance-weighted nor distinct loans).
    """
    agg = scored.groupBy("year_month", coupon_bucket("orig_rate").alias("coupon_bucket")).agg(
        F.avg(score).alias("smm_model"),
        F.avg("y_next").alias("smm_actual"),
        F.count("loan_id").alias("n_loans"),
    )
    return agg.withColumns(
        {"cpr_model": smm_to_cpr("smm_model"), "cpr_actual": smm_to_cpr("smm_actual")}
    )


def cpr_by_month(pools: DataFrame, columns: tuple[str, ...] = ("cpr_model", "cpr_actual")) -> DataFrame:
    """Plain mean of pool CPRs across the coupons of each month, with the pool count."""
    return pools.groupBy("year_month").agg(
        *[F.avg(c).alias(c) for c in columns], F.count(F.lit(1)).alias("n_pools")
    )


def first_pools(pools: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pools smallest by (year_month, coupon_bucket)."""
    return pools.orderBy("year_month", "coupon_bucket").limit(k)


def _coupon_label(c: float) -> str:
    return "c_" + f"{c:.1f}".replace(".", "_").replace("-", "m")


def pivot_pools(pools: DataFrame, value: str) -> DataFrame:
    """Month x coupon matrix of ``value``: one row per month, one column per coupon.

    Coupon columns are named ``c_<a>_<b>`` (``c_5_5`` for 5.5).  The pool table
    (months x coupons) is checkpointed first, so reading the list of coupons
    and pivoting do not compute it twice.  Absent pools are NULL.
    """
    pools = cut_lineage(pools.select("year_month", "coupon_bucket", value))
    coupons = sorted(
        r[0] for r in pools.select("coupon_bucket").distinct().collect() if r[0] is not None
    )
    wide = pools.groupBy("year_month").pivot("coupon_bucket", coupons).agg(F.first(value))
    return wide.toDF("year_month", *[_coupon_label(c) for c in coupons])


def unpivot_matrix(wide: DataFrame, value: str) -> DataFrame:
    """Back from a month x coupon matrix to long (year_month, coupon_bucket, value) rows."""
    cols = [c for c in wide.columns if c != "year_month"]
    if not cols:
        return wide.select(
            "year_month",
            F.lit(None).cast("double").alias("coupon_bucket"),
            F.lit(None).cast("double").alias(value),
        ).limit(0)
    long = wide.unpivot(["year_month"], cols, "coupon_col", value)
    coupon = F.regexp_replace(F.regexp_replace(F.substring("coupon_col", 3, 100), "_", "."), "m", "-")
    return long.select("year_month", coupon.cast("double").alias("coupon_bucket"), F.col(value).cast("double"))


def pool_matrix_long(pools: DataFrame, value: str) -> DataFrame:
    """Every (pool month, pool coupon) pair with ``value``, NULL where no pool exists."""
    return unpivot_matrix(pivot_pools(pools, value), value)


def cpr_scatter_range(pools: DataFrame) -> DataFrame:
    """Actual/model CPR pairs with their joint minimum and maximum (a diagonal's ends)."""
    whole = Window.partitionBy(F.lit(1))
    return pools.select(
        "year_month",
        "coupon_bucket",
        "cpr_actual",
        "cpr_model",
        F.least(F.min("cpr_actual").over(whole), F.min("cpr_model").over(whole)).alias("lo"),
        F.greatest(F.max("cpr_actual").over(whole), F.max("cpr_model").over(whole)).alias("hi"),
    )


def with_cpr_error(pools: DataFrame) -> DataFrame:
    """Add ``cpr_error``, the model's CPR minus the actual one."""
    return pools.withColumn("cpr_error", F.col("cpr_model") - F.col("cpr_actual"))
