"""Servicers whose loans prepay faster or slower than others of the same month and coupon."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepaylens.functions import coupon_bucket, decimal_number, month_index
from prepaylens.operators.cleaning import is_fixed_rate
from prepaylens.operators.labels import label_prepayments
from prepaylens.sources.tape import record_fields, record_text


def servicer_records(lines: DataFrame) -> DataFrame:
    """Fixed-rate loan-months of raw tape lines with their servicer and note rate, repeats removed."""
    f = record_fields(record_text())
    at = {"loan_id": 1, "act_period": 2, "servicer": 5, "rate": 7, "PRODUCT": 34, "zb_code": 43, "zb_date": 44}
    raw = lines.select(*[F.get(f, F.lit(i)).alias(name) for name, i in at.items()])
    rows = raw.where(is_fixed_rate() & (F.col("loan_id") != "") & (F.col("servicer") != "")).drop("PRODUCT").distinct()
    return rows.select(
        "loan_id",
        "act_period",
        "servicer",
        "zb_code",
        decimal_number("rate").alias("orig_rate"),
        month_index("act_period").alias("month_idx"),
        month_index("zb_date").alias("zb_month_idx"),
    ).where("orig_rate IS NOT NULL AND month_idx IS NOT NULL")


def speed_ratios(records: DataFrame) -> DataFrame:
    """Prepayments of each servicer's loans next to those expected at the speed of their pools.

    A pool is a month and coupon.  Rows are first counted per pool and servicer,
    with partial sums, so neither a large servicer nor a large pool gathers its
    loans in one task.
    """
    counts = label_prepayments(records).groupBy("month_idx", coupon_bucket("orig_rate").alias("coupon_bucket"), "servicer").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y_next").alias("events")
    )
    pool = Window.partitionBy("month_idx", "coupon_bucket")
    expected = F.col("n") * F.sum("events").over(pool) / F.sum("n").over(pool)
    speeds = counts.withColumn("expected", expected).groupBy("servicer").agg(
        F.sum("n").alias("n_rows"), F.sum("events").alias("n_prepaid"), F.sum("expected").alias("expected")
    )
    return speeds.withColumn("ratio", F.when(F.col("expected") != 0, F.col("n_prepaid") / F.col("expected")))
