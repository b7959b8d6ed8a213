"""How far each month's model inputs have moved from those that the model was trained on.

The distance is the largest gap between two distribution functions (Kolmogorov
and Smirnov's).  Between two values of a month its own function is flat, so the
gap is largest at one of the month's values or just below it; each month needs
only the training months' running count there.

Rows are first counted per feature, month and value.  The counts are cut into
ranges of values, each summed by itself and raised by the totals of the ranges
before it, so no task sorts all values of a feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepaylens.functions import clip, year_month_key
from prepaylens.operators.cleaning import fixed_rate_rows, parse_rows
from prepaylens.operators.market import RateLookup, attach_market_rate
from prepaylens.session import store_table

DRIFT_COLUMNS = ["LOAN_ID", "ACT_PERIOD", "ORIG_RATE", "ORIG_UPB", "CURRENT_UPB", "OLTV", "DTI", "CSCORE_B"]
DRIFT_FEATURES = ["orig_rate", "orig_upb", "current_upb", "ltv", "dti", "fico", "refi_incentive"]


def model_inputs(tape: DataFrame, rates: RateLookup) -> DataFrame:
    """Fixed-rate loan-months with the inputs whose drift is watched; what isn't a number is NULL."""
    rows = parse_rows(fixed_rate_rows(tape, DRIFT_COLUMNS)).where("month_idx IS NOT NULL")
    incentive = F.round(clip(F.col("orig_rate") - F.col("market_rate"), -5.0, 5.0), 6)
    return attach_market_rate(rows, rates).withColumn("refi_incentive", incentive)


def training_cutoff(months: DataFrame) -> int | None:
    """The month at the 0.8 quantile (the lower one) of all rows, from (month_idx, n); None without rows."""
    upto = Window.orderBy("month_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = months.select("month_idx", F.sum("n").over(upto).alias("upto"), F.sum("n").over(Window.partitionBy(F.lit(1))).alias("n"))
    return ranked.where("upto > 4 * (n - 1) div 5").agg(F.min("month_idx")).first()[0]


def monthly_drift(inputs: DataFrame, features: list[str] = DRIFT_FEATURES, ranges: int | None = None) -> DataFrame:
    """(feature, year_month, n_rows, n_missing, drift) of every feature and month.

    ``drift`` lies between 0 (as in the training months) and 1; it is NULL where
    the month or the training months have no value.  ``ranges`` sets into how many
    ranges of values the work is cut, by default as many as shuffles have partitions.
    """
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features]))
    counts = inputs.select("month_idx", values.alias("v")).groupBy("v.feature", "month_idx", "v.x").agg(F.count(F.lit(1)).alias("n"))
    split = counts.repartitionByRange(*([ranges] if ranges else []), "feature", "x")
    counts = store_table(split.withColumn("rng", F.spark_partition_id()), "input-counts")
    cutoff = training_cutoff(counts.where(F.col("feature") == features[0]).groupBy("month_idx").agg(F.sum("n").alias("n")))

    known = F.when(F.col("x").isNotNull(), F.col("n")).otherwise(0)
    counts = counts.withColumns({"own": known, "train": F.when(F.col("month_idx") <= F.lit(cutoff), known).otherwise(0)})

    totals = counts.groupBy("feature", "rng", "month_idx").agg(F.sum("own").alias("own"), F.sum("train").alias("train"))
    month = Window.partitionBy("feature", "month_idx")
    feature = Window.partitionBy("feature")
    earlier = (Window.unboundedPreceding, -1)
    offsets = totals.select(
        "feature",
        "rng",
        "month_idx",
        F.coalesce(F.sum("own").over(month.orderBy("rng").rowsBetween(*earlier)), F.lit(0)).alias("own_before"),
        F.coalesce(F.sum("train").over(feature.orderBy("rng").rangeBetween(*earlier)), F.lit(0)).alias("train_before"),
        F.sum("own").over(month).alias("own_all"),
        F.sum("train").over(feature).alias("train_all"),
    )

    here = Window.partitionBy("feature", "rng")
    upto = (Window.unboundedPreceding, Window.currentRow)
    sums = counts.select(
        "*",
        F.sum("train").over(here.orderBy("x").rangeBetween(*upto)).alias("train_upto"),
        F.sum("train").over(Window.partitionBy("feature", "rng", "x")).alias("train_at"),
        F.sum("own").over(Window.partitionBy("feature", "rng", "month_idx").orderBy("x").rowsBetween(*upto)).alias("own_upto"),
    ).join(offsets, ["feature", "rng", "month_idx"])

    def gap(own, train):
        return F.abs((F.col("own_before") + own) / F.col("own_all") - (F.col("train_before") + train) / F.col("train_all"))

    at = gap(F.col("own_upto"), F.col("train_upto"))
    below = gap(F.col("own_upto") - F.col("own"), F.col("train_upto") - F.col("train_at"))
    drift = F.when(F.col("x").isNotNull() & (F.col("train_all") > 0), F.greatest(at, below))
    return sums.groupBy("feature", "month_idx").agg(
        F.sum("n").alias("n_rows"), F.sum(F.col("n") - F.col("own")).alias("n_missing"), F.max(drift).alias("drift")
    ).select("feature", year_month_key("month_idx").alias("year_month"), "n_rows", "n_missing", "drift")
