"""Monthly market mortgage rate for any reporting month.

The rate of month m is the table's rate for m, else the latest earlier month's,
else the earliest later month's.  That rule equals an equi-join on m clamped
into the table's span against a dense calendar that carries rates forward, so
the lookup is a plain (broadcast) hash join on a month index.  The calendar has
one row per month between the first and last rate, a size known before it is
built; it is broadcast only when that span is within the broadcast limit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepaylens.functions import year_month_key, year_month_to_index
from prepaylens.session import BROADCAST_ROW_LIMIT


@dataclass(frozen=True)
class RateLookup:
    """A forward-filled month calendar and the span it covers (None when empty)."""

    calendar: DataFrame  # rate_idx int, market_rate double, rate_month string
    first_idx: int | None
    last_idx: int | None

    @property
    def months(self) -> int:
        if self.first_idx is None:
            return 0
        return self.last_idx - self.first_idx + 1


def rate_lookup(rates: DataFrame) -> RateLookup:
    """Build the dense calendar from a (year_month, market_rate) table."""
    r = rates.select(
        year_month_to_index("year_month").alias("rate_idx"),
        F.col("year_month").alias("rate_month"),
        F.col("market_rate").cast("double").alias("market_rate"),
    ).where(F.col("rate_idx").isNotNull() & F.col("market_rate").isNotNull())
    # Repeated months keep their mean rate, so the calendar has one row per month.
    r = r.groupBy("rate_idx").agg(F.avg("market_rate").alias("market_rate"), F.first("rate_month").alias("rate_month"))
    lo, hi = r.agg(F.min("rate_idx"), F.max("rate_idx")).first()
    spark = rates.sparkSession
    if lo is None:
        empty = spark.createDataFrame([], "rate_idx int, market_rate double, rate_month string")
        return RateLookup(empty, None, None)
    months = spark.range(lo, hi + 1).select(F.col("id").cast("int").alias("rate_idx"))
    filled = months.join(r, "rate_idx", "left")
    upto = Window.orderBy("rate_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    calendar = filled.select(
        "rate_idx",
        F.last("market_rate", ignorenulls=True).over(upto).alias("market_rate"),
        F.last("rate_month", ignorenulls=True).over(upto).alias("rate_month"),
    )
    return RateLookup(calendar, int(lo), int(hi))


def attach_market_rate(df: DataFrame, lookup: RateLookup, month: str = "month_idx") -> DataFrame:
    """Add ``market_rate`` and ``rate_month`` for each row's month index.

    Rows without a month, or every row when the rate table is empty, get NULL.
    """
    if lookup.first_idx is None:
        return df.withColumns(
            {"market_rate": F.lit(None).cast("double"), "rate_month": F.lit(None).cast("string")}
        )
    m = F.col(month)
    clamped = F.when(m < lookup.first_idx, F.lit(lookup.first_idx)).when(
        m > lookup.last_idx, F.lit(lookup.last_idx)
    ).otherwise(m)
    cal = lookup.calendar
    if lookup.months <= BROADCAST_ROW_LIMIT:
        cal = F.broadcast(cal)
    keyed = df.withColumn("_rate_idx", clamped.cast("int"))
    joined = keyed.join(cal, keyed["_rate_idx"] == cal["rate_idx"], "left")
    return joined.drop("_rate_idx", "rate_idx")


def market_rate_fill(tape: DataFrame, rates: DataFrame) -> DataFrame:
    """The market rate of every distinct valid reporting month on the tape."""
    from prepaylens.functions import month_index

    months = (
        tape.select(month_index("ACT_PERIOD").alias("month_idx"))
        .where(F.col("month_idx").isNotNull())
        .distinct()
    )
    out = attach_market_rate(months, rate_lookup(rates))
    return out.select(year_month_key("month_idx").alias("year_month"), "market_rate", "rate_month")
