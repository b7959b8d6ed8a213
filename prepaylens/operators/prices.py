"""TBA prices: from the wide daily export to monthly prices per coupon.

The price table is small (one row per business day), but the operators are
written as plain projections and aggregates, so they scale with any number of
days or series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Export columns and the coupon each one prices.  The 6.5 series is not a
# traded bucket of the model and is left out.
COUPON_COLUMNS = {
    "fncl_2_5": 2.5,
    "fncl_3_0": 3.0,
    "fncl_3_5": 3.5,
    "fncl_4_0": 4.0,
    "fncl_4_5": 4.5,
    "fncl_5_0": 5.0,
    "fncl_5_5": 5.5,
    "fncl_6_0": 6.0,
    "fncl_7_0": 7.0,
}

# Vendor headers of a raw export and the column names used here.
VENDOR_HEADERS = {
    "FNCL 2.5 ALL Mtge": "fncl_2_5",
    "FNCL 3 ALL Mtge": "fncl_3_0",
    "FNCL 3.5 ALL Mtge": "fncl_3_5",
    "FNCL 4 ALL Mtge": "fncl_4_0",
    "FNCL 4.5 ALL Mtge": "fncl_4_5",
    "FNCL 5 ALL Mtge": "fncl_5_0",
    "FNCL 5.5 ALL Mtge": "fncl_5_5",
    "FNCL 6 ALL Mtge": "fncl_6_0",
    "FNCL 6.5 ALL Mtge": "fncl_6_5",
    "FNCL 7 ALL Mtge": "fncl_7_0",
    "Date": "quote_date",
}

QUOTE_DATE_FORMAT = "MM/dd/yyyy"


def normalise_price_columns(wide: DataFrame) -> DataFrame:
    """Rename vendor headers; of repeated names only the first column is kept.

    Renaming is positional, so headers with dots or repeats are safe.
    """
    seen: set[str] = set()
    keep = []
    for i, name in enumerate(wide.columns):
        new = VENDOR_HEADERS.get(name, name)
        if new in seen:
            continue
        seen.add(new)
        keep.append((i, new))
    positional = wide.toDF(*[f"_c{i}" for i in range(len(wide.columns))])
    return positional.select(*[F.col(f"_c{i}").alias(new) for i, new in keep])


def quote_month(date_format: str = QUOTE_DATE_FORMAT) -> F.Column:
    """``YYYY-MM`` of the quote date, NULL when the date does not parse."""
    return F.date_format(F.try_to_date(F.col("quote_date"), date_format), "yyyy-MM")


def long_prices(wide: DataFrame, date_format: str = QUOTE_DATE_FORMAT) -> DataFrame:
    """Wide export to (year_month, fncl_col, coupon_bucket, price); NULL quotes kept."""
    cols = [c for c in COUPON_COLUMNS if c in wide.columns]
    keyed = wide.select(quote_month(date_format).alias("year_month"), *[F.col(c).cast("double") for c in cols])
    long = keyed.unpivot(["year_month"], cols, "fncl_col", "price")
    coupon = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(COUPON_COLUMNS[c]))])
    return long.withColumn("coupon_bucket", F.try_element_at(coupon, F.col("fncl_col")))


def monthly_prices(wide: DataFrame, drop_undated: bool = False, date_format: str = QUOTE_DATE_FORMAT) -> DataFrame:
    """Mean of the non-NULL quotes per (year_month, coupon_bucket).

    Repeated export rows count each time.  Undated rows form their own NULL
    month unless ``drop_undated``.
    """
    long = long_prices(wide, date_format).where(F.col("price").isNotNull() & ~F.isnan("price"))
    if drop_undated:
        long = long.where(F.col("year_month").isNotNull())
    return long.groupBy("year_month", "coupon_bucket").agg(F.avg("price").alias("price"))


def coupon_zscores(prices: DataFrame, expanding: bool = False) -> DataFrame:
    """Add ``price_z``: the price's z-score within its coupon (sample deviation).

    0 where the deviation is 0 or undefined.  With ``expanding`` the mean and
    deviation use only the coupon's months up to the current one.
    """
    w = Window.partitionBy("coupon_bucket")
    if expanding:
        w = w.orderBy("year_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mean, sd = F.avg("price").over(w), F.stddev_samp("price").over(w)
    return prices.withColumn("price_z", F.when(sd > 0, (F.col("price") - mean) / sd).otherwise(F.lit(0.0)))


def coupon_returns(prices: DataFrame) -> DataFrame:
    """Add ``price_return`` over the coupon's previous month present, however far back.

    NULL on a coupon's first month.  After a price of 0 the return is infinite
    with the price's sign, or NULL when the price is still 0.
    """
    w = Window.partitionBy("coupon_bucket").orderBy("year_month")
    before = F.lag("price").over(w)
    change = F.when(before != 0, F.col("price") / before - 1.0).when(
        (before == 0) & (F.col("price") != 0), F.signum("price") * F.lit(float("inf"))
    )
    return prices.withColumn("price_return", change)


def coupon_quotes(wide: DataFrame, date_format: str = QUOTE_DATE_FORMAT) -> DataFrame:
    """Wide export to one (quote_date, coupon_bucket, price) row per quote; repeats kept, unreadable dates NULL."""
    cols = [c for c in COUPON_COLUMNS if c in wide.columns]
    quotes = F.array(
        *[F.struct(F.lit(COUPON_COLUMNS[c]).alias("coupon_bucket"), F.col(c).cast("double").alias("price")) for c in cols]
    )
    rows = wide.select(F.try_to_date("quote_date", date_format).alias("quote_date"), F.inline(quotes))
    return rows.where(F.col("price").isNotNull() & ~F.isnan("price"))
