"""Column functions on small hand-built rows, including malformed ones."""

import math

from pyspark.sql import functions as F

from prepaylens.functions import (
    clip,
    count_edges_below,
    coupon_bucket,
    decimal_number,
    ieee_divide,
    month_from_mmyyyy,
    right_closed_bin,
    smm_to_cpr,
    year_month_key,
    month_index,
)


def test_month_parsing(spark):
    df = spark.createDataFrame(
        [("012022",), ("12022",), ("132022",), (None,), ("1a2022",), ("0120229",), ("002022",)], "p string"
    )
    got = [r[0] for r in df.select(month_from_mmyyyy("p")).collect()]
    assert [str(x) if x else None for x in got] == ["2022-01-01", "2022-01-01", None, None, None, "2022-01-01", None]


def test_year_month_key_null(spark):
    df = spark.createDataFrame([("072022",), (None,)], "p string")
    assert [r[0] for r in df.select(year_month_key(month_index("p"))).collect()] == ["2022-07", None]


def test_decimal_number(spark):
    df = spark.createDataFrame([("6.125",), ("-3",), ("",), ("NA",), (" 5",), ("1e3",), (None,), ("+2.50",)], "s string")
    got = [r[0] for r in df.select(decimal_number("s")).collect()]
    assert got == [6.125, -3.0, None, None, None, None, None, 2.5]


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(-6.0,), (6.0,), (None,), (1.0,)], "x double")
    assert [r[0] for r in df.select(clip("x", -5.0, 5.0)).collect()] == [-5.0, 5.0, None, 1.0]


def test_ieee_divide(spark):
    df = spark.createDataFrame([(1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (3.0, 2.0), (None, 1.0)], "a double, b double")
    got = [r[0] for r in df.select(ieee_divide("a", "b")).collect()]
    assert got[0] == math.inf and got[1] == -math.inf and math.isnan(got[2]) and got[3] == 1.5 and got[4] is None


def test_coupon_bucket_half_even(spark):
    df = spark.createDataFrame([(3.25,), (3.75,), (6.25,), (6.375,), (6.49,)], "r double")
    assert [r[0] for r in df.select(coupon_bucket("r")).collect()] == [3.0, 4.0, 6.0, 6.5, 6.5]


def test_smm_to_cpr(spark):
    df = spark.createDataFrame([(0.0,), (0.01,), (1.0,)], "s double")
    got = [r[0] for r in df.select(smm_to_cpr("s")).collect()]
    assert got[0] == 0.0 and abs(got[1] - 11.361513) < 1e-6 and got[2] == 100.0


def test_right_closed_bins(spark):
    df = spark.createDataFrame([(0.0,), (60.0,), (60.5,), (80.0,), (200.0,), (201.0,), (None,)], "x double")
    got = [r[0] for r in df.select(right_closed_bin("x", [0, 60, 70, 80, 90, 100, 200])).collect()]
    assert got == [None, 1.0, 2.0, 3.0, 6.0, None, None]


def test_count_edges_below(spark):
    df = spark.createDataFrame([(0.05,), (0.1,), (0.15,), (1.0,), (None,)], "p double")
    edges = [i / 10 for i in range(1, 10)]
    assert [r[0] for r in df.select(count_edges_below("p", edges)).collect()] == [0, 0, 1, 9, None]
    arr = df.select(count_edges_below("p", F.array(F.lit(0.1), F.lit(0.5)))).collect()
    assert [r[0] for r in arr] == [0, 0, 1, 2, None]
