"""Hand-worked tables for survival by age, the raw-line quarantine, quotes and returns after a zero price."""

import math
import os
import tempfile

from pyspark.sql import functions as F

from prepaylens.operators.prices import coupon_quotes, coupon_returns
from prepaylens.operators.vintages import survival_by_age
from prepaylens.sources.tape import quarantine_lines, read_tape


def test_survival_fills_ages_and_stops_at_the_first_prepayment(spark):
    rows = [
        ("a", "012022", None, None), ("a", "32022", "1", "032022"), ("a", "032022", "01", "32022"),
        ("a", "042022", "01", "042022"),  # a second report of the prepayment
        ("b", "022022", None, None), ("b", "052022", "09", "052022"),  # leaves otherwise after 3 months
        ("c", "032022", None, None),
        ("d", "132022", None, None), (None, "012022", None, None),
    ]
    tape = spark.createDataFrame(rows, "LOAN_ID string, ACT_PERIOD string, Zero_Bal_Code string, ZB_DTE string")
    got = survival_by_age(tape.withColumn("PRODUCT", F.lit("frm"))).orderBy("age_m").collect()
    assert [tuple(r) for r in got] == [
        ("2022Q1", 0, 3, 0, 1.0), ("2022Q1", 1, 2, 0, 1.0), ("2022Q1", 2, 2, 1, 0.5), ("2022Q1", 3, 1, 0, 0.5)
    ]


def test_every_line_is_either_a_tape_row_or_quarantined(spark):
    def record(loan, month, extra=0):
        return "|".join(["", loan, month] + [""] * (42 + extra))

    good = record("1", "12022")
    lines = [
        (9, "2022Q1.csv", good), (3, "2022Q1.csv", good + "\r"), (4, "2022Q2.csv", good), (5, "2022Q1.csv", "\r"),
        (6, "2022Q1.csv", "junk"), (7, "2022Q1.csv", record("NA", "12022")), (8, "2022Q1.csv", record("1", "132022")),
        (10, "2022Q1.csv", record("2", "012022", extra=3)), (11, "2022Q1.csv", good + "\r\r"),
    ]
    folder = tempfile.mkdtemp(prefix="quarantine-")
    tape_dir, bad_dir = os.path.join(folder, "tape"), os.path.join(folder, "bad")
    df = spark.createDataFrame(lines, "line_no bigint, file_name string, line string")
    bad = {r["line_no"]: (r["reason"], r["line"]) for r in quarantine_lines(df, tape_dir, bad_dir).collect()}
    assert {k: v[0] for k, v in bad.items()} == {5: "blank", 6: "short", 7: "no_loan", 8: "bad_month", 9: "repeat"}
    assert bad[5][1] == "\r"
    assert sorted(r[0] for r in spark.read.parquet(tape_dir).select("line_no").collect()) == [3, 4, 10, 11]
    assert read_tape(spark, tape_dir).where("LOAN_ID = '1' AND quarter = '2022Q1'").count() == 2


def test_no_usable_line(spark):
    folder = tempfile.mkdtemp(prefix="quarantine-")
    df = spark.createDataFrame([(1, "2022Q1.csv", "")], "line_no bigint, file_name string, line string")
    assert quarantine_lines(df, os.path.join(folder, "tape"), os.path.join(folder, "bad")).count() == 1
    none = quarantine_lines(df.limit(0), os.path.join(folder, "tape2"), os.path.join(folder, "bad2"))
    assert none.count() == 0


def test_returns_after_a_zero_price(spark):
    prices = spark.createDataFrame(
        [("2022-01", 5.0, 0.0), ("2022-02", 5.0, 0.0), ("2022-03", 5.0, -2.0), ("2022-05", 5.0, -3.0)],
        "year_month string, coupon_bucket double, price double",
    )
    got = [r["price_return"] for r in coupon_returns(prices).orderBy("year_month").collect()]
    assert got == [None, None, -math.inf, 0.5]


def test_quotes_keep_repeats_and_undated_rows(spark):
    wide = spark.createDataFrame(
        [("01/03/2022", 99.5, None), ("01/03/2022", 99.5, 101.0), ("#N/A N/A", None, 102.0)],
        "quote_date string, fncl_5_0 double, fncl_6_0 double",
    )
    got = sorted((str(r[0]), r[1], r[2]) for r in coupon_quotes(wide).collect())
    assert got == [("2022-01-03", 5.0, 99.5), ("2022-01-03", 5.0, 99.5), ("2022-01-03", 6.0, 101.0), ("None", 6.0, 102.0)]
