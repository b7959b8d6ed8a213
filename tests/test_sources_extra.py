"""Readers and small helpers: text files, price CSV, literal rates, quarter unions, loan samples."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from prepaylens.operators.cleaning import fixed_rate_rows, panel_summary, parse_rows, require_columns
from prepaylens.operators.labels import label_prepayments
from prepaylens.sources.external import market_rate_table, read_price_csv
from prepaylens.sources.sampling import sample_loans
from prepaylens.sources.tables import loan_months
from prepaylens.sources.tape import parse_tape_lines, read_raw_files, union_quarters


def test_read_raw_text_files(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    # Made-up quarterly files with a blank line and a short record.
    with open(os.path.join(folder, "2022Q1.csv"), "w") as f:
        f.write("|000000000001|012022|R\n\n|000000000002|022022\n")
    with open(os.path.join(folder, "2022Q2.csv"), "w") as f:
        f.write("|000000000003|042022|C\r\n")
    lines = read_raw_files(spark, [os.path.join(folder, "2022Q1.csv"), os.path.join(folder, "2022Q2.csv")])
    got = sorted((r["LOAN_ID"], r["CHANNEL"], r["quarter"]) for r in parse_tape_lines(lines).collect())
    assert got == [("000000000001", "R", "2022Q1"), ("000000000002", None, "2022Q1"), ("000000000003", "C", "2022Q2")]


def test_read_price_csv(spark):
    folder = tempfile.mkdtemp(prefix="px-")
    path = os.path.join(folder, "prices.csv")
    # Made-up export with a repeated header and a bad cell.
    with open(path, "w") as f:
        f.write("Date,FNCL 5 ALL Mtge,FNCL 5 ALL Mtge,FNCL 6 ALL Mtge\n01/03/2022,99.5,1.0,#N/A\n")
    got = read_price_csv(spark, path).collect()[0]
    assert got["quote_date"] == "01/03/2022" and got["fncl_5_0"] == 99.5 and got["fncl_6_0"] is None


def test_market_rate_table(spark):
    df = market_rate_table(spark, {"2022-02": 3.76, "2022-01": 3.45})
    assert [tuple(r) for r in df.collect()] == [("2022-01", 3.45), ("2022-02", 3.76)]


def test_union_quarters_and_require_columns(spark):
    a = spark.createDataFrame([("1", "2022Q1")], "LOAN_ID string, quarter string")
    b = spark.createDataFrame([("2", "x")], "LOAN_ID string, DTI string")
    u = union_quarters([a, b, a])
    assert u.count() == 3 and set(u.columns) == {"LOAN_ID", "quarter", "DTI"}
    with pytest.raises(ValueError):
        require_columns(a, ["ACT_PERIOD"])


def test_sample_loans_keeps_whole_histories(spark, sf_small):
    tape = loan_months(spark, sf_small)
    got = sample_loans(tape, "quarter", fraction=0.1, seed=1)
    def loans(df):
        first = df.groupBy("LOAN_ID").agg(F.min("quarter").alias("q"))
        return {r["q"]: r["n"] for r in first.groupBy("q").agg(F.count(F.lit(1)).alias("n")).collect()}

    exp = {q: round(0.1 * n) for q, n in loans(tape).items()}
    assert loans(got) == {q: n for q, n in exp.items() if n > 0}
    picked = got.select("LOAN_ID").distinct()
    assert got.count() == tape.join(picked, "LOAN_ID", "left_semi").count()


def test_drop_last_and_term_filter(spark, sf_small):
    tape = loan_months(spark, sf_small)
    cols = ["LOAN_ID", "ACT_PERIOD", "ORIG_RATE", "Zero_Bal_Code", "ZB_DTE"]
    rows = parse_rows(fixed_rate_rows(tape, cols))
    full = label_prepayments(rows).count()
    known = label_prepayments(rows, drop_last=True).count()
    loans = rows.select("loan_id").distinct().count()
    assert full - known == loans
    t360 = fixed_rate_rows(tape, cols + ["ORIG_TERM"], term=360)
    assert t360.where("ORIG_TERM <> '360'").count() == 0 and t360.count() > 0
    summary = panel_summary(label_prepayments(parse_rows(fixed_rate_rows(tape, cols + ["quarter"]))), ["quarter"])
    assert summary.agg({"n_rows": "sum"}).first()[0] == full
