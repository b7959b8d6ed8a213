"""Sampling, raw-line parsing, quarter loads and partitioned writes."""

import tempfile
from collections import Counter

import pytest

from prepaylens.sources.sampling import sample_per_group
from prepaylens.sources.tape import ingest_lines, load_quarters, parse_tape_lines, read_tape


def test_sample_exact_counts_subset_and_seeded(spark):
    # Quarter A holds a large group of identical copies (made-up rows).
    rows = [("A", "same")] * 3000 + [("A", f"a{i}") for i in range(500)] + [("B", f"b{i}") for i in range(77)]
    df = spark.createDataFrame(rows, "quarter string, v string").repartition(5)
    got = sample_per_group(df, "quarter", 0.03, seed=42).collect()
    per_q = Counter(r["quarter"] for r in got)
    assert per_q == {"A": round(0.03 * 3500), "B": round(0.03 * 77)}
    src = Counter(tuple(r) for r in rows)
    for row, k in Counter(tuple(r) for r in got).items():
        assert k <= src[row]
    again = sample_per_group(df, "quarter", 0.03, seed=42).collect()
    assert Counter(tuple(r) for r in got) == Counter(tuple(r) for r in again)
    assert sample_per_group(df, "quarter", 1.0, seed=1).count() == len(rows)


def test_parse_lines(spark):
    fields = ["x"] * 50
    fields[1], fields[2], fields[22], fields[23] = "000000000001", "012022", "NA", "NULL"
    full = "|".join(fields)
    # Made-up raw lines: a full record with a carriage return, a short record,
    # a blank line, a junk line and a long record.
    lines = [full + "\r", "|000000000002|022022|R", "", "junk without separators", full + "|extra|more"]
    df = spark.createDataFrame([("2022Q1.csv", l) for l in lines], "file_name string, line string")
    got = parse_tape_lines(df).collect()
    assert len(got) == 4
    first = got[0]
    assert first["LOAN_ID"] == "000000000001" and first["DTI"] is None and first["CSCORE_B"] is None
    assert first["ZB_DTE"] == "x" and first["quarter"] == "2022Q1"
    assert got[1]["CHANNEL"] == "R" and got[1]["ORIG_RATE"] is None
    assert got[2]["LOAN_ID"] is None


def test_ingest_replaces_only_loaded_quarters(spark):
    out = tempfile.mkdtemp(prefix="tape-")
    l1 = spark.createDataFrame([("2022Q1.csv", "|1|012022"), ("2022Q2.csv", "|2|042022")], "file_name string, line string")
    ingest_lines(l1, out, ["2022Q1", "2022Q2"])
    l2 = spark.createDataFrame([("2022Q1.csv", "|3|012022")], "file_name string, line string")
    tape = ingest_lines(l2, out, ["2022Q1", "2022Q3"])
    assert sorted((r["quarter"], r["LOAN_ID"]) for r in tape.collect()) == [("2022Q1", "3"), ("2022Q2", "2")]
    ingest_lines(l2, out, ["2022Q1"])
    assert read_tape(spark, out).count() == 2
    with pytest.raises(FileNotFoundError):
        ingest_lines(l2, out, ["2023Q4"])


def test_load_quarters_fails_without_rows(spark, sf_small):
    from prepaylens.sources.tables import loan_months

    tape = loan_months(spark, sf_small)
    assert load_quarters(tape, ["2022Q1", "1999Q1"]).count() == tape.where("quarter = '2022Q1'").count()
    with pytest.raises(FileNotFoundError):
        load_quarters(tape, ["1999Q1"])
