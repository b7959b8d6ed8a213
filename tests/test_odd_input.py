"""Input that the tape allows but rarely holds; all rows are made up for the tests."""

import math

import pytest

from prepaylens.functions import decimal_number, ieee_divide, month_index
from prepaylens.sources.tape import ingest_lines, origination_fields, parse_tape_lines


def raw_line(**fields):
    cells = [""] * 108
    for name, value in fields.items():
        cells[int(name[1:])] = value
    return "|".join(cells)


def test_text_with_a_line_end_is_no_number(spark):
    df = spark.createDataFrame([("5.0",), ("5.0\n",), ("5.0\r",), ("012022",), ("012022\n",)], "t string")
    got = df.select(decimal_number("t").alias("n"), month_index("t").alias("m")).collect()
    assert [r.n for r in got] == [5.0, None, None, 12022.0, None]
    assert got[3].m == 2022 * 12 and got[0].m is None


def test_division_by_negative_zero(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, -0.0), (-1.0, 0.0), (-1.0, -0.0), (0.0, -0.0)], "a double, b double")
    got = [r[0] for r in df.select(ieee_divide("a", "b")).collect()]
    assert got[:4] == [math.inf, -math.inf, -math.inf, math.inf] and math.isnan(got[4])


def test_one_carriage_return_is_dropped_and_every_file_loaded(spark, tmp_path):
    lines = spark.createDataFrame(
        [("2024Q1.csv", "|7|012024\r\r"), ("2023Q1.csv", "|8|012023\r"), ("2023Q1.csv", ""), ("2023Q1.csv", None)], "file_name string, line string"
    )
    assert sorted((r.LOAN_ID, r.ACT_PERIOD, r.quarter) for r in parse_tape_lines(lines).collect()) == [("7", "012024\r", "2024Q1"), ("8", "012023", "2023Q1")]
    assert ingest_lines(lines, str(tmp_path / "all")).count() == 2
    assert ingest_lines(lines, str(tmp_path / "one"), ["2023Q1", "2022Q1"]).count() == 1
    with pytest.raises(FileNotFoundError):
        ingest_lines(lines, str(tmp_path / "none"), ["2021Q1"])


def test_origination_months_and_age(spark):
    good = raw_line(f1="9", f2="32022", f13="122021", f14="22022", f18="012052", f15="3")
    bad = raw_line(f1="9", f2="42022", f13="132021", f14="NA", f15="3.5")
    rows = spark.createDataFrame([(good,), (good + "\r",), (bad,), ("|NA|012022",), ("junk",), (None,)], "line string")
    got = sorted(tuple(map(str, r)) for r in origination_fields(rows).collect())
    assert got == [("9", "32022", "2021-12-01", "2022-02-01", "2052-01-01", "3"), ("9", "42022", "None", "None", "None", "None")]
