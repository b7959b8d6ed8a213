"""Physical plan checks: shuffles, pruning and staying in the JVM."""

import re

from prepaylens.operators.cleaning import crowded_loans, distinct_by_loan
from prepaylens.plans import actual, features, metrics, prices
from prepaylens.plans.panel import build_panel
from prepaylens.sources.tables import loan_months, market_rates


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_hot_paths(spark, sf_small):
    for job in (actual.actual_pool_cpr, features.burnout_features, metrics.loan_auc_standin, prices.price_signal_backtest):
        text = plan(job(spark, sf_small))
        assert "EvalPython" not in text and "PythonUDF" not in text, job.__name__


def test_panel_shuffles_once_on_loan(spark, sf_small):
    text = plan(build_panel(loan_months(spark, sf_small), market_rates(spark, sf_small)))
    loan_exchanges = re.findall(r"Exchange hashpartitioning\(loan_id#\d+", text)
    assert len(loan_exchanges) == 1
    # The only single-partition exchange is the month calendar of market rates.
    assert text.count("SinglePartition") == 1


def test_scan_reads_only_needed_columns(spark, sf_small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        text = plan(actual.actual_pool_cpr(spark, sf_small))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", text)
    assert scans, text
    cols = {c.split("#")[0] for c in scans[0].split(",")}
    assert cols == {"LOAN_ID", "ACT_PERIOD", "ORIG_RATE", "PRODUCT", "Zero_Bal_Code", "ZB_DTE"}
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", text)
    assert pushed and "IsNotNull(PRODUCT)" in pushed[0] and "IsNotNull(LOAN_ID)" in pushed[0]


def test_panel_moves_the_tape_once(spark, sf_small):
    text = plan(build_panel(loan_months(spark, sf_small), market_rates(spark, sf_small)))
    tape = [line for line in text.splitlines() if "Exchange hashpartitioning" in line and "rate_idx" not in line]
    assert len(tape) == 1 and "loan_id" in tape[0]
    # Nothing is aggregated between the scan of the tape and that exchange.
    below = text[text.index(tape[0]):text.index("FileScan", text.index(tape[0]))]
    assert "Aggregate" not in below


def test_copies_of_a_crowded_loan_collapse_before_the_shuffle(spark):
    rows = [("a", "012022")] * 300 + [("a", "022022")] + [(f"b{i}", "012022") for i in range(200)] + [(None, "012022")]
    tape = spark.createDataFrame(rows, "LOAN_ID string, ACT_PERIOD string")
    assert crowded_loans(tape) == ["a"]
    got = distinct_by_loan(tape, ["LOAN_ID", "ACT_PERIOD"])
    assert sorted(map(tuple, got.collect())) == sorted(set(rows[:-1]))
    assert "Union" in plan(got)
