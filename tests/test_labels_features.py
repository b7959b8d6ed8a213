"""Labels and features on small made-up loans, including dirty rows."""


from prepaylens.operators.cleaning import fixed_rate_rows, parse_rows
from prepaylens.operators.features import loan_history, rate_incentive, row_features
from prepaylens.operators.labels import label_prepayments
from prepaylens.operators.market import attach_market_rate, rate_lookup
from prepaylens.sources.tables import TAPE_SCHEMA

COLS = [f.name for f in TAPE_SCHEMA.fields]


def tape(spark, rows):
    full = []
    for r in rows:
        d = dict.fromkeys(COLS)
        d.update({"ORIG_RATE": "6.0", "ORIG_UPB": "200000", "OLTV": "80", "PURPOSE": "P", "STATE": "CA",
                  "ORIG_TERM": "360", "quarter": "2022Q1", "PRODUCT": "FRM"})
        d.update(r)
        full.append(tuple(d[c] for c in COLS))
    return spark.createDataFrame(full, TAPE_SCHEMA)


def labelled(df, strict=False):
    rows = parse_rows(fixed_rate_rows(df, ["LOAN_ID", "ACT_PERIOD", "ORIG_RATE", "Zero_Bal_Code", "ZB_DTE"]))
    return label_prepayments(rows, strict=strict)


def test_events_labels_and_censoring(spark):
    # One loan with events 0, 1, 0, 1, 0 in consecutive months (made up).
    periods = ["012022", "022022", "032022", "042022", "052022"]
    ev = [False, True, False, True, False]
    rows = [
        {"LOAN_ID": "1", "ACT_PERIOD": p, "Zero_Bal_Code": "01" if e else None, "ZB_DTE": p if e else None}
        for p, e in zip(periods, ev)
    ]
    # A copy of a row, and an ARM row, both ignored.
    rows += [dict(rows[0]), {"LOAN_ID": "1", "ACT_PERIOD": "062022", "PRODUCT": "ARM"}]
    df = labelled(tape(spark, rows)).orderBy("act_period_dt")
    got = [(r["act_period"], r["event_prepay"], r["y_next"]) for r in df.collect()]
    assert got == [("012022", 0, 1), ("022022", 1, 0), ("032022", 0, 1)]
    strict = labelled(tape(spark, rows), strict=True).collect()
    assert [(r["act_period"], r["y_next"]) for r in strict] == [("012022", 1)]


def test_event_code_and_month_rules(spark):
    rows = [
        {"LOAN_ID": "a", "ACT_PERIOD": "012022", "Zero_Bal_Code": "01", "ZB_DTE": "012022"},
        {"LOAN_ID": "b", "ACT_PERIOD": "012022", "Zero_Bal_Code": "1", "ZB_DTE": "12022"},
        {"LOAN_ID": "c", "ACT_PERIOD": "012022", "Zero_Bal_Code": "03", "ZB_DTE": "012022"},
        {"LOAN_ID": "d", "ACT_PERIOD": "012022", "Zero_Bal_Code": "011", "ZB_DTE": "012022"},
        {"LOAN_ID": "e", "ACT_PERIOD": "012022", "Zero_Bal_Code": "01", "ZB_DTE": "022022"},
        {"LOAN_ID": "f", "ACT_PERIOD": None, "Zero_Bal_Code": "01", "ZB_DTE": None},
    ]
    got = {r["loan_id"]: r["event_prepay"] for r in labelled(tape(spark, rows)).collect()}
    assert got == {"a": 1, "b": 1, "c": 0, "d": 0, "e": 0, "f": 0}


def test_fixed_rate_filter_is_case_insensitive_without_trim(spark):
    rows = [
        {"LOAN_ID": "1", "ACT_PERIOD": "012022", "PRODUCT": "FRM"},
        {"LOAN_ID": "2", "ACT_PERIOD": "012022", "PRODUCT": "frm"},
        {"LOAN_ID": "3", "ACT_PERIOD": "012022", "PRODUCT": "FRM "},
        {"LOAN_ID": "4", "ACT_PERIOD": "012022", "PRODUCT": None},
        {"LOAN_ID": "5", "ACT_PERIOD": "012022", "PRODUCT": "ARM"},
    ]
    ids = sorted(r[0] for r in fixed_rate_rows(tape(spark, rows), ["LOAN_ID", "ACT_PERIOD"]).collect())
    assert ids == ["1", "2"]


def _features(spark, rows, rates):
    rows_df = parse_rows(fixed_rate_rows(tape(spark, rows), ["LOAN_ID", "ACT_PERIOD", "ORIG_RATE", "ORIG_UPB",
                                                              "CURRENT_UPB", "OLTV", "CSCORE_B"]))
    lk = rate_lookup(spark.createDataFrame(rates, "year_month string, market_rate double"))
    return row_features(loan_history(rate_incentive(attach_market_rate(rows_df, lk))))


def test_market_rate_as_of_fill(spark):
    rows = [{"LOAN_ID": "1", "ACT_PERIOD": p} for p in ["012022", "022022", "032022", "042022", "052022"]]
    df = _features(spark, rows, [("2022-02", 4.0), ("2022-04", 5.0)]).orderBy("month_idx")
    assert [r["market_rate"] for r in df.collect()] == [4.0, 4.0, 4.0, 5.0, 5.0]


def test_age_and_burnout(spark):
    # Incentives 0.5, 0.6, NULL (no rate for a loan without a note rate is not possible,
    # so NULL comes from a missing note rate), 1.0.
    rows = [
        {"LOAN_ID": "1", "ACT_PERIOD": "112022", "ORIG_RATE": "5.5"},
        {"LOAN_ID": "1", "ACT_PERIOD": "122022", "ORIG_RATE": "5.6"},
        {"LOAN_ID": "1", "ACT_PERIOD": "012023", "ORIG_RATE": "junk"},
        {"LOAN_ID": "1", "ACT_PERIOD": "022023", "ORIG_RATE": "6.0"},
    ]
    df = _features(spark, rows, [("2022-11", 5.0)]).orderBy("month_idx").collect()
    assert [r["age_m"] for r in df] == [0, 1, 2, 3]
    assert [r["burnout_months"] for r in df] == [0, 1, 1, 2]
    assert df[2]["refi_incentive"] is None and df[2]["rate_ratio"] is None


def test_incentive_clip_and_ratio_bins(spark):
    rows = [
        {"LOAN_ID": "1", "ACT_PERIOD": "012022", "ORIG_RATE": "0.0"},
        {"LOAN_ID": "2", "ACT_PERIOD": "012022", "ORIG_RATE": "20"},
        {"LOAN_ID": "3", "ACT_PERIOD": "012022", "ORIG_RATE": "5.0"},
    ]
    got = {r["loan_id"]: r for r in _features(spark, rows, [("2022-01", 5.0)]).collect()}
    assert got["1"]["refi_incentive"] == -5.0 and got["1"]["rate_ratio"] == 0.5 and got["1"]["rate_ratio_bin"] == 1.0
    assert got["2"]["refi_incentive"] == 5.0 and got["2"]["rate_ratio"] == 2.0 and got["2"]["rate_ratio_bin"] == 5.0
    assert got["3"]["rate_ratio"] == 1.0 and got["3"]["rate_ratio_bin"] == 3.0


def test_current_ltv_edges(spark):
    rows = [
        {"LOAN_ID": "1", "ACT_PERIOD": "012022", "ORIG_UPB": "0", "CURRENT_UPB": "1"},
        {"LOAN_ID": "2", "ACT_PERIOD": "012022", "ORIG_UPB": "0", "CURRENT_UPB": "0"},
        {"LOAN_ID": "3", "ACT_PERIOD": "012022", "ORIG_UPB": "100000", "CURRENT_UPB": "50000", "OLTV": "80"},
        {"LOAN_ID": "4", "ACT_PERIOD": "012022", "ORIG_UPB": "-1", "CURRENT_UPB": "5"},
    ]
    got = {r["loan_id"]: r for r in _features(spark, rows, [("2022-01", 5.0)]).collect()}
    assert got["1"]["current_ltv"] == 200.0
    assert got["2"]["current_ltv"] is None
    assert abs(got["3"]["current_ltv"] - 40.0) < 1e-9
    assert got["4"]["log_orig_upb"] is None


def test_rows_without_loan_id_are_dropped(spark):
    rows = [{"LOAN_ID": None, "ACT_PERIOD": "012022"}, {"LOAN_ID": "7", "ACT_PERIOD": "012022"}]
    assert [r["loan_id"] for r in labelled(tape(spark, rows)).collect()] == ["7"]
