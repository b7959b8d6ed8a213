"""Properties that must hold for any input: order and partitioning do not
matter, CPR rises with SMM, pools account for every labelled row, and the
portfolio curve ends at the total P&L."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from prepaylens.functions import smm_to_cpr
from prepaylens.operators.backtest import backtest_stats, portfolio_curves
from prepaylens.operators.cleaning import fixed_rate_rows, parse_rows
from prepaylens.operators.labels import label_prepayments
from prepaylens.operators.pools import actual_pools
from prepaylens.sources.tables import TAPE_SCHEMA, loan_months

COLS = [f.name for f in TAPE_SCHEMA.fields]
LABEL_COLUMNS = ["LOAN_ID", "ACT_PERIOD", "ORIG_RATE", "Zero_Bal_Code", "ZB_DTE"]

KEYS = [(loan, period) for loan in ["1", "2", "3"] for period in ["012022", "022022", "32022", "042022", "132022", None]]
ATTRS = st.tuples(
    st.sampled_from(["3.0", "3.25", "6.125", "x", None]),
    st.sampled_from(["01", "1", "03", None]),
    st.sampled_from(["FRM", "frm", "ARM", None]),
)


@st.composite
def loan_rows_strategy(draw):
    # Rows sharing a loan and reporting period are exact copies, as delivered tapes promise.
    attrs = {k: draw(ATTRS) for k in KEYS}
    keys = draw(st.lists(st.sampled_from(KEYS), min_size=1, max_size=25))
    return [(loan, period, *attrs[(loan, period)]) for loan, period in keys]


loan_rows = loan_rows_strategy()


def _tape(spark, rows):
    out = []
    for loan, period, rate, code, product in rows:
        d = dict.fromkeys(COLS)
        d.update(
            {"LOAN_ID": loan, "ACT_PERIOD": period, "ORIG_RATE": rate, "Zero_Bal_Code": code,
             "ZB_DTE": period if code else None, "PRODUCT": product, "quarter": "2022Q1"}
        )
        out.append(tuple(d[c] for c in COLS))
    return spark.createDataFrame(out, TAPE_SCHEMA)


def _pools(tape):
    return actual_pools(label_prepayments(parse_rows(fixed_rate_rows(tape, LABEL_COLUMNS))))


def _canon(df):
    return sorted(tuple(round(v, 12) if isinstance(v, float) else v for v in r) for r in df.collect())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=loan_rows)
def test_pools_ignore_order_and_partitioning(spark, rows):
    # Made-up loan rows; repeats and invalid months are part of the draw.
    a = _pools(_tape(spark, rows))
    b = _pools(_tape(spark, list(reversed(rows))).repartition(3))
    assert _canon(a) == _canon(b)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=loan_rows)
def test_pool_counts_cover_labelled_rows(spark, rows):
    lab = label_prepayments(parse_rows(fixed_rate_rows(_tape(spark, rows), LABEL_COLUMNS)))
    pooled = lab.where(F.col("month_idx").isNotNull() & F.col("orig_rate").isNotNull()).count()
    total = actual_pools(lab).agg(F.coalesce(F.sum("n_loans"), F.lit(0))).first()[0]
    assert total == pooled


def test_cpr_rises_with_smm(spark):
    smm = [i / 50 for i in range(51)]
    df = spark.createDataFrame([(s,) for s in smm], "s double")
    cpr = [r[0] for r in df.orderBy("s").select(smm_to_cpr("s")).collect()]
    assert all(b >= a for a, b in zip(cpr, cpr[1:]))
    # Strictly rising until (1 - smm)^12 vanishes in double precision.
    assert all(b > a for a, b in zip(cpr[:40], cpr[1:40]))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    pnl=st.lists(
        st.tuples(st.integers(1, 12), st.sampled_from([2.5, 3.0, 5.5]), st.one_of(st.none(), st.floats(-0.1, 0.1))),
        min_size=1,
        max_size=30,
        unique_by=lambda t: (t[0], t[1]),
    )
)
def test_portfolio_curve_ends_at_total(spark, pnl):
    rows = [(f"2022-{m:02d}", c, p, 1) for m, c, p in pnl]
    df = spark.createDataFrame(rows, "year_month string, coupon_bucket double, pnl double, position int")
    curve = portfolio_curves(df).orderBy("year_month", "coupon_bucket").collect()
    total = backtest_stats(df).first()["total_pnl"]
    assert abs(curve[-1]["cum_pnl"] - total) < 1e-12


def test_real_tape_pools_ignore_partitioning(spark, sf_small):
    tape = loan_months(spark, sf_small)
    assert _canon(_pools(tape)) == _canon(_pools(tape.repartition(7)))
