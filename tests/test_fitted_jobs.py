"""Fitted-model jobs checked against brute-force pandas computations and round trips."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from prepaylens.operators.model import score_rows, with_split
from prepaylens.plans import features, model


@pytest.fixture(scope="module")
def run(spark, sf_small):
    return model.model_run(spark, sf_small)


def _scored_pdf(spark, run):
    panel = spark.read.parquet(run.panel_path)
    return score_rows(panel, run.fit.scorer).select("year_month", "orig_rate", "y_next", "smm_pred", "act_period_dt").toPandas()


def test_pool_cpr_matches_pandas(spark, sf_small, run):
    pdf = _scored_pdf(spark, run)
    pdf["coupon_bucket"] = np.round(pdf["orig_rate"] * 2) / 2
    exp = pdf.groupby(["year_month", "coupon_bucket"]).agg(
        smm_model=("smm_pred", "mean"), smm_actual=("y_next", "mean"), n_loans=("y_next", "size")
    )
    got = model.pool_cpr(spark, sf_small).toPandas().set_index(["year_month", "coupon_bucket"]).sort_index()
    exp = exp.sort_index()
    assert len(got) == len(exp)
    assert np.allclose(got["smm_model"], exp["smm_model"], rtol=1e-9)
    assert np.allclose(got["smm_actual"], exp["smm_actual"], rtol=1e-12)
    assert (got["n_loans"].to_numpy() == exp["n_loans"].to_numpy()).all()
    assert np.allclose(got["cpr_model"], 100 * (1 - (1 - exp["smm_model"]) ** 12), rtol=1e-9)


def test_holdout_auc_matches_pairwise(spark, sf_small, run):
    panel = spark.read.parquet(run.panel_path)
    test = with_split(panel).where(~F.col("is_train"))
    pdf = score_rows(test, run.fit.scorer).select("smm_pred", "y_next").toPandas()
    pos = pdf.loc[pdf.y_next == 1, "smm_pred"].to_numpy()
    neg = pdf.loc[pdf.y_next == 0, "smm_pred"].to_numpy()
    got = model.holdout_auc(spark, sf_small).first()
    if len(pos) == 0 or len(neg) == 0:
        assert got["auc"] is None
        return
    diff = pos[:, None] - neg[None, :]
    exp = ((diff > 0).sum() + 0.5 * (diff == 0).sum()) / (len(pos) * len(neg))
    assert abs(got["auc"] - exp) < 1e-12
    assert got["n_pos"] == len(pos) and got["n_neg"] == len(neg)


def test_solvers_agree_on_the_panel(spark, sf_small, run):
    from prepaylens.operators.model import design_columns, fit_logit

    panel = spark.read.parquet(run.panel_path)
    train = with_split(panel).where("is_train")
    mllib = fit_logit(train, design_columns(run.levels), tol=1e-12, max_iter=2000, solver="lbfgs")
    a = np.array([t[1] for t in run.fit.scorer.terms])
    b = np.array([t[1] for t in mllib.scorer.terms])
    assert np.abs(a - b).max() < 1e-3


def test_no_lookahead_trades_match_pandas(spark, sf_small):
    merged = model.pools_with_prices(spark, sf_small).toPandas().sort_values(["year_month", "coupon_bucket"])
    got = model.trades_no_lookahead(spark, sf_small).toPandas().set_index(["year_month", "coupon_bucket"]).sort_index()
    df = merged.sort_values(["coupon_bucket", "year_month"]).copy()
    g = df.groupby("coupon_bucket")["price"]
    mean, sd = g.transform(lambda s: s.expanding().mean()), g.transform(lambda s: s.expanding().std())
    df["price_z"] = np.where(sd > 0, (df["price"] - mean) / sd, 0.0)
    month_mean = df.groupby("year_month")["cpr_model"].agg(["sum", "count"]).sort_index().cumsum()
    df["mean_cpr"] = df["year_month"].map(month_mean["sum"] / month_mean["count"])
    df["signal"] = df["cpr_model"] - (df["mean_cpr"] - 5 * df["price_z"])
    df["position"] = np.where(df["signal"] < -2, 1, np.where(df["signal"] > 2, -1, 0))
    df = df.set_index(["year_month", "coupon_bucket"]).sort_index()
    assert np.allclose(got["price_z"], df["price_z"], atol=1e-9)
    assert (got["position"].to_numpy() == df["position"].to_numpy()).all()


def test_approx_ltv_deciles_rank_bound(spark, sf_small):
    from prepaylens.operators.cleaning import fixed_rate_rows
    from prepaylens.functions import decimal_number
    from prepaylens.sources.tables import loan_months

    vals = sorted(
        r[0]
        for r in fixed_rate_rows(loan_months(spark, sf_small), ["LOAN_ID", "ACT_PERIOD", "OLTV"])
        .select(decimal_number("OLTV"))
        .collect()
        if r[0] is not None
    )
    n = len(vals)
    got = features.approx_ltv_deciles(spark, sf_small).orderBy("q").collect()
    assert [round(r["q"], 1) for r in got] == [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
    edges = [r["edge"] for r in got]
    assert edges == sorted(edges)
    for r in got:
        lo = np.searchsorted(vals, r["edge"], side="left")
        hi = np.searchsorted(vals, r["edge"], side="right")
        target = r["q"] * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
        assert r["edge"] in vals
    assert not math.isnan(edges[0])
