"""Model operators on small made-up panels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from prepaylens.operators.features import NUMERIC_FEATURES
from prepaylens.operators.model import (
    LinearScorer,
    category_levels,
    class_weights,
    coded_terms,
    design_columns,
    dummy_levels,
    fit_logit,
    newton_terms,
    rank_weights,
    score_rows,
    scorer_from_table,
    split_summary,
)


def _panel(spark, n=3000, seed=11):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        x = rng.normal(size=len(NUMERIC_FEATURES))
        z = -2.0 + 1.2 * x[0] - 0.8 * x[5] + 0.5 * x[10]
        y = int(rng.random() < 1 / (1 + np.exp(-z)))
        month = 1 + i % 12
        rows.append(
            (f"{i:06d}", f"2022-{month:02d}-01", y, *[float(v) for v in x], ["CA", "TX", None][i % 3], "P", "R")
        )
    schema = "loan_id string, d string, y_next int, " + ", ".join(f"{c} double" for c in NUMERIC_FEATURES)
    schema += ", state string, purpose string, channel string"
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("act_period_dt", F.to_date("d")).drop("d")


def _newton(X, y, s, c):
    """Minimise 0.5|w|^2 + C sum s_i logloss_i with an unpenalised intercept."""
    Xb = np.hstack([X, np.ones((len(X), 1))])
    beta = np.zeros(Xb.shape[1])
    pen = np.eye(Xb.shape[1]) / c
    pen[-1, -1] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-Xb @ beta))
        g = Xb.T @ (s * (p - y)) + pen @ beta
        H = (Xb * (s * p * (1 - p))[:, None]).T @ Xb + pen
        step = np.linalg.solve(H, g)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    return beta


import pytest


@pytest.mark.parametrize("solver", ["newton", "lbfgs"])
def test_fit_matches_newton_solution(spark, solver):
    panel = _panel(spark)
    levels = dummy_levels(panel)
    assert levels == {"state": ["TX"], "purpose": [], "channel": []}
    cols = design_columns(levels)
    fit = fit_logit(panel, cols, c=1.0, tol=1e-12, max_iter=1000, solver=solver)
    pdf = panel.select(*[e.alias(n) for n, e in cols], "y_next").toPandas()
    X = pdf[[n for n, _ in cols]].to_numpy()
    mean, sd = X.mean(axis=0), X.std(axis=0)
    sd[sd == 0] = 1.0
    Xs = (X - mean) / sd
    y = pdf["y_next"].to_numpy().astype(float)
    n, npos = len(y), y.sum()
    s = np.where(y == 1, n / (2 * npos), n / (2 * (n - npos)))
    beta = _newton(Xs, y, s, 1.0)
    got = np.array([t[1] for t in fit.scorer.terms] + [fit.scorer.intercept])
    assert np.abs(got - beta).max() < (1e-8 if solver == "newton" else 1e-4)
    assert fit.n_pos == int(npos)


def test_scorer_round_trip_and_score(spark):
    scorer = LinearScorer(-1.0, (("refi_incentive", 2.0, 0.5, 2.0), ("state_TX", 1.0, 0.0, 1.0)))
    again = scorer_from_table(scorer.table(spark))
    assert again.intercept == -1.0 and set(again.terms) == set(scorer.terms)
    df = spark.createDataFrame([(1.5, "TX"), (0.5, None)], "refi_incentive double, state string")
    got = [r["smm_pred"] for r in score_rows(df, again).collect()]
    assert abs(got[0] - 1 / (1 + np.exp(-(-1.0 + 2.0 * 0.5 + 1.0)))) < 1e-12
    assert abs(got[1] - 1 / (1 + np.exp(1.0))) < 1e-12


def test_category_levels_reference(spark):
    df = spark.createDataFrame([("R",), ("B",), (None,), ("C",)], "channel string")
    got = {r["level"]: r["is_reference"] for r in category_levels(df, ["channel"]).collect()}
    assert got == {"B": True, "C": False, "R": False}
    assert dummy_levels(df, ["channel"]) == {"channel": ["C", "R"]}


def test_rank_weights_ties_and_intercept(spark):
    w = spark.createDataFrame(
        [("intercept", 9.0), ("b", -1.0), ("a", 1.0), ("c", 0.5)], "feature string, weight double"
    )
    got = [(r["rank"], r["feature"]) for r in rank_weights(w, 2).collect()]
    assert got == [(1, "a"), (2, "b")]


def test_split_and_class_weights(spark):
    panel = _panel(spark, 1200)
    rows = {r["split"]: r for r in split_summary(panel).collect()}
    assert rows["train"]["n_rows"] + rows["test"]["n_rows"] == 1200
    assert str(rows["test"]["last_month"]) == "2022-12-01"
    cw = {r["y_next"]: r["weight"] for r in class_weights(panel).collect()}
    counts = {r["y_next"]: r["count"] for r in panel.groupBy("y_next").count().collect()}
    assert abs(cw[1] - 1200 / (2 * counts[1])) < 1e-12


def test_sums_by_code_equal_dense_products():
    rng, sizes = np.random.default_rng(3), [4, 0, 2]
    n, m, k = 500, 3, 3 + 6 + 1
    x, y = rng.normal(size=(m, n)), (rng.random(n) < 0.2).astype(float)
    codes = [rng.integers(0, size + 1, n) for size in sizes]
    dummies = [code[:, None] == np.arange(1, size + 1) for code, size in zip(codes, sizes)]
    dense = np.hstack([x.T, *dummies, np.ones((n, 1))])
    beta = rng.normal(size=k)
    want = newton_terms(dense, y, beta, 3.0, 0.6)
    assert np.allclose(coded_terms(x, codes, sizes, y, beta, 3.0, 0.6), want, rtol=1e-10)


def test_score_looks_levels_up_instead_of_testing_each(spark):
    terms = tuple((f"state_{s}", 0.1 * i, 0.2, 0.5) for i, s in enumerate(["AK", "AL", "CA", "TX"]))
    rows = spark.createDataFrame([("CA",), ("NY",), (None,)], "state string")
    scored = rows.select(LinearScorer(1.0, terms).linear().alias("z"))
    rest = 1.0 - sum(0.1 * i * 0.2 / 0.5 for i in range(4))
    assert [r["z"] for r in scored.collect()] == pytest.approx([rest + 0.4, rest, rest])
    assert "CASE" not in scored._jdf.queryExecution().executedPlan().toString()
