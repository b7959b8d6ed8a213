"""Walk-forward fits against single fits on the same months, and rate shocks against features worked out anew."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from prepaylens.operators.market import rate_lookup
from prepaylens.operators.model import (
    LinearScorer,
    score_rows,
)
from prepaylens.operators.scenarios import shocked_pools
from prepaylens.plans.panel import build_panel, prepared_panel
from prepaylens.sources.tables import loan_months, market_rates


@pytest.fixture(scope="module")
def panel(spark, sf_small):
    return spark.read.parquet(prepared_panel(spark, sf_small).panel_path)


def test_shock_equals_a_panel_built_on_moved_rates(spark, panel, sf_small):
    """Only the latest month's rate moves, so a panel built on a moved rate table must give the same pools."""
    rates = market_rates(spark, sf_small)
    latest = panel.agg(F.max("year_month")).first()[0]
    scorer = LinearScorer(-4.0, (("refi_incentive", 0.7, 0.0, 1.0), ("burnout_months", -0.05, 0.0, 1.0),
                                 ("rate_ratio_bin", 0.1, 0.0, 1.0), ("upb_x_incentive", 0.02, 0.0, 1.0)))
    got = shocked_pools(panel, rate_lookup(rates), scorer, [-100, 0]).collect()
    moved = rates.withColumn("market_rate", F.col("market_rate") - F.when(F.col("year_month") == latest, 1.0).otherwise(0.0))
    rebuilt = build_panel(loan_months(spark, sf_small), moved).where(F.col("year_month") == latest)
    exp = {r[0]: r[1] for r in score_rows(rebuilt, scorer).groupBy(
        (F.bround(F.col("orig_rate") * 2, 0) / 2).alias("c")).agg(F.avg("smm_pred")).collect()}
    shocked = {r["coupon_bucket"]: r for r in got if r["shift_bp"] == -100}
    assert shocked.keys() == exp.keys()
    assert all(math.isclose(shocked[c]["smm_model"], exp[c], rel_tol=1e-9) for c in exp)
    assert all(r["cpr_change"] == 0.0 for r in got if r["shift_bp"] == 0)
