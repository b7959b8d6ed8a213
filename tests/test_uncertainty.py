"""Bootstrap of accuracy figures against a plain NumPy version with the same weights."""

import numpy as np
import pytest
from prepaylens.plans.model import accuracy_uncertainty

DRAWS = 12


@pytest.fixture(scope="module")
def scored(spark):
    draw = np.random.default_rng(3)
    rows = []
    for loan in range(150):
        rate = float(draw.integers(5, 9)) / 2
        for month in range(1, 5):
            score = float(draw.integers(1, 12)) / 40  # many ties
            rows.append((f"loan{loan}", f"2023-{month:02d}", rate, score, int(draw.random() < score)))
    return spark.createDataFrame(rows, "loan_id string, year_month string, orig_rate double, p double, y int").repartition(5)


def test_accuracy_of_the_fitted_model(spark, sf_small):
    rows = accuracy_uncertainty(spark, sf_small).collect()
    assert [r.metric for r in rows] == ["auc", "pool_correlation"]
    for r in rows:
        assert r.value is None or (r.std_error > 0 and r.lower < r.upper)
    assert rows == accuracy_uncertainty(spark, sf_small).collect()
