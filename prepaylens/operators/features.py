"""Loan-month features of the prepayment model.

Row-wise features are plain column expressions.  The three that look along a
loan's history (next-month label, loan age, burnout) are window expressions
over the same ``loan_id`` window, so together they cost one shuffle and one
sort.  The market rate is attached before that window with a broadcast join of
the month calendar, which runs map-side.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepaylens.functions import clip, ieee_divide, logistic, right_closed_bin
from prepaylens.operators.labels import loan_running, loan_window

# The twenty numeric model features, in design-matrix order.
NUMERIC_FEATURES = [
    "refi_incentive",
    "refi_incentive_sigmoid",
    "rate_ratio",
    "burnout_months",
    "burnout_factor",
    "age_m",
    "seasoning_ramp",
    "ltv",
    "current_ltv",
    "log_orig_upb",
    "fico",
    "dti",
    "season_sin",
    "season_cos",
    "is_summer",
    "fico_x_incentive",
    "age_x_incentive",
    "upb_x_incentive",
    "ltv_bin",
    "rate_ratio_bin",
]

# Categorical columns turned into dummies, in design-matrix order.
CATEGORICAL_FEATURES = ["state", "purpose", "channel"]

PANEL_KEYS = ["loan_id", "act_period_dt", "year_month", "orig_rate", "y_next"]

# Bin edges: original LTV bins 1-6 and note-to-market rate-ratio bins 1-5 (right-closed).
LTV_BIN_EDGES = [0, 60, 70, 80, 90, 100, 200]
RATE_RATIO_BIN_EDGES = [0.0, 0.8, 0.9, 1.0, 1.1, 2.0]

# Incentive above which a month counts as in the money, and the burnout cap.
IN_THE_MONEY = 0.5
BURNOUT_CAP = 120
SEASONING_MONTHS = 30.0


def rate_incentive(df: DataFrame) -> DataFrame:
    """Refinancing incentive, its logistic transform, rate ratio and ratio bin."""
    df = df.withColumns(
        {
            "refi_incentive": clip(F.col("orig_rate") - F.col("market_rate"), -5.0, 5.0),
            "rate_ratio": clip(ieee_divide("orig_rate", "market_rate"), 0.5, 2.0),
        }
    )
    return df.withColumns(
        {
            "refi_incentive_sigmoid": logistic("refi_incentive", slope=2.0, centre=0.5),
            "rate_ratio_bin": right_closed_bin("rate_ratio", RATE_RATIO_BIN_EDGES),
        }
    )


def loan_history(df: DataFrame) -> DataFrame:
    """Loan age and burnout from the loan's own history (one window pass).

    ``age_m`` is the months since the loan's earliest reporting month;
    ``burnout_months`` the running count of in-the-money months up to and
    including this one, capped; NULL incentive never counts.
    """
    whole = loan_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    in_money = F.when(F.col("refi_incentive") > IN_THE_MONEY, 1).otherwise(0)
    return df.withColumns(
        {
            "age_m": (F.col("month_idx") - F.min("month_idx").over(whole)).cast("int"),
            "burnout_months": F.least(F.sum(in_money).over(loan_running()), F.lit(BURNOUT_CAP)).cast("int"),
        }
    )


def seasoning(df: DataFrame) -> DataFrame:
    """Seasoning ramp from loan age, and calendar seasonality of the month."""
    month = (F.col("month_idx") % 12 + 1).cast("int")
    angle = 2.0 * math.pi * month / 12.0
    return df.withColumns(
        {
            "seasoning_ramp": clip(F.col("age_m") / SEASONING_MONTHS, 0.0, 1.0),
            "season_sin": F.sin(angle),
            "season_cos": F.cos(angle),
            "is_summer": F.when(month.isin(6, 7, 8), 1).otherwise(0),
        }
    )


def burnout_decay(df: DataFrame) -> DataFrame:
    """``1 / (1 + burnout_months / 12)``."""
    return df.withColumn("burnout_factor", 1.0 / (1.0 + F.col("burnout_months") / 12.0))


def ltv_balance(df: DataFrame) -> DataFrame:
    """Current LTV (capped at 200, no floor), log original balance, original LTV bin.

    The property value is taken as ``orig_upb / (ltv / 100)``; divisions follow
    IEEE rules, so a zero value gives +inf (capped to 200) and 0 / 0 gives NaN,
    reported as NULL.
    """
    prop_value = ieee_divide("orig_upb", F.col("ltv") / 100.0)
    cur_ltv = ieee_divide("current_upb", prop_value) * 100.0
    return df.withColumns(
        {
            "current_ltv": F.when(~F.isnan(cur_ltv), clip(cur_ltv, upper=200.0)),
            "log_orig_upb": F.log1p("orig_upb"),
            "ltv_bin": right_closed_bin("ltv", LTV_BIN_EDGES),
        }
    )


def interactions(df: DataFrame) -> DataFrame:
    """Incentive times credit score, loan age and log original balance."""
    return df.withColumns(
        {
            "fico_x_incentive": F.col("fico") * F.col("refi_incentive"),
            "age_x_incentive": F.col("age_m") * F.col("refi_incentive"),
            "upb_x_incentive": F.col("log_orig_upb") * F.col("refi_incentive"),
        }
    )


def history_features(df: DataFrame) -> DataFrame:
    """Features computed from the row alone, after ``loan_history`` and ``ltv_balance``."""
    return interactions(burnout_decay(seasoning(df)))


def row_features(df: DataFrame) -> DataFrame:
    """Features computed from the row alone (after ``loan_history``)."""
    return history_features(ltv_balance(df))


def drop_incomplete(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows missing any of ``columns`` (NULL categoricals elsewhere survive)."""
    return df.na.drop(subset=columns)


def select_panel(df: DataFrame) -> DataFrame:
    """The 28-column model panel layout, complete rows only."""
    cats = [c for c in CATEGORICAL_FEATURES if c in df.columns]
    return drop_incomplete(df.select(*PANEL_KEYS, *NUMERIC_FEATURES, *cats), NUMERIC_FEATURES)
