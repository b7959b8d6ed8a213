"""Column expressions: parsing of delivered text, bounded arithmetic and bins."""

from prepaylens.functions.parse import (
    decimal_number,
    month_from_mmyyyy,
    month_index,
    month_start,
    quarter_key,
    year_month_key,
    year_month_to_index,
)
from prepaylens.functions.numeric import (
    clip,
    coupon_bucket,
    count_edges_below,
    ieee_divide,
    logistic,
    right_closed_bin,
    smm_to_cpr,
)

__all__ = [
    "clip",
    "count_edges_below",
    "coupon_bucket",
    "decimal_number",
    "ieee_divide",
    "logistic",
    "month_from_mmyyyy",
    "month_index",
    "month_start",
    "quarter_key",
    "right_closed_bin",
    "smm_to_cpr",
    "year_month_key",
    "year_month_to_index",
]
