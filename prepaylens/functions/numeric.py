"""Arithmetic helpers that keep NULLs and follow the model's numeric rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(c: str | Column, lower: float | None = None, upper: float | None = None) -> Column:
    """Clamp into [lower, upper] while keeping NULL as NULL.

    ``least``/``greatest`` skip NULLs, which would turn a missing value into a
    bound; this clamp never does.
    """
    c = _col(c)
    out = c
    if lower is not None and upper is not None:
        return F.when(c < lower, F.lit(float(lower))).when(c > upper, F.lit(float(upper))).otherwise(c)
    if lower is not None:
        out = F.when(c < lower, F.lit(float(lower))).otherwise(c)
    if upper is not None:
        out = F.when(c > upper, F.lit(float(upper))).otherwise(c)
    return out


def ieee_divide(a: str | Column, b: str | Column) -> Column:
    """Double division with IEEE results for a zero divisor.

    Spark raises on division by zero under ANSI mode; the model's ratios are
    defined with IEEE semantics instead: x / 0 is +inf or -inf by the signs of x
    and of the zero, 0 / 0 and NaN inputs give NaN.
    """
    a, b = _col(a).cast("double"), _col(b).cast("double")
    # A zero to the power of -1 is an infinity with the zero's sign.
    return F.when(b != 0, a / b).otherwise(a * F.pow(b, F.lit(-1.0)))


def logistic(c: str | Column, slope: float = 1.0, centre: float = 0.0) -> Column:
    """``1 / (1 + exp(-slope * (x - centre)))``."""
    return 1.0 / (1.0 + F.exp(-slope * (_col(c) - centre)))


def coupon_bucket(rate: str | Column) -> Column:
    """Note rate to the nearest half point, ties to even (2 x rate, banker's rounding)."""
    return (F.bround(_col(rate) * 2.0, 0) / 2.0).cast("double")


def smm_to_cpr(smm: str | Column) -> Column:
    """Monthly prepayment probability to annualised CPR in percent."""
    return 100.0 * (1.0 - F.pow(1.0 - _col(smm), 12.0))


def right_closed_bin(c: str | Column, edges: Sequence[float]) -> Column:
    """Label 1..len(edges)-1 for the right-closed bin (e_i, e_{i+1}] holding x.

    Values at or below the first edge, above the last one, or NULL get NULL.
    """
    c = _col(c)
    out = None
    for i in range(1, len(edges)):
        cond = (c > edges[i - 1]) & (c <= edges[i])
        out = F.when(cond, F.lit(float(i))) if out is None else out.when(cond, F.lit(float(i)))
    return out.otherwise(F.lit(None).cast("double"))


def count_edges_below(c: str | Column, edges: Sequence[float] | Column) -> Column:
    """Number of edges strictly below x; NULL for NULL x.

    ``edges`` is either a Python list of literals or an array column.
    """
    c = _col(c)
    arr = edges if isinstance(edges, Column) else F.array(*[F.lit(float(e)) for e in edges])
    return F.when(c.isNotNull(), F.size(F.filter(arr, lambda e: e < c)).cast("int"))
