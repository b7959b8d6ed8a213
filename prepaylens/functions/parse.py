"""Parsing of the tape's text fields into typed columns.

The tape arrives as text.  Numbers are accepted only when they are plain decimal
texts (optional sign, digits, optional fraction); anything else, including the
empty string, becomes NULL.  Months arrive as ``MMYYYY`` with the leading zero
sometimes missing; they are left-padded to six characters and the first six are
read.  Months are carried as an integer index ``year * 12 + month - 1`` so that
windows and joins on them stay cheap, and turned into dates or ``YYYY-MM`` keys
only where a result needs them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal text: optional sign, one or more digits, optional fraction.
# (\z, as $ would also match before a final line end)
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_number(c: str | Column) -> Column:
    """Text to double when it is a decimal text, else NULL (never raises)."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.cast("double"))


def month_index(c: str | Column) -> Column:
    """``MMYYYY`` text (leading zero optional) to ``year * 12 + month - 1``.

    The text is left-padded with '0' to six characters and its first six are
    read; anything that is not two month digits 01-12 followed by four year
    digits gives NULL.
    """
    c = _col(c)
    p = F.substring(F.lpad(c, 6, "0"), 1, 6)
    mm = F.substring(p, 1, 2)
    yyyy = F.substring(p, 3, 4)
    valid = p.rlike(r"^(0[1-9]|1[0-2])[0-9]{4}\z") & (yyyy != "0000")
    return F.when(valid, yyyy.cast("int") * 12 + mm.cast("int") - 1)


def month_start(index: str | Column) -> Column:
    """Month index to the first day of that month."""
    i = _col(index)
    return F.make_date(F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1))


def month_from_mmyyyy(c: str | Column) -> Column:
    """``MMYYYY`` text to the first day of its month, NULL when invalid."""
    return month_start(month_index(c))


def year_month_key(index: str | Column) -> Column:
    """Month index to its ``YYYY-MM`` key."""
    i = _col(index)
    return F.when(
        i.isNotNull(),
        F.concat(
            F.lpad(F.floor(i / 12).cast("int").cast("string"), 4, "0"),
            F.lit("-"),
            F.lpad((i % 12 + 1).cast("int").cast("string"), 2, "0"),
        ),
    )


def quarter_key(index: str | Column) -> Column:
    """Month index to its calendar quarter, like ``2022Q1``."""
    i = _col(index)
    quarter = F.format_string("%04dQ%d", F.floor(i / 12).cast("int"), (F.floor(i % 12 / 3) + 1).cast("int"))
    return F.when(i.isNotNull(), quarter)


def year_month_to_index(c: str | Column) -> Column:
    """``YYYY-MM`` key to a month index, NULL when the key is malformed."""
    c = _col(c)
    valid = c.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z")
    return F.when(
        valid, F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int") - 1
    )
