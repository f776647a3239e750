"""Exact ratios and rounding.

Rounding a double to a few places can land on the wrong side of a tie
(57/800 is 0.07125 exactly, but not as a double).  Integer and decimal
arithmetic gives the answer a person computes by hand.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_percent(part, whole) -> Column:
    """100 * part / whole rounded half away from zero to a whole ``bigint``.

    ``part`` and ``whole`` are non-negative counts; NULL when ``whole`` is 0 or NULL.
    """
    part, whole = _col(part).cast("bigint"), _col(whole).cast("bigint")
    return F.when(whole > 0, floor_div(part * 200 + whole, whole * 2))


def floor_div(num, den) -> Column:
    """Exact integer floor division of non-negative ``bigint`` values below 2**53.

    ``num - num mod den`` is a multiple of ``den``, so the double quotient is exact.
    """
    num, den = _col(num), _col(den)
    return ((num - F.pmod(num, den)) / den).cast("bigint")


def ratio(part, whole) -> Column:
    """part / whole as a double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))


def mean_of(total, count) -> Column:
    """A mean from an exact total and a count; NULL when the count is 0."""
    return F.try_divide(_col(total).cast("double"), _col(count).cast("double"))
