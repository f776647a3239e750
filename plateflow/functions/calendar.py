"""Calendar arithmetic on dates and wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_minutes(start, end) -> Column:
    """Minutes from ``start`` to ``end``, truncated toward zero.

    The difference of wall-clock timestamps is an interval, which does not
    depend on the session's time zone or its daylight saving changes.
    """
    return F.call_function("div", _col(end) - _col(start), F.expr("INTERVAL '1' MINUTE"))


def sunday_week_of_year(d) -> Column:
    """Week of the year with weeks starting on Sunday, 0-53.

    Days before the year's first Sunday are week 0, as in the C ``%U`` format.
    """
    d = _col(d)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def weeks_from(d, anchor: str) -> Column:
    """Seven-day period of ``d`` counted from ``anchor``: anchor..anchor+6 is week 1."""
    return (F.floor(F.datediff(_col(d), F.lit(anchor).cast("date")) / 7) + 1).cast("int")


# English weekday names, Sunday first, as numbered by ``dayofweek`` (1-7).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def weekday_name(day_of_week) -> Column:
    """English name of a weekday number (Sunday = 1), e.g. after grouping by it."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), _col(day_of_week))


def month_start(d) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(d)), "month")


def months_between_starts(later, earlier) -> Column:
    """Whole calendar months from one month start to another."""
    later, earlier = _col(later), _col(earlier)
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def hour_start(ts) -> Column:
    """The wall-clock hour a ``timestamp_ntz`` falls in, as ``timestamp_ntz``.

    Built from the timestamp's own fields, so no session time zone (and no
    daylight-saving gap) is involved.
    """
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a naive datetime, independent of any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
