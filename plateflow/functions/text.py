"""Text cleaning for the raw order and courier feeds.

Feeds spell "nothing" as NULL, as an empty or blank string, or as the word
``null`` in any letter case.  Measures arrive as text with unit suffixes
(``13.4km``, ``20 mins``).  Each helper returns a Column expression, so the
cleaning stays inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number once units and spaces are gone: 20, 13.4, .5, 7.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Pickup stamps as the courier app writes them.
PICKUP_FORMAT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Unit suffixes stripped (in any letter case) from distances and durations, longest first.
DISTANCE_UNITS = ["km"]
DURATION_UNITS = ["minutes", "minute", "mins", "min"]
# A comma-separated list of topping ids; spaces may surround each id.
ID_LIST = r"^ *[0-9]+ *(, *[0-9]+ *)*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True when text is NULL, blank after trimming spaces, or 'null' in any case."""
    c = _col(c)
    trimmed = F.trim(c)
    return c.isNull() | (trimmed == F.lit("")) | (F.lower(trimmed) == F.lit("null"))


def blank_if_missing(c) -> Column:
    """Missing text becomes '' and anything else is kept exactly."""
    c = _col(c)
    return F.when(is_missing(c), F.lit("")).otherwise(c)


def _strip_unit(c: Column, units: list[str]) -> Column:
    """Remove spaces, then one trailing unit from ``units`` (longest first), any case.

    Plain string functions, no regular expression: this runs on every trip row.
    """
    text = F.replace(c, F.lit(" "), F.lit(""))
    lower = F.lower(text)
    stripped = None
    for unit in units:
        cut = F.substring(text, F.lit(1), F.length(text) - len(unit))
        stripped = (F.when(lower.endswith(unit), cut) if stripped is None
                    else stripped.when(lower.endswith(unit), cut))
    return stripped.otherwise(text)


def _whole_number(text: Column) -> Column:
    """A decimal string rounded half away from zero to a whole decimal(38,0); NULL if not a number."""
    exact = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("decimal(38,18)"))
    return F.round(exact, 0).cast("decimal(38,0)")


def distance_text(c) -> Column:
    """Distance text with spaces and a trailing 'km' (any case) removed; NULL when missing."""
    c = _col(c)
    return F.when(~is_missing(c), _strip_unit(c, DISTANCE_UNITS))


def duration_text(c) -> Column:
    """Duration text with spaces and a trailing minute unit removed; NULL when missing."""
    c = _col(c)
    return F.when(~is_missing(c), _strip_unit(c, DURATION_UNITS))


def parse_distance_km(c) -> Column:
    """Kilometres rounded half away from zero to a whole ``decimal(10,0)``; NULL if missing or bad."""
    return _whole_number(distance_text(c)).try_cast("decimal(10,0)")


def parse_distance_exact(c) -> Column:
    """Kilometres with the fraction kept, as ``decimal(38,18)``; NULL if missing or bad.

    Decimal sums are exact, so means over many trips do not depend on the
    order in which partitions are added up.
    """
    text = distance_text(c)
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("decimal(38,18)"))


def parse_duration_min(c) -> Column:
    """Minutes rounded half away from zero to a whole ``int``; NULL if missing or bad."""
    return _whole_number(duration_text(c)).try_cast("int")


def parse_pickup(c) -> Column:
    """A 'yyyy-MM-dd HH:mm:ss' stamp as ``timestamp_ntz``; NULL if missing or bad."""
    text = F.trim(_col(c))
    return F.when(~is_missing(c) & text.rlike(PICKUP_FORMAT), text.try_cast("timestamp_ntz"))


def bad_value(raw, parsed: Column) -> Column:
    """True when text is present but did not parse."""
    return ~is_missing(raw) & parsed.isNull()


def is_id_list(c) -> Column:
    """True when text is a well-formed comma-separated list of decimal integers."""
    return _col(c).rlike(ID_LIST)


def id_array(c) -> Column:
    """The distinct integer ids in a comma-separated list; other elements are ignored.

    NULL or empty text gives an empty array, so the result is never NULL.
    """
    parts = F.transform(F.split(F.coalesce(_col(c), F.lit("")), ","), lambda x: F.trim(x))
    ids = F.transform(F.filter(parts, lambda x: x.rlike(r"^[0-9]+$")),
                      lambda x: x.try_cast("bigint"))
    return F.array_distinct(F.filter(ids, lambda x: x.isNotNull()))
