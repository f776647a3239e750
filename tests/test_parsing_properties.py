"""Distance and duration parsing agree with a plain-Python statement of the rules
on generated spellings (all made up for the test)."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from plateflow.functions.text import parse_distance_km, parse_duration_min

NUMBERS = st.one_of(
    st.integers(min_value=0, max_value=999).map(str),
    st.tuples(st.integers(0, 99), st.integers(0, 999)).map(lambda t: f"{t[0]}.{t[1]}"),
    st.sampled_from(["", ".5", "7.", "n/a", "about 20", "-2.5", "1e3", "null", " "]))
SPACES = st.sampled_from(["", " ", "  "])


def expected(text, units):
    if text is None or text.strip() == "" or text.strip().lower() == "null":
        return None
    s = text.replace(" ", "")
    for unit in units:
        if s.lower().endswith(unit):
            s = s[: len(s) - len(unit)]
            break
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
        return None
    return int(Decimal(s).quantize(Decimal(1), rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(SPACES, NUMBERS, SPACES,
                          st.sampled_from(["", "km", "KM", "Km", "minutes", "mins", "min",
                                           "minute", "MINS", "miles"]), SPACES),
                min_size=1, max_size=40))
def test_parsers_follow_the_rules(spark, parts):
    texts = ["".join(p) for p in parts]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select(parse_distance_km("v"), parse_duration_min("v")).collect()
    for text, (dist, dur) in zip(texts, got):
        assert (None if dist is None else int(dist)) == expected(text, ["km"]), text
        assert dur == expected(text, ["minutes", "minute", "mins", "min"]), text
