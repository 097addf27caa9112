"""The text parsers agree with plain-Python versions of the same rules on generated text."""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carelake.functions.parsing import parse_lenient_amount, parse_time, strip_qualifier

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")

amount_text = st.lists(
    st.one_of(
        st.text(alphabet="0123456789.eE+-, \t", max_size=12),
        st.from_regex(r"[ \t]?[+-]?[0-9]{1,6}(\.[0-9]{0,3})?([eE][+-]?[0-9])?[ \t]?", fullmatch=True),
        st.sampled_from(["NaN", "n/a", "-", "", "1,204.50", "Infinity", "0.125", "1.015", "2.675"]),
        st.none(),
    ),
    min_size=1, max_size=40)

time_text = st.lists(
    st.one_of(
        st.from_regex(r"[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}", fullmatch=True),
        st.from_regex(r"[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z", fullmatch=True),
        st.sampled_from(["", "unknown", "tbd", "2019-02-29", "2020-02-29", "1984-02-30", " 2020-01-01"]),
        st.none(),
    ),
    min_size=1, max_size=40)

name_text = st.lists(
    st.one_of(
        st.text(alphabet="ab() \t", max_size=14),
        st.sampled_from(["Acute bronchitis (disorder)", "a (b) (c)", "a (b) ", "a (b (c))", "\tx (y)"]),
        st.none(),
    ),
    min_size=1, max_size=40)


def amount_reference(text):
    """Lenient amount, written directly from the rule (digits are ASCII 0-9)."""
    if text is None:
        return Decimal("0.00")
    t = text.strip(" \t\n\r\f\v")
    if not NUMBER.fullmatch(t):
        return Decimal("0.00")
    x = float(t)
    if not math.isfinite(x):
        return Decimal("0.00")
    y = round(x * 100.0)  # Python rounds half to even, as rint does
    value = y / 100.0 + 0.0
    if abs(value) >= 1e13:
        return Decimal("0.00")
    return Decimal(repr(value)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def time_reference(text):
    if text is None:
        return None
    for pattern, fmt in ((r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z", "%Y-%m-%dT%H:%M:%SZ"),
                         (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d")):
        if re.fullmatch(pattern, text):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


def name_reference(text):
    if text is None:
        return None
    return re.sub(r"\s*\([^)]*\)$", "", text).strip(" \t\n\r\f\v")


def _parse(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr).collect()]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=amount_text)
def test_lenient_amounts_match_the_rule(spark, values):
    assert _parse(spark, parse_lenient_amount("v"), values) == [amount_reference(v) for v in values]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=time_text)
def test_times_match_the_rule(spark, values):
    assert _parse(spark, parse_time("v"), values) == [time_reference(v) for v in values]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=name_text)
def test_qualifier_stripping_matches_the_rule(spark, values):
    assert _parse(spark, strip_qualifier("v"), values) == [name_reference(v) for v in values]
