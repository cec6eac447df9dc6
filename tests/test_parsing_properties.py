"""The Spark parsers agree with a plain-Python statement of the typing rules."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.functions.parsing import parse_date, parse_double, parse_int

SPACE = " \t\n\x0b\x0c\r"
DATE_RE = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?", re.ASCII
)
INT_RE = re.compile(r"[+-]?\d+", re.ASCII)
DOUBLE_RE = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?Infinity|NaN", re.ASCII)


def py_date(s):
    if s is None:
        return None
    m = DATE_RE.fullmatch(s.strip(SPACE))
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def py_int(s):
    if s is None or not INT_RE.fullmatch(s.strip(SPACE)):
        return None
    v = int(s.strip(SPACE))
    return v if -(2**31) <= v < 2**31 else None


def py_double(s):
    if s is None or not DOUBLE_RE.fullmatch(s.strip(SPACE)):
        return None
    return float(s.strip(SPACE))


NUMBERISH = st.text(alphabet="0123456789+-.,eE NaInfity\t", max_size=12)
DATEISH = st.from_regex(
    r"\A ?(19|20|99)\d\d-[01]\d-[0-3]\d( [0-2]\d:[0-5]\d(:[0-5]\d)?|T[0-2]\d:[0-5]\d)? ?\Z", fullmatch=True
) | st.text(alphabet="0123456789-/: T", max_size=19)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def _check(spark, values, parser, reference):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parser("s")).collect()]
    for v, g in zip(values, got):
        assert _same(g, reference(v)), (v, g, reference(v))


@settings(max_examples=6, deadline=None)
@given(st.lists(NUMBERISH, min_size=1, max_size=300))
def test_numbers_parse_like_the_rules(spark, values):
    _check(spark, values, parse_double, py_double)
    _check(spark, values, parse_int, py_int)


@settings(max_examples=6, deadline=None)
@given(st.lists(DATEISH, min_size=1, max_size=300))
def test_dates_parse_like_the_rules(spark, values):
    _check(spark, values, parse_date, py_date)
