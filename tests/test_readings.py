"""Safe readings of text cells, unit cases and properties."""

from __future__ import annotations

import datetime
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from tablens.functions.readings import date_reading, integer_reading, real_reading

CASES = {
    "007": (7, 7.0, None),
    "3.7": (None, 3.7, None),
    "3000000000": (3000000000, 3e9, None),
    "9223372036854775807": (9223372036854775807, 9.223372036854776e18, None),
    "9223372036854775808": (None, 9.223372036854776e18, None),
    "1e3": (None, 1000.0, None),
    "12F": (None, None, None),
    "NaN": (None, None, None),
    "Infinity": (None, None, None),
    "1e999": (None, None, None),
    "0x1F": (None, None, None),
    "1,204": (None, None, None),
    "1/2/2019": (None, None, datetime.date(2019, 1, 2)),
    "02/30/2019": (None, None, None),
    "01/02/19": (None, None, None),
    "01/02/2019 10:00:00 AM": (None, None, datetime.date(2019, 1, 2)),
    " 12 ": (12, 12.0, None),
    "+5": (5, 5.0, None),
    "-.5": (None, -0.5, None),
    "5.": (None, 5.0, None),
    "12\n": (None, None, None),
    " ": (None, None, None),
    "": (None, None, None),
    "∞": (None, None, None),
}


def test_cases(spark):
    df = spark.createDataFrame([(k,) for k in CASES] + [(None,)], "v string")
    got = {r.v: (r.i, r.r, r.d) for r in df.select("v", integer_reading("v").alias("i"), real_reading("v").alias("r"), date_reading("v").alias("d")).collect()}
    assert got.pop(None) == (None, None, None)
    assert got == CASES


def _python_integer(s: str):
    t = s.strip(" ")
    body = t[1:] if t[:1] in "+-" else t
    if body and body.isascii() and body.isdigit():
        v = int(t)
        if -(2**63) <= v < 2**63:
            return v
    return None


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(min_value=-(2**64), max_value=2**64).map(str), st.text(alphabet="0123456789+-. e", max_size=8)), min_size=1, max_size=40))
def test_integer_reading_matches_a_plain_definition(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.i for r in df.select(integer_reading("v").alias("i")).collect()]
    assert got == [_python_integer(v) for v in values]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=64), min_size=1, max_size=40))
def test_real_reading_round_trips_python_floats(spark, values):
    df = spark.createDataFrame([(repr(v),) for v in values], "v string")
    got = [r.r for r in df.select(real_reading("v").alias("r")).collect()]
    assert all(math.isclose(a, b, rel_tol=1e-15, abs_tol=0.0) or a == b for a, b in zip(got, values))


def test_truncated_integers_and_date_patterns(spark):
    df = spark.createDataFrame([("3.7",), ("-0.5",), (".9",), ("12",), ("1e3",), ("2019-02-03",), ("02/30/2019",), ("x",)], "v string")
    got = {
        r.v: (r.i, r.d)
        for r in df.select(
            "v",
            integer_reading("v", truncate=True).alias("i"),
            date_reading("v", ["yyyy-MM-dd", "M/d/yyyy"]).alias("d"),
        ).collect()
    }
    assert got["3.7"][0] == 3 and got["-0.5"][0] == 0 and got[".9"][0] == 0 and got["12"][0] == 12
    assert got["1e3"][0] is None and got["x"] == (None, None)
    assert got["2019-02-03"][1] == datetime.date(2019, 2, 3) and got["02/30/2019"][1] is None
