"""Exact rounding and casts, checked against plain-Python brute force."""

from __future__ import annotations

from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from epiframe.functions import blank_to_null, lenient_int, rounded_ratio, strict_int


def brute_ratio(n, d, scale, digits):
    if n is None or d is None or d == 0:
        return None
    exact = Fraction(n * scale, d) * 10**digits
    sign = -1 if exact < 0 else 1
    q = int(abs(exact) + Fraction(1, 2))  # half away from zero
    return sign * q / 10**digits + 0.0


def test_ties_round_away_from_zero(spark):
    rows = [(23, 4000), (-23, 4000), (23, -4000), (1, 8), (0, 5), (5, 0), (None, 3), (3, None), (2**40, 3)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d", scale=100, digits=2)).collect()]
    assert got == [brute_ratio(n, d, 100, 2) for n, d in rows]
    assert got[0] == 0.58 and got[1] == -0.58


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**6, 10**6)), min_size=1, max_size=40),
       st.sampled_from([(100, 2), (100, 1), (1, 1)]))
def test_ratio_matches_brute_force(spark, pairs, scale_digits):
    scale, digits = scale_digits
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d", scale=scale, digits=digits)).collect()]
    assert got == [brute_ratio(n, d, scale, digits) for n, d in pairs]


def brute_int(v):
    if v is None:
        return None
    s = v.strip(" \t\n\x0b\x0c\r")
    body = s[1:] if s[:1] in "+-" else s
    if not body or not all("0" <= ch <= "9" for ch in body):
        return None
    x = int(s)
    return x if -(2**31) <= x <= 2**31 - 1 else None


# Made-up measure strings of the kinds a dirty extract holds.
MEASURE_STRINGS = [" 12 ", "+5", "-7", "007", "12.7", "1,234", "3000000000", "-2147483648", "2147483648", "n/a",
                   "", " ", "\t7\t", "1e3", "0x10", "--1", "+", None]


def test_lenient_int_matches_brute_force(spark):
    df = spark.createDataFrame([(v,) for v in MEASURE_STRINGS], "v string")
    got = [r[0] for r in df.select(lenient_int(F.col("v"))).collect()]
    assert got == [brute_int(v) for v in MEASURE_STRINGS]


def test_blank_to_null(spark):
    df = spark.createDataFrame([("",), ("  \t",), (" a ",), (None,)], "v string")
    assert [r[0] for r in df.select(blank_to_null(F.col("v"))).collect()] == [None, None, " a ", None]


def test_strict_int_raises_on_bad_value(spark):
    df = spark.createDataFrame([("2020",), ("20x",)], "v string")
    with pytest.raises(PySparkException):
        df.select(strict_int(F.col("v"), "ISO_YEAR")).collect()
    ok = spark.createDataFrame([(" 2020 ",), (None,)], "v string")
    assert [r[0] for r in ok.select(strict_int(F.col("v"), "ISO_YEAR")).collect()] == [2020, None]
