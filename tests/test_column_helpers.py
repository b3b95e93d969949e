"""Blank tests, lenient numbers and exact rounding against plain-Python references."""

from __future__ import annotations

import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedwatch.functions.exact import percent, round_ratio
from feedwatch.functions.text import is_blank, is_space_blank, lenient_decimal, lenient_double

BLANKS = [None, "", " ", "\t", "\n", "\r\n", "\x0b", "\x0c", "\x1c", "\x1f", " ",
          " ", "　", " \t "]
NOT_BLANK = ["a", " a ", "0", "​", "n/a", "-"]


def test_blank_matches_python_whitespace(spark):
    values = BLANKS + NOT_BLANK
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(is_blank(F.col("v"))).collect()]
    want = [v is None or v.strip() == "" for v in values]
    assert got == want


def test_space_blank_trims_spaces_only(spark):
    values = [None, "", "   ", "\t", " x ", " "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(is_space_blank(F.col("v"))).collect()]
    assert got == [True, True, True, False, False, False]


def test_lenient_double(spark):
    cases = {"53.1": 53.1, " -6.25 ": -6.25, "0": 0.0, "1e3": 1000.0, ".5": 0.5, "5.": 5.0,
             "+2": 2.0, "\t7\n": 7.0, "n/a": None, "NaN": None, "inf": None, "-Infinity": None,
             "1d": None, "": None, " ": None, "1_000": None, "1e999": None, "0x10": None,
             "1,5": None}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "v string")
    got = {r[0]: r[1] for r in df.select("v", lenient_double(F.col("v"))).collect()}
    for text, want in cases.items():
        assert got[text] == want, text
    assert got[None] is None


def test_lenient_decimal_rounds_half_away_from_zero(spark):
    cases = {"53.0000005": "53.000001", "-53.0000005": "-53.000001", "1.23456749": "1.234567",
             "0": "0.000000", "abc": None, "12345.0": None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r[0]: r[1] for r in df.select("v", lenient_decimal(F.col("v"))).collect()}
    for text, want in cases.items():
        assert (str(got[text]) if got[text] is not None else None) == want, text


def _python_round(num: int, den: int, places: int):
    if den == 0:
        return None
    q = decimal.Decimal(num) / decimal.Decimal(den)
    return float(q.quantize(decimal.Decimal(1).scaleb(-places), rounding=decimal.ROUND_HALF_UP))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(0, 10**6)),
                min_size=1, max_size=40))
def test_round_ratio_matches_decimal_arithmetic(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [_python_round(n, d, 2) for n, d in pairs]


def test_exact_halves_and_percent(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 1000), (-5, 1000), (2, 3)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [0.13, -0.13, 0.01, -0.01, 0.67]
    pct = df.select(percent(F.col("n"), F.col("d"))).first()[0]
    assert pct == 12.5
