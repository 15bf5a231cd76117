"""Date repair and integer coercion of raw feed text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark.functions import fits_int32, integer_text, nan_to_null, repair_date
from tallyspark.functions.dates import expand_two_digit_year, header_text


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"t {dtype}")
    return df.select(expr(F.col("t")).alias("v")).first()["v"]


@pytest.mark.parametrize("text, expected", [
    ("1/5/20", dt.date(2020, 1, 5)),
    ("1/5/2020", dt.date(2020, 1, 5)),
    ("01/05/2020", dt.date(2020, 1, 5)),
    ("12/31/20", dt.date(2020, 12, 31)),
    ("1/5/99", dt.date(2099, 1, 5)),
    ("2/29/2020", dt.date(2020, 2, 29)),
    ("2/30/2020", None),
    ("2/29/2021", None),
    ("2020-01-05", None),
    ("13/1/2020", None),
    ("x", None),
    ("", None),
    ("1/5/2020 ", None),
    ("1/5/123", None),
    (None, None),
])
def test_repair_date(spark, text, expected):
    assert _one(spark, repair_date, text) == expected


def test_expand_two_digit_year(spark):
    assert _one(spark, expand_two_digit_year, "6/1/20") == "6/1/2020"
    assert _one(spark, expand_two_digit_year, "6/1/2020") == "6/1/2020"
    assert _one(spark, expand_two_digit_year, "x") == "20x"


def test_header_text():
    assert header_text("d_6_1_20") == "6/1/20"
    assert header_text("d_6_1_2020") == "6/1/2020"


@pytest.mark.parametrize("text, expected", [
    ("3", 3), ("3.0", 3), ("1e3", 1000), ("-2", -2), (" 7 ", 7), ("+5", 5), ("5.", 5),
    ("9223372036854775807", 9223372036854775807),
    ("-9223372036854775808", -9223372036854775808),
    ("3.5", None), ("x", None), ("1d", None), ("1,000", None), ("NaN", None),
    ("inf", None), ("1e19", None), ("", None), ("n/d", None), ("1e-30", None),
    ("9223372036854775808", None), (None, None),
])
def test_integer_text(spark, text, expected):
    assert _one(spark, integer_text, text) == expected


def test_fits_int32(spark):
    df = spark.createDataFrame([(2147483647,), (2147483648,), (-2147483648,), (-2147483649,)],
                               "v bigint")
    assert [r[0] for r in df.select(fits_int32(F.col("v"))).collect()] == [True, False, True, False]


def test_nan_to_null(spark):
    df = spark.createDataFrame([(1.5,), (float("nan"),), (None,)], "v double")
    assert [r[0] for r in df.select(nan_to_null(F.col("v"))).collect()] == [1.5, None, None]


def test_digits_past_the_decimal_scale_count(spark):
    texts = ["3.0000000000000000001", "3.000000000000000000000", "1.5e1", "1.25e1", "30e-1", "1e3"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        integer_text(F.col("t")).alias("n")).collect()
    assert [r["n"] for r in rows] == [None, 3, 15, None, 3, 1000]
