"""Integer coercion of count text and range checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT64_MIN = -9223372036854775808
INT64_MAX = 9223372036854775807
INT32_MIN = -2147483648
INT32_MAX = 2147483647


def integer_text(text: Column) -> Column:
    """Whole-number value of count text, or null.

    The trimmed text must read as a decimal number (sign, fraction and
    exponent allowed) whose value is whole and inside signed 64 bits:
    ``'3'``, ``'3.0'``, ``'1e3'``, ``' 7 '``, ``'-2'`` give 3, 3, 1000, 7, -2;
    ``'3.5'``, ``'x'``, ``'1d'``, ``'1,000'``, ``'NaN'``, ``'inf'``,
    ``'1e19'`` and empty text give null. A plain cast to ``bigint`` would
    reject ``'3.0'`` and truncate ``'3.5'``; going through ``double`` would
    accept ``'1d'``.

    Plain integer text takes a direct ``bigint`` cast; only the rest is read
    as a decimal. The decimal keeps 18 fraction digits, so the text itself
    must not have more significant fraction digits than its exponent moves
    (``'3.0000000000000000001'``), and the comparison with the double reading
    catches fractions too small for that scale (``'1e-30'``).
    """
    trimmed = F.trim(text)
    dec = trimmed.try_cast("decimal(38,18)")
    whole = F.floor(dec) == dec
    in_range = dec.between(F.lit(INT64_MIN), F.lit(INT64_MAX))
    same_as_double = trimmed.try_cast("double") == dec.cast("double")
    fraction = F.length(F.regexp_extract(trimmed, r"\.(\d*?)0*(?:[eE]|$)", 1))
    exponent = F.regexp_extract(trimmed, r"[eE]([+-]?\d+)$", 1).try_cast("int")
    whole = whole & (fraction <= F.greatest(exponent, F.lit(0)))
    decimal_path = F.when(whole & in_range & same_as_double, dec.cast("bigint"))
    return F.coalesce(trimmed.try_cast("bigint"), decimal_path)


def fits_int32(value: Column) -> Column:
    """True when the value fits a signed 32-bit integer column."""
    return value.between(F.lit(INT32_MIN), F.lit(INT32_MAX))


def nan_to_null(value: Column) -> Column:
    """Turn floating-point NaN into SQL null, leaving other values as they are."""
    return F.when(~F.isnan(value), value)
