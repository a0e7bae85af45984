"""Lenient parsing of numbers delivered as text.

A field parses when, after trimming white space at both ends, it is an
optional sign, ASCII digits with at most one decimal point and an optional
exponent. Everything else (words, NaN, infinity, thousands separators,
currency signs, inner spaces, hex, non-ASCII digits) becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted numeral: sign, digits with one optional point, optional exponent.
NUMERAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# White space removed at both ends before matching.
EDGE_SPACE_PATTERN = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"
# Plain integer, parsed exactly without going through a double.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

_DOUBLE_MAX = 1.7976931348623157e308


def stripped(col: Column) -> Column:
    return F.regexp_replace(col, EDGE_SPACE_PATTERN, "")


def parse_double(col: Column) -> Column:
    """Text to the nearest double; NULL for junk or a value beyond the double range."""
    text = stripped(col)
    value = text.try_cast(T.DoubleType())
    ok = text.rlike(NUMERAL_PATTERN) & (F.abs(value) <= F.lit(_DOUBLE_MAX))
    return F.when(ok, value)


def _is_whole(text: Column) -> Column:
    """Whether a numeral has no fraction, decided from its digits, as a cast would round tiny ones away."""
    number = F.regexp_replace(text, r"[eE].*$", "")
    decimals = F.length(F.regexp_extract(number, r"[.]([0-9]*)", 1))
    exponent = F.coalesce(F.regexp_extract(text, r"[eE]([+-]?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    digits = F.regexp_replace(number, "[^0-9]", "")
    zeros = F.length(F.regexp_extract(digits, "(0*)$", 1))
    return (zeros == F.length(digits)) | (decimals - exponent <= zeros)


def parse_whole(col: Column, dtype: T.DataType) -> Column:
    """Text to a whole number of `dtype` ('17.0' is 17); NULL if fractional or out of range."""
    text = stripped(col)
    plain = text.try_cast(dtype)
    whole = F.when(_is_whole(text), text.try_cast(T.DecimalType(38, 18)).try_cast(dtype))
    return (F.when(~text.rlike(NUMERAL_PATTERN), F.lit(None).cast(dtype))
            .when(text.rlike(INTEGER_PATTERN), plain)
            .otherwise(whole))
