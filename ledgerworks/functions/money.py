"""Exact money and ratio arithmetic as Spark column expressions.

Money arrives as doubles. It is stored as decimal(18,2) after rounding half up
from the double's short decimal text, so 1.005 becomes 1.01 (Spark's cast from
double to decimal goes through that text). Ratios and averages are exact
quotients rounded half away from zero, computed on integers so that no
intermediate rounding can move a value across a half-unit boundary.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerworks.schema import MONEY


def to_money(col: Column, dtype: T.DecimalType = MONEY) -> Column:
    """Double to two-place decimal, half up from its short text; NULL when out of range."""
    return col.try_cast(dtype)


def money_text(col: Column) -> Column:
    """Fingerprint text of a money double: exactly two decimals, half up, NULL as ''."""
    as_decimal = col.try_cast(T.DecimalType(38, 2)).try_cast(T.StringType())
    return F.when(col.isNull(), F.lit("")).otherwise(F.coalesce(as_decimal, F.format_string("%.2f", col)))


def _power_of_ten(exponent: int) -> Column:
    return F.lit(Decimal(10) ** exponent)


def _as_units(col: Column, unit_scale: int) -> Column:
    """Exact integer count of 10^-unit_scale units of an exact number."""
    if unit_scale:
        col = col * _power_of_ten(unit_scale)
    return col.cast(T.DecimalType(38, 0))


def quotient(num: Column, den: Column, scale: int, precision: int, unit_scale: int = 2) -> Column:
    """num / den rounded half away from zero to `scale` places, as decimal(precision, scale).

    `num` and `den` must be exact numbers with at most `unit_scale` decimals
    (integers, or money). NULL when `den` is 0 or either side is NULL.
    """
    n = _as_units(num, unit_scale)
    d = _as_units(den, unit_scale)
    an, ad = F.abs(n), F.abs(d)
    doubled = an * _power_of_ten(scale) * F.lit(Decimal(2)) + ad
    q = F.call_function("div", doubled, ad * F.lit(Decimal(2))).cast(T.DecimalType(38, 0))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = (signed * _power_of_ten(-scale)).cast(T.DecimalType(precision, scale))
    return F.when(d != 0, value)


def count_ratio(num: Column, den: Column, scale: int = 6, precision: int = 7) -> Column:
    """Ratio of two non-negative counts, half up to `scale` places; NULL when `den` is 0.

    Runs on longs, so it stays in generated code; exact while num < 4.6e12.
    """
    n = num.cast("long")
    d = den.cast("long")
    q = F.call_function("div", n * F.lit(2 * 10 ** scale) + d, d * F.lit(2))
    value = (q.cast(T.DecimalType(20, 0)) * _power_of_ten(-scale)).cast(T.DecimalType(precision, scale))
    return F.when(d != 0, value)


def round_decimal(col: Column, scale: int, precision: int) -> Column:
    """Round an exact decimal half away from zero; decimal rounding in Spark is HALF_UP."""
    return F.round(col, scale).cast(T.DecimalType(precision, scale))
