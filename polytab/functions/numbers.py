"""Numeric helpers: zero-safe percentages and decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnitude from which values are passed through unrounded (the decimal
# used for rounding holds 20 integer digits).
ROUND_LIMIT = 1e20


def round_decimal(col: Column, digits: int = 0) -> Column:
    """Round a double in decimal, half away from zero.

    The value is first written with 15 significant digits, as a person
    reading it would see it, so ``0.285 * 100`` rounds to 29. NaN, infinities
    and magnitudes of 1e20 or more pass unchanged.
    """
    x = col.cast("double")
    as_dec = F.format_string("%.15g", x).cast("decimal(38,18)")
    rounded = F.round(as_dec, digits).cast("double")
    passthrough = F.isnan(x) | (F.abs(x) >= F.lit(ROUND_LIMIT))
    return F.when(x.isNull(), F.lit(None).cast("double")).when(passthrough, x).otherwise(rounded)


def percent(a: Column, b: Column, digits: int | None = None,
            null_as_zero: bool = True) -> Column:
    """``100 * a / b`` that never fails.

    Tested in order: a null input gives 0 (or null); ``a = 0`` gives 0;
    ``b = 0`` gives +Infinity; else the quotient, rounded by
    :func:`round_decimal` when ``digits`` is given.
    """
    a = a.cast("double")
    b = b.cast("double")
    quotient = F.lit(100.0) * a / b
    if digits is not None and digits >= 0:
        quotient = round_decimal(quotient, digits)
    null_value = F.lit(0.0) if null_as_zero else F.lit(None).cast("double")
    return (F.when(a.isNull() | b.isNull(), null_value)
            .when(a == 0, F.lit(0.0))
            .when(b == 0, F.lit(float("inf")))
            .otherwise(quotient))


def percent_int(a: Column, b: Column) -> Column:
    """:func:`percent` rounded to an integer; an infinite result is null."""
    p = percent(a, b, 0)
    return F.when(F.abs(p) == F.lit(float("inf")), F.lit(None).cast("bigint")).otherwise(p.cast("bigint"))
