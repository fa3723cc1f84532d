"""Exact decimal money arithmetic.

Amounts never pass through doubles. Spark rounds decimals half away from
zero, and integer division truncates toward zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY3 = T.DecimalType(18, 3)
RATE = T.DecimalType(5, 2)

# Gains above this amount on a day take the higher rate band (50,00,000 rupees).
BAND_LIMIT = 5_000_000


def money(c: Column) -> Column:
    return c.cast(MONEY)


def money3(c: Column) -> Column:
    return c.cast(MONEY3)


def zero() -> Column:
    return F.lit(0).cast(MONEY)


def r2(c: Column) -> Column:
    return F.round(c, 2)


def r3(c: Column) -> Column:
    return F.round(c, 3)


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero; null when b is 0 or null."""
    return F.when(b != 0, F.call_function("div", a, b))


def ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """numerator / denominator rounded half away from zero to `places`, exactly.

    The numerator must carry at most `places` decimals. The quotient is taken
    in whole units of 10**-places with integer arithmetic, so no intermediate
    rounding can move a value across a rounding boundary. Null when the
    denominator is 0 or null.
    """
    scale = 10 ** places
    units = (numerator * F.lit(scale)).cast(T.DecimalType(38, 0))
    den = denominator.cast(T.DecimalType(38, 0))
    mag = F.call_function("div", F.abs(units) * 2 + F.abs(den), F.abs(den) * 2)
    signed = F.when((units < 0) != (den < 0), -mag).otherwise(mag)
    return F.when(den != 0, (signed.cast(T.DecimalType(38, 0)) / F.lit(scale)).cast(T.DecimalType(38, places)))


def band_rate(gain: Column, low: Column, high: Column) -> Column:
    """The rate of the band the day's gain falls in; the band is a cliff."""
    return F.when(gain > BAND_LIMIT, high).otherwise(low)


def tax_on(gain: Column, low: Column, high: Column) -> Column:
    """Tax on a positive gain at its band's rate, rounded to paise; 0 otherwise.

    A missing rate gives a null tax for a positive gain.
    """
    return money(F.when(gain > 0, r2(gain * band_rate(gain, low, high) / 100)).otherwise(0))


def pct_on(gain: Column, low: Column, high: Column) -> Column:
    """The rate applied to a positive gain, else 0."""
    return F.when(gain > 0, band_rate(gain, low, high)).otherwise(F.lit(0)).cast(RATE)
