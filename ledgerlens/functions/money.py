"""Exact decimal arithmetic for money columns.

Spark divides decimals to a limited scale and rounds there, so rounding the
quotient again to cents can round twice.  These helpers work in whole cents
with an exact remainder instead, so every average and profit is the exact
quotient rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schemas import MONEY

WHOLE = T.DecimalType(38, 0)


def money(col: Column) -> Column:
    """Cast to DECIMAL(38,2), the type of every money total."""
    return col.cast(MONEY)


def line_value(price: Column, units: Column) -> Column:
    """Price times units as an exact decimal (null when either is null)."""
    return price * units


def div_round_half_away(numer: Column, denom: Column) -> Column:
    """Exact ``round(numer / denom)`` to an integer, half away from zero.

    ``numer`` and ``denom`` are integral decimals; ``denom`` must be positive.
    Uses the exact remainder so no intermediate rounding can flip a half.
    """
    a = F.abs(numer)
    r = a % denom
    q = ((a - r) / denom).cast(WHOLE)
    q = q + F.when(r * 2 >= denom, F.lit(1)).otherwise(F.lit(0))
    return F.when(numer < 0, -q).otherwise(q)


def cents_over(numer_cents: Column, denom: Column) -> Column:
    """``numer_cents / denom`` rounded half away from zero to whole cents, as DECIMAL(38,2)."""
    return (div_round_half_away(numer_cents, denom.cast(WHOLE)).cast(MONEY) / 100).cast(MONEY)


def cents(value: Column) -> Column:
    """A scale-2 decimal as a whole number of cents."""
    return (value.cast(MONEY) * 100).cast(WHOLE)


def avg_price(value: Column, units: Column) -> Column:
    """``value / units`` rounded half away from zero to cents; null when units is 0 or null."""
    n = units.cast(WHOLE)
    q = div_round_half_away(cents(value), n)
    return F.when(units > 0, (q.cast(MONEY) / 100).cast(MONEY))


def profit_at_average_cost(sold_value: Column, bought_value: Column,
                           sold_qty: Column, bought_qty: Column) -> Column:
    """``SV - BV * S / B`` exact, rounded half away to cents; cost is 0 when B = 0."""
    b = bought_qty.cast(WHOLE)
    numer = cents(sold_value) * b - cents(bought_value) * sold_qty.cast(WHOLE)
    q = div_round_half_away(numer, b)
    return F.when(bought_qty > 0, (q.cast(MONEY) / 100).cast(MONEY)).otherwise(money(sold_value))


def grouped_text(value: Column, decimals: int) -> Column:
    """Digit-grouped fixed-decimal text: ``-1234567.505`` -> ``-1,234,567.51``.

    The value is rounded half away from zero first; ``format_number`` alone
    would round half-even.
    """
    rounded = F.round(value.cast(T.DecimalType(38, max(decimals, 2))), decimals)
    return F.format_number(rounded, decimals)
