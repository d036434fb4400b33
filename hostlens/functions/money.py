"""Exact money arithmetic: amounts are stored in cents and reported in dollars.

Cents are summed as decimals, never as floats, so totals are exact to the cent
and cannot overflow a 64-bit integer on large inputs.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS_TYPE = "decimal(30,0)"
USD_TYPE = "decimal(38,2)"
ONE_CENT = Decimal("0.01")


def cents(amount: Column) -> Column:
    """A cent amount as an exact decimal, NULL counting as zero."""
    return F.coalesce(amount, F.lit(0)).cast(CENTS_TYPE)


def sum_cents(amount: Column) -> Column:
    """Exact sum of cent amounts (an aggregate expression)."""
    return F.sum(amount.cast(CENTS_TYPE)).cast("decimal(38,0)")


def to_usd(cents_total: Column) -> Column:
    """Dollars from cents, exactly: cents x 0.01 as decimal(38,2)."""
    return (cents_total.cast("decimal(38,0)") * F.lit(ONE_CENT)).cast(USD_TYPE)


def usd(amount: Column) -> Column:
    """One order's value in dollars; NULL stays NULL."""
    return to_usd(amount)
