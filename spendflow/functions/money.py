"""Exact money sums on fast integer arithmetic.

Amounts are decimal(18,2).  Summing them directly makes Spark keep a
decimal(28,2) buffer, which is arbitrary-precision arithmetic on every
row.  Instead each amount becomes whole cents as a 64-bit integer, by way of
a double below 2**53 cents and of decimal arithmetic above; the cents are summed with plain ``long`` additions
inside generated code, and only each group's total is turned back into a
decimal.  A long holds more than 9 * 10**16 yuan, and ANSI mode raises
instead of wrapping if that were ever exceeded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendflow.schema import TOTAL


#: Below this many yuan a double holds every cent.
EXACT_DOUBLE = 4e13


def cents(amount: Column) -> Column:
    """An amount in whole cents (long); null stays null."""
    value = amount.cast("double")
    exact = (amount.cast("decimal(18,2)") * F.lit(100)).cast("long")
    return F.when(F.abs(value) < EXACT_DOUBLE, F.round(value * F.lit(100.0)).cast("long")).otherwise(exact)


def from_cents(total_cents: Column) -> Column:
    """Summed cents back to a decimal(28,2) amount; null stays null."""
    return (total_cents.cast("decimal(28,0)") / F.lit(100)).cast(TOTAL)


def sum_money(amount: Column) -> Column:
    """``sum(amount)`` as decimal(28,2), computed on integer cents."""
    return from_cents(F.sum(cents(amount)))
