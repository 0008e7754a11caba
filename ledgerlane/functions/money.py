"""Exact and near-exact money arithmetic as Spark column expressions.

Amounts are rounded to cents with halves going away from zero.  Two paths:

* ``round_cents`` takes an amount already expressed in cents as a double
  (the level-payment formulas need powers, so they run in doubles);
* ``exact_round_div`` divides two integers held as ``DECIMAL(38,0)`` and
  rounds exactly, for the constant-principal schedule, the ledger
  recurrence and the share arithmetic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INT = "decimal(38,0)"
ONE_CENT = Decimal("0.01")


def round_cents(cents: Column) -> Column:
    """Round a double number of cents to a whole bigint, halves away from zero."""
    half = F.lit(0.5)
    return F.when(cents < 0, F.ceil(cents - half)).otherwise(F.floor(cents + half)).cast("bigint")


def to_cents(amount: Column) -> Column:
    """A ``DECIMAL(p,2)`` amount as an exact whole number of cents."""
    return (amount * F.lit(100)).cast(WIDE_INT)


def cents_to_money(cents: Column, precision: int = 16) -> Column:
    """Whole cents back to ``DECIMAL(precision,2)``, exactly.

    The cents are held at the target precision before scaling, which keeps
    the intermediate decimal narrow (and fails loudly on overflow).
    """
    return (cents.cast(f"decimal({precision},0)") * F.lit(ONE_CENT)).cast(f"decimal({precision},2)")


def wide(col: Column) -> Column:
    """Widen an integer column to ``DECIMAL(38,0)`` so products cannot overflow a long."""
    return col.cast(WIDE_INT)


def exact_round_div(num: Column, den: Column, widen: bool = True) -> Column:
    """round(num / den) on integers, halves away from zero, with no float step.

    ``den`` must be positive.  With ``widen`` both sides are widened to
    ``DECIMAL(38,0)`` so products cannot overflow; without it they stay
    longs, which is much faster when the caller knows the values fit.  The
    quotient comes back as a bigint.
    """
    n = wide(num) if widen else num.cast("bigint")
    d = wide(den) if widen else den.cast("bigint")
    two = F.lit(2).cast(WIDE_INT) if widen else F.lit(2).cast("bigint")
    # ``div`` drops the fraction, towards zero on both sides.
    return F.call_function("div", n * two + F.when(n < 0, -d).otherwise(d), d * two)
