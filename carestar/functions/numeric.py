"""Fixed-point arithmetic with half-away-from-zero rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def div_round2(n: Column, divisor: int) -> Column:
    """``n / divisor`` as decimal(10,2), halves rounded away from zero.

    Decimal division keeps enough digits that the final cast, which rounds
    half up on the magnitude, gives the exact result.
    """
    return (n.cast("decimal(20,0)") / F.lit(divisor).cast("decimal(10,0)")).cast("decimal(10,2)")


def safe_rate(numerator: Column, denominator: Column) -> Column:
    """A ratio as double, NULL when the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
