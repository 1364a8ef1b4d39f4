"""Crash severity and rate arithmetic shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Injury-weighted severity: a death weighs five injuries.
KILLED_WEIGHT = 5
INJURED_WEIGHT = 1


def severity(killed: Column, injured: Column,
             killed_weight: int = KILLED_WEIGHT, injured_weight: int = INJURED_WEIGHT) -> Column:
    """Weighted casualty score; null when either count is null."""
    return killed * F.lit(killed_weight) + injured * F.lit(injured_weight)


def round_half_away(x: Column, places: int) -> Column:
    """Round a double to `places` decimals, half away from zero, by scaling in double precision."""
    scale = float(10 ** places)
    scaled = x * F.lit(scale)
    return F.signum(scaled) * F.floor(F.abs(scaled) + F.lit(0.5)) / F.lit(scale)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Floating-point quotient that is null, not an error, for a zero or null divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
