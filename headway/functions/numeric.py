"""Exact numeric helpers: decimal seconds and half-away-from-zero rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros_to_seconds(micros: Column) -> Column:
    """Microseconds (bigint) as exact decimal(18,6) seconds."""
    return (micros.cast("decimal(24,0)") / F.lit(1_000_000)).cast("decimal(18,6)")


def round_half_away(c: Column, places: int, precision: int = 18) -> Column:
    """Round to ``places`` decimals, half away from zero, as decimal(precision, places).

    The value is made decimal before rounding, so binary floating point never
    decides a tie.
    """
    return F.round(c.cast("decimal(38,12)"), places).cast(f"decimal({precision},{places})")
