"""Numeric expressions: rounding and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, scale: int = 0) -> Column:
    """Round halves to even (0.5 -> 0, 2.5 -> 2), as pandas and NumPy do."""
    return F.bround(col, scale)


def clip_negative(col: Column) -> Column:
    """Negative values become 0; null stays null."""
    return F.when(col < 0, F.lit(0.0)).otherwise(col)


def daily_units(cumulative: Column, previous: Column, decimals: int | None = None) -> tuple[Column, Column, Column]:
    """(difference, clipped difference, whole units) of a cumulative series.

    ``decimals`` rounds the difference first, which keeps exact halves exact
    when floating-point noise would otherwise decide the rounding.
    """
    diff = cumulative - previous
    if decimals is not None:
        diff = F.round(diff, decimals)
    clipped = clip_negative(diff)
    return diff, clipped, round_half_even(clipped, 0)


def percent(part: Column, total: Column) -> Column:
    """100 x part / total rounded to 2 decimals, halves to even; null when total is 0.

    The ratio is taken from integer counts in decimal arithmetic, so a share
    such as 2/3 rounds the same way in every engine.
    """
    ratio = part.cast("decimal(20,0)") * F.lit(100) / F.nullif(total, F.lit(0)).cast("decimal(20,0)")
    return F.bround(ratio, 2).cast("double")
