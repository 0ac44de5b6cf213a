"""Delivery-mask expressions.

A mask is seven ``0``/``1`` characters, Monday first, marking the weekdays a
store receives a delivery. A delivery *cycle* is a delivery day plus the days
up to, not including, the next delivery day; every day belongs to the cycle
of the latest delivery day on or before it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK_LENGTH = 7


def pad_mask(mask: Column) -> Column:
    """Restore leading zeros lost by numeric parsing: ``101010`` -> ``0101010``."""
    text = F.trim(mask.cast("string"))
    return F.when(F.length(text) < MASK_LENGTH, F.lpad(text, MASK_LENGTH, "0")).otherwise(text)


def is_valid_mask(mask: Column) -> Column:
    """Exactly seven characters, each 0 or 1."""
    return F.coalesce(mask.rlike("^[01]{7}$"), F.lit(False))


def is_open_mask(mask: Column) -> Column:
    """A valid mask with at least one delivery day."""
    return is_valid_mask(mask) & (F.instr(mask, "1") > 0)


def _days_back_to_delivery(mask: Column, dt: Column) -> Column:
    # The seven mask characters for the days dt-6 .. dt, oldest first.
    window = F.substring(F.concat(mask, mask), F.weekday(dt) + 2, MASK_LENGTH)
    return F.instr(F.reverse(window), "1") - 1


def cycle_start(mask: Column, dt: Column) -> Column:
    """The latest delivery day on or before ``dt`` (null for a mask without deliveries)."""
    back = _days_back_to_delivery(mask, dt)
    return F.when(is_open_mask(mask), F.date_sub(dt, back))


def cycle_length(mask: Column, delivery_day: Column) -> Column:
    """Days from a delivery day up to, not including, the next one (7 for one weekday only)."""
    # The seven mask characters for the days after the delivery day.
    ahead = F.substring(F.concat(mask, mask), F.weekday(delivery_day) + 2, MASK_LENGTH)
    return F.when(is_open_mask(mask), F.instr(ahead, "1"))


def sunday_first_weekday(dt: Column) -> Column:
    """Weekday number 1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(dt)
