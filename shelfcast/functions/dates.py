"""Date expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter weekday names, Monday first (index = weekday(dt)).
WEEKDAY_ABBREVIATIONS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def lit_date(value: _dt.date | str) -> Column:
    """A date literal."""
    text = value.isoformat() if isinstance(value, _dt.date) else value
    return F.lit(text).cast("date")


def parse_day(col: Column) -> Column:
    """Text day, compact ``yyyyMMdd`` or ISO ``yyyy-MM-dd`` after trimming; null if not a real date."""
    text = F.trim(col)
    parts = [F.substring(text, at, n) for at, n in ((1, 4), (5, 2), (7, 2))]
    # Only text that looks like a day is read: failing to read the other form would cost far more than the check.
    iso = F.when(text.rlike(r"^(?!0000)\d{8}\z"), F.concat_ws("-", *parts)).when(text.rlike(r"^(?!0000)\d{4}-\d{2}-\d{2}\z"), text)
    return iso.try_cast("date")


def compact_day(col: Column) -> Column:
    """A compact ``yyyyMMdd`` text day as a date (null if unreadable)."""
    return F.try_to_date(F.trim(col), "yyyyMMdd")


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_midnight_seconds(day: Column, plus_days: int = 0) -> Column:
    """Epoch seconds of 00:00 UTC on ``day + plus_days``."""
    return (F.unix_date(day) + F.lit(plus_days)).cast("long") * F.lit(86400)


def weekday_abbrev(dt: Column) -> Column:
    """English three-letter weekday of a date (Mon ... Sun)."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_ABBREVIATIONS])
    return F.element_at(names, F.weekday(dt) + 1)


def monday_of(dt: Column) -> Column:
    """The Monday that starts the week of ``dt``."""
    return F.date_sub(dt, F.weekday(dt))
