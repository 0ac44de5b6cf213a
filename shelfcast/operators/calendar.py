"""Calendar dimension from the shop's calendar master (one row per day, ``dt`` as ``yyyyMMdd``)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import compact_day, lit_date, weekday_abbrev


def calendar_days(calendar: DataFrame) -> DataFrame:
    """The calendar master with ``dt`` as a date and the derived day flags.

    Adds ``dy`` (Mon ... Sun), ``ck_31`` (the month ends on a 31st) and
    ``is_31`` (the day is a 31st).
    """
    dt = compact_day(F.col("dt"))
    return calendar.select(
        dt.alias("dt"),
        "year",
        "month",
        "day",
        "week",
        "week_month_std",
        "dow",
        weekday_abbrev(dt).alias("dy"),
        F.when(F.substring(F.trim(F.col("month_last_dt")), 7, 2) == "31", 1).otherwise(0).alias("ck_31"),
        F.when(F.col("day") == 31, 1).otherwise(0).alias("is_31"),
    )


def calendar_dim(calendar: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """One calendar row per day from ``start`` to ``end`` inclusive."""
    days = calendar_days(calendar).where(F.col("dt").between(lit_date(start), lit_date(end)))
    return days.select("dt", "year", "month", "day", "week_month_std", "dow", "dy", "ck_31", "is_31")


def with_previous_week(days: DataFrame) -> DataFrame:
    """Add the previous day's ``week`` and ``week_month_std`` (a self-join on ``dt - 1``)."""
    prev = days.select(
        F.date_add(F.col("dt"), 1).alias("_next"),
        F.col("week").alias("prev_week"),
        F.col("week_month_std").alias("prev_week_month_std"),
    )
    return days.join(prev, days["dt"] == prev["_next"], "left").drop("_next")


def join_calendar(days_df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar columns for every distinct ``dt`` of ``days_df``; null where the calendar lacks a day."""
    distinct_days = days_df.select("dt").distinct()
    cal = calendar_days(calendar).select("dt", "year", "month", "day", "week_month_std", "dow")
    joined = distinct_days.join(cal, "dt", "left")
    return joined.select(
        "dt", "year", "month", "day", "week_month_std", "dow", weekday_abbrev(F.col("dt")).alias("dy")
    )
