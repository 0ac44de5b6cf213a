"""The daily store x item panel.

Daily demand has a row only on days with demand. The panel has a row for
every day of every series, from its first demand day to the as-of day, with
running totals carried across the inserted days.

All per-series work runs in one shuffle by series key: a window over the
demand days gives the running totals and the next demand day, and each
demand day then expands into itself plus the empty days up to the next one.
A series has at most one demand row per day, so every window partition is
bounded by the number of days in the span, however skewed stores are.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import REALIGN_MASK
from shelfcast.functions.dates import lit_date
from shelfcast.operators.calendar import calendar_days, with_previous_week
from shelfcast.operators.demand import SERIES, cap_quantity
from shelfcast.operators.schedule import mask_on_day, schedule_intervals

PANEL_COLUMNS = [
    "stor_cd", "item_cd", "dt", "go_qty", "go_qty_over", "go_qty_cs", "go_qty_cs_over",
    "year", "month", "day", "week", "week_month_std", "dow", "ck_31", "holiday", "yn", "deliverdow",
]


def demand_runs(daily: DataFrame, as_of: _dt.date, threshold: int, cap: int) -> DataFrame:
    """Demand days with running totals and the span of days each one covers.

    Returns ``stor_cd, item_cd, dt, next_dt, first_dt, go_qty, go_qty_over,
    go_qty_cs, go_qty_cs_over``: the row's totals hold on every day from
    ``dt`` up to, not including, ``next_dt`` (the next demand day, or the day
    after ``as_of``).
    """
    days = cap_quantity(daily.where(F.col("dt") <= lit_date(as_of)), threshold, cap)
    w = Window.partitionBy(*SERIES).orderBy("dt")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "stor_cd",
        "item_cd",
        "dt",
        F.coalesce(F.lead("dt").over(w), F.date_add(lit_date(as_of), 1)).alias("next_dt"),
        F.min("dt").over(upto).alias("first_dt"),
        "go_qty",
        "go_qty_over",
        F.sum("go_qty").over(upto).alias("go_qty_cs"),
        F.sum("go_qty_over").over(upto).alias("go_qty_cs_over"),
    )


def runs_until(runs: DataFrame, as_of: _dt.date) -> DataFrame:
    """:func:`demand_runs` as of an earlier day: totals only look back, so they are cut off and not summed again."""
    return runs.where(F.col("dt") <= lit_date(as_of)).withColumn("next_dt", F.least("next_dt", F.date_add(lit_date(as_of), 1)))


def expand_runs(runs: DataFrame) -> DataFrame:
    """Every day of every series: demand days keep their quantities, inserted days get 0.

    Adds ``inserted`` (true on days without demand); totals are carried.
    """
    day = F.explode(F.sequence(F.col("dt"), F.date_sub(F.col("next_dt"), 1))).alias("day")
    exploded = runs.select("*", day)
    is_demand = F.col("day") == F.col("dt")
    zero = F.lit(0).cast("long")
    return exploded.select(
        "stor_cd",
        "item_cd",
        F.col("day").alias("dt"),
        "first_dt",
        F.when(is_demand, F.col("go_qty")).otherwise(zero).alias("go_qty"),
        F.when(is_demand, F.col("go_qty_over")).otherwise(zero).alias("go_qty_over"),
        "go_qty_cs",
        "go_qty_cs_over",
        (~is_demand).alias("inserted"),
    )


def days_between(runs: DataFrame, lo: _dt.date | None, hi: _dt.date) -> DataFrame:
    """Panel days with ``lo <= dt <= hi`` (no lower bound when ``lo`` is None), generated directly.

    Returns ``stor_cd, item_cd, dt, go_qty, go_qty_over, go_qty_cs,
    go_qty_cs_over``; only the days inside the window are ever produced.
    """
    start = F.col("dt") if lo is None else F.greatest(F.col("dt"), lit_date(lo))
    end = F.least(F.date_sub(F.col("next_dt"), 1), lit_date(hi))
    kept = runs.where(start <= end)
    exploded = kept.select("*", F.explode(F.sequence(start, end)).alias("day"))
    is_demand = F.col("day") == F.col("dt")
    zero = F.lit(0).cast("long")
    return exploded.select(
        "stor_cd", "item_cd", F.col("day").alias("dt"),
        F.when(is_demand, F.col("go_qty")).otherwise(zero).alias("go_qty"),
        F.when(is_demand, F.col("go_qty_over")).otherwise(zero).alias("go_qty_over"),
        "go_qty_cs", "go_qty_cs_over",
    )


def spans_between(runs: DataFrame, lo: _dt.date, hi: _dt.date) -> DataFrame:
    """The days of :func:`days_between` with one row for each span of days with equal totals.

    Returns ``stor_cd, item_cd, dt, n_days, go_qty_cs, go_qty_cs_over``: the
    totals hold on ``n_days`` days from ``dt`` on.
    """
    start = F.greatest(F.col("dt"), lit_date(lo))
    end = F.least(F.date_sub(F.col("next_dt"), 1), lit_date(hi))
    return runs.where(start <= end).select(
        *SERIES, start.alias("dt"), (F.datediff(end, start) + 1).alias("n_days"), "go_qty_cs", "go_qty_cs_over"
    )


def panel_spans(panel: DataFrame, lo: _dt.date, hi: _dt.date) -> DataFrame:
    """:func:`spans_between` from a panel whose series have every day up to ``hi``: only days with demand are shuffled."""
    day = F.col("dt")
    changed = panel.where(day.between(lit_date(lo), lit_date(hi)) & ((F.col("go_qty") > 0) | (day == lit_date(lo))))
    following = F.lead("dt", 1).over(Window.partitionBy(*SERIES).orderBy("dt"))
    n_days = F.datediff(F.coalesce(following, F.date_add(lit_date(hi), 1)), "dt")
    return changed.select(*SERIES, "dt", n_days.alias("n_days"), "go_qty_cs", "go_qty_cs_over")


def densify(daily: DataFrame, as_of: _dt.date) -> DataFrame:
    """Every day of each series from its first input day to ``as_of``, 0 demand on inserted days.

    Returns ``stor_cd, item_cd, dt, go_qty, inserted``. Input rows are kept
    as they are (an input ``inserted`` flag is carried), so densifying the
    output again changes nothing.
    """
    has_flag = "inserted" in daily.columns
    rows = daily.where(F.col("dt") <= lit_date(as_of)).select(
        *SERIES, "dt", "go_qty", (F.col("inserted") if has_flag else F.lit(False)).alias("_was_inserted")
    )
    w = Window.partitionBy(*SERIES).orderBy("dt")
    spans = rows.withColumn("next_dt", F.coalesce(F.lead("dt").over(w), F.date_add(lit_date(as_of), 1)))
    day = F.explode(F.sequence(F.col("dt"), F.date_sub(F.col("next_dt"), 1))).alias("day")
    exploded = spans.select("*", day)
    present = F.col("day") == F.col("dt")
    return exploded.select(
        "stor_cd",
        "item_cd",
        F.col("day").alias("dt"),
        F.when(present, F.col("go_qty")).otherwise(F.lit(0).cast("long")).alias("go_qty"),
        F.when(present, F.col("_was_inserted")).otherwise(F.lit(True)).alias("inserted"),
    )


def forward_fill(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Each null in ``cols`` takes the series' latest non-null value on an earlier day."""
    w = Window.partitionBy(*SERIES).orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        *[F.last(c, ignorenulls=True).over(w).alias(c) if c in cols else F.col(c) for c in rows.columns]
    )


def realigned(week_col: str, prev_col: str):
    """For Tue/Thu/Sat stores, a Monday (after the series' first day) takes the previous day's value."""
    cond = (
        (F.col("deliverdow") == F.lit(REALIGN_MASK))
        & (F.weekday(F.col("dt")) == 0)
        & (F.col("dt") > F.col("first_dt"))
    )
    return F.when(cond, F.col(prev_col)).otherwise(F.col(week_col))


def assemble_panel(runs: DataFrame, calendar: DataFrame, holidays: DataFrame, schedule: DataFrame) -> DataFrame:
    """The full panel (``PANEL_COLUMNS``) from demand runs and the dimensions.

    The calendar and holidays have one row per day. Each task gets a copy of
    them, so that the panel's rows stay with their series. The schedule
    becomes per-store validity intervals.
    """
    dense = expand_runs(runs)
    cal = with_previous_week(calendar_days(calendar)).select(
        "dt", "year", "month", "day", "week", "week_month_std", "dow", "ck_31",
        "prev_week", "prev_week_month_std",
    )
    hol = holidays.select("dt", "holiday", "yn")
    rows = dense.join(F.broadcast(cal), "dt", "left").join(F.broadcast(hol), "dt", "left")
    rows = mask_on_day(rows, schedule_intervals(schedule))
    return rows.select(
        "stor_cd", "item_cd", "dt", "go_qty", "go_qty_over", "go_qty_cs", "go_qty_cs_over",
        "year", "month", "day",
        realigned("week", "prev_week").alias("week"),
        realigned("week_month_std", "prev_week_month_std").alias("week_month_std"),
        "dow", "ck_31",
        F.coalesce(F.col("holiday"), F.lit("0")).alias("holiday"),
        F.coalesce(F.col("yn"), F.lit(0)).alias("yn"),
        "deliverdow",
    )
