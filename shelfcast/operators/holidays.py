"""Holiday dimension: latest fetch per month, substitute days named, day-after-31st flag."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import SUBSTITUTE_HOLIDAY
from shelfcast.functions.dates import lit_date
from shelfcast.sources.holidays import OK_STATUS, holiday_feed


def latest_fetches(payloads: DataFrame) -> DataFrame:
    """Per (year, month), the successful fetch with the latest ``fetched_at``."""
    ok = payloads.where(F.col("status") == OK_STATUS)
    latest = ok.groupBy("year", "month").agg(
        F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id")
    )
    return ok.join(latest, ["year", "month", "fetch_id"], "left_semi")


def substitute_holiday(feed: DataFrame, marker: str = SUBSTITUTE_HOLIDAY) -> DataFrame:
    """Name each substitute entry after the nearest earlier non-substitute entry in feed order.

    Feed order is (year, month, pos). The holiday feed is a fixed-size table
    (a few entries per month), so this window runs over the whole feed in one
    task by design. Adds ``holiday_name``; null when no earlier entry exists.
    """
    is_sub = F.trim(F.col("name")) == F.lit(marker)
    order = Window.orderBy("year", "month", "pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = F.last(F.when(~is_sub | F.col("name").isNull(), F.col("name")), ignorenulls=True).over(order)
    return feed.withColumn("holiday_name", F.when(is_sub, carried).otherwise(F.col("name")))


def after_31(dt_col: str = "dt"):
    """1 when the day before ``dt`` is the 31st of its month, else 0."""
    return F.when(F.dayofmonth(F.date_sub(F.col(dt_col), 1)) == 31, F.lit(1)).otherwise(F.lit(0))


def load_holidays(payloads: DataFrame, span_start: _dt.date, span_end: _dt.date) -> DataFrame:
    """One holiday per date inside the span: ``dt, holiday, yn``.

    Uses the latest successful fetch of every month; every entry counts as a
    holiday (the is-holiday field is ignored); a date with several entries
    keeps the first in feed order.
    """
    feed = holiday_feed(latest_fetches(payloads)).withColumn("name", F.trim(F.col("name")))
    named = substitute_holiday(feed)
    dated = named.where(F.col("dt").between(lit_date(span_start), lit_date(span_end)))
    first = dated.groupBy("dt").agg(
        F.min_by("holiday_name", F.struct("year", "month", "pos")).alias("holiday")
    )
    return first.select("dt", "holiday", after_31().alias("yn"))
