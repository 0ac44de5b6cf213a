"""Approximate demand summaries over the daily demand table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULT_RUN, WeeklyRun
from shelfcast.operators import sketches
from shelfcast.plans.common import daily_demand


def approx_active_series(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Approximate number of store x item series with demand in each week (Monday start)."""
    return sketches.active_series_per_week(daily_demand(spark, data_dir, run))


def approx_demand_quantiles(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily demand per item."""
    return sketches.demand_quantiles(daily_demand(spark, data_dir, run))


def approx_top_series(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """The 100 store x item series with the most units sold."""
    return sketches.top_series(daily_demand(spark, data_dir, run))
