"""Shared building blocks of the jobs: cleaned movements, daily demand, holidays and the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULT_RUN, WeeklyRun
from shelfcast.operators import demand, holidays, ingest, panel
from shelfcast.sources.tables import Tables


MOVEMENTS_PER_TASK = 500_000  # so that the memory of a task does not grow with the table


def clean_movements(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Valid, normalized movement rows (copies not yet removed)."""
    return ingest.clean_rows(Tables(spark, data_dir).movements, run.span_start, run.as_of)


def daily_demand(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Daily demand of the run's company, in as many tasks as the movements need."""
    t = Tables(spark, data_dir)
    tasks = max(spark.sparkContext.defaultParallelism, -(-t.movements.count() // MOVEMENTS_PER_TASK))
    return demand.daily_demand(clean_movements(spark, data_dir, run), t.item_map, run.company, tasks)


def holiday_days(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    return holidays.load_holidays(Tables(spark, data_dir).holiday_payloads, run.span_start, run.as_of)


def weekly_panel(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN, runs: DataFrame | None = None) -> DataFrame:
    """The panel the forecast stage reads (not persisted). ``runs`` are the demand runs, where the caller has them already."""
    t = Tables(spark, data_dir)
    if runs is None:
        runs = panel.demand_runs(daily_demand(spark, data_dir, run), run.as_of, run.cap_threshold, run.cap_value)
    return panel.assemble_panel(runs, t.calendar, holiday_days(spark, data_dir, run), t.schedule)
