"""Panel jobs: the weekly panel and the views of it the forecast stage uses."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT_RUN, WeeklyRun, day
from shelfcast.operators import features as feat_ops
from shelfcast.operators import panel as panel_ops
from shelfcast.operators.schedule import drop_closed_stores as drop_closed_op
from shelfcast.plans.common import daily_demand, holiday_days, weekly_panel
from shelfcast.session import cut_lineage, dealt_by, output_path
from shelfcast.sources.runs import read_run, write_run

SPLIT_DAY = day("2024-06-14")  # backtest start of the time-split and training-range views


def prepare_weekly_panel(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Build the gap-free daily panel and write it under the as-of run date (replacing only that run)."""
    root = output_path(spark, data_dir, "panel")
    write_run(weekly_panel(spark, data_dir, run), root, run.as_of, in_order=True)  # days follow from a window over each series
    return read_run(spark, root, run.as_of).select(*panel_ops.PANEL_COLUMNS)


def join_holidays(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Holiday name and after-31st flag for every densified panel day."""
    dense = panel_ops.densify(daily_demand(spark, data_dir, run), run.as_of)
    hol = holiday_days(spark, data_dir, run)
    rows = dense.join(hol, "dt", "left")
    return rows.select(
        "stor_cd", "item_cd", "dt",
        F.coalesce(F.col("holiday"), F.lit("0")).alias("holiday"),
        F.coalesce(F.col("yn"), F.lit(0)).alias("yn"),
    )


def realign_week(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Week columns with Saturday to Monday kept in one week for Tue/Thu/Sat stores."""
    return weekly_panel(spark, data_dir, run).select("stor_cd", "item_cd", "dt", "week", "week_month_std")


def drop_closed_stores(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Panel rows of stores that take deliveries (or have no known mask)."""
    kept = drop_closed_op(weekly_panel(spark, data_dir, run))
    return kept.select("stor_cd", "item_cd", "dt", "go_qty", "deliverdow")


def drop_null_columns(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """For each panel column, whether it is null in every row."""
    cols = panel_ops.PANEL_COLUMNS
    counts = weekly_panel(spark, data_dir, run).agg(*[F.count(F.col(c)).alias(c) for c in cols])
    stack = "stack({}, {}) as (column_name, all_null)".format(
        len(cols), ", ".join(f"'{c}', `{c}` = 0" for c in cols)
    )
    return counts.selectExpr(stack)


def select_target(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN, capped: bool = True) -> DataFrame:
    """The forecasting target per panel row."""
    out = feat_ops.select_target(weekly_panel(spark, data_dir, run), capped)
    return out.select("stor_cd", "item_cd", "dt", "target")


def training_range(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN,
                   pred_start: _dt.date = SPLIT_DAY) -> DataFrame:
    """Panel rows inside the training window, running totals not rebased."""
    rows = feat_ops.training_range(weekly_panel(spark, data_dir, run), run.train_start, pred_start)
    return rows.select("stor_cd", "item_cd", "dt", "go_qty_cs_over")


def time_split(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN,
               pred_start: _dt.date = SPLIT_DAY) -> DataFrame:
    """Each panel row labelled 'train' or 'holdout' for a forecast start."""
    out = feat_ops.time_split(weekly_panel(spark, data_dir, run), pred_start)
    return out.select("stor_cd", "item_cd", "dt", "part")


def series_profile(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """History summary per series, to spot short or sparse series before fitting."""
    p = weekly_panel(spark, data_dir, run)
    agg = p.groupBy("stor_cd", "item_cd").agg(
        F.min("dt").alias("first_dt"),
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col("go_qty") > 0).alias("demand_days"),
        F.sum("go_qty").alias("total_qty"),
        F.sum("go_qty_over").alias("total_over"),
        F.max(F.when(F.col("go_qty") > 0, F.col("dt"))).alias("last_demand_dt"),
    )
    return agg.select(
        "stor_cd", "item_cd", "first_dt", "n_days", "demand_days", "total_qty", "total_over",
        (F.lit(1.0) - F.col("demand_days") / F.col("n_days")).alias("zero_share"),
        "last_demand_dt",
    )


def training_rows(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Panel rows from the training start to the day before the forecast start."""
    return feat_ops.training_range(weekly_panel(spark, data_dir, run), run.train_start, run.forecast_start)


def label_encode(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Codes of the non-target channels: 0-based ranks of their distinct training values."""
    return feat_ops.label_encode(training_rows(spark, data_dir, run), run.features)


def constant_features(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Per series, the channels that vary over its training rows."""
    return feat_ops.constant_features(training_rows(spark, data_dir, run), run.features)


def series_channels(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Per training row, the target followed by the series' active encoded channels."""
    wanted = training_rows(spark, data_dir, run).select("stor_cd", "item_cd", "dt", "go_qty_cs_over", *run.features)
    training = cut_lineage(wanted)  # the codes, the active channels and the rows all read it
    codes = feat_ops.label_encode(training, run.features)
    active = feat_ops.constant_features(training, run.features)
    return feat_ops.series_channels(dealt_by(training, "stor_cd", "item_cd"), codes, active, run.features)


def lag_windows(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Supervised examples: seven past target values in, the next fourteen out."""
    return feat_ops.lag_windows(training_rows(spark, data_dir, run), run.input_size, run.horizon)
