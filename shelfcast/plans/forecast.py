"""Forecast jobs: drift baseline, per-series and pooled models, multi-model runs, horizons, backtests."""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT_RUN, WeeklyRun
from shelfcast.functions.dates import lit_date
from shelfcast.operators import cycles as cycle_ops
from shelfcast.operators import demand as demand_ops
from shelfcast.operators import forecast as fc
from shelfcast.operators.features import training_range
from shelfcast.operators.panel import days_between, demand_runs, panel_spans, spans_between
from shelfcast.operators.schedule import mask_on_day, schedule_intervals
from shelfcast.plans.common import daily_demand
from shelfcast.plans.ingest import ingest_movements
from shelfcast.plans.panel import prepare_weekly_panel, series_channels
from shelfcast.session import cut_lineage, dealt_by, output_path
from shelfcast.sources.runs import read_run, write_run
from shelfcast.sources.tables import Tables

RECURSIVE_HORIZON = 30
TREE_MODELS = ("gbt", "gbt_categorical")
PLANNED_MODELS = ("nlinear", "dlinear", "nhits", "gbt", "gbt_categorical")
LATE_START = _dt.date(2024, 7, 5)  # a requested start some days after the data end


def _demand_runs(spark: SparkSession, data_dir: str, run: WeeklyRun, daily: DataFrame | None = None) -> DataFrame:
    daily = daily_demand(spark, data_dir, run) if daily is None else daily
    return demand_runs(daily, run.as_of, run.cap_threshold, run.cap_value)


def training_days(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN,
                  daily: DataFrame | None = None) -> DataFrame:
    """The forecast's training rows: panel days from the training start to the day before its start.

    Only the demand columns are built (no calendar or mask joins): ``stor_cd,
    item_cd, dt, go_qty, go_qty_over, go_qty_cs, go_qty_cs_over``. ``daily`` is
    the daily demand, where the caller has it already.
    """
    return days_between(_demand_runs(spark, data_dir, run, daily), run.train_start, run.forecast_start - _dt.timedelta(days=1))


def training_spans(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN,
                   daily: DataFrame | None = None) -> DataFrame:
    """:func:`training_days` with one row for each span of days with equal totals (``n_days``)."""
    return spans_between(_demand_runs(spark, data_dir, run, daily), run.train_start, run.forecast_start - _dt.timedelta(days=1))


def panel_training(panel: DataFrame, run: WeeklyRun, model: str) -> DataFrame:
    """The training rows of a model from the panel: days for the trees, else spans of days with equal totals."""
    if fc.canonical_model(model) in TREE_MODELS:
        return training_range(panel, run.train_start, run.forecast_start)
    return panel_spans(panel, run.train_start, min(run.as_of, run.forecast_start - _dt.timedelta(days=1)))


def model_forecast(spark: SparkSession, data_dir: str, model: str, run: WeeklyRun = DEFAULT_RUN,
                   training: DataFrame | None = None) -> DataFrame:
    """One model's forecast over the run's horizon for every series with training rows.

    ``training`` are those rows, where the caller has them. Trees read them
    several times, so for these they should be written or checkpointed.
    """
    name = fc.canonical_model(model)
    if name in TREE_MODELS:
        if training is None:
            runs = cut_lineage(_demand_runs(spark, data_dir, run))
            training = days_between(runs, run.train_start, run.forecast_start - _dt.timedelta(days=1))
        out = fc.tree_forecast(training, run.forecast_start, run.horizon, run.tree_lags, run.min_fit_days,
                               categorical=name == "gbt_categorical")
        return out.select(*fc.OUTPUT_COLUMNS)
    training = training_spans(spark, data_dir, run) if training is None else training
    return fc.forecast(training, name, run.forecast_start, run.horizon, run.input_size, run.min_fit_days)


def drift_forecast(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Drift baseline: each series' average daily increase over training, extended 14 days."""
    return model_forecast(spark, data_dir, "drift", run).drop("status")


def forecast_per_series(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN,
                        model: str = "nlinear") -> DataFrame:
    """A fresh model of the chosen kind per series; cumulative forecast and fit status.

    Linear and multi-rate models read the series' varying channels (week,
    week of the month, holiday) beside its running total.
    """
    pooled = fc.canonical_model(model) in ("drift", *TREE_MODELS)
    training = None if pooled else series_channels(spark, data_dir, run)
    return model_forecast(spark, data_dir, model, run, training).select("dt", "stor_cd", "item_cd", "pred", "status")


def forecast_nlinear(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Normalized-linear model per series: last seven days in, fourteen out."""
    return model_forecast(spark, data_dir, "nlinear", run)


def forecast_dlinear(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Decomposition-linear model per series."""
    return model_forecast(spark, data_dir, "dlinear", run)


def forecast_multirate(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Multi-rate model per series: 14 days in, coarse-to-fine levels, 14 out."""
    return model_forecast(spark, data_dir, "nhits", run.with_(min_fit_days=max(run.min_fit_days, 28)))


def forecast_gbt(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Gradient-boosted trees pooled over all series on lagged daily increases."""
    return model_forecast(spark, data_dir, "gbt", run)


def forecast_gbt_categorical(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Pooled trees with store and item demand statistics from earlier dates."""
    return model_forecast(spark, data_dir, "gbt_categorical", run)


def forecast_recursive(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN,
                       horizon: int = RECURSIVE_HORIZON) -> DataFrame:
    """NLinear horizons beyond fourteen days, each chunk fed back as input for the next."""
    return model_forecast(spark, data_dir, "nlinear", run.with_(horizon=horizon)).select("dt", "stor_cd", "item_cd", "pred", "round_pred")


def forecast_models(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN,
                    models: tuple[str, ...] = ("NLinear", "dlinear", "drift"), runs: DataFrame | None = None) -> DataFrame:
    """Several models over all series in one job, each model's rows kept apart.

    ``runs`` are the checkpointed demand days with their running totals, where the caller has them.
    """
    names = list(dict.fromkeys(fc.canonical_model(m) for m in models))
    runs, last_day = cut_lineage(_demand_runs(spark, data_dir, run)) if runs is None else runs, run.forecast_start - _dt.timedelta(days=1)
    spans, days = spans_between(dealt_by(runs, *fc.SERIES), run.train_start, last_day), days_between(runs, run.train_start, last_day)
    parts = []
    per_series = [m for m in names if m not in ("drift", *TREE_MODELS)]
    if per_series:
        fits = fc.per_series_fits(spans, per_series, run.input_size, run.horizon, run.min_fit_days)
        fits = fits.withColumn("dt", F.date_add(lit_date(run.forecast_start), F.col("step") - 1))
        parts.append(fc.with_model_units(fits).select("model", "dt", "stor_cd", "item_cd", "pred", "round_pred"))
    for m in names:
        if m in ("drift", *TREE_MODELS):
            one = model_forecast(spark, data_dir, m, run, days if m in TREE_MODELS else spans).withColumn("model", F.lit(m))
            parts.append(one.select("model", "dt", "stor_cd", "item_cd", "pred", "round_pred"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def forecast_weekly(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN,
                    model: str = "nlinear", panel: DataFrame | None = None) -> DataFrame:
    """The weekly forecast: prepares the panel, fits one model per series on it and writes the raw forecast.

    The panel is written under the as-of run date and the forecast under the
    forecast start (``<output>/forecasts/run_date=...``), each replacing only
    its own run. ``panel`` is the panel, where it is prepared already.
    """
    panel = prepare_weekly_panel(spark, data_dir, run) if panel is None else panel
    out = model_forecast(spark, data_dir, model, run, panel_training(panel, run, model))
    root = output_path(spark, data_dir, "forecasts")
    write_run(out.withColumn("model", F.lit(fc.canonical_model(model))), root, run.forecast_start)
    return read_run(spark, root, run.forecast_start).select(*fc.OUTPUT_COLUMNS)


HORIZON_REQUESTS = [(_dt.date(2024, 7, 5), 14), (_dt.date(2024, 7, 1), 14), (_dt.date(2024, 6, 14), 14),
                    (_dt.date(2024, 6, 28), 7)]


def resolve_horizon(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN,
                    requests: list[tuple[_dt.date, int]] = HORIZON_REQUESTS, daily: DataFrame | None = None) -> DataFrame:
    """Forecast start and length per request: a start after the data's last day + 1 moves back to it
    and the horizon grows by the skipped days; otherwise the request is a backtest, unchanged.
    ``daily`` are the days with demand, where the caller has them."""
    last = (daily_demand(spark, data_dir, run) if daily is None else daily).agg(F.max("dt").alias("last_day"))
    reqs = F.array(*[F.struct(lit_date(d).alias("requested_start"), F.lit(n).alias("requested_days"))
                     for d, n in requests])
    rows = last.select("last_day", F.inline(reqs))
    late = F.col("requested_start") > F.date_add(F.col("last_day"), 1)
    return rows.select(
        "requested_start",
        F.col("requested_days").cast("int").alias("requested_days"),
        F.when(late, F.date_add(F.col("last_day"), 1)).otherwise(F.col("requested_start")).alias("start"),
        F.when(late, F.col("requested_days") + F.datediff("requested_start", "last_day") - 1)
        .otherwise(F.col("requested_days")).cast("int").alias("days"),
    )


def requested_run(spark: SparkSession, data_dir: str, run: WeeklyRun, start: _dt.date, days: int,
                  daily: DataFrame | None = None) -> WeeklyRun:
    """The run that covers a request: if the data end before ``start``, it begins on the day after them."""
    found = resolve_horizon(spark, data_dir, run, [(start, days)], daily).first()
    return run if found["start"] is None else run.with_(forecast_start=found["start"], horizon=found["days"])


def forecast_requested(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN, start: _dt.date = LATE_START,
                       days: int = 14, model: str = "nlinear") -> DataFrame:
    """Forecast ``days`` days from ``start`` with any model.

    If the data end before ``start``, the forecast covers the days between as
    well (see :func:`resolve_horizon`). A series too short to learn from gets
    the drift forecast.
    """
    return model_forecast(spark, data_dir, model, requested_run(spark, data_dir, run, start, days))


def plan_requested_start(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN, start: _dt.date = LATE_START,
                         days: int = 14, models: tuple[str, ...] = PLANNED_MODELS) -> DataFrame:
    """Delivery plans of several models for a requested start that the data may not reach.

    All models' daily forecasts are written under the requested start (with the
    days between the data's end and it), and the plans are made from what was
    written. Masks are those in force when the forecast begins.
    """
    runs = cut_lineage(_demand_runs(spark, data_dir, run))  # tells where the data end, and all models learn from it
    covering = requested_run(spark, data_dir, run, start, days, runs)
    root = output_path(spark, data_dir, "requested_forecasts")
    write_run(forecast_models(spark, data_dir, covering, models, runs), root, start)
    daily = read_run(spark, root, start).withColumn("run_date", lit_date(covering.forecast_start))
    masked = mask_on_day(daily, schedule_intervals(Tables(spark, data_dir).schedule), dt_col="run_date")
    return cycle_ops.cycle_max(masked, ["model", "stor_cd", "item_cd"]).select("model", "dt", "stor_cd", "item_cd", "pred", "n_days")


def weekday_average(history: pd.DataFrame, days: list[_dt.date], weeks: int = 8) -> np.ndarray:
    """An example of a model of one's own: each day repeats the average increase of its last eight weekdays."""
    if len(history) <= 7 * weeks:
        raise ValueError("too few days")
    increase, weekday = history["target"].diff(), pd.to_datetime(history["dt"]).dt.weekday
    usual = [increase[weekday == k].tail(weeks).mean() for k in range(7)]
    return history["target"].iloc[-1] + np.cumsum([usual[d.weekday()] for d in days])


def forecast_own_model(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN,
                       model: fc.OwnModel = weekday_average) -> DataFrame:
    """Forecast every series with the caller's own model (see :func:`shelfcast.operators.forecast.own_model_fits`)."""
    fits = fc.own_model_fits(training_days(spark, data_dir, run), model, run.forecast_start, run.horizon)
    fits = fits.withColumn("dt", F.date_add(lit_date(run.forecast_start), F.col("step") - 1))
    return fc.with_model_units(fits).select("dt", "stor_cd", "item_cd", "pred", "round_pred", "status")


def _write_plan(spark: SparkSession, data_dir: str, forecast: DataFrame, run: WeeklyRun, name: str) -> DataFrame:
    """Roll a forecast up to its stores' delivery days, write the plan under the forecast start and read it back."""
    dated = forecast.withColumn("run_date", lit_date(run.forecast_start))
    masked = mask_on_day(dated, schedule_intervals(Tables(spark, data_dir).schedule), dt_col="run_date")
    plan = cycle_ops.cycle_max(masked, ["stor_cd", "item_cd"]).select("dt", "stor_cd", "item_cd", "pred", "n_days")
    root = output_path(spark, data_dir, name)
    write_run(plan, root, run.forecast_start)
    return read_run(spark, root, run.forecast_start).select("dt", "stor_cd", "item_cd", "pred", "n_days")


def plan_next_deliveries(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN,
                         model: str = "nlinear") -> DataFrame:
    """Each store's delivery plan from the forecast that :func:`forecast_weekly` makes and writes."""
    return _write_plan(spark, data_dir, forecast_weekly(spark, data_dir, run, model), run, "next_plans")


def minimum_delivery_plan(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """From raw movements straight to each store's two-week delivery plan, on the drift forecast.

    Lands the movements first (clean table and quarantine), then writes the
    plan under the forecast start.
    """
    landed = ingest_movements(spark, data_dir, run)
    daily = demand_ops.daily_demand(landed, Tables(spark, data_dir).item_map, run.company)
    drift = model_forecast(spark, data_dir, "drift", run, training_spans(spark, data_dir, run, daily))
    return _write_plan(spark, data_dir, drift, run, "minimum_plans")
