"""Jobs over saved forecast runs: daily units, delivery plans, verification and scores."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT_RUN, WeeklyRun, day
from shelfcast.functions.dates import lit_date
from shelfcast.functions.masks import is_open_mask, is_valid_mask
from shelfcast.functions.numbers import percent
from shelfcast.operators import cycles as cycle_ops
from shelfcast.operators import saved_runs as run_ops
from shelfcast.operators import scores as score_ops
from shelfcast.operators.calendar import join_calendar as join_calendar_op
from shelfcast.operators.ingest import norm_code
from shelfcast.operators.panel import demand_runs
from shelfcast.operators.replay import replay
from shelfcast.operators.schedule import attach_schedule as attach_schedule_op
from shelfcast.operators.schedule import mask_on_day, schedule_intervals, store_schedule
from shelfcast.plans.common import daily_demand
from shelfcast.session import output_path
from shelfcast.sources.runs import read_run, write_run
from shelfcast.sources.tables import Tables

PLAN_RUN = day("2024-06-28")  # the run the weekly plan ships
VERIFY_RUN = day("2024-06-14")  # the past run the weekly verification scores
DEFAULT_MODEL = "nlinear"
SERIES = ["stor_cd", "item_cd"]


def _runs(spark: SparkSession, data_dir: str, run: WeeklyRun, daily: DataFrame | None = None) -> DataFrame:
    return demand_runs(daily_demand(spark, data_dir, run) if daily is None else daily, run.as_of, run.cap_threshold, run.cap_value)


def latest_forecast_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One version of every saved forecast row: the latest rewrite, model names in lower case."""
    return run_ops.latest_forecast_version(Tables(spark, data_dir).forecast_runs)


def _latest(spark: SparkSession, data_dir: str, run_date: _dt.date | None = None, model: str | None = None) -> DataFrame:
    rows = latest_forecast_version(spark, data_dir)
    if run_date is not None:
        rows = rows.where(F.col("run_date") == lit_date(run_date))
    if model is not None:
        rows = rows.where(F.col("model") == model.lower())
    return rows


def daily_units(
    spark: SparkSession,
    data_dir: str,
    run: WeeklyRun = DEFAULT_RUN,
    run_date: _dt.date | None = None,
    model: str | None = None,
    daily: DataFrame | None = None,
) -> DataFrame:
    """Saved runs converted to daily units, each run anchored on the capped total of the day before it.

    ``daily`` is the daily demand, where the caller has it already. Returns
    ``run_date, model, stor_cd, item_cd, dt, pred, fillna_pred, zero_pred, round_pred``.
    """
    rows = _latest(spark, data_dir, run_date, model).select("run_date", "model", "stor_cd", "item_cd", "dt", "pred")
    anchors = run_ops.run_anchors(rows, _runs(spark, data_dir, run, daily))
    return run_ops.decumulate(rows, anchors)


def forecast_anchor(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN, start: _dt.date = PLAN_RUN) -> DataFrame:
    """Each series' capped running total on the day before ``start`` (series starting later are absent)."""
    runs = _runs(spark, data_dir, run)
    anchor_day = lit_date(start - _dt.timedelta(days=1))
    hit = runs.where((F.col("dt") <= anchor_day) & (F.col("next_dt") > anchor_day))
    return hit.select("stor_cd", "item_cd", F.col("go_qty_cs_over").alias("anchor"))


def decumulate(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """The plan run's default-model forecast in clipped, whole daily units."""
    units = daily_units(spark, data_dir, run, PLAN_RUN, DEFAULT_MODEL)
    return units.select("dt", "stor_cd", "item_cd", "pred", "fillna_pred", "zero_pred", "round_pred")


def decumulate_stored(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Every saved run and model in daily units."""
    units = daily_units(spark, data_dir, run)
    return units.select("run_date", "model", "stor_cd", "item_cd", "dt", "round_pred")


def _with_masks(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    """Attach each row's store mask in force on its run date."""
    intervals = schedule_intervals(Tables(spark, data_dir).schedule)
    return mask_on_day(rows, intervals, dt_col="run_date")


def _with_actuals(spark: SparkSession, data_dir: str, units: DataFrame, run: WeeklyRun, daily: DataFrame | None = None) -> DataFrame:
    """Add the day's actual uncapped and capped sales (0 where there were none).

    Daily demand is bounded exactly as the anchors' demand runs bound it, so
    the two share one plan below their shuffle and Spark reuses the exchange:
    the movements are scanned and aggregated once per job. The join with the
    forecast days does the narrowing.
    """
    daily = (daily_demand(spark, data_dir, run) if daily is None else daily).where(F.col("dt") <= lit_date(run.as_of))
    daily = daily.select(
        "stor_cd", "item_cd", "dt",
        F.col("go_qty").alias("actual"),
        F.when(F.col("go_qty") >= run.cap_threshold, F.lit(run.cap_value).cast("long"))
        .otherwise(F.col("go_qty")).alias("actual_over"),
    )
    joined = units.join(daily, ["stor_cd", "item_cd", "dt"], "left")
    return joined.withColumn("actual", F.coalesce(F.col("actual"), F.lit(0).cast("long"))).withColumn(
        "actual_over", F.coalesce(F.col("actual_over"), F.lit(0).cast("long"))
    )


def cycle_max(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """For every saved run and model, the largest daily unit per delivery cycle."""
    units = _with_masks(spark, data_dir, daily_units(spark, data_dir, run))
    out = cycle_ops.cycle_max(units, ["run_date", "model", "stor_cd", "item_cd"])
    return out.select("run_date", "model", "stor_cd", "item_cd", "dt", "pred", "n_days")


def cycle_sum(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """For every saved run and model, summed units and actual sales per cycle, up to the as-of day."""
    units = daily_units(spark, data_dir, run).where(F.col("dt") <= lit_date(run.as_of))
    rows = _with_masks(spark, data_dir, _with_actuals(spark, data_dir, units, run))
    out = cycle_ops.cycle_sum(rows, ["run_date", "model", "stor_cd", "item_cd"])
    return out.select("run_date", "model", "stor_cd", "item_cd", "dt", "pred", "actual", "n_days")


def plan_rows(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN, run_date: _dt.date = PLAN_RUN,
              model: str = DEFAULT_MODEL, daily: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(plan, stores without a usable mask) of one saved run."""
    units = daily_units(spark, data_dir, run, run_date, model, daily)
    masked = _with_masks(spark, data_dir, units)
    rejected = masked.where(~is_open_mask(F.col("deliverdow")) | F.col("deliverdow").isNull()).select(
        "stor_cd", "deliverdow"
    ).distinct()
    plan = cycle_ops.cycle_max(masked, ["stor_cd", "item_cd"]).select("dt", "stor_cd", "item_cd", "pred", "n_days")
    return plan, rejected


def plan_deliveries(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN, run_date: _dt.date = PLAN_RUN,
                    model: str = DEFAULT_MODEL, daily: DataFrame | None = None) -> DataFrame:
    """Each store's planned quantity per delivery day: the largest daily unit of each delivery cycle.

    Writes the plan under ``<output>/plans/run_date=<run_date>`` (replacing
    only that run) and the stores without a usable mask beside it. ``daily``
    is the daily demand, where the caller has it already.
    """
    plan, rejected = plan_rows(spark, data_dir, run, run_date, model, daily)
    root = output_path(spark, data_dir, "plans")
    write_run(plan, root, run_date)
    write_run(rejected, output_path(spark, data_dir, "plan_rejects"), run_date)
    return read_run(spark, root, run_date).select("dt", "stor_cd", "item_cd", "pred", "n_days")


def plan_rejects(spark: SparkSession, data_dir: str, run_date: _dt.date = PLAN_RUN,
                 model: str = DEFAULT_MODEL) -> DataFrame:
    """Stores of a saved run that cannot be planned for want of a usable delivery mask, with the reason."""
    t = Tables(spark, data_dir)
    saved = t.forecast_runs.where((F.col("run_date") == lit_date(run_date)) & (F.lower("model") == model))
    stores = saved.groupBy(norm_code(F.col("stor_cd")).alias("stor_cd")).agg(F.countDistinct("item_cd").alias("n_series"))
    mask = F.col("deliverdow")
    reason = F.when(mask.isNull(), "no_mask").when(~is_valid_mask(mask), "bad_mask").when(~is_open_mask(mask), "closed")
    judged = stores.join(store_schedule(t.schedule, run_date), "stor_cd", "left").withColumn("reason", reason)
    return judged.where("reason IS NOT NULL").select("stor_cd", "deliverdow", "reason", "n_series")


def stock_replay(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN, model: str = DEFAULT_MODEL) -> DataFrame:
    """What would have happened if stores had lived on the saved delivery plans: units sold, lost and left.

    Each run delivers for a week, until the next one takes over; if several
    deliver to a series on one day, the latest run counts.
    """
    planned = cycle_max(spark, data_dir, run).where((F.col("model") == model) & (F.col("dt") <= lit_date(run.as_of)))
    planned = planned.where(F.col("dt").between(F.col("run_date"), F.date_add("run_date", 6)))
    units = F.coalesce(F.col("pred"), F.lit(0.0))
    deliveries = planned.groupBy(*SERIES, "dt").agg(F.max_by(units, "run_date").alias("qty"))
    sales = daily_demand(spark, data_dir, run).where(F.col("dt") <= lit_date(run.as_of))
    return replay(deliveries, sales.withColumnRenamed("go_qty", "qty"))


def production_plan(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN,
                    run_date: _dt.date = PLAN_RUN) -> DataFrame:
    """Units of each item that all stores' plans need per delivery day; written under the run date."""
    pred = F.col("pred")
    needed = plan_deliveries(spark, data_dir, run, run_date).groupBy("dt", "item_cd").agg(
        F.sum(F.coalesce(pred, F.lit(0))).cast("long").alias("qty"),
        F.count(F.when(pred > 0, 1)).alias("n_stores"),
        F.count(F.when(pred.isNull(), 1)).alias("n_unknown"),
    )
    root = output_path(spark, data_dir, "production_plans")
    write_run(needed, root, run_date)
    return read_run(spark, root, run_date).select("dt", "item_cd", "qty", "n_stores", "n_unknown")


def forecast_accuracy_trend(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN,
                            model: str = DEFAULT_MODEL) -> DataFrame:
    """Accuracy of the default model's cycles per saved run; ``complete`` if the whole run can be scored."""
    gap = F.abs(F.col("actual") - F.col("pred"))
    scored = cycle_sum(spark, data_dir, run).where(F.col("model") == model).groupBy("run_date").agg(
        F.count("*").alias("n"), F.count(F.when(gap == 0, 1)).alias("exact"), F.count(F.when(gap <= 1, 1)).alias("within")
    )
    saved = Tables(spark, data_dir).forecast_runs.where(F.lower("model") == model)
    ends = saved.groupBy("run_date").agg((F.max("dt") <= lit_date(run.as_of)).alias("complete"))
    shares = [percent(F.col(c), F.col("n")).alias(name) for c, name in (("exact", "pct_exact"), ("within", "pct_within_1"))]
    return scored.join(ends, "run_date").select("run_date", "n", *shares, "complete")


def verify_rows(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN, run_date: _dt.date = VERIFY_RUN,
                model: str = DEFAULT_MODEL, daily: DataFrame | None = None) -> DataFrame:
    """Cycle rows of a past run scored against actual sales.

    Returns ``dt, stor_cd, item_cd, actual, pred, gap, pred_max,
    actual_over``: ``pred`` sums the daily units (null units count 0),
    ``pred_max`` is the largest unit and ``actual_over`` the capped actual.
    """
    units = daily_units(spark, data_dir, run, run_date, model, daily).where(F.col("dt") <= lit_date(run.as_of))
    rows = _with_masks(spark, data_dir, _with_actuals(spark, data_dir, units, run, daily))
    rows = cycle_ops.in_cycles(rows)
    unit = F.coalesce(F.col("round_pred"), F.lit(0.0))
    agg = rows.groupBy("stor_cd", "item_cd", F.col("cycle_start").alias("dt")).agg(
        F.sum("actual").cast("long").alias("actual"),
        F.sum(unit).cast("long").alias("pred"),
        F.max(unit).cast("long").alias("pred_max"),
        F.sum("actual_over").cast("long").alias("actual_over"),
    )
    return agg.select("dt", "stor_cd", "item_cd", "actual", "pred",
                      (F.col("actual") - F.col("pred")).alias("gap"), "pred_max", "actual_over")


def _verify(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    return verify_rows(spark, data_dir, run).select("dt", "stor_cd", "item_cd", "actual", "pred", "gap")


def verify_forecast(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN,
                    run_date: _dt.date = VERIFY_RUN, daily: DataFrame | None = None) -> DataFrame:
    """Score a past run per delivery cycle; writes the gap table and the score table under its run date.

    ``daily`` is the daily demand, where the caller has it already.
    """
    gaps = verify_rows(spark, data_dir, run, run_date, daily=daily).select("dt", "stor_cd", "item_cd", "actual", "pred", "gap")
    root = output_path(spark, data_dir, "gaps")
    write_run(gaps, root, run_date)
    written = read_run(spark, root, run_date)
    write_run(score_ops.accuracy(written), output_path(spark, data_dir, "scores"), run_date)
    return written.select("dt", "stor_cd", "item_cd", "actual", "pred", "gap")


def join_actuals(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Each forecast day's unit of the verified run next to that day's actual sales."""
    units = daily_units(spark, data_dir, run, VERIFY_RUN, DEFAULT_MODEL)
    joined = _with_actuals(spark, data_dir, units, run)
    return joined.select("dt", "stor_cd", "item_cd", F.col("round_pred").alias("pred"), "actual")


def gap_table(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Cycle gaps of three scoring variants side by side, matched on store, item and cycle date."""
    rows = verify_rows(spark, data_dir, run)
    return rows.select(
        "dt", "stor_cd", "item_cd", "actual", "pred",
        F.col("gap").alias("case_1_gap"),
        (F.col("actual") - F.col("pred_max")).alias("case_2_gap"),
        (F.col("actual_over") - F.col("pred")).alias("case_3_gap"),
    )


def cycle_pairs(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """The verified cycles summed two at a time per series."""
    return cycle_ops.cycle_pairs(_verify(spark, data_dir, run), SERIES)


def gap_histogram(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Verified cycles per gap value: overall, per store, per item."""
    return score_ops.gap_histogram(_verify(spark, data_dir, run))


def accuracy_total(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Share of verified cycles forecast exactly and within one unit, over the whole run."""
    return score_ops.accuracy(_verify(spark, data_dir, run), ("total",))


def accuracy_by_store(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """The same shares per store."""
    return score_ops.accuracy(_verify(spark, data_dir, run), ("store",))


def accuracy_by_item(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """The same shares per item."""
    return score_ops.accuracy(_verify(spark, data_dir, run), ("item",))


def coverage_counts(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Stores, items, series and cycles the verification scored."""
    return score_ops.coverage_counts(_verify(spark, data_dir, run))


def best_model(spark: SparkSession, data_dir: str, run: WeeklyRun = DEFAULT_RUN) -> DataFrame:
    """Per saved run, each model's total forecast against total actual demand; the closest is best."""
    units = daily_units(spark, data_dir, run).where(F.col("dt") <= lit_date(run.as_of))
    rows = _with_actuals(spark, data_dir, units, run)
    totals = rows.groupBy("run_date", "model").agg(
        F.sum(F.coalesce(F.col("round_pred"), F.lit(0.0))).cast("long").alias("pred_total"),
        F.sum("actual").cast("long").alias("actual_total"),
    ).withColumn("err", F.abs(F.col("pred_total") - F.col("actual_total")))
    w = Window.partitionBy("run_date").orderBy(F.col("err").asc(), F.col("model").asc())
    ranked = totals.withColumn("best", F.row_number().over(w) == 1)
    return ranked.select("run_date", "model", "pred_total", "actual_total", "err", "best")


def attach_schedule(spark: SparkSession, data_dir: str, run_date: _dt.date = PLAN_RUN) -> DataFrame:
    """Every forecast row of a run with its store's mask; stores without one are written to a reject list."""
    t = Tables(spark, data_dir)
    rows = t.forecast_runs.where(F.col("run_date") == lit_date(run_date)).select(
        "run_date", "model", "stor_cd", "item_cd", "dt", "written_at"
    )
    kept, rejected = attach_schedule_op(rows, store_schedule(t.schedule, run_date))
    write_run(rejected, output_path(spark, data_dir, "schedule_rejects"), run_date)
    return kept.select("run_date", "model", "stor_cd", "item_cd", "dt", "written_at", "d_type")


def join_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar columns for every distinct day of the saved forecasts."""
    t = Tables(spark, data_dir)
    return join_calendar_op(t.forecast_runs, t.calendar)


# Expected results as SQL (DuckDB, over the tables registered as views under their names)
# stating what the jobs above return; tests compare the jobs with it.

LATEST_FORECAST_VERSION_SQL = """
SELECT run_date, model, stor_cd, item_cd, dt, pred, written_at, n_versions FROM (
  SELECT run_date, lower(model) AS model, stor_cd, item_cd, dt, pred, written_at,
         count(*) OVER (PARTITION BY run_date, lower(model), stor_cd, item_cd, dt) AS n_versions,
         row_number() OVER (PARTITION BY run_date, lower(model), stor_cd, item_cd, dt ORDER BY written_at DESC) AS rn
  FROM forecast_runs
) WHERE rn = 1
"""
