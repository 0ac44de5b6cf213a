"""Forecasting jobs over all series at once.

Training rows are the panel's days from the training start to the day before
the forecast start; the target is the capped running total. With a column
``n_days``, a row stands for that many days with the same total, so that days
without demand need no rows. Per-series models
are fitted inside Spark tasks: Spark shuffles the rows by series key, makes one
row of each series and runs the fits in parallel. A series has one value per
day, so it never exceeds the days in the training span.
"""

from __future__ import annotations

import datetime as _dt
import logging
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import lit_date
from shelfcast.functions.numbers import daily_units
from shelfcast.models import series as series_models
from shelfcast.models.pooled import pooled_gbt
from shelfcast.session import ship_package

LOG = logging.getLogger(__name__)
SERIES = ["stor_cd", "item_cd"]
FIT_SCHEMA = "stor_cd string, item_cd string, model string, step int, pred double, prev double, status string"
OUTPUT_COLUMNS = ["dt", "stor_cd", "item_cd", "pred", "fillna_pred", "zero_pred", "round_pred", "status"]
DRIFT_DECIMALS = 9  # the drift's constant daily rate is rounded here so float noise never decides a tie


def canonical_model(name: str) -> str:
    """Model names are case-insensitive; 'multirate' is the multi-rate model."""
    key = name.strip().lower()
    return {"multirate": "nhits", "n-hits": "nhits"}.get(key, key)


def drift_forecast(training: DataFrame, start: _dt.date | None, horizon: int, target: str = "go_qty_cs_over") -> DataFrame:
    """Drift forecast per series, fully in Spark: ``last + step * (last - first) / (n - 1)``.

    Returns ``stor_cd, item_cd, step, dt, pred, prev`` where ``prev`` is the
    previous day's value (the last training total on step 1). Without ``start``,
    the rows of each ``start_date`` in ``training`` are forecast apart.
    """
    keys = SERIES if start else ["start_date", *SERIES]
    stats = training.groupBy(*keys).agg(
        F.min_by(F.col(target).cast("double"), "dt").alias("first"),
        F.max_by(F.col(target).cast("double"), "dt").alias("last"),
        (F.sum("n_days") if "n_days" in training.columns else F.count(F.lit(1))).alias("n"),
    )
    steps = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))

    def value(step):
        return F.when(F.col("n") == 1, F.col("last")).otherwise(
            F.col("last") + step * (F.col("last") - F.col("first")) / (F.col("n") - 1)
        )

    return steps.select(
        *keys,
        F.col("step").cast("int").alias("step"),
        F.date_add(lit_date(start) if start else F.col("start_date"), F.col("step") - 1).alias("dt"),
        value(F.col("step").cast("double")).alias("pred"),
        F.when(F.col("step") == 1, F.col("last")).otherwise(value((F.col("step") - 1).cast("double"))).alias("prev"),
    )


def with_units(rows: DataFrame, decimals: int | None = None) -> DataFrame:
    """Add ``fillna_pred, zero_pred, round_pred`` from ``pred`` and ``prev``."""
    diff, clipped, whole = daily_units(F.col("pred"), F.col("prev"), decimals)
    return rows.withColumn("fillna_pred", diff).withColumn("zero_pred", clipped).withColumn("round_pred", whole)


def with_model_units(rows: DataFrame) -> DataFrame:
    """:func:`with_units` for fitted models; rows with status 'fallback' hold a drift forecast and are rounded as one."""
    plain, drift = (daily_units(F.col("pred"), F.col("prev"), decimals) for decimals in (None, DRIFT_DECIMALS))
    fallback = F.col("status") == "fallback"
    names = ("fillna_pred", "zero_pred", "round_pred")
    return rows.select("*", *[F.when(fallback, d).otherwise(p).alias(n) for n, p, d in zip(names, plain, drift, strict=True)])


def fit_one(y: np.ndarray, model: str, lags: int, horizon: int, min_days: int,
            channels: np.ndarray | None = None) -> tuple[np.ndarray, str]:
    if len(y) >= max(min_days, series_models.needed_days(model, lags, horizon)):
        try:
            pred = series_models.forecast(model, y, lags, horizon, channels)
            if np.all(np.isfinite(pred)):
                return pred, "fit"
        except (np.linalg.LinAlgError, ValueError, FloatingPointError):
            pass
    return series_models.drift(y, horizon), "fallback"


def _fitted_rows(pdf: pd.DataFrame, model: str, last: float, pred: np.ndarray, status: str) -> pd.DataFrame:
    """One series' forecast as rows of ``FIT_SCHEMA``."""
    return pd.DataFrame({
        "stor_cd": pdf["stor_cd"].iloc[0], "item_cd": pdf["item_cd"].iloc[0], "model": model,
        "step": np.arange(1, len(pred) + 1, dtype=np.int32), "pred": pred, "prev": np.concatenate([[last], pred[:-1]]), "status": status,
    })


Fit = tuple[str, _dt.date | None, float, np.ndarray, str]  # model, start date, last known total, forecast, status
SeriesModel = Callable[[np.ndarray, np.ndarray, np.ndarray | None], Iterable[Fit]]
SERIES_AT_ONCE = 500  # whose forecasts are returned together


def _each_day(days: np.ndarray, values: np.ndarray, n_days: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Days and values with one entry a day in place of one a span, and where each series ends in them."""
    own = slice(ends[0], ends[-1])
    n_days = n_days[own]
    upto = np.concatenate([[0], np.cumsum(n_days)])
    since = np.arange(upto[-1]) - np.repeat(upto[:-1], n_days)
    return np.repeat(days[own], n_days) + since.astype("timedelta64[D]"), np.repeat(values[own], n_days), upto[ends - ends[0]]


def _series_values(rows: pa.RecordBatch, wide: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """Days, totals and further channels (None without them, or if a day lacks one) of each series in a batch."""
    targets, days = rows.column("target"), rows.column("days").values.to_numpy(zero_copy_only=False)
    ends = targets.offsets.to_numpy()
    values, begins = targets.values, None
    if wide:
        begins, values = values.offsets.to_numpy(), values.values
    values = values.to_numpy(zero_copy_only=False)
    if "n_days" in rows.schema.names:
        days, values, ends = _each_day(days, values, rows.column("n_days").values.to_numpy(), ends)
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        if begins is None:
            yield days[a:b], values[a:b], None
            continue
        width = np.diff(begins[a : b + 1])
        same = (width == width[0]).all()
        yield days[a:b], values[begins[a:b]], values[begins[a] : begins[b]].reshape(b - a, -1)[:, 1:] if same else None


def fit_series(training: DataFrame, model: SeriesModel, target: str = "go_qty_cs_over") -> DataFrame:
    """Rows ``FIT_SCHEMA`` and ``start_date`` of what ``model`` returns for each series' days, totals and channels.

    Each series becomes one row with its values in day order, so that a task
    takes many series at once and none is turned into a table of its own.
    """
    wide = "channels" in training.columns
    spans = ["n_days"] if "n_days" in training.columns else []
    values = F.col("channels") if wide else F.col(target).cast("double")
    series = training.select(*SERIES, F.struct("dt", values.alias("target"), *spans).alias("day")).groupBy(*SERIES).agg(
        F.sort_array(F.collect_list("day")).alias("rows")
    ).select(*SERIES, F.col("rows.dt").alias("days"), F.col("rows.target").alias("target"), *[F.col(f"rows.{c}").alias(c) for c in spans])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, SERIES_AT_ONCE):
                rows = batch.slice(begin, SERIES_AT_ONCE)
                found = [(k, *one) for k, own in enumerate(_series_values(rows, wide)) for one in model(*own)]
                if not found:
                    continue
                at, names, starts, last, preds, status = zip(*found, strict=True)
                steps = [len(p) for p in preds]
                each = pa.array(np.repeat(np.arange(len(found)), steps))
                own = pa.array(at).take(each)
                columns = {
                    "stor_cd": rows.column("stor_cd").take(own), "item_cd": rows.column("item_cd").take(own),
                    "model": pa.array(names).take(each), "step": pa.array(np.concatenate([np.arange(1, n + 1, dtype=np.int32) for n in steps])),
                    "pred": pa.array(np.concatenate(preds)), "prev": pa.array(np.concatenate([np.r_[y, p[:-1]] for y, p in zip(last, preds, strict=True)])),
                    "status": pa.array(status).take(each), "start_date": pa.array(starts, pa.date32()).take(each),
                }
                yield pa.RecordBatch.from_pydict(columns)

    ship_package(training.sparkSession)
    return series.mapInArrow(fit, f"{FIT_SCHEMA}, start_date date")


def per_series_fits(training: DataFrame, models: list[str], lags: int, horizon: int, min_days: int,
                    target: str = "go_qty_cs_over") -> DataFrame:
    """Fit every model in ``models`` on each series; rows ``FIT_SCHEMA`` (step 1..horizon).

    If ``training`` has ``channels`` (the target, then further channels), the
    models read them all. A series that lacks a channel's value on some day is
    fitted on its target alone.
    """
    names = [canonical_model(m) for m in models]
    unknown = [m for m in names if m not in series_models.MODELS]
    if unknown:
        raise ValueError(f"not a per-series model: {unknown}")

    def fit(days: np.ndarray, y: np.ndarray, channels: np.ndarray | None) -> Iterator[Fit]:
        for name in names:
            pred, status = fit_one(y, name, lags, horizon, min_days, channels)
            yield name, None, y[-1], pred, status

    return fit_series(training, fit, target).drop("start_date")


OwnModel = Callable[[pd.DataFrame, list[_dt.date]], np.ndarray]


def own_model_fits(training: DataFrame, model: OwnModel, start: _dt.date, horizon: int, target: str = "go_qty_cs_over") -> DataFrame:
    """Fit the caller's own model on each series; rows ``FIT_SCHEMA``.

    ``model(history, days)`` gets a series' training days (``dt``, ``target``;
    oldest first) and the days to forecast, and returns the cumulative target
    on each of them. Where it raises an error or returns anything else than one
    finite number a day, the series gets the drift forecast and status
    'fallback'. The model's module need not be installed on the workers.
    """
    days = [start + _dt.timedelta(days=k) for k in range(horizon)]
    module = sys.modules.get(getattr(model, "__module__", ""))
    if module is not None and module.__name__.split(".")[0] not in (__package__.split(".")[0], "__main__"):
        cloudpickle.register_pickle_by_value(module)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("dt", ignore_index=True)
        y = pdf["target"].to_numpy(dtype=float)
        try:
            pred, status = np.asarray(model(pdf[["dt", "target"]].copy(), days), dtype=float), "fit"
            if pred.shape != (horizon,) or not np.isfinite(pred).all():
                raise ValueError("a model returns one finite number for each day")
        except Exception:  # whatever a model raises concerns its series alone
            LOG.info("no fit for %s %s", *pdf.loc[0, SERIES], exc_info=True)
            pred, status = series_models.drift(y, horizon), "fallback"
        return _fitted_rows(pdf, getattr(model, "__name__", "own"), y[-1], pred, status)

    ship_package(training.sparkSession)
    return training.select(*SERIES, "dt", F.col(target).cast("double").alias("target")).groupBy(*SERIES).applyInPandas(fit, FIT_SCHEMA)


def forecast(training: DataFrame, model: str, start: _dt.date, horizon: int, lags: int, min_days: int) -> DataFrame:
    """One model's forecast for every series: ``OUTPUT_COLUMNS``."""
    name = canonical_model(model)
    if name == "drift":
        rows = with_units(drift_forecast(training, start, horizon), DRIFT_DECIMALS).withColumn("status", F.lit("fit"))
        return rows.select(*OUTPUT_COLUMNS)
    fits = per_series_fits(training, [name], lags, horizon, min_days)
    rows = fits.withColumn("dt", F.date_add(lit_date(start), F.col("step") - 1))
    return with_model_units(rows).select(*OUTPUT_COLUMNS)


def tree_forecast(training: DataFrame, starts: list[_dt.date] | _dt.date, horizon: int, lags: int,
                  min_days: int, categorical: bool = False) -> DataFrame:
    """Pooled tree forecasts per start date; series under ``min_days`` training days get the drift forecast.

    ``training`` is read several times, so pass written or checkpointed rows.
    Returns ``start_date`` and ``OUTPUT_COLUMNS``.
    """
    starts = sorted([starts] if isinstance(starts, _dt.date) else starts)
    trees = pooled_gbt(training, starts, horizon, lags, min_days, categorical)
    trees = with_units(trees).withColumn("status", F.lit("fit"))
    seen = [F.struct(lit_date(s).alias("start_date"), F.count_if(F.col("dt") < lit_date(s)).alias("_n")) for s in starts]
    short = training.groupBy(*SERIES).agg(F.array(*seen).alias("seen")).select(*SERIES, F.inline("seen"))
    short = short.where((F.col("_n") > 0) & (F.col("_n") < min_days))
    before = training.join(short, SERIES).where(F.col("dt") < F.col("start_date"))
    drift = with_units(drift_forecast(before, None, horizon), DRIFT_DECIMALS).withColumn("status", F.lit("fallback"))
    return trees.select("start_date", *OUTPUT_COLUMNS).unionByName(drift.select("start_date", *OUTPUT_COLUMNS))
