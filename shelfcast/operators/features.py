"""Model inputs taken from the panel: target choice, training rows, channel encodings, lag windows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import lit_date

SERIES = ["stor_cd", "item_cd"]
NUMERIC_FEATURES = ("week_month_std", "week")


def select_target(panel: DataFrame, capped: bool = True) -> DataFrame:
    """``target``: the capped running total by default, else the raw one."""
    return panel.withColumn("target", F.col("go_qty_cs_over" if capped else "go_qty_cs"))


def training_range(panel: DataFrame, train_start: _dt.date, pred_start: _dt.date) -> DataFrame:
    """Rows with ``train_start <= dt < pred_start``; running totals are not rebased."""
    return panel.where((F.col("dt") >= lit_date(train_start)) & (F.col("dt") < lit_date(pred_start)))


def time_split(panel: DataFrame, pred_start: _dt.date) -> DataFrame:
    """``part``: 'train' up to the day before ``pred_start``, else 'holdout'."""
    cutoff = F.date_sub(lit_date(pred_start), 1)
    return panel.withColumn("part", F.when(F.col("dt") <= cutoff, "train").otherwise("holdout"))


def label_encode(training: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Per feature, its distinct non-null training values numbered from 0 in sorted order.

    Numbers sort by value, text by code point. Returns ``feature, value, code``.
    """
    parts = []
    for f in features:
        numeric = f in NUMERIC_FEATURES
        vals = training.select(F.col(f).alias("v")).where(F.col("v").isNotNull()).distinct()
        w = Window.partitionBy(F.lit(f)).orderBy(F.col("v").cast("long") if numeric else F.col("v"))
        parts.append(vals.select(
            F.lit(f).alias("feature"), F.col("v").cast("string").alias("value"),
            (F.dense_rank().over(w) - 1).cast("int").alias("code"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def constant_features(training: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Per series, the features (in the given order) with more than one distinct training value."""
    varies = [(F.min(f) != F.max(f)).alias(f) for f in features]
    per_series = training.groupBy(*SERIES).agg(*varies)
    active = F.filter(
        F.array(*[F.when(F.col(f), F.lit(f)) for f in features]), lambda x: x.isNotNull()
    )
    return per_series.select(*SERIES, active.alias("active"))


def series_channels(training: DataFrame, codes: DataFrame, active: DataFrame, features: tuple[str, ...],
                    target: str = "go_qty_cs_over") -> DataFrame:
    """Per training row, the target followed by the codes of the series' active features, as doubles.

    The code dictionary has a few hundred values, so it goes to every task: dealt
    by value, nearly all rows would meet in the task of the most frequent one.
    """
    rows = training.join(active, SERIES, "left")
    for f in features:
        d = codes.where(F.col("feature") == f).select(F.col("value").alias(f"_v_{f}"), F.col("code").alias(f"_c_{f}"))
        rows = rows.join(F.broadcast(d), rows[f].cast("string") == F.col(f"_v_{f}"), "left")
    parts = [F.when(F.array_contains(F.col("active"), f), F.col(f"_c_{f}").cast("double")) for f in features]
    channels = F.concat(
        F.array(F.col(target).cast("double")),
        F.filter(F.array(*parts), lambda x: x.isNotNull()),
    )
    return rows.select(*SERIES, "dt", channels.alias("channels"))


def lag_windows(training: DataFrame, lags: int, horizon: int, target: str = "go_qty_cs_over") -> DataFrame:
    """Supervised examples per series and day t: the target on t-lags+1..t in, t+1..t+horizon out.

    Training rows are consecutive days per series, so a full frame on both
    sides means every day is present.
    """
    w = Window.partitionBy(*SERIES).orderBy("dt")
    past = F.collect_list(F.col(target).cast("double")).over(w.rowsBetween(-(lags - 1), 0))
    ahead = F.collect_list(F.col(target).cast("double")).over(w.rowsBetween(1, horizon))
    first_past = F.first("dt").over(w.rowsBetween(-(lags - 1), 0))
    last_ahead = F.last("dt").over(w.rowsBetween(1, horizon))
    rows = training.select(*SERIES, "dt", past.alias("inputs"), ahead.alias("targets"),
                           first_past.alias("_from"), last_ahead.alias("_to"))
    full = (
        (F.size("inputs") == lags) & (F.size("targets") == horizon)
        & (F.datediff("_to", "_from") == lags + horizon - 1)
    )
    return rows.where(full).select(*SERIES, "dt", "inputs", "targets")
