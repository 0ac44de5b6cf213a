"""Saved forecast runs: the latest version of each row, anchors, and daily units.

A saved run holds the model's *cumulative* capped quantity per day. Daily
units are the day-to-day differences, clipped at 0 and rounded half to
even; the first day of a run subtracts the series' observed running total on
the day before the run (its anchor).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numbers import daily_units

RUN_KEYS = ["run_date", "model", "stor_cd", "item_cd"]


def latest_forecast_version(runs: DataFrame) -> DataFrame:
    """One row per run, model (lower case), series and day: the row with the latest ``written_at``.

    Returns ``run_date, model, stor_cd, item_cd, dt, pred, written_at,
    n_versions``. A null ``pred`` in the latest row stays null.
    """
    keyed = runs.withColumn("model", F.lower(F.trim(F.col("model"))))
    # max_by keeps the latest row's pred even when it is null; both buffers are
    # fixed-width, so the aggregate runs hash-based with a map-side partial step.
    latest = keyed.groupBy("run_date", "model", "stor_cd", "item_cd", "dt").agg(
        F.max_by("pred", "written_at").alias("pred"),
        F.max("written_at").alias("written_at"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return latest.select("run_date", "model", "stor_cd", "item_cd", "dt", "pred", "written_at", "n_versions")


def totals_on(runs: DataFrame, requests: DataFrame, day_col: str) -> DataFrame:
    """Look up each series' running totals on a day, from demand runs (``panel.demand_runs``).

    ``requests`` has ``stor_cd, item_cd`` and ``day_col``; the result adds
    ``go_qty_cs`` and ``go_qty_cs_over`` (null when the series has no panel
    row that day: before its first demand day or after the as-of day).

    An as-of lookup in one pass: requests and demand runs are unioned,
    ordered by day within the series (a run before a request on the same
    day), and each request takes the latest run at or before its day, which
    holds until that run's ``next_dt``. Nothing is paired, so the cost is
    linear in the rows of a series.
    """
    marker = "_is_request"
    req = requests.withColumn("_day", F.col(day_col)).withColumn(marker, F.lit(True))
    r = runs.select(
        "stor_cd", "item_cd", F.col("dt").alias("_day"), F.col("next_dt").alias("_to"),
        F.col("go_qty_cs").alias("_cs"), F.col("go_qty_cs_over").alias("_cs_over"), F.lit(False).alias(marker),
    )
    both = req.unionByName(r, allowMissingColumns=True)
    w = Window.partitionBy("stor_cd", "item_cd").orderBy("_day", marker).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carried = both.select(
        "*",
        *[F.last(c, ignorenulls=True).over(w).alias(f"_last{c}") for c in ("_to", "_cs", "_cs_over")],
    ).where(F.col(marker))
    holds = F.col("_day") < F.col("_last_to")
    return carried.select(
        *requests.columns,
        F.when(holds, F.col("_last_cs")).alias("go_qty_cs"),
        F.when(holds, F.col("_last_cs_over")).alias("go_qty_cs_over"),
    )


def run_anchors(rows: DataFrame, runs: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per run and series, the capped running total on the day before the run (``anchor``, null if none)."""
    keys = keys or ["run_date", "stor_cd", "item_cd"]
    requests = rows.select(*keys).distinct().withColumn("_day", F.date_sub(F.col("run_date"), 1))
    found = totals_on(runs, requests, "_day")
    return found.select(*keys, F.col("go_qty_cs_over").alias("anchor"))


def previous_pred(keys: list[str], first_day: Column, anchor: Column) -> Column:
    """The cumulative value to subtract: the anchor on the run's first day, else the previous day's pred.

    A missing previous day gives null.
    """
    w = Window.partitionBy(*keys).orderBy("dt")
    prev_dt = F.lag("dt").over(w)
    return (
        F.when(F.col("dt") == first_day, F.coalesce(anchor, F.lit(0.0)))
        .when(prev_dt == F.date_sub(F.col("dt"), 1), F.lag("pred").over(w))
    )


def decumulate(rows: DataFrame, anchors: DataFrame, keys: list[str] | None = None, decimals: int | None = None) -> DataFrame:
    """Add ``fillna_pred``, ``zero_pred`` and ``round_pred`` to cumulative forecast rows.

    ``rows`` carries ``run_date`` (the first forecast day), the series keys
    and ``dt, pred``; ``anchors`` carries the run and series keys and
    ``anchor``. Every input row gives one output row.
    """
    keys = keys or RUN_KEYS
    anchor_keys = [k for k in anchors.columns if k != "anchor"]
    joined = rows.join(anchors, anchor_keys, "left")
    prev = previous_pred(keys, F.col("run_date"), F.col("anchor").cast("double"))
    with_prev = joined.withColumn("_prev", prev)
    diff, clipped, whole = daily_units(F.col("pred"), F.col("_prev"), decimals)
    return with_prev.select(
        *rows.columns,
        diff.alias("fillna_pred"),
        clipped.alias("zero_pred"),
        whole.alias("round_pred"),
    )
