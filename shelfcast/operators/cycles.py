"""Roll daily forecast units up to delivery cycles.

A day belongs to the cycle of the latest delivery day on or before it. Days
of a run before its first delivery day are dropped (the plan starts from a
delivery); a cycle cut off by the end of the run is kept, with ``n_days``
telling how many of its days were present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.schedule import with_cycle


def in_cycles(rows: DataFrame, first_day_col: str = "run_date") -> DataFrame:
    """Rows with a ``deliverdow`` mask, given ``cycle_start``; rows outside any kept cycle are removed."""
    with_c = with_cycle(rows)
    return with_c.where(F.col("cycle_start").isNotNull() & (F.col("cycle_start") >= F.col(first_day_col)))


def cycle_max(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per cycle, the largest non-null ``round_pred`` (null if none) and the days present."""
    return in_cycles(rows).groupBy(*keys, F.col("cycle_start").alias("dt")).agg(
        F.max("round_pred").alias("pred"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
    )


def cycle_sum(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per cycle, summed units (nulls as 0), summed actual sales and the days counted."""
    return in_cycles(rows).groupBy(*keys, F.col("cycle_start").alias("dt")).agg(
        F.sum(F.coalesce(F.col("round_pred"), F.lit(0.0))).cast("long").alias("pred"),
        F.sum("actual").cast("long").alias("actual"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
    )


def cycle_pairs(cycles: DataFrame, keys: list[str]) -> DataFrame:
    """Sum consecutive cycles two at a time per series, dated by the earlier; an odd last one stands alone."""
    w = Window.partitionBy(*keys).orderBy("dt")
    paired = cycles.withColumn("_pair", F.floor((F.row_number().over(w) - 1) / 2))
    out = paired.groupBy(*keys, "_pair").agg(
        F.min("dt").alias("dt"),
        F.sum("actual").cast("long").alias("actual"),
        F.sum("pred").cast("long").alias("pred"),
    )
    return out.select("dt", *keys, "actual", "pred", (F.col("actual") - F.col("pred")).alias("gap"))
