"""One-pass approximate summaries of daily demand.

Each summary is a single aggregation whose partial results are small, fixed
size sketches merged across partitions: HyperLogLog++ for distinct series
(``approx_count_distinct``) and the Greenwald-Khanna quantile summary
(``percentile_approx``). Neither collects a group's rows anywhere, so a store
or item holding a third of all rows costs one sketch like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01  # relative standard deviation of the distinct-series estimate
QUANTILE_ACCURACY = 10_000  # rank error of the quantiles is at most 1/accuracy of the rows
TOP_SERIES = 100


def active_series_per_week(daily: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per Monday-start week with demand: approximate number of distinct store x item series."""
    series = F.xxhash64("stor_cd", "item_cd")
    return daily.groupBy(F.date_trunc("week", F.col("dt")).cast("date").alias("week_start")).agg(
        F.approx_count_distinct(series, rsd).cast("long").alias("n_series")
    )


def demand_quantiles(daily: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per item: row count and approximate 50th, 90th and 99th percentiles of daily demand."""
    q = F.percentile_approx("go_qty", [0.5, 0.9, 0.99], accuracy)
    per_item = daily.groupBy("item_cd").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per_item.select(
        "item_cd", "n",
        *[F.col("_q")[k].cast("long").alias(name) for k, name in enumerate(("q50", "q90", "q99"))],
    )


def top_series(daily: DataFrame, k: int = TOP_SERIES) -> DataFrame:
    """The ``k`` series with the most units, in one aggregation pass.

    Totals per series are summed with map-side partial aggregation (one
    partial row per series and partition), then the top ``k`` are taken with a
    bounded per-partition heap (``TakeOrderedAndProject``); the totals are
    exact, which meets any error allowance.
    """
    totals = daily.groupBy("stor_cd", "item_cd").agg(F.sum("go_qty").cast("long").alias("est_qty"))
    return totals.orderBy(F.col("est_qty").desc(), "stor_cd", "item_cd").limit(k)
