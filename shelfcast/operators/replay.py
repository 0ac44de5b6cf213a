"""Replay deliveries against sales: stock that carries over but never falls below zero.

Without a floor, stock would be the running sum of deliveries less sales.
Wherever that sum reaches a new low below zero, the fall is demand that no
stock could meet. So the lost units up to a day are the lowest value of the sum
so far, and the stock is the sum less that. Windows find both; no loop over days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["stor_cd", "item_cd"]


def replay(deliveries: DataFrame, sales: DataFrame) -> DataFrame:
    """Per series with a delivery: what was delivered, asked for, sold and lost, and the stock that is left.

    Both tables have ``stor_cd, item_cd, dt`` and ``qty`` (at least 0), with
    at most one row a series and day. A series begins with its first delivery,
    also one of 0 units, and has no stock before; a day's delivery arrives
    before its sales. Days without rows change nothing and need none.
    """
    none = F.lit(0).cast("long")
    moves = deliveries.select(*SERIES, "dt", F.col("qty").cast("long").alias("came"), none.alias("asked"), F.col("dt").alias("delivery"))
    moves = moves.unionByName(sales.select(*SERIES, "dt", none.alias("came"), F.col("qty").cast("long").alias("asked"), F.lit(None).cast("date").alias("delivery")))
    days = moves.groupBy(*SERIES, "dt").agg(*[F.sum(c).alias(c) for c in ("came", "asked")], F.min("delivery").alias("delivery"))
    series = Window.partitionBy(*SERIES)
    so_far = series.orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("first_dt", F.min("delivery").over(so_far)).where("first_dt IS NOT NULL")
    days = days.withColumn("sum", F.sum(F.col("came") - F.col("asked")).over(so_far))
    days = days.withColumn("lost", -F.least(none, F.min("sum").over(so_far)))
    days = days.withColumn("lost_before", F.lag("lost", 1, 0).over(series.orderBy("dt")))
    return days.groupBy(*SERIES).agg(
        F.min("first_dt").alias("first_dt"), F.sum("came").alias("delivered"), F.sum("asked").alias("demand"),
        (F.sum("asked") - F.max("lost")).alias("sold"), F.max("lost").alias("lost"),
        (F.max_by("sum", "dt") + F.max("lost")).alias("end_stock"), F.count_if(F.col("lost") > F.col("lost_before")).alias("out_days"),
    )
