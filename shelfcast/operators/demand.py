"""Daily demand: scope, item remapping, positive movements, daily sums, caps, running totals."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import lit_date
from shelfcast.operators.ingest import dedupe_movements, norm_code

SERIES = ["stor_cd", "item_cd"]


def item_remap(rows: DataFrame, item_map: DataFrame, flag: str | None = None) -> DataFrame:
    """Fold retired item codes into their successors, whatever the date.

    ``item_map`` is master data (one row per retired code), broadcast after
    a size check. Successors are never themselves retired, so applying the map twice changes nothing.
    """
    mapping = item_map.select(norm_code(F.col("old_item_cd")).alias("_old"), norm_code(F.col("new_item_cd")).alias("_new"))
    # A rank, unlike an aggregate, lets Spark see that two jobs shuffle the same remapped rows, and do it once.
    nth = F.row_number().over(Window.partitionBy("_old").orderBy("_new"))
    mapping = mapping.withColumn("_nth", nth).where("_nth = 1").drop("_nth")
    joined = rows.join(mapping, norm_code(rows["item_cd"]) == F.col("_old"), "left")
    cols = [F.coalesce(F.col("_new"), rows["item_cd"]).alias("item_cd") if c == "item_cd" else rows[c] for c in rows.columns]
    if flag:
        cols.append(F.col("_new").isNotNull().alias(flag))
    return joined.select(*cols)


def positive_only(rows: DataFrame) -> DataFrame:
    """Drop zero and negative movements before any summing, so returns never net off demand."""
    return rows.where(F.col("go_qty") > 0)


def for_company(rows: DataFrame, company: str) -> DataFrame:
    return rows.where(norm_code(F.col("cmp_cd")) == F.lit(company))


def scope_filter(
    rows: DataFrame,
    store_master: DataFrame,
    item_master: DataFrame,
    item_map: DataFrame,
    company: str,
    span_start: _dt.date,
) -> DataFrame:
    """Keep movements of the company, from the span start, of listed stores and listed items.

    Listed stores are the company's master rows; listed items are the active
    master rows plus every retired code of the item map. Both lists are
    master data (one row per store or item) and are applied as semi joins.
    """
    stores = store_master.where(norm_code(F.col("cmp_cd")) == company).select(norm_code(F.col("stor_cd")).alias("_s")).distinct()
    items = (
        item_master.where(F.col("active")).select(norm_code(F.col("item_cd")).alias("_i"))
        .unionByName(item_map.select(norm_code(F.col("old_item_cd")).alias("_i")))
        .distinct()
    )
    kept = for_company(rows, company).where(F.col("dt") >= lit_date(span_start))
    kept = kept.join(stores, norm_code(kept["stor_cd"]) == F.col("_s"), "left_semi")
    return kept.join(items, norm_code(kept["item_cd"]) == F.col("_i"), "left_semi")


def daily_demand(clean: DataFrame, item_map: DataFrame, company: str, tasks: int | None = None) -> DataFrame:
    """Sum of positive goods-out per store, item and day of one company.

    ``clean`` holds valid normalized movement rows; copies may still be
    present and count once. Returns ``stor_cd, item_cd, dt, go_qty``; days
    without a positive movement have no row. With ``tasks``, the movements are
    dealt by series to so many tasks; copies, days and running totals then
    need no further shuffle.
    """
    # A row without a store code belongs to no series. Stating this here also
    # keeps every consumer's plan identical to the joins that infer it, so
    # Spark can reuse one shuffle of the movements across them.
    kept = positive_only(for_company(clean, company)).where(F.col("stor_cd").isNotNull())
    rows = item_remap(kept.select("movement_id", "stor_cd", "item_cd", "dt", "go_qty"), item_map)
    if tasks:
        rows = rows.repartition(tasks, *SERIES)
    return dedupe_movements(rows).groupBy("stor_cd", "item_cd", "dt").agg(F.sum("go_qty").alias("go_qty"))


def cap_quantity(daily: DataFrame, threshold: int, cap: int, col: str = "go_qty", out: str = "go_qty_over") -> DataFrame:
    """Daily demand at or above ``threshold`` counts as ``cap`` units (applied to the day's sum)."""
    return daily.withColumn(out, F.when(F.col(col) >= threshold, F.lit(cap).cast("long")).otherwise(F.col(col)))


def series_window() -> Window:
    return Window.partitionBy(*SERIES).orderBy("dt")


def running_total(daily: DataFrame, col: str = "go_qty", out: str = "go_qty_cs") -> DataFrame:
    """Running sum of ``col`` per series in date order, the current day included."""
    w = series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn(out, F.sum(col).over(w))
