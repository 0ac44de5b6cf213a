"""Delivery schedules: repaired masks, the mask in force per store and day, delivery cycles."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import CLOSED_MASK
from shelfcast.functions.dates import lit_date
from shelfcast.functions.masks import cycle_length, cycle_start, is_open_mask, is_valid_mask, pad_mask
from shelfcast.operators.ingest import norm_code


def repair_mask(schedule: DataFrame) -> DataFrame:
    """Every schedule row with its mask left-padded to seven characters and flagged.

    Returns ``stor_cd, valid_from, deliverdow, valid, closed``.
    """
    mask = pad_mask(F.col("deliverdow"))
    return schedule.select(
        "stor_cd",
        "valid_from",
        mask.alias("deliverdow"),
        is_valid_mask(mask).alias("valid"),
        F.coalesce(mask == F.lit(CLOSED_MASK), F.lit(False)).alias("closed"),
    )


def _versions(schedule: DataFrame) -> DataFrame:
    """One schedule row per store and ``valid_from`` (ties: the latest ``changed_at``)."""
    rows = schedule.select(
        norm_code(F.col("stor_cd")).alias("stor_cd"),
        pad_mask(F.col("deliverdow")).alias("deliverdow"),
        "valid_from",
        "changed_at",
    )
    return rows.groupBy("stor_cd", "valid_from").agg(
        F.max_by("deliverdow", F.struct("changed_at", "deliverdow")).alias("deliverdow")
    )


def store_schedule(schedule: DataFrame, on: _dt.date | Column) -> DataFrame:
    """The mask in force per store on one day: ``stor_cd, deliverdow``.

    The row with the latest ``valid_from`` on or before the day wins; stores
    whose rows all start later are absent. Closed masks are kept.
    """
    day = on if isinstance(on, Column) else lit_date(on)
    current = _versions(schedule).where(F.col("valid_from") <= day)
    return current.groupBy("stor_cd").agg(
        F.max_by("deliverdow", F.col("valid_from")).alias("deliverdow")
    )


def schedule_intervals(schedule: DataFrame) -> DataFrame:
    """Each store's masks as validity intervals ``[valid_from, valid_to)``; ``valid_to`` null = open.

    One row per store and plan change; a small dimension grouped by store.
    """
    w = Window.partitionBy("stor_cd").orderBy("valid_from")
    return _versions(schedule).withColumn("valid_to", F.lead("valid_from").over(w))


def mask_on_day(rows: DataFrame, intervals: DataFrame, dt_col: str = "dt", out: str = "deliverdow") -> DataFrame:
    """Attach the store's mask in force on each row's day (null if none); rows are never added or lost."""
    iv = intervals.select(
        F.col("stor_cd").alias("_s"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"),
        F.col("deliverdow").alias(out),
    )
    cond = (
        (rows["stor_cd"] == iv["_s"])
        & (rows[dt_col] >= iv["_from"])
        & (iv["_to"].isNull() | (rows[dt_col] < iv["_to"]))
    )
    return rows.join(iv, cond, "left").drop("_s", "_from", "_to")


def attach_schedule(rows: DataFrame, masks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with ``d_type`` = their store's mask, rejected store codes without a mask).

    ``masks`` is one row per store (``store_schedule``); stores are matched on
    the trimmed, upper-cased code. A store without a mask is listed, not fatal.
    """
    m = masks.select(F.col("stor_cd").alias("_s"), F.col("deliverdow").alias("d_type"))
    joined = rows.join(m, norm_code(rows["stor_cd"]) == m["_s"], "left")
    kept = joined.where(F.col("_s").isNotNull()).drop("_s")
    rejected = joined.where(F.col("_s").isNull()).select(F.col("stor_cd")).distinct()
    return kept, rejected


def drop_closed_stores(panel: DataFrame) -> DataFrame:
    """Remove rows whose mask is ``0000000``; rows without a mask are kept."""
    return panel.where(F.col("deliverdow").isNull() | (F.col("deliverdow") != F.lit(CLOSED_MASK)))


def with_cycle(rows: DataFrame, mask_col: str = "deliverdow", dt_col: str = "dt") -> DataFrame:
    """Add ``cycle_start`` (the covering delivery day) and ``cycle_len`` of that cycle.

    Rows whose mask has no delivery day (or is not a mask) get nulls.
    """
    mask = F.col(mask_col)
    start = cycle_start(mask, F.col(dt_col))
    return rows.withColumn("cycle_start", start).withColumn("cycle_len", cycle_length(mask, F.col("cycle_start")))


def open_masks(masks: DataFrame) -> DataFrame:
    """Masks with at least one delivery day."""
    return masks.where(is_open_mask(F.col("deliverdow")))
