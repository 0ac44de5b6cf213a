"""Cleaning of the raw movement extract.

Raw lines are normalized (codes trimmed and upper-cased, the stock day parsed
from ``yyyyMMdd`` or ``yyyy-MM-dd``), checked, and split into a clean table
and a quarantine with the first failing reason. Re-sent lines are exact copies
of the whole row and share a ``movement_id``; each id counts once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import lit_date, parse_day

CLEAN_COLUMNS = ["movement_id", "cmp_cd", "stor_cd", "item_cd", "dt", "go_qty", "adj_qty", "loaded_at"]

# Quarantine reasons, in the order they are checked.
REASONS = ("bad_date", "out_of_range", "null_qty")


def norm_code(col: Column) -> Column:
    """A store or item code compared trimmed and upper-cased."""
    return F.upper(F.trim(col))


def normalize(raw: DataFrame) -> DataFrame:
    """Raw movement lines with normalized codes and the parsed stock day ``dt``."""
    # Exploding a single value keeps filters on ``dt`` above it, so that each day is parsed once and not in every comparison.
    day = F.explode(F.array(parse_day(F.col("stock_dt"))))
    return raw.select(
        "movement_id",
        "cmp_cd",
        norm_code(F.col("stor_cd")).alias("stor_cd"),
        norm_code(F.col("item_cd")).alias("item_cd"),
        day.alias("dt"),
        "go_qty",
        "adj_qty",
        "loaded_at",
    )


def reason(span_start: _dt.date, span_end: _dt.date) -> Column:
    """First failing check of a normalized row, or null when the row is usable."""
    dt = F.col("dt")
    return (
        F.when(dt.isNull(), F.lit("bad_date"))
        .when((dt < lit_date(span_start)) | (dt > lit_date(span_end)), F.lit("out_of_range"))
        .when(F.col("go_qty").isNull(), F.lit("null_qty"))
    )


def checked(raw: DataFrame, span_start: _dt.date, span_end: _dt.date) -> DataFrame:
    """Normalized rows with a ``reason`` column (null when valid); copies are still present."""
    return normalize(raw).withColumn("reason", reason(span_start, span_end))


def clean_rows(raw: DataFrame, span_start: _dt.date, span_end: _dt.date) -> DataFrame:
    """Valid normalized rows, copies not yet removed (callers deduplicate where they group)."""
    return checked(raw, span_start, span_end).where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def dedupe_movements(rows: DataFrame) -> DataFrame:
    """One row per ``movement_id``.

    Copies are whole-row duplicates, so removing equal rows keeps each id
    once. A row-level distinct plans as a hash aggregate with no aggregate
    functions: partial on the map side (a heavily repeated id is reduced
    before the shuffle) and no sort, where keeping the first row per id would
    need a sort-based aggregate over string columns.
    """
    return rows.distinct()


def first_sightings(rows: DataFrame) -> DataFrame:
    """Streaming form of :func:`dedupe_movements`: state keyed on ``movement_id`` only."""
    return rows.dropDuplicates(["movement_id"])


def ingest(raw: DataFrame, span_start: _dt.date, span_end: _dt.date) -> tuple[DataFrame, DataFrame]:
    """(clean table, quarantine) of a raw extract, both one row per movement_id."""
    rows = checked(raw, span_start, span_end)
    clean = dedupe_movements(rows.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS))
    quarantine = dedupe_movements(rows.where(F.col("reason").isNotNull()).select("movement_id", "reason"))
    return clean, quarantine


def landed(raw: DataFrame, span_start: _dt.date, span_end: _dt.date) -> DataFrame:
    """Clean and quarantined rows in one pass: ``CLEAN_COLUMNS``, ``reason`` and ``part``.

    ``part`` is ``clean`` or ``quarantine``. The extract is scanned and
    deduplicated once; writing the result partitioned by ``part`` lands both
    tables from that single pass.
    """
    rows = dedupe_movements(checked(raw, span_start, span_end).select(*CLEAN_COLUMNS, "reason"))
    return rows.withColumn("part", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
