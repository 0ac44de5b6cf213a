"""Run folders: every output of a run lives under ``<table>/run_date=<yyyy-MM-dd>``.

Writing a run replaces only that run's folder, also if it has no rows, so
reruns are idempotent and other runs are left alone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.dates import lit_date


def _in_order(df: DataFrame) -> DataFrame:
    """Rows of each file sorted by run, store, item and day, as far as it has them, so that readers can skip parts of it."""
    order = [c for c in ("run_date", "stor_cd", "item_cd", "dt") if c in df.columns]
    return df.sortWithinPartitions(*order) if order else df


def write_run(df: DataFrame, root: str, run_date: _dt.date, fmt: str = "parquet", in_order: bool = False) -> None:
    """Write ``df`` as the run ``run_date`` of the table at ``root``, replacing only that run.

    Rows that come ``in_order`` already are not sorted again.
    """
    rows = df.drop("run_date")
    (rows if in_order else _in_order(rows)).write.mode("overwrite").format(fmt).save(f"{root}/run_date={run_date.isoformat()}")


def write_runs(df: DataFrame, root: str, fmt: str = "parquet") -> None:
    """Write every run of ``df`` (a ``run_date`` column), replacing only those runs."""
    (
        _in_order(df).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .format(fmt)
        .save(root)
    )


def read_run(spark: SparkSession, root: str, run_date: _dt.date | None = None) -> DataFrame:
    """Read a run table back; with ``run_date``, only that run, which must have been written."""
    if run_date is None:
        return spark.read.parquet(root)
    return spark.read.parquet(f"{root}/run_date={run_date.isoformat()}").withColumn("run_date", lit_date(run_date))
