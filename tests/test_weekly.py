"""The weekly batch log: every stage recorded, failures do not stop later stages, done stages are not redone."""

import datetime as dt
import os

import pytest
from shelfcast.sources.runs import read_run, write_run


def test_empty_run_replaces_the_old_one(spark, tmp_path):
    root, day = str(tmp_path / "runs"), dt.date(2024, 1, 5)
    rows = spark.createDataFrame([("S", 1)], "stor_cd string, qty long")
    write_run(rows.limit(0), root, day)
    assert read_run(spark, root, day).count() == 0
    write_run(rows, root, day)
    write_run(rows, root, dt.date(2024, 1, 12))
    write_run(rows.limit(0), root, day)
    assert (read_run(spark, root, day).count(), read_run(spark, root).count()) == (0, 1)


def test_run_without_store_item_or_day_is_written(spark, tmp_path):
    scores = spark.createDataFrame([("total", "all", 3), ("store", "S1", 2)], "level string, key string, n long")
    write_run(scores, str(tmp_path), dt.date(2024, 1, 5))
    assert read_run(spark, str(tmp_path)).drop("run_date").orderBy("n").collect() == scores.orderBy("n").collect()
