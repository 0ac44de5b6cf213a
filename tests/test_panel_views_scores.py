"""Panel views, schedules, scores and run files on small tables with known answers."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shelfcast.operators import features, schedule
from shelfcast.operators.calendar import join_calendar
from shelfcast.operators.panel import realigned
from shelfcast.sources.runs import read_run, write_run

D = dt.date


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_target_training_range_and_split(spark):
    panel = spark.createDataFrame(
        [(D(2024, 1, d), 10 * d, d) for d in (1, 2, 3, 4)], "dt date, go_qty_cs long, go_qty_cs_over long"
    )
    assert [r.target for r in features.select_target(panel).orderBy("dt").collect()] == [1, 2, 3, 4]
    assert [r.target for r in features.select_target(panel, capped=False).orderBy("dt").collect()] == [10, 20, 30, 40]
    kept = features.training_range(panel, D(2024, 1, 2), D(2024, 1, 4))  # the first day counts, the last does not
    assert rows_of(kept.select("dt", "go_qty_cs_over")) == [(D(2024, 1, 2), 2), (D(2024, 1, 3), 3)]
    parts = features.time_split(panel, D(2024, 1, 3)).orderBy("dt")
    assert [r.part for r in parts.collect()] == ["train", "train", "holdout", "holdout"]


def test_channels_are_the_target_and_the_active_codes_in_order(spark):
    training = spark.createDataFrame(
        [("S1", "A", D(2024, 1, 1), 5, 1, "0"), ("S1", "A", D(2024, 1, 2), 6, 2, "X"), ("S2", "A", D(2024, 1, 1), 7, 2, "0")],
        "stor_cd string, item_cd string, dt date, go_qty_cs_over long, week int, holiday string",
    )
    names = ("week", "holiday")
    codes, active = features.label_encode(training, names), features.constant_features(training, names)
    found = rows_of(features.series_channels(training, codes, active, names))
    assert found == [
        ("S1", "A", D(2024, 1, 1), [5.0, 0.0, 0.0]), ("S1", "A", D(2024, 1, 2), [6.0, 1.0, 1.0]), ("S2", "A", D(2024, 1, 1), [7.0]),
    ]


def test_stores_without_a_mask_are_listed_and_closed_ones_dropped(spark):
    rows = spark.createDataFrame([(" s1 ", 1), ("S2", 2), ("S2", 3)], "stor_cd string, pred int")
    masks = spark.createDataFrame([("S1", "0101010")], "stor_cd string, deliverdow string")
    kept, rejected = schedule.attach_schedule(rows, masks)
    assert rows_of(kept) == [(" s1 ", 1, "0101010")] and rows_of(rejected) == [("S2",)]
    panel = spark.createDataFrame([("A", "0000000"), ("B", None), ("C", "1000000")], "stor_cd string, deliverdow string")
    assert [r[0] for r in rows_of(schedule.drop_closed_stores(panel).select("stor_cd"))] == ["B", "C"]


def test_calendar_is_joined_once_a_day_and_keeps_unknown_days(spark):
    calendar = spark.createDataFrame(
        [("20240701", 2024, 7, 1, 27, 1, 1, "20240731")],
        "dt string, year int, month int, day int, week int, week_month_std int, dow int, month_last_dt string",
    )
    days = spark.createDataFrame([(D(2024, 7, 1),), (D(2024, 7, 1),), (D(2024, 7, 2),)], "dt date")
    found = {r.dt: (r.year, r.week_month_std, r.dy) for r in join_calendar(days, calendar).collect()}
    assert found == {D(2024, 7, 1): (2024, 1, "Mon"), D(2024, 7, 2): (None, None, "Tue")}


def test_mondays_of_tuesday_thursday_saturday_stores_stay_in_the_week_before(spark):
    monday, first = D(2024, 7, 8), D(2024, 7, 1)
    rows = spark.createDataFrame(
        [("a", monday, first, "0101010"), ("b", monday, monday, "0101010"), ("c", monday, first, "1010100"), ("d", D(2024, 7, 9), first, "0101010")],
        "k string, dt date, first_dt date, deliverdow string",
    ).withColumns({"week": F.lit(28), "prev_week": F.lit(27)})
    assert rows_of(rows.select("k", realigned("week", "prev_week"))) == [("a", 27), ("b", 28), ("c", 28), ("d", 28)]


def test_runs_replace_only_themselves_and_are_sorted(spark, tmp_path):
    root = str(tmp_path / "runs")
    rows = [(f"S{i * 7 % 10}", "A", D(2024, 1, 1 + i % 3), i) for i in range(30)]
    table = spark.createDataFrame(rows, "stor_cd string, item_cd string, dt date, n int")
    for run, part in ((1, table), (2, table), (1, table.where("n < 5"))):
        write_run(part, root, D(2024, 2, run))
    assert (read_run(spark, root, D(2024, 2, 1)).count(), read_run(spark, root, D(2024, 2, 2)).count()) == (5, 30)
    for file in glob.glob(os.path.join(root, "*", "*.parquet")):
        keys = [(r["stor_cd"], r["item_cd"], r["dt"]) for r in pq.ParquetFile(file).read().to_pylist()]
        assert keys == sorted(keys)
