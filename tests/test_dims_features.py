"""Holidays, master lookups, channel encodings, lag windows and plan-shape properties."""

import datetime as dt
import itertools
import unicodedata

from pyspark.sql import functions as F

from shelfcast.functions.masks import cycle_length, cycle_start
from shelfcast.operators import demand as demand_ops
from shelfcast.operators import features as feat_ops
from shelfcast.operators.holidays import load_holidays

D = dt.date
T = dt.datetime


def payload(items):
    body = "".join(
        f"<item><dateName>{n}</dateName><isHoliday>{h}</isHoliday><locdate>{d}</locdate></item>"
        for n, h, d in items
    )
    return f"<payload><entries>{body}</entries><count>{len(items)}</count></payload>"


def test_load_holidays_uses_latest_good_fetch_and_names_substitutes(spark):
    rows = [
        # An older fetch of March, replaced by the later one.
        (1, 2024, 3, T(2024, 2, 1), 200, payload([("Old Name", "Y", "20240301")])),
        (2, 2024, 3, T(2024, 2, 5), 200, payload([
            ("Independence Day", "Y", "20240301"),
            ("Substitute Holiday", "Y", "20240302"),
            ("Substitute Holiday", "N", "20240304"),  # chains to the same name; isHoliday is ignored
            ("Second Entry", "Y", "20240301"),  # a later entry on the same date is dropped
        ])),
        # A failed fetch after the good one is skipped.
        (3, 2024, 3, T(2024, 2, 9), 500, "<error>timeout</error>"),
        (4, 2024, 4, T(2024, 3, 1), 200, payload([(" Spring Day ", "Y", "20240401")])),  # the day after the 31st
        (5, 2024, 5, T(2024, 4, 1), 200, payload([("Month End", "Y", "20240531")])),  # on a 31st itself
        (6, 2024, 1, T(2023, 12, 1), 200, payload([("Substitute Holiday", "Y", "20240102")])),  # nothing earlier
    ]
    payloads = spark.createDataFrame(
        rows, "fetch_id long, year int, month int, fetched_at timestamp, status int, body string"
    )
    got = sorted(tuple(r) for r in load_holidays(payloads, D(2022, 1, 1), D(2024, 6, 30)).collect())
    assert got == [
        (D(2024, 1, 2), None, 0),
        (D(2024, 3, 1), "Independence Day", 0),
        (D(2024, 3, 2), "Independence Day", 0),
        (D(2024, 3, 4), "Independence Day", 0),
        (D(2024, 4, 1), "Spring Day", 1),
        (D(2024, 5, 31), "Month End", 0),
    ]


def test_every_nonzero_mask_matches_a_day_walk(spark):
    masks = ["".join(bits) for bits in itertools.product("01", repeat=7) if "1" in bits]
    assert len(masks) == 127
    days = [D(2024, 7, 1) + dt.timedelta(days=k) for k in range(7)]
    df = spark.createDataFrame([(m, d) for m in masks for d in days], "mask string, day date")
    got = df.select(
        "mask", "day", cycle_start(F.col("mask"), F.col("day")).alias("start")
    ).withColumn("length", cycle_length(F.col("mask"), F.col("start"))).collect()
    for r in got:
        walk = r["day"]
        while r["mask"][walk.weekday()] != "1":
            walk -= dt.timedelta(days=1)
        nxt = walk + dt.timedelta(days=1)
        while r["mask"][nxt.weekday()] != "1":
            nxt += dt.timedelta(days=1)
        assert (r["start"], r["length"]) == (walk, (nxt - walk).days), r


def test_label_encode_sorts_numbers_by_value_and_text_by_code_point(spark):
    rows = spark.createDataFrame(
        [(9, 1, "0"), (10, 2, "Z Day"), (2, 1, "A Day"), (10, None, "0")],
        "week int, week_month_std int, holiday string",
    )
    got = sorted(tuple(r) for r in feat_ops.label_encode(rows, ("week_month_std", "week", "holiday")).collect())
    assert got == [
        ("holiday", "0", 0), ("holiday", "A Day", 1), ("holiday", "Z Day", 2),
        ("week", "10", 2), ("week", "2", 0), ("week", "9", 1),
        ("week_month_std", "1", 0), ("week_month_std", "2", 1),
    ]


def test_constant_features_keep_declared_order(spark):
    rows = spark.createDataFrame(
        [("S1", "A", 1, 5, "0"), ("S1", "A", 2, 5, "X"), ("S2", "A", 1, 5, "0"), ("S2", "A", 1, 6, "0")],
        "stor_cd string, item_cd string, week_month_std int, week int, holiday string",
    )
    got = {(r[0], r[1]): list(r[2]) for r in feat_ops.constant_features(
        rows, ("week_month_std", "week", "holiday")).collect()}
    assert got == {("S1", "A"): ["week_month_std", "holiday"], ("S2", "A"): ["week"]}


def test_lag_windows_need_every_day_and_keep_order(spark):
    days = [D(2024, 1, 1) + dt.timedelta(days=k) for k in range(25)]
    gap = [D(2024, 3, 1) + dt.timedelta(days=k) for k in range(25) if k != 10]  # one missing day
    rows = [("S1", "A", d, float(k)) for k, d in enumerate(days)] + [("S2", "B", d, 1.0) for d in gap]
    df = spark.createDataFrame(rows, "stor_cd string, item_cd string, dt date, go_qty_cs_over double")
    got = feat_ops.lag_windows(df, 3, 4).orderBy("stor_cd", "dt").collect()
    s1 = [r for r in got if r["stor_cd"] == "S1"]
    assert len(s1) == 25 - 3 - 4 + 1
    assert s1[0]["dt"] == D(2024, 1, 3) and s1[0]["inputs"] == [0.0, 1.0, 2.0]
    assert s1[0]["targets"] == [3.0, 4.0, 5.0, 6.0]
    s2 = [r for r in got if r["stor_cd"] == "S2"]
    for r in s2:
        first, last = r["dt"] - dt.timedelta(days=2), r["dt"] + dt.timedelta(days=4)
        assert not (first <= D(2024, 3, 11) <= last)
    assert len(s2) == (10 - 7 + 1) + (14 - 7 + 1)


def test_daily_demand_ignores_row_order_and_partitioning(spark):
    rows = [(f"m{k % 40}", "KRA", f"S{k % 3}", f"I{k % 5}", D(2024, 1, 1 + k % 9), (k % 4) - 1) for k in range(300)]
    # Repeated ids carry identical rows, as the extract promises.
    by_id = {r[0]: r for r in rows}
    rows = [by_id[r[0]] for r in rows]
    schema = "movement_id string, cmp_cd string, stor_cd string, item_cd string, dt date, go_qty long"
    item_map = spark.createDataFrame([("I1", "I2", D(2023, 1, 1))], "old_item_cd string, new_item_cd string, valid_from date")
    base = spark.createDataFrame(rows, schema)
    results = []
    for parts in (1, 7):
        shuffled = spark.createDataFrame(list(reversed(rows)), schema).repartition(parts)
        for frame in (base, shuffled):
            results.append(sorted(tuple(r) for r in demand_ops.daily_demand(frame, item_map, "KRA").collect()))
    assert all(r == results[0] for r in results)
    assert results[0]


def test_channels_are_joined_without_dealing_rows_by_value(spark, small_dir, capsys):
    from shelfcast.plans import panel

    panel.series_channels(spark, small_dir).explain()
    dealt = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning" in line]
    assert dealt and not [line for line in dealt if "hashpartitioning(cast(" in line or "hashpartitioning(holiday" in line]
