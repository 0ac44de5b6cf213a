"""Daily demand and the gap-free panel on small hand-built rows, against pandas brute force."""

import datetime as dt
import re

import pandas as pd

from shelfcast.operators import demand as demand_ops
from shelfcast.operators import panel as panel_ops
from shelfcast.schemas import INPUTS

D = dt.date


def movements(spark, rows):
    return spark.createDataFrame(
        rows, "movement_id string, cmp_cd string, stor_cd string, item_cd string, dt date, go_qty long"
    )


def test_daily_demand_counts_copies_once_drops_returns_and_remaps(spark):
    rows = [
        ("m1", "KRA", "S1", "OLD", D(2024, 6, 1), 2),
        ("m1", "KRA", "S1", "OLD", D(2024, 6, 1), 2),  # copy of m1
        ("m2", "KRA", "S1", "NEW", D(2024, 6, 1), 1),
        ("m3", "KRA", "S1", "NEW", D(2024, 6, 1), -3),  # return
        ("m4", "KRA", "S1", "NEW", D(2024, 6, 2), 0),
        ("m5", "XYZ", "S1", "NEW", D(2024, 6, 2), 5),  # other company
        ("m6", "KRA", "S2", "A", D(2024, 6, 3), 4),
    ]
    item_map = spark.createDataFrame([("OLD", "NEW", D(2023, 1, 1))], "old_item_cd string, new_item_cd string, valid_from date")
    got = sorted(tuple(r) for r in demand_ops.daily_demand(movements(spark, rows), item_map, "KRA").collect())
    assert got == [("S1", "NEW", D(2024, 6, 1), 3), ("S2", "A", D(2024, 6, 3), 4)]


def test_daily_demand_is_dealt_by_series_once(spark):
    rows = [(f"m{k}", "KRA", f"S{k % 5}", "OLD" if k % 2 else "NEW", D(2024, 6, 1 + k % 3), 1) for k in range(60)]
    item_map = spark.createDataFrame([("OLD", "NEW", D(2023, 1, 1))], "old_item_cd string, new_item_cd string, valid_from date")
    daily = demand_ops.daily_demand(movements(spark, rows + rows[:9]), item_map, "KRA", tasks=3)
    totals = demand_ops.running_total(daily)
    assert totals.rdd.getNumPartitions() == 3
    assert sorted(tuple(r) for r in totals.collect()) == [(f"S{s}", "NEW", D(2024, 6, d), 4, 4 * d) for s in range(5) for d in (1, 2, 3)]


def test_cap_quantity_caps_bulk_days(spark):
    df = spark.createDataFrame([(q,) for q in [0, 1, 2, 3, 7]], "go_qty long")
    got = [r["go_qty_over"] for r in demand_ops.cap_quantity(df, 3, 2).collect()]
    assert got == [0, 1, 2, 2, 2]


def brute_panel(daily: pd.DataFrame, as_of: dt.date) -> pd.DataFrame:
    out = []
    for (s, i), g in daily[daily.dt <= as_of].groupby(["stor_cd", "item_cd"]):
        by_day = dict(zip(g.dt, g.go_qty))
        day, total, total_over = g.dt.min(), 0, 0
        while day <= as_of:
            q = by_day.get(day, 0)
            over = 2 if q >= 3 else q
            total += q
            total_over += over
            out.append((s, i, day, q, over, total, total_over))
            day += dt.timedelta(days=1)
    return pd.DataFrame(out, columns=["stor_cd", "item_cd", "dt", "go_qty", "go_qty_over", "go_qty_cs", "go_qty_cs_over"])


def test_demand_runs_expand_to_the_brute_force_panel(spark):
    daily = pd.DataFrame(
        [("S1", "A", D(2024, 6, 1), 1), ("S1", "A", D(2024, 6, 4), 5), ("S1", "A", D(2024, 6, 9), 2),
         ("S1", "B", D(2024, 6, 10), 3), ("S2", "A", D(2024, 6, 10), 1), ("S2", "A", D(2024, 6, 30), 9)],
        columns=["stor_cd", "item_cd", "dt", "go_qty"],
    )
    as_of = D(2024, 6, 12)
    runs = panel_ops.demand_runs(spark.createDataFrame(daily), as_of, 3, 2)
    got = panel_ops.expand_runs(runs).drop("first_dt", "inserted").toPandas()
    want = brute_panel(daily, as_of)
    key = ["stor_cd", "item_cd", "dt"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(got[want.columns], want, check_dtype=False)

    window = panel_ops.days_between(runs, D(2024, 6, 3), D(2024, 6, 10)).toPandas().sort_values(key)
    inside = want[(want.dt >= D(2024, 6, 3)) & (want.dt <= D(2024, 6, 10))].sort_values(key)
    pd.testing.assert_frame_equal(window[want.columns].reset_index(drop=True), inside.reset_index(drop=True),
                                  check_dtype=False)


def test_runs_cut_off_equal_those_of_the_earlier_day(spark):
    rows = [("S1", "A", D(2024, 6, 1), 1), ("S1", "A", D(2024, 6, 4), 5), ("S1", "A", D(2024, 6, 9), 2), ("S1", None, D(2024, 6, 4), 3),
            ("S2", "A", D(2024, 6, 5), 1), ("S2", "A", D(2024, 6, 6), None), (None, "A", D(2024, 6, 2), 2), ("S1", "B", None, 1)]
    daily = spark.createDataFrame(rows, "stor_cd string, item_cd string, dt date, go_qty long")
    whole = panel_ops.demand_runs(daily, D(2024, 6, 12), 3, 2)
    for as_of in (D(2024, 5, 31), D(2024, 6, 4), D(2024, 6, 5), D(2024, 6, 12)):
        want = panel_ops.demand_runs(daily, as_of, 3, 2)
        assert {tuple(r) for r in panel_ops.runs_until(whole, as_of).collect()} == {tuple(r) for r in want.collect()}


def test_panel_rows_stay_with_their_series(spark):
    daily = spark.createDataFrame([("S1", "A", D(2024, 6, 1), 1), ("S2", None, D(2024, 6, 3), 4)], "stor_cd string, item_cd string, dt date, go_qty long")
    calendar = spark.createDataFrame([("20240602", 2024, 6, 2, 22, 1, 1, "20240630")] * 2, INPUTS["calendar"])  # one day, listed twice
    holidays = spark.createDataFrame([(D(2024, 6, 3), "Fair", 0)], "dt date, holiday string, yn int")
    schedule = spark.createDataFrame([], INPUTS["schedule"])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables' sizes were not known
    try:
        panel = panel_ops.assemble_panel(panel_ops.demand_runs(daily, D(2024, 6, 3), 3, 2), calendar, holidays, schedule)
        plan = panel._jdf.queryExecution().executedPlan().toString()
        found = sorted((r.stor_cd, r.dt.day, r.year, r.holiday) for r in panel.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(re.findall(r"BroadcastHashJoin \[(dt|day)#", plan)) == 2
    assert found == [("S1", 1, None, "0"), ("S1", 2, 2024, "0"), ("S1", 2, 2024, "0"), ("S1", 3, None, "Fair"), ("S2", 3, None, "Fair")]


def test_densify_is_idempotent(spark):
    daily = spark.createDataFrame(
        [("S1", "A", D(2024, 6, 1), 1), ("S1", "A", D(2024, 6, 5), 2), ("S3", "Z", D(2024, 6, 6), 1)],
        "stor_cd string, item_cd string, dt date, go_qty long",
    )
    once = panel_ops.densify(daily, D(2024, 6, 6))
    twice = panel_ops.densify(once, D(2024, 6, 6))
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in twice.collect())
    assert len(a) == 7
    assert [r[3] for r in a if r[0] == "S1"] == [1, 0, 0, 0, 2, 0]


def test_forward_fill_carries_totals(spark):
    rows = spark.createDataFrame(
        [("S1", "A", D(2024, 6, 1), 1), ("S1", "A", D(2024, 6, 2), None), ("S1", "A", D(2024, 6, 3), None),
         ("S1", "A", D(2024, 6, 4), 4), ("S2", "A", D(2024, 6, 1), None)],
        "stor_cd string, item_cd string, dt date, go_qty_cs long",
    )
    got = sorted(tuple(r) for r in panel_ops.forward_fill(rows, ["go_qty_cs"]).collect())
    assert [r[3] for r in got] == [1, 1, 1, 4, None]
