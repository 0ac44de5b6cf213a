"""Saved forecast runs: latest versions, de-cumulation and delivery-cycle roll-ups."""

import datetime as dt

from shelfcast.operators import cycles as cycle_ops
from shelfcast.operators import saved_runs as run_ops
from shelfcast.operators.panel import demand_runs
from shelfcast.plans import saved_runs
from shelfcast.schemas import INPUTS
from shelfcast.session import output_path
from shelfcast.sources.runs import read_run

D = dt.date
T = dt.datetime


def test_latest_version_wins_and_model_names_fold_case(spark):
    runs = spark.createDataFrame(
        [
            (D(2024, 7, 1), "NLinear", "S1", "A", D(2024, 7, 1), 1.0, T(2024, 7, 1, 8)),
            (D(2024, 7, 1), "nlinear", "S1", "A", D(2024, 7, 1), 2.0, T(2024, 7, 1, 9)),
            (D(2024, 7, 1), "nlinear ", "S1", "A", D(2024, 7, 1), None, T(2024, 7, 1, 10)),
            (D(2024, 7, 1), "DLinear", "S1", "A", D(2024, 7, 1), 5.0, T(2024, 7, 1, 7)),
        ],
        "run_date date, model string, stor_cd string, item_cd string, dt date, pred double, written_at timestamp",
    )
    got = {r["model"]: (r["pred"], r["n_versions"]) for r in run_ops.latest_forecast_version(runs).collect()}
    assert got == {"nlinear": (None, 3), "dlinear": (5.0, 1)}


def test_decumulate_anchors_first_day_on_actuals(spark):
    daily = spark.createDataFrame(
        [("S1", "A", D(2024, 6, 20), 2), ("S1", "A", D(2024, 6, 28), 5)],
        "stor_cd string, item_cd string, dt date, go_qty long",
    )
    runs = demand_runs(daily, D(2024, 6, 30), 3, 2)  # capped total on 06-30 is 2 + 2 = 4
    preds = [4.4, 5.5, 5.0, None, 7.5]
    rows = spark.createDataFrame(
        [(D(2024, 7, 1), "m", "S1", "A", D(2024, 7, 1) + dt.timedelta(days=k), p) for k, p in enumerate(preds)]
        + [(D(2024, 7, 1), "m", "S9", "Z", D(2024, 7, 1), 1.5)],  # series without history: anchor 0
        "run_date date, model string, stor_cd string, item_cd string, dt date, pred double",
    )
    anchors = run_ops.run_anchors(rows, runs)
    out = run_ops.decumulate(rows, anchors).orderBy("stor_cd", "dt").collect()
    units = [(r["fillna_pred"], r["round_pred"]) for r in out]
    assert [u[1] for u in units] == [0.0, 1.0, 0.0, None, None, 2.0]
    assert abs(units[0][0] - 0.4) < 1e-9 and abs(units[1][0] - 1.1) < 1e-9


def test_cycle_max_and_sum_follow_the_mask(spark):
    # Deliveries Monday and Thursday; the run starts on a Sunday, which belongs to no kept cycle.
    start = D(2024, 6, 30)
    units = [1.0, 2.0, 0.0, 3.0, 1.0, 1.0, None, 4.0, 0.0]
    rows = spark.createDataFrame(
        [(start, "S1", "A", start + dt.timedelta(days=k), u, 1, "1001000") for k, u in enumerate(units)],
        "run_date date, stor_cd string, item_cd string, dt date, round_pred double, actual long, deliverdow string",
    )
    mx = sorted(tuple(r) for r in cycle_ops.cycle_max(rows, ["stor_cd", "item_cd"]).collect())
    assert mx == [("S1", "A", D(2024, 7, 1), 3.0, 3), ("S1", "A", D(2024, 7, 4), 4.0, 4),
                  ("S1", "A", D(2024, 7, 8), 0.0, 1)]
    sm = sorted(tuple(r) for r in cycle_ops.cycle_sum(rows, ["stor_cd", "item_cd"]).collect())
    assert sm == [("S1", "A", D(2024, 7, 1), 5, 3, 3), ("S1", "A", D(2024, 7, 4), 6, 4, 4),
                  ("S1", "A", D(2024, 7, 8), 0, 1, 1)]
    pairs = sorted(tuple(r) for r in cycle_ops.cycle_pairs(
        cycle_ops.cycle_sum(rows, ["stor_cd", "item_cd"]), ["stor_cd", "item_cd"]).collect())
    assert pairs == [(D(2024, 7, 1), "S1", "A", 7, 11, -4), (D(2024, 7, 8), "S1", "A", 1, 0, 1)]


def test_verification_writes_gaps_and_scores(spark, tmp_path):
    start, at = saved_runs.VERIFY_RUN, T(2024, 6, 14, 8)
    tables = {
        "forecast_runs": [(start, "NLinear", "S1", "A", start + dt.timedelta(days=k), 1.0 + k, at) for k in range(3)],
        "movements": [(1, "KRA", "S1", "A", "20240613", 1, 0, None, at), (2, "KRA", "S1", "A", "20240615", 4, 0, None, at)],
        "schedule": [("S1", "1111111", D(2022, 1, 1), at)],
        "item_map": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, INPUTS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    found = saved_runs.verify_forecast(spark, str(tmp_path)).orderBy("dt").collect()
    assert [(r.dt.day, r.actual, r.pred, r.gap) for r in found] == [(14, 0, 0, 0), (15, 4, 1, 3), (16, 0, 1, -1)]
    scores = read_run(spark, output_path(spark, str(tmp_path), "scores"), start).collect()
    assert {(r.level, r.key, r.n, r.pct_exact, r.pct_within_1) for r in scores} == {
        (level, key, 3, 33.33, 66.67) for level, key in (("total", "all"), ("store", "S1"), ("item", "A"))
    }
