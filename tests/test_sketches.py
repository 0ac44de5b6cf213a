"""Approximate summaries checked against exact pandas results within their stated error."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd

from shelfcast.operators import sketches
from shelfcast.plans import sketches as sketch_jobs
from shelfcast.plans.common import daily_demand


def test_quantiles_are_input_values_near_the_exact_ranks(spark):
    rng = np.random.default_rng(3)
    rows = [("A", "S%d" % k, dt.date(2024, 1, 1), int(v)) for k, v in enumerate(rng.integers(1, 50, 1000))]
    rows += [("B", "S1", dt.date(2024, 1, 1), 7)]  # an item with a single row
    df = spark.createDataFrame(rows, "item_cd string, stor_cd string, dt date, go_qty long")
    got = {r["item_cd"]: r for r in sketches.demand_quantiles(df).collect()}
    values = np.sort([r[3] for r in rows if r[0] == "A"])
    n = len(values)
    for name, p in (("q50", 0.5), ("q90", 0.9), ("q99", 0.99)):
        v = got["A"][name]
        lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n, name
    assert got["B"]["n"] == 1 and got["B"]["q50"] == got["B"]["q99"] == 7


def test_jobs_meet_their_error_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    exact = daily_demand(spark, data_dir).toPandas()
    exact["week_start"] = pd.to_datetime(exact.dt).dt.to_period("W-SUN").dt.start_time.dt.date
    distinct = exact.drop_duplicates(["week_start", "stor_cd", "item_cd"]).groupby("week_start").size()
    approx = sketch_jobs.approx_active_series(spark, data_dir).toPandas().set_index("week_start").n_series
    assert sorted(approx.index) == sorted(distinct.index)
    assert all(abs(approx[w] - distinct[w]) <= 0.05 * distinct[w] for w in distinct.index)

    totals = exact.groupby(["stor_cd", "item_cd"]).go_qty.sum().sort_values(ascending=False)
    top = sketch_jobs.approx_top_series(spark, data_dir).toPandas()
    u = exact.go_qty.sum()
    t = totals.iloc[min(99, len(totals) - 1)]
    assert len(top) == min(100, len(totals))
    assert not top.duplicated(["stor_cd", "item_cd"]).any()
    for r in top.itertuples():
        true = totals[(r.stor_cd, r.item_cd)]
        assert true >= t - 0.001 * u and math.isclose(r.est_qty, true, abs_tol=0.001 * u)
