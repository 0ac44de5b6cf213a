"""Forecast models: exact cases for the per-series maps and the Spark jobs that run them per series."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from shelfcast.models import pooled
from shelfcast.models import series as models
from shelfcast.operators import forecast as fc
from shelfcast.plans import forecast as plans

D = dt.date


def test_drift_extends_the_average_increase():
    assert np.allclose(models.drift(np.array([2.0, 4.0, 6.0]), 3), [8.0, 10.0, 12.0])
    assert np.allclose(models.drift(np.array([5.0]), 2), [5.0, 5.0])


def test_linear_models_continue_a_steady_trend():
    y = np.arange(60, dtype=float) * 0.5 + 3.0
    want = y[-1] + 0.5 * np.arange(1, 15)
    for name in ("nlinear", "dlinear", "nhits"):
        fn, fixed = models.MODELS[name]
        got = fn(y, fixed or 7, 14)(y[-(fixed or 7):])
        assert np.allclose(got, want, atol=0.05), name


def test_recursive_covers_the_whole_horizon():
    y = np.arange(40, dtype=float)
    got = models.forecast("nlinear", y, 7, 30)
    assert got.shape == (30,)
    assert np.allclose(got, y[-1] + np.arange(1, 31), atol=0.2)


def training_rows(spark, series):
    rows = []
    for (s, i), values in series.items():
        for k, v in enumerate(values):
            rows.append((s, i, D(2024, 1, 1) + dt.timedelta(days=k), float(v)))
    return spark.createDataFrame(rows, "stor_cd string, item_cd string, dt date, go_qty_cs_over double")


def test_per_series_fits_fall_back_to_drift_on_short_series(spark):
    long = list(np.arange(40) // 2)
    series = {("S1", "A"): long, ("S1", "B"): [0, 1, 1, 2], ("S2", "A"): [3]}
    out = fc.per_series_fits(training_rows(spark, series), ["nlinear"], 7, 14, 21).toPandas()
    status = out.groupby(["stor_cd", "item_cd"]).status.first().to_dict()
    assert status == {("S1", "A"): "fit", ("S1", "B"): "fallback", ("S2", "A"): "fallback"}
    short = out[(out.stor_cd == "S1") & (out.item_cd == "B")].sort_values("step")
    assert np.allclose(short.pred, models.drift(np.array([0, 1, 1, 2.0]), 14))
    assert len(out) == 3 * 14


def test_drift_job_matches_numpy_per_series(spark):
    series = {("S1", "A"): [0, 0, 1, 3, 3, 4], ("S2", "B"): [1, 1], ("S3", "C"): [7]}
    got = fc.drift_forecast(training_rows(spark, series), D(2024, 2, 1), 5).toPandas()
    for (s, i), values in series.items():
        part = got[(got.stor_cd == s) & (got.item_cd == i)].sort_values("step")
        assert np.allclose(part.pred, models.drift(np.array(values, dtype=float), 5))
        assert part.dt.tolist() == [D(2024, 2, 1) + dt.timedelta(days=k) for k in range(5)]


def test_forecast_units_are_whole_and_non_negative(spark):
    series = {("S1", "A"): list(np.arange(50) // 3), ("S1", "B"): [0] * 30}
    out = fc.forecast(training_rows(spark, series), "NLinear", D(2024, 3, 1), 14, 7, 21).toPandas()
    assert len(out) == 28
    assert (out.round_pred >= 0).all() and (out.round_pred == np.round(out.round_pred)).all()
    assert pd.Series(out.status).eq("fit").all()


def test_a_channel_that_announces_sales_raises_the_forecast(spark):
    days = np.arange(200)
    announced = (np.random.default_rng(1).random(200) < 0.2).astype(float)
    announced[-1] = 1  # five units sell on the day after each announcement
    total = np.cumsum(5 * np.concatenate([[0], announced[:-1]]))
    rows = [(item, D(2024, 1, 1) + dt.timedelta(days=int(k)), [float(total[k]), *extra(k)])
            for item, extra in (("A", lambda k: []), ("B", lambda k: [announced[k].item()]),
                                ("C", lambda k: [announced[k].item()] if k else []))
            for k in days]
    rows = spark.createDataFrame([("S1", *r) for r in rows], "stor_cd string, item_cd string, dt date, channels array<double>")
    got = fc.per_series_fits(rows, ["nlinear", "dlinear", "nhits"], 7, 14, 21).toPandas()
    assert set(got.status) == {"fit"} and len(got) == 3 * 3 * 14
    for _, part in got.groupby("model"):
        a, b, c = (part[part.item_cd == i].sort_values("step").pred.to_numpy() for i in "ABC")
        assert b[0] > a[0] + 0.5
        assert np.allclose(a, c)  # one day lacks the channel


def test_a_late_start_is_forecast_from_the_end_of_the_data(spark, small_dir):
    for model in ("nlinear", "nhits", "drift"):
        out = plans.forecast_requested(spark, small_dir, start=D(2024, 7, 5), days=14, model=model)
        per_series = out.groupBy("stor_cd", "item_cd").agg({"dt": "min", "pred": "count"}).toPandas()
        assert set(per_series["min(dt)"]) == {D(2024, 7, 1)} and set(per_series["count(pred)"]) == {18}


def test_next_plan_adds_up_its_own_forecast(spark, small_dir):
    plan = plans.plan_next_deliveries(spark, small_dir).toPandas()
    days = plans.model_forecast(spark, small_dir, "nlinear").toPandas()
    assert len(plan) and not plan.duplicated(["stor_cd", "item_cd", "dt"]).any()
    most = days.groupby(["stor_cd", "item_cd"]).round_pred.max()
    planned = plan.groupby(["stor_cd", "item_cd"]).pred.max()
    assert (planned == most.loc[planned.index]).all()


def test_tree_examples_are_merged_from_one_row_a_series(spark):
    day, bins = dt.date(2024, 3, 1), {"S1": list(range(30)), "S2": None}
    sales = {("S1", "A"): [1, 0, 2, 0, 0, 1] * 5, ("S2", "B"): [2, 0, 1] * 8}  # the second series begins six days later
    rows, expected = [], {}
    starts, end = [day + dt.timedelta(days=k) for k in (24, 27, 32)], day + dt.timedelta(days=29)
    for (store, item), qty in sales.items():
        total, first = np.cumsum(qty), 30 - len(qty)
        rows += [(store, item, day + dt.timedelta(days=first + k), q, int(t)) for k, (q, t) in enumerate(zip(qty, total, strict=True))]
        for k in range(2, len(qty)):
            for step in range(1, min(4, len(qty) - 1 - k) + 1):
                cutoff = next(i for i, s in enumerate(starts) if day + dt.timedelta(days=first + k + step) < s)
                key = (qty[k], qty[k - 1], step, bins[store][first + k] if bins[store] else 0, cutoff)
                label, n = expected.get(key, (0, 0))
                expected[key] = label + int(total[k + step] - total[k]), n + 1
    training = spark.createDataFrame(rows, "stor_cd string, item_cd string, dt date, go_qty_over long, go_qty_cs_over long")
    series = pooled._histories(training, day, "go_qty_cs_over")
    assert series.count() == 2
    known = spark.createDataFrame(list(bins.items()), "stor_cd string, store_mean array<tinyint>")
    item = F.when(F.col("stor_cd") == "none", F.array(F.lit(0).cast("tinyint"))).alias("item_mean")
    merged = pooled._merged_by_cutoff(series.join(known, "stor_cd").select("*", item), end, starts, 2, 4, ["store_mean", "item_mean"])
    found = {(r.inc_0, r.inc_1, r.step, r.store_mean, r.k): (r.label_sum, r.n) for r in merged.collect()}
    assert found == expected


def test_a_requested_plan_reads_the_movements_once(spark, small_dir, monkeypatch):
    calls, read = [], plans.daily_demand
    monkeypatch.setattr(plans, "daily_demand", lambda *args: calls.append(args) or read(*args))
    assert plans.plan_requested_start(spark, small_dir, models=("nlinear",)).count() > 0
    assert len(calls) == 1


def test_models_are_fitted_on_all_cores(spark, small_dir):
    fitted = plans.forecast_models(spark, small_dir, models=("nlinear",))
    assert fitted.rdd.getNumPartitions() >= 3 * spark.sparkContext.defaultParallelism
