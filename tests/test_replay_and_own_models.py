"""Stock replay, models of one's own, forecasts in rounds and plans for a requested start."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.models.pooled import pooled_gbt
from shelfcast.operators import forecast as fc
from shelfcast.operators.replay import replay
from shelfcast.plans import forecast as plans
from shelfcast.plans import saved_runs

D = dt.date
START = D(2024, 1, 1)
QTY = "stor_cd string, item_cd string, dt date, qty long"


def day_by_day(deliveries, sales, last):
    """The replay as a loop over days; both arguments map a day to units."""
    first = min(deliveries)
    stock = sold = lost = out = 0
    for k in range((last - first).days + 1):
        day = first + dt.timedelta(days=k)
        stock += deliveries.get(day, 0)
        asked = sales.get(day, 0)
        met = min(stock, asked)
        stock, sold, lost, out = stock - met, sold + met, lost + asked - met, out + (asked > met)
    return first, sum(deliveries.values()), sold + lost, sold, lost, stock, out


def test_replay_equals_a_loop_over_days(spark):
    random = np.random.default_rng(5)
    came, asked = {}, {}
    for item in range(30):
        for table, share in ((came, 0.3), (asked, 0.5)):
            days = random.choice(60, int(60 * share * random.random()) + 1, replace=False)
            table[f"I{item}"] = {START + dt.timedelta(days=int(k)): int(random.integers(0, 5)) for k in days}
    came["late"], asked["late"] = {D(2024, 3, 1): 0}, {D(2024, 1, 5): 9, D(2024, 3, 1): 2}
    asked["never delivered"] = {START: 1}
    rows = lambda table: spark.createDataFrame([("S", i, d, q) for i, days in table.items() for d, q in days.items()], QTY)
    found = {r.item_cd: tuple(r)[2:] for r in replay(rows(came), rows(asked)).collect()}
    assert found == {i: day_by_day(came[i], {d: q for d, q in asked[i].items() if d >= min(came[i])}, D(2024, 3, 31)) for i in came}


def test_replay_of_saved_plans_keeps_every_unit(spark, small_dir):
    rows = saved_runs.stock_replay(spark, small_dir)
    assert rows.count() > 0
    assert rows.where("delivered <> sold + end_stock OR demand <> sold + lost OR least(sold, lost, end_stock) < 0").count() == 0


def training_rows(spark, series):
    rows = [(s, i, START + dt.timedelta(days=k), float(v)) for (s, i), values in series.items() for k, v in enumerate(values)]
    return spark.createDataFrame(rows, "stor_cd string, item_cd string, dt date, go_qty_cs_over double")


def test_model_from_outside_the_library(spark):
    last = 5.0  # a model may use what its own module holds

    def stubborn(history, days):
        if len(history) < 3:
            raise KeyError("too short for this model")
        if history["target"].iloc[0] == 7:
            return [1.0]  # too few values
        return [history["target"].iloc[-1] + last * (d - history["dt"].iloc[-1]).days for d in days]

    training = training_rows(spark, {("S1", "A"): [0, 1, 2, 3], ("S1", "B"): [1, 2], ("S2", "A"): [7, 8, 9]})
    rows = fc.own_model_fits(training, stubborn, D(2024, 1, 5), 3).orderBy("stor_cd", "item_cd", "step").collect()
    found = {}
    for r in rows:
        found.setdefault((r.stor_cd, r.item_cd, r.status), []).append(r.pred)
    assert found == {("S1", "A", "fit"): [8, 13, 18], ("S1", "B", "fallback"): [3, 4, 5], ("S2", "A", "fallback"): [10, 11, 12]}


def test_weekday_average_repeats_each_week(spark, small_dir):
    rows = plans.forecast_own_model(spark, small_dir).toPandas().sort_values("dt")
    drift = plans.drift_forecast(spark, small_dir).toPandas().sort_values("dt").groupby(["stor_cd", "item_cd"])["round_pred"].apply(list)
    assert set(rows["status"]) <= {"fit", "fallback"} and len(rows) == 14 * len(drift)
    for (*series, status), part in rows.groupby(["stor_cd", "item_cd", "status"]):
        units = part["round_pred"].tolist()
        assert units[7:] == units[:7] if status == "fit" else units == drift[tuple(series)]


@pytest.mark.parametrize("categorical", [False, True])
def test_trees_go_on_from_their_own_forecast(spark, categorical):
    values = {("S1", i): np.cumsum([(k + n) % 7 == 0 for k in range(70)]) for n, i in enumerate("ABC")} | {("S2", "A"): range(70)}
    training = training_rows(spark, values).withColumn("go_qty_over", F.lit(1).cast("long"))
    start = START + dt.timedelta(days=70)
    rows = {h: pooled_gbt(training, start, h, 5, 21, categorical, trees=3).toPandas().sort_values(["stor_cd", "item_cd", "step"]) for h in (14, 31)}
    long = rows[31]
    assert len(long) == 4 * 31 and long["step"].tolist() == list(range(1, 32)) * 4
    assert np.allclose(long[long["step"] <= 14]["pred"], rows[14]["pred"])
    for _, part in long.groupby(["stor_cd", "item_cd"]):
        assert (part["pred"].diff().dropna() >= -1e-9).all() and part["pred"].iloc[-1] > part["pred"].iloc[13]
        assert np.allclose(part["prev"].iloc[1:], part["pred"].iloc[:-1])
    steady = long[long["stor_cd"] == "S2"]
    assert steady["prev"].iloc[0] == 69


def test_models_plan_the_same_deliveries(spark, small_dir):
    rows = plans.plan_requested_start(spark, small_dir, models=("nlinear", "drift", "gbt")).toPandas()
    plan = {m: part.drop(columns=["model", "pred"]).sort_values(["stor_cd", "item_cd", "dt"]).values.tolist() for m, part in rows.groupby("model")}
    assert plan["nlinear"] == plan["drift"] == plan["gbt"]
    assert rows["pred"].notna().all() and (rows["pred"] >= 0).all() and (rows["pred"] % 1 == 0).all()
    assert rows["dt"].min() >= D(2024, 7, 1) and rows["dt"].max() > D(2024, 7, 14)
