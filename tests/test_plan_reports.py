"""Reports on the saved plan agree with the jobs they summarise."""

from pyspark.sql import functions as F

from shelfcast.plans import saved_runs


def test_rejected_stores_have_no_plan(spark, small_dir):
    rejected = saved_runs.plan_rejects(spark, small_dir)
    planned = saved_runs.plan_deliveries(spark, small_dir)
    assert rejected.count() == rejected.select("stor_cd").distinct().count() > 0
    assert rejected.join(planned, "stor_cd").count() == 0


def test_production_plan_adds_up(spark, small_dir):
    needed = saved_runs.production_plan(spark, small_dir)
    planned = saved_runs.plan_deliveries(spark, small_dir)
    assert needed.agg(F.sum("qty")).first()[0] == planned.agg(F.sum("pred")).first()[0]
    assert needed.count() == planned.select("dt", "item_cd").distinct().count()


def test_trend_holds_the_verified_run(spark, small_dir):
    trend = {r.run_date: r for r in saved_runs.forecast_accuracy_trend(spark, small_dir).collect()}
    total = saved_runs.accuracy_total(spark, small_dir).first()
    row = trend[saved_runs.VERIFY_RUN]
    assert (row.n, row.pct_exact, row.pct_within_1, row.complete) == (total.n, total.pct_exact, total.pct_within_1, True)
    assert not trend[saved_runs.PLAN_RUN].complete
