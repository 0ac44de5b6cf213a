"""Column expressions checked against plain-Python versions of the same rules."""

import datetime as dt

from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_day
from shelfcast.functions.masks import cycle_length, cycle_start, is_valid_mask, pad_mask
from shelfcast.functions.numbers import daily_units, percent
from shelfcast.operators import ingest
from shelfcast.sources.tables import Tables


def brute_cycle_start(mask, day):
    for back in range(7):
        d = day - dt.timedelta(days=back)
        if mask[d.weekday()] == "1":
            return d
    return None


def brute_cycle_length(mask, delivery):
    for ahead in range(1, 8):
        if mask[(delivery + dt.timedelta(days=ahead)).weekday()] == "1":
            return ahead
    return None


def test_cycle_start_and_length_match_brute_force(spark):
    masks = ["1000000", "0101010", "1111111", "0000001", "1010100", "0000000"]
    days = [dt.date(2024, 6, 24) + dt.timedelta(days=k) for k in range(14)]
    rows = [(m, d) for m in masks for d in days]
    df = spark.createDataFrame(rows, "mask string, day date")
    got = df.select("mask", "day", cycle_start(F.col("mask"), F.col("day")).alias("start")).withColumn(
        "length", cycle_length(F.col("mask"), F.col("start"))
    ).collect()
    for r in got:
        start = brute_cycle_start(r["mask"], r["day"])
        assert r["start"] == start, r
        assert r["length"] == (brute_cycle_length(r["mask"], start) if start else None), r


def test_pad_and_validate_masks(spark):
    df = spark.createDataFrame([("101010",), ("0101010",), ("12",), (None,), ("11111111",)], "m string")
    got = [tuple(r) for r in df.select(pad_mask(F.col("m")).alias("p")).select(
        "p", is_valid_mask(F.col("p")).alias("ok")).collect()]
    assert got == [("0101010", True), ("0101010", True), ("0000012", False), (None, False), ("11111111", False)]


def test_daily_units_round_half_even_and_clip(spark):
    df = spark.createDataFrame([(3.5, 1.0), (2.0, 1.5), (1.0, 2.0), (None, 1.0), (4.5, 0.0)], "c double, p double")
    diff, clipped, whole = daily_units(F.col("c"), F.col("p"))
    got = [tuple(r) for r in df.select(diff, clipped, whole).collect()]
    assert got == [(2.5, 2.5, 2.0), (0.5, 0.5, 0.0), (-1.0, 0.0, 0.0), (None, None, None), (4.5, 4.5, 4.0)]


def test_percent_rounds_from_exact_ratio(spark):
    df = spark.createDataFrame([(2, 3), (1, 8), (0, 0), (5, 5)], "a long, b long")
    got = [r[0] for r in df.select(percent(F.col("a"), F.col("b"))).collect()]
    assert got == [66.67, 12.5, None, 100.0]


def test_days_are_read_in_both_forms_without_failed_attempts(spark):
    # Made-up day texts, some of them no real days.
    texts = {"20240229": "2024-02-29", " 2024-03-01 ": "2024-03-01", "20230229": None, "2024-2-1": None, "2024-13-01": None,
             "20240101\n": None, "202401011": None, "00000101": None, "": None, None: None, "2024-01-01T00": None, "2024": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_day(F.col("t")).alias("dt"))
    assert {r.t: r.dt and r.dt.isoformat() for r in rows.collect()} == texts
    assert "gettimestamp" not in rows._jdf.queryExecution().toString().lower()


def test_cleaning_parses_each_day_once(spark, small_dir, capsys):
    ingest.clean_rows(Tables(spark, small_dir).movements, dt.date(2022, 1, 1), dt.date(2024, 6, 30)).explain()
    assert capsys.readouterr().out.count("try_cast(") == 1
