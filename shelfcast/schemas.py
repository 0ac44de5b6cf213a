"""Declared schemas of the input tables and of the written outputs.

Codes are always text: schema inference would strip the leading zero of a
mask such as ``0101010`` or read a store code such as ``1234D`` as a number.
"""

from pyspark.sql import types as T

MOVEMENTS = T.StructType(
    [
        T.StructField("movement_id", T.LongType()),
        T.StructField("cmp_cd", T.StringType()),
        T.StructField("stor_cd", T.StringType()),
        T.StructField("item_cd", T.StringType()),
        T.StructField("stock_dt", T.StringType()),
        T.StructField("go_qty", T.LongType()),
        T.StructField("adj_qty", T.LongType()),
        T.StructField("remark", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

FORECAST_RUNS = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("model", T.StringType()),
        T.StructField("stor_cd", T.StringType()),
        T.StructField("item_cd", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("pred", T.DoubleType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

STORE_MASTER = T.StructType(
    [
        T.StructField("stor_cd", T.StringType()),
        T.StructField("stor_nm", T.StringType()),
        T.StructField("cmp_cd", T.StringType()),
        T.StructField("region_cd", T.StringType()),
        T.StructField("open_dt", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

SCHEDULE = T.StructType(
    [
        T.StructField("stor_cd", T.StringType()),
        T.StructField("deliverdow", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

ITEM_MASTER = T.StructType(
    [
        T.StructField("item_cd", T.StringType()),
        T.StructField("item_nm", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

ITEM_MAP = T.StructType(
    [
        T.StructField("old_item_cd", T.StringType()),
        T.StructField("new_item_cd", T.StringType()),
        T.StructField("valid_from", T.DateType()),
    ]
)

CALENDAR = T.StructType(
    [
        T.StructField("dt", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("week_month_std", T.IntegerType()),
        T.StructField("dow", T.IntegerType()),
        T.StructField("month_last_dt", T.StringType()),
    ]
)

HOLIDAY_PAYLOADS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

INPUTS = {
    "movements": MOVEMENTS,
    "forecast_runs": FORECAST_RUNS,
    "store_master": STORE_MASTER,
    "schedule": SCHEDULE,
    "item_master": ITEM_MASTER,
    "item_map": ITEM_MAP,
    "calendar": CALENDAR,
    "holiday_payloads": HOLIDAY_PAYLOADS,
}

CLEAN_MOVEMENTS = T.StructType(
    [
        T.StructField("movement_id", T.LongType()),
        T.StructField("cmp_cd", T.StringType()),
        T.StructField("stor_cd", T.StringType()),
        T.StructField("item_cd", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("go_qty", T.LongType()),
        T.StructField("adj_qty", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("movement_id", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)

DAILY_DEMAND = T.StructType(
    [
        T.StructField("stor_cd", T.StringType()),
        T.StructField("item_cd", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("go_qty", T.LongType()),
    ]
)

FORECAST = T.StructType(
    [
        T.StructField("dt", T.DateType()),
        T.StructField("stor_cd", T.StringType()),
        T.StructField("item_cd", T.StringType()),
        T.StructField("pred", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)
