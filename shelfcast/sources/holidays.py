"""Landed holiday feed payloads.

Each fetch of a month's public-holiday feed is one row with an XML body:
``<payload><entries><item><dateName/><isHoliday/><locdate/></item>...</entries>
<count/></payload>``. Failed fetches (status other than 200) carry an error
body instead and are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import compact_day

FEED_SCHEMA = (
    "entries STRUCT<item: ARRAY<STRUCT<dateName: STRING, isHoliday: STRING, locdate: STRING>>>, count INT"
)
OK_STATUS = 200


def holiday_feed(payloads: DataFrame, schema: str = FEED_SCHEMA) -> DataFrame:
    """One row per feed entry of every successful fetch, in feed order.

    Returns ``fetch_id, year, month, fetched_at, pos, name, is_holiday, dt``;
    ``pos`` is the 1-based position within the body and text is kept as written.
    """
    parsed = payloads.where(F.col("status") == OK_STATUS).select(
        "fetch_id",
        "year",
        "month",
        "fetched_at",
        F.from_xml("body", schema, {"ignoreSurroundingSpaces": "false"}).alias("x"),
    )
    entries = parsed.select(
        "fetch_id", "year", "month", "fetched_at", F.posexplode(F.col("x.entries.item")).alias("pos0", "e")
    )
    return entries.select(
        "fetch_id",
        "year",
        "month",
        "fetched_at",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        F.col("e.dateName").alias("name"),
        F.col("e.isHoliday").alias("is_holiday"),
        compact_day(F.col("e.locdate")).alias("dt"),
    )
