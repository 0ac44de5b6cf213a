"""The shop database's movement extract, read over JDBC in parallel ranges of ``movement_id``.

Connection settings come from the caller (URL, table, user and password
options); nothing is stored in code. The parquet landing of the same extract
is read with :func:`shelfcast.sources.tables.read_table` and shaped by the
same :func:`shape_extract`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_day

EXTRACT_COLUMNS = ["movement_id", "cmp_cd", "stor_cd", "item_cd", "dt", "go_qty", "adj_qty", "loaded_at"]

# Column types as declared to the JDBC reader, so codes are never read as numbers.
JDBC_COLUMN_TYPES = (
    "movement_id BIGINT, cmp_cd STRING, stor_cd STRING, item_cd STRING, stock_dt STRING, "
    "go_qty BIGINT, adj_qty BIGINT, remark STRING, loaded_at TIMESTAMP"
)


def shape_extract(raw: DataFrame) -> DataFrame:
    """Lower-case names, ``stock_dt`` parsed into ``dt``; codes exactly as stored; nothing filtered."""
    lowered = raw.toDF(*[c.lower() for c in raw.columns])
    return lowered.select(
        F.col("movement_id").cast("long"),
        F.col("cmp_cd").cast("string"),
        F.col("stor_cd").cast("string"),
        F.col("item_cd").cast("string"),
        parse_day(F.col("stock_dt").cast("string")).alias("dt"),
        F.col("go_qty").cast("long"),
        F.col("adj_qty").cast("long"),
        F.col("loaded_at").cast("timestamp"),
    )


def read_jdbc_movements(
    spark: SparkSession,
    url: str,
    table: str,
    lower_id: int,
    upper_id: int,
    partitions: int,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read the extract with ``partitions`` parallel range queries on ``movement_id``.

    ``options`` carries the driver class, user and password from the caller's
    secret store; they are passed through and never logged or returned.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", "movement_id")
        .option("lowerBound", str(lower_id))
        .option("upperBound", str(upper_id))
        .option("numPartitions", str(partitions))
        .option("customSchema", JDBC_COLUMN_TYPES)
        .option("fetchsize", "10000")
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return shape_extract(reader.load())
