"""Reading the text tables, and order-preserving numbering shared by several jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.session import cut_lineage


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def in_ranges(df: DataFrame, *order: Column, part: str = "part") -> DataFrame:
    """Deal rows into ranges of a global order and number the ranges in ``part``.

    The ranges come from samples, so the result is written once (checkpoint):
    later steps all see the same ranges, also after an executor is lost.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(df.repartitionByRange(n, *order).withColumn(part, F.spark_partition_id()))


def with_next(df: DataFrame, order: list[Column], columns: list[str], wrap: bool = False) -> DataFrame:
    """Add, as ``next_<column>``, values of the row that follows in a global order.

    Rows are ordered within ranges; what follows a range's last row is the
    first row of the next range that has rows. One row a range is all that is
    ordered in one place. ``wrap`` lets the first row follow the last one.
    """
    ranged = in_ranges(df, *order)
    row = F.struct(*columns)
    within = Window.partitionBy("part").orderBy(*order)
    placed = ranged.withColumns({"following": F.lead(row).over(within), "place": F.row_number().over(within)})
    heads = placed.where("place = 1").select("part", row.alias("head"))
    by_part = Window.orderBy("part")
    after = F.lead("head").over(by_part)
    if wrap:
        after = F.coalesce(after, F.first("head").over(by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    heads = heads.select("part", after.alias("after"))
    filled = placed.join(F.broadcast(heads), "part", "left").withColumn("following", F.coalesce("following", "after"))
    return filled.select(*df.columns, *(F.col(f"following.{c}").alias(f"next_{c}") for c in columns))


def carry_forward(df: DataFrame, order: list[Column], column: str) -> DataFrame:
    """Fill nulls of ``column`` with its last value before them in a global order.

    Each range of the order is filled by itself; only the value that a range
    ends with, one row a range, is passed on to the ranges after it.
    """
    ranged = in_ranges(df, *order)
    within = Window.partitionBy("part").orderBy(*order)
    filled = ranged.withColumns({column: F.last(column, ignorenulls=True).over(within), "place": F.row_number().over(within)})
    ends = filled.groupBy("part").agg(F.max_by(column, "place").alias("end"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("part", F.last("end", ignorenulls=True).over(before).alias("carried"))
    joined = filled.join(F.broadcast(ends), "part", "left")
    return joined.withColumn(column, F.coalesce(column, "carried")).select(*df.columns)


def numbered(df: DataFrame, order: list[Column], name: str = "place") -> DataFrame:
    """Number all rows from 0 in a global order, in column ``name``.

    Rows are numbered within ranges of the order; only the sizes of the ranges
    are added up in one place.
    """
    ranged = in_ranges(df, *order)
    sizes = ranged.groupBy("part").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order)) - 1 + F.col("before")
    joined = ranged.join(F.broadcast(sizes.select("part", before.alias("before"))), "part")
    return joined.withColumn(name, place.cast("long")).select(*df.columns, name)
