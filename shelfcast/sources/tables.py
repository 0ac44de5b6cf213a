"""Read the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.schemas import INPUTS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table as a DataFrame; the schema is declared, never inferred."""
    return spark.read.schema(INPUTS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, path).movements``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUTS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
