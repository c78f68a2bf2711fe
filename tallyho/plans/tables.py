"""Reading the input tables of a data folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``data_dir``. Column pruning and filter
    pushdown reach the scan, so only the columns a query uses are read."""
    return spark.read.parquet(table_path(data_dir, name))
