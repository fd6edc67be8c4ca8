"""Reading the stored tables a load starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of the parquet table `name` inside `folder`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy scan of a parquet table; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(table_path(folder, name))
