"""Databases, table definitions and names in the session catalog."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markreg.layout import COUNTRY_KEY

# Suffix of a partition column's overflow column, as the table writers name it.
OVERFLOW_SUFFIX = "_overflow"


def quote_name(name: str) -> str:
    """Back-quoted identifier, each part of a dotted name quoted on its own."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def clean_table_name(c: Column | str) -> Column:
    """Valid table name from a file name: lower case, anything else than `[a-z0-9_]` as `_`.

    One underscore per replaced character, so the length is kept.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.lower(c), "[^a-z0-9_]", "_")


def clean_name(name: str) -> str:
    """`clean_table_name` for a Python string, for naming a table on the driver."""
    return re.sub("[^a-z0-9_]", "_", name.lower())


def reset_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Drop a database with all its tables and create it again, empty."""
    spark.sql(f"DROP DATABASE IF EXISTS {quote_name(database)} CASCADE")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}{where}")


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create a database if it does not exist."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}{where}")


def create_text_table(
    spark: SparkSession,
    table: str,
    columns: Sequence[str],
    partition_by: Sequence[str] = (COUNTRY_KEY,),
    location: str | None = None,
    overflow: bool = True,
) -> None:
    """`CREATE TABLE IF NOT EXISTS` with declared text columns, partitioned by key.

    An existing table keeps its own columns.  Partition columns go last, as
    the table stores them.  With `overflow`, each partition column gets an
    overflow column for values too long to be a folder name (see
    `sinks.tables`).
    """
    data = [c for c in columns if c not in partition_by]
    if overflow:
        data += [f"{c}{OVERFLOW_SUFFIX}" for c in partition_by]
    cols = ", ".join(f"{quote_name(c)} STRING" for c in [*data, *partition_by])
    parts = f" PARTITIONED BY ({', '.join(quote_name(c) for c in partition_by)})" if partition_by else ""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(table)} ({cols}) USING parquet{parts}{where}")


def table_columns(spark: SparkSession, table: str) -> DataFrame:
    """Columns of a catalog table: position (1-based), column_name, is_partition."""
    cols = spark.catalog.listColumns(table)
    rows = [(i + 1, c.name, bool(c.isPartition)) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "position int, column_name string, is_partition boolean")


def register_path_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Register stored parquet data as a catalog table and scan it by name."""
    spark.catalog.createTable(table, path=path, source="parquet")
    return spark.table(table)


# A valid table name for every manifest file.
TABLE_NAME_SQL = (
    "SELECT file_id, file_name, regexp_replace(lower(file_name), '[^a-z0-9_]', '_', 'g') AS table_name "
    "FROM extract_manifest"
)
