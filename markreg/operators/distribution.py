"""Physical distribution of rows: repartitioning by key and partition profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markreg.functions.columns import empty_as_null
from markreg.layout import COUNTRY_KEY


def repartition_by_key(df: DataFrame, key: str = COUNTRY_KEY) -> DataFrame:
    """Hash-redistribute rows so that all rows of one key sit in one partition.

    This is the co-location guarantee itself: a key with a large share of
    rows makes one large partition.  Loads use `sinks.tables.balanced_by`,
    which may split such a key, instead.
    """
    return df.repartition(key)


def key_partition_report(df: DataFrame, key: str = COUNTRY_KEY) -> DataFrame:
    """Per key value: record_count and the number of partitions holding it."""
    return (
        df.select(key, F.spark_partition_id().alias("pid"))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("record_count"), F.count_distinct("pid").alias("partitions"))
    )


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per non-empty physical partition of a relation, as read."""
    return (
        df.select(F.spark_partition_id().alias("partition_id"))
        .groupBy("partition_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def partition_skew_report(df: DataFrame, key: str = COUNTRY_KEY) -> DataFrame:
    """Share of rows each key partition of a partitioned load would receive.

    '' is taken as NULL, as the partition folder stores it.  The total is a
    scalar subquery counting the rows with partial counts in every task, so
    no step gathers the per-key counts, which grow with dirty keys, into one
    partition.
    """
    counts = df.groupBy(empty_as_null(key).alias(key)).agg(F.count(F.lit(1)).alias("rows"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.withColumn("share", F.col("rows") / total)


def stored_files(stored: DataFrame, key: str = COUNTRY_KEY) -> DataFrame:
    """Per partition value and file of a table as scanned (`spark.table`): `file`, `rows` and `size` in bytes."""
    file, size = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")
    return stored.select(key, file, size).groupBy(key, "file").agg(
        F.count(F.lit(1)).alias("rows"), F.max("size").alias("size")
    )


def partition_file_report(stored: DataFrame, key: str = COUNTRY_KEY) -> DataFrame:
    """Per partition value of a stored, key-partitioned table: files, bytes and rows.

    `stored` is the table as scanned (`spark.table`), so the file metadata
    of each row is at hand; a key kept in an overflow column is restored.
    Used to decide when partitions have collected many small files.
    """
    overflow = f"{key}_overflow"
    value = F.coalesce(F.col(overflow), F.col(key)) if overflow in stored.columns else F.col(key)
    per_file = stored.select(
        value.alias(key), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")
    ).groupBy(key, "file").agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("size"))
    return per_file.groupBy(key).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size").cast("bigint").alias("bytes"),
        F.sum("rows").cast("bigint").alias("rows"),
    )


# Rows and share of rows per partition value, '' taken as NULL.
SKEW_REPORT_SQL = (
    "SELECT nullif(right_holder_country_code, '') AS right_holder_country_code, count(*) AS rows, "
    "count(*) / sum(count(*)) OVER () AS share FROM trademarks GROUP BY 1"
)
