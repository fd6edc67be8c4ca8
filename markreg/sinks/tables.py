"""Appends, partitioned writes and partition replacement.

Partitioned writes are preceded by a REBALANCE on the partition key: rows
of one key land together, few files per key, and adaptive execution splits
a key that holds a large share of the rows over several tasks instead of
sending it through one.

A partition value becomes a folder name, and file systems cap a name at
255 bytes.  Extract dirt can put long free text into the key field (a
holder name with an unquoted comma shifts an address into it), so values
longer than `FOLDER_VALUE_BYTES` are stored under a folder named by their
digest, with the full value in an overflow column.  Readers of such tables
(`read_partitioned`, `read_partition`, `read_folder`) put the full value
back, so every value reads back unchanged and each distinct value is still
one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markreg.layout import COUNTRY_KEY, REGISTER_COLUMNS, register_schema
from markreg.operators.packed import deal_packed
from markreg.session import checkpointed, session_conf
from markreg.sinks.catalog import OVERFLOW_SUFFIX, quote_name

PARTITION_OVERWRITE_KEY = "spark.sql.sources.partitionOverwriteMode"

# Longest partition value, in UTF-8 bytes, stored as its own folder name;
# escaping may triple it, which stays well under the 255-byte name limit.
FOLDER_VALUE_BYTES = 64
# Prefix of the folder value standing for an over-long partition value.
DIGEST_PREFIX = "~"


def overflow_column(key: str = COUNTRY_KEY) -> str:
    return f"{key}{OVERFLOW_SUFFIX}"


def _too_long(value: Column) -> Column:
    return F.octet_length(value) > FOLDER_VALUE_BYTES


def _folder_value(value: Column) -> Column:
    return F.concat(F.lit(DIGEST_PREFIX), F.sha2(value, 256))


def folder_value(value: Column) -> Column:
    """The value as a folder name can hold it: itself, or a digest if it is too long."""
    return F.when(_too_long(value), _folder_value(value)).otherwise(value)


def with_folder_key(df: DataFrame, key: str = COUNTRY_KEY) -> DataFrame:
    """Rows with the key made safe as a folder name: data columns, overflow column, key last."""
    value = F.col(key)
    long_value = F.coalesce(_too_long(value), F.lit(False))
    data = [c for c in df.columns if c not in (key, overflow_column(key))]
    return df.select(
        *data,
        F.when(long_value, value).alias(overflow_column(key)),
        F.when(long_value, _folder_value(value)).otherwise(value).alias(key),
    )


def restore_key(df: DataFrame, key: str = COUNTRY_KEY) -> DataFrame:
    """Put over-long key values back from the overflow column; the key stays last."""
    if overflow_column(key) not in df.columns:
        return df
    data = [c for c in df.columns if c not in (key, overflow_column(key))]
    return df.select(*data, F.coalesce(F.col(overflow_column(key)), F.col(key)).alias(key))


def in_target_order(df: DataFrame, columns: Sequence[str] | None = None, key: str = COUNTRY_KEY) -> DataFrame:
    """Columns reordered for a positional insert, partition key last."""
    columns = list(columns) if columns is not None else [c for c in df.columns if c != key] + [key]
    return df.select(*[F.col(c) for c in columns])


def balanced_by(df: DataFrame, key: str = COUNTRY_KEY) -> DataFrame:
    """Rows clustered by key before a partitioned write, hot keys split by adaptive execution."""
    return deal_packed(df, lambda packed: packed.hint("rebalance", key), key)


def append_table(df: DataFrame, table: str) -> None:
    """Append to a plain table, creating it on the first write."""
    df.write.mode("append").format("parquet").saveAsTable(table)


def append_partitioned(df: DataFrame, table: str, key: str = COUNTRY_KEY) -> None:
    """Append to a table partitioned by `key`, creating it on the first write.

    Each distinct key is one partition folder; NULL and '' share the
    default partition and read back as NULL.
    """
    rows = balanced_by(with_folder_key(df, key), key)
    rows.write.mode("append").format("parquet").partitionBy(key).saveAsTable(table)


def table_files(spark: SparkSession, table: str) -> int:
    """Number of files a table consists of; 0 if there is no such table."""
    if not spark.catalog.tableExists(table):
        return 0
    spark.catalog.refreshTable(table)
    return len(spark.table(table).inputFiles())


def append_new(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append the distinct rows of `df` that `table` does not hold yet, so a repeated run adds nothing."""
    rows = df.distinct()
    if spark.catalog.tableExists(table):
        rows = checkpointed(spark, rows.exceptAll(spark.table(table).select(*df.columns)))
    append_table(rows, table)


def replace_partitions(spark: SparkSession, df: DataFrame, table: str, key: str = COUNTRY_KEY) -> None:
    """Replace only the partitions of `table` that receive rows from `df`.

    The insert binds by position, so `df` is first put in the table's own
    column order.  Partitions without incoming rows are left as they are,
    and running the same replacement twice gives the same table.
    """
    columns = spark.table(table).columns
    if overflow_column(key) in columns:
        df = with_folder_key(df, key)
    with session_conf(spark, PARTITION_OVERWRITE_KEY, "dynamic"):
        balanced_by(df.select(*columns), key).write.insertInto(table, overwrite=True)


def insert_limited(spark: SparkSession, df: DataFrame, table: str, n: int, key: str = COUNTRY_KEY) -> None:
    """Replace partitions of `table` with at most `n` rows of `df`, whichever Spark reads first."""
    replace_partitions(spark, df.limit(n), table, key)


def read_partitioned(spark: SparkSession, table: str, key: str = COUNTRY_KEY) -> DataFrame:
    """A partitioned table with every key value as written, the key last."""
    return restore_key(spark.table(table), key)


def publish_view(spark: SparkSession, table: str, view: str, key: str = COUNTRY_KEY) -> None:
    """Show a partitioned table under the name `view`, with every key value as written.

    Short and over-long keys are read apart, so a filter on the key still
    picks partitions.
    """
    overflow, name = quote_name(overflow_column(key)), quote_name(key)
    data = ", ".join(quote_name(c) for c in spark.table(table).columns if c not in (key, overflow_column(key)))
    source = f"FROM {quote_name(table)} WHERE {overflow}"
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_name(view)} AS SELECT {data}, {name} {source} IS NULL "
        f"UNION ALL SELECT {data}, {overflow} {source} IS NOT NULL AND {name} LIKE '{DIGEST_PREFIX}%'"
    )


def read_partition(spark: SparkSession, table: str, value: str, key: str = COUNTRY_KEY) -> DataFrame:
    """The rows of one exact key value; only its partition folder is listed and read."""
    stored = spark.table(table)
    if overflow_column(key) in stored.columns and len(value.encode("utf-8")) > FOLDER_VALUE_BYTES:
        stored = stored.filter(F.col(key) == _folder_value(F.lit(value)))
    else:
        stored = stored.filter(F.col(key) == F.lit(value))
    return restore_key(stored, key)


def write_folder(df: DataFrame, folder: str, key: str = COUNTRY_KEY) -> None:
    """Write parquet files into `folder`, one subfolder per key value, without a catalog entry."""
    rows = balanced_by(with_folder_key(df, key), key)
    rows.write.mode("errorifexists").partitionBy(key).parquet(folder)


def read_folder(spark: SparkSession, folder: str, columns: Sequence[str] = REGISTER_COLUMNS,
                key: str = COUNTRY_KEY) -> DataFrame:
    """Read a key-partitioned folder back with every column declared as text.

    A declared schema keeps keys such as `007` from being read as numbers.
    """
    declared = [c for c in columns if c != key] + [overflow_column(key), key]
    df = spark.read.schema(register_schema(tuple(declared))).parquet(folder)
    return restore_key(df.select(*declared), key)
