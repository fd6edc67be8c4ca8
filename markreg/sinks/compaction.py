"""Merging the small files that many appends leave in the partitions of a table."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markreg.layout import COUNTRY_KEY
from markreg.operators.distribution import stored_files
from markreg.operators.joins import small_side
from markreg.session import checkpointed, run_name
from markreg.sinks.catalog import quote_name

# Size that merged files should have.
FILE_BYTES = 256 << 20
# Two files below this share of it call for a merge; merged files stay well above.
SMALL_SHARE = 0.25
# Shares of it that a task writes of a large partition, and of several small ones: rows take much more room on the way.
TASK_SHARE, TOGETHER_SHARE = 0.5, 0.0625


def _literal(value: str | None) -> str:
    return "NULL" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _files(spark: SparkSession, table: str, key: str, small: float) -> DataFrame:
    spark.catalog.refreshTable(table)
    return stored_files(spark.table(table), key).groupBy(key).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size").alias("bytes"),
        F.sum("rows").alias("rows"),
        F.count_if(F.col("size") < small).alias("small_files"),
    )


def compact_partitions(
    spark: SparkSession, table: str, key: str = COUNTRY_KEY, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Merge the files of partitions of `table` that hold several small ones; its rows stay the same.

    The merged files are written to a new folder below the table, and each
    partition is then turned to its new files by one change in the catalog,
    so a run stopped anywhere leaves every partition whole, in its old or
    its new files.  Other partitions are not touched, nor are the old
    files, which go when the table is dropped.  Rows appended to `table`
    while this runs may be left out; let no load run beside it.

    Returns per partition, by its stored key value, `files`, `bytes` and
    `rows` before and the same after (`files_after` and so on).
    """
    small = file_bytes * SMALL_SHARE
    before = checkpointed(spark, _files(spark, table, key, small))
    # The catalog holds as many partitions on the driver.
    chosen = {value: size for value, size in before.filter("small_files > 1").select(key, "bytes").collect()}
    if chosen:
        _rewrite(spark, table, key, chosen, file_bytes)
    after = _files(spark, table, key, small).select(
        F.col(key).alias("_key"), *(F.col(c).alias(f"{c}_after") for c in ("files", "bytes", "rows"))
    )
    return before.join(after, F.col(key).eqNullSafe(F.col("_key"))).drop("_key", "small_files")


def _places(sizes: dict[str | None, int], file_bytes: int) -> tuple[list[tuple], int]:
    """Per partition its first task and the number of tasks it is dealt over, and the number of all tasks.

    A share of a large partition has a task of its own, small partitions have one together.
    """
    places, task, filled = [], 0, 0
    for value, size in sizes.items():
        shares = max(1, round(size / (file_bytes * TASK_SHARE)))
        if filled and filled + size > file_bytes * TOGETHER_SHARE:
            task, filled = task + 1, 0
        places.append((value, task, shares))
        task, filled = task + shares - 1, filled + size
    return places, task + 1


def _rewrite(spark: SparkSession, table: str, key: str, sizes: dict[str | None, int], file_bytes: int) -> None:
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(table)}").filter("col_name = 'Location'").first()[1]
    folder = f"{location}/{run_name('_merged')}"
    stored = spark.table(table)
    picked = F.col(key).isin([k for k in sizes if k is not None])
    if None in sizes:
        picked = F.col(key).isNull() | picked
    places, tasks = _places(sizes, file_bytes)
    kind = stored.schema[key].dataType.simpleString()
    places = spark.createDataFrame(places, f"_key {kind}, _first int, _shares int")
    share = F.pmod(F.xxhash64("_metadata.file_path", "_metadata.row_index"), "_shares")
    rows = stored.filter(picked).join(small_side(places), F.col(key).eqNullSafe(F.col("_key")))
    dealt = rows.withColumn("_task", (F.col("_first") + share).cast("int")).repartitionById(tasks, "_task")
    dealt.select(*stored.columns).write.partitionBy(key).parquet(folder)
    written = spark.read.schema(stored.schema).parquet(folder)
    for value, file in written.groupBy(key).agg(F.min("_metadata.file_path")).collect():
        path = unquote(file).rsplit("/", 1)[0]
        spark.sql(
            f"ALTER TABLE {quote_name(table)} PARTITION ({quote_name(key)} = {_literal(value)}) SET LOCATION {_literal(path)}"
        )
    spark.catalog.refreshTable(table)
