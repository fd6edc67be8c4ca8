"""Gapless row numbers without gathering a group, or the whole table, in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markreg.session import checkpointed

# Rows that one task numbers at a time, on average.
BLOCK_ROWS = 250_000


def number_in_groups(df: DataFrame, group: str, key: str, name: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """`df` with `name`: 0, 1, 2, ... within each value of `group`, by hash block and then by `key`.

    Rows are dealt into hash blocks of `key` of about `block_rows` rows; each
    block of a group is numbered on its own and shifted by the sizes of the
    blocks before it, so a group that holds most of the table is still
    spread over many tasks.  `key` should be unique for a repeatable result.
    """
    blocks = df.count() // block_rows + 1
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(key), F.lit(blocks)))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "_block")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(
            F.col(group).alias("_group"),
            F.col("_block").alias("_start_block"),
            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
        )
    )
    within = Window.partitionBy(group, "_block").orderBy(key)
    return (
        dealt.withColumn("_within", F.row_number().over(within) - 1)
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_block") == F.col("_start_block")))
        .withColumn(name, (F.col("_start") + F.col("_within")).cast("long"))
        .drop("_block", "_within", "_group", "_start_block", "_start")
    )


def number_in_order(spark: SparkSession, df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """`df` with `name`: 1, 2, 3, ... in the order of `order`, over the whole table.

    The rows are sorted by range; each range is numbered on its own and
    shifted by the sizes of the ranges before it.  The sorted rows are
    checkpointed, so both steps see the same ranges.
    """
    id_within = F.monotonically_increasing_id()
    ranged = checkpointed(spark, df.orderBy(*order).withColumn("_id", id_within))
    ranged = ranged.withColumn("_range", F.shiftright("_id", 33)).withColumn(
        "_within", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    )
    # One row per sorted range, so as many rows as the sort had partitions.
    sizes = sorted(tuple(r) for r in ranged.groupBy("_range").count().collect())
    starts, total = [], 0
    for number, rows in sizes:
        starts.append((number, total))
        total += rows
    starts = spark.createDataFrame(starts, "_range long, _start long")
    return (
        ranged.join(F.broadcast(starts), "_range")
        .withColumn(name, (F.col("_start") + F.col("_within") + 1).cast("long"))
        .drop("_id", "_range", "_within", "_start")
    )
