"""Counts, counts per key, ordering and top-k.

Counts per key are planned as a partial aggregate before the shuffle and a
final one after it, so a key holding a large share of the rows costs one
partial count per task, not a hot task.  Top-k is a sort fused with the
limit (`TakeOrderedAndProject`): each task keeps k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markreg.layout import COUNTRY_KEY
from markreg.operators.filters import key_present
from markreg.operators.numbering import number_in_order


def row_count(df: DataFrame) -> DataFrame:
    """One row, row_count: all rows, repeats counted."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def present_count(df: DataFrame, key: str = COUNTRY_KEY) -> DataFrame:
    """One row, present_count: rows whose key is neither NULL nor ''."""
    return df.filter(key_present(key)).agg(F.count(F.lit(1)).alias("present_count"))


def count_per_key(df: DataFrame, key: str = COUNTRY_KEY) -> DataFrame:
    """record_count per exact key value; NULL and '' are groups of their own."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("record_count"))


def present_counts(df: DataFrame, key: str = COUNTRY_KEY) -> DataFrame:
    """record_count per present key value."""
    return count_per_key(df.filter(key_present(key)), key)


def sorted_counts(spark: SparkSession, df: DataFrame, key: str = COUNTRY_KEY) -> DataFrame:
    """Counts of present keys from most to fewest rows, numbered by position.

    The counts are sorted and numbered by range, never in one task.
    """
    order = [F.col("record_count").desc(), F.col(key)]
    return number_in_order(spark, present_counts(df, key), order, "position").withColumn(
        "position", F.col("position").cast("int")
    )


def top_keys(df: DataFrame, k: int = 5, key: str = COUNTRY_KEY) -> DataFrame:
    """The k present keys with the most rows, most first, ties by key."""
    return present_counts(df, key).orderBy(F.col("record_count").desc(), F.col(key)).limit(k)


# Rows of the register snapshot.
ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM trademarks"
# Rows whose country code is present.
PRESENT_COUNT_SQL = (
    "SELECT count(*) AS present_count FROM trademarks "
    "WHERE right_holder_country_code IS NOT NULL AND right_holder_country_code <> ''"
)
# Rows per exact country code, NULL and '' included.
COUNT_PER_KEY_SQL = (
    "SELECT right_holder_country_code, count(*) AS record_count FROM trademarks GROUP BY right_holder_country_code"
)
# The five present country codes with most rows.
TOP_KEYS_SQL = (
    "SELECT right_holder_country_code, count(*) AS record_count FROM trademarks "
    "WHERE right_holder_country_code IS NOT NULL AND right_holder_country_code <> '' "
    "GROUP BY right_holder_country_code ORDER BY record_count DESC, right_holder_country_code LIMIT 5"
)
