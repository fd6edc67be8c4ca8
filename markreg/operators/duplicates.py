"""Exact copies and conflicting versions of registration numbers.

Versions are compared through a digest of the whole row, so the shuffles
that find them move a number and a digest per row instead of whole rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markreg.functions.columns import row_fingerprint
from markreg.layout import REGISTER_COLUMNS
from markreg.operators.joins import frequent_values

NUMBER = "registration_number"
# Share of the rows from which a number's rows are spread over several tasks.
FREQUENT_SHARE = 0.01


def distinct_versions(df: DataFrame, columns: Sequence[str] = REGISTER_COLUMNS) -> DataFrame:
    """One row per distinct (number, row digest), with how often it occurs."""
    return (
        df.select(NUMBER, row_fingerprint(columns).alias("fingerprint"))
        .groupBy(NUMBER, "fingerprint")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def snapshot_dedup(df: DataFrame, columns: Sequence[str] = REGISTER_COLUMNS) -> DataFrame:
    """One row per distinct row: its columns, copies, and whether the number has other versions.

    Rows compare on all columns with NULL equal to NULL.  Whole rows are
    shuffled once, by number: copies and versions of a number then lie
    together, so they are counted where they are.  Numbers with more than
    `FREQUENT_SHARE` of the rows would fill one task and are counted apart.
    """
    frequent = frequent_values(df, NUMBER, FREQUENT_SHARE)
    often = F.coalesce(F.col(NUMBER).isin(frequent), F.lit(False))
    dealt = df.filter(~often) if frequent else df
    distinct_rows = dealt.repartition(NUMBER).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    versions = F.count(F.lit(1)).over(Window.partitionBy(NUMBER))
    marked = distinct_rows.select(*columns, "copies", (versions > 1).alias("conflict"))
    return marked.unionByName(_frequent_dedup(df.filter(often), columns)) if frequent else marked


def _frequent_dedup(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """`snapshot_dedup` for numbers with very many rows, which are spread over many tasks.

    Copies collapse in the partial aggregate of each task before the shuffle.
    A number has another version exactly when the smallest and largest digest
    of its rows differ, and both extremes combine map-side.  The flag joins
    back on the number; it is grouped by the number's hash as well, so that
    both sides are shuffled for the join and adaptive execution can split a
    number with very many versions.
    """
    distinct_rows = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    digests = df.select(NUMBER, row_fingerprint(columns).alias("_digest"))
    flags = digests.groupBy(NUMBER, F.xxhash64(NUMBER).alias("_hash")).agg(
        (F.min("_digest") != F.max("_digest")).alias("conflict")
    )
    return distinct_rows.join(flags, NUMBER).select(*columns, "copies", "conflict")


def duplicate_report(df: DataFrame, columns: Sequence[str] = REGISTER_COLUMNS) -> DataFrame:
    """Numbers with more than one row: all their rows and their distinct rows."""
    return (
        distinct_versions(df, columns)
        .groupBy(NUMBER)
        .agg(F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("rows") > 1)
    )


def _all_columns_sql() -> str:
    return ", ".join(f'"{c}"' for c in REGISTER_COLUMNS)


# Numbers with several rows, with their distinct rows.
DUPLICATE_REPORT_SQL = f"""
SELECT registration_number, sum(copies) AS rows, count(*) AS distinct_rows
FROM (SELECT {_all_columns_sql()}, count(*) AS copies FROM trademarks GROUP BY ALL)
GROUP BY registration_number HAVING sum(copies) > 1
"""

# Distinct rows with their copies and a conflict flag.
SNAPSHOT_DEDUP_SQL = f"""
SELECT {_all_columns_sql()}, copies,
       count(*) OVER (PARTITION BY registration_number) > 1 AS conflict
FROM (SELECT {_all_columns_sql()}, count(*) AS copies FROM trademarks GROUP BY ALL)
"""
