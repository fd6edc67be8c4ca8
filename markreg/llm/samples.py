"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sampled(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most `rows` rows of `df`: those whose `key` has the smallest hashes.

    Only keys take part in the choice; the full rows are then picked by a
    join with the chosen keys, whose number `rows` bounds.  Rows with a NULL
    key are never chosen, and rows that share a chosen key all are.
    """
    chosen = (
        df.select(key).filter(F.col(key).isNotNull()).distinct().orderBy(F.xxhash64(key), key).limit(rows)
    )
    return df.join(F.broadcast(chosen), key, "left_semi")
