"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most rows a side may have to be broadcast to every task.
MAX_BROADCAST_ROWS = 100_000


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """`df` marked for broadcast if it has at most `max_rows` rows, else left to a shuffle join.

    The count reads at most `max_rows + 1` rows, so checking a large side
    costs little; lists such as the country codes pass and are broadcast.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def with_group_values(df: DataFrame, keys: Sequence[str], *values: Column) -> DataFrame:
    """`df` with aggregates over all rows that share their `keys`; rows with a NULL key are left out.

    Adaptive execution splits a hot key of a join only if both sides come
    straight from a shuffle by the join keys.  An aggregate by the same keys
    wouldn't, so it is grouped by their hash as well: the groups stay the same, and
    its one row per group is shuffled once more.
    """
    groups = df.groupBy(*keys, F.xxhash64(*keys).alias("_hash")).agg(*values).drop("_hash")
    return df.join(groups, list(keys))


def frequent_values(df: DataFrame, key: str, share: float, rows: int | None = None) -> list:
    """The values of `key`, `1 / share` at most, that more than `share` of the rows have; `rows` is their count, if known."""
    rows = df.count() if rows is None else rows
    likely = df.stat.freqItems([key], share).first()[0]
    counted = df.filter(F.col(key).isin(likely)).groupBy(key).count()
    return [value for value, count in counted.collect() if count > rows * share]
