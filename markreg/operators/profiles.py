"""Per-column profiles of the register: one scan, unpivot, one aggregate.

Each row is unpivoted into one (column_name, value) row per profiled
column inside the scan stage, then counted per column name.  The partial
aggregate in every task leaves one row per column to shuffle, and the
generated code stays small whatever the number of columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markreg.functions.columns import dotted_date, flag_value, iso_date, without_edge_space
from markreg.layout import DATE_COLUMNS, FLAG_COLUMNS, REGISTER_COLUMNS, TEXT_BOUND


def _value() -> Column:
    return F.col("value")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def unpivot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (row, column): column_name, position (1-based) and the value as text."""
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(c).cast("string").alias("value"))
        for i, c in enumerate(columns)
    ]
    return df.select(F.inline(F.array(*cells)))


def _per_column(
    df: DataFrame, columns: Sequence[str], measures: dict[str, Callable[[], Column]], with_position: bool = False
) -> DataFrame:
    keys = ["column_name", "position"]
    out = unpivot_values(df, columns).groupBy(*keys).agg(*[m().alias(n) for n, m in measures.items()])
    lead = ["column_name", F.col("position").cast("int").alias("position")] if with_position else ["column_name"]
    return out.select(*lead, *measures)


def null_profile(df: DataFrame, columns: Sequence[str] = REGISTER_COLUMNS) -> DataFrame:
    """Per column: NULL, empty (''), blank (white space only) and filled rows."""
    measures = {
        "null_rows": lambda: _count_if(_value().isNull()),
        "empty_rows": lambda: _count_if(_value() == ""),
        "blank_rows": lambda: _count_if((_value() != "") & (without_edge_space(_value()) == "")),
        "filled_rows": lambda: _count_if(without_edge_space(_value()) != ""),
    }
    return _per_column(df, columns, measures, with_position=True)


def long_value_report(
    df: DataFrame, columns: Sequence[str] = REGISTER_COLUMNS, bound: int = TEXT_BOUND
) -> DataFrame:
    """Per column: rows longer than `bound` characters and the longest length."""
    measures = {
        "over_limit": lambda: _count_if(F.length(_value()) > bound),
        "max_length": lambda: F.max(F.length(_value())).cast("int"),
    }
    return _per_column(df, columns, measures)


def date_format_profile(df: DataFrame, columns: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Per date column: real ISO dates, real dotted dates, other text and NULL."""
    measures = {
        "iso_rows": lambda: _count_if(iso_date(_value()).isNotNull()),
        "dotted_rows": lambda: _count_if(dotted_date(_value()).isNotNull()),
        "other_rows": lambda: _count_if(
            _value().isNotNull() & iso_date(_value()).isNull() & dotted_date(_value()).isNull()
        ),
        "null_rows": lambda: _count_if(_value().isNull()),
    }
    return _per_column(df, columns, measures)


def flag_profile(df: DataFrame, columns: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Per flag column: true, false, NULL and other values, ignoring case and spaces."""
    measures = {
        "true_rows": lambda: _count_if(flag_value(_value())),
        "false_rows": lambda: _count_if(~flag_value(_value())),
        "null_rows": lambda: _count_if(_value().isNull()),
        "other_rows": lambda: _count_if(_value().isNotNull() & flag_value(_value()).isNull()),
    }
    return _per_column(df, columns, measures)
