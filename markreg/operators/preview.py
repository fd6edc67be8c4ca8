"""Projections and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from markreg.layout import PREVIEW_COLUMNS, REGISTER_COLUMNS, TARGET_COLUMNS


def project_columns(df: DataFrame, columns: Sequence[str] = PREVIEW_COLUMNS) -> DataFrame:
    """Keep the named columns; only those are read from a columnar source."""
    return df.select(*columns)


def preview(df: DataFrame, n: int = 10, columns: Sequence[str] = PREVIEW_COLUMNS) -> DataFrame:
    """Any n rows of the named columns, values at full length.

    The limit is pushed below the projection into each task, so only n rows
    per task are read before the global limit.
    """
    return df.select(*columns).limit(n)


def show_preview(df: DataFrame, n: int = 10, columns: Sequence[str] = PREVIEW_COLUMNS) -> None:
    """Print a preview without truncating cells."""
    preview(df, n, columns).show(n, truncate=False)


# The four preview columns of every snapshot row.
PROJECT_COLUMNS_SQL = (
    "SELECT registration_number, registration_date, right_holder_name, right_holder_country_code FROM trademarks"
)


def _quoted(columns) -> str:
    return ", ".join(f'"{c}"' for c in columns)


# The register with the country code moved last.
TARGET_ORDER_SQL = f"SELECT {_quoted(TARGET_COLUMNS)} FROM trademarks"
# Every register value cut to its first 1000 characters.
BOUNDED_TEXT_SQL = "SELECT " + ", ".join(f'left("{c}", 1000) AS "{c}"' for c in REGISTER_COLUMNS) + " FROM trademarks"
