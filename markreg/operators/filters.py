"""Presence filters on the holder country code.

Both filters are pushed into the parquet scan as `IsNotNull` / `Not(EqualTo)`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markreg.layout import COUNTRY_KEY


def key_not_null(key: str = COUNTRY_KEY) -> Column:
    """The key is not NULL; empty and blank values pass."""
    return F.col(key).isNotNull()


def key_nonempty(key: str = COUNTRY_KEY) -> Column:
    """The key differs from ''; a NULL comparison is not true, so NULL rows fail too."""
    return F.col(key) != F.lit("")


def key_present(key: str = COUNTRY_KEY) -> Column:
    """Neither NULL nor ''; a value of spaces counts as present."""
    return key_not_null(key) & key_nonempty(key)


def keep_not_null(df: DataFrame, key: str = COUNTRY_KEY) -> DataFrame:
    return df.filter(key_not_null(key))


def keep_nonempty(df: DataFrame, key: str = COUNTRY_KEY) -> DataFrame:
    return df.filter(key_nonempty(key))


def keep_present(df: DataFrame, key: str = COUNTRY_KEY) -> DataFrame:
    return df.filter(key_present(key))


# Rows whose country code is not NULL.
NOT_NULL_ROWS_SQL = "SELECT * FROM trademarks WHERE right_holder_country_code IS NOT NULL"
# Rows whose country code is not the empty string (NULL rows drop as well).
NONEMPTY_ROWS_SQL = "SELECT * FROM trademarks WHERE right_holder_country_code <> ''"
# Rows whose country code is neither NULL nor empty.
PRESENT_ROWS_SQL = (
    "SELECT * FROM trademarks WHERE right_holder_country_code IS NOT NULL AND right_holder_country_code <> ''"
)
