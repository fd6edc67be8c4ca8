"""Country codes: normalisation, validation against the country list, regions.

The rows are first reduced to one count per distinct raw code (a partial
aggregate in every task), and only those few rows meet the country list.
The country list has one row per country, so its size is bounded by the
number of countries; it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markreg.functions.columns import normalized_code
from markreg.layout import COUNTRY_KEY
from markreg.operators.joins import small_side


def _codes(country_codes: DataFrame) -> DataFrame:
    return small_side(country_codes.select(F.col("code").alias("_code"), F.col("region").alias("_region")))


def country_code_status(df: DataFrame, country_codes: DataFrame, key: str = COUNTRY_KEY) -> DataFrame:
    """Per distinct raw code: raw_code, code, status, record_count.

    status is 'missing' for NULL or blank codes, 'valid' when the trimmed,
    upper-cased code is on the country list, else 'unknown'; code is the
    normalised value when valid.
    """
    raw = df.groupBy(F.col(key).alias("raw_code")).agg(F.count(F.lit(1)).alias("record_count"))
    norm = normalized_code("raw_code")
    joined = raw.join(_codes(country_codes), norm == F.col("_code"), "left")
    status = (
        F.when(F.col("raw_code").isNull() | (norm == ""), F.lit("missing"))
        .when(F.col("_code").isNotNull(), F.lit("valid"))
        .otherwise(F.lit("unknown"))
    )
    return joined.select(
        "raw_code",
        F.when(status == "valid", norm).alias("code"),
        status.alias("status"),
        "record_count",
    )


def counts_by_region(df: DataFrame, country_codes: DataFrame, key: str = COUNTRY_KEY) -> DataFrame:
    """Rows and distinct matched countries per region; unmatched rows under 'unknown'."""
    status = country_code_status(df, country_codes, key)
    regions = small_side(country_codes.select(F.col("code").alias("_code"), F.col("region")))
    joined = status.join(regions, F.col("code") == F.col("_code"), "left")
    return joined.groupBy(F.coalesce(F.col("region"), F.lit("unknown")).alias("region")).agg(
        F.sum("record_count").cast("bigint").alias("record_count"),
        F.count_distinct("code").cast("bigint").alias("countries"),
    )


# Status of every distinct raw country code.
COUNTRY_CODE_STATUS_SQL = """
SELECT t.raw_code,
       CASE WHEN c.code IS NOT NULL AND t.raw_code IS NOT NULL AND upper(trim(t.raw_code, ' ')) <> ''
            THEN upper(trim(t.raw_code, ' ')) END AS code,
       CASE WHEN t.raw_code IS NULL OR upper(trim(t.raw_code, ' ')) = '' THEN 'missing'
            WHEN c.code IS NOT NULL THEN 'valid' ELSE 'unknown' END AS status,
       t.record_count
FROM (SELECT right_holder_country_code AS raw_code, count(*) AS record_count
      FROM trademarks GROUP BY 1) t
LEFT JOIN country_codes c ON upper(trim(t.raw_code, ' ')) = c.code
"""

# Rows and matched countries per region.
COUNTS_BY_REGION_SQL = """
SELECT coalesce(c.region, 'unknown') AS region, count(*) AS record_count, count(DISTINCT c.code) AS countries
FROM trademarks t LEFT JOIN country_codes c ON upper(trim(t.right_holder_country_code, ' ')) = c.code
GROUP BY 1
"""
