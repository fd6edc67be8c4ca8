"""Repeatable samples of registrations for review by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markreg.layout import COUNTRY_KEY, PREVIEW_COLUMNS, REGISTER_COLUMNS
from markreg.operators.filters import keep_present

NUMBER = REGISTER_COLUMNS[0]


def sample_per_country(df: DataFrame, n: int, key: str = COUNTRY_KEY) -> DataFrame:
    """Exactly `n` distinct registration numbers per country, or all of them: the preview columns.

    Those with the smallest SHA-256 digests are drawn, so every run draws the
    same ones, whatever the order and spread of the rows, and a larger `n`
    only adds some.  Repeated rows don't raise a number's chance.  Each task
    passes on its `n` smallest per country only.
    """
    rest = [c for c in PREVIEW_COLUMNS if c not in (NUMBER, key)]
    once = keep_present(df, key).groupBy(key, NUMBER).agg(F.min(F.struct(*rest)).alias("shown"))
    place = F.row_number().over(Window.partitionBy(key).orderBy(F.sha2(NUMBER, 256), NUMBER))
    drawn = once.withColumn("place", place).filter(F.col("place") <= n)
    return drawn.select(NUMBER, "shown.*", key).select(*PREVIEW_COLUMNS)


# Ten registrations per country, drawn by the digests of their numbers.
COUNTRY_SAMPLE_SQL = """
SELECT registration_number, right_holder_country_code FROM (
  SELECT DISTINCT registration_number, right_holder_country_code FROM trademarks WHERE right_holder_country_code <> '')
QUALIFY row_number() OVER (PARTITION BY right_holder_country_code ORDER BY sha256(registration_number)) <= 10
"""
