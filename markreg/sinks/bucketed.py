"""Register snapshots stored in buckets by registration number.

Each number has one bucket, the same in every table with as many buckets.  Joins
and counts by number then read bucket by bucket, without a shuffle, however
often the tables are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markreg.layout import REGISTER_COLUMNS

# Rows of a bucket, at most about, and the fewest buckets of a table.
BUCKET_ROWS = 1_000_000
LEAST_BUCKETS = 8


def fitting_buckets(rows: int) -> int:
    """Buckets for a table of `rows` rows: a power of two, so that a grown table's are a multiple of an older one's."""
    return max(LEAST_BUCKETS, 1 << (rows // BUCKET_ROWS).bit_length())


def write_bucketed(df: DataFrame, table: str, buckets: int, key: str = REGISTER_COLUMNS[0]) -> None:
    """Write `df` as a new table in `buckets` buckets by `key`.

    Rows are dealt by bucket first, so a bucket is one file or few; adaptive
    execution lets several tasks write a bucket that is much larger than the
    others, as when one number has very many rows.
    """
    bucket = F.pmod(F.hash(key), F.lit(buckets))
    dealt = df.withColumn("_bucket", bucket).hint("rebalance", "_bucket").drop("_bucket")
    dealt.write.mode("errorifexists").format("parquet").bucketBy(buckets, key).saveAsTable(table)
