"""Reconciliation of two copies of the register, by record counts and by content per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markreg.functions.columns import empty_as_null, row_fingerprint
from markreg.layout import COUNTRY_KEY, REGISTER_COLUMNS
from markreg.operators.joins import small_side
from markreg.session import METHOD_LIMIT, METHOD_LIMIT_KEY, checkpointed, session_conf
from markreg.sinks.tables import append_table

# Hexadecimal digits of a row's digest that name its range; 4,096 ranges per key.
RANGE_DIGITS = 3
# Digits after those that are added up; fifteen make 60 bits.
SUMMED_DIGITS = 15


def reconcile_counts(source: DataFrame, target: DataFrame, key: str = COUNTRY_KEY) -> DataFrame:
    """Per key on either side: source_rows, target_rows (0 where absent) and their difference.

    Empty and NULL keys count as NULL on both sides, as a partitioned table
    stores them; other values compare exactly.  Both sides are reduced to
    one row per key before the full outer join on null-safe equality.
    """
    s = source.groupBy(empty_as_null(key).alias("_k")).agg(F.count(F.lit(1)).alias("source_rows"))
    t = target.groupBy(empty_as_null(key).alias("_tk")).agg(F.count(F.lit(1)).alias("target_rows"))
    joined = s.join(t, s["_k"].eqNullSafe(t["_tk"]), "full")
    src = F.coalesce(F.col("source_rows"), F.lit(0)).cast("bigint")
    tgt = F.coalesce(F.col("target_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        F.coalesce(F.col("_k"), F.col("_tk")).alias(key),
        src.alias("source_rows"),
        tgt.alias("target_rows"),
        (src - tgt).alias("difference"),
    )


def reconcile_contents(
    spark: SparkSession, source: str, copy: str, differing: str, key: str = COUNTRY_KEY, number: str = REGISTER_COLUMNS[0]
) -> DataFrame:
    """Compare two tables, given by name, row by row; write the rows that differ to the table `differing`.

    Returns per key `source_rows`, `copy_rows`, `missing_rows` (source rows
    without a counterpart in the copy) and `extra_rows` (the reverse);
    repeats count, and an empty key equals NULL.  `differing` gets `number`,
    `key`, `side` ('missing' or 'extra') and `rows` per distinct such row.

    Each side is first reduced to a checksum per key and range of row
    digests, which no order of rows changes.  Only rows of ranges whose
    checksums differ are compared by digest, so equal tables shuffle
    checksums alone, and no whole row ever moves.
    """

    def rows(table: str, weight: int) -> DataFrame:
        stored = spark.table(table).select(*REGISTER_COLUMNS).withColumn(key, empty_as_null(key))
        return stored.select(number, key, row_fingerprint(REGISTER_COLUMNS).alias("digest"), F.lit(weight).alias("weight"))

    both = rows(source, 1).unionByName(rows(copy, -1)).withColumn("range", F.substr("digest", F.lit(1), F.lit(RANGE_DIGITS)))
    summed = F.conv(F.substr("digest", F.lit(RANGE_DIGITS + 1), F.lit(SUMMED_DIGITS)), 16, 10).cast("decimal(38,0)")
    sums = both.groupBy(key, "range").agg(
        F.count_if(F.col("weight") > 0).alias("source_rows"),
        F.count_if(F.col("weight") < 0).alias("copy_rows"),
        F.sum(summed * F.col("weight")).alias("checksum"),
    )
    # The digest of dozens of columns makes a method that the JVM would only interpret.
    with session_conf(spark, METHOD_LIMIT_KEY, METHOD_LIMIT):
        sums = checkpointed(spark, sums)
    unequal = sums.filter((F.col("checksum") != 0) | (F.col("source_rows") != F.col("copy_rows")))
    places = small_side(unequal.select(F.col(key).alias("of"), F.col("range").alias("at")))
    side = F.when(F.col("rows") > 0, "missing").otherwise("extra")
    # Null-safe for the range too: `==` adds a filter on it, which takes every row's digest a second time.
    found = (
        both.join(places, F.col(key).eqNullSafe(F.col("of")) & F.col("range").eqNullSafe(F.col("at")), "left_semi")
        .groupBy(number, key, "digest")
        .agg(F.sum("weight").alias("rows"))
        .filter("rows != 0")
        .select(number, key, side.alias("side"), F.abs("rows").alias("rows"))
    )
    with session_conf(spark, METHOD_LIMIT_KEY, METHOD_LIMIT):
        append_table(found, differing)
    none = F.lit(0).cast("long")
    counted = sums.select(key, "source_rows", "copy_rows", none.alias("missing_rows"), none.alias("extra_rows"))
    listed = spark.table(differing).select(
        key,
        none.alias("source_rows"),
        none.alias("copy_rows"),
        *(F.when(F.col("side") == s, F.col("rows")).otherwise(none).alias(f"{s}_rows") for s in ("missing", "extra")),
    )
    totals = [F.sum(c).alias(c) for c in ("source_rows", "copy_rows", "missing_rows", "extra_rows")]
    return counted.unionByName(listed).groupBy(key).agg(*totals)


def _rows_sql(table: str) -> str:
    columns = (f"nullif({c}, '') AS {c}" if c == COUNTRY_KEY else f'"{c}"' for c in REGISTER_COLUMNS)
    return f"SELECT {', '.join(columns)} FROM {table}"


# Rows per country of two snapshots, and those without a counterpart in the other.
CONTENT_DIFFERENCES_SQL = f"""
WITH s AS ({_rows_sql("trademarks")}), c AS ({_rows_sql("trademarks_next")}),
k AS (
  SELECT {COUNTRY_KEY} AS code, 1 AS s, 0 AS c, 0 AS m, 0 AS e FROM s
  UNION ALL SELECT {COUNTRY_KEY}, 0, 1, 0, 0 FROM c
  UNION ALL SELECT {COUNTRY_KEY}, 0, 0, 1, 0 FROM (SELECT * FROM s EXCEPT ALL SELECT * FROM c)
  UNION ALL SELECT {COUNTRY_KEY}, 0, 0, 0, 1 FROM (SELECT * FROM c EXCEPT ALL SELECT * FROM s))
SELECT code, sum(s), sum(c), sum(m), sum(e) FROM k GROUP BY code
"""
