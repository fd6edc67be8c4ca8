"""The holders with the most change rows over any span of months, from one small summary per change file.

A summary holds the exact counts of the holders with at least `SUMMARY_SHARE`
of the file's rows, so it has at most 1 / `SUMMARY_SHARE` of them.  A holder
left out of some summaries lacks less than that share of their rows; added up
over files, its count is too low by less than the same share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markreg.functions.columns import holder_key
from markreg.operators.joins import small_side
from markreg.session import checkpointed
from markreg.sinks.tables import append_table

# The error bound of any estimate, as a share of the rows counted.
SUMMARY_SHARE = 0.001
# Holders from this share of the rows on are sure to be reported.
REPORTED_SHARE = 0.005


def summarize_files(spark: SparkSession, deltas: DataFrame, name: str) -> None:
    """Add a summary to the table `name` for every file of `deltas` that has none there.

    Rows without a holder name are not counted.  The row without a
    `holder_key` has the file's total.
    """
    named = deltas.select("extract_file", holder_key("right_holder_name").alias("holder_key")).filter("holder_key IS NOT NULL")
    if spark.catalog.tableExists(name):
        named = named.join(small_side(spark.table(name).select("extract_file").distinct()), "extract_file", "left_anti")
    counts = checkpointed(spark, named.groupBy("extract_file", "holder_key").agg(F.count(F.lit(1)).alias("rows")))
    totals = counts.groupBy("extract_file").agg(F.sum("rows").alias("total"))
    frequent = counts.join(small_side(totals), "extract_file").filter(F.col("rows") >= SUMMARY_SHARE * F.col("total"))
    whole = totals.select("extract_file", F.lit(None).cast("string").alias("holder_key"), F.col("total").alias("rows"))
    append_table(frequent.drop("total").unionByName(whole).coalesce(1), name)


def frequent_holders(spark: SparkSession, name: str, manifest: DataFrame, first: str, last: str) -> DataFrame:
    """Holders with the most rows in the files of the months `first` to `last` (`YYYY-MM`): `holder_key`, `rows_estimate`.

    Reads the summaries in the table `name` only.  Every holder with at least
    `REPORTED_SHARE` of the rows is there, and none with less than that by
    `SUMMARY_SHARE` or more.
    """
    files = manifest.filter(F.substring("extract_date", 1, 7).between(first, last)).select(F.col("file_name").alias("extract_file"))
    chosen = spark.table(name).join(small_side(files), "extract_file", "left_semi")
    total = chosen.filter("holder_key IS NULL").agg(F.sum("rows").alias("total"))
    least = (REPORTED_SHARE - SUMMARY_SHARE) * F.col("total")
    added = chosen.filter("holder_key IS NOT NULL").groupBy("holder_key").agg(F.sum("rows").alias("rows_estimate"))
    # One row joins the few holders of the summaries.
    return added.join(F.broadcast(total), F.col("rows_estimate") >= least).select("holder_key", "rows_estimate")
