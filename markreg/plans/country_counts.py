"""Registrations per holder country, kept up to date as change files are merged.

Two tables carry the state from file to file: `<name>` has the counts after each
file, and `<name>_codes` the country code that each file gives each of its
numbers, with the instant it was extracted.  A merge looks up only the numbers
of its own files there and moves one registration from the old code to the new,
so the register itself is never counted again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markreg.layout import COUNTRY_KEY
from markreg.operators.changes import NUMBER
from markreg.operators.joins import small_side
from markreg.session import checkpointed
from markreg.sinks.tables import append_table

# Stands for the snapshot among the files.
SNAPSHOT = ""


def _codes(rows: DataFrame) -> DataFrame:
    """Each number's latest instant in each file and the greatest code there; '' stands for no code."""
    code = F.coalesce(COUNTRY_KEY, F.lit(""))
    latest = rows.groupBy("extract_file", NUMBER).agg(F.max(F.struct("extracted_at", code.alias("code"))).alias("latest"))
    return latest.select(NUMBER, "latest.*", "extract_file")


def _store(counts: DataFrame, name: str) -> None:
    """Write counts (`extract_file`, `step`, `code`, `record_count`) as a single new file, so they appear all at once."""
    rows = counts.filter("record_count > 0").select("extract_file", "step", "code", F.col("record_count").cast("long"))
    append_table(rows.coalesce(1), name)


def start_counts(spark: SparkSession, snapshot: DataFrame, name: str) -> None:
    """Count a snapshot's registrations per country; several rows of a number count once, by their greatest code."""
    undated = snapshot.select(
        NUMBER, COUNTRY_KEY, F.lit(None).cast("timestamp_ntz").alias("extracted_at"), F.lit(SNAPSHOT).alias("extract_file")
    )
    append_table(_codes(undated), f"{name}_codes")
    codes = spark.table(f"{name}_codes")
    counts = codes.groupBy("code").agg(F.count(F.lit(1)).alias("record_count"))
    _store(counts.select(F.lit(SNAPSHOT).alias("extract_file"), F.lit(0).alias("step"), "*"), name)


def count_file(spark: SparkSession, deltas: DataFrame, file: str, name: str) -> None:
    """Carry the counts on over the change rows of one `file`; a file that was counted changes nothing."""
    count_files(spark, deltas, [file], name)


def count_files(spark: SparkSession, deltas: DataFrame, files: Iterable[str], name: str) -> None:
    """Carry the counts on over the change rows of `files`, in ascending order of their names.

    A number counts for the code of its row with the latest `extracted_at` of
    all files so far, so a late row moves nothing, nor does a file that was
    counted before.  All files take the same few steps together, however many
    there are: a number's rows, one per file, tell after which of them it
    moved, and the moves of a code add up to its counts after each file.
    """
    known = {row.extract_file: row.step for row in spark.table(name).select("extract_file", "step").distinct().collect()}
    new = sorted(set(files) - set(known))
    if not new:
        return
    last = max(known.values(), default=0)
    steps = small_side(spark.createDataFrame(list(zip(new, range(last + 1, last + 1 + len(new)))), "extract_file string, step int"))
    own = checkpointed(spark, _codes(deltas.join(steps.select("extract_file"), "extract_file", "left_semi")))
    # Codes of files without counts are left from a stopped run.
    counted = small_side(spark.createDataFrame([(file,) for file in known], "extract_file string"))
    before = (
        spark.table(f"{name}_codes")
        .join(counted, "extract_file", "left_semi")
        .join(small_side(own.select(NUMBER).distinct()), NUMBER, "left_semi")
        .groupBy(NUMBER)
        .agg(F.max(F.struct("extracted_at", "code")).alias("latest"))
        .select(NUMBER, F.lit(last).alias("step"), "latest")
    )
    rows = own.join(steps, "extract_file").select(NUMBER, "step", F.struct("extracted_at", "code").alias("latest"))
    earlier = Window.partitionBy(NUMBER).orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    moved = (
        rows.unionByName(before)
        .withColumn("old", F.max("latest").over(earlier))
        .filter((F.col("step") > last) & (F.col("old").isNull() | (F.col("latest") > F.col("old"))))
    )
    moves = F.array(
        F.struct(F.col("latest.code").alias("code"), F.lit(1).alias("n")),
        F.struct(F.col("old.code").alias("code"), F.lit(-1).alias("n")),
    )
    changes = moved.select("step", F.explode(moves).alias("move")).select("step", "move.*").filter("code IS NOT NULL")
    carried = spark.table(name).filter(F.col("step") == last).select("step", "code", F.col("record_count").alias("n"))
    by_step = Window.partitionBy("code").orderBy("step")
    until = F.lead("step", 1, last + len(new) + 1).over(by_step) - 1
    counts = (
        carried.unionByName(changes)
        .groupBy("code", "step")
        .agg(F.sum("n").alias("n"))
        .select("code", F.sum("n").over(by_step).alias("record_count"), F.sequence("step", until).alias("steps"))
        .select("code", "record_count", F.explode("steps").alias("step"))
    )
    counts = checkpointed(spark, counts.join(steps, "step"))
    append_table(own, f"{name}_codes")
    _store(counts, name)


def counts_per_file(spark: SparkSession, name: str) -> DataFrame:
    """After each merged file: `extract_file`, the country code and its `record_count`; registrations without a code are left out."""
    counted = spark.table(name).filter((F.col("extract_file") != SNAPSHOT) & (F.col("code") != ""))
    return counted.select("extract_file", F.col("code").alias(COUNTRY_KEY), "record_count")


# Every number's code after each file, counted anew each time.
COUNTS_PER_FILE_SQL = """
WITH f AS (SELECT DISTINCT extract_file FROM trademark_deltas),
r AS (
  SELECT f.extract_file, d.registration_number, d.extracted_at, coalesce(d.right_holder_country_code, '') AS code
  FROM f JOIN trademark_deltas d ON d.extract_file <= f.extract_file
  UNION ALL
  SELECT f.extract_file, t.registration_number, NULL, coalesce(t.right_holder_country_code, '') FROM f, trademarks t),
b AS (
  SELECT extract_file, code FROM r
  QUALIFY row_number() OVER (
    PARTITION BY extract_file, registration_number ORDER BY extracted_at DESC NULLS LAST, code DESC) = 1)
SELECT extract_file, code, count(*) FROM b WHERE code <> '' GROUP BY ALL
"""
