"""Jobs over extracts that set bad rows aside: validation with quarantine, and repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markreg.operators.validation import delta_problem, record_problem, repair_shifted
from markreg.session import checkpointed
from markreg.sinks.tables import append_new, append_partitioned
from markreg.sources.csv_records import csv_records, register_values


def validate_deltas(spark: SparkSession, deltas: DataFrame, country_codes: DataFrame, quarantine: str) -> DataFrame:
    """Add failing change rows, with the first failed rule, to `quarantine` once; return the passing rows.

    The rows are marked once and the marked rows materialised in the shared
    checkpoint folder, so the quarantine write and the merge that follows
    read the same marks without validating twice.
    """
    return set_aside(spark, checkpointed(spark, delta_problem(deltas, country_codes)), quarantine)


def set_aside(spark: SparkSession, marked: DataFrame, quarantine: str) -> DataFrame:
    """Add the rows of `marked` that have a `reason` to `quarantine` once; return the others without it."""
    append_new(spark, marked.filter(F.col("reason").isNotNull()), quarantine)
    return marked.filter(F.col("reason").isNull()).drop("reason")


def quarantine_lines(spark: SparkSession, lines: DataFrame, quarantine: str) -> DataFrame:
    """Add malformed CSV records with their raw text to `quarantine` once; return the good register rows."""
    checked = record_problem(csv_records(lines))
    # Good records go on as fields; their raw text is not stored.
    marked = checkpointed(spark, checked.withColumn("record", F.when(F.col("reason").isNotNull(), F.col("record"))))
    bad = marked.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", F.col("n_fields").cast("int").alias("n_fields"), "reason", "record"
    )
    append_new(spark, bad, quarantine)
    return marked.filter(F.col("reason").isNull()).select(*register_values(F.col("fields")))


def load_repaired(
    spark: SparkSession, lines: DataFrame, country_codes: DataFrame, table: str, quarantine: str
) -> DataFrame:
    """Append the records of `lines` whose shifted fields can be put back to `table`, partitioned by country.

    Records whose repair does not hold go to `quarantine` once, with their
    raw text.  Returns all of them as `repair_shifted` marks them.
    """
    marked = checkpointed(spark, repair_shifted(csv_records(lines), country_codes))
    append_partitioned(marked.filter("repaired").select(*register_values(F.col("fields"))), table)
    append_new(spark, marked.filter("NOT repaired").select("file_name", "line_no", "record"), quarantine)
    return marked
