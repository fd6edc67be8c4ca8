"""Reading extract files straight from storage.

`read_csv_files` is Spark's CSV reader with the settings extract files
need: header line skipped, every column text, quoted fields with doubled
quotes and, optionally, line breaks.  `read_delimited_files` reads files as
the declared positional layout does: one row per physical line, the first
line of every file skipped, fields split on every comma.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markreg.layout import REGISTER_COLUMNS, TEXT_BOUND
from markreg.operators.joins import small_side
from markreg.session import session_conf
from markreg.sources.delimited import delimited_fields


def file_paths(base: str, names: Sequence[str]) -> list[str]:
    """Paths of named files under one base location."""
    return [f"{base.rstrip('/')}/{n}" for n in names]


def read_csv_files(
    spark: SparkSession,
    paths: Sequence[str] | str,
    multi_line: bool = True,
    columns: Sequence[str] = REGISTER_COLUMNS,
) -> DataFrame:
    """Extract files read as CSV: header skipped, names taken by position, all text.

    Empty fields, quoted or not, are NULL; `\\N` stays text; missing
    trailing fields are NULL and extra ones dropped; carriage returns of
    CRLF line ends are not data.  With `multi_line`, a
    quoted field may hold line breaks; Spark then reads each file in one
    task, so large extracts are best published as many files.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .csv(list(paths) if not isinstance(paths, str) else paths)
    )
    return df.select(*[_without_carriage_returns(c).alias(c) for c in columns])


def _without_carriage_returns(c: str):
    """A value without the carriage returns of CRLF line ends; '' becomes NULL."""
    v = F.col(c)
    cleaned = F.nullif(F.regexp_replace(v, "\r(?=\n)|\r\\z", ""), F.lit(""))
    return F.when(v.contains("\r"), cleaned).otherwise(v)


def read_delimited_files(
    spark: SparkSession, paths: Sequence[str] | str, width: int | None = TEXT_BOUND
) -> DataFrame:
    """Extract files read by the declared layout, the first line of every file skipped.

    Each file's first line is found without ordering the data: it is the
    first row of the split that starts at byte 0 of the file.  Those rows,
    one per file, are removed with an anti join.
    """
    raw = spark.read.text(list(paths) if not isinstance(paths, str) else paths).select(
        F.col("value").alias("line"),
        F.input_file_name().alias("_file"),
        F.input_file_block_start().alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
    )
    headers = raw.filter(F.col("_start") == 0).groupBy("_file").agg(F.min("_id").alias("_id"))
    body = raw.join(headers, ["_file", "_id"], "left_anti")
    return body.select(*delimited_fields(F.col("line"), width))


def read_file_lines(spark: SparkSession, location: str) -> DataFrame:
    """Physical lines of the text files under `location`: `file_name`, `line_no` (from 1) and `line`.

    Large files are read in many splits.  A line's number is its place in
    its split plus the lines of the splits before it, so no text is sorted
    or shuffled.  In a folder partitioned by `file_name` that value names
    the file, else its own name does.
    """
    with session_conf(spark, "spark.sql.sources.partitionColumnTypeInference.enabled", "false"):
        text = spark.read.option("lineSep", "\n").text(location)
    name = F.col("file_name") if "file_name" in text.columns else F.col("_metadata.file_name")
    raw = text.select(
        name.alias("file_name"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line"),
    )
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        raw.groupBy("path", "split")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("lines"))
        .withColumn("earlier", F.coalesce(F.sum("lines").over(before), F.lit(0)))
        .drop("lines")
    )
    number = F.col("earlier") + F.col("id") - F.col("first") + 1
    return raw.join(small_side(splits), ["path", "split"]).select("file_name", number.alias("line_no"), "line")
