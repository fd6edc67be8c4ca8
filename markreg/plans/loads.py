"""Whole loads: staging, publishing, the extract-transform-load flow and reloads.

Every load reads its source lazily and writes it once to a staging table, so
the expensive parse of the source runs once per load and later steps start
from columnar files in the shared folder.  Rows are counted while they are
staged, without a second scan.
"""

from __future__ import annotations

import contextlib
import logging
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from markreg.layout import COUNTRY_KEY, REGISTER_COLUMNS, TARGET_COLUMNS
from markreg.operators.counts import top_keys
from markreg.operators.filters import key_present
from markreg.operators.joins import small_side
from markreg.operators.preview import preview
from markreg.sinks.catalog import create_text_table, quote_name
from markreg.sinks.tables import (
    append_partitioned,
    append_table,
    balanced_by,
    insert_limited,
    overflow_column,
    publish_view,
    replace_partitions,
    table_files,
    with_folder_key,
)
from markreg.session import checkpointed, run_name
from markreg.sources.csv_records import read_csv_lines
from markreg.sources.delimited import read_delimited_lines
from markreg.sources.files import read_file_lines

log = logging.getLogger(__name__)


@dataclass
class LoadReport:
    """What a load did: its target, rows read and written, and side reports."""

    target: str
    rows_read: int | None = None
    rows_written: int | None = None
    present_rows: int | None = None
    partitions_before: int | None = None
    partitions_after: int | None = None
    top_countries: list[tuple[str, int]] = field(default_factory=list)
    preview: list[tuple] = field(default_factory=list)


@dataclass
class Staged:
    """Staged rows, and the counts taken while they were written: all rows, and those with a present key."""

    rows: DataFrame
    count: int
    present: int


@contextlib.contextmanager
def staged(spark: SparkSession, df: DataFrame, name: str, key: str = COUNTRY_KEY) -> Iterator[Staged]:
    """`df` written once to a staging table named after `name` and this run; dropped at the end.

    The name is new in every run, so what a killed run left behind does no harm.
    """
    table, counts = run_name(name), Observation()
    # Nothing is shuffled between the count and the write, so a task that runs twice counts once.
    counted = df.observe(counts, F.count(F.lit(1)).alias("rows"), F.count_if(key_present(key)).alias("present"))
    counted.write.mode("errorifexists").format("parquet").saveAsTable(table)
    try:
        yield Staged(spark.table(table), counts.get["rows"], counts.get["present"])
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {quote_name(table)}")


def stage_and_insert(
    spark: SparkSession,
    source: DataFrame | str,
    target: str,
    staging: str,
    limit: int = 1000,
) -> LoadReport:
    """Stage delimited extract lines, then load at most `limit` rows by partition replacement.

    `source` is a table of lines, or the path of an extract file or folder.
    The target is created if absent, partitioned by the holder country
    code; a staging table is created, filled from the lines by the
    declared layout, read by the insert and dropped.  The source lines are
    only read.  Only partitions that receive rows are replaced.
    """
    lines = read_file_lines(spark, source) if isinstance(source, str) else source
    create_text_table(spark, target, REGISTER_COLUMNS)
    with staged(spark, read_delimited_lines(lines), staging) as extract:
        insert_limited(spark, extract.rows, target, limit)
    count = spark.table(target).count()
    log.info("loaded %s: %d rows", target, count)
    return LoadReport(target=target, rows_written=count)


def publish_two_tables(
    spark: SparkSession, records: DataFrame, plain: str, partitioned: str, key: str = COUNTRY_KEY
) -> LoadReport:
    """Publish one input as a plain table and as a table partitioned by key, with reports.

    This run's records are staged once; both tables are appended from the
    staged rows, and all reports describe those, so a further run adds its
    own records to both tables and counts only them.  The plain table keeps
    the file's column order; in the partitioned one each key is a folder of
    few files.  Reports: records read, records with a present key, the five
    most frequent present keys, a ten-row preview by registration number,
    and the files of the rows before and after they were dealt by key.
    """
    with staged(spark, records, f"{plain}_staging", key) as extract:
        rows = extract.rows
        append_table(rows, plain)
        files = table_files(spark, partitioned)
        append_partitioned(rows.select(*TARGET_COLUMNS), partitioned, key)
        report = LoadReport(
            target=partitioned,
            rows_read=extract.count,
            present_rows=extract.present,
            partitions_before=len(rows.inputFiles()),
            partitions_after=table_files(spark, partitioned) - files,
            top_countries=[tuple(r) for r in top_keys(rows, 5, key).collect()],
            preview=[tuple(r) for r in preview(rows.orderBy("registration_number"), 10).collect()],
        )
    log.info("published %s and %s: %s", plain, partitioned, report)
    return report


def transform(df: DataFrame, key: str = COUNTRY_KEY) -> tuple[DataFrame, list[tuple[str, int]]]:
    """Transform: report the five most frequent present keys; every row passes on, unfiltered."""
    top = [tuple(r) for r in top_keys(df, 5, key).collect()]
    log.info("top countries: %s", top)
    return df, top


def load(spark: SparkSession, df: DataFrame, table: str, key: str = COUNTRY_KEY) -> int:
    """Load: append to a table partitioned by key; returns the number of files written."""
    files = table_files(spark, table)
    append_partitioned(df.select(*TARGET_COLUMNS), table, key)
    written = table_files(spark, table) - files
    log.info("loaded %s: %d files", table, written)
    return written


def etl_flow(spark: SparkSession, lines: DataFrame, table: str, staging: str) -> LoadReport:
    """Extract the lines as CSV into a staging table, report on them, and load them; a further run appends."""
    with staged(spark, read_csv_lines(lines), staging) as extract:
        log.info("extracted %d records", extract.count)
        rows, top = transform(extract.rows)
        written = load(spark, rows, table)
    return LoadReport(target=table, rows_read=extract.count, partitions_after=written, top_countries=top)


def load_files(spark: SparkSession, location: str, table: str, key: str = COUNTRY_KEY) -> int:
    """Append the extract files under `location`, read as CSV, to `table`; returns the rows that it then has.

    A table of that name is appended to if it has no columns but the
    register's and `file_name`, and refused before anything is written if it
    has others.  Otherwise the records are stored partitioned by key in a table of that
    name with `_by_key` added, created on the first run; `table` is a view of
    it with every key as written, the register columns and the `file_name`
    each record came from.
    """
    own = spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType != "VIEW"
    columns = spark.table(table).columns if own else []
    if unknown := set(columns) - {*REGISTER_COLUMNS, "file_name", overflow_column(key)}:
        raise ValueError(f"{table} has columns that extract files lack: {', '.join(sorted(unknown))}")
    records = read_csv_lines(read_file_lines(spark, location), keep_file_name=True)
    if own:
        rows = with_folder_key(records, key) if overflow_column(key) in columns else records
        balanced_by(rows, key).select(*columns).write.insertInto(table)
    else:
        append_partitioned(records, f"{table}_by_key", key)
        publish_view(spark, f"{table}_by_key", table, key)
    return spark.table(table).count()


def reload(spark: SparkSession, df: DataFrame, table: str, key: str = COUNTRY_KEY) -> None:
    """Load by partition replacement, safe to rerun after a stop or to repeat.

    The table is created if absent; every partition that receives rows is
    replaced by exactly those rows.  Spark commits the replacement when the
    job ends, so a stopped run leaves the table as it was or with a
    partial set of replaced partitions, and the rerun replaces every
    partition of the input again.  Partitions of other keys keep their rows.
    """
    create_text_table(spark, table, REGISTER_COLUMNS, (key,))
    replace_partitions(spark, df, table, key)


def incremental_load(
    spark: SparkSession,
    new_files: DataFrame,
    lines: DataFrame,
    table: str,
    ledger: str,
) -> int:
    """Load extract files not loaded before into `table`, each file once.

    `new_files` lists candidate file names (already gated on health).  The
    ledger table lists the loaded files; files in it are skipped.  The
    records of each file replace that file's partition of the table, so a
    run stopped after writing data but before updating the ledger is
    repaired, not duplicated, by the rerun.  Returns the number of files
    loaded by this run.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_name(ledger)} (file_name STRING, loaded_at TIMESTAMP) USING parquet"
    )
    columns = [f"{quote_name(c)} STRING" for c in [*REGISTER_COLUMNS, "file_name"]]
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_name(table)} ({', '.join(columns)}) USING parquet PARTITIONED BY (file_name)"
    )
    todo = new_files.select("file_name").distinct().join(spark.table(ledger).select("file_name"), "file_name", "left_anti")
    todo = checkpointed(spark, todo)
    n = todo.count()
    if n == 0:
        return 0
    chosen = lines.join(small_side(todo), "file_name", "left_semi")
    records = read_csv_lines(chosen, keep_file_name=True)
    replace_partitions(spark, records, table, key="file_name")
    todo.select("file_name", F.current_timestamp().alias("loaded_at")).write.insertInto(ledger)
    return n
