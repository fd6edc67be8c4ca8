"""The current register: a base table, and a layer of change rows that is merged with it on reading.

A register `name` consists of three tables:

* its base, one row per registration number, bucketed and sorted by number, so
  that joining it by number moves none of its rows;
* `<name>_changes`, the change rows merged since the base was written, reduced
  to each file's latest row per number; every merge adds one partition;
* `<name>_log`, which says what counts: one row per base, merged file and
  withdrawn file.  A merge takes effect with its log row, so a stopped one
  leaves the register as it was, and a repeated one replaces the file's rows.

So a merge writes as much as the changes hold, whatever the register's size.
`fold_register` writes a new base now and then.  One writer at a time is
assumed; readers may come at any time, since old tables stay until their owner
drops them.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markreg.layout import REGISTER_COLUMNS
from markreg.operators.changes import NUMBER, merge_latest
from markreg.operators.joins import frequent_values, small_side
from markreg.operators.packed import deal_packed
from markreg.session import checkpointed, run_name

# Fewest buckets of a base table, and the most rows of one, about: a task sorts a bucket in memory.
REGISTER_BUCKETS = 32
BUCKET_ROWS = 250_000
# Share of a snapshot's rows from which the copies of one number are reduced before they are dealt.
FREQUENT_SHARE = 0.01
VALUES = (*(c for c in REGISTER_COLUMNS if c != NUMBER), "source")
LOG_SCHEMA = "step long, entry string, name string, place string, since timestamp_ntz"


@dataclass
class State:
    """What the log says: the base and its instant, and the partition that holds each file's rows."""

    step: int = 0
    base: str = ""
    since: datetime | None = None
    merged: dict[str, str] = field(default_factory=dict)
    withdrawn: dict[str, str] = field(default_factory=dict)
    folded: set[str] = field(default_factory=set)


def register_state(spark: SparkSession, table: str) -> State:
    """The state of a register, from its log of one row per merged file."""
    state = State()
    for row in sorted(spark.table(f"{table}_log").collect()):
        state.step = row.step
        if row.entry == "base":
            state.folded |= set(state.merged)
            state.base, state.since, state.merged = row.place, row.since, {}
        elif row.entry == "merged":
            state.merged[row.name] = row.place
            state.folded.discard(row.name)
            state.withdrawn.pop(row.name, None)
        elif row.name in state.merged:
            state.withdrawn[row.name] = state.merged.pop(row.name)
    return state


def _log(spark: SparkSession, table: str, step: int, entries: Iterable[tuple]) -> None:
    """Add entries that take effect together: they are one file, which appears at once."""
    rows = spark.createDataFrame([(step, *entry) for entry in entries], LOG_SCHEMA)
    rows.coalesce(1).write.mode("append").format("parquet").saveAsTable(f"{table}_log")


def _dealt(rows: DataFrame, buckets: int) -> DataFrame:
    """Whole rows shuffled by number, one partition per bucket."""
    return deal_packed(rows, lambda packed: packed.repartition(buckets, NUMBER), NUMBER)


def _write_base(rows: DataFrame, table: str, buckets: int) -> None:
    """Write rows that were dealt by number over as many partitions as there are `buckets`."""
    rows.write.format("parquet").bucketBy(buckets, NUMBER).sortBy(NUMBER).saveAsTable(table)


def _fitting_buckets(rows: int) -> int:
    return max(REGISTER_BUCKETS, 1 << (rows // BUCKET_ROWS).bit_length())


def _buckets(spark: SparkSession, base: str) -> int:
    return int(spark.sql(f"DESCRIBE TABLE EXTENDED {base}").filter("col_name = 'Num Buckets'").first()[1])


def _one_per_number(snapshot: DataFrame) -> DataFrame:
    return merge_latest(snapshot, snapshot.limit(0).withColumn("extracted_at", F.lit(None).cast("timestamp_ntz")))


def _frequent_numbers(snapshot: DataFrame, rows: int) -> list[str]:
    """The numbers, a hundred at most, that have more than `FREQUENT_SHARE` of a large snapshot's rows."""
    if rows * FREQUENT_SHARE < BUCKET_ROWS / 10:
        return []
    return frequent_values(snapshot, NUMBER, FREQUENT_SHARE, rows)


def _write_snapshot(snapshot: DataFrame, table: str, buckets: int | None) -> None:
    """Write one row per number of a snapshot as a base; whole rows are shuffled once, and sorted by bucket only."""
    rows = snapshot.count()
    buckets = buckets or _fitting_buckets(rows)
    snapshot = snapshot.select(*REGISTER_COLUMNS)
    frequent = _frequent_numbers(snapshot, rows)
    if frequent:
        often = F.col(NUMBER).isin(frequent)
        reduced = _one_per_number(snapshot.filter(often)).select(*REGISTER_COLUMNS)
        snapshot = snapshot.filter(~often).unionByName(reduced)
    _write_base(_one_per_number(_dealt(snapshot, buckets)), table, buckets)


def create_register(spark: SparkSession, snapshot: DataFrame, table: str, buckets: int | None = None) -> None:
    """Write a snapshot as the base of a new register, in as many buckets as its rows need unless `buckets` says."""
    _write_snapshot(snapshot, table, buckets)
    _log(spark, table, 1, [("base", None, table, None)])


def upsert_register(
    spark: SparkSession, deltas: DataFrame, table: str, files: DataFrame | None = None, load: str | None = None
) -> None:
    """Merge change rows into the register; they replace what was merged of the same `extract_file` before.

    Each number shows the row with the latest `extracted_at` of all merged
    files, whichever file came last.  `files` (`extract_file`) also counts
    files without a row as merged.  `load` names the new partition.
    """
    load = load or run_name("load")
    per_file = deltas.groupBy("extract_file", NUMBER).agg(
        F.max(F.struct("extracted_at", *VALUES[:-1])).alias("latest")
    )
    rows = per_file.select("extract_file", NUMBER, "latest.*", F.lit(load).alias("load"))
    rows.write.mode("append").format("parquet").partitionBy("load").saveAsTable(f"{table}_changes")
    names = spark.table(f"{table}_changes").filter(F.col("load") == load).select("extract_file")
    if files is not None:
        names = names.unionByName(files.select("extract_file"))
    merged = [("merged", name, load, None) for (name,) in names.distinct().collect()]
    if merged:
        _log(spark, table, register_state(spark, table).step + 1, merged)


def _changes(spark: SparkSession, table: str, state: State, files: dict[str, str]) -> DataFrame:
    """The change rows of some files (name and partition) that are as new as the base."""
    if not spark.catalog.tableExists(f"{table}_changes"):
        empty = spark.table(state.base).limit(0).drop("source")
        return empty.withColumn("extract_file", F.lit(""))
    chosen = spark.createDataFrame(list(files.items()), "extract_file string, load string")
    rows = spark.table(f"{table}_changes").filter(F.col("load").isin(list(set(files.values()))))
    if state.since:
        rows = rows.filter(F.col("extracted_at") >= F.lit(state.since).cast("timestamp_ntz"))
    return rows.join(small_side(chosen), ["extract_file", "load"], "left_semi").drop("load")


def _merged(spark: SparkSession, table: str, state: State, files: dict[str, str]) -> DataFrame:
    """The base with the changes of some files: the register columns, `source` and `extracted_at`."""
    values = F.struct("extracted_at", *VALUES)
    base = spark.table(state.base).select(NUMBER, values.alias("old"))
    changes = _changes(spark, table, state, files).drop("extract_file")
    # Dealt like the base; other numbers of partitions would make Spark shuffle the whole base as well.
    dealt = _dealt(changes, _buckets(spark, state.base)).withColumn("source", F.lit("delta"))
    newest = dealt.groupBy(NUMBER).agg(F.max(values).alias("new"))
    stays = F.col("new").isNull() | F.coalesce(F.col("old.extracted_at") > F.col("new.extracted_at"), F.lit(False))
    row = F.when(stays, F.col("old")).otherwise(F.col("new"))
    both = base.join(newest, NUMBER, "full").select(NUMBER, row.alias("row"))
    return both.select(*(NUMBER if c == NUMBER else f"row.{c}" for c in (*REGISTER_COLUMNS, "source", "extracted_at")))


def read_register(spark: SparkSession, table: str) -> DataFrame:
    """The current register: the register columns, `source` ('snapshot' or 'delta') and `extracted_at`."""
    state = register_state(spark, table)
    return _merged(spark, table, state, state.merged)


def fold_register(spark: SparkSession, table: str, files: Iterable[str], buckets: int | None = None) -> None:
    """Write a new base that holds the changes of some merged `files`, which can't be withdrawn after that."""
    state = register_state(spark, table)
    folded = {name: state.merged[name] for name in files}
    base = run_name(f"{table}_base")
    buckets = buckets or _fitting_buckets(spark.table(state.base).count())
    _write_base(_dealt(_merged(spark, table, state, folded), buckets), base, buckets)
    kept = [("merged", name, load, None) for name, load in state.merged.items() if name not in folded]
    _log(spark, table, state.step + 1, [("base", None, base, state.since), *kept])


def rebase_register(
    spark: SparkSession, snapshot: DataFrame, instant: str, table: str, buckets: int | None = None
) -> DataFrame:
    """Make a full `snapshot`, which shows the register at `instant`, the new base.

    Changes extracted from `instant` on still count, older ones no more, even
    if they are merged later.  Returns the numbers that left the register.
    """
    before = register_state(spark, table)
    base = run_name(f"{table}_base")
    _write_snapshot(snapshot, base, buckets)
    kept = [("merged", name, load, None) for name, load in before.merged.items()]
    _log(spark, table, before.step + 1, [("base", None, base, datetime.fromisoformat(instant)), *kept])
    return _left_numbers(spark, table, before, register_state(spark, table))


def _left_numbers(spark: SparkSession, table: str, before: State, after: State) -> DataFrame:
    """Numbers that the register had in one state and has no more in another with the same files; each table is read once."""

    def counts(state: State) -> Column:
        return F.col("extracted_at") >= F.lit(state.since).cast("timestamp_ntz") if state.since else F.lit(True)

    changes = _changes(spark, table, replace(before, since=None), before.merged)
    rows = (
        spark.table(before.base).select(NUMBER, F.lit(True).alias("had"), F.lit(False).alias("has"))
        .unionByName(spark.table(after.base).select(NUMBER, F.lit(False).alias("had"), F.lit(True).alias("has")))
        .unionByName(changes.select(NUMBER, counts(before).alias("had"), counts(after).alias("has")))
    )
    # Rows without a number can't be found again, so they count as gone.
    gone = F.bool_or("had") & (~F.bool_or("has") | F.col(NUMBER).isNull())
    return rows.groupBy(NUMBER).agg(gone.alias("gone")).filter("gone").select(NUMBER)


def withdraw_extracts(spark: SparkSession, files: DataFrame, table: str) -> DataFrame:
    """Take the change rows of `files` (column `file_name`) out of the register again, by one entry in its log.

    Returns, per number that the files carry, its `outcome` and the
    `extracted_at` of its row: 'kept' if a remaining change row is as late
    as any, 'restored' if an older version took over, 'removed' if none is
    left.  A repetition changes nothing, and a withdrawn file can be merged
    again.  Files that were folded into the base are refused.
    """
    state = register_state(spark, table)
    known = spark.createDataFrame([(n,) for n in {*state.merged, *state.withdrawn, *state.folded}], "file_name string")
    asked = {name for (name,) in known.join(files, "file_name", "left_semi").collect()}
    if asked & state.folded:
        raise ValueError(f"already part of the base of {table}: {', '.join(sorted(asked & state.folded))}")
    places = {**state.withdrawn, **state.merged}
    gone = _changes(spark, table, state, {name: places[name] for name in asked})
    left = _changes(spark, table, state, {name: load for name, load in state.merged.items() if name not in asked})
    at = F.col("extracted_at")
    rows = gone.select(NUMBER, at.alias("gone")).unionByName(left.select(NUMBER, at.alias("left")), allowMissingColumns=True)
    carried = rows.groupBy(NUMBER).agg(F.max("gone").alias("gone"), F.max("left").alias("left")).filter("gone IS NOT NULL")
    base = spark.table(state.base).select(NUMBER, at.alias("base_at"), F.lit(True).alias("in_base"))
    remaining = F.greatest("left", "base_at")
    report = checkpointed(
        spark,
        carried.join(base, NUMBER, "left").select(NUMBER, _outcome(remaining).alias("outcome"), remaining.alias("extracted_at")),
    )
    withdrawn = [("withdrawn", name, None, None) for name in asked & set(state.merged)]
    if withdrawn:
        _log(spark, table, state.step + 1, withdrawn)
    return report


def _outcome(remaining: Column) -> Column:
    return (
        F.when(remaining >= F.col("gone"), "kept")
        .when(remaining.isNotNull() | F.col("in_base"), "restored")
        .otherwise("removed")
    )


# What becomes of each number that an unhealthy change file carries.
WITHDRAWN_NUMBERS_SQL = """
WITH d AS (
  SELECT registration_number, extracted_at,
         extract_file IN (SELECT file_name FROM extract_manifest WHERE status <> 'HEALTHY') AS gone
  FROM trademark_deltas),
n AS (
  SELECT registration_number, max(extracted_at) AS latest, max(extracted_at) FILTER (WHERE NOT gone) AS remaining
  FROM d GROUP BY 1 HAVING bool_or(gone))
SELECT registration_number,
       CASE WHEN remaining = latest THEN 'kept'
            WHEN remaining IS NOT NULL OR registration_number IN (SELECT registration_number FROM trademarks)
              THEN 'restored'
            ELSE 'removed' END AS outcome,
       remaining AS extracted_at
FROM n
"""

# The register on the snapshot of December 2024: each number's instants that may show.
REBASED_NUMBERS_SQL = """
SELECT registration_number, max(extracted_at) AS extracted_at
FROM (SELECT registration_number, NULL::TIMESTAMP AS extracted_at FROM trademarks_next
      UNION ALL
      SELECT registration_number, extracted_at FROM trademark_deltas WHERE extracted_at >= '2024-12-01')
GROUP BY registration_number
"""
