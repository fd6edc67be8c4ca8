"""The monthly cycle of the register: gate the change files, validate and merge their rows, publish the result."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markreg.operators.joins import small_side
from markreg.operators.manifest import HEALTHY, change_file_status
from markreg.operators.validation import delta_problem
from markreg.plans.changes import set_aside
from markreg.plans.register import fold_register, read_register, register_state, upsert_register
from markreg.session import checkpointed, run_name
from markreg.sinks.tables import append_partitioned, append_table, publish_view

log = logging.getLogger(__name__)

# Latest months whose files can be withdrawn; older ones may become part of the base.
OPEN_MONTHS = 3
# Share of the base's rows from which old changes are folded into it.
FOLDED_SHARE = 0.1


def apply_months(
    spark: SparkSession, deltas: DataFrame, manifest: DataFrame, country_codes: DataFrame, register: str
) -> DataFrame:
    """Merge every healthy change file that the register does not hold, month by month.

    `register` was made by `create_register`.  Beside it stand
    `<register>_rejected`, the files refused by this run with their status,
    and `<register>_quarantine`, the bad rows with their reason.  Returns one
    row per merged file with its month and its rows read, quarantined and
    merged.  A file that was withdrawn is merged again once it is healthy.
    Files of months long past become part of the register's base when they
    have grown to `FOLDED_SHARE` of it.
    """
    counted = f"{register}_applied"
    files = checkpointed(spark, change_file_status(manifest, deltas))
    healthy = F.col("status").eqNullSafe(F.lit(HEALTHY))
    files.filter(~healthy).write.mode("overwrite").saveAsTable(f"{register}_rejected")
    state = register_state(spark, register)
    held = spark.createDataFrame([(name,) for name in {*state.merged, *state.folded}], "file_name string")
    todo = checkpointed(spark, files.filter(healthy).join(held, "file_name", "left_anti"))
    for (month,) in todo.select("month").distinct().orderBy("month").collect():
        load = run_name("load")
        chosen = todo.filter(F.col("month").eqNullSafe(F.lit(month))).select(F.col("file_name").alias("extract_file"))
        rows = deltas.join(small_side(chosen), "extract_file", "left_semi")
        marked = checkpointed(spark, delta_problem(rows, country_codes))
        counts = marked.groupBy(F.col("extract_file").alias("file_name")).agg(
            F.lit(month).cast("string").alias("month"),
            F.count(F.lit(1)).alias("rows_read"),
            F.count("reason").alias("quarantined"),
            F.count_if(F.col("reason").isNull()).alias("merged"),
            F.lit(load).alias("load"),
        )
        append_table(counts, counted)
        upsert_register(spark, set_aside(spark, marked, f"{register}_quarantine"), register, chosen, load)
        log.info("merged the change files of %s into %s", month, register)
    return _fold_old_months(spark, register, counted)


def _fold_old_months(spark: SparkSession, register: str, counted: str) -> DataFrame:
    """Fold what months before the last `OPEN_MONTHS` merged, if it is much; the counts of all merged files."""
    state = register_state(spark, register)
    if not spark.catalog.tableExists(counted):
        return spark.createDataFrame([], "file_name string, month string, rows_read long, quarantined long, merged long")
    known = spark.createDataFrame([(n, state.merged.get(n)) for n in {*state.merged, *state.folded}], "name string, place string")
    # Counts of a stopped or withdrawn merge are no file's own.
    own = (F.col("file_name") == F.col("name")) & F.coalesce(F.col("load") == F.col("place"), F.lit(True))
    counts = checkpointed(spark, spark.table(counted).join(known, own).drop("name"))
    months = [month for (month,) in counts.select("month").distinct().orderBy(F.desc("month")).collect() if month]
    old = [row for row in counts.filter("place IS NOT NULL").collect() if row.month and row.month not in months[:OPEN_MONTHS]]
    if old and sum(row.merged for row in old) >= FOLDED_SHARE * spark.table(state.base).count():
        fold_register(spark, register, [row.file_name for row in old])
    return counts.drop("load", "place")


def publish_register(spark: SparkSession, register: str, view: str) -> None:
    """Show the current register under the name `view`, stored partitioned by holder country.

    Every publication writes a table of its own and then turns the view to
    it, so readers see the old register or the new one, never a mixture, and
    a registration whose country changed is in its new partition only.
    Earlier tables stay until their owner drops them.
    """
    version = run_name(view)
    append_partitioned(read_register(spark, register), version)
    publish_view(spark, version, view)
