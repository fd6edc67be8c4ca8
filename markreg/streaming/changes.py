"""Change extracts read as a stream.

Both jobs keep their state in Spark's state store under the stream's
checkpoint folder, so a stopped query restarts from its saved progress:
files already processed are not read again and counts are not doubled.
Each micro-batch's updated rows are written to an update log, one folder
per batch id, replaced if a batch is replayed, so a batch that is retried
after a failure writes the same folder again instead of adding rows.  The
current result is the latest logged row per key.  The log is cut into
periods of `PERIOD_BATCHES` batches; each begins with the result of all
before it, so readers need the newest period only, however long the
stream has run.

Late rows need no watermark here: the state is kept per registration
number (or per month and number) for the life of the table, and a late row
only loses, by its older extracted_at, against a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from markreg.functions.columns import row_fingerprint
from markreg.session import matching_paths

NUMBER = "registration_number"
# Columns that name a logged row, as far as an aggregate has them.
KEYS = ("month", NUMBER)
# Batches logged before the result so far is carried into a new period.
PERIOD_BATCHES = 100
# Batch id under which a period holds what was carried into it; lower than any real one.
CARRIED = -1
LATEST_FIELDS = ("extracted_at", "extract_file", "right_holder_name", "right_holder_country_code", "actual")


def latest_versions(changes: DataFrame) -> DataFrame:
    """Streaming aggregate: per number the row with the latest extracted_at and its distinct versions.

    Exact copies are dropped first (state: one digest per distinct row of a
    number), then each number keeps the maximum of (extracted_at, fields...).
    """
    distinct_rows = changes.withColumn("_fp", row_fingerprint(changes.columns)).dropDuplicates([NUMBER, "_fp"])
    return distinct_rows.groupBy(NUMBER).agg(
        F.max(F.struct(*[F.col(c) for c in LATEST_FIELDS])).alias("latest"),
        F.count(F.lit(1)).alias("versions"),
    )


def monthly_counts(changes: DataFrame) -> DataFrame:
    """Streaming aggregate: rows per (month of extracted_at, registration number)."""
    month = F.trunc(F.to_date("extracted_at"), "month")
    return changes.groupBy(month.alias("month"), NUMBER).agg(F.count(F.lit(1)).alias("rows"))


def _log_updates(log_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        period, place = divmod(batch_id, PERIOD_BATCHES)
        folder = f"{log_dir}/period={period}"
        if period and not place:
            carried = _latest_rows(batch.sparkSession, f"{log_dir}/period={period - 1}")
            carried.write.mode("overwrite").parquet(f"{folder}/batch_id={CARRIED}")
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    return write


def start_update_log(aggregate: DataFrame, log_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregate in update mode into an idempotent per-batch update log."""
    writer = (
        aggregate.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_log_updates(log_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _latest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Latest logged row per key of one period, by a reduction with a partial aggregate in every task."""
    logged = spark.read.parquet(folder)
    keys = [c for c in logged.columns if c in KEYS]
    values = [c for c in logged.columns if c not in (*keys, "batch_id")]
    latest = logged.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def current_rows(spark: SparkSession, log_dir: str) -> DataFrame:
    """The aggregate's current value, from the newest period that everything before was carried into."""
    begun = matching_paths(spark, f"{log_dir}/period=*/batch_id={CARRIED}/_SUCCESS")
    newest = max((int(path.split("/period=")[-1].split("/")[0]) for path in begun), default=0)
    return _latest_rows(spark, f"{log_dir}/period={newest}")


def current_latest_versions(spark: SparkSession, log_dir: str) -> DataFrame:
    """Current latest version per number, flattened."""
    rows = current_rows(spark, log_dir)
    return rows.select(NUMBER, *[F.col(f"latest.{c}").alias(c) for c in LATEST_FIELDS], "versions")


def current_monthly_counts(spark: SparkSession, log_dir: str) -> DataFrame:
    """Per month: rows (repeats counted) and distinct registration numbers."""
    per_number = current_rows(spark, log_dir)
    return per_number.groupBy("month").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("registrations")
    )
