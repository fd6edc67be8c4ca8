"""Checks of published extract files against the manifest.

The manifest has one row per published file.  The big tables are first
reduced to one row per file (partial aggregates), and only those rows meet
the manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEALTHY = "HEALTHY"


def files_with_lines(lines: DataFrame) -> DataFrame:
    """Distinct file names present in the lines table."""
    return lines.select("file_name").distinct()


def files_with_deltas(deltas: DataFrame) -> DataFrame:
    """Distinct extract files present in the change rows."""
    return deltas.select(F.col("extract_file").alias("file_name")).distinct()


def health_gate(manifest: DataFrame, lines: DataFrame, deltas: DataFrame) -> DataFrame:
    """Per manifest row: accepted, and the reason a file is rejected.

    'status' when the storage status is not exactly HEALTHY; else 'absent'
    when a lines or delta file has no data; snapshot files need only the
    status.
    """
    present = (
        files_with_lines(lines).withColumn("_kind", F.lit("lines"))
        .unionByName(files_with_deltas(deltas).withColumn("_kind", F.lit("delta")))
        .withColumn("_present", F.lit(True))
    )
    joined = manifest.join(
        present,
        (manifest["file_name"] == present["file_name"]) & (manifest["kind"] == present["_kind"]),
        "left",
    )
    needs_data = F.col("kind").isin("lines", "delta")
    reason = (
        F.when(~F.coalesce(F.col("status") == F.lit(HEALTHY), F.lit(False)), F.lit("status"))
        .when(needs_data & F.col("_present").isNull(), F.lit("absent"))
    )
    return joined.select(
        "file_id", manifest["file_name"], "kind", reason.isNull().alias("accepted"), reason.alias("reason")
    )


def accepted_files(gate: DataFrame, kind: str) -> DataFrame:
    """File names of one kind that passed the gate, for a load to read."""
    return gate.filter(F.col("accepted") & (F.col("kind") == kind)).select("file_name")


def unhealthy_files(manifest: DataFrame) -> DataFrame:
    """Distinct names of files with a manifest row whose status is not exactly HEALTHY."""
    return manifest.filter(~F.col("status").eqNullSafe(F.lit(HEALTHY))).select("file_name").distinct()


def change_file_status(manifest: DataFrame, deltas: DataFrame) -> DataFrame:
    """Per file of the change rows: `file_name`, the `month` it stands for and its `status`.

    A file with several manifest rows shows all their statuses, so it is
    HEALTHY only if every row is; one without a manifest row has none.
    """
    known = manifest.groupBy("file_name").agg(
        F.substring(F.min("extract_date"), 1, 7).alias("month"),
        F.array_join(F.array_sort(F.collect_set(F.coalesce("status", F.lit("")))), ", ").alias("status"),
    )
    return files_with_deltas(deltas).join(known, "file_name", "left")


def count_check(manifest: DataFrame, lines: DataFrame, deltas: DataFrame) -> DataFrame:
    """Declared against actual record counts per manifest row.

    Lines files count their lines after the header, blank ones included;
    delta files their change rows; snapshot files have no actual count.
    """
    line_counts = (
        lines.filter(F.col("line_no") > 1).groupBy("file_name").agg(F.count(F.lit(1)).alias("_n")).withColumn(
            "_kind", F.lit("lines")
        )
    )
    delta_counts = (
        deltas.groupBy(F.col("extract_file").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_kind", F.lit("delta"))
    )
    counts = line_counts.unionByName(delta_counts)
    joined = manifest.join(
        counts, (manifest["file_name"] == counts["file_name"]) & (manifest["kind"] == counts["_kind"]), "left"
    )
    actual = F.when(F.col("kind").isin("lines", "delta"), F.coalesce(F.col("_n"), F.lit(0))).cast("bigint")
    return joined.select(
        "file_id",
        manifest["file_name"],
        "declared_rows",
        actual.alias("actual_rows"),
        (F.col("declared_rows") == actual).alias("matches"),
    )


def late_rows(deltas: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per change file: all rows and rows extracted before the month the file stands for."""
    months = manifest.groupBy("file_name").agg(
        F.min(F.to_date("extract_date").cast("timestamp_ntz")).alias("_month_start")
    )
    per_instant = deltas.groupBy("extract_file", "extracted_at").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_instant.join(months, per_instant["extract_file"] == months["file_name"], "left")
    late = F.when(F.col("_month_start").isNotNull(), F.when(F.col("extracted_at") < F.col("_month_start"), F.col("_n")).otherwise(0))
    return joined.groupBy("extract_file").agg(
        F.sum("_n").cast("bigint").alias("total_rows"), F.sum(late).cast("bigint").alias("late_rows")
    )


# Gate of every manifest row.
HEALTH_GATE_SQL = """
SELECT m.file_id, m.file_name, m.kind,
       (CASE WHEN m.status IS DISTINCT FROM 'HEALTHY' THEN 'status'
             WHEN m.kind = 'lines' AND NOT EXISTS (SELECT 1 FROM trademark_lines l WHERE l.file_name = m.file_name)
               THEN 'absent'
             WHEN m.kind = 'delta' AND NOT EXISTS (SELECT 1 FROM trademark_deltas d WHERE d.extract_file = m.file_name)
               THEN 'absent' END) IS NULL AS accepted,
       CASE WHEN m.status IS DISTINCT FROM 'HEALTHY' THEN 'status'
            WHEN m.kind = 'lines' AND NOT EXISTS (SELECT 1 FROM trademark_lines l WHERE l.file_name = m.file_name)
              THEN 'absent'
            WHEN m.kind = 'delta' AND NOT EXISTS (SELECT 1 FROM trademark_deltas d WHERE d.extract_file = m.file_name)
              THEN 'absent' END AS reason
FROM extract_manifest m
"""

# Declared and actual record counts of every manifest row.
COUNT_CHECK_SQL = """
SELECT m.file_id, m.file_name, m.declared_rows, a.actual_rows, m.declared_rows = a.actual_rows AS matches
FROM extract_manifest m,
LATERAL (SELECT CASE m.kind
           WHEN 'lines' THEN (SELECT count(*) FROM trademark_lines l WHERE l.file_name = m.file_name AND l.line_no > 1)
           WHEN 'delta' THEN (SELECT count(*) FROM trademark_deltas d WHERE d.extract_file = m.file_name)
         END::BIGINT AS actual_rows) a
"""

# Late change rows per extract file.
LATE_ROWS_SQL = """
SELECT d.extract_file, count(*) AS total_rows,
       CASE WHEN max(m.month_start) IS NULL THEN NULL
            ELSE count(*) FILTER (WHERE d.extracted_at < m.month_start) END AS late_rows
FROM trademark_deltas d
LEFT JOIN (SELECT file_name, min(CAST(extract_date AS DATE))::TIMESTAMP AS month_start
           FROM extract_manifest GROUP BY 1) m ON d.extract_file = m.file_name
GROUP BY d.extract_file
"""
