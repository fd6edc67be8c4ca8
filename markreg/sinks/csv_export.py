"""The register published as CSV extract files per holder country.

An export is a folder with two parts: `files`, the CSV files, each with a
header line and records of one country, and `manifest`, which lists every file
with its records, bytes and SHA-256 checksum.  The manifest is written last and only if the
files hold as many records as were sent to them, so an export without one is
unfinished, and the reader refuses it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from markreg.functions.columns import empty_as_null
from markreg.layout import COUNTRY_KEY, REGISTER_COLUMNS, register_schema
from markreg.session import is_folder
from markreg.sinks.tables import balanced_by, folder_value

# Most records of a file; loaders read a file in one piece.
FILE_RECORDS = 100_000
# Quotes only where needed, doubled inside values; NULL and '' are empty fields; spaces stay.
CSV_FORMAT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
FOLDER = "holder_country"


def _read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Records of CSV files whose values may hold line breaks; values empty in the file are NULL."""
    reader = spark.read.schema(register_schema()).options(**CSV_FORMAT, multiLine=True, recursiveFileLookup=True)
    return reader.csv(f"{folder}/files")


def export_csv(
    spark: SparkSession, df: DataFrame, folder: str, key: str = COUNTRY_KEY, file_records: int = FILE_RECORDS
) -> DataFrame:
    """Write the register columns of `df` as CSV files into the new `folder`; returns the manifest.

    Per file: `name` (below `files`), its value of `key` (NULL for empty),
    `records`, `bytes` and `checksum`.  A country with many records gets
    many files, written by several tasks.
    """
    written = Observation()
    rows = balanced_by(df.select(*REGISTER_COLUMNS, folder_value(empty_as_null(key)).alias(FOLDER)), FOLDER)
    # Counted behind the last shuffle, where a task that runs twice counts once.
    rows = rows.observe(written, F.count(F.lit(1)).alias("records"))
    writer = rows.write.mode("errorifexists").partitionBy(FOLDER).options(**CSV_FORMAT)
    writer.option("maxRecordsPerFile", file_records).csv(f"{folder}/files")

    path = F.col("_metadata.file_path").alias("path")
    stored = _read_files(spark, folder).select(path, key).groupBy("path").agg(
        F.min(key).alias(key), F.count(F.lit(1)).alias("records")
    )
    contents = spark.read.format("binaryFile").options(recursiveFileLookup=True, pathGlobFilter="*.csv")
    sums = contents.load(f"{folder}/files").select(
        path, F.col("length").alias("bytes"), F.sha2("content", 256).alias("checksum")
    )
    name = F.substring_index("path", "/files/", -1).alias("name")
    manifest = stored.join(sums, "path").select(name, key, "records", "bytes", "checksum")
    manifest.write.mode("errorifexists").parquet(f"{folder}/manifest_draft")
    draft = spark.read.parquet(f"{folder}/manifest_draft")
    found = draft.agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]
    if found != written.get["records"]:
        raise RuntimeError(f"{folder} holds {found} of {written.get['records']} records")
    draft.coalesce(1).write.mode("errorifexists").options(**CSV_FORMAT).csv(f"{folder}/manifest")
    return draft


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """The register rows of a finished export, NULL for empty values."""
    if not is_folder(spark, f"{folder}/manifest"):
        raise ValueError(f"{folder} holds no finished export")
    return _read_files(spark, folder)


def csv_record(columns: tuple[str, ...] = REGISTER_COLUMNS) -> Column:
    """The text of a row's record in an export."""
    quoted = [F.concat(F.lit('"'), F.replace(F.col(c), F.lit('"'), F.lit('""')), F.lit('"')) for c in columns]
    fields = [F.when(F.col(c).rlike('[,"\n\r]'), q).otherwise(F.coalesce(c, F.lit(""))) for c, q in zip(columns, quoted)]
    return F.concat_ws(",", *fields)


# Country and record text of every register row.
CSV_RECORDS_SQL = f"""
SELECT nullif({COUNTRY_KEY}, '') AS {COUNTRY_KEY}, concat({", ',', ".join(
    f'''CASE WHEN regexp_matches("{c}", '[,"\\n\\r]') THEN '"' || replace("{c}", '"', '""') || '"' ELSE "{c}" END'''
    for c in REGISTER_COLUMNS
)}) AS record
FROM trademarks
"""
