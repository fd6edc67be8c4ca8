"""Runnable jobs over a folder of register tables, one per report or load.

Each job takes a session and the folder holding the parquet tables
(`trademarks`, `trademark_lines`, `trademark_deltas`, `extract_manifest`,
`country_codes`) and returns a DataFrame: the report itself, or, for a
load, the loaded table read back.  Loads write into a fresh database whose
files live in a new folder under the session's shared checkpoint folder,
so runs never collide and nothing is written to a machine-local folder on a
cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markreg.functions.columns import bounded_text
from markreg.layout import COUNTRY_KEY, PREVIEW_COLUMNS, REGISTER_COLUMNS, TEXT_BOUND
from markreg.operators import changes as change_ops
from markreg.operators import counts, countries, distribution, duplicates, filters, holders, manifest
from markreg.operators import preview as previews
from markreg.operators import profiles, related, samples, typed, validation
from markreg.operators.holder_groups import holder_groups as groups_of_holders
from markreg.operators.joins import small_side
from markreg.plans import changes as change_plans
from markreg.plans import country_counts, loads, monthly
from markreg.plans import frequent_holders as holder_summaries
from markreg.plans import reconcile
from markreg.plans import register as registers
from markreg.session import is_folder, run_dir, run_name
from markreg.sinks import bucketed, catalog, clustered, csv_export as exports, tables
from markreg.sources import headers
from markreg.sources.csv_records import read_csv_lines
from markreg.sources.delimited import read_delimited_lines
from markreg.sources.tables import read_table, table_path
from markreg.streaming import changes as streams

# Country code whose partition the partition read returns.
PARTITION_PROBE = "RU"
# Bytes of the files that one batch of a stream takes together; each batch has fixed costs, however small.
STREAM_BATCH = 256 << 20
# Country codes whose presence the existence check tests.
EXISTS_PROBES = ("RU", "ru", "XX", "ZZ", "")
# Extract date of the files the named-file scan reads.
NAMED_FILES_DATE = "2024-12-01"
# Period of the expiry report, both days included.
EXPIRY_PERIOD = ("2025-01-01", "2025-12-31")
# Instants that the snapshot and the next one stand for.
AUDIT_PERIOD = ("2024-11-01", "2024-12-01")
# First and last month of the frequent holders' report.
SUMMARY_MONTHS = ("2024-12", "2025-02")
# Registrations per country that are drawn for review.
REVIEWED_PER_COUNTRY = 10
# Registration period of the lookup of the largest holder, both days included.
LOOKUP_PERIOD = ("2010-01-01", "2019-12-31")
# Rows the limited insert loads.
INSERT_LIMIT = 1000


def _trademarks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trademarks")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trademark_lines")


def _deltas(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trademark_deltas")


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "extract_manifest")


def _country_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "country_codes")


def workspace(spark: SparkSession, job: str) -> tuple[str, str]:
    """A new database for one run of `job`, stored in a new shared folder: (folder, database)."""
    folder = run_dir(spark, job)
    database = run_name(job)
    catalog.create_database(spark, database, f"{folder}/db")
    return folder, database


# --- reading -----------------------------------------------------------------


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All extract files read as CSV with a header: 58 text columns, one row per record."""
    return read_csv_lines(_lines(spark, folder))


def csv_scan_files(spark: SparkSession, folder: str) -> DataFrame:
    """The extract files of one extract date, named by the manifest, read as one CSV relation.

    The named files select the lines by a semi-join, broadcast only when the
    list is of checked size, so the list never passes through the driver.
    """
    names = (
        _manifest(spark, folder)
        .filter((F.col("kind") == "lines") & (F.col("extract_date") == NAMED_FILES_DATE))
        .select("file_name")
    )
    chosen = _lines(spark, folder).join(small_side(names), "file_name", "left_semi")
    return read_csv_lines(chosen, keep_file_name=True)


def delimited_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Extract lines read by the declared positional layout, unquoted, bounded to 1000 characters."""
    return read_delimited_lines(_lines(spark, folder))


def load_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Every extract file loaded into a named staging table by the declared layout."""
    _, db = workspace(spark, "load_staging")
    staging = f"{db}.register_staging"
    read_delimited_lines(_lines(spark, folder), keep_origin=True).write.format("parquet").saveAsTable(staging)
    return spark.table(staging)


def staged_view(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot staged under a session name, read back through it; the name is dropped after."""
    name = run_name("register_staged")
    _trademarks(spark, folder).createOrReplaceTempView(name)
    try:
        return spark.table(name).select(*REGISTER_COLUMNS)
    finally:
        spark.catalog.dropTempView(name)


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot registered as a catalog table and scanned by name."""
    _, db = workspace(spark, "table_scan")
    return catalog.register_path_table(spark, f"{db}.trademarks", table_path(folder, "trademarks")).select(
        *REGISTER_COLUMNS
    )


def header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Header line of every extract file checked against the register column names."""
    return validation.header_check(_lines(spark, folder))


def table_name_clean(spark: SparkSession, folder: str) -> DataFrame:
    """A valid table name for every published extract file."""
    return _manifest(spark, folder).select(
        "file_id", "file_name", catalog.clean_table_name("file_name").alias("table_name")
    )


def param_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rows matching a value, with table, column and value passed as named parameters."""
    view = run_name("trademarks")
    _trademarks(spark, folder).createOrReplaceTempView(view)
    try:
        return spark.sql(
            "SELECT count(*) AS matched FROM IDENTIFIER(:table) WHERE IDENTIFIER(:column) = :value",
            args={"table": view, "column": COUNTRY_KEY, "value": PARTITION_PROBE},
        )
    finally:
        spark.catalog.dropTempView(view)


# Rows whose country code is exactly the probe value.
PARAM_QUERY_SQL = "SELECT count(*) AS matched FROM trademarks WHERE right_holder_country_code = 'RU'"


def exists_check(spark: SparkSession, folder: str) -> DataFrame:
    """For each probe code: does any snapshot row carry exactly that code."""
    probes = spark.createDataFrame([(p,) for p in EXISTS_PROBES], "probe string")
    hits = (
        _trademarks(spark, folder)
        .select(F.col(COUNTRY_KEY).alias("probe"))
        .filter(F.col("probe").isin(list(EXISTS_PROBES)))
        .distinct()
        .withColumn("found", F.lit(True))
    )
    return probes.join(hits, "probe", "left").select("probe", F.coalesce("found", F.lit(False)).alias("found"))


# Whether any snapshot row carries each probe code.
EXISTS_CHECK_SQL = (
    "SELECT p.probe, EXISTS (SELECT 1 FROM trademarks t WHERE t.right_holder_country_code = p.probe) AS found "
    "FROM (VALUES ('RU'), ('ru'), ('XX'), ('ZZ'), ('')) p(probe)"
)


# --- writing -----------------------------------------------------------------


def write_table(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot appended twice to a plain table created by the first append."""
    _, db = workspace(spark, "write_table")
    table = f"{db}.register"
    for _ in range(2):
        tables.append_table(_trademarks(spark, folder), table)
    return spark.table(table)


def write_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot appended to a table partitioned by holder country code."""
    _, db = workspace(spark, "write_partitioned")
    table = f"{db}.register_by_country"
    tables.append_partitioned(_trademarks(spark, folder), table)
    return tables.read_partitioned(spark, table)


def overwrite_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot loaded by country, then the partitions receiving change rows replaced by them, twice."""
    _, db = workspace(spark, "overwrite_partitions")
    table = f"{db}.register_by_country"
    tables.append_partitioned(_trademarks(spark, folder), table)
    changes = _deltas(spark, folder).select(*REGISTER_COLUMNS)
    for _ in range(2):
        tables.replace_partitions(spark, changes, table)
    return tables.read_partitioned(spark, table)


def create_table(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of a partitioned table after two create-if-absent statements and an insert."""
    _, db = workspace(spark, "create_table")
    table = f"{db}.register"
    catalog.create_text_table(
        spark, table, ("registration_number", "registration_date", "right_holder_name"), overflow=False
    )
    catalog.create_text_table(spark, table, REGISTER_COLUMNS, overflow=False)
    columns = spark.table(table).columns
    tables.balanced_by(_trademarks(spark, folder).select(*columns)).write.insertInto(table)
    return catalog.table_columns(spark, table)


def reset_database(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot loaded into a database reset before each of two loads."""
    run_folder, db = workspace(spark, "reset_database")
    table = f"{db}.register"
    for _ in range(2):
        catalog.reset_database(spark, db, f"{run_folder}/db")
        tables.append_table(_trademarks(spark, folder), table)
    return spark.table(table)


def insert_limited(spark: SparkSession, folder: str) -> DataFrame:
    """At most 1000 snapshot rows loaded into a partitioned table by partition replacement."""
    _, db = workspace(spark, "insert_limited")
    table = f"{db}.register_by_country"
    catalog.create_text_table(spark, table, REGISTER_COLUMNS)
    tables.insert_limited(spark, _trademarks(spark, folder), table, INSERT_LIMIT)
    return tables.read_partitioned(spark, table)


def write_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot written to a folder with one subfolder per country and read back as text."""
    run_folder, _ = workspace(spark, "write_folder")
    out = f"{run_folder}/register_by_country"
    tables.write_folder(_trademarks(spark, folder), out)
    return tables.read_folder(spark, out)


def read_country_partition(spark: SparkSession, folder: str) -> DataFrame:
    """One country's partition of the country-partitioned register; only that folder is read."""
    _, db = workspace(spark, "read_country_partition")
    table = f"{db}.register_by_country"
    tables.append_partitioned(_trademarks(spark, folder), table)
    return tables.read_partition(spark, table, PARTITION_PROBE)


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot published as CSV files per country: each file's country and each record's text, read back."""
    run, _ = workspace(spark, "csv_export")
    exports.export_csv(spark, _trademarks(spark, folder), f"{run}/export")
    return exports.read_export(spark, f"{run}/export").select(COUNTRY_KEY, exports.csv_record().alias("record"))


def register_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The registrations of the holder with the most rows in one period, from a table laid out for such lookups."""
    _, db = workspace(spark, "register_lookup")
    register = _trademarks(spark, folder)
    clustered.write_clustered(spark, register, f"{db}.register")
    largest = holders.largest_holder(register)
    return clustered.look_up(spark, f"{db}.register", largest, *LOOKUP_PERIOD).rows.select(*PREVIEW_COLUMNS)


def expiry_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations whose protection ends on another day in the next snapshot, from their dates stored by number."""
    _, db = workspace(spark, "expiry_moves")
    dates = ("registration_number", "expiration_date")
    snapshots = {name: read_table(spark, folder, name).select(*dates) for name in ("trademarks", "trademarks_next")}
    buckets = bucketed.fitting_buckets(max(snapshot.count() for snapshot in snapshots.values()))
    for name, snapshot in snapshots.items():
        bucketed.write_bucketed(snapshot, f"{db}.{name}", buckets)
    return holders.expiry_moves(*(spark.table(f"{db}.{name}") for name in snapshots))


# --- whole loads -------------------------------------------------------------


def stage_and_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Delimited staging of the extract lines, then at most 1000 rows into a country-partitioned table."""
    _, db = workspace(spark, "stage_and_insert")
    target = f"{db}.register_by_country"
    loads.stage_and_insert(spark, _lines(spark, folder), target, f"{db}.register_staging", INSERT_LIMIT)
    return tables.read_partitioned(spark, target)


def csv_publish_two_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Extract files published as a plain and a country-partitioned table; the latter read back."""
    _, db = workspace(spark, "csv_publish_two_tables")
    partitioned = f"{db}.register_by_country"
    loads.publish_two_tables(spark, read_csv_lines(_lines(spark, folder)), f"{db}.register", partitioned)
    return tables.read_partitioned(spark, partitioned)


def etl_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Extract, transform and load of the extract files; the loaded table read back."""
    _, db = workspace(spark, "etl_flow")
    table = f"{db}.register_by_country"
    loads.etl_flow(spark, _lines(spark, folder), table, f"{db}.register_extract")
    return tables.read_partitioned(spark, table)


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per-country counts of the extract files read as CSV against the same files read delimited."""
    lines = _lines(spark, folder)
    return reconcile.reconcile_counts(read_csv_lines(lines), read_delimited_lines(lines, width=None))


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-country counts of the snapshot against the partitioned table loaded from it."""
    _, db = workspace(spark, "reconcile_counts")
    table = f"{db}.register_by_country"
    tables.append_partitioned(_trademarks(spark, folder), table)
    return reconcile.reconcile_counts(_trademarks(spark, folder), tables.read_partitioned(spark, table))


def content_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per-country differences in content between the snapshot and the next one, each a named table."""
    _, db = workspace(spark, "content_reconciliation")
    names = {name: f"{db}.{name}" for name in ("trademarks", "trademarks_next")}
    for name, table in names.items():
        catalog.register_path_table(spark, table, table_path(folder, name))
    return reconcile.reconcile_contents(spark, *names.values(), f"{db}.differing_rows")


def load_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """The extract files whose header fits the register, loaded by the names in it."""
    _, db = workspace(spark, "load_by_header")
    headers.load_by_header(spark, _lines(spark, folder), f"{db}.register", f"{db}.refused_files")
    return spark.table(f"{db}.register")


def incremental_extract_load(spark: SparkSession, folder: str) -> DataFrame:
    """Healthy extract files loaded once each, over repeated runs, with a ledger of loaded files."""
    _, db = workspace(spark, "incremental_extract_load")
    table, ledger = f"{db}.register_staging", f"{db}.loaded_files"
    lines = _lines(spark, folder)
    gate = manifest.health_gate(_manifest(spark, folder), lines, _deltas(spark, folder))
    candidates = manifest.accepted_files(gate, "lines")
    while loads.incremental_load(spark, candidates, lines, table, ledger):
        pass
    return spark.table(table).select(*REGISTER_COLUMNS, "file_name")


def register_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot stored as the current register, the change extracts merged into it twice, read back."""
    _, db = workspace(spark, "register_upsert")
    table = f"{db}.register_current"
    registers.create_register(spark, _trademarks(spark, folder), table)
    for _ in range(2):
        registers.upsert_register(spark, _deltas(spark, folder), table)
    return registers.read_register(spark, table)


def delta_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows that fail validation, from the quarantine table of a validated merge."""
    _, db = workspace(spark, "delta_validate")
    quarantine = f"{db}.delta_quarantine"
    passing = change_plans.validate_deltas(
        spark, _deltas(spark, folder), _country_codes(spark, folder), quarantine
    )
    table = f"{db}.register_current"
    registers.create_register(spark, _trademarks(spark, folder), table)
    registers.upsert_register(spark, passing, table)
    return spark.table(quarantine).select("registration_number", "extract_file", "extracted_at", "reason")


def line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed records of the extract files, from the quarantine table of a checked load."""
    _, db = workspace(spark, "line_quarantine")
    quarantine = f"{db}.line_quarantine"
    good = change_plans.quarantine_lines(spark, _lines(spark, folder), quarantine)
    tables.append_partitioned(good, f"{db}.register_by_country")
    return spark.table(quarantine).select("file_name", "line_no", "n_fields", "reason")


def shifted_record_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Records with too many fields: loaded if joining the holder name's parts puts them right, else quarantined."""
    _, db = workspace(spark, "shifted_record_repair")
    marked = change_plans.load_repaired(
        spark, _lines(spark, folder), _country_codes(spark, folder), f"{db}.register_by_country", f"{db}.line_quarantine"
    )
    shown = [
        F.when(F.col("repaired") | F.lit(c == REGISTER_COLUMNS[0]), F.get("fields", F.lit(REGISTER_COLUMNS.index(c)))).alias(c)
        for c in ("registration_number", "right_holder_name", COUNTRY_KEY)
    ]
    return marked.select("file_name", "line_no", "repaired", *shown)


def withdraw_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """The fate of each registration when the unhealthy change files are taken out of the merged register."""
    _, db = workspace(spark, "withdraw_extracts")
    table = f"{db}.register_current"
    registers.create_register(spark, _trademarks(spark, folder), table)
    registers.upsert_register(spark, _deltas(spark, folder), table)
    return registers.withdraw_extracts(spark, manifest.unhealthy_files(_manifest(spark, folder)), table)


def rebase_register(spark: SparkSession, folder: str) -> DataFrame:
    """The merged register moved onto the next full snapshot, with later changes kept, as it is published."""
    _, db = workspace(spark, "rebase_register")
    table = f"{db}.register_current"
    registers.create_register(spark, _trademarks(spark, folder), table)
    registers.upsert_register(spark, _deltas(spark, folder), table)
    left = registers.rebase_register(spark, read_table(spark, folder, "trademarks_next"), AUDIT_PERIOD[1], table)
    tables.append_table(left, f"{db}.left_register")
    monthly.publish_register(spark, table, f"{db}.register")
    return spark.table(f"{db}.register")


def monthly_register_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """The register after all months of healthy change files, published by holder country and read by its name."""
    _, db = workspace(spark, "monthly_register_cycle")
    table = f"{db}.register_current"
    registers.create_register(spark, _trademarks(spark, folder), table)
    monthly.apply_months(spark, _deltas(spark, folder), _manifest(spark, folder), _country_codes(spark, folder), table)
    monthly.publish_register(spark, table, f"{db}.register")
    return spark.table(f"{db}.register")


def country_counts_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations per holder country after each change file, carried on from file to file."""
    _, db = workspace(spark, "country_counts_upkeep")
    name, deltas = f"{db}.country_counts", _deltas(spark, folder)
    country_counts.start_counts(spark, _trademarks(spark, folder), name)
    files = [file for (file,) in deltas.select("extract_file").distinct().collect()]
    country_counts.count_files(spark, deltas, files, name)
    return country_counts.counts_per_file(spark, name)


def frequent_holders(spark: SparkSession, folder: str) -> DataFrame:
    """The holders with the most change rows over three months, from a summary kept per change file."""
    _, db = workspace(spark, "frequent_holders")
    holder_summaries.summarize_files(spark, _deltas(spark, folder), f"{db}.holder_summaries")
    return holder_summaries.frequent_holders(spark, f"{db}.holder_summaries", _manifest(spark, folder), *SUMMARY_MONTHS)


# --- streams -----------------------------------------------------------------


def _change_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The change rows as a file stream, whether the table is one file or a folder of files."""
    path = table_path(folder, "trademark_deltas")
    reader = spark.readStream.schema(_deltas(spark, folder).schema).option("maxBytesPerTrigger", STREAM_BATCH)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", "trademark_deltas.parquet").parquet(folder)


def _run_twice(spark: SparkSession, aggregate_of, folder: str, job: str) -> str:
    run_folder = run_dir(spark, job)
    log_dir, checkpoint = f"{run_folder}/updates", f"{run_folder}/checkpoint"
    for _ in range(2):
        streams.start_update_log(aggregate_of(_change_stream(spark, folder)), log_dir, checkpoint).awaitTermination()
    return log_dir


def delta_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version per registration number from the change extracts read as a stream, restarted once."""
    return streams.current_latest_versions(spark, _run_twice(spark, streams.latest_versions, folder, "delta_stream"))


def delta_stream_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows and distinct registrations per extraction month, from a stream restarted once."""
    return streams.current_monthly_counts(spark, _run_twice(spark, streams.monthly_counts, folder, "monthly_stream"))


# --- reports over the snapshot -----------------------------------------------


def country_review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Ten registrations per holder country to review by hand, the same ones on every run."""
    return samples.sample_per_country(_trademarks(spark, folder), REVIEWED_PER_COUNTRY)


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations of the next snapshot that refer to registrations it no longer holds."""
    return related.dangling_references(read_table(spark, folder, "trademarks_next"), _trademarks(spark, folder))


def project_for_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot row with the country code moved last, as a positional insert needs it."""
    return tables.in_target_order(_trademarks(spark, folder))


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The four preview columns of every snapshot row: number, date, holder name, country code."""
    return previews.project_columns(_trademarks(spark, folder))


def varchar_truncate(spark: SparkSession, folder: str) -> DataFrame:
    """Every register value cut to its first 1000 characters."""
    return _trademarks(spark, folder).select(*[bounded_text(c, TEXT_BOUND).alias(c) for c in REGISTER_COLUMNS])


def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows whose country code is not NULL (empty and blank codes kept)."""
    return filters.keep_not_null(_trademarks(spark, folder))


def filter_nonempty(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows whose country code is not '' (NULL rows drop too: a NULL comparison is not true)."""
    return filters.keep_nonempty(_trademarks(spark, folder))


def filter_present(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows whose country code is neither NULL nor ''."""
    return filters.keep_present(_trademarks(spark, folder))


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of snapshot rows, repeats counted."""
    return counts.row_count(_trademarks(spark, folder))


def filtered_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of snapshot rows with a present country code."""
    return counts.present_count(_trademarks(spark, folder))


def group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows per exact country code, NULL and '' as groups of their own."""
    return counts.count_per_key(_trademarks(spark, folder))


def sort_desc(spark: SparkSession, folder: str) -> DataFrame:
    """Present country codes from most to fewest rows, numbered by position."""
    return counts.sorted_counts(spark, _trademarks(spark, folder))


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The five present country codes with the most snapshot rows."""
    return counts.top_keys(_trademarks(spark, folder), 5)


def limit_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Ten snapshot rows, four columns, values at full length."""
    return previews.preview(_trademarks(spark, folder), 10)


def repartition_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per country code after hash redistribution by it, with the partitions holding each code."""
    return distribution.key_partition_report(distribution.repartition_by_key(_trademarks(spark, folder)))


def partition_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per physical partition of the snapshot as read."""
    return distribution.partition_profile(_trademarks(spark, folder))


def partition_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files, bytes and rows per country partition after the snapshot and the change rows were appended by country."""
    _, db = workspace(spark, "partition_file_report")
    table = f"{db}.register_by_country"
    tables.append_partitioned(_trademarks(spark, folder), table)
    tables.append_partitioned(_deltas(spark, folder).select(*REGISTER_COLUMNS), table)
    return distribution.partition_file_report(spark.table(table))


def partition_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rows each country partition of a partitioned load would receive."""
    return distribution.partition_skew_report(_trademarks(spark, folder))


def country_code_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw country code with its normalised form, its status against the country list and its rows."""
    return countries.country_code_status(_trademarks(spark, folder), _country_codes(spark, folder))


def counts_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and matched countries per world region of the holder country."""
    return countries.counts_by_region(_trademarks(spark, folder), _country_codes(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL, empty, blank and filled rows of every register column."""
    return profiles.null_profile(_trademarks(spark, folder))


def long_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """Values over the 1000-character bound, and the longest value, per register column."""
    return profiles.long_value_report(_trademarks(spark, folder))


def date_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """ISO, dotted, other and NULL values of every date column."""
    return profiles.date_format_profile(_trademarks(spark, folder))


def flag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """True, false, NULL and other values of every flag column."""
    return profiles.flag_profile(_trademarks(spark, folder))


def snapshot_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct snapshot rows with their copies and whether their number has conflicting versions."""
    return duplicates.snapshot_dedup(_trademarks(spark, folder))


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Registration numbers with several snapshot rows: all rows and distinct rows."""
    return duplicates.duplicate_report(_trademarks(spark, folder))


def holder_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Holder names grouped ignoring case and white space, with their spellings and rows."""
    return holders.holder_name_variants(_trademarks(spark, folder))


def top_holders(spark: SparkSession, folder: str) -> DataFrame:
    """The ten holders with the most distinct registrations."""
    return holders.top_holders(_trademarks(spark, folder), 10)


def holder_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Per holder: distinct registrations and first and last registration date."""
    return holders.holder_portfolio(_trademarks(spark, folder))


def holder_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per registration: its right holder's smallest number and how many registrations that holder has."""
    return groups_of_holders(spark, _trademarks(spark, folder))


def holder_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Tax ids that appear with more than one holder."""
    return holders.holder_id_conflicts(_trademarks(spark, folder))


def approx_distinct_holders_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct holders per valid country (HyperLogLog++, about 1% standard error)."""
    return holders.approx_distinct_holders(_trademarks(spark, folder), _country_codes(spark, folder))


def registrations_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct registrations per registration year, both date spellings accepted."""
    return holders.registrations_per_year(_trademarks(spark, folder))


def expiring_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations whose protection expires in 2025, with the earliest such date."""
    return holders.expiring_marks(_trademarks(spark, folder), *EXPIRY_PERIOD)


def related_registration_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (number, related number) pairs from the related-registrations lists."""
    return related.related_pairs(_trademarks(spark, folder))


def related_registration_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Families of registrations connected through their related registrations, transitively."""
    return related.related_groups(spark, related.related_pairs(_trademarks(spark, folder)))


def typed_register(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot's key and report fields as typed columns."""
    return typed.typed_register(_trademarks(spark, folder))


# --- manifest and change extracts --------------------------------------------


def manifest_health_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Each published file accepted or rejected, with the reason, before any load reads it."""
    return manifest.health_gate(_manifest(spark, folder), _lines(spark, folder), _deltas(spark, folder))


def manifest_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Declared against actual record counts of each published file."""
    return manifest.count_check(_manifest(spark, folder), _lines(spark, folder), _deltas(spark, folder))


def late_delta_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per change file: all rows and rows extracted before the month it stands for."""
    return manifest.late_rows(_deltas(spark, folder), _manifest(spark, folder))


def snapshot_delta_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Each number of the change extracts classified as new, changed or unchanged against the snapshot."""
    return change_ops.classify_changes(_trademarks(spark, folder), _deltas(spark, folder))


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations added, removed and changed between this month's snapshot and the next."""
    return change_ops.snapshot_differences(
        _trademarks(spark, folder), read_table(spark, folder, "trademarks_next")
    )


def change_extract_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between this month's snapshot and the next that the month's change rows do not explain."""
    following = read_table(spark, folder, "trademarks_next")
    return change_ops.unexplained_changes(_trademarks(spark, folder), following, _deltas(spark, folder), *AUDIT_PERIOD)


def holder_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations whose holder in the latest change differs from the snapshot holder."""
    return change_ops.holder_changes(_trademarks(spark, folder), _deltas(spark, folder))


def holder_country_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations whose holder country in the latest change differs from the snapshot country."""
    return change_ops.holder_country_moves(_trademarks(spark, folder), _deltas(spark, folder))


def register_history(spark: SparkSession, folder: str) -> DataFrame:
    """Version history of every registration with validity intervals."""
    instant = change_ops.snapshot_instant(_manifest(spark, folder))
    return change_ops.version_history(_trademarks(spark, folder), _deltas(spark, folder), instant)
