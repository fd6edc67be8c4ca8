"""Loads over the supplied tables: what is read back after each write."""

from __future__ import annotations

from collections import Counter

from markreg import jobs
from markreg.layout import COUNTRY_KEY, REGISTER_COLUMNS, TARGET_COLUMNS
from tests import brute
from tests.conftest import spark_rows


def _snapshot(folder):
    return [brute.register_tuple(r) for r in brute.rows(folder, "trademarks")]


def test_write_table_appends_on_every_run(spark, folder):
    want = Counter({row: 2 * n for row, n in Counter(_snapshot(folder)).items()})
    assert Counter(spark_rows(jobs.write_table(spark, folder))) == want


def test_write_partitioned_moves_key_last_and_empty_to_null(spark, folder):
    want = Counter(brute.key_last(r) for r in _snapshot(folder))
    df = jobs.write_partitioned(spark, folder)
    assert df.columns == list(TARGET_COLUMNS)
    assert Counter(spark_rows(df)) == want


def test_write_folder_reads_back_as_text(spark, folder):
    want = Counter(brute.key_last(r) for r in _snapshot(folder))
    df = jobs.write_folder(spark, folder)
    assert all(t == "string" for _, t in df.dtypes)
    assert Counter(spark_rows(df)) == want


def test_read_country_partition(spark, folder):
    i = REGISTER_COLUMNS.index(COUNTRY_KEY)
    want = Counter(brute.key_last(r) for r in _snapshot(folder) if r[i] == "RU")
    df = jobs.read_country_partition(spark, folder)
    assert Counter(spark_rows(df)) == want
    assert "PartitionFilters: [isnotnull(right_holder_country_code" in df._jdf.queryExecution().executedPlan().toString()


def test_overwrite_partitions_replaces_only_receiving_keys(spark, folder):
    i = REGISTER_COLUMNS.index(COUNTRY_KEY)
    deltas = [brute.register_tuple(r) for r in brute.rows(folder, "trademark_deltas")]
    receiving = {r[i] or None for r in deltas}
    kept = [r for r in _snapshot(folder) if (r[i] or None) not in receiving]
    want = Counter(brute.key_last(r) for r in kept + deltas)
    assert Counter(spark_rows(jobs.overwrite_partitions(spark, folder))) == want


def test_insert_limited_takes_rows_of_the_snapshot(spark, folder):
    snap = Counter(brute.key_last(r) for r in _snapshot(folder))
    got = Counter(spark_rows(jobs.insert_limited(spark, folder)))
    assert sum(got.values()) == min(1000, sum(snap.values()))
    assert all(snap[row] >= n for row, n in got.items())


def test_create_table_keeps_first_definition(spark, folder):
    got = spark_rows(jobs.create_table(spark, folder))
    assert got == [
        (1, "registration_number", False),
        (2, "registration_date", False),
        (3, "right_holder_name", False),
        (4, COUNTRY_KEY, True),
    ]


def test_reset_database_leaves_one_load(spark, folder):
    assert Counter(spark_rows(jobs.reset_database(spark, folder))) == Counter(_snapshot(folder))


def test_staging_and_catalog_reads(spark, folder):
    snap = Counter(_snapshot(folder))
    assert Counter(spark_rows(jobs.staged_view(spark, folder))) == snap
    assert Counter(spark_rows(jobs.table_scan(spark, folder))) == snap
    lines = brute.rows(folder, "trademark_lines")
    staged = jobs.load_staging(spark, folder)
    assert staged.columns[:2] == ["file_name", "line_no"]
    origins = [(r["file_name"], r["line_no"]) for r in lines if r["line_no"] != 1]
    want = Counter((*origin, *row) for origin, row in zip(origins, brute.delimited_rows(lines), strict=True))
    assert Counter(map(tuple, staged.collect())) == want


def test_reconcile_counts_balances(spark, folder):
    got = spark_rows(jobs.reconcile_counts(spark, folder))
    want = Counter(r[REGISTER_COLUMNS.index(COUNTRY_KEY)] or None for r in _snapshot(folder))
    assert {(k, s, t, d) for k, s, t, d in got} == {(k, n, n, 0) for k, n in want.items()}


def test_stage_and_insert_loads_staged_rows(spark, folder):
    staged = Counter(brute.key_last(r) for r in brute.delimited_rows(brute.rows(folder, "trademark_lines")))
    got = Counter(spark_rows(jobs.stage_and_insert(spark, folder)))
    assert sum(got.values()) == min(1000, sum(staged.values()))
    assert all(staged[row] >= n for row, n in got.items())


def test_publish_and_flow_load_every_record(spark, folder):
    want = Counter(brute.key_last(r) for r in brute.csv_register_rows(brute.rows(folder, "trademark_lines")))
    assert Counter(spark_rows(jobs.csv_publish_two_tables(spark, folder))) == want
    assert Counter(spark_rows(jobs.etl_flow(spark, folder))) == want


def test_loads_count_rows_while_staging(spark, folder):
    from markreg.plans import loads
    from markreg.sources.csv_records import read_csv_lines

    lines = spark.read.parquet(f"{folder}/trademark_lines.parquet")
    records = brute.csv_register_rows(brute.rows(folder, "trademark_lines"))
    present = sum(bool(r[REGISTER_COLUMNS.index(COUNTRY_KEY)]) for r in records)
    for some, want in ((lines, (len(records), present)), (lines.limit(0), (0, 0))):
        _, db = jobs.workspace(spark, "counted_load")
        report = loads.publish_two_tables(spark, read_csv_lines(some), f"{db}.plain", f"{db}.by_country")
        assert (report.rows_read, report.present_rows) == want
        assert spark.table(f"{db}.plain").count() == want[0]
        assert loads.etl_flow(spark, some, f"{db}.flow", f"{db}.flow_staging").rows_read == want[0]


def test_incremental_load_takes_healthy_files_once(spark, folder):
    lines = brute.rows(folder, "trademark_lines")
    present = {r["file_name"] for r in lines}
    healthy = {
        m["file_name"]
        for m in brute.rows(folder, "extract_manifest")
        if m["kind"] == "lines" and m["status"] == "HEALTHY" and m["file_name"] in present
    }
    chosen = [r for r in lines if r["file_name"] in healthy]
    want = Counter(
        tuple(v if v != "" else None for v in [*(rec + [None] * 58)[:58], name])
        for name, rec in brute.csv_records(chosen)
    )
    assert Counter(spark_rows(jobs.incremental_extract_load(spark, folder))) == want


def test_register_upsert_keeps_latest_version(spark, folder):
    deltas = brute.rows(folder, "trademark_deltas")
    latest = brute.latest_per_number(deltas)
    candidates = {}
    for r in deltas:
        if r["extracted_at"] == latest[r["registration_number"]]:
            candidates.setdefault(r["registration_number"], set()).add(brute.register_tuple(r) + ("delta", r["extracted_at"]))
    for r in brute.rows(folder, "trademarks"):
        if r["registration_number"] not in latest:
            candidates.setdefault(r["registration_number"], set()).add(brute.register_tuple(r) + ("snapshot", None))
    got = spark_rows(jobs.register_upsert(spark, folder))
    assert len(got) == len(candidates)
    assert all(row in candidates[row[0]] for row in got)


def test_partition_file_report_matches_the_files(spark, folder):
    import os
    from urllib.parse import unquote

    from markreg.operators.distribution import partition_file_report
    from markreg.session import run_dir, run_name
    from markreg.sinks import catalog, tables

    got = spark_rows(jobs.partition_file_report(spark, folder))
    changes = [brute.register_tuple(r) for r in brute.rows(folder, "trademark_deltas")]
    snap = Counter(brute.key_last(r)[-1] for r in _snapshot(folder) + changes)
    assert {(k, n) for k, _, _, n in got} == set(snap.items())

    location = run_dir(spark, "file_report_test").removeprefix("file:")
    db = run_name("file_report_test")
    catalog.create_database(spark, db, location)
    tables.append_partitioned(spark.read.parquet(f"{folder}/trademarks.parquet"), f"{db}.t")
    on_disk = {}
    for entry in os.scandir(f"{location}/t"):
        if entry.is_dir() and entry.name.startswith(f"{COUNTRY_KEY}="):
            value = unquote(entry.name.split("=", 1)[1])
            value = None if value == "__HIVE_DEFAULT_PARTITION__" else value
            sizes = [f.stat().st_size for f in os.scandir(entry.path) if f.name.endswith(".parquet")]
            on_disk[value] = (len(sizes), sum(sizes))
    report = {k: (f, b) for k, f, b, _ in spark_rows(partition_file_report(spark.table(f"{db}.t")))}
    assert report == on_disk
