"""Each report against an independent SQL statement of what it returns, run by DuckDB."""

from __future__ import annotations

import pytest

from markreg import jobs
from markreg.operators import changes, counts, countries, duplicates, filters, holders, manifest, preview, related
from markreg.operators import samples, typed, validation
from markreg.operators.distribution import SKEW_REPORT_SQL
from markreg.plans.country_counts import COUNTS_PER_FILE_SQL
from markreg.plans.reconcile import CONTENT_DIFFERENCES_SQL
from markreg.plans.register import REBASED_NUMBERS_SQL, WITHDRAWN_NUMBERS_SQL
from markreg.sinks.catalog import TABLE_NAME_SQL
from markreg.sinks.clustered import LARGEST_HOLDER_SQL
from markreg.sinks.csv_export import CSV_RECORDS_SQL
from markreg.sources.delimited import DELIMITED_ROWS_SQL
from tests.conftest import as_bag, duck_rows, spark_rows

CASES = {
    "row_count": (jobs.row_count, counts.ROW_COUNT_SQL),
    "present_count": (jobs.filtered_count, counts.PRESENT_COUNT_SQL),
    "count_per_key": (jobs.group_count, counts.COUNT_PER_KEY_SQL),
    "top_keys": (jobs.top_k, counts.TOP_KEYS_SQL),
    "not_null_rows": (jobs.filter_not_null, filters.NOT_NULL_ROWS_SQL),
    "nonempty_rows": (jobs.filter_nonempty, filters.NONEMPTY_ROWS_SQL),
    "present_rows": (jobs.filter_present, filters.PRESENT_ROWS_SQL),
    "project_columns": (jobs.project_columns, preview.PROJECT_COLUMNS_SQL),
    "skew_report": (jobs.partition_skew_report, SKEW_REPORT_SQL),
    "country_code_status": (jobs.country_code_normalize, countries.COUNTRY_CODE_STATUS_SQL),
    "counts_by_region": (jobs.counts_by_region, countries.COUNTS_BY_REGION_SQL),
    "duplicate_report": (jobs.duplicate_report, duplicates.DUPLICATE_REPORT_SQL),
    "snapshot_dedup": (jobs.snapshot_dedup, duplicates.SNAPSHOT_DEDUP_SQL),
    "health_gate": (jobs.manifest_health_gate, manifest.HEALTH_GATE_SQL),
    "count_check": (jobs.manifest_count_check, manifest.COUNT_CHECK_SQL),
    "late_rows": (jobs.late_delta_rows, manifest.LATE_ROWS_SQL),
    "related_pairs": (jobs.related_registration_pairs, related.RELATED_PAIRS_SQL),
    "header_check": (jobs.header_check, validation.header_check_sql()),
    "delimited_rows": (jobs.delimited_scan, DELIMITED_ROWS_SQL),
    "target_order": (jobs.project_for_insert, preview.TARGET_ORDER_SQL),
    "bounded_text": (jobs.varchar_truncate, preview.BOUNDED_TEXT_SQL),
    "table_names": (jobs.table_name_clean, TABLE_NAME_SQL),
    "param_query": (jobs.param_query, jobs.PARAM_QUERY_SQL),
    "exists_check": (jobs.exists_check, jobs.EXISTS_CHECK_SQL),
    "registrations_per_year": (jobs.registrations_per_year, holders.REGISTRATIONS_PER_YEAR_SQL),
    "expiring_2025": (jobs.expiring_marks, holders.EXPIRING_2025_SQL),
    "expiry_moves": (jobs.expiry_moves, holders.EXPIRY_MOVES_SQL),
    "typed_register": (jobs.typed_register, typed.TYPED_REGISTER_SQL),
    "classify_changes": (jobs.snapshot_delta_classify, changes.CLASSIFY_CHANGES_SQL),
    "holder_country_moves": (jobs.holder_country_moves, changes.HOLDER_COUNTRY_MOVES_SQL),
    "snapshot_differences": (jobs.snapshot_diff, changes.SNAPSHOT_DIFFERENCES_SQL),
    "unexplained_changes": (jobs.change_extract_audit, changes.UNEXPLAINED_CHANGES_SQL),
    "withdrawn_numbers": (jobs.withdraw_extracts, WITHDRAWN_NUMBERS_SQL),
    "content_differences": (jobs.content_reconciliation, CONTENT_DIFFERENCES_SQL),
    "counts_per_file": (jobs.country_counts_upkeep, COUNTS_PER_FILE_SQL),
    "rebased_numbers": (lambda *a: jobs.rebase_register(*a).select("registration_number", "extracted_at"), REBASED_NUMBERS_SQL),
    "dangling_references": (jobs.dangling_references, related.DANGLING_REFERENCES_SQL),
    "country_sample": (
        lambda *a: jobs.country_review_sample(*a).select("registration_number", "right_holder_country_code"),
        samples.COUNTRY_SAMPLE_SQL,
    ),
    "largest_holder": (jobs.register_lookup, LARGEST_HOLDER_SQL),
    "csv_records": (jobs.csv_export, CSV_RECORDS_SQL),
    "failed_deltas": (jobs.delta_validate, validation.FAILED_DELTAS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, folder, duck_by_folder, name):
    job, sql = CASES[name]
    got = as_bag(spark_rows(job(spark, folder)))
    want = as_bag(duck_rows(duck_by_folder(folder), sql))
    assert got == want
