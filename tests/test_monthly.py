"""The monthly cycle, withdrawn files, repaired records and merged partition files."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from markreg import jobs
from markreg.layout import COUNTRY_KEY, REGISTER_COLUMNS
from markreg.session import session_conf
from markreg.plans import monthly, register
from markreg.sinks import compaction, tables
from tests import brute
from tests.conftest import spark_rows
from tests.test_sinks import _database, _keys, _rows


def _change_rows(spark, *rows):
    """Made-up change rows: number, country code, day of January 2024 and file."""
    keyed = _rows(spark, [(number, code) for number, code, _, _ in rows])
    origin = spark.createDataFrame(
        [(number, code, file, datetime(2024, 1, day)) for number, code, day, file in rows],
        f"registration_number string, {COUNTRY_KEY} string, extract_file string, extracted_at timestamp_ntz",
    )
    joined = keyed.join(origin, ["registration_number", COUNTRY_KEY])
    return joined.select(*REGISTER_COLUMNS, "extract_file", "extracted_at")


def _state(spark, table):
    rows = register.read_register(spark, table).collect()
    return {(r.registration_number, r[COUNTRY_KEY], r.source, r.extracted_at) for r in rows}


def test_monthly_cycle_matches_plain_python(spark, folder):
    codes = {r["code"] for r in brute.rows(folder, "country_codes")}
    status = defaultdict(set)
    for r in brute.rows(folder, "extract_manifest"):
        status[r["file_name"]].add(r["status"])

    def good(r):
        code = (r[COUNTRY_KEY] or "").strip(" ").upper()
        dated = r["registration_date"] is None or brute.parse_date(r["registration_date"])
        number = r["registration_number"]
        return number.isascii() and number.isdigit() and dated and (not code or code in codes)

    best = defaultdict(set)
    deltas = [r for r in brute.rows(folder, "trademark_deltas") if status[r["extract_file"]] == {"HEALTHY"} and good(r)]
    latest = brute.latest_per_number(deltas)
    for r in deltas:
        if r["extracted_at"] == latest[r["registration_number"]]:
            *values, key = brute.key_last(brute.register_tuple(r))
            best[r["registration_number"]].add((*values, "delta", r["extracted_at"], key))
    for r in brute.rows(folder, "trademarks"):
        if r["registration_number"] not in latest:
            *values, key = brute.key_last(brute.register_tuple(r))
            best[r["registration_number"]].add((*values, "snapshot", None, key))
    got = spark_rows(jobs.monthly_register_cycle(spark, folder))
    assert len(got) == len(best) and all(row in best[row[0]] for row in got)


def test_months_are_applied_once_and_published_anew(spark):
    db = _database(spark)
    table, view = f"{db}.current", f"{db}.register"
    manifest = spark.createDataFrame(
        [("a", "2024-01-01", "HEALTHY"), ("b", "2024-02-01", "HEALTHY"), ("c", "2024-02-01", "CORRUPT")],
        "file_name string, extract_date string, status string",
    )
    codes = spark.createDataFrame([("RU",), ("DE",)], "code string")
    rows = _change_rows(spark, ("1", "DE", 9, "a"), ("2", "XX", 9, "b"), ("3", "DE", 8, "b"), ("4", "DE", 8, "c"), ("5", "DE", 7, "d"))
    register.create_register(spark, _rows(spark, [("1", "RU"), ("2", "RU")]), table)
    for _ in range(2):
        applied = monthly.apply_months(spark, rows, manifest, codes, table)
        monthly.publish_register(spark, table, view)
        assert {tuple(r) for r in applied.collect()} == {("a", "2024-01", 1, 0, 1), ("b", "2024-02", 2, 1, 1)}
        assert _keys(spark.table(view)) == Counter([("1", "DE"), ("2", "RU"), ("3", "DE")])
        assert [r.reason for r in spark.table(f"{table}_quarantine").collect()] == ["country"]
        rejected = {(r.file_name, r.status) for r in spark.table(f"{table}_rejected").collect()}
        assert rejected == {("c", "CORRUPT"), ("d", None)}


def test_withdrawn_files_leave_no_trace_and_can_return(spark):
    db = _database(spark)
    snapshot = _rows(spark, [("1", "RU"), ("2", "RU"), ("3", "RU")])
    rows = _change_rows(
        spark, ("1", "DE", 5, "good"), ("1", "FR", 9, "bad"), ("2", "FR", 9, "bad"), ("3", "DE", 9, "good"), ("3", "FR", 8, "bad"), ("4", "FR", 9, "bad")
    )
    bad = spark.createDataFrame([("bad",)], "file_name string")
    merged, clean = f"{db}.merged", f"{db}.clean"
    for table, deltas in ((merged, rows), (clean, rows.filter("extract_file = 'good'"))):
        register.create_register(spark, snapshot, table)
        register.upsert_register(spark, deltas, table)
    before = _state(spark, merged)
    for _ in range(2):
        report = register.withdraw_extracts(spark, bad, merged).collect()
        assert {r.registration_number: r.outcome for r in report} == {"1": "restored", "2": "restored", "3": "kept", "4": "removed"}
        assert _state(spark, merged) == _state(spark, clean)
    register.upsert_register(spark, rows.filter("extract_file = 'bad'"), merged)
    assert _state(spark, merged) == before


def test_withdrawn_file_returns_with_its_good_rows_once_it_is_healthy(spark):
    table = f"{_database(spark)}.current"
    register.create_register(spark, _rows(spark, [("1", "RU")]), table)
    rows = _change_rows(spark, ("1", "DE", 9, "a"), ("2", "XX", 9, "a"), ("3", "DE", 8, "b"), ("4", "DE", 8, "no date"))
    codes = spark.createDataFrame([("RU",), ("DE",)], "code string")
    dates = {"a": "2024-01-01", "b": "2024-02-01", "no date": None}

    def run(status):
        files = [(name, date, status if name == "a" else "HEALTHY") for name, date in dates.items()]
        manifest = spark.createDataFrame(files, "file_name string, extract_date string, status string")
        applied = monthly.apply_months(spark, rows, manifest, codes, table).collect()
        return {r.file_name for r in applied}, {(n, code) for n, code, _, _ in _state(spark, table)}

    whole = ({"a", "b", "no date"}, {("1", "DE"), ("3", "DE"), ("4", "DE")})
    assert run("HEALTHY") == whole
    register.withdraw_extracts(spark, spark.createDataFrame([("a",)], "file_name string"), table)
    assert run("CORRUPT") == ({"b", "no date"}, {("1", "RU"), ("3", "DE"), ("4", "DE")})
    assert run("HEALTHY") == run("HEALTHY") == whole


def test_old_months_are_folded_into_the_base(spark):
    table = f"{_database(spark)}.current"
    register.create_register(spark, _rows(spark, [("1", "RU"), ("9", "RU")]), table)
    rows = _change_rows(spark, *((str(m), "DE", 20 - m, f"m{m}") for m in range(1, 7)))
    files = [(f"m{m}", f"2024-0{m}-01", "HEALTHY") for m in range(1, 7)]
    manifest = spark.createDataFrame(files, "file_name string, extract_date string, status string")
    codes = spark.createDataFrame([("DE",)], "code string")
    for _ in range(2):
        assert monthly.apply_months(spark, rows, manifest, codes, table).count() == 6
        state = register.register_state(spark, table)
        assert set(state.merged) == {"m4", "m5", "m6"} and state.folded == {"m1", "m2", "m3"} and state.base != table
        got = {(n, code, source) for n, code, source, _ in _state(spark, table)}
        assert got == {("9", "RU", "snapshot"), *((str(m), "DE", "delta") for m in range(1, 7))}
    with pytest.raises(ValueError, match="m1"):
        register.withdraw_extracts(spark, spark.createDataFrame([("m1",)], "file_name string"), table)


def test_a_base_is_written_and_read_with_few_shuffles(spark):
    table = f"{_database(spark)}.current"
    rows = [*((str(i), "RU") for i in range(500)), *(("7", "DE") for _ in range(200))]
    dealt = _rows(spark, rows).repartition(4, "registration_number")
    assert register._one_per_number(dealt)._jdf.queryExecution().executedPlan().toString().count("Exchange hash") == 1
    register.create_register(spark, _rows(spark, rows), table)
    assert spark.table(table).count() == 500 and len(spark.table(table).inputFiles()) <= register.REGISTER_BUCKETS
    register.upsert_register(spark, _change_rows(spark, ("1", "DE", 9, "a")), table)
    # More partitions than buckets must not make the base move.
    with session_conf(spark, "spark.sql.shuffle.partitions", "100"), session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        merged = register.read_register(spark, table)
        plan = merged._jdf.queryExecution().executedPlan().toString()
        assert merged.filter(f"{COUNTRY_KEY} = 'DE'").count() == 1
    base = plan[: plan.index(f"{table.split('.')[1]}[")].rsplit("Join", 1)[-1]
    assert "Bucketed: true" in plan and "Exchange" not in base


def test_frequent_numbers_are_reduced_before_they_are_dealt(spark, monkeypatch):
    monkeypatch.setattr(register, "BUCKET_ROWS", 10)
    rows = _rows(spark, [*((str(i), "RU") for i in range(300)), *(("7", "US") for _ in range(200))])
    assert register._frequent_numbers(rows, 500) == ["7"]
    table = f"{_database(spark)}.current"
    register.create_register(spark, rows, table)
    assert {(n, c) for n, c in spark.table(table).select("registration_number", COUNTRY_KEY).collect()} == {
        (str(i), "US" if i == 7 else "RU") for i in range(300)
    }


def test_a_merge_writes_little_and_moves_nothing_of_the_base(spark):
    table = f"{_database(spark)}.current"
    register.create_register(spark, _rows(spark, [(str(i), "RU") for i in range(2000)]), table)
    before = set(spark.table(table).inputFiles())
    register.upsert_register(spark, _change_rows(spark, *((str(i), "DE", 9, "a") for i in range(20))), table)
    assert set(spark.table(table).inputFiles()) == before and spark.table(f"{table}_changes").count() == 20
    merged = register.read_register(spark, table)
    assert merged.filter(f"{COUNTRY_KEY} = 'DE'").count() == 20 and merged.count() == 2000
    plan = merged._jdf.queryExecution().executedPlan().toString()
    base = plan[: plan.index(f"{table.split('.')[1]}[")].rsplit("Join", 1)[-1]
    assert "Bucketed: true" in plan and "Exchange" not in base
    # A stopped merge leaves rows without a log entry, which nobody sees.
    more = _change_rows(spark, ("1", "FR", 10, "b")).drop(COUNTRY_KEY).withColumn(COUNTRY_KEY, F.lit("FR"))
    more.withColumn("load", F.lit("stopped")).select(spark.table(f"{table}_changes").columns).write.insertInto(f"{table}_changes")
    assert register.read_register(spark, table).filter(f"{COUNTRY_KEY} = 'FR'").count() == 0


def test_a_new_snapshot_becomes_the_base(spark):
    table = f"{_database(spark)}.current"
    register.create_register(spark, _rows(spark, [("1", "RU"), ("2", "RU")]), table)
    rows = _change_rows(spark, ("1", "DE", 5, "a"), ("2", "DE", 9, "a"), ("3", "DE", 5, "a"), ("4", "DE", 9, "a"))
    register.upsert_register(spark, rows, table)
    left = register.rebase_register(spark, _rows(spark, [("1", "FR"), ("5", "FR")]), "2024-01-08", table)
    assert {r[0] for r in left.collect()} == {"3"}
    register.upsert_register(spark, _change_rows(spark, ("5", "DE", 7, "late"), ("1", "US", 8, "new")), table)
    got = {(n, code) for n, code, _, _ in _state(spark, table)}
    assert got == {("1", "US"), ("2", "DE"), ("4", "DE"), ("5", "FR")}


def test_numbers_that_left_are_found_with_one_read_of_each_table(spark):
    table = f"{_database(spark)}.current"
    register.create_register(spark, _rows(spark, [(n, "RU") for n in ("1", "2", "6", "6", None)]), table)
    register.upsert_register(spark, _change_rows(spark, ("2", "DE", 9, "a"), ("3", "DE", 5, "a"), ("4", "DE", 9, "a"), ("5", "DE", 5, "a")), table)
    left = register.rebase_register(spark, _rows(spark, [(n, "FR") for n in ("1", "1", "5", None)]), "2024-01-08", table)
    assert left._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 3
    # Missing numbers are never matched.
    assert Counter(r[0] for r in left.collect()) == Counter(["3", "6", None])


def test_shifted_records_match_python_csv(spark, folder):
    codes = {r["code"] for r in brute.rows(folder, "country_codes")}
    name_at, code_at = REGISTER_COLUMNS.index("right_holder_name"), REGISTER_COLUMNS.index(COUNTRY_KEY)
    want = Counter()
    for file, fields in brute.csv_records(brute.rows(folder, "trademark_lines")):
        surplus = len(fields) - len(REGISTER_COLUMNS)
        if surplus > 0:
            fixed = [*fields[:name_at], ",".join(fields[name_at : name_at + surplus + 1]), *fields[name_at + surplus + 1 :]]
            code, link = fixed[code_at], fixed[-1]
            fits = (code in ("", "\\N") or code.strip(" ").upper() in codes) and (not link or link.startswith("http"))
            shown = (fixed[name_at] or None, code or None) if fits else (None, None)
            want[(file, fits, fixed[0] or None, *shown)] += 1
    got = jobs.shifted_record_repair(spark, folder).drop("line_no")
    assert Counter(spark_rows(got)) == want


def test_small_files_are_merged_and_rows_stay(spark):
    table = f"{_database(spark)}.t"
    # Made-up keys that need quoting in names and statements, and one too long for a folder name.
    parts = [[("1", "RU"), ("2", "a/b 'c' \\ %d"), ("3", None)], [("4", "RU"), ("5", "a/b 'c' \\ %d"), ("6", "")], [("7", "RU"), ("8", "x" * 99)]]
    for part in parts:
        tables.append_partitioned(_rows(spark, part), table)
    rows = _keys(tables.read_partitioned(spark, table))
    untouched = {f for f in spark.table(table).inputFiles() if "=~" in f}
    report = {r[COUNTRY_KEY]: (r.files, r.files_after, r.rows, r.rows_after) for r in compaction.compact_partitions(spark, table).collect()}
    assert report["RU"] == (3, 1, 3, 3) and report[None] == (2, 1, 2, 2) and report["a/b 'c' \\ %d"] == (2, 1, 2, 2)
    files = set(spark.table(table).inputFiles())
    assert len(files) == 4 and untouched and untouched <= files
    assert _keys(tables.read_partitioned(spark, table)) == rows
    compaction.compact_partitions(spark, table)
    assert set(spark.table(table).inputFiles()) == files
    tables.append_partitioned(_rows(spark, [("9", "RU")]), table)
    tables.replace_partitions(spark, _rows(spark, [("10", None)]), table)
    assert _keys(tables.read_partitioned(spark, table)) == rows - Counter([("3", None), ("6", None)]) + Counter([("9", "RU"), ("10", None)])


def test_a_task_merges_one_share_of_a_large_partition():
    sizes = {"RU": 1000, "US": 3, None: 2, "DE": 130, "FR": 4}
    places, tasks = compaction._places(sizes, 100)
    assert places == [("RU", 0, 20), ("US", 20, 1), (None, 20, 1), ("DE", 21, 3), ("FR", 24, 1)] and tasks == 25


def test_shares_of_a_large_partition_are_files_of_like_size(spark):
    table = f"{_database(spark)}.t"
    for start in (0, 3000):
        tables.append_partitioned(_rows(spark, [(str(i), "RU") for i in range(start, start + 3000)]), table)
    size = compaction._files(spark, table, COUNTRY_KEY, 0).first()["bytes"]
    (report,) = compaction.compact_partitions(spark, table, file_bytes=size // 2).collect() or [None]
    files = spark.table(table).groupBy("_metadata.file_path").count().collect()
    assert report.rows_after == 6000 and len(files) == report.files_after


def test_view_shows_long_keys_and_picks_partitions(spark):
    db = _database(spark)
    tables.append_partitioned(_rows(spark, [("1", "RU"), ("2", "x" * 99), ("3", None), ("4", "~a")]), f"{db}.t")
    tables.publish_view(spark, f"{db}.t", f"{db}.v")
    view = spark.table(f"{db}.v")
    assert _keys(view) == Counter([("1", "RU"), ("2", "x" * 99), ("3", None), ("4", "~a")])
    assert _keys(view.filter(f"{COUNTRY_KEY} = 'RU'")) == Counter([("1", "RU")])
    assert f"{COUNTRY_KEY}#" in view.filter(f"{COUNTRY_KEY} = 'RU'")._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1][:60]
