"""Reports over the snapshot, the lines and the change extracts, against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from markreg import jobs
from markreg.layout import COUNTRY_KEY, DATE_COLUMNS, FLAG_COLUMNS, PREVIEW_COLUMNS, REGISTER_COLUMNS, TARGET_COLUMNS
from markreg.plans import frequent_holders as summaries
from tests import brute
from tests.conftest import spark_rows
from tests.test_sinks import _database


def test_csv_scan_matches_python_csv(spark, folder):
    got = Counter(spark_rows(jobs.csv_scan(spark, folder)))
    assert got == Counter(brute.csv_register_rows(brute.rows(folder, "trademark_lines")))


def test_csv_scan_files_reads_only_named_files(spark, folder):
    manifest = brute.rows(folder, "extract_manifest")
    names = {m["file_name"] for m in manifest if m["kind"] == "lines" and m["extract_date"] == "2024-12-01"}
    lines = [r for r in brute.rows(folder, "trademark_lines") if r["file_name"] in names]
    want = Counter(
        tuple(v if v != "" else None for v in [*(rec + [None] * 58)[:58], name])
        for name, rec in brute.csv_records(lines)
    )
    assert Counter(spark_rows(jobs.csv_scan_files(spark, folder))) == want


def test_delimited_scan_matches_split(spark, folder):
    got = Counter(spark_rows(jobs.delimited_scan(spark, folder)))
    assert got == Counter(brute.delimited_rows(brute.rows(folder, "trademark_lines")))


def test_load_reconciliation(spark, folder):
    lines = brute.rows(folder, "trademark_lines")
    i = REGISTER_COLUMNS.index(COUNTRY_KEY)
    src = Counter(r[i] or None for r in brute.csv_register_rows(lines))
    tgt = Counter(r[i] or None for r in brute.delimited_rows(lines))
    want = {(k, src[k], tgt[k], src[k] - tgt[k]) for k in set(src) | set(tgt)}
    got = spark_rows(jobs.load_reconciliation(spark, folder))
    assert len(got) == len(want) and set(got) == want


def test_sort_desc_positions(spark, folder):
    got = sorted(spark_rows(jobs.sort_desc(spark, folder)), key=lambda r: r[2])
    tm = brute.rows(folder, "trademarks")
    want = Counter(r[COUNTRY_KEY] for r in tm if r[COUNTRY_KEY] not in (None, ""))
    assert {(k, n) for k, n, _ in got} == set(want.items())
    assert [p for _, _, p in got] == list(range(1, len(got) + 1))
    assert all(a[1] >= b[1] for a, b in zip(got, got[1:]))


def test_limit_preview_rows_come_from_the_snapshot(spark, folder):
    tm = Counter(tuple(r[c] for c in PREVIEW_COLUMNS) for r in brute.rows(folder, "trademarks"))
    got = Counter(spark_rows(jobs.limit_preview(spark, folder)))
    assert sum(got.values()) == min(10, sum(tm.values()))
    assert all(tm[row] >= n for row, n in got.items())


def test_repartition_by_key_colocates(spark, folder):
    got = spark_rows(jobs.repartition_by_key(spark, folder))
    want = Counter(r[COUNTRY_KEY] for r in brute.rows(folder, "trademarks"))
    assert {(k, n) for k, n, _ in got} == set(want.items())
    assert all(p == 1 for _, _, p in got)


def test_partition_profile_adds_up(spark, folder):
    got = spark_rows(jobs.partition_profile(spark, folder))
    assert len({p for p, _ in got}) == len(got)
    assert sum(n for _, n in got) == len(brute.rows(folder, "trademarks"))


def test_null_profile(spark, folder):
    tm = brute.rows(folder, "trademarks")
    want = set()
    for i, c in enumerate(REGISTER_COLUMNS):
        vals = [r[c] for r in tm]
        nulls = sum(v is None for v in vals)
        empty = sum(v == "" for v in vals)
        blank = sum(v is not None and v != "" and v.strip() == "" for v in vals)
        want.add((c, i + 1, nulls, empty, blank, len(vals) - nulls - empty - blank))
    assert set(spark_rows(jobs.null_profile(spark, folder))) == want


def test_long_value_report(spark, folder):
    tm = brute.rows(folder, "trademarks")
    want = set()
    for c in REGISTER_COLUMNS:
        lengths = [len(r[c]) for r in tm if r[c] is not None]
        want.add((c, sum(n > 1000 for n in lengths), max(lengths) if lengths else None))
    assert set(spark_rows(jobs.long_value_report(spark, folder))) == want


def test_date_format_profile(spark, folder):
    tm = brute.rows(folder, "trademarks")
    want = set()
    for c in DATE_COLUMNS:
        vals = [r[c] for r in tm]
        iso = sum(v is not None and brute.ISO.fullmatch(v) is not None and brute.parse_date(v) is not None for v in vals)
        dotted = sum(
            v is not None and brute.DOTTED.fullmatch(v) is not None and brute.parse_date(v) is not None for v in vals
        )
        nulls = sum(v is None for v in vals)
        want.add((c, iso, dotted, len(vals) - iso - dotted - nulls, nulls))
    assert set(spark_rows(jobs.date_format_profile(spark, folder))) == want


def test_flag_profile(spark, folder):
    tm = brute.rows(folder, "trademarks")
    want = set()
    for c in FLAG_COLUMNS:
        norm = [None if r[c] is None else r[c].strip(" ").lower() for r in tm]
        t, f, n = norm.count("true"), norm.count("false"), norm.count(None)
        want.add((c, t, f, n, len(norm) - t - f - n))
    assert set(spark_rows(jobs.flag_profile(spark, folder))) == want


def _holders(tm):
    return [(brute.holder_key(r["right_holder_name"]), r) for r in tm if brute.holder_key(r["right_holder_name"])]


def test_holder_name_variants(spark, folder):
    spellings, counts = defaultdict(set), Counter()
    for k, r in _holders(brute.rows(folder, "trademarks")):
        spellings[k].add(r["right_holder_name"])
        counts[k] += 1
    want = {(k, len(spellings[k]), counts[k]) for k in counts}
    assert set(spark_rows(jobs.holder_name_variants(spark, folder))) == want


def test_top_holders(spark, folder):
    marks = defaultdict(set)
    for k, r in _holders(brute.rows(folder, "trademarks")):
        marks[k].add(r["registration_number"])
    ranked = sorted((len(v) for v in marks.values()), reverse=True)[:10]
    got = spark_rows(jobs.top_holders(spark, folder))
    assert [n for _, n in got] == ranked
    assert all(len(marks[k]) == n for k, n in got)


def test_holder_portfolio(spark, folder):
    acc = defaultdict(lambda: [set(), []])
    for k, r in _holders(brute.rows(folder, "trademarks")):
        acc[k][0].add(r["registration_number"])
        d = brute.parse_date(r["registration_date"])
        if d:
            acc[k][1].append(d)
    want = {(k, len(n), min(d) if d else None, max(d) if d else None) for k, (n, d) in acc.items()}
    assert set(spark_rows(jobs.holder_portfolio(spark, folder))) == want


def test_holder_id_conflicts(spark, folder):
    keys, rows_ = defaultdict(set), Counter()
    for r in brute.rows(folder, "trademarks"):
        inn, k = r["right_holder_inn"], brute.holder_key(r["right_holder_name"])
        if inn is None or inn.strip(" ") == "" or k is None:
            continue
        keys[inn.strip(" ")].add(k)
        rows_[inn.strip(" ")] += 1
    want = {(i, len(k), rows_[i]) for i, k in keys.items() if len(k) >= 2}
    assert set(spark_rows(jobs.holder_id_conflicts(spark, folder))) == want


def test_approx_distinct_holders_within_five_percent(spark, folder):
    codes = {r["code"] for r in brute.rows(folder, "country_codes")}
    exact = defaultdict(set)
    for k, r in _holders(brute.rows(folder, "trademarks")):
        code = (r[COUNTRY_KEY] or "").strip(" ").upper()
        if code in codes:
            exact[code].add(k)
    got = dict(spark_rows(jobs.approx_distinct_holders_per_country(spark, folder)))
    assert set(got) == set(exact)
    assert all(abs(got[c] - len(v)) <= 0.05 * len(v) for c, v in exact.items())


def test_registrations_per_year(spark, folder):
    years = defaultdict(set)
    for r in brute.rows(folder, "trademarks"):
        d = brute.parse_date(r["registration_date"])
        years[d.year if d else None].add(r["registration_number"])
    assert set(spark_rows(jobs.registrations_per_year(spark, folder))) == {(y, len(n)) for y, n in years.items()}


def test_expiring_marks(spark, folder):
    import datetime as dt

    first = {}
    for r in brute.rows(folder, "trademarks"):
        d = brute.parse_date(r["expiration_date"])
        if d and dt.date(2025, 1, 1) <= d <= dt.date(2025, 12, 31):
            n = r["registration_number"]
            first[n] = min(d, first.get(n, d))
    assert set(spark_rows(jobs.expiring_marks(spark, folder))) == set(first.items())


def test_related_groups_match_union_find(spark, folder):
    label = brute.components(brute.related_pairs(brute.rows(folder, "trademarks")))
    want = {(n, g, s) for n, (g, s) in label.items()}
    got = spark_rows(jobs.related_registration_groups(spark, folder))
    assert len(got) == len(want) and set(got) == want


def test_typed_register(spark, folder):
    import datetime as dt

    def flag(v):
        v = None if v is None else v.strip(" ").lower()
        return {"true": True, "false": False}.get(v)

    want = Counter()
    for r in brute.rows(folder, "trademarks"):
        n = r["registration_number"]
        num = int(n) if re.fullmatch(r"[0-9]+", n) and int(n) < 2**63 else None
        code = (r[COUNTRY_KEY] or "").strip(" ").upper() if r[COUNTRY_KEY] is not None else None
        want[
            (
                num,
                brute.parse_date(r["registration_date"]),
                brute.parse_date(r["expiration_date"]),
                code or None,
                flag(r["actual"]),
                r["right_holder_name"],
            )
        ] += 1
    assert Counter(spark_rows(jobs.typed_register(spark, folder))) == want
    assert isinstance(dt.date.today(), dt.date)


def test_table_name_clean(spark, folder):
    want = {
        (m["file_id"], m["file_name"], re.sub("[^a-z0-9_]", "_", m["file_name"].lower()))
        for m in brute.rows(folder, "extract_manifest")
    }
    got = spark_rows(jobs.table_name_clean(spark, folder))
    assert set(got) == want and all(len(a) == len(b) for _, a, b in got)


def test_param_query_and_exists_check(spark, folder):
    keys = Counter(r[COUNTRY_KEY] for r in brute.rows(folder, "trademarks"))
    assert spark_rows(jobs.param_query(spark, folder)) == [(keys["RU"],)]
    want = {(p, keys[p] > 0) for p in ("RU", "ru", "XX", "ZZ", "")}
    assert set(spark_rows(jobs.exists_check(spark, folder))) == want


def test_projections_and_truncation(spark, folder):
    tm = brute.rows(folder, "trademarks")
    reorder = Counter(tuple(r[c] for c in TARGET_COLUMNS) for r in tm)
    assert Counter(spark_rows(jobs.project_for_insert(spark, folder))) == reorder
    cut = Counter(tuple(None if r[c] is None else r[c][:1000] for c in REGISTER_COLUMNS) for r in tm)
    assert Counter(spark_rows(jobs.varchar_truncate(spark, folder))) == cut


def test_snapshot_delta_classify(spark, folder):
    snap = defaultdict(set)
    for r in brute.rows(folder, "trademarks"):
        snap[r["registration_number"]].add(brute.register_tuple(r))
    deltas = defaultdict(list)
    for r in brute.rows(folder, "trademark_deltas"):
        deltas[r["registration_number"]].append(brute.register_tuple(r))
    want = set()
    for n, rows_ in deltas.items():
        if n not in snap:
            want.add((n, "new"))
        elif all(t in snap[n] for t in rows_):
            want.add((n, "unchanged"))
        else:
            want.add((n, "changed"))
    assert set(spark_rows(jobs.snapshot_delta_classify(spark, folder))) == want


def test_holder_change_log(spark, folder):
    deltas = brute.rows(folder, "trademark_deltas")
    latest = brute.latest_per_number(deltas)
    old = defaultdict(set)
    for r in brute.rows(folder, "trademarks"):
        k = brute.holder_key(r["right_holder_name"])
        if k:
            old[r["registration_number"]].add(k)
    new = defaultdict(set)
    for r in deltas:
        k = brute.holder_key(r["right_holder_name"])
        if k and r["extracted_at"] == latest[r["registration_number"]]:
            new[r["registration_number"]].add(k)
    want = {(n, o, w) for n in set(old) & set(new) for o in old[n] for w in new[n] if o != w}
    assert set(spark_rows(jobs.holder_change_log(spark, folder))) == want


def _code(v):
    v = None if v is None else v.strip(" ").upper()
    return v or None


def test_holder_country_moves(spark, folder):
    deltas = brute.rows(folder, "trademark_deltas")
    latest = brute.latest_per_number(deltas)
    old = defaultdict(set)
    for r in brute.rows(folder, "trademarks"):
        if _code(r["right_holder_country_code"]):
            old[r["registration_number"]].add(_code(r["right_holder_country_code"]))
    new = defaultdict(set)
    for r in deltas:
        if _code(r["right_holder_country_code"]) and r["extracted_at"] == latest[r["registration_number"]]:
            new[r["registration_number"]].add(_code(r["right_holder_country_code"]))
    want = {(n, o, w) for n in set(old) & set(new) for o in old[n] for w in new[n] if o != w}
    assert set(spark_rows(jobs.holder_country_moves(spark, folder))) == want


def test_holder_country_moves_on_handmade_rows(spark):
    import datetime as dt

    from markreg.operators import changes

    snapshot = spark.createDataFrame(
        [("1", "DE"), ("2", " fr "), ("3", None), ("4", "US"), ("5", "IT"), ("5", "ES"), ("6", "")],
        "registration_number string, right_holder_country_code string",
    )
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    deltas = spark.createDataFrame(
        [
            ("1", "at", late),
            ("1", "DE", early),
            ("2", "FR", late),
            ("3", "PL", late),
            ("4", None, late),
            ("4", "CA", early),
            ("5", "IT", late),
            ("6", "NL", late),
            ("7", "SE", late),
        ],
        "registration_number string, right_holder_country_code string, extracted_at timestamp",
    )
    got = {tuple(r) for r in changes.holder_country_moves(snapshot, deltas).collect()}
    assert got == {("1", "DE", "AT"), ("5", "ES", "IT")}


def test_register_history(spark, folder):
    import datetime as dt

    manifest = brute.rows(folder, "extract_manifest")
    d = min(m["extract_date"] for m in manifest if m["kind"] == "snapshot")
    instant = dt.datetime.fromisoformat(d)
    points = defaultdict(dict)
    for r in brute.rows(folder, "trademarks"):
        points[r["registration_number"]].setdefault(instant, set()).add(("snapshot", r["right_holder_name"], r["actual"]))
    for r in brute.rows(folder, "trademark_deltas"):
        points[r["registration_number"]].setdefault(r["extracted_at"], set()).add(
            ("delta", r["right_holder_name"], r["actual"])
        )
    got = spark_rows(jobs.register_history(spark, folder))
    assert len(got) == sum(len(v) for v in points.values())
    for n, frm, to, source, name, actual in got:
        instants = sorted(points[n])
        i = instants.index(frm)
        assert to == (instants[i + 1] if i + 1 < len(instants) else None)
        assert (source, name, actual) in points[n][frm]


def test_delta_validate(spark, folder):
    codes = {r["code"] for r in brute.rows(folder, "country_codes")}
    want = set()
    seen = set()
    for r in brute.rows(folder, "trademark_deltas"):
        full = tuple(r.values())
        if full in seen:
            continue
        seen.add(full)
        code = None if r[COUNTRY_KEY] is None else r[COUNTRY_KEY].strip(" ").upper()
        if not re.fullmatch(r"[0-9]+", r["registration_number"]):
            reason = "number"
        elif r["registration_date"] is not None and brute.parse_date(r["registration_date"]) is None:
            reason = "date"
        elif code not in (None, "") and code not in codes:
            reason = "country"
        else:
            continue
        want.add((r["registration_number"], r["extract_file"], r["extracted_at"], reason, full))
    got = spark_rows(jobs.delta_validate(spark, folder))
    assert Counter(got) == Counter(w[:4] for w in want)


def test_line_quarantine(spark, folder):
    lines = brute.rows(folder, "trademark_lines")
    got = Counter(spark_rows(jobs.line_quarantine(spark, folder)))
    want = Counter()
    for name, rec in brute.csv_records(lines):
        if len(rec) != 58:
            want[(name, len(rec), "fields")] += 1
        elif not re.fullmatch(r"[0-9]+", rec[0]):
            want[(name, 58, "number")] += 1
    assert Counter((f, n, r) for f, _, n, r in got) == want


def test_snapshot_dedup_tells_null_from_empty(spark):
    from markreg.operators import duplicates

    columns = ["registration_number", "name", "country"]
    rows = [
        ("1", None, "DE"),
        ("1", None, "DE"),
        ("2", None, "FR"),
        ("2", "", "FR"),
        ("3", "a", None),
        ("4", "x", "US"),
        ("4", "x", "US"),
        ("4", "y", "US"),
    ]
    df = spark.createDataFrame(rows, "registration_number string, name string, country string")
    got = Counter(tuple(r) for r in duplicates.snapshot_dedup(df, columns).collect())
    assert got == Counter(
        [
            ("1", None, "DE", 2, False),
            ("2", None, "FR", 1, True),
            ("2", "", "FR", 1, True),
            ("3", "a", None, 1, False),
            ("4", "x", "US", 2, True),
            ("4", "y", "US", 1, True),
        ]
    )


def test_related_groups_order_numbers_by_value(spark):
    from markreg.operators import related

    chain = [(str(i), str(i + 1)) for i in range(20, 60)]
    pairs = chain + [
        ("10", "9"),
        ("9", "0009"),
        ("123456789012345678901234", "99999999999999999999"),
        ("99999999999999999999", "100000000000000000000"),
    ]
    df = spark.createDataFrame(pairs, "registration_number string, related_number string")
    got = {r[0]: (r[1], r[2]) for r in related.related_groups(spark, df).collect()}
    assert got["59"] == ("20", 41) and got["20"] == ("20", 41)
    # 9 and 0009 are equal in value; the text breaks the tie.
    assert got["10"] == got["9"] == got["0009"] == ("0009", 3)
    assert got["123456789012345678901234"] == ("99999999999999999999", 3)
    assert len(got) == 41 + 3 + 3


def test_frequent_holders_stay_within_their_bounds(spark, folder):
    months = {m["file_name"] for m in brute.rows(folder, "extract_manifest") if "2024-12" <= m["extract_date"][:7] <= "2025-02"}
    rows = [r for r in brute.rows(folder, "trademark_deltas") if r["extract_file"] in months]
    counts = Counter(k for r in rows if (k := brute.holder_key(r["right_holder_name"])))
    total = sum(counts.values())
    got = dict(spark_rows(jobs.frequent_holders(spark, folder)))
    assert {k for k, n in counts.items() if n >= 0.005 * total} <= set(got)
    assert all(counts[k] >= 0.004 * total and abs(n - counts[k]) <= 0.001 * total for k, n in got.items())


def test_summaries_of_many_rows_are_small_and_kept(spark):
    db = _database(spark)
    rows = spark.range(60_000).select(
        F.concat(F.lit("f"), F.col("id") % 3).alias("extract_file"),
        F.when(F.col("id") % 100 < 2, " Big  one").otherwise(F.concat(F.lit("h"), F.col("id") % 29_989)).alias("right_holder_name"),
    )
    for _ in range(2):
        summaries.summarize_files(spark, rows, f"{db}.s")
    assert spark.table(f"{db}.s").count() == 6
    manifest = spark.createDataFrame([("f0", "2024-01-31"), ("f1", "2024-02-01"), ("f2", "2024-05-01")], "file_name string, extract_date string")
    assert spark_rows(summaries.frequent_holders(spark, f"{db}.s", manifest, "2024-01", "2024-02")) == [("big one", 800)]
