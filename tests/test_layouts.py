"""Files laid out for lookups, and CSV exports, on handmade rows."""

from __future__ import annotations

import csv
import hashlib
import io
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from markreg.functions.columns import holder_key, register_date
from markreg.layout import COUNTRY_KEY, REGISTER_COLUMNS, register_schema
from markreg.session import run_dir, run_name
from markreg.sinks import catalog, clustered, csv_export
from tests.conftest import as_bag, spark_rows


def _register(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(c) for c in REGISTER_COLUMNS) for r in rows], register_schema())


def _table(spark) -> str:
    db = run_name("layout_test")
    catalog.create_database(spark, db, f"{run_dir(spark, 'layout_test')}/db")
    return f"{db}.register"


def _files_opened(df) -> int:
    """Files that the scan of a query opens, from its own metrics."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return plan.collectLeaves().apply(0).metrics().apply("numFiles").value()


def test_lookups_open_few_files_and_find_every_row(spark):
    start, rows = date(2000, 1, 1), []
    for i in range(12_000):
        day = start + timedelta(days=i * 37 % 7300)
        # A third of all rows belong to one holder, in several spellings.
        name = ("Big  Holder", " big holder", "BIG HOLDER ")[i % 3] if i % 3 == 0 or i % 9 == 1 else f"Holder {i % 500}"
        text = day.isoformat() if i % 2 else day.strftime("%d.%m.%Y")
        rows.append({"registration_number": str(i), "registration_date": text, "right_holder_name": name})
    rows += [{"registration_number": "x"}, {"registration_number": "y", "right_holder_name": "Big Holder"}]
    df, table = _register(spark, rows), _table(spark)
    clustered.write_clustered(spark, df, table, files=64)
    assert as_bag(spark_rows(spark.table(table))) == as_bag(spark_rows(df))

    both = ("big holder", "2005-01-01", "2006-12-31")
    lookups = {both: 0.2, ("Holder  77", None, None): 0.25, (None, "2010-03-01", "2010-03-31"): 0.3}
    for (holder, first, last), share in lookups.items():
        found = clustered.look_up(spark, table, holder, first, last)
        want = df
        if holder:
            want = want.filter(holder_key("right_holder_name") == holder_key(F.lit(holder)))
        if first:
            want = want.filter(register_date("registration_date").between(first, last))
        assert as_bag(spark_rows(found.rows)) == as_bag(spark_rows(want)) != {}
        assert found.files_total == 64
        assert _files_opened(found.rows) == found.files_read <= share * 64
    assert clustered.look_up(spark, table, "nobody", "1900-01-01", "1900-12-31").rows.count() == 0


def test_a_place_on_the_curve_reads_each_value_once(spark):
    pairs = [(0, 0), (1, 0), (0, 1), (65535, 65535), (40961, 12345), (3, 65535)]
    place = clustered._interleaved(F.col("a"), F.col("b"))
    got = [tuple(r) for r in spark.createDataFrame(pairs, "a long, b long").select("a", "b", place).collect()]
    turns = [(a, b, sum((a >> i & 1) << 2 * i + 1 | (b >> i & 1) << 2 * i for i in range(16))) for a, b in pairs]
    assert got == turns
    # Dates and names are costly to read, so neither may be read per bit.
    dated = clustered._interleaved(F.length("a"), F.ascii("b"))
    assert (str(dated).count("length"), str(dated).count("ascii")) == (1, 1)


def test_an_unfinished_layout_is_refused_and_an_empty_one_works(spark):
    table = _table(spark)
    _register(spark, []).write.saveAsTable(table)
    with pytest.raises(ValueError):
        clustered.look_up(spark, table, "a")
    empty = _table(spark)
    clustered.write_clustered(spark, _register(spark, []), empty)
    assert clustered.look_up(spark, empty, "a", "2000-01-01").rows.count() == 0


# Made-up values with everything that CSV files quote, double or must leave alone.
ODD = ["a,b", 'say "x"', '"', "two\nlines", "\r\nends\r", " spaced ", "\\", "\\N", "#", "", None, "é", "\t", "'"]


def test_export_reads_back_and_matches_its_manifest(spark):
    long_code = "a made-up address in the place of a country code, " * 9
    codes = ["RU", "007", "7", "", None, " ru", "a/b", long_code]
    rows = [
        {"registration_number": str(i), "right_holder_name": v, "publication": v, COUNTRY_KEY: codes[i % len(codes)]}
        for i, v in enumerate(ODD * 8)
    ]
    df, folder = _register(spark, rows), run_dir(spark, "export_test")
    manifest = csv_export.export_csv(spark, df, folder, file_records=5).collect()
    wanted = [tuple(r.get(c) or None for c in REGISTER_COLUMNS) for r in rows]
    assert as_bag(spark_rows(csv_export.read_export(spark, folder))) == as_bag(wanted)

    name = F.substring_index("_metadata.file_path", "/files/", -1).alias("name")
    contents = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{folder}/files")
    files = {r.name: bytes(r.content) for r in contents.select(name, "content").collect() if r.name.endswith(".csv")}
    assert len(files) == len(manifest)
    texts = []
    for entry in manifest:
        content = files[entry.name]
        assert (entry.bytes, entry.checksum) == (len(content), hashlib.sha256(content).hexdigest())
        header, *records = csv.reader(io.StringIO(content.decode(), newline=""))
        assert tuple(header) == REGISTER_COLUMNS and len(records) == entry.records <= 5
        assert {r[REGISTER_COLUMNS.index(COUNTRY_KEY)] or None for r in records} == {entry[COUNTRY_KEY]}
        texts.append(content.decode().split("\n", 1)[1])
    encoded = csv_export.read_export(spark, folder).select(csv_export.csv_record()).collect()
    assert sum(map(len, texts)) == sum(len(r[0]) + 1 for r in encoded)
    assert all(any(f"{r[0]}\n" in t for t in texts) for r in encoded)


def test_an_unfinished_export_is_refused(spark):
    folder = run_dir(spark, "export_test")
    _register(spark, [{"registration_number": "1"}]).write.options(**csv_export.CSV_FORMAT).csv(f"{folder}/files")
    with pytest.raises(ValueError):
        csv_export.read_export(spark, folder)


def test_empty_export(spark):
    folder = run_dir(spark, "export_test")
    assert csv_export.export_csv(spark, _register(spark, []), folder).count() == 0
    assert csv_export.read_export(spark, folder).count() == 0
