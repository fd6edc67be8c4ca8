"""CSV and delimited reading of handmade extract lines, odd rows included."""

from __future__ import annotations

import csv
import io
from collections import Counter

import pytest

from markreg.layout import REGISTER_COLUMNS
from markreg.sources import csv_records as records_module
from markreg.sources.csv_records import csv_records, read_csv_lines
from markreg.sources.delimited import read_delimited_lines
from markreg.operators.validation import header_check, line_quarantine

HEADER = ",".join(REGISTER_COLUMNS)


def _record(*fields: str) -> str:
    """A 58-field CSV line whose first fields are given, the rest empty."""
    return ",".join(list(fields) + [""] * (58 - len(fields)))


# Made-up extract lines for the test: quoting, line breaks inside quotes,
# doubled quotes, a quote inside an unquoted field, CR line ends, blank
# lines, short and long records, a null mark and a header with a byte-order
# mark and a misspelt first name.
FILE_A = [
    HEADER,
    _record("1", "2020-01-01", *[""] * 25, '"Foo, Inc"'),
    ",".join(["2", ""] + [""] * 25 + ['"say ""hi"""', "", '"Line one']),
    'line two",RU' + "," * 27,
    "",
    _record("3", "\\N", *[""] * 25, 'OOO "Romashka"') + "\r",
    "4,short",
    _record("5") + ",extra",
    '"",x' + "," * 56,
    ",".join(["6"] + [""] * 26 + ['"open ""quote"" and, comma']),
    "",
    'still open",tail' + "," * 29,
    _record("7"),
]
FILE_B = [
    "\ufeffRegistration_Number ," + ",".join(REGISTER_COLUMNS[1:]),
    _record("8", "01.02.2021"),
]


def _lines_df(spark, files: dict[str, list[str]]):
    rows = []
    line_id = 0
    for name, lines in files.items():
        for no, text in enumerate(lines, start=1):
            rows.append((line_id, name, no, text))
            line_id += 1
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def _python_csv(lines: list[str]) -> list[list[str]]:
    text = "\n".join(line[:-1] if line.endswith("\r") else line for line in lines[1:])
    return [r for r in csv.reader(io.StringIO(text)) if r]


@pytest.mark.parametrize("chunk", [1, 2, 3, 1 << 18])
def test_csv_records_match_python_csv(spark, chunk, monkeypatch):
    monkeypatch.setattr(records_module, "CHUNK_LINES", chunk)
    df = _lines_df(spark, {"a.csv": FILE_A, "b.csv": FILE_B})
    got = [(r.file_name, r.line_no, r.n_fields, tuple(r.fields)) for r in csv_records(df).collect()]
    want = []
    for name, lines in (("a.csv", FILE_A), ("b.csv", FILE_B)):
        for rec in _python_csv(lines):
            want.append((name, len(rec), tuple(v if v != "" else None for v in rec)))
    assert Counter((f, n, v) for f, _, n, v in got) == Counter(want)
    starts = {(f, ln) for f, ln, _, _ in got}
    assert ("a.csv", 3) in starts and ("a.csv", 10) in starts and ("a.csv", 4) not in starts


def test_text_of_ordinary_lines_is_not_shuffled(spark):
    plan = csv_records(_lines_df(spark, {"a.csv": FILE_A}))._jdf.queryExecution().executedPlan().toString()
    ordinary, spanning = plan.split("Union", 1)[1].split("ObjectHashAggregate", 1)
    assert "BroadcastHashJoin" in ordinary and "hashpartitioning" not in ordinary
    assert "hashpartitioning(file_name" in spanning


def test_csv_register_columns(spark):
    df = read_csv_lines(_lines_df(spark, {"a.csv": FILE_A}))
    assert df.columns == list(REGISTER_COLUMNS)
    rows = {r.registration_number: r for r in df.collect()}
    assert rows["1"].right_holder_name == "Foo, Inc"
    assert rows["2"].right_holder_name == 'say "hi"'
    assert rows["2"].right_holder_address == "Line one\nline two"
    assert rows["2"].right_holder_country_code == "RU"
    assert rows["3"].registration_date == "\\N"
    assert rows["3"].right_holder_name == 'OOO "Romashka"'
    assert rows["4"].registration_date == "short" and rows["4"].publication is None
    assert rows["5"].publication is None
    assert None in rows and rows[None].registration_date == "x"


def test_delimited_reading(spark):
    df = read_delimited_lines(_lines_df(spark, {"a.csv": FILE_A}), width=8)
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(FILE_A) - 1
    blank = [r for r in rows if r[0] == ""]
    assert any(all(v is None for v in r[1:]) for r in blank)
    three = next(r for r in rows if r[0] == "3")
    assert three[1] is None and three[-1] == ""
    one = next(r for r in rows if r[0] == "1")
    assert one[27] == '"Foo' and one[28] == " Inc\""
    assert all(v is None or len(v) <= 8 for r in rows for v in r)


def test_header_check(spark):
    df = _lines_df(spark, {"a.csv": FILE_A, "b.csv": FILE_B, "c.csv": [",".join(REGISTER_COLUMNS[:3])]})
    got = {r.file_name: (r.n_names, r.has_bom, r.first_mismatch) for r in header_check(df).collect()}
    assert got == {"a.csv": (58, False, None), "b.csv": (58, True, 1), "c.csv": (3, False, 4)}


def test_line_quarantine_reasons(spark):
    df = _lines_df(spark, {"a.csv": FILE_A})
    got = {(r.line_no, r.n_fields, r.reason) for r in line_quarantine(df).collect()}
    assert got == {(7, 2, "fields"), (8, 59, "fields"), (9, 58, "number")}
