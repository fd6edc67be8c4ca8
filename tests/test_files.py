"""Readers of extract files on storage agree with the readers of line tables."""

from __future__ import annotations

import os
from collections import Counter

from markreg.sources.csv_records import read_csv_lines
from markreg.sources.delimited import read_delimited_lines
from markreg.sources.files import file_paths, read_csv_files, read_delimited_files
from markreg.session import run_dir
from tests.test_readers import FILE_A, FILE_B, _lines_df


def _write_files(spark) -> str:
    base = run_dir(spark, "files_test").removeprefix("file:")
    os.makedirs(base)
    for name, lines in (("a.csv", FILE_A), ("b.csv", FILE_B)):
        with open(f"{base}/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    return base


def _rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_csv_files_match_csv_lines(spark):
    base = _write_files(spark)
    from_files = read_csv_files(spark, file_paths(base, ["a.csv", "b.csv"]))
    from_lines = read_csv_lines(_lines_df(spark, {"a.csv": FILE_A, "b.csv": FILE_B}))
    assert _rows(from_files) == _rows(from_lines)


def test_delimited_files_match_delimited_lines(spark):
    base = _write_files(spark)
    from_files = read_delimited_files(spark, file_paths(base, ["a.csv", "b.csv"]))
    from_lines = read_delimited_lines(_lines_df(spark, {"a.csv": FILE_A, "b.csv": FILE_B}))
    assert _rows(from_files) == _rows(from_lines)
