"""Extract files read by the names in their header."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from markreg import jobs
from markreg.layout import REGISTER_COLUMNS
from markreg.sources.headers import load_by_header
from tests import brute
from tests.conftest import spark_rows
from tests.test_readers import _lines_df
from tests.test_sinks import _database


def test_files_load_by_their_header(spark, folder):
    by_file = defaultdict(list)
    for name, fields in brute.records_keeping_quotes(brute.rows(folder, "trademark_lines")):
        by_file[name].append(fields)
    want = Counter()
    for name, (header, *records) in by_file.items():
        names = [n.replace("\ufeff", "").strip().lower() for n in header]
        if sorted(names) == sorted(REGISTER_COLUMNS):
            for fields in records:
                own = dict(zip(names, fields))
                want[(*(own.get(c) or None for c in REGISTER_COLUMNS), name)] += 1
    assert want and Counter(spark_rows(jobs.load_by_header(spark, folder))) == want


def test_order_of_columns_does_not_matter_and_wrong_headers_are_refused(spark):
    # Made-up records: a quoted comma, a line break, and text after a closing quote.
    values = {c: f"v{i}" for i, c in enumerate(REGISTER_COLUMNS)}
    values |= {"right_holder_name": '"a, ""b"""', "right_holder_address": '"x\ny"', "sound": '"q" z'}
    shuffled = random.Random(1).sample(REGISTER_COLUMNS, len(REGISTER_COLUMNS))

    def file(names, spelt=lambda name: name):
        return f"{','.join(map(spelt, names))}\n{','.join(values.get(n, '') for n in names)}".split("\n")

    files = {
        "plain": file(REGISTER_COLUMNS),
        "shuffled": file(shuffled, lambda name: f" \ufeff{name.upper()} "),
        "short": file(REGISTER_COLUMNS[1:]),
        "double": file([*REGISTER_COLUMNS[:-1], "sound"]),
        "longer": file([*REGISTER_COLUMNS, "colour"]),
    }
    db = _database(spark)
    lines = _lines_df(spark, files)
    load_by_header(spark, lines, f"{db}.t", f"{db}.refused")
    rows = {r.file_name: tuple(r)[:-1] for r in spark.table(f"{db}.t").collect()}
    assert set(rows) == {"plain", "shuffled"}
    assert rows["plain"] == rows["shuffled"] and rows["plain"][REGISTER_COLUMNS.index("sound")] == '"q" z'
    refused = {r.file_name: (r.missing, r.repeated, r.unknown) for r in spark.table(f"{db}.refused").collect()}
    assert refused == {
        "short": ([REGISTER_COLUMNS[0]], [], []),
        "double": ([REGISTER_COLUMNS[-1]], ["sound"], []),
        "longer": ([], [], ["colour"]),
    }
