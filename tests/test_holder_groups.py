"""Right holders' registrations against a search that follows every shared value in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from markreg import jobs
from markreg.operators.holder_groups import EVIDENCE, holder_evidence, holder_groups

COLUMNS = ("registration_number", *(c for columns in EVIDENCE for c in columns))
SCHEMA = ", ".join(f"{c} string" for c in COLUMNS)


def followed(rows):
    """Number -> (smallest number of its holder, registrations of that holder)."""
    shared, of = defaultdict(set), defaultdict(set)
    for number, inn, ogrn, name, address in rows:
        inn, ogrn, name, address = (" ".join((v or "").split()).lower() for v in (inn, ogrn, name, address))
        for value in (inn and ("inn", inn), ogrn and ("ogrn", ogrn), name and address and (name, address, 0)):
            if value:
                shared[value].add(number)
                of[number].add(value)
    found = {}
    for start in sorted({r[0] for r in rows}):
        if start in found:
            continue
        group, todo = {start}, [start]
        while todo:
            for value in of[todo.pop()]:
                new = shared.pop(value, set()) - group
                group |= new
                todo += new
        found |= {number: (start, len(group)) for number in group}
    return found


def test_matches_plain_search_on_the_register(spark, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/trademarks.parquet").select(*COLUMNS).collect()]
    found = jobs.holder_groups(spark, folder).collect()
    assert len(found) == len({r[0] for r in rows})
    assert {r.registration_number: (r.holder_id, r.marks) for r in found} == followed(rows)


def test_ids_names_and_addresses_link_as_they_should(spark):
    rows = [
        ("9", "77", None, "Acme", "1 Elm St"),
        ("10", " 77 ", "55", None, None),
        ("30", None, "55", "ACME  ltd", "2 Oak St"),
        ("31", "", "", "acme LTD ", "2  oak st"),
        ("32", "", "", "acme ltd", None),
        ("33", "55", "77", "acme ltd", ""),
        ("34", None, None, None, None),
        ("34", None, None, None, None),
    ]
    found = {r[0]: (r[1], r[2]) for r in holder_groups(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    # A tax id never matches a state registration number, nor a name without an address another name.
    assert found == {n: ("10", 4) for n in ("9", "10", "30", "31")} | {n: (n, 1) for n in ("32", "33", "34")}
    assert holder_groups(spark, spark.createDataFrame([], SCHEMA)).collect() == []


def test_one_holder_of_most_registrations_is_one_group(spark):
    numbers = spark.range(20_000).select(F.col("id").cast("string").alias("registration_number"))
    rest = [F.when(F.col("registration_number") % 10 > 0, "7").alias(c) for c in COLUMNS[1:2]]
    df = numbers.select("*", *rest, *(F.lit(None).cast("string").alias(c) for c in COLUMNS[2:]))
    assert Counter(r.marks for r in holder_groups(spark, df).collect()) == {18_000: 18_000, 1: 2_000}


def test_evidence_is_short(spark):
    rows = spark.createDataFrame([("1", "77", "55", "Acme", "1 Elm St")], SCHEMA)
    assert [len(r.evidence) for r in holder_evidence(rows).collect()] == [16, 16, 16]
