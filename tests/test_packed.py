"""Rows packed for a shuffle: every value comes back, and few columns travel."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from markreg.operators.packed import deal_packed
from markreg.plans import register
from tests.test_monthly import _change_rows
from tests.test_sinks import _database, _rows

# Made-up texts that a careless packing would change.
ODD = (None, "", " ", "null", "\\N", '"', '\\"', "\\", "a,b", "\r\n", "\x00", " ", "\U0001f600", '["x"]', "\\u0041")


def _widest_shuffle(plan) -> int:
    """Most columns that any shuffle of a plan moves."""
    children = plan.children()
    widths = [_widest_shuffle(children.apply(i)) for i in range(children.size())]
    return max([0, *widths, plan.output().size() if plan.nodeName() == "Exchange" else 0])


def test_packed_rows_come_back_unchanged(spark):
    rows = [(str(i % 3), a, i, b) for i, (a, b) in enumerate((a, b) for a in ODD for b in ODD)]
    df = spark.createDataFrame(rows, "key string, a string, n long, b string")
    for deal in (lambda d: d.repartition(3, "key"), lambda d: d.hint("rebalance", "key")):
        dealt = deal_packed(df, deal, "key")
        assert dealt.dtypes == df.dtypes and Counter(map(tuple, dealt.collect())) == Counter(rows)
    assert deal_packed(df.select("key", "n"), lambda d: d.repartition("key"), "key").agg(F.sum("n")).first()[0] == sum(range(len(rows)))


def test_changes_of_a_register_travel_in_few_columns(spark):
    table = f"{_database(spark)}.current"
    register.create_register(spark, _rows(spark, [("1", "RU"), ("2", "DE")]), table)
    register.upsert_register(spark, _change_rows(spark, ("2", "FR", 5, "a"), ("3", "US", 6, "a")), table)
    merged = register.read_register(spark, table)
    assert 0 < _widest_shuffle(merged._jdf.queryExecution().executedPlan().initialPlan()) <= 3
    assert {r.registration_number for r in merged.collect()} == {"1", "2", "3"}
