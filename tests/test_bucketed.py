"""Snapshots stored in buckets by number: joins without a shuffle, hot numbers included."""

from __future__ import annotations

from pyspark.sql import functions as F

from markreg import jobs
from markreg.operators.holders import expiry_moves
from markreg.session import session_conf
from markreg.sinks.bucketed import fitting_buckets, write_bucketed


def _snapshot(spark, day: str):
    """Made-up registrations; number 7 has half of all rows, one number is NULL, the last has no real date."""
    number = F.when(F.col("id") % 2 == 0, F.lit(7)).otherwise(F.nullif(F.col("id"), F.lit(1)))
    date = F.when(F.col("id") == 1999, F.lit("2030-02-31")).when(F.col("id") % 5 == 0, F.lit(day)).otherwise("01.03.2030")
    return spark.range(2000).select(number.cast("string").alias("registration_number"), date.alias("expiration_date"))


def test_join_by_number_has_no_exchange(spark):
    _, db = jobs.workspace(spark, "bucketed_test")
    for name, day in (("old", "2031-01-01"), ("new", "2041-01-01")):
        write_bucketed(_snapshot(spark, day), f"{db}.{name}", 8)
    with session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        moves = expiry_moves(spark.table(f"{db}.old"), spark.table(f"{db}.new"))
        got = {tuple(map(str, row)) for row in moves.collect()}
        plan = moves._jdf.queryExecution().executedPlan().toString()
    moved = {7} | {n for n in range(3, 2000, 2) if n % 5 == 0}
    assert got == {(str(n), "2031-01-01", "2041-01-01") for n in moved}
    assert "Exchange" not in plan and "Bucketed: true" in plan
    assert spark.table(f"{db}.old").count() == 2000


def test_buckets_grow_by_doubling():
    assert [fitting_buckets(n) for n in (0, 8_000_000, 15_999_999, 16_000_000)] == [8, 16, 16, 32]
