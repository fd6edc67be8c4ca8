"""Connected components and gapless numbers against plain Python."""

import contextlib
import random

import pytest

from markreg.operators.components import connected_components
from markreg.operators.duplicates import snapshot_dedup
from markreg.operators.joins import with_group_values
from markreg.operators.numbering import number_in_groups, number_in_order
from markreg.operators.related import related_groups
from markreg.session import session_conf
from pyspark.sql import functions as F


def brute_components(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_random_graph_with_loops_repeats_and_nulls(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)]
    edges += [(5, 5), (None, 3), *edges[:20], *[(b, a) for a, b in edges[:20]]]
    found = connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == brute_components(edges)


def test_empty_graph(spark):
    assert connected_components(spark, spark.createDataFrame([], "a long, b long")).collect() == []


def test_long_path_that_meets_its_smallest_number_last(spark):
    """The family 1 - n - (n-1) - ... - 2 settles although labels must travel its whole length."""
    n = 1000
    path = [1, *range(n, 1, -1)]
    pairs = spark.createDataFrame(
        [(str(a), str(b)) for a, b in zip(path, path[1:])], "registration_number string, related_number string"
    )
    rows = related_groups(spark, pairs).collect()
    assert len(rows) == n
    assert {(r.group_id, r.group_size) for r in rows} == {("1", n)}


@pytest.mark.parametrize("block_rows", [7, 1000])
def test_numbers_within_groups_are_gapless(spark, block_rows):
    df = spark.range(500).withColumn("g", F.when(F.col("id") < 400, 0).when(F.col("id") < 450, 1))
    rows = number_in_groups(df, "g", "id", "slot", block_rows).collect()
    for group in (0, 1, None):
        slots = sorted(r.slot for r in rows if r.g == group)
        assert slots == list(range(len(slots))) and slots


def test_numbers_in_order_over_several_ranges(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v"))
    rows = number_in_order(spark, df, [F.col("v").desc()], "position").collect()
    assert all(r.position == 5000 - r.v for r in rows)


def test_hot_keys_are_split_over_tasks(spark):
    """A node with most of the edges, and a number with most of the rows, are each read by several tasks."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    n = 200_000
    key = F.when(F.col("id") % 10 > 0, 7).otherwise(F.col("id"))
    edges = spark.range(0, n, 1, 20).select(key.alias("node"), F.col("id").alias("other"))
    rows = edges.select(F.col("node").cast("string").alias("registration_number"), F.col("other").cast("string"))
    joined = {
        "components": with_group_values(edges, ["node"], F.min("other").alias("least")),
        "duplicates": snapshot_dedup(rows, rows.columns),
    }
    with contextlib.ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(session_conf(spark, name, value))
        for name, df in joined.items():
            assert len(df.collect()) == n
            assert "skew=true" in df._jdf.queryExecution().executedPlan().toString(), name


def test_whole_rows_are_shuffled_once_to_find_copies(spark):
    rows = spark.range(2000).select((F.col("id") % 1500).cast("string").alias("registration_number"), (F.col("id") % 1600).alias("other"))
    with session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        found = snapshot_dedup(rows, rows.columns)
        plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 1
    assert found.count() == 2000 and found.filter("conflict").count() == 1000
