"""Connected components of a graph given as a table of edges.

Alternates two steps until the edges form stars around each component's
smallest node.  The large-star step links every larger neighbour of a node
to the smallest node it knows; the small-star step does the same with the
smaller neighbours.  Both are a minimum per node and a join back, so no
neighbour list is ever gathered in one place and a node with very many
links is split by adaptive execution (see `joins.with_group_values`).  The number of rounds grows with the
square of the logarithm of the component size at most, long paths included,
so there is no limit on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markreg.operators.joins import with_group_values
from markreg.session import stored


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_values(edges, ["node"], F.min("other").alias("least"))


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a sum of their hashes: equal for equal sets of edges."""
    row = edges.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
    ).first()
    return tuple(row)


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Per node of `edges` (two long columns): `node` and `component`, the smallest node it reaches.

    Repeated edges, edges in either direction and loops are allowed; a node
    whose only edge is a loop is not returned, NULL ends are ignored, and an
    empty table gives an empty result.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    links = edges.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    stars = stored(spark, links.distinct(), "components")
    state = _state(stars)
    while state[0]:
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (
            _smallest_neighbour(both)
            .filter(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.least("least", "node").alias("other"))
        )
        small = _smallest_neighbour(large).select(
            F.explode(
                F.array(
                    F.struct(F.col("node"), F.col("least").alias("other")),
                    F.struct(F.col("other").alias("node"), F.col("least").alias("other")),
                )
            ).alias("edge")
        ).select("edge.*")
        stars = stored(spark, small.filter(F.col("node") != F.col("other")).distinct(), "components")
        before, state = state, _state(stars)
        if state == before:
            break
    roots = stars.select(F.col("other").alias("node")).distinct()
    return stars.select("node", F.col("other").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
