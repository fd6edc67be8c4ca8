"""Nearest neighbours of many vectors, by searching a graph index of every shard.

Distinct vectors are dealt into shards by hash; each shard becomes one index
row with its vectors and their graph.  Queries go to every shard in blocks,
and the best finds of all shards are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markreg.llm.vector_graph import beam_search, build_graph
from markreg.session import checkpointed

# Distinct vectors per shard and queries per block, on average; they bound a task's memory.
SHARD_VECTORS = 10_000
BLOCK_QUERIES = 2_000
SEARCH_BEAM = 256
# Queries that move through a graph together.
SEARCHED_AT_ONCE = 250


def usable(vector: Column) -> Column:
    """True for vectors with a component other than 0 whose components are all finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def scaled(vectors: np.ndarray, like: np.ndarray | None = None) -> np.ndarray:
    """`vectors` divided by a power of two that brings those of `like` near 1, so that no square overflows."""
    largest = np.abs(vectors if like is None else like).max()
    return np.ldexp(vectors, -int(np.frexp(largest)[1]))


def build_index(spark: SparkSession, vectors: DataFrame, copies: int) -> DataFrame:
    """One row per shard of `vectors` (`vec_id`, `embedding`): its vectors, their ids and their graph.

    Equal vectors become one vertex that keeps its `copies` smallest ids.
    Vectors of different lengths never share a shard.  Unusable vectors and
    rows with a NULL id take no part.
    """
    known = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(
        usable(F.col("embedding")) & F.col("vec_id").isNotNull()
    )
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = checkpointed(
        spark,
        known.distinct()
        .withColumn("place", place)
        .filter(F.col("place") <= copies)
        .groupBy("embedding")
        .agg(F.array_sort(F.collect_list("vec_id")).alias("vec_ids"))
        .withColumn("width", F.size("embedding")),
    )
    shards = distinct.count() // SHARD_VECTORS + 1

    def build(table: pa.Table) -> pa.Table:
        whole = np.array(table["embedding"].combine_chunks().flatten()).reshape(table.num_rows, -1)
        graph, start = build_graph(scaled(whole))
        return pa.table(
            {
                "width": table["width"][:1],
                "shard": table["shard"][:1],
                "vectors": pa.array([whole.tobytes()], pa.binary()),
                "graph": pa.array([graph.tobytes()], pa.binary()),
                "start": pa.array([start], pa.int32()),
                "vec_ids": pa.array([table["vec_ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
            }
        )

    index = (
        distinct.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))
        .groupBy("width", "shard")
        .applyInArrow(
            build, "width int, shard int, vectors binary, graph binary, start int, vec_ids array<array<long>>"
        )
    )
    return checkpointed(spark, index)


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The `k` nearest vectors found per query: `query_id`, `rank`, `vec_id`, `score`.

    `queries` has `vec_id` and `embedding`.  `score` is the Euclidean
    distance; ties go to the smaller id, and a query never finds its own id.
    The index must hold at least `k` + 1 copies of equal vectors.  A query
    gets fewer rows only if the index has fewer vectors of its length.
    """
    asked = queries.select(
        F.col("vec_id").alias("query_id"), F.col("embedding").cast("array<double>").alias("embedding")
    ).filter(usable(F.col("embedding")) & F.col("query_id").isNotNull())
    blocks = asked.count() // BLOCK_QUERIES + 1
    asked = asked.distinct().withColumns(
        {"width": F.size("embedding"), "block": F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")}
    )
    shards = index.select(F.col("width").alias("width"), F.col("shard").alias("shard"))
    sent = asked.join(shards, "width")
    offered = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    key = ["width", "shard", "block"]

    def find(shard: pa.Table, block: pa.Table) -> pa.Table:
        rows: list[tuple[int, int, float]] = []
        if shard.num_rows and block.num_rows:
            rows = list(_nearest_of_shard(shard.to_pylist()[0], block, k))
        columns = zip(*rows) if rows else ((), (), ())
        kinds = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table({name: pa.array(column, kind) for (name, kind), column in zip(kinds.items(), columns)})

    found = (
        offered.groupBy(*key)
        .cogroup(sent.groupBy(*key))
        .applyInArrow(find, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _nearest_of_shard(shard: dict, block: pa.Table, k: int) -> Iterator[tuple[int, int, float]]:
    """The best `k` finds of one shard for each query of a block."""
    whole = np.frombuffer(shard["vectors"]).reshape(-1, shard["width"])
    vectors = scaled(whole)
    graph = np.frombuffer(shard["graph"], dtype=np.int32).reshape(len(whole), -1)
    targets = np.array(block["embedding"].combine_chunks().flatten()).reshape(block.num_rows, -1)
    query_ids = block["query_id"].to_pylist()
    width = min(max(SEARCH_BEAM, 2 * k), len(whole))
    for cut in range(0, len(targets), SEARCHED_AT_ONCE):
        some = targets[cut : cut + SEARCHED_AT_ONCE]
        ids, _ = beam_search(vectors, graph, shard["start"], scaled(some, whole), width)
        for query_id, target, near in zip(query_ids[cut:], some, ids):
            near = near[near >= 0]
            size = np.abs(whole[near] - target).max() or 1.0
            exact = size * np.sqrt((((whole[near] - target) / size) ** 2).sum(axis=1))
            # All that are as near as the last one wanted, so that ids decide between them.
            enough = np.partition(exact, k)[k] if len(exact) > k else np.inf
            finds = [
                (score, vec_id)
                for at in np.flatnonzero(exact <= enough)
                for score, vec_id in ((float(exact[at]), vec_id) for vec_id in shard["vec_ids"][near[at]])
                if vec_id != query_id
            ]
            for score, vec_id in sorted(finds)[:k]:
                yield query_id, vec_id, score
