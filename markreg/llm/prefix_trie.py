"""Shared beginnings of conversations, as the nodes of a trie.

Conversations are dealt into shards of consecutive ids.  A shard keeps one
bitmap of conversations per position and turn; intersecting a node's bitmap
with those of the next position gives its children, so each node costs one
intersection.  Nodes of different shards are the same if their turns are, and
are merged by a digest of all turns so far.

Totals over whole subtrees need no walk from the leaves up: every node belongs
to the smallest conversation that passes through it, and what a conversation's
nodes add up to is counted once at each node on its path.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markreg.session import checkpointed

# Turns that one shard holds; a longer conversation is a shard of its own.
SHARD_TURNS = 16_384
ROOT = bytes(16)
NODE_SCHEMA = (
    "node binary, parent binary, depth long, chars long, conv_id long, n_convs long, "
    "weight long, leaves long, ends array<long>"
)


@dataclass
class Shard:
    """Some conversations in the order of their ids, each with its turns' digests and lengths."""

    ids: list[int] = field(default_factory=list)
    turns: list[list[tuple[bytes, int]]] = field(default_factory=list)
    weights: list[tuple[int, int]] = field(default_factory=list)

    def nodes(self) -> Iterator[tuple]:
        """Every node of the shard's trie, parents first, as a row of `NODE_SCHEMA`."""
        postings: dict[tuple[int, bytes], int] = defaultdict(int)
        ended: dict[int, int] = defaultdict(int)
        for number, own in enumerate(self.turns):
            ended[len(own)] |= 1 << number
            for depth, (turn, _) in enumerate(own):
                postings[depth, turn] |= 1 << number
        weights = np.array(self.weights, dtype=np.int64)
        weighted = weights.any()
        left = [(ROOT, None, 0, 0, (1 << len(self.ids)) - 1)]
        while left:
            node, parent, depth, chars, members = left.pop()
            ends = members & ended.get(depth, 0)
            total = weights[_places(members)].sum(axis=0).tolist() if weighted else (0, 0)
            own_ends = [self.ids[n] for n in _places(ends)]
            yield node, parent, depth, chars, self.ids[_lowest(members)], members.bit_count(), *total, own_ends
            longer = members ^ ends
            while longer:
                turn, length = self.turns[_lowest(longer)][depth]
                child = longer & postings[depth, turn]
                left.append((hashlib.blake2b(node + turn, digest_size=16).digest(), node, depth + 1, length, child))
                longer ^= child


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _places(bits: int) -> list[int] | np.ndarray:
    """The numbers of all bits that are set."""
    if bits.bit_count() < 2:
        return [_lowest(bits)] if bits else []
    octets = np.frombuffer(bits.to_bytes(bits.bit_length() // 8 + 1, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(octets, bitorder="little"))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """Cut turns sorted by conversation into shards."""
    shard, turns = Shard(), 0

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))
        yield None, None, None, None, None

    conv, own, weight = None, [], (0, 0)
    for conv_id, digest, chars, *found in rows():
        if conv_id != conv:
            if conv is not None:
                if shard.ids and turns + len(own) > SHARD_TURNS:
                    yield shard
                    shard, turns = Shard(), 0
                shard.ids.append(conv)
                shard.turns.append(own)
                shard.weights.append(weight)
                turns += len(own)
            conv, own, weight = conv_id, [], (0, 0)
        if digest is None:
            weight = tuple(found)
        else:
            own.append((digest, chars))
    if shard.ids:
        yield shard


def _walk(turns: DataFrame, weights: DataFrame) -> DataFrame:
    """The nodes of all shards: partial counts, and the sums of the members' `weights` (`conv_id`, `weight`, `leaves`).

    Every row of `weights` stands for a conversation, even one without turns.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.binary(), pa.binary(), *[pa.int64()] * 6, pa.list_(pa.int64()))
        names = [column.split()[0] for column in NODE_SCHEMA.split(", ")]
        for shard in _shards(batches):
            columns = zip(*shard.nodes())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    none = F.lit(None)
    marks = weights.select("conv_id", none.alias("turn"), none.alias("digest"), none.alias("chars"), "weight", "leaves")
    zero = F.lit(0).cast("long")
    rows = marks.unionByName(turns.select("*", zero.alias("weight"), zero.alias("leaves")))
    return (
        rows.repartitionByRange("conv_id")
        .sortWithinPartitions("conv_id", F.col("digest").isNotNull(), "turn", "digest")
        .select("conv_id", "digest", "chars", "weight", "leaves")
        .mapInArrow(run, NODE_SCHEMA)
    )


@dataclass(frozen=True)
class Trie:
    """`nodes`: one row per node; `ends`: per node, the conversations that end there, in runs of ascending ids."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations in `turns` (`conv_id`, `turn`, `role`, `text`).

    A node stands for a distinct sequence of first turns, the root for the
    empty one; conversations that start with it are its members.  Columns of
    `nodes`: `node` and `parent` (digests), `depth`, `conv_id` (the smallest
    member), `parent_conv_id`, `n_convs`, `n_children`, `n_leaves` (childless
    nodes in the subtree) and `saved_chars`, the characters of last texts that
    members after the first share with it, summed over the subtree.

    Turns are ordered by `turn`, NULL first, ties by content; repeated rows are
    repeated turns.  A NULL role or text counts as empty; rows without a
    `conv_id` take no part.  `conversations` names conversations that may have
    no turn.  One task holds a conversation's digests, not its texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = checkpointed(
        spark,
        turns.filter(F.col("conv_id").isNotNull()).select(
            F.col("conv_id").cast("long"),
            "turn",
            F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
            F.length(text).cast("long").alias("chars"),
        ),
    )
    known = said.select("conv_id")
    if conversations is not None:
        known = known.unionByName(conversations.select(F.col("conv_id").cast("long")).filter("conv_id IS NOT NULL"))
    zero = F.lit(0).cast("long")
    found = checkpointed(spark, _walk(said, known.distinct().select("conv_id", zero.alias("weight"), zero.alias("leaves"))))
    merged = found.groupBy("node", "parent", "depth", "chars").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")
    )
    children = merged.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = checkpointed(
        spark,
        merged.join(children, "node", "left")
        .fillna(0, ["n_children"])
        .withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")),
    )
    own = nodes.groupBy("conv_id").agg(
        F.sum("saved").alias("weight"), F.count_if(F.col("n_children") == 0).alias("leaves")
    )
    totals = _walk(said, own).groupBy("node").agg(F.sum("weight").alias("weight"), F.sum("leaves").alias("n_leaves"))
    # The smallest member's own nodes above this one are not in its subtree.
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = (
        nodes.withColumn("above", F.coalesce(F.sum("saved").over(above), F.lit(0)))
        .join(totals, "node")
        .join(parents, "parent", "left")
        .select(
            *("node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
            (F.col("weight") - F.col("above")).alias("saved_chars"),
        )
    )
    return Trie(whole, found.filter(F.size("ends") > 0).select("node", "ends"))


def end_digests(trie: Trie) -> DataFrame:
    """Per node at which a conversation ends: `node` and `ends_sha256`, of the ids in decimal, joined by commas.

    The runs of ids pass through one digest in order, so a node at which very
    many conversations end needs no more memory than another.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
                if own == node:
                    digest.update(b",")
                else:
                    done.append((node, digest))
                    node, digest = own, hashlib.sha256()
                digest.update(",".join(map(str, ids)).encode())
            yield _digest_rows(done)
        yield _digest_rows([(node, digest)])

    return (
        trie.ends.repartition("node")
        .sortWithinPartitions("node", F.col("ends")[0])
        .mapInArrow(run, "node binary, ends_sha256 string")
    )


def _digest_rows(done: list[tuple]) -> pa.RecordBatch:
    rows = [(node, digest.hexdigest()) for node, digest in done if digest]
    nodes, digests = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], names=["node", "ends_sha256"]
    )
