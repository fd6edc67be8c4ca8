"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are cut into parts (`bit_parts`); those that agree in a part,
apart from its threshold, share a key.  The fingerprints under one key are
compared in one task, which returns just enough links to connect those
that are close, never all pairs.  Keys with very many fingerprints are
divided into blocks, and every pair of blocks is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markreg.llm.bit_parts import BITS, Part, choose_parts
from markreg.operators.components import connected_components
from markreg.operators.joins import small_side
from markreg.session import checkpointed

SHINGLE_WORDS = 3
DISTANCE = 3
HASH_SEED = 42
# Distinct fingerprints from which the parts are chosen, at most; results don't depend on them.
SAMPLED_FINGERPRINTS = 2_000
# Fingerprints under one key that are compared at once.
BLOCK_ROWS = 20_000
# Comparisons made in one step; bounds memory.
COMPARED_AT_ONCE = 4_000_000
# Shingles whose bits are added up in one step.
SHINGLES_AT_ONCE = 50_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a whole text; 0 if it has no word.

    A bit is 1 if more than half of the hashes of all shingles, repeats
    included, have it.  A text of fewer words is one shingle.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    size = min(shingle_words, len(found))
    digest = xxhash.xxh64_intdigest
    shingles = map(b" ".join, zip(*(found[k:] for k in range(size))))
    hashes = np.array([digest(shingle, HASH_SEED) for shingle in shingles], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for cut in range(0, len(hashes), SHINGLES_AT_ONCE):
        some = hashes[cut : cut + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """`doc_id` and `bits`, the fingerprint as a signed 64-bit number, per row of `docs`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), shingle_words) for text in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], names=["doc_id", "bits"])

    texts = docs.select("doc_id", "text")
    return texts.mapInArrow(run, texts.select("doc_id", F.lit(0).cast("long").alias("bits")).schema)


def close_links(values: np.ndarray, distance: int) -> np.ndarray:
    """Index pairs that connect all of `values` (distinct uint64) within `distance` bits, directly or through others.

    A search from one value after another, each time only among those not
    reached yet; a value is returned once as the second of a pair.
    """
    left, links = np.arange(len(values)), []
    if len(values) ** 2 <= COMPARED_AT_ONCE:
        close = np.bitwise_count(values[:, None] ^ values) <= distance
        if np.count_nonzero(close) == len(values):
            return np.zeros((0, 2), dtype=np.int64)
    while left.size:
        front, left = left[:1], left[1:]
        while front.size and left.size:
            some = front[: max(1, COMPARED_AT_ONCE // left.size)]
            front = front[some.size :]
            close = np.bitwise_count(values[some][:, None] ^ values[left]) <= distance
            reached = close.any(axis=0)
            if reached.any():
                links.append(np.stack((some[close[:, reached].argmax(axis=0)], left[reached]), axis=1))
                front, left = np.concatenate((front, left[reached])), left[~reached]
    return np.concatenate(links) if links else np.zeros((0, 2), dtype=np.int64)


def find_links(spark: SparkSession, known: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links between rows of `known` (`bits` distinct, `least` an id each): pairs `a`, `b` of ids.

    Every two fingerprints within `distance` bits are connected by links,
    and every link is such a pair.
    """
    rows = known.count()
    sample = known.select("bits").orderBy(F.xxhash64("bits")).limit(SAMPLED_FINGERPRINTS).toPandas()["bits"]
    parts = choose_parts(sample.to_numpy(np.int64).view(np.uint64), rows, distance)
    keyed = known.select("bits", "least", F.explode(F.array(*_keys(parts))).alias("key"))
    crowded = (
        keyed.groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > BLOCK_ROWS)
        .select("key", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("bits", F.lit("block")), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least(other, block).alias("low"), F.greatest(other, block).alias("high")),
    )
    dealt = (
        keyed.join(crowded, "key", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .select("key", F.explode(pairs).alias("pair"), "bits", "least")
        .select("key.*", "pair.*", "bits", "least")
    )
    place = ["part", "value", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for table, last in _with_last(batches):
            table = np.concatenate((*held, table))
            change = np.flatnonzero((table[1:, :4] != table[:-1, :4]).any(axis=1)) + 1
            starts = np.concatenate(([0], change, [len(table)]))
            whole = starts if last else starts[:-1]
            held = [table[whole[-1] :]]
            found = []
            for at in np.flatnonzero(np.diff(whole) > 1):
                group = table[whole[at] : whole[at + 1]]
                ids = group[:, 5]
                found.append(ids[close_links(group[:, 4].copy().view(np.uint64), distance)])
            if found:
                a, b = np.concatenate(found).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return (
        dealt.repartition(*place)
        .sortWithinPartitions(*place)
        .select(*(F.col(c).cast("long") for c in (*place, "bits", "least")))
        .mapInArrow(run, "a long, b long")
        .distinct()
    )


def _keys(parts: list[Part]) -> list:
    return [
        F.struct(F.lit(number).alias("part"), F.col("bits").bitwiseAND(F.lit(mask)).alias("value"))
        for number, mask in enumerate(mask for part in parts for mask in part.masks())
    ]


def _with_last(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, bool]]:
    """The batches as arrays of rows, and an empty one marked as the last."""
    for batch in batches:
        yield np.stack([column.to_numpy() for column in batch.columns], axis=1), False
    yield np.zeros((0, 6), dtype=np.int64), True


def near_duplicates(
    spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE
) -> DataFrame:
    """Per row of `docs`: `doc_id`, `fingerprint` (16 hexadecimal digits) and `component_id`.

    Documents whose fingerprints differ in at most `distance` bits are
    linked; `component_id` is the smallest `doc_id` (a long) that links
    reach, its own included.  Texts without words, NULL texts included, have
    fingerprint 0 and are linked like any other.  A row with a NULL id
    belongs to the component of its fingerprint but gives it no id.
    """
    marked = checkpointed(spark, fingerprints(docs, shingle_words))
    known = checkpointed(spark, marked.groupBy("bits").agg(F.min("doc_id").alias("least")))
    named = known.filter(F.col("least").isNotNull())
    groups = connected_components(spark, find_links(spark, named, distance))
    component = F.coalesce("component", "least").alias("component_id")
    classes = known.join(groups, F.col("least") == F.col("node"), "left").select("bits", component)
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return marked.join(classes, "bits").select("doc_id", digits, "component_id")


def keep_one_of_each(
    spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE
) -> DataFrame:
    """`docs` with only one row of each group of near duplicates: that of the smallest `doc_id`, NULL last.

    Groups are formed by texts alone, so different texts stay even if they
    share a `doc_id` or have none.  All columns pass through.
    """
    # Tells rows of one id apart; rows that agree in both are copies.
    digest = F.xxhash64(docs["text"])
    marked = checkpointed(spark, fingerprints(docs.select(F.struct("doc_id", digest.alias("digest")).alias("doc_id"), "text")))
    known = marked.select("bits").distinct()
    groups = connected_components(spark, find_links(spark, known.select("bits", F.col("bits").alias("least")), distance))
    order = F.struct(F.col("doc_id.doc_id").isNull(), "doc_id")
    members = marked.join(groups, F.col("bits") == F.col("node"), "left").select(
        F.coalesce("component", "bits").alias("group"), order.alias("member")
    )
    repeated = checkpointed(
        spark,
        members.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.min("member").alias("first")).filter("n > 1"),
    )
    touched = checkpointed(
        spark,
        members.join(small_side(repeated), "group")
        .select("member.doc_id.*", (F.col("member") == F.col("first")).alias("stays"))
        .distinct(),
    )
    first = touched.filter("stays")

    def same(some: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(some["doc_id"]) & (digest == some["digest"])

    alone = docs.join(small_side(touched), same(touched), "left_anti")
    chosen = docs.join(small_side(first), same(first), "left_semi")
    return alone.unionByName(chosen.dropDuplicates(["doc_id", "text"]))
