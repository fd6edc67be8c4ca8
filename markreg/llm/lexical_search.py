"""Ranked search by words, over an index whose documents are grouped by length.

How much a word adds to a document's score depends on the word's weight, how
often it occurs there, and the document's normaliser, which follows from its
length.  An index shard therefore groups its documents into strata of equal
normaliser and lists each word's documents by stratum and frequency: the impact
of such a run is worked out once.  A stratum's best run of each word bounds its
scores; strata are visited from the highest bound down, until no other can reach
the best documents found.

All scores are whole numbers, so they don't depend on the order of additions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from markreg.session import checkpointed

# ASCII letters in lower case, digits and all bytes of other characters; blanks for the rest.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Bytes of a text that are split at a time.
TEXT_BYTES = 16_000_000
# Pairs of a document and a term from which a shard is closed.
SHARD_PAIRS = 1_000_000
# Bytes of queries that every task holds; more queries are taken in several passes.
QUERY_BYTES = 16_000_000
# Normalisers are `LENGTH_SHARE` per cent of the document's length beside the mean, and a constant.
LENGTH_SHARE = 90
# Strata visited first; each further step visits twice as many.
FIRST_STRATA = 8

SHARD_SCHEMA = (
    "doc_ids array<long>, norms array<long>, terms array<string>, term_docs array<long>, term_runs array<long>, "
    "run_stratum array<int>, run_tf array<long>, run_docs array<long>, postings array<int>"
)


def _terms(text: bytes | None) -> Iterator[list[bytes]]:
    """All terms of a whole text, in lists of bounded size."""
    data, at = (text or b"").translate(TERM_BYTES), 0
    while at < len(data):
        end = data.find(b" ", at + TEXT_BYTES)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def term_counts(text: bytes | None) -> Counter[bytes]:
    """How often each term occurs in a whole text."""
    counts = Counter()
    for terms in _terms(text):
        counts.update(terms)
    return counts


def _totals(texts: DataFrame) -> tuple[int, int]:
    """The number of documents with a term, and of all terms with repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [sum(map(len, _terms(text.as_py()))) for text in batch["text"]]
            found = {"documents": [sum(map(bool, lengths))], "length": [sum(lengths)]}
            yield pa.RecordBatch.from_pydict(found)

    counted = texts.select("text").mapInArrow(run, "documents long, length long")
    documents, length = counted.agg(F.sum("documents"), F.sum("length")).first()
    return documents or 0, length or 0


@dataclass(frozen=True)
class Index:
    """`shards` as a table, the number of documents with a term, and of all terms with repeats."""

    shards: DataFrame
    documents: int
    length: int


def _shard(doc_ids: list[int], norms: list[int], counts: list[Counter[bytes]]) -> pa.RecordBatch:
    """One shard as a row of `SHARD_SCHEMA`."""
    pairs = pa.array((term for own in counts for term in own), pa.binary()).dictionary_encode()
    term = pairs.indices.to_numpy()
    tf = np.fromiter((n for own in counts for n in own.values()), np.int64, len(term))
    doc = np.repeat(np.arange(len(counts), dtype=np.int32), [len(own) for own in counts])
    norms, strata = np.unique(np.array(norms, dtype=np.int64), return_inverse=True)
    stratum = strata.astype(np.int32)[doc]
    order = np.lexsort((doc, tf, stratum, term))
    term, stratum, tf, doc = term[order], stratum[order], tf[order], doc[order]
    new_run = (np.diff(term) != 0) | (np.diff(stratum) != 0) | (np.diff(tf) != 0)
    runs = np.concatenate(([0], np.flatnonzero(new_run) + 1))
    terms = np.arange(len(pairs.dictionary) + 1)
    columns = (
        pa.array(doc_ids, pa.int64()),
        norms,
        pairs.dictionary.cast(pa.string()),
        np.diff(np.searchsorted(term, terms)),
        np.searchsorted(term[runs], terms),
        stratum[runs],
        tf[runs],
        np.concatenate((runs, [len(doc)])),
        doc,
    )
    names = [column.split()[0] for column in SHARD_SCHEMA.split(", ")]
    arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns]
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(a)], a) for a in arrays], names=names)


def build_index(spark: SparkSession, docs: DataFrame) -> Index:
    """An index of all `docs` (`doc_id`, `text`), built where they are read.

    Terms are runs of letters and digits, with A-Z in lower case; other
    characters beyond ASCII count as letters.  NULL and termless texts are
    left out, and so are rows without an id; repeated rows are documents of
    their own.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    documents, total = _totals(texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, norms, counts, pairs = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                own = term_counts(text.as_py())
                if own:
                    ids.append(doc_id)
                    norms.append(100 - LENGTH_SHARE + LENGTH_SHARE * own.total() * documents // total)
                    counts.append(own)
                    pairs += len(own)
                if pairs >= SHARD_PAIRS:
                    yield _shard(ids, norms, counts)
                    ids, norms, counts, pairs = [], [], [], 0
        if ids:
            yield _shard(ids, norms, counts)

    return Index(checkpointed(spark, texts.mapInArrow(run, SHARD_SCHEMA)), documents, total)


class Shard:
    """A shard's columns as arrays."""

    def __init__(self, batch: pa.RecordBatch, row: int) -> None:
        columns = {name: batch[name][row].values for name in batch.schema.names}
        self.terms = columns.pop("terms")
        self.columns = {name: values.to_numpy() for name, values in columns.items()}
        self.scores = np.zeros(len(self.columns["doc_ids"]), dtype=np.int64)

    def best(self, terms: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """The `k` documents of the highest scores above 0 for some terms (number, weight): score and id."""
        c = self.columns
        norms, bounds = c["norms"], np.zeros(len(c["norms"]), dtype=np.int64)
        runs, impacts = [], []
        for term, weight in terms:
            own = slice(c["term_runs"][term], c["term_runs"][term + 1])
            stratum, tf = c["run_stratum"][own], c["run_tf"][own]
            impact = weight * (1_000_000_000 * tf // (1000 * tf + 8 * norms[stratum]))
            # Frequencies ascend within a stratum, so its last run is its best.
            last = np.flatnonzero(np.diff(stratum, append=-1))
            bounds[stratum[last]] += impact[last]
            runs.append(np.arange(own.start, own.stop))
            impacts.append(impact)
        if not runs:
            return []
        runs, impacts = np.concatenate(runs), np.concatenate(impacts)
        # Each run's place in the order of visits, from the highest bound down.
        visits = np.argsort(-bounds, kind="stable")
        turn = np.empty_like(visits)
        turn[visits] = np.arange(len(visits))
        turn = turn[c["run_stratum"][runs]]
        scores, start, step, least = self.scores, 0, FIRST_STRATA, 1
        scores[:] = 0
        while start < len(visits) and bounds[visits[start]] >= least:
            now = (turn >= start) & (turn < start + step)
            first, sizes = c["run_docs"][runs[now]], c["run_docs"][runs[now] + 1] - c["run_docs"][runs[now]]
            places = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            np.add.at(scores, c["postings"][places], np.repeat(impacts[now], sizes))
            if len(scores) > k:
                least = max(1, int(np.partition(scores, -k)[-k]))
            start, step = start + step, 2 * step
        found = np.flatnonzero(scores >= least)
        ids = c["doc_ids"][found]
        return [(int(scores[found[at]]), int(ids[at])) for at in np.lexsort((ids, -scores[found]))[:k]]


def _weights(index: Index, terms: pa.Array) -> dict[str, int]:
    """The weight of each of `terms` that the index holds; rare terms weigh more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, docs in zip(batch["terms"], batch["term_docs"]):
                known = pc.is_in(own.values, value_set=terms)
                yield pa.RecordBatch.from_arrays([own.values.filter(known), docs.values.filter(known)], names=["term", "n"])

    counted = index.shards.select("terms", "term_docs").mapInArrow(run, "term string, n long").groupBy("term").agg(F.sum("n"))
    return {term: math.floor(1000 * math.log((2 * index.documents + 2) / (2 * n + 1))) for term, n in counted.collect()}


def search(index: Index, items: DataFrame, k: int) -> DataFrame:
    """The `k` documents of highest score for each of `items` (`item_id`, `text`), best first.

    Columns: `item_id`, `rank` from 1, `doc_id` and `score`; equal scores by
    ascending `doc_id`.  Only scores above 0 are returned, so an item without
    a known term has no row.  Rows with one `item_id` are one query of all
    their terms.  Queries beyond `QUERY_BYTES` take further passes over the
    index.
    """
    kind = items.schema["item_id"].dataType
    known = items.select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    blocks = (known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1

    def run(queries: list[tuple], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = pa.array(sorted({term for _, own in queries for term in own}), pa.string())
        for batch in batches:
            for row in range(batch.num_rows):
                shard = Shard(batch, row)
                places = dict(zip(terms.to_pylist(), pc.index_in(terms, value_set=shard.terms).to_pylist()))
                found = []
                for item_id, own in queries:
                    held = [(places[term], weight) for term, weight in own.items() if places[term] is not None]
                    found += [(item_id, doc_id, score) for score, doc_id in shard.best(held, k)]
                ids, docs, scores = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, to_arrow_type(kind)), pa.array(docs, pa.int64()), pa.array(scores, pa.int64())],
                    names=["item_id", "doc_id", "score"],
                )

    def passes() -> Iterator[DataFrame]:
        for block in range(blocks):
            asked: dict[object, set[str]] = {}
            for item_id, text in known.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
                asked.setdefault(item_id, set()).update(term.decode() for term in term_counts(text))
            weights = _weights(index, pa.array(sorted(set().union(*asked.values())), pa.string()))
            queries = [(item_id, {t: weights[t] for t in sorted(own) if weights.get(t)}) for item_id, own in asked.items()]
            yield index.shards.mapInArrow(partial(run, queries), f"item_id {kind.simpleString()}, doc_id long, score long")

    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    best = reduce(DataFrame.unionByName, passes()).withColumn("rank", F.row_number().over(order))
    return best.filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
