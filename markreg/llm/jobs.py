"""Runnable jobs over a folder of corpus tables: `job(spark, folder) -> DataFrame`.

The folder holds the parquet tables `documents`, `labels`, `embeddings` and
`benchmark`.  Vocabulary files are read from the folder that the environment
variable TOKENIZER_DIR names, on the executors too.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markreg.llm import decontamination, language_id, lexical_search, mixture, neighbours, packing, prefix_trie
from markreg.llm import quality, shards, simhash, token_counts
from markreg.sources.tables import read_table

HELD_OUT_REMAINDER = 2
NEIGHBOURS = 10
SHARDS = 16
# Weights of the sources of a mix, in the order of their names and from the first again.
SOURCE_WEIGHTS = (5, 2, 1)
RANKED_DOCUMENTS = 10


def vocabulary(name: str) -> str:
    """Path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """True for the fixed quarter of documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT_REMAINDER


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    profiles = language_id.fit_profiles(docs.filter(~held_out()))
    return language_id.identify(docs.select("doc_id", held_out().alias("held_out"), "text"), profiles).drop("text")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and packed into training sequences, one row per piece, without the ids themselves."""
    docs = read_table(spark, folder, "documents")
    return packing.pack(docs, vocabulary("byte_bpe_50k.tiktoken"), with_ids=False)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, to budget a training run and find over-long texts."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = quality.fit_quality(docs, read_table(spark, folder, "labels").filter(~held_out()))
    return quality.score_quality(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one, to judge how well an embedding groups texts."""
    vectors = read_table(spark, folder, "embeddings")
    index = neighbours.build_index(spark, vectors, copies=NEIGHBOURS + 1)
    return neighbours.search(index, vectors.filter(F.col("vec_id") % 100 == 0), NEIGHBOURS)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 16 shards of near-equal bytes; each shard holds a range of text lengths."""
    docs = read_table(spark, folder, "documents")
    # Both are properties of the text, so copies of a text meet in one shard.
    dimensions = [F.octet_length("text"), F.crc32("text") / F.lit(2.0**16)]
    placed = shards.split_evenly(spark, docs, dimensions, SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of the benchmark, edited copies included, with the passage's place."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(spark, read_table(spark, folder, "documents"))


def prefix_report(spark: SparkSession, turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every shared beginning of conversations, with what caching it would save; `ends_sha256` names those that end there."""
    trie = prefix_trie.prefix_trie(spark, turns, conversations)
    none = F.lit(hashlib.sha256().hexdigest())
    return trie.nodes.join(prefix_trie.end_digests(trie), "node", "left").select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", none).alias("ends_sha256"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes in which few sources dominate less than in the corpus."""
    docs = read_table(spark, folder, "documents")
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*map(F.lit, SOURCE_WEIGHTS))[number % len(SOURCE_WEIGHTS)]
    weights = docs.select("source").distinct().select("source", weight.alias("weight"))
    taken = F.aggregate("draws.words", F.lit(0).cast("long"), lambda total, words: total + words)
    return mixture.mix(spark, docs, weights, SHARDS).select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    index = lexical_search.build_index(spark, read_table(spark, folder, "documents"))
    return lexical_search.search(index, read_table(spark, folder, "benchmark"), RANKED_DOCUMENTS)
