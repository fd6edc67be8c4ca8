"""A training corpus from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes the documents that the one before it kept.  `run` writes
every stage's result as Parquet into a new folder under the shared
checkpoint folder, so a lost executor repeats one stage's tasks at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markreg.llm import decontamination, language_id, packing, quality, simhash
from markreg.llm.jobs import held_out, vocabulary
from markreg.session import run_dir
from markreg.sources.tables import read_table


def _judged(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], wanted: str, lang: Column | None = None) -> DataFrame:
    """The rows of `docs` that `judge` finds `wanted`, with their own columns, whatever columns `judge` adds."""
    names = {c: c if c == "text" else f"column_{n}" for n, c in enumerate(docs.columns)}
    kept = judge(docs.toDF(*names.values())).filter(wanted)
    columns = {c: F.col(name) for c, name in names.items()}
    if lang is not None:
        columns["lang"] = F.coalesce(columns["lang"], lang)
    return kept.select(*(column.alias(c) for c, column in columns.items()))


def in_a_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language, which have no letter; note the language of those that don't name theirs.

    If no document names its language, none can be told apart and all stay.
    """
    profiles = language_id.fit_profiles(docs.filter(~held_out()))
    if not profiles.languages:
        return docs
    wanted = f"lang_pred != '{language_id.UNDETERMINED}'"
    return _judged(docs, lambda own: language_id.identify(own, profiles), wanted, F.col("lang_pred"))


def of_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model, learned from the labels, rates below its threshold.

    Without labels of both kinds for these documents there is nothing to learn, and all stay.
    """
    labels = read_table(spark, folder, "labels").filter(~held_out())
    kinds = labels.filter(F.col("quality").isin(0, 1)).join(docs.select("doc_id"), "doc_id", "left_semi")
    if kinds.select("quality").distinct().count() < 2:
        return docs
    model = quality.fit_quality(docs, labels)
    return _judged(docs, lambda own: quality.score_quality(own, model), "predicted = 1")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(spark, docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.remove_leaks(docs, read_table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents' tokens into training sequences; every piece names its document's language."""
    named = docs.select(F.struct("doc_id", "lang").alias("doc_id"), "text")
    pieces = packing.pack(named, vocabulary("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id.doc_id", *pieces.columns[1:], "doc_id.lang")


STAGES = [
    ("language", in_a_language),
    ("quality", of_good_quality),
    ("near_copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the `documents` of `folder`; the packed pieces."""
    docs, results = read_table(spark, folder, "documents"), run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{results}/{number}_{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
