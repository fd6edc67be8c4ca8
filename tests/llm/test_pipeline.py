"""Each stage of the corpus pipeline on small tables that hold odd rows and columns of clashing names."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, score string, predicted int, lang_pred string, id int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels for plain and for shouted texts, and one benchmark item."""
    path = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, int(i < 100)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    items = [(1, "which stone lies under the old river bridge")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    words = {"en": "the river with other thing wash".split(), "de": "der schön ich nicht euch auch".split()}
    good = [" ".join(rng.choices(words["de" if i % 2 else "en"], k=20)) for i in range(100)]
    bad = [" ".join(rng.choices(["BUY!!", "$$$ no", "now###"], k=20)) for _ in range(100)]
    rows = [(i, text, None if i % 10 == 3 else ("en", "de")[i % 2], "old", 7, "x", i) for i, text in enumerate(good + bad)]
    odd = [(None, "12 34", None, None, None, None, None), (900, None, None, None, None, None, None)]
    return spark.createDataFrame(rows + odd, SCHEMA)


def test_languages_are_noted_and_letterless_texts_go(spark, docs, folder):
    kept = pipeline.in_a_language(spark, docs, folder)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    rows = {r.doc_id: r for r in kept.collect()}
    assert set(rows) == set(range(200)) and all(rows[i].lang == "de" for i in range(1, 100, 2))
    assert {(r.score, r.predicted, r.lang_pred) for r in rows.values()} == {("old", 7, "x")}
    unknown = docs.withColumn("lang", F.lit(None).cast("string"))
    assert pipeline.in_a_language(spark, unknown, folder).count() == docs.count()


def test_good_texts_stay_and_all_do_without_labels(spark, docs, folder, tmp_path):
    kept = pipeline.of_good_quality(spark, docs, folder)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    ids = {r.doc_id for r in kept.collect()}
    assert len(ids & set(range(100))) >= 98 and not ids & set(range(102, 200))
    spark.read.parquet(f"{folder}/labels.parquet").limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    assert pipeline.of_good_quality(spark, docs, str(tmp_path)).count() == docs.count()


def test_copies_and_benchmark_passages_go(spark, docs, folder):
    leak = "Well, which stone lies under the old river bridge? Ask."
    more = docs.unionByName(docs.filter("doc_id < 10")).unionByName(docs.limit(1).withColumn("text", F.lit(leak)))
    once = pipeline.without_near_copies(spark, more, folder)
    assert once.columns == docs.columns and once.filter("doc_id BETWEEN 1 AND 9").count() == 9
    clean = pipeline.without_benchmark(spark, once, folder)
    assert once.count() - clean.count() == 1 and clean.filter(F.col("text") == leak).count() == 0


def test_packed_pieces_name_their_language(spark, docs, folder):
    pieces = pipeline.packed(spark, docs, folder)
    assert {"doc_id", "start", "length", "sequence_id", "offset", "ids", "lang"} <= set(pieces.columns)
    assert pieces.agg(F.count_distinct("doc_id")).first()[0] == 201
    assert {r.lang for r in pieces.filter("doc_id = 1").collect()} == {"de"}


def test_whole_run_on_empty_tables(spark, docs, folder, tmp_path):
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
