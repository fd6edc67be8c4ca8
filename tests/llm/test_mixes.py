"""Operators over whole corpora: shared beginnings, mixes of sources and ranked search, against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from markreg.llm import lexical_search, mixture, prefix_trie
from markreg.llm.jobs import prefix_report


def _nodes_by_definition(convs):
    """Each distinct beginning with its members, and sums over all that continue it."""
    members = defaultdict(list)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = Counter(path[:-1] for path in members if path)
    rows = []
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(own) if len(convs[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        leaves = sum(not children[p] for p in below)
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(own), len(path), parent, len(own), children[path], leaves, saved, digest))
    return Counter(rows)


@pytest.mark.parametrize("shard_turns", [4, 16_384])
def test_trie_nodes_equal_all_distinct_beginnings(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    rng = random.Random(1)
    # Made-up turns: few distinct ones, so that many conversations begin alike.
    said = [("user", "hi"), ("user", "é" * 9), ("assistant", "hi"), ("user", ""), ("", "hi")]
    convs = {c: tuple(rng.choice(said) for _ in range(rng.randint(0, 5))) for c in range(-20, 60)}
    convs |= {c: (said[0], said[2]) for c in range(100, 140)} | {500: tuple(rng.choice(said) for _ in range(700))}
    rows = [(c, t or None, r or None, x or None, 1) for c, own in convs.items() for t, (r, x) in enumerate(own)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "lost", 1))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node int")
    known = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    got = prefix_report(spark, turns, known).collect()
    short = {c: own for c, own in convs.items() if len(own) < 10}
    if shard_turns == 4:
        want = _nodes_by_definition(short)
        turns, known = turns.filter("conv_id < 500"), known.filter("conv_id < 500")
        assert Counter(map(tuple, prefix_report(spark, turns, known).collect())) == want
    assert sum(r.depth > 5 for r in got) == 695 and max(r.n_convs for r in got) == len(convs)


def test_trie_of_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_report(spark, empty, empty.select("conv_id")).count() == 0
    alone = spark.createDataFrame([(7,), (3,)], "conv_id long")
    [root] = prefix_report(spark, empty, alone).collect()
    assert (root.conv_id, root.depth, root.n_convs, root.n_leaves) == (3, 0, 2, 1)
    assert root.ends_sha256 == hashlib.sha256(b"3,7").hexdigest()


def test_blocks_are_drawn_without_replacement(spark):
    drawn = spark.range(30_000).select(mixture.hypergeometric(*map(F.lit, (30, 12, 10)), F.col("id")).alias("x"))
    counts = {r.x: r["count"] for r in drawn.groupBy("x").count().collect()}
    for x in range(11):
        chance = math.comb(12, x) * math.comb(18, 10 - x) / math.comb(30, 10)
        assert abs(counts.get(x, 0) - 30_000 * chance) <= 5 * math.sqrt(30_000 * chance) + 1
    quotas = {"a": 1, "b": 700, "c": 0, None: 23}
    sources = spark.createDataFrame(list(quotas.items()), "source string, blocks long")
    ends = {r.source: r.ends for r in mixture.deal_blocks(sources, 7).collect()}
    assert {source: own[-1] for source, own in ends.items()} == quotas
    assert all(len(own) == 7 and own == sorted(own) for own in ends.values())
    sizes = [sum(own[k] - (own[k - 1] if k else 0) for own in ends.values()) for k in range(7)]
    assert max(sizes) - min(sizes) <= 1


def test_mix_meets_its_targets_and_keeps_texts_whole(spark, monkeypatch):
    monkeypatch.setattr(mixture, "BLOCK_WORDS", 50)
    rng = random.Random(2)
    texts = [(i, rng.choice("aaaab"), " é\t".join(["x"] * rng.randint(0, 60)), i) for i in range(400)]
    texts += [(400, None, "one  two\n", 0), (401, None, None, 0), (402, "c", " ", 0)]
    docs = spark.createDataFrame(texts, "doc_id long, source string, text string, size long")
    weights = spark.createDataFrame([("a", 1), ("b", 9), (None, 5), ("c", 2)], "source string, weight int")
    mixed = mixture.mix(spark, docs, weights, 6)
    rows = mixed.collect()
    assert len(rows) == len(texts)
    own, taken, target = Counter(), Counter(), {}
    for r in rows:
        words = len((texts[r.doc_id][2] or "").split())
        assert r.size == words and sum(d.words for d in r.draws) <= 3 * words
        own[r.source] += words
        taken[r.source] += sum(d.words for d in r.draws)
        target[r.source] = r.target
    total = sum(own.values())
    assert target[None] == 6 and target["c"] == 0
    assert target["b"] == pytest.approx(min(3 * own["b"], (total - 6) * 0.9))
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in own) and sum(target.values()) == pytest.approx(total)
    again = mixture.mix(spark, docs.repartition(5), weights, 6).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
    drawn = mixture.mixed_texts(docs, mixed).collect()
    assert Counter({s: n for s, n in taken.items() if n}) == sum(
        (Counter({texts[r.doc_id][1]: len(r.text.split())}) for r in drawn), Counter()
    )
    assert all((texts[r.doc_id][2]).startswith(r.text) for r in drawn) and len({r.shard for r in drawn}) == 6
    assert mixture.mix(spark, docs.limit(0), weights, 6).count() == 0


def _search_by_definition(docs, items, k):
    """Every document scored for every item."""
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counted = [(i, Counter(pattern.findall((text or "").translate(lower)))) for i, text in docs if i is not None]
    counted = [(i, own) for i, own in counted if own]
    n, length = len(counted), sum(own.total() for _, own in counted)
    holders = Counter(term for _, own in counted for term in own)
    found = []
    for item, text in items:
        scores = []
        for i, own in counted:
            m = 10 + 90 * own.total() * n // length
            terms = set(pattern.findall((text or "").translate(lower))) & set(own)
            weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) for t in terms}
            score = sum(weight[t] * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t in terms)
            if score:
                scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return Counter(found)


@pytest.mark.parametrize("pairs", [300, 1_000_000])
def test_ranked_search_equals_scoring_every_document(spark, monkeypatch, pairs):
    monkeypatch.setattr(lexical_search, "SHARD_PAIRS", pairs)
    monkeypatch.setattr(lexical_search, "FIRST_STRATA", 1)
    monkeypatch.setattr(lexical_search, "TEXT_BYTES", 40)
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(300)] + ["École", "ÉCOLE", "x\x00y", "a-b_c", "漢字"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 90)))) for i in range(400)]
    docs += [(1000 + i, docs[5][1]) for i in range(60)] + [(2000, None), (2001, " -- "), (None, "w1 w2"), (5, docs[5][1])]
    rng.shuffle(docs)
    items = [(i, " ".join(rng.choices(words, k=8))) for i in range(30)] + [(40, None), (41, "unknown!"), (42, "W1 w1"), (None, "w3")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int")
    asked = spark.createDataFrame(items, "item_id long, text string")
    index = lexical_search.build_index(spark, table)
    assert Counter(map(tuple, lexical_search.search(index, asked, 10).collect())) == _search_by_definition(docs, items, 10)
    assert lexical_search.search(index, asked.limit(0), 10).count() == 0
    assert lexical_search.search(lexical_search.build_index(spark, table.limit(0)), asked, 10).count() == 0
