"""Operators over many rows at once: near duplicates, neighbours, shards, address rules and chats."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from markreg.llm import bit_parts, chat, neighbours, shards, simhash
from markreg.llm.url_rules import judge_urls


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def _fingerprint_by_definition(spark, text):
    """From single hashes, made by Spark's own 64-bit hash with the same seed."""
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 3]).decode() for i in range(max(1, len(words) - 2))] if words else []
    if not grams:
        return 0
    rows = spark.createDataFrame([(g,) for g in grams], "g string").select(F.xxhash64("g")).collect()
    return sum(1 << b for b in range(64) if 2 * sum(r[0] >> b & 1 for r in rows) > len(rows))


def test_fingerprints_follow_their_definition(spark):
    for text in (None, " \n", "One", "one TWO", "É é\u00a0x\x0by one two É é\u00a0x\x0by one two " * 9):
        assert simhash.fingerprint(text) == _fingerprint_by_definition(spark, text)


def test_near_duplicates_are_all_that_links_reach(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    values = {int(c) for c in centres}
    for c in centres[:20]:  # chains and clusters of values that differ in few bits
        for _ in range(12):
            c ^= np.uint64(1) << np.uint64(rng.integers(64)) ^ np.uint64(1) << np.uint64(rng.integers(64))
            values.add(int(c))
    values = sorted(values)
    known = spark.createDataFrame(
        [(int(np.uint64(v).view(np.int64)), i) for i, v in enumerate(values)], "bits long, least long"
    )
    links = {(r.a, r.b) for r in simhash.find_links(spark, known).collect()}
    assert all((values[a] ^ values[b]).bit_count() <= 3 for a, b in links) and len(links) < 4 * len(values)
    close = {(a, b) for a, b in combinations(range(len(values)), 2) if (values[a] ^ values[b]).bit_count() <= 3}

    def roots(pairs):
        root = list(range(len(values)))
        for _ in values:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    assert roots(links) == roots(close)


def test_parts_find_every_close_pair_at_any_size():
    rng = np.random.default_rng(6)
    sample = rng.integers(0, 1 << 63, 200, dtype=np.uint64)
    for rows in (1e3, 1e10, 1e13):
        masks = [m for part in bit_parts.choose_parts(sample, rows, 3) for m in part.masks()]
        for bits in rng.integers(0, 64, (100, 3)):
            changed = sum(1 << int(b) for b in set(bits))
            assert any(mask & changed == 0 for mask in masks)


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "same text here"), (1, "SAME text here"), (2, "another one"), (2, "another one"), (None, None), (None, ""), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.keep_one_of_each(spark, docs).collect()
    assert sorted(r.doc_id for r in kept) == [1, 2, 9]
    assert simhash.keep_one_of_each(spark, docs.limit(0)).count() == 0


def test_different_texts_stay_whatever_their_ids_and_columns(spark):
    texts = ["a river runs", "stones lie still here", "birds", None, "A RIVER runs", "birds"]
    rows = [(None, t, 1, 2, 3, 4, 5) for t in texts] + [(7, t, 1, 2, 3, 4, 5) for t in ("one more", "and another", "one more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int, bits int, digest int, group int, stays int")
    kept = simhash.keep_one_of_each(spark, docs)
    assert kept.columns == docs.columns
    found = [(r.doc_id, (r.text or "").lower()) for r in kept.collect()]
    want = [(None, (t or "").lower()) for t in texts[:4]] + [(7, "one more"), (7, "and another")]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_neighbours_reach_the_exact_ones(spark):
    rng = np.random.default_rng(7)
    vectors = [v.tolist() for v in rng.normal(size=(1500, 16)).astype(np.float32)]
    vectors += [vectors[0]] * 40 + [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    asked = table.filter("vec_id % 20 = 0")
    found = defaultdict(list)
    for r in neighbours.search(neighbours.build_index(spark, table, copies=6), asked, 5).orderBy("rank").collect():
        found[r.query_id].append((r.score, r.vec_id))
    exact, ids = np.array(vectors[:1540]), np.arange(1540)
    hits = 0
    for q in range(0, 1540, 20):
        distance = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((ids, distance)) if i != q][:5]
        hits += len({i for _, i in found[q]} & set(best))
        assert np.allclose([s for s, _ in found[q]], distance[[i for _, i in found[q]]])
    assert hits >= 0.9 * 5 * 77 and [i for _, i in found[0]] == [1500, 1501, 1502, 1503, 1504]
    assert set(found) == set(range(0, 1540, 20))


def _nearest(spark, vectors, k, asked):
    table = spark.createDataFrame(list(enumerate(v.tolist() for v in vectors)), "vec_id long, embedding array<double>")
    found = defaultdict(list)
    index = neighbours.build_index(spark, table, copies=k + 1)
    for r in neighbours.search(index, table.filter(F.col("vec_id").isin(asked)), k).orderBy("rank").collect():
        found[r.query_id].append(r.vec_id)
    return found


def _recall(vectors, found, k):
    hits = 0
    for q, ids in found.items():
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        hits += (distance[ids] <= np.sort(distance)[k - 1]).sum()
    return hits / (k * len(found))


def test_neighbours_among_near_identical_vectors_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 1000)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 20)
    rng = np.random.default_rng(9)
    centres = np.repeat(rng.normal(size=(8, 24)), [100, 500, 300, 200, 400, 500, 100, 400], axis=0)
    vectors = centres + 1e-4 * rng.normal(size=centres.shape)
    asked = list(range(0, len(vectors), 40))
    for scale in (1.0, 1e20, 1e-25):
        found = _nearest(spark, vectors * scale, 10, asked)
        assert set(found) == set(asked) and _recall(vectors, found, 10) >= 0.9


def test_neighbours_of_few_and_of_equally_distant_vectors(spark):
    rng = np.random.default_rng(10)
    for count in range(2, 12):
        vectors = rng.normal(size=(count, 3)) ** 5
        found = _nearest(spark, vectors, 10, [0, 1])
        assert all(sorted(found[q]) == [i for i in range(count) if i != q] for q in (0, 1))
    corners = np.concatenate((np.full((1, 64), 1e-9), np.eye(64)))
    assert _nearest(spark, corners, 10, [0])[0] == list(range(1, 11))


def test_shards_are_even_and_keep_small_groups_together(spark):
    rng = random.Random(8)
    texts = [None, "", *("é" * rng.randint(1, 300) + str(i) for i in range(2000)), *["copy"] * 3, *["hot" * 60] * 900]
    docs = _docs(spark, texts)
    placed = shards.split_evenly(spark, docs, [F.octet_length("text"), F.lit(None)], 6).collect()
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in placed:
        assert r.size == len((texts[r.doc_id] or "").encode()) + 1
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(placed) == len(texts) and set(sizes) == set(range(6))
    assert max(sizes.values()) < 1.1 * min(sizes.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert len({r.shard for r in placed if texts[r.doc_id] == "copy"}) == 1
    assert shards.split_evenly(spark, docs.limit(0), [F.col("doc_id")], 4).count() == 0


def test_small_groups_of_copies_stay_whole(spark):
    rng = random.Random(11)
    texts = ["x" * rng.randint(50, 400) + str(i % 1500) for i in range(1500)] * 4
    placed = shards.split_evenly(spark, _docs(spark, texts), [F.octet_length("text"), F.crc32("text")], 16)
    groups = placed.groupBy(F.col("doc_id") % 1500).agg(F.count_distinct("shard").alias("n")).filter("n > 1")
    sizes = [r[1] for r in placed.groupBy("shard").agg(F.sum("size")).collect()]
    assert groups.count() == 0 and max(sizes) < 1.05 * min(sizes)


def test_rules_match_trying_each_one(spark):
    rng = random.Random(12)
    hosts = [".".join(rng.choices(["a", "b", "org", "x-y"], k=n)) for n in (1, 2, 2, 3, 3, 4)]
    paths = ["".join(rng.choices(["/", "a", "b/"], k=n)) for n in range(1, 8)]
    rules = {(rng.choice(hosts), "/" + rng.choice(paths)): rng.choice(["allow", "block"]) for _ in range(25)}
    urls = [f"x://{rng.choice(hosts)}/{rng.choice(paths)}{rng.choice(paths)}" for _ in range(300)] + ["x://org/" + "a" * 60_000]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string").repartition(7)
    table = spark.createDataFrame([(*rule, verdict) for rule, verdict in rules.items()], "host string, path string, verdict string")
    for row in judge_urls(spark, pages, table).collect():
        fit = [
            (len(h + p), h.count("."), h + p, v)
            for (h, p), v in rules.items()
            if f".{row.host}".endswith(f".{h}") and row.path.startswith(p)
        ]
        assert (row.rule, row.verdict) == (max(fit)[2:] if fit else (None, "allow"))


def test_the_longest_rule_decides(spark):
    urls = {
        "http://A.Example.org/es/1?q": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "x://example.org/en/": ("example.org", "/en/", "org/", "allow"),
        "x://badexample.org#/es/": ("badexample.org", "", None, "allow"),
        "x://org/es/://": ("org", "/es/://", "org/", "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)] * 2, "page_id long, url string, rule string")
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/es/", "allow"), ("com", None, "block")]
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = judge_urls(spark, pages, table).collect()
    assert len(got) == 12 and all((r.host, r.path, r.rule, r.verdict) == urls[r.url] for r in got)
    assert {r.verdict for r in judge_urls(spark, pages, table.limit(0), default="block").collect()} == {"block"}


def test_formatted_chats_read_back_exactly(spark):
    # Made-up turns, some of which hold the control strings themselves.
    turns = [
        (1, 2, "assistant", "b<|im_end|>\n<|im_start|>user\n"), (1, 1, "user", "a<\\|x"), (1, 3, "assistant", "<|im_part|>"),
        (2, 1, "od\nd<|", None), (2, 2, None, ""), (None, 1, "user", "x" * 10_000), (2, 2, None, ""),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.chat_digests(chat.format_chats(table)).collect()}
    for conv in (1, 2, None):
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: t[1])
        whole = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        learned = "".join(text for _, _, role, text in own if role == "assistant")
        assert got[conv].n_turns == len(own) and got[conv].loss_chars == len(learned)
        assert got[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert chat.chat_digests(chat.format_chats(table.limit(0))).count() == 0
    # Made-up turns again: one very long conversation, in time that grows with its length only.
    turn = F.col("id").cast("int")
    long = spark.range(20_000).select(F.lit(1).alias("conv_id"), turn.alias("turn"), F.when(turn % 3 == 0, "user").otherwise("assistant").alias("role"), F.lit("hi").alias("text"))
    assert chat.chat_digests(chat.format_chats(long)).first().n_turns == 20_000
