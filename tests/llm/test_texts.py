"""Operators that read each document's text: languages, quality, tokens, packing and leaks."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from markreg.llm import decontamination, language_id, packing, quality, token_counts

DOCS = "doc_id long, text string, lang string, score string"
VOCABULARIES = os.environ["TOKENIZER_DIR"]
# Made-up texts with the oddities that tokenisers treat specially.
ODD = [None, "", " ", "  two  spaces ", "a\nb\r\n\n c", "é\u0301 ▁▁ \u3000x", "<|endoftext|> <s> </s>", "😀" * 50, "x" * 30_000, "1234 it's"]


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, lang, "old") for i, (text, lang) in enumerate(rows)], DOCS)


def _prose(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def test_languages_are_told_apart_and_odd_texts_are_undetermined(spark):
    rng = random.Random(1)
    words = {"en": ["the", "other", "thing", "with", "wash"], "de": ["der", "schön", "ich", "nicht", "euch"]}
    rows = [(_prose(rng, words[lang], 30), lang) for lang in ("en", "de") * 30]
    profiles = language_id.fit_profiles(_docs(spark, [*rows, ("noise", None), (None, "en")]))
    assert profiles.languages == ["de", "en"]
    tests = [(_prose(rng, words[lang], 20), lang) for lang in ("de", "en") * 10]
    found = language_id.identify(_docs(spark, [*tests, (None, None), ("12 !", None)]), profiles).collect()
    assert [r.lang_pred for r in found] == [lang for _, lang in tests] + ["und", "und"]
    assert all(0 <= r.score <= 1 for r in found) and found[-1].score == 0
    empty = language_id.fit_profiles(_docs(spark, rows).limit(0))
    assert [r.lang_pred for r in language_id.identify(_docs(spark, rows[:2]), empty).collect()] == ["und", "und"]


def test_long_texts_are_bundled_in_steps(monkeypatch):
    text = "".join(chr(0x4E00 + i * i % 3000) for i in range(5000))
    whole = language_id.Encoder().profile(text)
    monkeypatch.setattr(language_id, "NGRAMS_AT_ONCE", 100)
    assert (language_id.Encoder().profile(text) == whole).all()


def test_quality_is_learned_and_every_text_gets_a_score(spark):
    rng = random.Random(2)
    good = [(_prose(rng, ["calm", "river", "stone.", "Over"], rng.randint(5, 60)), "x") for _ in range(60)]
    bad = [(_prose(rng, ["BUY!!", "$$$", "now###"], rng.randint(5, 60)), "x") for _ in range(60)]
    docs = _docs(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(999, 1), (1, None)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()
    assert sum(r.predicted == (r.doc_id < 60) for r in scored) >= 118
    odd = quality.score_quality(_docs(spark, [(t, None) for t in ODD]), quality.fit_quality(docs, labels.limit(0))).collect()
    assert len(odd) == len(ODD) and all(r.score == pytest.approx(0.5) for r in odd)


def test_token_counts_equal_the_library(spark):
    model = f"{VOCABULARIES}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = token_counts.count_tokens(_docs(spark, [(t, None) for t in ODD]), model, limit=4).collect()
    want = [len(library.encode(t or "")) for t in ODD]
    assert [r.n_tokens for r in got] == want
    assert [r.n_bytes for r in got] == [len((t or "").encode()) for t in ODD]
    assert [r.over_limit for r in got] == [n > 4 for n in want]


def test_packed_pieces_rebuild_every_document(spark):
    library = tokenizers.Tokenizer.from_file(f"{VOCABULARIES}/byte_bpe_50k.json")
    texts = [*ODD, *("word " * n for n in range(0, 3000, 97))]
    pieces = packing.pack(_docs(spark, [(t, None) for t in texts]).coalesce(1), f"{VOCABULARIES}/byte_bpe_50k.tiktoken").collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert zlib.crc32(np.array(p.ids, dtype="<u4").tobytes()) == p.ids_crc32 and len(p.ids) == p.length
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        own = sorted(by_doc[i], key=lambda p: p.start)
        assert [t for p in own for t in p.ids] == library.encode(text or "", add_special_tokens=False).ids + [0]
    filled = []
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        filled.append(at)
    assert max(filled) <= 1024 and sum(1024 - n for n in filled) < 1024


def test_packing_balances_attention_cost():
    lengths = [1000, 500, 500, 250, 250, 250, 250, 1000, 72, 24]
    costs = defaultdict(float)
    for _, _, length, sequence, _ in packing.assign(lengths, 2048):
        costs[sequence] += length + length**2 / packing.QUADRATIC_AT
    assert len(costs) == 2 and max(costs.values()) < 1.3 * min(costs.values())


def test_edited_copies_of_test_items_are_found(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    items = [_prose(rng, words, 40) for _ in range(5)]
    edited = items[1].split()
    edited[::6] = ["other"] * len(edited[::6])
    edited.insert(20, "more")
    plain = [_prose(rng, words, 300) for _ in range(20)]
    texts = [*plain, f"{plain[0]} {items[0].upper()}! {plain[1]}", f"{plain[2]}, {' '.join(edited)}", None, ""]
    docs = _docs(spark, [(t, None) for t in texts])
    table = spark.createDataFrame([*enumerate(items), (0, items[0]), (7, "w1 w2"), (8, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(docs, table).collect()}
    assert set(found) == {(20, 0), (21, 1)}
    whole = found[20, 0]
    assert (whole.score, whole.first_word, whole.last_word) == (1.0, 300, 339) and found[21, 1].score < 0.9
    clean = decontamination.remove_leaks(docs, table)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {*range(20), 22, 23}
    assert decontamination.find_leaks(docs, table.limit(0)).count() == 0


def test_short_and_unspaced_items_are_found(spark):
    items = [(1, "Capital: Paris"), (2, "Paris"), (3, "法国的首都是哪座城市"), (4, "one two three"), (5, "!?")]
    texts = ["What follows?\ncapital -- PARIS\n", "paris", "The capital, Paris, is old.", "问题：法国的首都是哪座城市？", "法国", None, "one two three"]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(_docs(spark, [(t, None) for t in texts]), table).collect()
    places = {(r.doc_id, r.item_id): (r.score, r.first_word, r.last_word) for r in found}
    assert places == {(0, 1): (1.0, 2, 3), (1, 2): (1.0, 0, 0), (3, 3): (1.0, 2, 11), (6, 4): (1.0, 0, 2)}


def test_leaks_equal_those_of_aligning_every_pair(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(30)]
    items = [_prose(rng, words, rng.randint(3, 12)) for _ in range(12)]
    texts = [_prose(rng, words, rng.randint(0, 40)) for _ in range(60)] + [f"{a} {b}" for a, b in zip(items, items[1:])]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(_docs(spark, [(t, None) for t in texts]), table, least=0.9).collect()
    number = {word: n for n, word in enumerate(words)}
    coded = lambda text: np.array([number[word] for word in text.split()], dtype=int)
    want = {
        (d, i)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
        if decontamination.align(coded(item), coded(text))[0] >= 0.9 * 2 * len(item.split())
    }
    assert {(r.doc_id, r.item_id) for r in found} == want and len(want) >= 22


def test_alignment_equals_a_full_table():
    rng = np.random.default_rng(4)
    for _ in range(50):
        a, b = rng.integers(0, 4, rng.integers(1, 12)), rng.integers(0, 4, rng.integers(1, 15))
        h = np.zeros((len(a) + 1, len(b) + 1), dtype=int)
        for i in range(len(a)):
            for j in range(len(b)):
                step = decontamination.MATCH if a[i] == b[j] else decontamination.MISMATCH
                h[i + 1, j + 1] = max(0, h[i, j] + step, h[i, j + 1] + decontamination.GAP, h[i + 1, j] + decontamination.GAP)
        assert decontamination.align(a, b)[0] == h.max()
