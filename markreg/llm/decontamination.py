"""Test items that leaked into training documents, edited copies included.

Rare word n-grams of an item are the seeds: a document that shares one is
aligned with the item by Smith-Waterman over words.  Rare means unlikely to
occur by chance, given how frequent each word is in all documents.

Items too short for a seed would occur by chance in many texts; they count
where a line of a document holds nothing else.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

# Scripts written without spaces: Thai to Myanmar, Khmer, kana, and Chinese characters.  Each character is a word.
UNSPACED = "\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]")
SEED_WORDS = 3
# A seed occurs by chance at fewer than one in so many places.
RARE_PLACES = 10_000_000
MATCH, MISMATCH, GAP = 2, -1, -1
# Share of the score of a perfect copy from which a document counts as leaked.
LEAK_SCORE = 0.5
# Bytes of test items that every task holds; more items are taken in several passes.
ITEM_BYTES = 16_000_000


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


@dataclass(frozen=True)
class Seeds:
    """The items' words, for each rare n-gram the items that hold it, and the ids of items too short for one."""

    items: list[tuple[object, list[str]]]
    places: dict[tuple[str, ...], list[int]]
    short: dict[tuple[str, ...], list[object]]


def _word_counts(docs: DataFrame, known: frozenset[str]) -> tuple[dict[str, int], int]:
    """How often each known word occurs in all documents, and the number of all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = Counter(), 0
        for batch in batches:
            for text in batch["text"]:
                found = words(text.as_py())
                total += len(found)
                counts.update(filter(known.__contains__, found))
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array([None, *counts], pa.string()), "n": pa.array([total, *counts.values()], pa.int64())}
        )

    counted = docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n"))
    found = {row[0]: row[1] for row in counted.collect()}
    return found, found.pop(None, 0) or 0


def choose_seeds(docs: DataFrame, items: list[tuple[object, str | None]]) -> Seeds:
    """The rare n-grams of each item; all its n-grams, if it has no rare one."""
    split, short = [], defaultdict(list)
    for item_id, text in items:
        found = words(text)
        if len(found) >= SEED_WORDS:
            split.append((item_id, found))
        elif found:
            short[tuple(found)].append(item_id)
    counts, total = _word_counts(docs, frozenset(word for _, found in split for word in found))
    places: dict[tuple[str, ...], list[int]] = defaultdict(list)
    for number, (_, found) in enumerate(split):
        grams = set(zip(*(found[k:] for k in range(SEED_WORDS))))
        chance = {gram: prod(counts.get(word, 0) / max(total, 1) for word in gram) for gram in grams}
        rare = [gram for gram in grams if chance[gram] * RARE_PLACES < 1]
        for gram in rare or grams:
            places[gram].append(number)
    return Seeds(split, dict(places), dict(short))


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment: its score, and the item's and the passage's words up to its end."""
    steps = GAP * np.arange(len(passage) + 1)
    above = np.zeros(len(passage) + 1, dtype=np.int64)
    best = (0, 0, 0)
    for row, word in enumerate(item, 1):
        score = np.maximum(above + GAP, 0)
        score[1:] = np.maximum(score[1:], above[:-1] + np.where(passage == word, MATCH, MISMATCH))
        # A gap in the item may follow any earlier cell of the row.
        above = np.maximum.accumulate(score - steps) + steps
        end = int(above.argmax())
        if above[end] > best[0]:
            best = (int(above[end]), row, end)
    return best


class LeakFinder:
    """Finds the items of some seeds in texts."""

    def __init__(self, seeds: Seeds, least: float) -> None:
        self.seeds, self.least = seeds, least

    def find(self, text: str | None) -> Iterator[tuple[object, float, int, int]]:
        """Item id, score, first and last word of every leak in one text."""
        found = words(text)
        hits: dict[int, list[int]] = defaultdict(list)
        for at, gram in enumerate(zip(*(found[k:] for k in range(SEED_WORDS)))):
            for number in self.seeds.places.get(gram, ()):
                hits[number].append(at)
        for number, at in hits.items():
            item_id, item = self.seeds.items[number]
            # A passage reaches at most twice the item's length to either side of a seed.
            start = max(0, at[0] - 2 * len(item))
            passage = found[start : at[-1] + SEED_WORDS + 2 * len(item)]
            numbers = {word: n for n, word in enumerate(dict.fromkeys(item))}
            a = np.array([numbers[word] for word in item])
            b = np.array([numbers.get(word, -1) for word in passage])
            score, item_end, end = align(a, b)
            if score >= self.least * MATCH * len(item):
                _, _, length = align(a[:item_end][::-1], b[:end][::-1])
                yield item_id, score / (MATCH * len(item)), start + end - length, start + end - 1
        if self.seeds.short:
            yield from self._short_lines(text or "")

    def _short_lines(self, text: str) -> Iterator[tuple[object, float, int, int]]:
        """The short items that are lines of a text, each at its first place."""
        at, seen = 0, set()
        for line in text.splitlines():
            found = tuple(words(line))
            if found in self.seeds.short and found not in seen:
                seen.add(found)
                yield from ((item_id, 1.0, at, at + len(found) - 1) for item_id in self.seeds.short[found])
            at += len(found)


def _finders(docs: DataFrame, items: DataFrame, least: float) -> Iterator[LeakFinder]:
    """One finder per block of at most about `ITEM_BYTES` of items."""
    known = items.select("item_id", "text").distinct()
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // ITEM_BYTES + 1
    for block in range(blocks):
        part = known.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield LeakFinder(choose_seeds(docs, sorted(map(tuple, part.collect()), key=str)), least)


def find_leaks(docs: DataFrame, items: DataFrame, least: float = LEAK_SCORE) -> DataFrame:
    """One row per document and item it holds: `doc_id`, `item_id`, `score`, `first_word`, `last_word`.

    `score` is the alignment's share of the score of a whole exact copy; rows
    from `least` on are returned, with the place of the passage counted in
    words from 0.  Case and punctuation are ignored.  An item of fewer than
    `SEED_WORDS` words is found as a line of its own.  NULL texts and items
    without a word match nothing; repeated items count once, repeated
    documents each.  Two passes over the documents and no
    shuffle of their texts; further passes only for items beyond
    `ITEM_BYTES`.
    """
    id_kind, item_kind = docs.schema["doc_id"].dataType, items.schema["item_id"].dataType
    item_arrow = to_arrow_type(item_kind)

    def run(finder: LeakFinder, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(at, *leak) for at, text in enumerate(batch["text"]) for leak in finder.find(text.as_py())]
            if rows:
                at, item_ids, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(at)), pa.array(item_ids, item_arrow), *map(pa.array, columns)],
                    names=["doc_id", "item_id", "score", "first_word", "last_word"],
                )

    schema = (
        f"doc_id {id_kind.simpleString()}, item_id {item_kind.simpleString()}, "
        "score double, first_word long, last_word long"
    )
    texts = docs.select("doc_id", "text")
    found = (texts.mapInArrow(partial(run, finder), schema) for finder in _finders(docs, items, least))
    return reduce(DataFrame.unionByName, found)


def remove_leaks(docs: DataFrame, items: DataFrame, least: float = LEAK_SCORE) -> DataFrame:
    """`docs` without the rows that `find_leaks` would report; nothing is joined or shuffled."""

    def run(finder: LeakFinder, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [next(finder.find(text.as_py()), None) is None for text in batch["text"]]
            yield batch.filter(pa.array(clean, pa.bool_()))

    kept = docs
    for finder in _finders(docs, items, least):
        kept = kept.mapInArrow(partial(run, finder), docs.schema)
    return kept
