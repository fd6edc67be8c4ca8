"""Token counts of a byte-pair vocabulary, without producing token ids.

A word starts as a linked list of characters.  A heap holds every adjacent
pair that the vocabulary can merge, by rank and then by position; the
lowest pair is popped and merged until none is left.  The count is the
number of initial symbols minus the number of merges.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Words whose counts a task remembers before it starts afresh, and their longest length.
REMEMBERED_WORDS = 1_000_000
REMEMBERED_LENGTH = 40


class PairMerger:
    """Counts tokens as the library does for a byte-pair `.model` file with byte fallback."""

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in range(model.get_piece_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        }
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.ranks = {piece: order[score] for piece, score in scores.items()}
        self.units = re.compile(self._unit_pattern())
        self.counts: dict[str, int] = {}

    def _unit_pattern(self) -> str:
        """Units that no merge can cross: a word with the spaces before it, and single line feeds.

        A vocabulary with pieces that go on over a space, or hold a line
        feed, would need wider units.
        """
        over_space = any(SPACE in piece.lstrip(SPACE) for piece in self.ranks)
        over_line = any("\n" in piece for piece in self.ranks)
        if over_space:
            return r"(?s).+" if over_line else r"\n|[^\n]+"
        return rf"{SPACE}+[^{SPACE}]*|[^{SPACE}]+" if over_line else rf"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+"

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; 0 for NULL and for an empty text."""
        if not text:
            return 0
        units = self.units.findall(SPACE + text.replace(" ", SPACE))
        counts = self.counts
        if len(counts) > REMEMBERED_WORDS:
            counts.clear()
        total = 0
        for unit in units:
            known = counts.get(unit)
            if known is None:
                known = self.merge(unit)
                if len(unit) <= REMEMBERED_LENGTH:
                    counts[unit] = known
            total += known
        return total

    def merge(self, unit: str) -> int:
        """Merge one unit down and count what is left; unknown characters count their bytes."""
        ranks, size = self.ranks, len(unit)
        if unit in ranks and size <= 2:
            return 1
        pieces: list[str | None] = list(unit)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        pairs = [
            (rank, at, pair)
            for at in range(size - 1)
            if (rank := ranks.get(pair := unit[at : at + 2])) is not None
        ]
        heapify(pairs)
        merges = 0
        while pairs:
            _, at, pair = heappop(pairs)
            left, follower = pieces[at], after[at]
            if left is None or follower >= size or len(left) + len(pieces[follower]) != len(pair):
                continue  # one of the two has been merged since
            pieces[at], pieces[follower] = pair, None
            merges += 1
            after[at] = follower = after[follower]
            if follower < size:
                before[follower] = at
                wider = pair + pieces[follower]
                if (rank := ranks.get(wider)) is not None:
                    heappush(pairs, (rank, at, wider))
            if (earlier := before[at]) >= 0:
                wider = pieces[earlier] + pair
                if (rank := ranks.get(wider)) is not None:
                    heappush(pairs, (rank, earlier, wider))
        fallback = sum(len(c.encode("utf-8", "surrogatepass")) - 1 for c in unit if c not in ranks)
        return size - merges + fallback


@lru_cache(maxsize=2)
def pair_merger(model_file: str) -> PairMerger:
    """One merger per worker process and model, so tasks share remembered words."""
    return PairMerger(model_file)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Per row of `docs`: `doc_id`, `n_bytes`, `n_tokens` and whether they exceed `limit`.

    Whole texts are counted, in one pass without a shuffle.  A NULL text
    counts as empty.  `model_file` must be readable on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = pair_merger(model_file)
        for batch in batches:
            tokens = [merger.count(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(tokens, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    texts = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    schema = texts.select("doc_id", "n_bytes", F.lit(0).cast("long").alias("n_tokens")).schema
    return texts.mapInArrow(run, schema).withColumn("over_limit", F.col("n_tokens") > limit)
