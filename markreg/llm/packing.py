"""Packing of tokenised documents into training sequences of balanced attention cost.

A piece of n tokens costs n + n * n / QUADRATIC_AT: the linear layers plus
attention.  Documents go, longest first, to the sequence that costs least
so far and has room left; what does not fit goes on to the next such
sequence.  There are just enough sequences for all tokens, so in a packed
group fewer places stay empty than one sequence has.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 1024
# Length at which a piece's attention costs as much as its linear layers.
QUADRATIC_AT = 512
# Tokens that a task packs together; bounds its memory.
GROUP_TOKENS = 4_000_000
END_OF_DOCUMENT = 0
# Split pattern and special token of the vocabulary.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


class Vocabulary:
    """Turns texts into token ids."""

    def __init__(self, ranks_file: str) -> None:
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(
            "corpus", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS
        )

    def encode(self, text: str | None) -> np.ndarray:
        """All ids of a text, then the end mark."""
        ids = self.encoding.encode_to_numpy(text or "", allowed_special="all")
        return np.append(ids, END_OF_DOCUMENT).astype("<u4")


@lru_cache(maxsize=2)
def vocabulary(ranks_file: str) -> Vocabulary:
    """One vocabulary per worker process and file."""
    return Vocabulary(ranks_file)


def assign(lengths: list[int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of documents of `lengths` tokens."""
    sequences = [(0.0, s, 0) for s in range(-(-sum(lengths) // size))]
    heapify(sequences)
    pieces = []
    for doc in sorted(range(len(lengths)), key=lambda d: (-lengths[d], d)):
        start = 0
        while start < lengths[doc]:
            cost, sequence, filled = heappop(sequences)
            length = min(lengths[doc] - start, size - filled)
            pieces.append((doc, start, length, sequence, filled))
            start += length
            filled += length
            if filled < size:
                heappush(sequences, (cost + length + length * length / QUADRATIC_AT, sequence, filled))
    return pieces


def pack(docs: DataFrame, ranks_file: str, with_ids: bool = True) -> DataFrame:
    """Cut and pack all documents into sequences of at most `SEQUENCE_TOKENS` tokens.

    Returns one row per piece: `doc_id`, `start` (its document's tokens
    before it), `length`, `ids_crc32`, `doc_tokens`, `sequence_id`,
    `offset` within the sequence and, if `with_ids`, the token `ids`.  Every
    document ends with one end mark, so an empty or NULL text gives one
    token.  Each task packs its own documents in groups of about
    `GROUP_TOKENS` tokens as it reads them: no shuffle, and less padding
    than one sequence per group.  `ranks_file` must be readable on every
    executor.
    """

    def packed(group: list[tuple[object, np.ndarray]], first_sequence: int, id_type: pa.DataType) -> pa.RecordBatch:
        rows = []
        for doc, start, length, sequence, offset in assign([len(ids) for _, ids in group]):
            doc_id, ids = group[doc]
            piece = ids[start : start + length]
            rows.append((doc_id, start, length, zlib.crc32(piece), len(ids), first_sequence + sequence, offset, piece))
        columns = list(zip(*rows))
        arrays = [pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:7])]
        if with_ids:
            starts = np.concatenate(([0], np.cumsum(columns[2]))).astype(np.int32)
            arrays.append(pa.ListArray.from_arrays(starts, np.concatenate(columns[7]).astype(np.int32)))
        return pa.RecordBatch.from_arrays(arrays, names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary(ranks_file).encode
        group, tokens = [], 0
        next_sequence = TaskContext.get().partitionId() << 36
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text.as_py())
                group.append((doc_id.as_py(), ids))
                tokens += len(ids)
                if tokens >= GROUP_TOKENS:
                    yield packed(group, next_sequence, batch["doc_id"].type)
                    next_sequence += -(-tokens // SEQUENCE_TOKENS)
                    group, tokens = [], 0
            id_type = batch["doc_id"].type
        if group:
            yield packed(group, next_sequence, id_type)

    texts = docs.select("doc_id", "text")
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids]
    zero = F.lit(0).cast("long")
    shape = texts.select("doc_id", *(zero.alias(name) for name in names[1:7]), *[F.array(F.lit(0)).alias("ids")] * with_ids)
    return texts.mapInArrow(run, shape.schema)
