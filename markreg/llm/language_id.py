"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  An n-gram of letters
is bound into one vector by multiplying its letters' vectors, each rotated
by the letter's position.  A document's profile bundles (adds) the vectors
of its n-grams, a language's prototype bundles the profiles of its training
documents, and a document gets the language whose prototype has the largest
cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markreg.llm.samples import sampled

DIMENSIONS = 512
NGRAM = 3
# Letters are folded into this many vectors by their code point; a prime above every Latin letter.
SYMBOLS = 997
SEED = 20240501
# Different n-grams bundled in one step; bounds the memory that a very long text takes.
NGRAMS_AT_ONCE = 8192
# Training documents at most.
TRAINING_DOCUMENTS = 20_000
UNDETERMINED = "und"


@dataclass(frozen=True)
class Profiles:
    """Learned languages and their unit prototypes, one row each; `common` is taken off every profile."""

    languages: list[str]
    prototypes: np.ndarray
    common: np.ndarray


class Encoder:
    """Turns texts into profiles; the same letters give the same vectors on every machine."""

    def __init__(self) -> None:
        rng = np.random.default_rng(SEED)
        letters = rng.integers(0, 2, (SYMBOLS, DIMENSIONS), dtype=np.int8) * 2 - 1
        self.rotated = [np.roll(letters, NGRAM - 1 - k, axis=1) for k in range(NGRAM)]
        self.known: dict[int, bool] = {}

    def symbols(self, text: str) -> np.ndarray:
        """The letters' symbols, 1 and up, with one 0 before, between and after words."""
        points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        seen = np.flatnonzero(np.bincount(points)) if points.size and points.max() < 70_000 else np.unique(points)
        others = [p for p in seen.tolist() if not self._is_letter(p)]
        table = np.arange(int(seen[-1]) + 1 if seen.size else 1) % (SYMBOLS - 1) + 1
        table[others] = 0
        found = np.concatenate(([0], table[points], [0]))
        return found[np.concatenate(([True], (found[1:] > 0) | (found[:-1] > 0)))]

    def _is_letter(self, point: int) -> bool:
        if point not in self.known:
            self.known[point] = chr(point).isalpha()
        return self.known[point]

    def profile(self, text: str | None) -> np.ndarray | None:
        """The bundled n-gram vectors; None if the text has no letter."""
        found = self.symbols(text or "")
        if not found.any():
            return None
        found = np.concatenate((found, np.zeros(max(0, NGRAM - found.size), dtype=found.dtype)))
        size = found.size - NGRAM + 1
        codes = np.zeros(size, dtype=np.int32)
        for k in range(NGRAM):
            codes = codes * SYMBOLS + found[k : k + size]
        codes = np.sort(codes)
        first = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
        counts = np.diff(np.concatenate((first, [size]))).astype(np.float32)
        codes = codes[first]
        total = np.zeros(DIMENSIONS)
        for cut in range(0, codes.size, NGRAMS_AT_ONCE):
            total += counts[cut : cut + NGRAMS_AT_ONCE] @ self.bound(codes[cut : cut + NGRAMS_AT_ONCE])
        return total

    def bound(self, codes: np.ndarray) -> np.ndarray:
        """One row per n-gram: the product of its letters' rotated vectors."""
        vectors = np.ones((codes.size, DIMENSIONS), dtype=np.int8)
        for k in reversed(range(NGRAM)):
            vectors *= self.rotated[k][codes % SYMBOLS]
            codes = codes // SYMBOLS
        return vectors.astype(np.float32)


def fit_profiles(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Profiles:
    """Learn one prototype per language from `doc_id`, `text` and `lang`.

    Uses at most `documents` rows, those with the smallest hashes of
    `doc_id`.  Rows without a language or without a letter teach nothing.
    Every document weighs the same, whatever its length.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sums = Encoder(), {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                profile = encoder.profile(text.as_py())
                if profile is not None:
                    norm = np.linalg.norm(profile) or 1.0
                    sums[lang.as_py()] = sums.get(lang.as_py(), 0) + profile / norm
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array(list(sums), pa.string()), "part": pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))}
        )

    known = sampled(docs.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull()), "doc_id", documents)
    sums = (
        known.select("text", "lang")
        .mapInArrow(bundle, "lang string, part array<double>")
        .select("lang", F.posexplode("part").alias("at", "value"))
        .groupBy("lang", "at")
        .agg(F.sum("value").alias("value"))
        .toPandas()
    )
    if sums.empty:
        return Profiles([], np.zeros((0, DIMENSIONS), np.float32), np.zeros(DIMENSIONS, np.float32))
    table = sums.pivot(index="lang", columns="at", values="value").sort_index()
    prototypes = _unit(table.to_numpy(np.float64))
    common = prototypes.mean(axis=0) if len(prototypes) > 1 else np.zeros(DIMENSIONS)
    return Profiles(
        [str(x) for x in table.index], _unit(prototypes - common).astype(np.float32), common.astype(np.float32)
    )


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """`docs` with `lang_pred` and `score` (the cosine, 0 if negative), in one pass without a shuffle.

    A NULL text, a text without letters and any text when no language was
    learned get `und` and 0.  Ties go to the language first in order.
    Columns of these names that `docs` already has are replaced.
    """
    kept = docs.drop("lang_pred", "score")

    def predict(texts: pa.Array, encoder: Encoder) -> tuple[list[str], list[float]]:
        names, scores = [], []
        for text in texts:
            profile = encoder.profile(text.as_py()) if profiles.languages else None
            if profile is None:
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            cosines = profiles.prototypes @ _unit(_unit(profile) - profiles.common)
            best = int(cosines.argmax())
            names.append(profiles.languages[best])
            scores.append(float(min(1.0, max(0.0, cosines[best]))))
        return names, scores

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder()
        for batch in batches:
            names, scores = predict(batch["text"], encoder)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"],
            )

    schema = kept.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return kept.mapInArrow(run, schema)
