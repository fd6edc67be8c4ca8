"""Quality scores from a generalised additive model with pairwise interactions.

Each feature of a text has a lookup table over its bins, and so has each of
a few pairs of features.  The tables are learned by boosting in cycles: one
shallow tree at a time is fitted to the current gradient on a single
feature (or pair) and added to its table.  A score is the sum of the
looked-up entries, passed through the logistic function.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markreg.llm.samples import sampled

FEATURES = (
    "log_bytes",
    "letters",
    "capitals",
    "digits",
    "white_space",
    "sentence_marks",
    "other_marks",
    "most_frequent_mark",
    "word_length",
    "distinct_words",
    "distinct_lines",
    "most_frequent_word",
    "marked_words",
)
# Labelled rows that the model is fitted on at most.
TRAINING_ROWS = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
CYCLES = 120
LEAVES = 3
RATE = 0.15
SMOOTHING = 5.0

_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _CAPITAL | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_SENTENCE = np.isin(_BYTES, list(b".,;:?'\"()-"))
_MARK = ~(_LETTER | _DIGIT | _SPACE)
_CLASSES = np.stack([_LETTER, _CAPITAL, _DIGIT, _SPACE, _MARK & _SENTENCE, _MARK & ~_SENTENCE]).astype(float)
_ALNUM_ENDS = frozenset(np.flatnonzero(_LETTER | _DIGIT | _SENTENCE).tolist())


def features(text: str | None) -> list[float]:
    """The values of `FEATURES` for one whole text; a NULL text counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    letters, capitals, digits, spaces, sentence, other = (_CLASSES @ counts).tolist()
    size, words, lines = max(len(data), 1), data.split(), data.split(b"\n")
    times: dict[bytes, int] = {}
    for word in words:
        times[word] = times.get(word, 0) + 1
    n = max(len(words), 1)
    return [
        float(np.log1p(len(data))),
        letters / size,
        capitals / max(letters, 1),
        digits / size,
        spaces / size,
        sentence / size,
        other / size,
        float(counts[_MARK].max()) / size,
        sum(map(len, words)) / n,
        len(times) / n,
        len(set(lines)) / len(lines),
        max(times.values(), default=0) / n,
        sum(k for word, k in times.items() if word[-1] not in _ALNUM_ENDS) / n,
    ]


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges per feature, a table per feature and a table per pair of features."""

    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probabilities of label 1 for rows of feature values."""
        total = np.full(len(rows), self.base)
        for f, edges in enumerate(self.edges):
            total += self.tables[f][np.searchsorted(edges, rows[:, f], "right")]
        coarse = [np.searchsorted(edges, rows[:, f], "right") for f, edges in enumerate(self.pair_edges)]
        for table, (a, b) in zip(self.pair_tables, self.pairs):
            total += table[coarse[a], coarse[b]]
        return _logistic(total)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins))


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient**2 / (weight + SMOOTHING)


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins; place 0 if there is none."""
    if len(gradient) < 2:
        return 0.0, 0
    left_g, left_w = gradient.cumsum()[:-1], weight.cumsum()[:-1]
    total_g, total_w = gradient.sum(), weight.sum()
    gains = _gain(left_g, left_w) + _gain(total_g - left_g, total_w - left_w) - _gain(total_g, total_w)
    best = int(gains.argmax())
    return float(gains[best]), best + 1 if gains[best] > 0 else 0


def _tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree of at most `LEAVES` leaves over one feature's bins: the step for each bin."""
    leaves = [(0, len(gradient))]
    while len(leaves) < LEAVES:
        cuts = [(*_best_cut(gradient[a:b], weight[a:b]), a, b) for a, b in leaves]
        _, cut, a, b = max(cuts)
        if not cut:
            break
        leaves.remove((a, b))
        leaves += [(a, a + cut), (a + cut, b)]
    step = np.zeros(len(gradient))
    for a, b in leaves:
        step[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + SMOOTHING)
    return step


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and steps of a tree that cuts one feature of a pair, then each side by the other."""
    best = (0.0, np.zeros_like(gradient))
    for turned in (False, True):
        g, w = (gradient.T, weight.T) if turned else (gradient, weight)
        for cut in range(1, len(g)):
            total, step = 0.0, np.zeros_like(g)
            for side in (slice(0, cut), slice(cut, len(g))):
                side_g, side_w = g[side].sum(axis=0), w[side].sum(axis=0)
                gain, place = _best_cut(side_g, side_w)
                total += gain + _gain(side_g.sum(), side_w.sum())
                for part in (slice(0, place), slice(place, None)):
                    step[side, part] = side_g[part].sum() / (side_w[part].sum() + SMOOTHING)
            if total > best[0]:
                best = (total, step.T if turned else step)
    return best


def fit_additive(rows: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the model to feature rows and 0/1 labels; with no rows it always answers one half."""
    width = len(FEATURES)
    rows = rows.reshape(-1, width)
    if not len(rows):
        rows, labels = np.zeros((1, width)), np.array([0.5])
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    edges = [_edges(rows[:, f], BINS) for f in range(width)]
    pair_edges = [_edges(rows[:, f], PAIR_BINS) for f in range(width)]
    bins = [np.searchsorted(e, rows[:, f], "right") for f, e in enumerate(edges)]
    coarse = [np.searchsorted(e, rows[:, f], "right") for f, e in enumerate(pair_edges)]
    tables, total = np.zeros((width, BINS)), np.full(len(rows), base)

    def slope() -> tuple[np.ndarray, np.ndarray]:
        p = _logistic(total)
        return labels - p, p * (1 - p)

    for _ in range(CYCLES):
        for f in range(width):
            g, w = slope()
            step = RATE * _tree(np.bincount(bins[f], g, BINS), np.bincount(bins[f], w, BINS))
            tables[f] += step
            total += step[bins[f]]

    def grid(pair: tuple[int, int], values: np.ndarray) -> np.ndarray:
        at = coarse[pair[0]] * PAIR_BINS + coarse[pair[1]]
        return np.bincount(at, values, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS)

    g, w = slope()
    strength = {pair: _pair_tree(grid(pair, g), grid(pair, w))[0] for pair in combinations(range(width), 2)}
    pairs = sorted(strength, key=lambda pair: (-strength[pair], pair))[:PAIRS]
    pair_tables = np.zeros((len(pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(CYCLES // 4):
        for k, pair in enumerate(pairs):
            g, w = slope()
            step = RATE * _pair_tree(grid(pair, g), grid(pair, w))[1]
            pair_tables[k] += step
            total += step[coarse[pair[0]], coarse[pair[1]]]
    return AdditiveModel(base, edges, tables, pair_edges, pairs, pair_tables)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit the model to `labels` (`doc_id`, `quality` 0 or 1) and the texts of `docs`.

    At most `rows` labels are used, those with the smallest hashes of
    `doc_id`; rows without a label, and labels without a document, teach
    nothing.  Only their feature values reach the driver.
    """
    known = labels.select("doc_id", "quality").filter(F.col("quality").isin(0, 1))
    chosen = sampled(known, "doc_id", rows).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [features(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(values, pa.list_(pa.float64())), batch["quality"].cast(pa.float64())],
                names=["doc_id", "row", "quality"],
            )

    table = labelled.mapInArrow(run, "doc_id long, row array<double>, quality double").toPandas().sort_values("doc_id")
    return fit_additive(np.array(table["row"].tolist(), dtype=float), table["quality"].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel, threshold: float = 0.7) -> DataFrame:
    """`docs` with `score` (0 to 1) and `predicted` (1 from `threshold` on), in one pass without a shuffle.

    NULL and empty texts are scored by the features of an empty text.
    Columns of these names that `docs` already has are replaced.
    """
    kept = docs.drop("score", "predicted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([features(text.as_py()) for text in batch["text"]]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(model.scores(rows), pa.float64())], names=[*batch.schema.names, "score"]
            )

    scored = kept.mapInArrow(run, kept.withColumn("score", F.lit(0.0)).schema)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
