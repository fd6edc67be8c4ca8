"""How to cut 64-bit fingerprints into parts, so that close ones share a part almost unchanged.

If two fingerprints differ in at most d bits and the parts' thresholds plus
one add up to d + 1, the two differ in at most the threshold's bits in some
part.  Thresholds may be unequal, and -1 leaves a part out.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np

BITS = 64
# Cost of making, moving and sorting one key, in comparisons of two fingerprints.
KEY_COST = 1000.0


@dataclass(frozen=True)
class Part:
    """Bits of a part and how many of them may differ."""

    bits: tuple[int, ...]
    threshold: int

    def masks(self) -> list[int]:
        """What to keep of a fingerprint for each choice of differing bits, as signed 64-bit numbers.

        Two fingerprints that differ in at most `threshold` bits of the part
        agree under at least one of the masks.
        """
        every = sum(1 << bit for bit in self.bits)
        masks = [every - sum(1 << bit for bit in left_out) for left_out in combinations(self.bits, self.threshold)]
        return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def correlated_groups(bits: np.ndarray, groups: int) -> list[tuple[int, ...]]:
    """Cut the columns of `bits` (one fingerprint a row, 0 or 1) into equal groups of correlated ones."""
    centred = bits - bits.mean(axis=0)
    norms = np.sqrt((centred**2).sum(axis=0))
    near = np.abs(centred.T @ centred) / np.maximum(np.outer(norms, norms), 1e-9)
    left, parts = set(range(BITS)), []
    for number in range(groups):
        size = BITS * (number + 1) // groups - BITS * number // groups
        part = [min(left)]
        left.remove(part[0])
        while len(part) < size:
            bit = max(left, key=lambda b: (near[part, b].sum(), -b))
            part.append(bit)
            left.remove(bit)
        parts.append(tuple(sorted(part)))
    return parts


def _costs(bits: np.ndarray, part: tuple[int, ...], most: int, rows: int) -> list[float]:
    """Estimated cost of a part for thresholds -1 to `most`: its keys and the pairs that share one."""
    values = bits[:, part]
    ones = values @ values.T
    totals = values.sum(axis=1)
    apart = (totals[:, None] + totals - 2 * ones)[np.triu_indices(len(bits), 1)]
    costs = [0.0]
    for threshold in range(most + 1):
        # Never below what random bits would give, as a sample can miss rare agreements.
        chance = sum(comb(len(part), d) for d in range(threshold + 1)) / 2 ** len(part)
        share = max(float((apart <= threshold).mean()) if apart.size else 0.0, chance)
        keys = comb(len(part), threshold)
        costs.append(keys * rows * KEY_COST + keys * share * rows * rows / 2)
    return costs


def choose_parts(sample: np.ndarray, rows: int, distance: int) -> list[Part]:
    """The cheapest parts for `rows` fingerprints, judged by a sample of them (uint64).

    The choice changes only the work: any of them finds every pair within
    `distance` bits.
    """
    sample, rows = (sample, rows) if len(sample) else (np.zeros(1, dtype=np.uint64), 1)
    bits = (sample[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)).astype(np.float64)
    best: tuple[float, list[Part]] | None = None
    for groups in range(1, distance + 2):
        parts = correlated_groups(bits, groups)
        costs = [_costs(bits, part, distance, rows) for part in parts]

        @lru_cache(None)
        def cheapest(number: int, left: int) -> tuple[float, tuple[int, ...]]:
            """Thresholds from part `number` on whose sum, each plus one, is `left`."""
            if number == len(parts):
                return (0.0 if left == 0 else float("inf")), ()
            options = []
            for taken in range(left + 1):
                cost, thresholds = cheapest(number + 1, left - taken)
                options.append((costs[number][taken] + cost, (taken - 1, *thresholds)))
            return min(options)

        cost, thresholds = cheapest(0, distance + 1)
        if best is None or cost < best[0]:
            best = cost, [Part(part, t) for part, t in zip(parts, thresholds) if t >= 0]
    return best[1]
