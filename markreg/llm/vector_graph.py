"""A directed graph over the vectors of one shard, searched greedily with a beam.

Vectors are added in batches.  A beam search over the graph so far proposes
neighbours for each new vector; pruning keeps a proposed neighbour only if
no nearer kept one is much closer to it, so edges point in different
directions.  Every kept edge is offered to its other end too.  Two more edges
lead to the vertices before and after it along one random direction, so every
vertex can be reached, and so can all members of a group that lies far away.
"""

from __future__ import annotations

import numpy as np

DEGREE = 32
# How much closer to a candidate a kept neighbour must be to rule it out.
RELAXATION = 1.2
BUILD_BEAM = 64
BATCH = 256
# Vertices whose edges are pruned at a time; bounds memory.
PRUNED_AT_ONCE = 1024
# Beam entries that are followed in one step.
FOLLOWED = 4


def squared_distances(vectors: np.ndarray, ids: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """For each target, its squared distances from the vectors in its row of `ids`."""
    apart = vectors[ids]
    apart -= targets[:, None]
    return np.einsum("bnd,bnd->bn", apart, apart)


def beam_search(
    vectors: np.ndarray, graph: np.ndarray, start: int, targets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The `width` nearest vertices found per target, nearest first, and their squared distances.

    Places that stay empty hold vertex -1 at an infinite distance.
    """
    count = len(targets)
    ids = np.full((count, width), -1)
    far = np.full((count, width), np.inf)
    followed = np.ones((count, width), dtype=bool)
    ids[:, 0], followed[:, 0] = start, False
    far[:, 0] = squared_distances(vectors, ids[:, :1], targets)[:, 0]
    # Place in the last list of proposals that held a vertex; -1 for those not met yet.
    met = np.full((count, len(vectors)), -1, dtype=np.int32)
    met[:, start] = 0
    active = np.arange(count)
    while active.size:
        rows = active[:, None]
        order = np.argsort(followed[active], axis=1, kind="stable")[:, :FOLLOWED]
        opened = ids[rows, order]
        opened[followed[rows, order]] = start
        followed[rows, order] = True
        near = graph[opened].reshape(len(active), -1)
        place = np.arange(near.shape[1], dtype=np.int32)
        fresh = met[rows, near] < 0
        met[rows, near] = np.where(fresh, place, met[rows, near])
        fresh &= met[rows, near] == place
        distance = np.where(fresh, squared_distances(vectors, near, targets[active]), np.inf)
        all_ids = np.concatenate((ids[active], np.where(fresh, near, -1)), axis=1)
        all_far = np.concatenate((far[active], distance), axis=1)
        all_followed = np.concatenate((followed[active], ~fresh), axis=1)
        order = np.argsort(all_far, axis=1, kind="stable")[:, :width]
        ids[active] = np.take_along_axis(all_ids, order, 1)
        far[active] = np.take_along_axis(all_far, order, 1)
        followed[active] = np.take_along_axis(all_followed, order, 1)
        active = active[~followed[active].all(axis=1)]
    return ids, far


def pruned(vectors: np.ndarray, own: np.ndarray, ids: np.ndarray, far: np.ndarray) -> np.ndarray:
    """At most `DEGREE` diverse neighbours for each vertex of `own`; -1 fills the rest.

    `ids` and `far` hold each vertex's candidates and their squared distances
    from it, infinite where there is none.
    """
    order = np.argsort(far, axis=1, kind="stable")
    ids, far = np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)
    # Seen from the vertex itself, so that tiny distances are not lost in large coordinates.
    points = vectors[ids] - vectors[own][:, None]
    norms = np.einsum("bnd,bnd->bn", points, points)
    between = norms[:, :, None] + norms[:, None] - 2 * points @ points.transpose(0, 2, 1)
    between *= RELAXATION**2
    alive = np.isfinite(far)
    kept = np.full((len(ids), DEGREE), -1)
    rows = np.arange(len(ids))
    for place in range(DEGREE):
        nearest = alive.argmax(axis=1)
        found = alive[rows, nearest]
        if not found.any():
            break
        kept[found, place] = ids[rows, nearest][found]
        alive &= between[rows, nearest] > far
        alive[rows, nearest] = False
    return kept


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """Edges (one row of `DEGREE` + 2 vertices each, unused places hold the vertex itself) and the start vertex.

    `vectors` are distinct rows.
    """
    count = len(vectors)
    start = int(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1).argmin())
    graph = np.repeat(np.arange(count)[:, None], DEGREE, axis=1)
    order = np.random.default_rng(0).permutation(count)
    order = order[order != start]
    done = 0
    while done < len(order):
        batch = order[done : done + min(BATCH, done // 4 + 1)]
        done += len(batch)
        ids, far = beam_search(vectors, graph, start, vectors[batch], min(BUILD_BEAM, count))
        edges = pruned(vectors, batch, ids, far)
        graph[batch] = np.where(edges < 0, batch[:, None], edges)
        _offer_back(vectors, graph, batch, edges)
    line = np.argsort(vectors @ np.random.default_rng(1).normal(size=vectors.shape[1]), kind="stable")
    beside = np.empty((count, 2), dtype=graph.dtype)
    beside[line] = np.stack((np.roll(line, 1), np.roll(line, -1)), axis=1)
    return np.concatenate((graph, beside), axis=1).astype(np.int32), start


def _offer_back(vectors: np.ndarray, graph: np.ndarray, batch: np.ndarray, edges: np.ndarray) -> None:
    """Add the reverse of each new edge, and prune the edges of every vertex that got one."""
    at, place = np.nonzero(edges >= 0)
    ends, sources = edges[at, place], batch[at]
    far = ((vectors[ends] - vectors[sources]) ** 2).sum(axis=1)
    order = np.lexsort((far, ends))
    ends, sources = ends[order], sources[order]
    changed, first, offers = np.unique(ends, return_index=True, return_counts=True)
    rank = np.arange(len(ends)) - np.repeat(first, offers)
    offered = np.repeat(changed[:, None], DEGREE, axis=1)
    nearest = rank < DEGREE
    offered[np.repeat(np.arange(len(changed)), offers)[nearest], rank[nearest]] = sources[nearest]
    for cut in range(0, len(changed), PRUNED_AT_ONCE):
        some = changed[cut : cut + PRUNED_AT_ONCE]
        candidates = np.concatenate((graph[some], offered[cut : cut + PRUNED_AT_ONCE]), axis=1)
        far = squared_distances(vectors, candidates, vectors[some])
        far[candidates == some[:, None]] = np.inf
        kept = pruned(vectors, some, candidates, far)
        graph[some] = np.where(kept < 0, some[:, None], kept)
