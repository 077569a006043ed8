"""Burkhard-Keller trees (BK-trees) over 64-bit values under Hamming distance, built and searched level by level.

Each edge is keyed by the distance between parent and child, and every node in the child's subtree is at that same
distance from the parent. By the triangle inequality, a query at distance ``d`` from a node can have matches within
radius ``r`` only in the subtrees whose edge keys are between ``d - r`` and ``d + r``.
"""

from typing import NamedTuple

import numpy as np

from primaledger.llm import ragged

_NUM_DISTANCES = 65
_ROOT = -1


class BKForest(NamedTuple):
    """One BK-tree per shard. Node ``i`` stores ``values[i]``, and its parent edge is encoded as ``parent * 65 + distance``.

    Nodes are sorted by ``shards``, with each shard's root first.
    """

    shards: np.ndarray
    values: np.ndarray
    edges: np.ndarray


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_forest(shards: np.ndarray, values: np.ndarray) -> BKForest:
    """Build one BK-tree per shard, inserting ``values`` in hash order so the result is independent of input order."""
    order = np.lexsort((ragged.splitmix64(values), shards))
    shards, values = shards[order], values[order]
    edges = np.full(len(values), _ROOT)
    parents = np.searchsorted(shards, shards)
    pending = np.flatnonzero(parents != np.arange(len(values)))
    while len(pending):
        candidate_edges = parents[pending] * _NUM_DISTANCES + _hamming_distances(
            values[pending], values[parents[pending]]
        )
        new_edges, first_idx, inverse_idx = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        edges[pending[first_idx]] = new_edges
        parents[pending] = pending[first_idx][inverse_idx]
        pending = np.delete(pending, first_idx)
    return BKForest(shards, values, edges)


def search(
    forest: BKForest, shards: np.ndarray, queries: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (query, match) pairs within Hamming distance ``radius`` as two parallel arrays.

    Each query is searched in its shard's tree, which must exist.
    """
    children = np.argsort(forest.edges)
    sorted_edges = forest.edges[children]
    nodes = np.searchsorted(forest.shards, shards)
    matches = [np.empty((2, 0), queries.dtype)]
    while len(nodes):
        node_values = forest.values[nodes]
        distances = _hamming_distances(queries, node_values)
        is_match = distances <= radius
        matches.append(np.array([queries[is_match], node_values[is_match]]))
        start = np.searchsorted(
            sorted_edges, nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
        )
        end = np.searchsorted(
            sorted_edges,
            nodes * _NUM_DISTANCES + np.minimum(distances + radius, 64),
            side="right",
        )
        queries = np.repeat(queries, end - start)
        nodes = children[ragged.concat_ranges(start, end - start)]
    return tuple(np.concatenate(matches, axis=1))


def compute_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to a spanning forest that links each value to the minimum of its connected component."""
    values, endpoints = np.unique(np.array([left, right]), return_inverse=True)
    parents = np.arange(len(values))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        endpoints = parents[endpoints]
    non_roots = np.flatnonzero(parents != np.arange(len(values)))
    return values[non_roots], values[parents[non_roots]]
