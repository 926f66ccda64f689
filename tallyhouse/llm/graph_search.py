"""Task-local candidate ranking and beam search over one shard of a nearest-neighbour graph.

Nodes are row indices into the ``points`` matrix. Similarity is the inner product, and ties go to
the lower node index.
"""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.arrays import indices_within_groups

# A rank key packs a score and a node index into one integer; nearer nodes have lower keys.
NODE_MASK = (1 << 31) - 1
NO_NODE = np.iinfo(np.int64).max & ~NODE_MASK

# Limit on the number of vector components gathered for one multiplication.
MAX_GATHERED_VALUES = 1 << 18

# Number of beam nodes that each query expands per step.
EXPANSION_BATCH_SIZE = 4


def scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Apply max-abs scaling, globally or along ``axis``, so float32 products can't overflow."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def select_nearest_candidates(
    points: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Select each node's ``k`` nearest neighbours from its row of ``candidates``, nearest first.

    Self-matches are excluded, but rows with too few neighbours are padded with the node itself.
    """
    neighbours = np.empty((len(points), k), np.int32)
    for nodes in np.array_split(
        np.arange(len(points)), candidates.size // MAX_GATHERED_VALUES + 1
    ):
        batch_candidates = np.sort(candidates[nodes], axis=1)
        keys = _compute_rank_keys(
            points[nodes],
            points,
            batch_candidates,
            batch_candidates != nodes[:, np.newaxis],
        )
        top_keys = np.sort(keys, axis=1)[:, :k]
        neighbours[nodes] = np.where(
            top_keys == NO_NODE, nodes[:, np.newaxis], top_keys & NODE_MASK
        )
    return neighbours


def add_reverse_edges(neighbours: np.ndarray, seed: int) -> np.ndarray:
    """Double each node's out-degree with edges to the nodes that rank it highest, padded randomly.

    The last edge points to the next node, forming a ring that keeps the graph strongly connected.
    """
    num_nodes, degree = neighbours.shape
    targets = neighbours.T.ravel()
    edges_by_target = np.argsort(targets, kind="stable")
    ranks = indices_within_groups(np.bincount(targets))
    selected_edges = edges_by_target[ranks < degree]
    reverse_edges = np.random.default_rng(seed).integers(
        num_nodes, size=neighbours.shape, dtype=np.int32
    )
    reverse_edges[targets[selected_edges], ranks[ranks < degree]] = (
        selected_edges % num_nodes
    )
    reverse_edges[:, -1] = np.roll(np.arange(num_nodes), -1)
    return np.hstack([neighbours, reverse_edges])


def beam_search(
    points: np.ndarray, links: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    """Return each query's ``width`` approximate nearest nodes, or all nodes if there are fewer.

    Each query greedily expands the nearest unexpanded nodes in its beam until the whole beam has
    been expanded.
    """
    entry_nodes = np.unique(
        np.linspace(0, len(points) - 1, width).round().astype(np.int32)
    )
    is_visited = np.zeros((len(queries), len(points)), bool)
    is_expanded = is_visited.copy()
    is_visited[:, entry_nodes] = True
    beams = np.sort(
        _compute_rank_keys(
            queries, points, np.tile(entry_nodes, (len(queries), 1)), True
        ),
        axis=1,
    )
    active_queries = np.arange(len(queries))
    while len(active_queries):
        rows = active_queries[:, np.newaxis]
        nodes = beams[active_queries] & NODE_MASK
        expansion_order = np.argsort(is_expanded[rows, nodes], axis=1, kind="stable")
        expanded_nodes = np.take_along_axis(
            nodes, expansion_order[:, :EXPANSION_BATCH_SIZE], axis=1
        )
        is_expanded[rows, expanded_nodes] = True
        neighbours = np.sort(
            links[expanded_nodes].reshape(len(active_queries), -1), axis=1
        )
        keys = _compute_rank_keys(
            queries[active_queries], points, neighbours, ~is_visited[rows, neighbours]
        )
        is_visited[rows, neighbours] = True
        beams[active_queries] = np.sort(
            np.hstack([beams[active_queries], keys]), axis=1
        )[:, : len(entry_nodes)]
        active_queries = active_queries[
            ~is_expanded[rows, beams[active_queries] & NODE_MASK].all(axis=1)
        ]
    return beams & NODE_MASK


def _compute_rank_keys(
    queries: np.ndarray,
    points: np.ndarray,
    nodes: np.ndarray,
    is_eligible: np.ndarray | bool,
) -> np.ndarray:
    """Return rank keys for each query's sorted ``nodes``; duplicate or ineligible ones get ``NO_NODE``."""
    flat_indices = np.flatnonzero(is_eligible & (np.diff(nodes, prepend=-1) != 0))
    query_indices = flat_indices // nodes.shape[1]
    node_indices = nodes.ravel()[flat_indices]
    scores = np.empty(len(flat_indices), np.float32)
    batch_size = MAX_GATHERED_VALUES // points.shape[1] + 1
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(flat_indices), batch_size)
    ):
        pairs = queries.take(query_indices[batch], 0), points.take(
            node_indices[batch], 0
        )
        scores[batch] = np.einsum("ij,ij->i", *pairs)
    score_bits = (0 - scores).view(np.int32).astype(np.int64)
    keys = np.full(nodes.size, NO_NODE)
    keys[flat_indices] = (
        np.where(score_bits < 0, score_bits ^ NODE_MASK, score_bits) << 31
        | node_indices
    )
    return keys.reshape(nodes.shape)
