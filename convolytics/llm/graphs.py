"""Vamana-style proximity graph over the unit vectors of one shard (Subramanya et al., 2019).

Edges are stored as an adjacency list matrix with one row per node, right-padded with -1. Search
and pruning are vectorised over a batch, with one row per query or node.
"""

from dataclasses import dataclass

import numpy as np

from convolytics.llm import arrays

BATCH_SIZE = 256
_NUM_ENTRY_NODES = 16
_EXPANSIONS_PER_STEP = 4


@dataclass(frozen=True)
class GraphParams:
    """Maximum out-degree, beam width during construction, and pruning relaxation factor."""

    degree: int = 32
    beam: int = 48
    alpha: float = 1.2


def beam_search(
    vectors: np.ndarray,
    edges: np.ndarray,
    entry_nodes: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a greedy beam search per query. Return the nearest nodes found and the nodes expanded."""
    num_queries = len(queries)
    rows = np.arange(len(queries))[:, None]
    visited = np.zeros((num_queries, len(vectors) + 1), bool)
    visited[:, -1] = visited[:, entry_nodes] = True
    beam = np.full((num_queries, beam_width), -1)
    scores = np.full((num_queries, beam_width), -np.inf)
    pending = np.zeros((num_queries, beam_width), bool)
    expanded = []
    candidates = np.tile(entry_nodes, (num_queries, 1))
    candidate_scores = queries @ vectors[entry_nodes].T
    while True:
        scores = np.hstack([scores, candidate_scores])
        top_idx = np.argpartition(-scores, beam_width - 1, axis=1)[:, :beam_width]
        beam = np.hstack([beam, candidates])[rows, top_idx]
        scores = scores[rows, top_idx]
        pending = np.hstack([pending, candidates >= 0])[rows, top_idx]
        if not pending.any():
            return beam, np.hstack(expanded)

        expand_idx = np.argsort(np.where(pending, -scores, np.inf), axis=1)[
            :, :_EXPANSIONS_PER_STEP
        ]
        expanded.append(np.where(pending[rows, expand_idx], beam[rows, expand_idx], -1))
        pending[rows, expand_idx] = False
        discovered = []
        for nodes in expanded[-1].T:
            neighbours = np.where(
                (nodes[:, None] < 0) | visited[rows, edges[nodes]], -1, edges[nodes]
            )
            visited[rows, neighbours] = True
            discovered.append(neighbours)
        candidates = _compact_rows(np.hstack(discovered))
        candidate_scores = _cosine_similarities(vectors, candidates, queries)


def _cosine_similarities(
    vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each query to its row of nodes, with -inf for padding."""
    return np.where(nodes < 0, -np.inf, (vectors[nodes] @ queries[:, :, None])[:, :, 0])


def _compact_rows(nodes: np.ndarray) -> np.ndarray:
    """Move padding to the end of each row and drop columns that contain only padding."""
    counts = (nodes >= 0).sum(axis=1)
    packed = np.full((len(nodes), counts.max()), -1)
    packed[np.arange(packed.shape[1]) < counts[:, None]] = nodes[nodes >= 0]
    return packed


def robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, params: GraphParams
) -> np.ndarray:
    """Select each node's neighbours from its candidates, nearest first.

    A candidate is skipped if a selected neighbour is ``alpha`` times closer to it than the node
    is. A strict pass (alpha = 1) runs first, so edges leaving a dense cluster are not crowded out.
    """
    rows = np.arange(len(nodes))[:, None]
    distances = 1 - _cosine_similarities(vectors, candidates, vectors[nodes])
    order = np.argsort(distances, axis=1, kind="stable")
    candidates = candidates[rows, order]
    distances = distances[rows, order]
    candidate_vectors = vectors[candidates]
    pairwise_distances = 1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)

    selected = np.zeros(candidates.shape, bool)
    capacity = np.full(len(nodes), params.degree)
    dist_to_selected = np.full(candidates.shape, np.inf)
    # For unit vectors, cosine distance is half the squared Euclidean distance, so square alpha too.
    for factor in 1, params.alpha**2:
        for rank in range(candidates.shape[1]):
            is_diverse = factor * dist_to_selected[:, rank] > distances[:, rank]
            accepted_rows = np.flatnonzero(
                is_diverse & (capacity > 0) & ~selected[:, rank]
            )
            selected[accepted_rows, rank] = True
            capacity[accepted_rows] -= 1
            dist_to_selected[accepted_rows] = np.minimum(
                dist_to_selected[accepted_rows], pairwise_distances[accepted_rows, rank]
            )
    return _compact_rows(np.where(selected, candidates, -1))


def _ensure_reachability(edges: np.ndarray, entry_nodes: np.ndarray) -> np.ndarray:
    """Return the entry nodes, extended until every node in the graph is reachable from them."""
    visited = np.append(np.zeros(len(edges), bool), True)
    frontier = entry_nodes
    while not visited.all():
        if not len(frontier):
            frontier = np.array([visited.argmin()])
            entry_nodes = np.append(entry_nodes, frontier)
        visited[frontier] = True
        frontier = np.unique(edges[frontier])
        frontier = frontier[~visited[frontier]]
    return entry_nodes


def build_graph(
    vectors: np.ndarray, params: GraphParams
) -> tuple[np.ndarray, np.ndarray]:
    """Build the graph and return its edges and entry nodes from which every node is reachable.

    Nodes are inserted in random order, in growing batches. Beam search finds candidates, pruning
    keeps a diverse subset, and reverse edges are added. Nodes with too many edges are re-pruned.
    """
    order = np.random.default_rng(0).permutation(len(vectors))
    edges = np.full((len(vectors), 2 * params.degree), -1)

    def prune(nodes: np.ndarray, candidates: np.ndarray) -> None:
        for start in range(0, len(nodes), BATCH_SIZE):
            chunk = slice(start, start + BATCH_SIZE)
            neighbours = robust_prune(
                vectors, nodes[chunk], _compact_rows(candidates[chunk]), params
            )
            edges[nodes[chunk]] = -1
            edges[nodes[chunk], : neighbours.shape[1]] = neighbours

    num_inserted = 1
    while num_inserted < len(vectors):
        batch = order[
            num_inserted : num_inserted + min(BATCH_SIZE, 1 + num_inserted // 2)
        ]
        entry_nodes = order[: min(num_inserted, _NUM_ENTRY_NODES)]
        prune(
            batch,
            beam_search(vectors, edges, entry_nodes, vectors[batch], params.beam)[1],
        )
        row, column = np.nonzero(edges[batch] >= 0)
        sources = edges[batch[row], column]
        sources, targets = (
            np.sort(sources),
            batch[row[np.argsort(sources, kind="stable")]],
        )
        while len(sources):
            rank_in_source = arrays.concat_ranges(
                0, np.diff(arrays.run_offsets(sources))
            )
            slots = (edges[sources] >= 0).sum(axis=1) + rank_in_source
            fits = slots < edges.shape[1]
            edges[sources[fits], slots[fits]] = targets[fits]
            sources, targets = sources[~fits], targets[~fits]
            prune(np.unique(sources), edges[np.unique(sources)])
        num_inserted += len(batch)

    overfull_nodes = np.flatnonzero(edges[:, params.degree] >= 0)
    prune(overfull_nodes, edges[overfull_nodes])
    edges = edges[:, : params.degree]
    return edges, _ensure_reachability(edges, order[:_NUM_ENTRY_NODES])
