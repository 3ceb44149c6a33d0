"""Vamana graph index from Subramanya et al., "DiskANN" (2019), built over the distinct points of one shard.

Points are inserted in batches of increasing size, and searches are vectorized across each batch. A graph is an
adjacency array with one row of neighbours per point, padded with the number of points as a sentinel.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_N_ENTRY_POINTS = 16
_BATCH_SIZE = 256
_NODE_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class GraphParams:
    """Graph construction parameters.

    Each node has up to ``degree`` out-edges, selected from the nodes expanded by a beam search of width ``build_beam``.
    An edge is pruned if a selected neighbour is ``alpha`` times closer to its target; values above 1 retain long-range
    edges.
    """

    degree: int = 32
    build_beam: int = 64
    alpha: float = 1.2

    def __post_init__(self):
        if min(self.degree, self.build_beam, self.alpha) < 1:
            raise ValueError(f"Impossible shape: {self}")


def build_graph(points: np.ndarray, params: GraphParams) -> np.ndarray:
    """Build the graph from points that must already be shuffled. The first few are the entry points of every search."""
    n = len(points)
    graph = np.full((n, params.degree), n, np.int32)
    n_inserted = min(n, _N_ENTRY_POINTS)
    graph[:n_inserted] = robust_prune(
        points,
        np.arange(n_inserted),
        np.tile(np.arange(n_inserted), (n_inserted, 1)),
        params,
    )
    while n_inserted < n:
        new_nodes = np.arange(
            n_inserted, min(n, n_inserted + min(n_inserted, n // 16 + 1))
        )
        for batch in _pieces(new_nodes):
            candidates = _search_batch(points, graph, points[batch], params.build_beam)[
                1
            ]
            graph[batch] = robust_prune(points, batch, candidates, params)
        _add_reverse_edges(points, graph, new_nodes, params)
        n_inserted += len(new_nodes)
    return graph


def beam_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    """Return each query's ``width`` approximate nearest neighbours, found by best-first search, nearest first."""
    return np.concatenate(
        [_search_batch(points, graph, batch, width)[0] for batch in _pieces(queries)]
    )


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, params: GraphParams
) -> np.ndarray:
    """Select each node's neighbours from its candidates, nearest first, skipping any occluded by a selected neighbour.

    A strict pass (alpha = 1) runs before the relaxed one, so a dense cluster cannot exhaust the degree limit and leave
    no edges to other clusters.
    """
    n, rows = len(points), np.arange(len(nodes))
    offsets = points.take(candidates, axis=0, mode="clip") - points[nodes, None]
    dot_products = offsets @ offsets.transpose(0, 2, 1)
    sq_dists = dot_products.diagonal(axis1=1, axis2=2).copy()
    sq_dists_to_selected = np.where(
        (candidates == n) | (candidates == nodes[:, None]), -1, np.float32(np.inf)
    )
    selected = np.full((len(nodes), params.degree), n, np.int32)
    n_selected = np.zeros(len(nodes), np.intp)
    for alpha_sq in (1.0, params.alpha**2):
        active = rows[n_selected < params.degree]
        while len(active):
            eligible_sq_dists = np.where(
                alpha_sq * sq_dists_to_selected[active] > sq_dists[active],
                sq_dists[active],
                np.inf,
            )
            has_eligible = eligible_sq_dists.min(axis=1) < np.inf
            active = active[has_eligible]
            nearest = eligible_sq_dists.argmin(axis=1)[has_eligible]
            selected[active, n_selected[active]] = candidates[active, nearest]
            n_selected[active] += 1
            sq_dists_to_nearest = (
                sq_dists[active]
                + sq_dists[active, nearest, None]
                - 2 * dot_products[active, nearest]
            )
            sq_dists_to_selected[active] = np.minimum(
                sq_dists_to_selected[active], sq_dists_to_nearest
            )
            sq_dists_to_selected[active, nearest] = -1
            active = active[n_selected[active] < params.degree]
    return selected


def _pieces(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_BATCH_SIZE, len(rows), _BATCH_SIZE))


def _search_batch(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's final beam and the nodes expanded during its search.

    A beam entry packs the bits of the squared distance, the node ID and an expanded flag into one integer, so sorting
    the entries orders them by distance.
    """
    n = len(points)
    sentinel = _NODE_MASK << 32 | np.uint64(2 * n + 1)
    beams = np.full((len(queries), width), sentinel)
    visited = np.zeros((len(queries), n + 1), bool)
    visited[:, n] = True
    active = np.arange(len(queries))
    frontier = np.tile(np.arange(min(n, _N_ENTRY_POINTS)), (len(queries), 1))
    expanded = []
    while len(active):
        rows, columns = np.nonzero(~visited[active[:, None], frontier])
        query_ids = active[rows]
        nodes = frontier[rows, columns]
        visited[query_ids, nodes] = True
        diffs = points.take(nodes, axis=0)
        diffs -= queries.take(query_ids, axis=0)
        distance_bits = (
            np.einsum("ij,ij->i", diffs, diffs).view(np.uint32).astype(np.uint64)
        )
        entries = np.full(frontier.shape, sentinel)
        entries[rows, columns] = distance_bits << 32 | 2 * nodes.astype(np.uint64)
        beams[active] = np.sort(np.hstack([beams[active], entries]))[:, :width]
        unexpanded = beams[active] & 1 == 0
        active = active[unexpanded.any(axis=1)]
        slots = unexpanded.argmax(axis=1)[unexpanded.any(axis=1)]
        beams[active, slots] |= 1
        expanded.append(np.full(len(queries), n))
        expanded[-1][active] = (beams[active, slots] & _NODE_MASK) >> 1
        frontier = graph[expanded[-1][active]]
    return ((beams & _NODE_MASK) >> 1).astype(np.intp), np.column_stack(expanded)


def _add_reverse_edges(
    points: np.ndarray, graph: np.ndarray, new_nodes: np.ndarray, params: GraphParams
) -> None:
    """Add reverse edges to the new nodes, up to ``degree`` per neighbour per round, and prune nodes over the limit."""
    n = len(points)
    rows, columns = np.nonzero(graph[new_nodes] < n)
    targets, sources = np.divmod(
        np.sort(graph[new_nodes[rows], columns].astype(np.int64) * n + new_nodes[rows]),
        n,
    )
    round_ids, slots = np.divmod(
        np.arange(len(targets)) - np.searchsorted(targets, targets), params.degree
    )
    for round_id in np.unique(round_ids):
        in_round = round_ids == round_id
        nodes, rows, n_incoming = np.unique(
            targets[in_round], return_inverse=True, return_counts=True
        )
        incoming = np.full((len(nodes), params.degree), n, np.int32)
        incoming[rows, slots[in_round]] = sources[in_round]
        candidates = np.sort(np.hstack([graph[nodes], incoming]))
        graph[nodes] = candidates[:, : params.degree]
        overflow_rows = np.flatnonzero(candidates[:, params.degree] < n)
        for batch in (
            _pieces(overflow_rows[np.argsort(n_incoming[overflow_rows])])
            if len(overflow_rows)
            else ()
        ):
            width = params.degree + n_incoming[batch].max()
            graph[nodes[batch]] = robust_prune(
                points, nodes[batch], candidates[batch, :width], params
            )
