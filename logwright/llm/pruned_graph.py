"""Build a directed nearest-neighbour graph over one shard's vectors and query it with beam search.

Construction follows Vamana, from Subramanya et al., "DiskANN" (2019). Points are inserted in
batches of increasing size, so each search and pruning step is vectorized across the batch.
"""

from dataclasses import dataclass

import numpy as np

from logwright.llm.tasks import find_run_starts

NO_NODE = -1

_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4
# A beam entry packs its cost, node id + 1 and an unexpanded flag into one sortable integer.
_EMPTY_ENTRY = np.iinfo(np.int32).max << 32


@dataclass(frozen=True)
class GraphSettings:
    """Maximum out-degree after pruning, pruning relaxation factor, and build/search beam widths."""

    degree: int = 32
    alpha: float = 1.2
    build_width: int = 48
    search_width: int = 128


def build_graph(
    vectors: np.ndarray, settings: GraphSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the graph's adjacency lists, padded with ``NO_NODE``, and its search entry points.

    Distances are computed after spherical inversion (Zhou et al., 2019). This clusters the
    high-norm vectors, which dominate inner-product search, and preserves the geometry of
    equal-norm vectors. An extra ring edge from each node to the next makes every node reachable.
    """
    points = vectors / np.abs(vectors).max()
    squared_norms = np.maximum(np.square(points).sum(axis=1), 1e-200)
    points /= squared_norms[:, None]
    points = to_scaled_float32(points - np.median(points, axis=0))
    norm_bias = -np.square(points).sum(axis=1) / 2
    centre = norm_bias.argmax(keepdims=True)

    # Reserve extra slots for reverse edges so that nodes only occasionally need re-pruning.
    edges = np.full((len(points), settings.degree * 3 // 2), NO_NODE, np.int32)
    pending = np.random.default_rng(0).permutation(
        np.delete(np.arange(len(points)), centre)
    )
    while len(pending):
        batch, pending = np.split(
            pending, [min(len(points) - len(pending), _BATCH_SIZE)]
        )
        _, visited = beam_search(
            points, edges, centre, points[batch], settings.build_width, norm_bias
        )
        edges[batch, : settings.degree] = robust_prune(points, batch, visited, settings)
        _add_reverse_edges(points, edges, batch, settings)

    ring = np.roll(np.arange(len(points), dtype=np.int32), -1)
    return np.column_stack([edges, ring]), np.union1d(
        centre, np.argsort(squared_norms)[-8:]
    )


def to_scaled_float32(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors uniformly for graph traversal so that typical inner products fit in float32."""
    scale = np.median(np.abs(vectors).max(axis=1)) or 1.0
    return np.clip(vectors / scale, -1e15, 1e15).astype(np.float32)


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    width: int,
    bias: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``width`` nodes found and all expanded nodes for each query.

    A node's score is its inner product with the query plus its ``bias``. The best nodes in the beam
    are expanded until no unexpanded nodes remain. Both results are padded with ``NO_NODE``.
    """
    rows = np.arange(len(queries))[:, None]
    beam = np.full((len(queries), width), _EMPTY_ENTRY)
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, NO_NODE] = True
    frontier = np.tile(entry_points, (len(queries), 1))
    visited = []
    while True:
        unseen = np.sort(np.where(seen[rows, frontier], NO_NODE, frontier), axis=1)
        unseen = unseen[:, np.argmax(unseen.max(axis=0) != NO_NODE) :]
        seen[rows, unseen] = True
        scores = (points.take(unseen, axis=0) @ queries[:, :, None])[:, :, 0]
        if bias is not None:
            scores += bias.take(unseen)
        bits = np.negative(scores).view(np.int32)
        costs = np.where(bits < 0, bits ^ 0x7FFFFFFF, bits).astype(np.int64)
        is_new = np.diff(unseen, axis=1, prepend=NO_NODE) != 0
        new_entries = np.where(
            is_new, costs << 32 | (unseen + 1) << 1 | 1, _EMPTY_ENTRY
        )
        beam = np.sort(np.hstack([beam, new_entries]), axis=1)[:, :width]

        is_unexpanded = beam & 1 == 1
        nodes = ((beam & 0xFFFFFFFF) >> 1) - 1
        if not is_unexpanded.any():
            return nodes, np.hstack(visited)
        indices = np.argsort(~is_unexpanded, axis=1, kind="stable")[
            :, :_EXPANSIONS_PER_STEP
        ]
        expanded = np.where(is_unexpanded[rows, indices], nodes[rows, indices], NO_NODE)
        beam[rows, indices] &= ~1
        visited.append(expanded)
        frontier = np.where(
            expanded[..., None] == NO_NODE, NO_NODE, edges.take(expanded, axis=0)
        )
        frontier = frontier.reshape(len(queries), -1)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's out-neighbours from its row of distinct candidates.

    A candidate is occluded if it is closer to a selected neighbour than to the node. Unoccluded
    candidates are selected first, nearest first, followed by occluded candidates for which the
    ratio of those two distances is below ``alpha``.
    """
    rows = np.arange(len(nodes))
    displacements = points.take(candidates, axis=0) - points[nodes, None]
    gram = displacements @ displacements.mT
    sq_dists = np.einsum("ijj->ij", gram).astype(float)
    distance_rank = np.argsort(np.argsort(sq_dists, axis=1, kind="stable"), axis=1)
    occlusion = np.where(candidates == NO_NODE, np.inf, 0.0)
    selected = np.full((len(nodes), settings.degree), NO_NODE, np.int32)
    for slot in range(min(settings.degree, candidates.shape[1])):
        tier = (occlusion >= 1).astype(np.int64) + (occlusion >= settings.alpha**2)
        best = (tier * candidates.shape[1] + distance_rank).argmin(axis=1)
        selected[:, slot] = np.where(
            tier[rows, best] < 2, candidates[rows, best], NO_NODE
        )
        sq_dists_to_best = sq_dists + sq_dists[rows, best, None] - 2 * gram[rows, best]
        np.maximum(
            occlusion, sq_dists / np.maximum(sq_dists_to_best, 1e-100), out=occlusion
        )
        occlusion[rows, best] = np.inf
    return selected


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    settings: GraphSettings,
) -> None:
    """Add edges back to new nodes, pruning any neighbour whose adjacency list overflows."""
    is_edge = edges[new_nodes] != NO_NODE
    sources = new_nodes[np.nonzero(is_edge)[0]]
    targets = edges[new_nodes][is_edge]
    order = np.argsort(targets, kind="stable")
    sources, targets = sources[order], targets[order]
    while len(targets):
        starts = find_run_starts(targets)
        offsets = np.arange(len(targets)) - np.repeat(
            starts, np.diff(starts, append=len(targets))
        )
        slots = np.count_nonzero(edges[targets] != NO_NODE, axis=1) + offsets
        fits = slots < edges.shape[1]
        edges[targets[fits], slots[fits]] = sources[fits]
        sources, targets = sources[~fits], targets[~fits]
        full_nodes = np.unique(targets)
        for batch_start in range(0, len(full_nodes), _BATCH_SIZE):
            batch = full_nodes[batch_start : batch_start + _BATCH_SIZE]
            edges[batch, : settings.degree] = robust_prune(
                points, batch, edges[batch], settings
            )
            edges[batch, settings.degree :] = NO_NODE
