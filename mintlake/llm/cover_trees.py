"""A cover tree over a few thousand integer vectors, for top-k search within score windows.

An extra coordinate pads every vector to the maximum norm without changing any inner product score.
The vectors then lie on a sphere, where a node's covering radius is an angle around its centre. That
angle gives lower and upper bounds on the scores in the node's subtree (Curtin, Ram and Gray, 2013).
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np

# Sentinel for an unfilled top-k slot, lower than any real score.
NO_SCORE = np.iinfo(np.int64).min
MAX_SCORE = np.iinfo(np.int64).max

# Distances concentrate in high dimensions, so halving the radius would leave only singleton nodes.
_LEVELS_PER_HALVING = 8
# Buckets per unit of cosine. Windows whose upper bounds share a bucket visit a node as one batch.
_BANDS = 8
# Exceeds the floating-point rounding error of a cosine.
_TOLERANCE = 1e-6
_SCORES_PER_BATCH = 1 << 20


class Points(NamedTuple):
    """Labelled integer vectors, one per row."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def take(self, indices: np.ndarray | slice) -> Points:
        return Points(*(column[indices] for column in self))

    def norms(self) -> np.ndarray:
        return np.linalg.norm(self.vectors, axis=1)


class CoverTree(NamedTuple):
    """An array-backed cover tree in which each node covers a contiguous range of points.

    Node 0 is the root. The children of node ``n`` are numbered from ``children[n]`` up to
    ``children[n + 1]``, exclusive. On the unit sphere, a node's points lie within its radius of its
    centre point.
    """

    points: Points
    starts: np.ndarray
    ends: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    children: np.ndarray


def build_cover_tree(points: Points, leaf_size: int) -> CoverTree:
    """Build a cover tree breadth-first from at least one point.

    Nodes are split until they fit in ``leaf_size`` or contain only duplicates. A node's children
    cover it with the next level's smaller radius, and their centres are further apart than that
    radius. The first child shares its parent's centre.
    """
    points = points.take(np.argsort(points.ids, kind="stable"))
    unit_vectors = project_to_sphere(points)
    order = np.arange(len(unit_vectors))
    nodes = []
    children = [1]
    queue = deque([(0, len(order), 0)])
    while queue:
        start, end, centre = queue.popleft()
        members, n_children = order[start:end].copy(), 0
        radius = np.linalg.norm(
            unit_vectors[members] - unit_vectors[centre], axis=1
        ).max()
        if end - start > leaf_size and radius > _TOLERANCE:
            level = np.ceil(_LEVELS_PER_HALVING * np.log2(radius)) - 1
            child_radius = 2 ** (level / _LEVELS_PER_HALVING)
            centres, nearest = _select_centres(
                unit_vectors[members], np.searchsorted(members, centre), child_radius
            )
            order[start:end] = members[np.argsort(nearest, kind="stable")]
            offsets = np.append(start, start + np.cumsum(np.bincount(nearest)))
            queue.extend(zip(offsets, offsets[1:], members[centres]))
            n_children = len(centres)
        nodes.append((start, end, centre, radius))
        children.append(children[-1] + n_children)
    starts, ends, centres, radii = map(np.array, zip(*nodes))
    inverse_order = np.argsort(order)
    return CoverTree(
        points.take(order),
        starts,
        ends,
        inverse_order[centres],
        radii,
        np.array(children),
    )


def project_to_sphere(points: Points) -> np.ndarray:
    """Divide the vectors by the maximum norm and append a coordinate that gives each unit norm."""
    norms = points.norms()
    max_norm = max(norms.max(), 1)
    return np.column_stack(
        [points.vectors / max_norm, np.sqrt(1 - (norms / max_norm) ** 2)]
    )


def _select_centres(
    unit_vectors: np.ndarray, first_centre: int, reach: float
) -> tuple[list[int], np.ndarray]:
    """Select centres by farthest-first traversal until every point is within ``reach`` of one.

    Return the centres and the index of each point's nearest centre.
    """
    centres = [first_centre]
    nearest = np.zeros(len(unit_vectors), int)
    cosines = unit_vectors @ unit_vectors[first_centre]
    while len(centres) == 1 or cosines.min() < 1 - reach**2 / 2:
        centres.append(cosines.argmin())
        new_cosines = unit_vectors @ unit_vectors[centres[-1]]
        nearest[new_cosines > cosines] = len(centres) - 1
        cosines = np.maximum(cosines, new_cosines)
    return centres, nearest


@dataclass
class WindowSearch:
    """The top ``count`` points for each score window, across all trees visited so far.

    Each window belongs to the anchor indexed by ``owners`` and accepts scores from ``lows`` to
    ``highs``, inclusive. With ``same_label``, candidates have the anchor's label and a different
    id; otherwise they have a different label. Results are ordered by descending ``scores``, then
    ascending ``ids``.
    """

    anchors: Points
    owners: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    same_label: bool
    count: int

    def __post_init__(self) -> None:
        self.scores = np.full((len(self.owners), self.count), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.n_verified = 0
        self._norms = self.anchors.norms()

    def visit(self, tree: CoverTree) -> None:
        """Search best-first, pruning nodes that are outside a window or cannot improve its top-k."""
        max_norm = max(tree.points.norms().max(), 1)
        heap: list[tuple[int, int]] = []
        pending: dict[tuple[int, int], list[tuple[np.ndarray, np.ndarray]]] = {}

        def enqueue(node: int, windows: np.ndarray) -> None:
            centre = tree.points.vectors[tree.centres[node], None]
            scale = np.maximum(self._norms[self.owners[windows]] * max_norm, 1)
            cosines = self._score(windows, centre, max_norm)[:, 0] / scale
            lower, upper = _cosine_bounds(cosines, tree.radii[node])
            is_active = (upper * scale >= self._floors(windows)) & (
                lower * scale <= self.highs[windows]
            )
            bands = np.floor(_BANDS * upper).astype(int)
            for band in np.unique(bands[is_active]):
                if (key := (-band, node)) not in pending:
                    heappush(heap, key)
                in_band = is_active & (bands == band)
                pending.setdefault(key, []).append(
                    (windows[in_band], (upper * scale)[in_band])
                )

        enqueue(0, self._with_candidates_among(np.unique(tree.points.labels)))
        while heap:
            _, node = key = heappop(heap)
            windows, upper_bounds = map(np.concatenate, zip(*pending.pop(key)))
            if not len(windows := windows[upper_bounds >= self._floors(windows)]):
                continue
            children = range(tree.children[node], tree.children[node + 1])
            for child in children:
                enqueue(child, windows)
            if not children:
                leaf = tree.points.take(slice(tree.starts[node], tree.ends[node]))
                batch_size = _SCORES_PER_BATCH // len(leaf.ids) + 1
                for offset in range(0, len(windows), batch_size):
                    self._verify(windows[offset : offset + batch_size], leaf, max_norm)

    def _with_candidates_among(self, labels: np.ndarray) -> np.ndarray:
        has_anchor_label = np.isin(self.anchors.labels, labels)[self.owners]
        return np.flatnonzero(
            has_anchor_label if self.same_label else len(labels) > has_anchor_label
        )

    def _floors(self, windows: np.ndarray) -> np.ndarray:
        """Return the minimum score that can enter each top-k; a tie enters with a smaller id."""
        return np.maximum(self.lows[windows], self.scores[windows, -1])

    def _score(
        self, windows: np.ndarray, vectors: np.ndarray, max_norm: float
    ) -> np.ndarray:
        """Compute exact inner products, using faster float64 when every partial sum fits exactly."""
        anchor_indices, inverse = np.unique(self.owners[windows], return_inverse=True)
        dtype = (
            np.float64
            if self._norms[anchor_indices].max(initial=0) * max_norm < 2**52
            else np.int64
        )
        n_dims = min(vectors.shape[1], self.anchors.vectors.shape[1])
        queries = self.anchors.vectors[anchor_indices, :n_dims].astype(dtype)
        return (queries @ vectors[:, :n_dims].T.astype(dtype)).astype(np.int64)[inverse]

    def _verify(self, windows: np.ndarray, leaf: Points, max_norm: float) -> None:
        scores = self._score(windows, leaf.vectors, max_norm)
        anchor_indices = self.owners[windows, None]
        self.n_verified += scores.size
        is_eligible = (scores >= self._floors(windows)[:, None]) & (
            scores <= self.highs[windows, None]
        )
        hit_rows = np.flatnonzero(is_eligible.any(axis=1))
        is_eligible = is_eligible[hit_rows] & (
            (self.anchors.labels[anchor_indices[hit_rows]] == leaf.labels)
            == self.same_label
        )
        if self.same_label:
            is_eligible &= self.anchors.ids[anchor_indices[hit_rows]] != leaf.ids
        windows = windows[hit_rows]
        scores = np.where(is_eligible, scores[hit_rows], NO_SCORE)

        # Leaf points are already sorted by id, so a stable sort breaks ties by id.
        top_k = np.argsort(~scores, axis=1, kind="stable")[:, : self.count]
        scores = np.hstack(
            [self.scores[windows], np.take_along_axis(scores, top_k, axis=1)]
        )
        ids = np.hstack([self.ids[windows], leaf.ids[top_k]])
        top_k = np.lexsort((ids, ~scores))[:, : self.count]
        self.scores[windows] = np.take_along_axis(scores, top_k, axis=1)
        self.ids[windows] = np.take_along_axis(ids, top_k, axis=1)


def _cosine_bounds(
    centre_cosines: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the cosine to any point within ``radius`` of a centre."""
    angles = np.arccos(np.clip(centre_cosines, -1, 1))
    angular_radius = 2 * np.arcsin(min(radius / 2, 1))
    lower = np.cos(np.minimum(angles + angular_radius, np.pi))
    upper = np.cos(np.maximum(angles - angular_radius, 0))
    return lower - _TOLERANCE, upper + _TOLERANCE
