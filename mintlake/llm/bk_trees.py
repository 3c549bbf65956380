"""BK-trees over 64-bit fingerprints, stored as flat arrays so that they fit in a Spark row."""

from __future__ import annotations

import numpy as np

_NUM_DISTANCES = 65


def build_bk_tree(fingerprints: np.ndarray) -> list[int]:
    """Build a BK-tree by inserting distinct unsigned fingerprints in order; the first is the root.

    A node has at most one child at each Hamming distance. Returns the slot of each non-root node,
    encoded as ``parent_index * 65 + distance_to_parent``.
    """
    values, children = fingerprints.tolist(), {}
    for node in range(1, len(values)):
        parent = 0
        while parent != node:
            distance = (values[node] ^ values[parent]).bit_count()
            parent = children.setdefault(parent * _NUM_DISTANCES + distance, node)
    return list(children)


def search_bk_tree(
    fingerprints: np.ndarray, slots: np.ndarray, probes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe and node indices of all pairs within Hamming distance ``radius``.

    The traversal is vectorized over all probes. By the triangle inequality, a probe at distance
    ``d`` from a node only has to follow the edges from ``d - radius`` to ``d + radius``.
    """
    children = np.zeros((len(fingerprints), _NUM_DISTANCES + 2 * radius), np.int32)
    children[slots // _NUM_DISTANCES, slots % _NUM_DISTANCES + radius] = np.arange(
        1, len(fingerprints)
    )
    within_radius = np.lib.stride_tricks.sliding_window_view(
        children, 2 * radius + 1, axis=1
    )

    probe_idx = np.arange(len(probes))
    node_idx = np.zeros(len(probes), np.int32)
    matches = []
    while len(probe_idx):
        distances = np.bitwise_count(probes[probe_idx] ^ fingerprints[node_idx])
        matches.append(np.stack([probe_idx, node_idx])[:, distances <= radius])
        candidates = within_radius[node_idx, distances]
        rows, edges = np.nonzero(candidates)
        probe_idx = probe_idx[rows]
        node_idx = candidates[rows, edges]
    return tuple(np.concatenate(matches, axis=1))
