"""Vectorised recommender scoring that runs on the executors over batches of wallets."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a wallet-by-list matrix of upper bounds and the wallets; returns a mask of lists to probe.
CandidateSelector = Callable[[np.ndarray, pa.Table], np.ndarray]

_PAIRS_PER_BATCH = 1 << 16
# Exceeds the error that float32 sums and rounding to six decimals can add to a score of up to 1.
_ROUNDING_MARGIN = 1e-5


def most_promising(
    bounds: np.ndarray, wallets: pa.Table, probes: int, places: int, list_size: int
) -> np.ndarray:
    """Select the lists with the highest upper bounds, breaking ties by higher list index."""
    min_probes = -(-(wallets["owned"].to_numpy() + places) // list_size) + 1
    num_probes = np.minimum(np.maximum(min_probes, probes), bounds.shape[1])[:, None]
    thresholds = np.take_along_axis(np.sort(bounds), -num_probes, axis=1)
    is_above = bounds > thresholds
    is_tied = bounds == thresholds
    remaining_probes = num_probes - is_above.sum(axis=1, keepdims=True)
    return is_above | (
        is_tied & (is_tied[:, ::-1].cumsum(axis=1)[:, ::-1] <= remaining_probes)
    )


def unbeaten(bounds: np.ndarray, wallets: pa.Table) -> np.ndarray:
    """Select the lists whose upper bound reaches a wallet's ``to_beat``, or all if it is null."""
    thresholds = wallets["to_beat"].fill_null(0.0).to_numpy()[:, None]
    return bounds + _ROUNDING_MARGIN * (1 + bounds) >= thresholds


def choose_lists(
    batches: Iterable[pa.RecordBatch], summaries: pa.Table, chosen: CandidateSelector
) -> Iterator[pa.RecordBatch]:
    """Yield each ``user``, its ``likes`` and the ``lists`` to probe, as ``summaries`` indices."""
    for batch in batches:
        for offset, bounds in _iter_score_batches(pa.table(batch), summaries):
            wallets = batch.slice(offset, len(bounds))
            probe_mask = chosen(bounds, pa.table(wallets))
            list_ids = _to_list_array(probe_mask, probe_mask.nonzero()[1])
            yield wallets.select(["user", "likes"]).append_column("lists", list_ids)


def top_k_in_list(queries: pa.Table, members: pa.Table, places: int) -> pa.Table:
    """Return each ``user`` with ``item`` and ``score`` arrays for its top members of one list.

    Each row of ``queries`` holds either a wallet's factors (``likes``) or a purchased ``item`` to
    exclude. Scores are rounded to six decimal places, and ties are broken by lower item id.
    """
    wallets = queries.filter(queries["item"].is_null()).sort_by("user")
    purchases = queries.filter(queries["item"].is_valid())
    members = members.sort_by("item")
    users = wallets["user"].to_numpy()
    items = members["item"].to_numpy()
    purchases = purchases.filter(np.isin(purchases["user"].to_numpy(), users)).sort_by(
        "user"
    )
    row_indices = users.searchsorted(purchases["user"].to_numpy())
    col_indices = items.searchsorted(purchases["item"].to_numpy())

    # Pack the score and tie-breaker into one integer sort key, negative for purchased items.
    top_keys = np.empty((len(users), min(places, len(items))), np.int64)
    for offset, scores in _iter_score_batches(wallets, members):
        sort_keys = np.floor(scores * 1e6 + 0.5).astype(np.int64) * len(items)
        sort_keys += np.arange(len(items))[::-1]
        batch_slice = slice(
            *row_indices.searchsorted([offset, offset + len(sort_keys)])
        )
        sort_keys[row_indices[batch_slice] - offset, col_indices[batch_slice]] = -1
        top_keys[offset : offset + len(sort_keys)] = np.sort(sort_keys)[:, ::-1][
            :, :places
        ]
    is_new = top_keys >= 0
    scaled_scores, reverse_indices = np.divmod(top_keys[is_new], len(items))
    columns = {"item": items[::-1][reverse_indices], "score": scaled_scores / 1e6}
    return pa.table(
        {"user": users}
        | {name: _to_list_array(is_new, v) for name, v in columns.items()}
    )


def _iter_score_batches(
    wallets: pa.Table, targets: pa.Table
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(offset, scores)`` for each batch of wallets, scored against all targets.

    Unlike matrix multiplication, summing factor by factor gives a pair the same score in any batch.
    """
    if not len(wallets):
        return
    user_factors = _to_matrix(wallets["likes"])
    target_factors = _to_matrix(targets["suits"]).T.copy()
    bonus = targets["bonus"].to_numpy()
    batch_size = _PAIRS_PER_BATCH // len(targets) + 1
    for offset in range(0, len(user_factors), batch_size):
        batch = user_factors[offset : offset + batch_size]
        affinity = np.zeros((len(batch), len(targets)), np.float32)
        for user_factor, target_factor in zip(batch.T, target_factors):
            affinity += user_factor[:, None] * target_factor
        yield offset, affinity + bonus


def _to_matrix(factors: pa.ChunkedArray) -> np.ndarray:
    return factors.combine_chunks().flatten().to_numpy().reshape(len(factors), -1)


def _to_list_array(mask: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, mask.sum(axis=1).cumsum()), values)
