"""Suffix array and longest common prefix (LCP) array construction for a single shard."""

from __future__ import annotations

import numpy as np

from mintlake.llm.arrays import expand_ranges, find_runs


def append_separators(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append a unique separator, lower than any symbol, to each string delimited by ``offsets``."""
    n_strings = len(offsets) - 1
    return np.insert(
        symbols.astype(np.int64) + n_strings, offsets[1:], np.arange(n_strings)
    )


def build_suffix_array(
    text: np.ndarray, max_depth: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and suffix ranks of ``text``, which must end in a unique symbol.

    If ``max_depth`` is set, only that many leading symbols are compared, and suffixes with the same
    prefix share a rank. Uses a variant of prefix doubling in which each iteration packs as many
    ranks as fit into a machine word and sorts only the suffixes that are still tied.
    """
    max_depth = max_depth or len(text)
    rank_bits = max(len(text), int(text.max())).bit_length()
    suffix_array = np.arange(len(text))
    tied_idx = np.arange(len(text))
    ranks = text.copy()
    depth = 1
    while True:
        suffixes = suffix_array[tied_idx]
        next_depth = min(depth * (63 // rank_bits), max_depth)
        keys = ranks[suffixes]
        for shift in range(depth, next_depth, depth):
            keys = keys << rank_bits | ranks.take(
                suffixes + min(shift, next_depth - depth), mode="clip"
            )
        key_order = np.argsort(keys)
        run_starts, run_lengths = find_runs(keys[key_order])
        suffix_array[tied_idx] = suffixes = suffixes[key_order]
        ranks[suffixes] = np.repeat(tied_idx[run_starts], run_lengths)
        tied_idx = tied_idx[np.repeat(run_lengths > 1, run_lengths)]
        depth = next_depth
        if depth == max_depth or not len(tied_idx):
            return suffix_array, ranks


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    ``bwt`` is the Burrows-Wheeler transform, with every separator encoded as zero. Intervals of
    rows with a common prefix are extended by backward search, one symbol per level. An interval end
    first seen at level k separates two suffixes with an LCP of exactly k, and only those intervals
    are extended further (Beller, Gog, Ohlebusch and Schnattinger, 2013). Boundaries not reached
    before level ``max_lcp`` lie within a repeat of at least that length.
    """
    n_rows = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    first_column = bwt[symbol_order]
    starts, sizes = find_runs(
        first_column, np.where(first_column == 0, symbol_order, 0)
    )
    ends = starts + sizes

    # For each row, compute the LF mapping and the previous and next rows with the same symbol.
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, n_rows), np.int32)
    lf_mapping[symbol_order] = np.arange(n_rows)
    prev_occurrence[symbol_order], next_occurrence[symbol_order] = np.roll(
        symbol_order, 1
    ), np.roll(symbol_order, -1)
    prev_occurrence[symbol_order[starts]], next_occurrence[symbol_order[ends - 1]] = (
        -1,
        n_rows,
    )

    lcp = np.full(n_rows + 1, max_lcp, np.int32)
    lcp[0] = lcp[ends] = 0
    for length in range(1, max_lcp):
        if not len(starts):
            break
        sizes = ends - starts
        rows = expand_ranges(starts, sizes)
        # The extended intervals are disjoint, so sorting pairs their starts with their ends.
        starts = np.sort(
            lf_mapping[rows[prev_occurrence[rows] < np.repeat(starts, sizes)]]
        )
        ends = (
            np.sort(lf_mapping[rows[next_occurrence[rows] >= np.repeat(ends, sizes)]])
            + 1
        )
        is_new = lcp[ends] == max_lcp
        starts, ends = starts[is_new], ends[is_new]
        lcp[ends] = length
    return lcp[:-1]
