"""Exact byte-level substring deduplication using sharded suffix arrays.

A corpus-wide suffix array does not fit on one machine, but it is enough to colocate identical
substrings in the same shard. Each substring of the minimum length has an *anchor* (a minimizer):
its lowest-hashing k-gram, where k is a third of that length. Identical substrings have the same
anchor, and adjacent substrings usually share one, so the text splits into overlapping *fragments*
with one anchor each. A fragment with a unique anchor contains no duplicates. All other fragments
are sharded by anchor, and each shard finds duplicates using a Burrows-Wheeler transform.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from mintlake.llm.arrays import (
    flatten_values,
    get_bytes_and_offsets,
    lengths_to_offsets,
    expand_ranges,
    rolling_hashes,
    find_runs,
)
from mintlake.llm.blocks import (
    BLOCK_BYTES,
    SPANS,
    Block,
    BlockedCorpus,
    PartialAggregate,
    gaps_between,
    spans_by_document,
)
from mintlake.llm.suffixes import build_lcp_array, build_suffix_array, append_separators
from mintlake.session import shuffle_partitions

# Select anchors for this many substrings at a time so that the arrays fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
_SHARDS_PER_BLOCK = 6

# A position is the byte offset ``start`` within the document at index ``row`` of a block.
_POSITION_FIELDS = {
    "block": pa.int64(),
    "row": pa.int32(),
    "doc_id": pa.int64(),
    "start": pa.int64(),
}
_FRAGMENTS_SCHEMA = pa.schema(
    {
        **_POSITION_FIELDS,
        "anchor": pa.int64(),
        "count": pa.int64(),
        "bytes": pa.binary(),
    }
)
# A row with a null digest is a confirmed duplicate range. A row with a digest is a candidate: the
# first occurrence of a substring in its shard, which may have duplicates in other shards.
_DUPLICATES_SCHEMA = pa.schema(
    {**_POSITION_FIELDS, "length": pa.int32(), "digest": pa.binary()}
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": SPANS,
        "kept_bytes": pa.binary(),
    }
)


class _AnchorRuns(NamedTuple):
    """Runs of substrings that share an anchor and start at block offsets in ``[starts, ends)``."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 100,
    skew_threshold: int = 4096,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of ``min_length`` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by byte offset. Substrings may overlap, never span
    documents, and are matched against the original input. Returns one row per input row with only
    these columns: ``doc_id``, ``n_bytes``, ``removed`` (merged, end-exclusive byte spans) and
    ``kept_bytes``, which is binary because a removal can split a multibyte character.

    Empty input returns no rows.

    Null text is treated as empty, and null IDs sort last. Occurrences with the same ID and offset,
    as in duplicate rows, are not deduplicated against each other. Each task needs enough memory for
    one block or one document, whichever is larger.

    Anchors that occur more than ``skew_threshold`` times are salted across as many shards as
    needed. The first occurrences from those shards are then compared by their 128-bit digests.
    """
    corpus = BlockedCorpus.store(docs, block_bytes)
    anchor_counts_df = corpus.totals(
        partial(_count_anchors, min_length=min_length), np.add
    )
    fragments_df = corpus.revisit(
        anchor_counts_df,
        partial(_extract_candidate_fragments, min_length=min_length),
        _FRAGMENTS_SCHEMA,
    )

    n_shards = _SHARDS_PER_BLOCK * corpus.n_bytes // block_bytes + 1
    salt = F.pmod(
        F.xxhash64(*_POSITION_FIELDS), F.ceil(F.col("count") / skew_threshold)
    )
    shard = F.pmod(F.xxhash64("anchor", salt), n_shards).cast("int").alias("shard")
    shard_results_df = (
        fragments_df.select(
            shard,
            *_POSITION_FIELDS,
            "bytes",
            (F.col("count") > skew_threshold).alias("is_salted"),
        )
        .repartitionById(shuffle_partitions(docs.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda fragments: _find_shard_duplicates(fragments, min_length),
            from_arrow_schema(_DUPLICATES_SCHEMA),
        )
    )

    # Confirmed duplicates pass through the same window, partitioned by document to avoid skew.
    is_confirmed = F.col("digest").isNull()
    digest_window = Window.partitionBy(
        "digest", F.when(is_confirmed, F.xxhash64("block", "row"))
    )
    duplicates_df = (
        shard_results_df.withColumn(
            "rank", F.rank().over(digest_window.orderBy("doc_id", "start"))
        )
        .where(is_confirmed | (F.col("rank") > 1))
        .select("block", "row", "start", "length")
    )
    return corpus.revisit(duplicates_df, _remove, _RESULT_SCHEMA)


def _find_anchor_runs(block: Block, min_length: int) -> _AnchorRuns:
    data = np.frombuffer(block.data, np.uint8)
    anchor_length = -(-min_length // 3)
    n_substrings = max(len(data) - min_length + 1, 0)
    position_mask = np.uint64(2 ** (_CHUNK_SIZE + min_length).bit_length() - 1)
    chunk_runs = [np.empty((3, 0), np.int64)]
    for chunk_start in range(0, n_substrings, _CHUNK_SIZE):
        hashes = rolling_hashes(
            data[chunk_start : chunk_start + _CHUNK_SIZE + min_length - 1],
            anchor_length,
        )
        # Pack the position into the low bits so that ties resolve to the leftmost hash.
        packed_hashes = hashes & ~position_mask | np.arange(
            len(hashes), dtype=np.uint64
        )
        min_hashes = _sliding_minimum(packed_hashes, min_length - anchor_length + 1)
        run_starts, _ = find_runs(min_hashes)
        anchor_positions = (min_hashes[run_starts] & position_mask).view(np.int64)
        chunk_runs.append(
            np.stack(
                [
                    chunk_start + run_starts,
                    chunk_start + anchor_positions,
                    hashes[anchor_positions].view(np.int64),
                ]
            )
        )
    runs = np.concatenate(chunk_runs, axis=1)
    starts, anchor_positions, anchors = runs[:, find_runs(runs[1])[0]]

    # Keep only substrings that lie entirely within the document containing their anchor.
    rows = np.searchsorted(block.offsets, anchor_positions, "right") - 1
    ends = starts + np.diff(starts, append=n_substrings)
    ends = np.minimum(ends, block.offsets[rows + 1] - min_length + 1)
    starts = np.maximum(starts, block.offsets[rows])
    return _AnchorRuns(
        *(column[starts < ends] for column in (rows, starts, ends, anchors))
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = np.minimum(values[:-shift], values[shift:])
        current_width = current_width + shift
    return values


def _count_anchors(block: Block, min_length: int) -> PartialAggregate:
    anchors, counts = np.unique(
        _find_anchor_runs(block, min_length).anchors, return_counts=True
    )
    return PartialAggregate(anchors, counts, anchors >> 16)


def _extract_candidate_fragments(
    block: Block, totals: pa.Table, min_length: int
) -> pa.Table:
    """Return the block's fragments whose anchor occurs more than once in the corpus."""
    runs = _find_anchor_runs(block, min_length)
    distinct_anchors, anchor_idx, counts = np.unique(
        runs.anchors, return_inverse=True, return_counts=True
    )
    counts[distinct_anchors.searchsorted(flatten_values(totals["keys"]))] = (
        flatten_values(totals["totals"])
    )
    counts = counts[anchor_idx]

    # Periodic text selects the same anchor repeatedly; merge its runs into one fragment per segment.
    first_idx, group_sizes = find_runs(runs.rows, runs.anchors)
    segment_ids = (runs.starts - np.repeat(runs.starts[first_idx], group_sizes)) // (
        4 * min_length
    )
    first_idx, group_sizes = find_runs(runs.rows, runs.anchors, segment_ids)
    first_idx, last_idx = (
        run_idx[counts[first_idx] > 1]
        for run_idx in (first_idx, first_idx + group_sizes - 1)
    )

    rows = runs.rows[first_idx]
    starts = runs.starts[first_idx]
    ends = runs.ends[last_idx] + min_length - 1
    columns = {
        "block": np.full(len(rows), block.number),
        "row": rows,
        "doc_id": block.ordered_ids()[rows],
        "start": starts - block.offsets[rows],
        "anchor": runs.anchors[first_idx],
        "count": counts[first_idx],
        "bytes": [
            block.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ],
    }
    return pa.table(columns, _FRAGMENTS_SCHEMA)


def _find_shard_duplicates(fragments: pa.Table, min_length: int) -> pa.Table:
    """Find substrings that also occur earlier in the shard, indexing identical fragments once."""
    encoded = fragments["bytes"].combine_chunks().dictionary_encode()
    data, offsets = get_bytes_and_offsets(encoded.dictionary)
    dictionary_idx = encoded.indices.to_numpy()
    n_substrings = np.diff(offsets)[dictionary_idx] - min_length + 1
    fragment_idx = np.repeat(np.arange(len(dictionary_idx)), n_substrings)
    positions = expand_ranges(offsets[dictionary_idx], n_substrings)
    labels = _label_equal_substrings(data, offsets, min_length)[positions]

    starts = expand_ranges(fragments["start"].to_numpy(), n_substrings)
    _, doc_ranks = np.unique(fragments["doc_id"].to_numpy(), return_inverse=True)
    sort_keys = doc_ranks[fragment_idx] << 32 | starts
    min_sort_keys = np.full(labels.max() + 1, sort_keys.max())
    np.minimum.at(min_sort_keys, labels, sort_keys)
    is_duplicate = sort_keys > min_sort_keys[labels]

    run_starts, run_lengths = find_runs(fragment_idx, is_duplicate)
    run_starts, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    candidate_idx = np.flatnonzero(
        ~is_duplicate & fragments["is_salted"].to_numpy()[fragment_idx]
    )
    text = data.tobytes()
    digests = [
        xxh3_128_digest(text[pos : pos + min_length])
        for pos in positions[candidate_idx].tolist()
    ]

    output_idx = np.append(run_starts, candidate_idx)
    columns = {
        **{
            name: fragments[name].take(fragment_idx[output_idx])
            for name in ("block", "row", "doc_id")
        },
        "start": starts[output_idx],
        "length": np.append(run_lengths - 1, np.zeros_like(candidate_idx)) + min_length,
        "digest": [None] * len(run_starts) + digests,
    }
    return pa.table(columns, _DUPLICATES_SCHEMA)


def _label_equal_substrings(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> np.ndarray:
    """Label each position so that identical ``min_length``-byte substrings share a label."""
    n_fragments = len(offsets) - 1
    text = append_separators(data, offsets)
    suffix_array, _ = build_suffix_array(text)
    bwt = np.maximum(text[suffix_array - 1] - n_fragments + 1, 0).astype(np.uint16)
    labels = np.empty_like(suffix_array)
    labels[suffix_array] = lengths_to_offsets(
        build_lcp_array(bwt, min_length) < min_length
    )[1:]
    return labels[text >= n_fragments]


def _remove(block: Block, repeats: pa.Table) -> pa.Table:
    starts = block.offsets[repeats["row"].to_numpy()] + repeats["start"].to_numpy()
    removed_spans = spans_by_document(
        block.offsets, starts, starts + repeats["length"].to_numpy()
    )
    kept_bytes = [
        b"".join(text[gap] for gap in gaps_between(spans))
        for text, spans in zip(block.texts(), removed_spans.to_pylist())
    ]
    return pa.table(
        [block.doc_ids, np.diff(block.offsets), removed_spans, kept_bytes],
        _RESULT_SCHEMA,
    )
