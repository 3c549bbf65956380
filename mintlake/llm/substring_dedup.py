"""Cross-document deduplication of word sequences using Rabin-Karp rolling hashes."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from mintlake.llm.arrays import (
    flatten_values,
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

_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "removed": SPANS,
        "kept_text": pa.string(),
    }
)


class _Windows(NamedTuple):
    """A block's word windows, sorted by hash. Positions are word offsets within the block."""

    word_offsets: np.ndarray
    starts: np.ndarray
    doc_ids: np.ndarray
    hashes: np.ndarray
    second_hashes: np.ndarray


def remove_repeated_windows(
    docs: DataFrame, window: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove each ``window``-word sequence that also occurs in a document with a lower ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, and repeats within a single document are kept. Returns one row per
    input row with only these columns: ``doc_id``, ``n_words``, ``removed`` (merged, end-exclusive
    spans of word positions) and ``kept_text`` (the remaining words, joined by single spaces).

    Empty input returns no rows.

    Null text is treated as empty, and null IDs sort last. Rows with the same ID, such as duplicate
    rows, are not deduplicated against each other. Each task needs enough memory for one block or
    one document, whichever is larger.

    Each window is hashed twice. One hash is shuffled as the key and the other selects the bucket in
    which keys are compared, so the false match probability per window stays below 1e-12 regardless
    of corpus size.
    """
    corpus = BlockedCorpus.store(docs, block_bytes)
    seen_earlier_df = corpus.totals(
        partial(_min_doc_id_per_window, window=window), np.minimum
    )
    remove_duplicates = partial(_remove, window=window)
    return corpus.revisit(
        seen_earlier_df.select("block", "keys"), remove_duplicates, _RESULT_SCHEMA
    )


def _hash_windows(block: Block, window: int) -> _Windows:
    digests = [b"".join(map(xxh3_128_digest, text.split())) for text in block.texts()]
    n_words = np.array([len(digest) // 16 for digest in digests])
    word_offsets = lengths_to_offsets(n_words)
    n_windows = np.maximum(n_words - window + 1, 0)
    starts = expand_ranges(word_offsets[:-1], n_windows)
    digest_halves = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2).T
    key_hashes, bucket_hashes = (
        rolling_hashes(half, window).view(np.int64) for half in digest_halves
    )
    order = np.argsort(key_hashes[starts])
    starts = starts[order]
    doc_ids = np.repeat(block.ordered_ids(), n_windows)[order]
    return _Windows(
        word_offsets, starts, doc_ids, key_hashes[starts], bucket_hashes[starts]
    )


def _min_doc_id_per_window(block: Block, window: int) -> PartialAggregate:
    """Return the minimum document ID for each distinct window in the block."""
    windows = _hash_windows(block, window)
    run_starts, _ = find_runs(windows.hashes)
    min_doc_ids = np.minimum.reduceat(windows.doc_ids, run_starts)
    # Sorted IDs compress very well, which reduces shuffle size.
    order = np.argsort(min_doc_ids)
    return PartialAggregate(
        windows.hashes[run_starts[order]],
        min_doc_ids[order],
        windows.second_hashes[run_starts[order]],
    )


def _remove(block: Block, seen_earlier: pa.Table, window: int) -> pa.Table:
    windows = _hash_windows(block, window)
    run_starts, run_lengths = find_runs(windows.hashes)
    seen_in_other_block = np.zeros(len(run_starts), bool)
    seen_in_other_block[
        windows.hashes[run_starts].searchsorted(flatten_values(seen_earlier["keys"]))
    ] = True
    seen_in_this_block = windows.doc_ids > np.repeat(
        np.minimum.reduceat(windows.doc_ids, run_starts), run_lengths
    )

    starts = windows.starts[
        seen_in_this_block | np.repeat(seen_in_other_block, run_lengths)
    ]
    removed_spans = spans_by_document(windows.word_offsets, starts, starts + window)
    kept_texts = list(
        map(_join_remaining_words, block.texts(), removed_spans.to_pylist())
    )
    return pa.table(
        [block.doc_ids, np.diff(windows.word_offsets), removed_spans, kept_texts],
        _RESULT_SCHEMA,
    )


def _join_remaining_words(text: bytes, removed: list[dict]) -> str:
    words, remaining_words = text.split(), []
    for gap in gaps_between(removed):
        remaining_words += words[gap]
    return b" ".join(remaining_words).decode(errors="replace")
