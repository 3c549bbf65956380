"""Tokenize documents and split them into pieces that fit the training sequence length."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from mintlake.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    expand_ranges,
    split_batch_by_size,
    split_bytes,
)
from mintlake.llm.corpus import null_to_empty

SEQUENCE_LENGTH = 2048
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SLICE_BYTES = 4 << 20
_CACHE_BYTES = 32 << 20
_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)

_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_ENDS_WORD = np.isin(_BYTES, list(f"{string.punctuation}\n".encode()))
_IS_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x7F)
# In UTF-8, every non-ASCII whitespace character starts with one of these four lead bytes.
_STARTS_VISIBLE = _IS_VISIBLE | (_BYTES >= 0xC2) & ~np.isin(
    _BYTES, [0xC2, 0xE1, 0xE2, 0xE3]
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = SEQUENCE_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize ``text``, append ``eos_token_id`` and split into pieces of at most ``max_length``.

    Only documents over ``max_length`` tokens are split, and only their first piece can be partial.
    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (packed little-endian uint32 values); other columns are dropped.

    ``tokenizer_path`` is a ``tokenizers`` JSON file on the driver and defaults to
    :data:`DEFAULT_TOKENIZER` in ``$TOKENIZER_DIR``. Special token strings are encoded as ordinary
    text. Null text is treated as empty and produces only ``eos_token_id``. Document IDs may be null
    or duplicated; each row produces its own pieces.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    by_word = _uses_plain_byte_level_split(json.loads(tokenizer_broadcast.value))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or _Encoder(tokenizer_broadcast.value, by_word)
            for sub_batch in split_batch_by_size(batch, "text", _SLICE_BYTES):
                yield _split_into_pieces(
                    sub_batch["doc_id"],
                    *encoder.encode(sub_batch["text"]),
                    max_length,
                    eos_token_id,
                )

    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    return texts_df.mapInArrow(tokenize, from_arrow_schema(_PIECES_SCHEMA))


def _uses_plain_byte_level_split(config: dict) -> bool:
    """Return whether the tokenizer splits text using only the standard byte-level regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
    )


class _Encoder:
    """Per-task tokenizer that caches word encodings when doing so cannot change the token IDs."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offset into them."""
        data, offsets = get_bytes_and_offsets(texts)
        boundaries = (
            _find_word_boundaries(data, offsets)
            if self._by_word
            else np.unique(offsets)
        )
        words = split_bytes(data, boundaries).dictionary_encode()
        ids, id_offsets = get_bytes_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(_TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(boundaries, offsets)]
            // _TOKEN_ID_DTYPE.itemsize,
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return token IDs per word, caching the first words seen, which include the common ones."""
        match_idx = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[match_idx[match_idx >= 0]] = np.flatnonzero(match_idx >= 0)
        uncached_words = distinct_words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
        encoded = map(
            self._encode_each,
            batched(uncached_words.to_numpy(zero_copy_only=False), 256),
        )
        ids = pa.concat_arrays([self._ids, *encoded])
        if self._by_word and ids.nbytes < _CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(cache_idx)

    def _encode_each(self, words: tuple[bytes, ...]) -> pa.Array:
        texts = [word.decode("utf-8", "replace") for word in words]
        ids = [
            e.ids
            for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        offsets = (
            lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
            * _TOKEN_ID_DTYPE.itemsize
        )
        return split_bytes(
            np.fromiter(chain.from_iterable(ids), _TOKEN_ID_DTYPE), offsets
        )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where the byte-level regex always splits, regardless of context."""
    is_boundary = np.zeros(len(data) + 1, bool)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary[:-2] = (prev_bytes == ord(" ")) & _STARTS_VISIBLE[next_bytes]
    delimiter_idx = np.flatnonzero(_ENDS_WORD[next_bytes])
    is_line_end = (next_bytes[delimiter_idx] == ord("\n")) & _IS_VISIBLE[
        prev_bytes[delimiter_idx]
    ]
    is_boundary[
        delimiter_idx[_IS_LETTER[prev_bytes[delimiter_idx]] | is_line_end] + 1
    ] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _split_into_pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    max_length: int,
    eos_token_id: int,
) -> pa.RecordBatch:
    token_ids = np.insert(token_ids, offsets[1:], eos_token_id)
    doc_lengths = np.diff(offsets) + 1
    n_pieces = -(-doc_lengths // max_length)
    rows = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_idx = expand_ranges(np.zeros_like(n_pieces), n_pieces)
    ends = doc_lengths[rows] - (n_pieces[rows] - 1 - piece_idx) * max_length
    starts = np.maximum(ends - max_length, 0)
    byte_offsets = np.append(0, offsets[rows] + rows + ends) * _TOKEN_ID_DTYPE.itemsize
    return pa.record_batch(
        [
            doc_ids.take(rows),
            piece_idx,
            starts,
            ends - starts,
            split_bytes(token_ids, byte_offsets),
        ],
        _PIECES_SCHEMA,
    )
