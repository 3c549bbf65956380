"""Split a corpus into blocks of a few megabytes for word-level operators.

One Spark row per word would be many times the size of the text. These operators instead
pre-aggregate within each block, shuffle arrays, and join the global totals back to the blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mintlake.llm.arrays import (
    flatten_values,
    get_bytes_and_offsets,
    merge_intervals,
    lengths_to_offsets,
    find_runs,
    split_batch_by_size,
)
from mintlake.llm.corpus import null_to_empty
from mintlake.scratch import materialize
from mintlake.session import shuffle_partitions

BLOCK_BYTES = 4 << 20
SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

_LONGS = pa.list_(pa.int64())
_BLOCK_SCHEMA = pa.schema(
    {"doc_ids": _LONGS, "offsets": _LONGS, "n_bytes": pa.int64(), "zstd": pa.binary()}
)
# Values are delta-encoded in ``steps``, which compresses much better in the shuffle.
_REQUEST_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "block": pa.int64(), "keys": _LONGS, "steps": _LONGS}
)
_RESPONSE_SCHEMA = pa.schema({"block": pa.int64(), "keys": _LONGS, "totals": _LONGS})


class Block(NamedTuple):
    """A group of whole documents, stored as UTF-8 in ``data`` and delimited by ``offsets``."""

    number: int
    doc_ids: pa.Array
    offsets: np.ndarray
    data: bytes

    def texts(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    def ordered_ids(self) -> np.ndarray:
        """Return the ids as a NumPy array, filling nulls with the int64 maximum to sort last."""
        return self.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()


class PartialAggregate(NamedTuple):
    """A block's distinct ``keys`` and their ``values``. Equal keys must have equal ``routes``."""

    keys: np.ndarray
    values: np.ndarray
    routes: np.ndarray


@dataclass(frozen=True)
class BlockedCorpus:
    """A corpus of blocks, materialized so that their contents are stable across task retries."""

    blocks: DataFrame
    block_bytes: int
    n_bytes: int

    @classmethod
    def store(cls, docs: DataFrame, block_bytes: int) -> BlockedCorpus:
        """Store ``doc_id`` and ``text`` in blocks of whole documents. Null text becomes empty."""
        texts = docs.select(
            F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
        )
        packed = texts.mapInArrow(
            partial(_pack_blocks, size=block_bytes), from_arrow_schema(_BLOCK_SCHEMA)
        )
        blocks = materialize(
            packed.withColumn("block", F.monotonically_increasing_id())
        )
        return cls(blocks, block_bytes, blocks.agg(F.sum("n_bytes")).first()[0] or 0)

    def totals(
        self, tally: Callable[[Block], PartialAggregate], combine: np.ufunc
    ) -> DataFrame:
        """Aggregate by key and return the global totals that differ from each block's own values.

        Each row has ``block`` and the arrays ``keys`` and ``totals``. The bucket count scales with
        the corpus to keep bucket size stable, and a hot key is shuffled only once per block.
        """
        n_buckets = self.n_bytes // (2 * self.block_bytes) + 1
        pre_aggregate = partial(
            _emit_partial_aggregates, tally=tally, n_buckets=n_buckets
        )
        return (
            self.blocks.mapInArrow(pre_aggregate, from_arrow_schema(_REQUEST_SCHEMA))
            .repartitionById(shuffle_partitions(self.blocks.sparkSession), "bucket")
            .groupBy("bucket")
            .applyInArrow(
                lambda bucket: _aggregate_bucket(bucket, combine),
                from_arrow_schema(_RESPONSE_SCHEMA),
            )
        )

    def revisit(
        self,
        other_df: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Cogroup the blocks with ``other_df`` on ``block`` and apply ``func`` to each group."""

        def apply_to_block(packed: pa.Table, matching_rows: pa.Table) -> pa.Table:
            return func(_unpack_block(packed, 0), matching_rows)

        cogrouped = self.blocks.groupBy("block").cogroup(other_df.groupBy("block"))
        return cogrouped.applyInArrow(apply_to_block, from_arrow_schema(schema))


def spans_by_document(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge a block's intervals per document and return them as document-relative spans."""
    # Insert a gap of one after each document so that intervals do not merge across documents.
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    starts, ends = merge_intervals(starts + doc_idx, ends + doc_idx)
    doc_starts = offsets + np.arange(len(offsets))
    span_offsets = np.searchsorted(starts, doc_starts)
    doc_starts = np.repeat(doc_starts[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(span_offsets, spans)


def gaps_between(spans: list[dict]) -> Iterator[slice]:
    """Return the slices of a sequence that are not covered by the sorted ``spans``."""
    starts = [0, *(span["end"] for span in spans)]
    return map(slice, starts, [*(span["start"] for span in spans), None])


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd", compression_level=5)
    for batch in batches:
        for part in split_batch_by_size(batch, "text", size):
            data, offsets = get_bytes_and_offsets(part["text"])
            row = (
                part["doc_id"].to_pylist(),
                offsets,
                len(data),
                codec.compress(data, asbytes=True),
            )
            yield pa.record_batch([[value] for value in row], _BLOCK_SCHEMA)


def _unpack_block(packed: pa.Table | pa.RecordBatch, row: int) -> Block:
    offsets = packed["offsets"][row].values.to_numpy()
    data = pa.decompress(
        packed["zstd"][row].as_buffer(), offsets[-1], "zstd", asbytes=True
    )
    return Block(
        packed["block"][row].as_py(), packed["doc_ids"][row].values, offsets, data
    )


def _emit_partial_aggregates(
    batches: Iterator[pa.RecordBatch],
    tally: Callable[[Block], PartialAggregate],
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    for block in (
        _unpack_block(batch, row) for batch in batches for row in range(len(batch))
    ):
        keys, values, partition_keys = tally(block)
        buckets = (partition_keys % n_buckets).astype(np.min_scalar_type(n_buckets))
        order = np.argsort(buckets, kind="stable")
        starts, sizes = find_runs(buckets[order])
        deltas = np.diff(values[order], prepend=0)
        deltas[starts] = values[order[starts]]
        lists = [
            pa.ListArray.from_arrays(lengths_to_offsets(sizes), c)
            for c in (keys[order], deltas)
        ]
        yield pa.record_batch(
            [buckets[order[starts]], np.full(len(starts), block.number), *lists],
            _REQUEST_SCHEMA,
        )


def _aggregate_bucket(bucket: pa.Table, combine: np.ufunc) -> pa.Table:
    keys = flatten_values(bucket["keys"])
    lengths = pc.list_value_length(bucket["keys"]).to_numpy()
    prefix_sums = lengths_to_offsets(flatten_values(bucket["steps"]))
    values = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(lengths)[:-1]], lengths
    )
    order = np.argsort(keys)
    starts, sizes = find_runs(keys[order])
    totals = np.empty_like(values)
    totals[order] = np.repeat(combine.reduceat(values[order], starts), sizes)

    changed_idx = np.flatnonzero(totals != values)
    offsets = np.searchsorted(changed_idx, lengths_to_offsets(lengths))
    lists = [
        pa.ListArray.from_arrays(offsets, column[changed_idx])
        for column in (keys, totals)
    ]
    return pa.table([bucket["block"], *lists], _RESPONSE_SCHEMA).filter(
        np.diff(offsets) > 0
    )
