"""Pack document pieces into training sequences using sum-of-squares bin packing."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mintlake.llm.arrays import lengths_to_offsets
from mintlake.llm.tokens import SEQUENCE_LENGTH
from mintlake.scratch import materialize


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, shard_size: int = 20_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, leaving no gaps within a sequence.

    ``pieces`` has ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length
    raises an error. Other columns pass through, but existing ``sequence_id`` and ``offset`` columns
    are overwritten.

    Pieces are hash-partitioned into shards of about ``shard_size`` rows to bound task memory, and
    each shard is packed by :func:`pack_bins`. Pieces of equal length are ordered by ``doc_id`` and
    ``piece``, nulls last. Duplicate rows are packed as separate pieces, and empty input returns no
    rows.
    """
    # Materialized row ids spread even identical rows across shards and are stable on task retries.
    with_row_ids = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            "offset", F.monotonically_increasing_id()
        )
    )
    shard_id = F.pmod(F.xxhash64("offset"), with_row_ids.count() // shard_size + 1)
    sharded = with_row_ids.withColumn("sequence_id", F.shiftleft(shard_id, 32)).drop(
        "offset"
    )
    schema = StructType(list(sharded.schema)).add("offset", "long")
    return sharded.groupBy("sequence_id").applyInArrow(
        lambda rows: _pack_shard(rows, capacity), schema
    )


def pack_with_ids(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Like :func:`pack_pieces`, but materialize the large ``ids`` column and join it back after."""
    with_row_ids = materialize(
        pieces.withColumn("_row", F.monotonically_increasing_id())
    )
    plan = pack_pieces(
        with_row_ids.select("_row", "doc_id", "piece", "length"), capacity
    )
    assignments = materialize(plan.select("_row", "sequence_id", "offset"))
    return (
        with_row_ids.drop("sequence_id", "offset")
        .join(assignments, "_row", "left")
        .drop("_row")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and each piece's document id and length.

    Group size is bounded because a sequence has at most as many pieces as tokens.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def pack_bins(lengths: list[int], capacity: int, passes: int = 9) -> list[list[int]]:
    """Return each bin's item indices after repeated runs of :func:`assign_bins_by_sum_of_squares`.

    The heuristic keeps many different gap sizes open for future items, which wastes space at the
    end of the input. Bins that are not exactly full are therefore repacked, alternating between
    longest-first and seeded random order. The packing with the fewest bins is returned.
    """
    rng, pending = Random(0), list(range(len(lengths)))
    full_bins = []
    best_packing = [[item] for item in pending]
    for attempt in range(passes):
        if attempt % 2:
            rng.shuffle(pending)
        else:
            pending.sort(key=lambda item: (-lengths[item], item))
        bins = defaultdict(list)
        for item, bin_id in zip(
            pending,
            assign_bins_by_sum_of_squares([lengths[i] for i in pending], capacity),
        ):
            bins[bin_id].append(item)
        best_packing, pending = (
            min(best_packing, [*full_bins, *bins.values()], key=len),
            [],
        )
        for items in bins.values():
            if sum(lengths[item] for item in items) == capacity:
                full_bins.append(items)
            else:
                pending += items
    return best_packing


def assign_bins_by_sum_of_squares(lengths: list[int], capacity: int) -> list[int]:
    """Assign items to bins in input order and return each item's bin id.

    Let ``N(g)`` be the number of open bins with remaining capacity (gap) ``g``. Each item goes to
    the bin that minimizes the sum of squared ``N(g)`` (Csirik et al., 2006). Ties go to the
    tightest fit, so an open bin is preferred over a new one.
    """
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Change in the sum when a bin is added to or removed from N(g). Full and empty bins cost zero.
    add_cost = np.ones(capacity + 1)
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost[0] = remove_cost[capacity] = 0
    assignments, n_bins = [], 0
    for length in lengths:
        new_gap = int(
            np.argmin(remove_cost[length:] + add_cost[: capacity + 1 - length])
        )
        old_gap = new_gap + length
        if old_gap == capacity:
            bin_id, n_bins = n_bins, n_bins + 1
        else:
            bin_id = bins_by_gap[old_gap].pop()
        bins_by_gap[new_gap].append(bin_id)
        assignments.append(bin_id)
        for gap in {old_gap, new_gap} - {0, capacity}:
            count = len(bins_by_gap[gap])
            add_cost[gap], remove_cost[gap] = 2 * count + 1, (
                1 - 2 * count if count else np.inf
            )
    return assignments


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    """Pack one shard, numbering its sequences from the shard's input ``sequence_id``."""
    shard = shard.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
    lengths = shard["length"].fill_null(0).to_numpy()
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    bins = pack_bins(lengths.tolist(), capacity)
    row_indices = np.concatenate(bins)
    rows_per_bin = list(map(len, bins))
    starts = lengths_to_offsets(lengths[row_indices])[:-1]
    sequence_ids = shard["sequence_id"].to_numpy() + np.repeat(
        np.arange(len(bins)), rows_per_bin
    )
    offsets = starts - np.repeat(
        starts[lengths_to_offsets(rows_per_bin)[:-1]], rows_per_bin
    )
    return (
        shard.take(row_indices)
        .drop_columns("sequence_id")
        .append_column("sequence_id", pa.array(sequence_ids))
        .append_column("offset", pa.array(offsets))
    )
