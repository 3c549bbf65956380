"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mintlake.llm.bk_trees import build_bk_tree, search_bk_tree
from mintlake.llm.corpus import DOCUMENT_KEY, document_key, null_to_empty, make_text_udf
from mintlake.operators.components import connected_components
from mintlake.operators.joins import lookup_join, split_by_bloom_filter
from mintlake.scratch import materialize
from mintlake.session import shuffle_partitions

_SEED = 42
# Target this fraction of the shard size limit so that only skewed keys cause an overflow.
_TARGET_FILL_RATIO = 1 / 8


def group_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 3, shard_size: int = 1024
) -> DataFrame:
    """Transitively group documents whose fingerprints are within Hamming distance ``radius``.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in
    more than half of the XXH64 hashes of the text's shingles (``shingle`` consecutive words). A
    shorter text forms a single shingle. Null text and text without words have fingerprint zero.

    Returns one row per input row with only these columns: ``doc_id``, the document key, the signed
    ``fingerprint``, ``component_id`` (the group's minimum ID; null only if all its IDs are null)
    and ``is_first``. ``is_first`` flags the canonical document: the one with the lowest ID, with
    ties broken by the lowest text hash. Duplicate rows get the same flag.

    Fingerprints are deduplicated before the search, and the result does not depend on
    ``shard_size``. Empty input returns no rows.
    """
    fingerprinted_df = materialize(_fingerprint_documents(docs, shingle))
    distinct_df = _deduplicate_fingerprints(fingerprinted_df)
    non_canonical_df = _find_non_canonical_fingerprints(distinct_df, radius, shard_size)
    groups_df = distinct_df.join(non_canonical_df, "fingerprint", "left").select(
        "fingerprint", F.coalesce("first_of_group", "first").alias("first")
    )
    return lookup_join(fingerprinted_df, groups_df, "fingerprint").select(
        *fingerprinted_df.columns,
        F.col("first.doc_id").alias("component_id"),
        (F.col("first") == _document_sort_key()).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 3, shard_size: int = 1024
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`group_near_duplicates`.

    Among rows with the same ID and text, the one with the lowest hash of its non-text columns is
    kept. Duplicates are identified from fingerprints alone, so documents without duplicates are
    rescanned but not shuffled.
    """
    grouped_df = group_near_duplicates(docs, shingle, radius, shard_size)
    duplicate_keys_df = materialize(
        grouped_df.groupBy(F.struct(*DOCUMENT_KEY).alias("key"), "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )
    keyed_df = docs.select(
        F.struct(*document_key(docs)).alias("key"), F.struct("*").alias("document")
    )
    candidates_df, unique_df = split_by_bloom_filter(keyed_df, duplicate_keys_df, "key")
    non_text_fields = F.col("document").dropFields("text")
    dedup_window = Window.partitionBy("key").orderBy(
        F.xxhash64(F.to_json(non_text_fields))
    )
    deduplicated_df = (
        candidates_df.join(duplicate_keys_df.filter("NOT is_first"), "key", "left_anti")
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter("repeat = 1")
    )
    return unique_df.select("document.*").union(deduplicated_df.select("document.*"))


def link_fingerprints(
    distinct_df: DataFrame,
    radius: int,
    shard_size: int,
    broadcast_threshold: int = 250_000,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same components as all pairs within ``radius`` bits.

    ``distinct_df`` must be unique on ``fingerprint``. Fingerprints within the radius match under at
    least one mask from :func:`build_key_masks`, so they share that key's bucket. Each bucket is
    split into shards of up to roughly ``shard_size`` fingerprints, and each shard is indexed as a
    BK-tree and probed with the bucket's members. The trees are broadcast if they total at most
    ``broadcast_threshold`` nodes (12 bytes each); otherwise each is shuffled only to the shards of
    its bucket. Each task reduces its edges to a spanning forest before emitting them.
    """
    n_fingerprints = distinct_df.count()
    masks = build_key_masks(radius, n_fingerprints / (shard_size * _TARGET_FILL_RATIO))
    n_nodes = n_fingerprints * len(masks)
    n_buckets = int(n_nodes / (shard_size * _TARGET_FILL_RATIO)) + 1
    keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    buckets = F.array_distinct(F.array(*(F.pmod(key, n_buckets) for key in keys)))
    bucketed_df = distinct_df.select("fingerprint", F.explode(buckets).alias("bucket"))

    shard_counts_df = bucketed_df.groupBy("bucket").agg(
        F.ceil(F.count("*") / shard_size).alias("n_shards")
    )
    shard = F.pmod(F.xxhash64("fingerprint"), F.coalesce("n_shards", F.lit(1)))
    trees_df = materialize(
        lookup_join(
            bucketed_df, materialize(shard_counts_df.filter("n_shards > 1")), "bucket"
        )
        .groupBy("bucket", shard.alias("shard"))
        .agg(F.collect_list("fingerprint").alias("nodes"))
        .withColumn("slots", F.arrow_udf(_build_trees, "array<int>")("nodes"))
    )
    probes_df = trees_df.selectExpr(
        "bucket", "shard AS asking_shard", "nodes AS probes"
    )
    return (
        probes_df.join(
            F.broadcast(trees_df) if n_nodes <= broadcast_threshold else trees_df,
            "bucket",
        )
        .filter("asking_shard <= shard")
        .repartition(
            shuffle_partitions(distinct_df.sparkSession),
            "bucket",
            "shard",
            "asking_shard",
        )
        .select("nodes", "slots", "probes")
        .mapInArrow(partial(_search_trees, radius=radius), "a bigint, b bigint")
    )


def build_key_masks(radius: int, min_keys: float) -> list[int]:
    """Build signed bitmasks so that fingerprints within ``radius`` bits match under at least one.

    Bits are assigned to blocks round-robin, and each mask clears ``radius`` blocks (Manku, Jain and
    Das Sarma, 2007). More blocks give longer keys at the cost of more masks, so this uses the
    fewest blocks that allow ``min_keys`` distinct keys per mask.
    """
    n_blocks = next(
        n for n in count(radius + 1) if 2 ** (64 * (n - radius) / n) >= min_keys
    )
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    masks = [sum(key_blocks) for key_blocks in combinations(blocks, n_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _fingerprint_documents(docs: DataFrame, shingle: int) -> DataFrame:
    simhash_udf = make_text_udf(partial(_compute_simhash, shingle=shingle), pa.int64())
    text = null_to_empty("text").cast("binary")
    return docs.select(
        "doc_id", *document_key(docs), simhash_udf(text).alias("fingerprint")
    )


def _document_sort_key() -> Column:
    return F.struct(
        F.isnull("doc_id").alias("has_no_id"), "doc_id", "text_hash", "id_hash"
    )


def _deduplicate_fingerprints(fingerprinted_df: DataFrame) -> DataFrame:
    """Return one row per ``fingerprint``, with its earliest document's sort key as ``first``."""
    return materialize(
        fingerprinted_df.groupBy("fingerprint").agg(
            F.min(_document_sort_key()).alias("first")
        )
    )


def _find_non_canonical_fingerprints(
    distinct_df: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Map each non-canonical ``fingerprint`` to its group's earliest document, ``first_of_group``.

    Only fingerprints with an edge are grouped, which excludes most of a typical corpus.
    """
    components_df = connected_components(
        link_fingerprints(distinct_df, radius, shard_size)
    )
    linked_df = distinct_df.join(components_df, F.col("fingerprint") == F.col("node"))
    canonical_df = linked_df.groupBy("component").agg(
        F.min("first").alias("first_of_group")
    )
    return (
        lookup_join(linked_df, canonical_df, "component")
        .filter(F.col("first") != F.col("first_of_group"))
        .select("fingerprint", "first_of_group")
    )


def _compute_simhash(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(bit_counts > len(hashes) // 2), signed=True)


def _build_trees(shards: pa.Array) -> pa.Array:
    slots = [build_bk_tree(shard.values.to_numpy().view(np.uint64)) for shard in shards]
    return pa.array(slots, pa.list_(pa.int32()))


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for row in zip(*batch.columns):
            nodes, slots, probes = (cell.values.to_numpy() for cell in row)
            probe_idx, match_idx = search_bk_tree(
                nodes.view(np.uint64), slots, probes.view(np.uint64), radius
            )
            edges.append(
                _spanning_forest(np.stack([probes[probe_idx], nodes[match_idx]]))
            )
        yield pa.record_batch(
            list(_spanning_forest(np.concatenate(edges, axis=1))), ["a", "b"]
        )


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to one edge from each non-root node to its component's minimum."""
    nodes, (left, right) = np.unique(
        edges[:, edges[0] != edges[1]], return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (needs_merge := left != right).any():
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
