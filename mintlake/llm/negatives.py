"""Mine hard negatives for retriever training: rows of other labels scoring just below a positive."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintlake.llm.cover_trees import (
    MAX_SCORE,
    NO_SCORE,
    CoverTree,
    Points,
    WindowSearch,
    build_cover_tree,
)
from mintlake.operators.joins import union_all
from mintlake.operators.numbering import number_rows
from mintlake.scratch import materialize

# Each tree is serialized as one row: these arrays as bytes, then the vectors in the smallest dtype
# that fits them.
_TREE_ARRAY_DTYPES = {
    "ids": np.int64,
    "labels": np.int64,
    "starts": np.int64,
    "ends": np.int64,
    "centres": np.int64,
    "radii": np.float64,
    "children": np.int64,
}
_TREES_SCHEMA = f"{', '.join(f'{name} binary' for name in _TREE_ARRAY_DTYPES)}, vectors binary, kind string"
_HITS_SCHEMA = (
    "window bigint, anchor bigint, anchor_id bigint, positive_id bigint, positive_score bigint,"
    " id bigint, score bigint"
)
# The inner product of two vectors below this norm fits in an int64.
_NORM_LIMIT = 3e9


@dataclass(frozen=True)
class MiningConfig:
    """Mining parameters and per-task size limits. The last three fields do not affect results.

    A negative scores between ``low_percent`` and ``high_percent`` of its positive's score,
    inclusive. A tree holds about ``tree_values`` vector components, and a block of anchors holds at
    most ``block_values``.
    """

    scale: int = 256
    positives: int = 5
    negatives: int = 5
    low_percent: int = 80
    high_percent: int = 100
    leaf_size: int = 256
    tree_values: int = 1 << 19
    block_values: int = 1 << 21


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return the same (anchor, positive, negative) triplets as a brute-force search would.

    ``embeddings`` has ``vec_id``, ``embedding`` and an integer ``label``; other columns are only
    used by ``is_anchor``. Each component ``x`` is quantized to ``floor(scale * x)``, and a row's
    score is its inner product with the anchor. Rows are ranked by descending score, then ascending
    id. Positives are the top rows with the anchor's label and a different id. Each positive's
    negatives are the top rows with other labels within its score window, so a positive that scores
    below zero has none. Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    A row is excluded if its id, label, vector or any component is null, if a component is not
    finite, or if its scaled norm reaches three billion, beyond which scores overflow. Shorter
    vectors, including empty ones, are zero-padded. Duplicate rows are treated as separate anchors
    and candidates. Empty input returns no rows.

    The vectors are never shuffled: each task builds cover trees from its own partition, and the
    trees are materialized. Each block of anchors is broadcast and searched against all trees twice,
    once for positives and once for negatives.
    """
    rows = embeddings.select(
        F.col("vec_id").cast("bigint"),
        F.col("label").cast("bigint"),
        "embedding",
        is_anchor.alias("is_anchor"),
    ).dropna(subset=["vec_id", "label", "embedding"])
    # Single-label trees have tighter bounds, and most searches for positives skip them entirely.
    sorted_rows = rows.drop("is_anchor").sortWithinPartitions("label")
    trees = _materialize_trees(
        sorted_rows.mapInArrow(partial(_build_trees, mining=mining), _TREES_SCHEMA)
    )

    anchors = number_rows(
        rows.filter("is_anchor").drop("is_anchor"), ["vec_id"], "number"
    )
    n_anchors, n_dims = anchors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    block_size = max(
        mining.block_values // max(n_dims or 0, mining.positives * mining.negatives), 1
    )
    blocks = (
        anchors.filter(F.col("number").between(start + 1, start + block_size))
        for start in range(0, max(n_anchors, 1), block_size)
    )
    return union_all(
        _mine_triplets(trees, _to_points(b.toArrow(), mining.scale), mining)
        for b in blocks
    )


def _materialize_trees(trees: DataFrame) -> DataFrame:
    """Materialize with few trees per file: rows are large, and Spark would read thousands at once."""
    return materialize(trees, rows_per_file=32)


def _mine_triplets(
    trees: DataFrame, anchors: Points, mining: MiningConfig
) -> DataFrame:
    anchor_indices = np.arange(len(anchors.ids))
    min_scores = np.full_like(anchor_indices, NO_SCORE)
    max_scores = np.full_like(anchor_indices, MAX_SCORE)
    search_args = (
        tuple(anchors),
        anchor_indices,
        min_scores,
        max_scores,
        True,
        mining.positives,
    )
    positives = _find_top_hits(trees, search_args, (anchors.ids, max_scores)).toArrow()

    window_anchors, ids, scores = (
        positives[name].to_numpy() for name in ("anchor", "id", "score")
    )
    exact_scores = scores.astype(object)
    bounds = (
        -(-mining.low_percent * exact_scores // 100),
        mining.high_percent * exact_scores // 100,
    )
    min_scores, max_scores = (
        np.clip(bound, NO_SCORE, MAX_SCORE).astype(np.int64) for bound in bounds
    )
    search_args = (
        tuple(anchors),
        window_anchors,
        min_scores,
        max_scores,
        False,
        mining.negatives,
    )
    return _find_top_hits(trees, search_args, (ids, scores)).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _find_top_hits(
    trees: DataFrame, search_args: tuple, positives: tuple[np.ndarray, ...]
) -> DataFrame:
    """Run :class:`WindowSearch` with ``search_args`` in every task and keep the top-ranked hits.

    ``positives`` holds the positive id and score to report for each window.
    """
    shared = trees.sparkSession.sparkContext.broadcast((search_args, positives))
    rank = F.row_number().over(
        Window.partitionBy("window").orderBy(F.desc("score"), "id")
    )
    hits = trees.mapInArrow(
        partial(_search_trees, shared=shared), _HITS_SCHEMA
    ).withColumn("rank", rank)
    top_hits = materialize(hits.filter(F.col("rank") <= search_args[-1]))
    shared.destroy()
    return top_hits


def _to_points(rows: pa.Table | pa.RecordBatch, scale: int) -> Points:
    """Quantize and zero-pad the vectors to equal length, dropping rows that cannot be scored."""
    lengths = np.asarray(pc.list_value_length(rows["embedding"]))
    vectors = np.zeros((len(rows), lengths.max(initial=0)))
    # Null components become NaN, so they also fail the norm check.
    components = np.asarray(pc.list_flatten(rows["embedding"]))
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = components
    with np.errstate(over="ignore", invalid="ignore"):
        vectors = np.floor(scale * vectors)
        is_valid = np.linalg.norm(vectors, axis=1) < _NORM_LIMIT
    ids, labels = (np.asarray(rows[name])[is_valid] for name in ("vec_id", "label"))
    dtype = np.min_scalar_type(-1 - int(np.abs(vectors[is_valid]).max(initial=0)))
    return Points(ids, labels, vectors[is_valid].astype(dtype))


def _build_trees(
    batches: Iterator[pa.RecordBatch], mining: MiningConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_dims = pc.max(pc.list_value_length(batch["embedding"])).as_py() or 1
        rows_per_tree = mining.tree_values // n_dims + 1
        for start in range(0, len(batch), rows_per_tree):
            points = _to_points(batch.slice(start, rows_per_tree), mining.scale)
            if len(points.ids):
                (ids, labels, vectors), *node_arrays = build_cover_tree(
                    points, mining.leaf_size
                )
                buffers = [
                    array.tobytes() for array in (ids, labels, *node_arrays, vectors)
                ]
                names = [*_TREE_ARRAY_DTYPES, "vectors", "kind"]
                yield pa.record_batch(
                    [[value] for value in (*buffers, vectors.dtype.str)], names
                )


def _deserialize_tree(row: dict) -> CoverTree:
    ids, labels, *node_arrays = (
        np.frombuffer(row[name], dtype) for name, dtype in _TREE_ARRAY_DTYPES.items()
    )
    values = np.frombuffer(row["vectors"], row["kind"])
    vectors = values.reshape(len(ids), len(values) // len(ids))
    return CoverTree(Points(ids, labels, vectors), *node_arrays)


def _search_trees(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield the top hits across a partition's trees, using earlier hits to prune later trees."""
    (anchors, *window_args), positives = shared.value
    search = WindowSearch(Points(*anchors), *window_args)
    for batch in batches:
        for index in range(len(batch)):
            search.visit(_deserialize_tree(*batch.slice(index, 1).to_pylist()))
    hit_indices = np.nonzero(search.scores != NO_SCORE)
    anchor_indices = search.owners[hit_indices[0]]
    yield pa.record_batch(
        {
            "window": hit_indices[0],
            "anchor": anchor_indices,
            "anchor_id": search.anchors.ids[anchor_indices],
            "positive_id": positives[0][hit_indices[0]],
            "positive_score": positives[1][hit_indices[0]],
            "id": search.ids[hit_indices],
            "score": search.scores[hit_indices],
        }
    )
