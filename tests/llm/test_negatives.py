"""Tests for hard-negative mining against brute-force scoring. The vectors are synthetic."""

import math
from dataclasses import replace
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mintlake.llm.corpus import read_table
from mintlake.llm.cover_trees import (
    MAX_SCORE,
    NO_SCORE,
    Points,
    WindowSearch,
    build_cover_tree,
    project_to_sphere,
)
from mintlake.llm.negatives import MiningConfig, mine_hard_negatives
from tests.llm.support import make_dataframe, read_sample_rows
from tests.support import as_sorted_tuples, sample_dir

SMALL_MINING_CONFIG = MiningConfig(leaf_size=4, tree_values=200, block_values=500)


def brute_force_negatives(rows, anchor_stride, mining=MiningConfig()):
    points = [
        (vec_id, [math.floor(mining.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and abs(x) < 1e30 for x in vector)
    ]
    triplets = []
    for anchor_id, anchor_vector, anchor_label in (
        point for point in points if point[0] % anchor_stride == 0
    ):
        scored = [
            (sum(a * b for a, b in zip(anchor_vector, v)), n, label)
            for n, v, label in points
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        positives = [
            (s, n) for s, n, label in scored if label == anchor_label and n != anchor_id
        ]
        for positive_score, positive_id in positives[: mining.positives]:
            low, high = (
                mining.low_percent * positive_score,
                mining.high_percent * positive_score,
            )
            candidates = [
                (s, n)
                for s, n, label in scored
                if label != anchor_label and low <= 100 * s <= high
            ]
            ranked = enumerate(candidates[: mining.negatives], 1)
            triplets += [
                (anchor_id, positive_id, rank, n, positive_score, s)
                for rank, (s, n) in ranked
            ]
    return sorted(triplets)


def get_mined_negatives(embeddings, anchor_stride, mining=MiningConfig()):
    return as_sorted_tuples(
        mine_hard_negatives(embeddings, F.col("vec_id") % anchor_stride == 0, mining)
    )


def make_clustered_points(n_points, n_clusters=40, n_dims=16):
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 100, (n_clusters, n_dims))[
        rng.integers(n_clusters, size=n_points)
    ]
    vectors = (centres + rng.normal(0, 5, centres.shape)).astype(np.int64)
    return Points(rng.permutation(n_points), rng.integers(3, size=n_points), vectors)


def test_mining_matches_brute_force_on_sample(spark):
    rows = read_sample_rows("embeddings", "vec_id", "embedding", "label")

    assert get_mined_negatives(
        read_table(spark, sample_dir("sf0.01"), "embeddings"), 10
    ) == brute_force_negatives(rows, 10)


@pytest.mark.parametrize(
    "mining",
    [
        MiningConfig(),
        SMALL_MINING_CONFIG,
        replace(
            SMALL_MINING_CONFIG,
            positives=2,
            negatives=9,
            low_percent=0,
            high_percent=150,
        ),
    ],
    ids=["default", "small", "wide"],
)
def test_handles_ties_duplicates_and_unequal_norms(spark, mining):
    rng = Random(1)
    vectors = [[rng.randint(-3, 3) / 256 for _ in range(3)] for _ in range(200)]
    vectors += [[2 / 256, 0, 1 / 256]] * 100
    ids = rng.sample(range(-200, 200), len(vectors))
    rows = [(n, vector, rng.choice([0, 0, 1, 2])) for n, vector in zip(ids, vectors)]

    assert (
        get_mined_negatives(make_dataframe(spark, rows, "embeddings"), 9, mining)
        == brute_force_negatives(rows, 9, mining)
        != []
    )


def test_handles_edge_case_rows_and_extra_columns(spark):
    rng = Random(2)
    rows = [(n, [rng.random() for _ in range(4)], n % 3) for n in range(40)]
    edge_cases = [
        None,
        [],
        [0.0] * 4,
        [0.9],
        [0.5] * 3000,
        [1, None],
        [math.nan],
        [-math.inf],
        [1e308],
    ]
    rows += [(100 + 5 * n, vector, 1) for n, vector in enumerate(edge_cases)]
    rows += [
        (None, [1.0] * 4, 1),
        (200, [1.0] * 4, None),
        (205, [1.0] * 4, 7),
        *rows[:3],
    ]
    conflicting_columns = dict.fromkeys(
        ["is_anchor", "number", "rank", "window", "score"], F.lit("?")
    )

    assert get_mined_negatives(
        make_dataframe(spark, rows, "embeddings").withColumns(conflicting_columns), 5
    ) == brute_force_negatives(rows, 5)


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(n, [4e6 + n / 256, 4e6 - n / 128], n % 2) for n in range(30)]

    assert (
        get_mined_negatives(
            make_dataframe(spark, rows, "embeddings"), 7, SMALL_MINING_CONFIG
        )
        == brute_force_negatives(rows, 7)
        != []
    )


@pytest.mark.parametrize("rows", [[], [()], [(1, [1.0], 1)], [(0, [1.0], 1)]])
def test_returns_no_rows_without_anchor_positive_pairs(spark, rows):
    assert get_mined_negatives(make_dataframe(spark, rows, "embeddings"), 2) == []


def test_cover_tree_satisfies_nesting_separation_and_covering_invariants():
    tree = build_cover_tree(make_clustered_points(600), leaf_size=8)
    projected = project_to_sphere(tree.points)

    assert np.allclose(np.linalg.norm(projected, axis=1), 1)
    assert sorted(tree.points.ids) == list(range(600))
    for node, (start, end, centre, radius) in enumerate(zip(*tree[1:5])):
        assert (
            np.linalg.norm(projected[start:end] - projected[centre], axis=1).max()
            <= radius + 1e-12
        )
        if not len(children := np.arange(*tree.children[node : node + 2])):
            assert end - start <= 8
            continue
        assert tree.centres[children[0]] == centre
        assert [*tree.starts[children], end] == [start, *tree.ends[children]]
        distances = [
            np.linalg.norm(a - b)
            for a, b in combinations(projected[tree.centres[children]], 2)
        ]
        assert tree.radii[children].max() < min(distances) <= radius + 1e-12


@pytest.mark.parametrize("window", [(NO_SCORE, MAX_SCORE), (-90_000, -80_000)])
def test_tree_search_prunes_most_clustered_points(window):
    points = make_clustered_points(4000)
    anchors = points.take(slice(50))
    anchor_indices = np.arange(50)
    search = WindowSearch(
        anchors, anchor_indices, *(np.full(50, bound) for bound in window), False, 1
    )

    search.visit(build_cover_tree(points, leaf_size=32))

    scores = anchors.vectors @ points.vectors.T
    is_candidate = (
        (anchors.labels[:, None] != points.labels)
        & (scores >= window[0])
        & (scores <= window[1])
    )
    assert list(search.scores[:, 0]) == list(
        np.where(is_candidate, scores, NO_SCORE).max(axis=1)
    )
    assert 0 < search.n_verified < scores.size / 8
