"""Tests for SimHash fingerprints, BK-trees and near-duplicate groups against brute-force results."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from mintlake.llm.bk_trees import build_bk_tree, search_bk_tree
from mintlake.llm.corpus import read_table
from mintlake.llm.queries import near_duplicate_groups
from mintlake.llm.simhash import (
    drop_near_duplicates,
    build_key_masks,
    link_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_sentence,
    read_sample_rows,
    count_shuffled_rows,
    words,
    write_corpus,
)
from tests.support import values


def fingerprint(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)) or "0",
        2,
    )


def groups(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def make_clustered_fingerprints(rng, n_fingerprints):
    """Generate distinct signed fingerprints, most within a small Hamming distance of another."""
    fingerprints = [rng.getrandbits(64) for _ in range(20)] + [0, 2**64 - 1]
    while len(fingerprints) < n_fingerprints:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(
            rng.choice([fingerprints[0], rng.choice(fingerprints)]) ^ flip_mask
        )
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64)


def test_near_duplicate_groups_match_brute_force(spark, tmp_path):
    rng = Random(1)
    mutated_words = generate_sentence(rng, 400).split()
    texts = (
        [text for (text,) in read_sample_rows("documents", "text")]
        + EDGE_CASE_TEXTS
        + ["two WORDS"]
    )
    for _ in range(40):
        mutated_words[rng.randrange(400)] = generate_sentence(rng, 1)
        texts.append(" ".join(mutated_words))
    texts.append(generate_sentence(rng, 70_000))
    fingerprints = list(map(fingerprint, texts))
    component_ids = groups(
        set(fingerprints), find_pairs_within_radius(set(fingerprints), 3)
    )
    min_doc_ids = {
        component_ids[value]: n for n, value in reversed(list(enumerate(fingerprints)))
    }

    data_dir = write_corpus(tmp_path, documents=enumerate(texts))
    result = near_duplicate_groups(spark, data_dir)
    deduplicated = drop_near_duplicates(read_table(spark, data_dir, "documents"))

    assert len(min_doc_ids) < len(set(fingerprints))
    assert values(result, *result.columns) == [
        (n, f"{value:016x}", min_doc_ids[component_ids[value]])
        for n, value in enumerate(fingerprints)
    ]
    assert values(deduplicated, "doc_id") == sorted(min_doc_ids.values())


@pytest.mark.parametrize(
    ("radius", "shard_size", "broadcast_nodes"),
    [(3, 1_024, 10**6), (3, 16, 0), (5, 64, 10**6), (0, 64, 0)],
)
def test_connected_components_match_brute_force(
    spark, radius, shard_size, broadcast_nodes
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    fingerprints = make_clustered_fingerprints(Random(2), 600).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )

    edges = values(
        link_fingerprints(fingerprints_df, radius, shard_size, broadcast_nodes),
        "a",
        "b",
    )

    assert groups(fingerprints, edges) == groups(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_bk_tree_search_matches_brute_force(radius):
    probes = make_clustered_fingerprints(Random(3), 400).view(np.uint64)
    nodes = probes[::2]

    matches = search_bk_tree(nodes, np.array(build_bk_tree(nodes)), probes, radius)

    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ nodes) <= radius)
    assert sorted(zip(*matches)) == sorted(zip(*expected))


@pytest.mark.parametrize(("min_keys", "n_masks"), [(1, 4), (10**6, 10), (10**9, 20)])
def test_any_three_bits_are_excluded_by_at_least_one_mask(min_keys, n_masks):
    masks = build_key_masks(3, min_keys)

    assert len(masks) == n_masks
    for bits in combinations(range(64), 3):
        assert not all(mask & sum(1 << bit for bit in bits) for mask in masks)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    a, b, c, d = (generate_sentence(Random(seed), 50) for seed in range(4))
    rows = [
        (5, a, "x"),
        (3, a.replace(" ", "\n"), "y"),
        (None, a),
        (7, b),
        (7, b),
        (7, c),
    ]
    rows += [(None, d), (None, d), (9, None), (8, "")]

    deduplicated = drop_near_duplicates(make_dataframe(spark, rows))

    assert values(deduplicated, "doc_id", "lang") == [
        (None, None),
        (3, "y"),
        *[(7, None)] * 2,
        (8, None),
    ]


def test_unique_documents_are_not_shuffled(spark, tmp_path):
    texts = [generate_sentence(Random(seed), 50) for seed in (*range(200), 0, 0)]
    docs = read_table(
        spark, write_corpus(tmp_path, documents=enumerate(texts)), "documents"
    )
    deduplicated = drop_near_duplicates(docs)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")

    assert sorted(row.doc_id for row in deduplicated.collect()) == list(range(200))
    assert 0 < count_shuffled_rows(deduplicated) < 12
