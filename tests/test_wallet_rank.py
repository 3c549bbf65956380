"""Tests that compare PageRank against a pure-Python reference implementation."""

from collections import Counter

import pytest

from mintlake.definitions import build_query
from mintlake.operators.pagerank import pagerank
from mintlake.plans.graphs import wallet_rank
from tests.support import as_dicts, run_sql, values


def reference_pagerank(edges, iterations, damping):
    nodes = {node for source, target, _ in edges for node in (source, target)}
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_share = sum(scores[node] for node in nodes - set(out_weights)) / len(
            nodes
        )
        contributions = dict.fromkeys(nodes, dangling_share)
        for source, target, weight in edges:
            contributions[target] += (
                scores[source] * float(weight) / float(out_weights[source])
            )
        scores = {
            node: (1 - damping) / len(nodes) + damping * contributions[node]
            for node in nodes
        }
    return scores


def test_wallet_rank_matches_reference_pagerank(spark, data_dir):
    payments = [
        (row["buyer"], row["seller"], row["price"])
        for row in as_dicts(run_sql(build_query("sales"), data_dir))
        if (row["price"] or 0) > 0 and row["buyer"] != row["seller"]
    ]

    scores = dict(values(wallet_rank(spark, data_dir), "wallet", "score"))

    assert scores == pytest.approx(reference_pagerank(payments, 20, 0.85), rel=1e-10)
    assert sum(scores.values()) == pytest.approx(1)


def test_sharding_high_degree_node_preserves_scores(spark):
    edges = [("hub", f"n{n}", n) for n in range(1, 30)] + [
        ("n1", "hub", 1),
        ("n2", "n1", 5),
    ] * 2
    edges_df = spark.createDataFrame(edges, "source string, target string, weight long")

    scores = dict(
        values(pagerank(edges_df, 3, 0.5, edges_per_shard=4), "node", "score")
    )

    assert scores == pytest.approx(reference_pagerank(edges, 3, 0.5), rel=1e-10)


def test_wallet_rank_without_payments_returns_no_rows(spark, export):
    assert wallet_rank(spark, export()).count() == 0
