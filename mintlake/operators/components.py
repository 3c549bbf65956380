"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintlake.operators.joins import lookup_join
from mintlake.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with ``component``, the smallest node in its component.

    ``edges`` has the columns ``a`` and ``b``. ``size`` is the number of nodes in the component.
    Nodes that have only self-loops are excluded.

    In each iteration, every node merges into its lowest-hash neighbour if that hash is lower than
    its own. Hashing eliminates a constant fraction of the nodes regardless of their ids, so even a
    long chain needs only O(log n) iterations, and fully contracted components drop out. Each seed
    is used for two iterations: the first makes a star's lowest-hash node its centre, and the second
    merges all remaining nodes into it, regardless of the star's size.
    """
    edges = _normalize_edges(edges)
    leader_maps = [_select_leaders(edges, seed=0)]
    while not (edges := _contract_edges(edges, leader_maps[-1])).isEmpty():
        leader_maps.append(_select_leaders(edges, seed=len(leader_maps) // 2))

    # Resolve each node's root by composing the mappings, starting with the last and smallest.
    roots = leader_maps.pop()
    for leader_map in reversed(leader_maps):
        root_lookup = roots.selectExpr("node AS leader", "leader AS final_leader")
        roots = lookup_join(leader_map, root_lookup, "leader").selectExpr(
            "node", "coalesce(final_leader, leader) AS leader"
        )
    roots = materialize(roots)
    labels = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(roots, labels, "leader").drop("leader")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, make the edges undirected and deduplicate them."""
    undirected = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(undirected.distinct())


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its ``leader``, the lowest-hash node among itself and its neighbours."""
    # A string seed is not inlined in the generated code, so all iterations can reuse that code.
    min_hash_node = f"IF(xxhash64('{seed}', a) <= xxhash64('{seed}', b), a, b)"
    return materialize(
        edges.selectExpr(
            "explode(array(a, b)) AS node", f"{min_hash_node} AS candidate"
        )
        .groupBy("node")
        .agg(
            F.expr(
                f"min(struct(xxhash64('{seed}', candidate), candidate)).candidate AS leader"
            )
        )
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = lookup_join(
            edges, leaders.withColumnRenamed("node", endpoint), endpoint
        )
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return _normalize_edges(edges)
