"""Weighted PageRank using iterative joins against pre-partitioned edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintlake.scratch import materialize
from mintlake.session import shuffle_partitions

# A virtual node that collects the teleport and sink scores for uniform redistribution.
_POOL_NODE_ID = -1

# The lineage is truncated after this many iterations.
_ITERATIONS_PER_WRITE = 5

# Every iteration launches one task per edge partition, so small graphs use few partitions.
_MIN_EDGES_PER_TASK = 10_000


def pagerank(
    edges: DataFrame, iterations: int, damping: float, edges_per_shard: int = 10_000
) -> DataFrame:
    """Compute the ``score`` of each ``node`` after a fixed number of PageRank iterations.

    ``edges`` has ``source``, ``target`` and a positive ``weight``, and may contain duplicate pairs.
    Initial scores are uniform. Each node distributes its score in proportion to the edge weights;
    a sink (a node with no outgoing edges) distributes it uniformly.

    Uniform redistribution goes through the pool node, so each iteration is one join and one
    aggregation, with no global sum in between. A node with more than ``edges_per_shard`` outgoing
    edges, such as the pool, has its edges sharded across several join keys.
    """
    spark = edges.sparkSession
    edges = materialize(
        edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )
    nodes = materialize(_build_nodes(edges, edges_per_shard))
    num_nodes, num_sinks, num_edges = nodes.selectExpr(
        "count(*)", "count_if(degree = 0)", "sum(degree)"
    ).first()
    if not num_nodes:
        return nodes.selectExpr("node", "0.0D AS score")

    pool_shards = num_nodes // edges_per_shard + 1
    pool = spark.sql(
        f"VALUES ({_POOL_NODE_ID}, {pool_shards}, {1 - damping + damping * num_sinks / num_nodes}D)"
    )
    scores = nodes.selectExpr("id", "shards", f"1.0D / {num_nodes} AS score").union(
        pool
    )
    num_partitions = min(
        shuffle_partitions(spark), num_edges // _MIN_EDGES_PER_TASK + 1
    )
    transitions = (
        _build_transitions(edges, nodes, num_nodes, damping, pool_shards)
        .repartition(num_partitions, "id", "shard")
        .sortWithinPartitions("id", "shard")
        .persist()
    )
    try:
        # Populate the cache eagerly, or the first iterations would each recompute it.
        transitions.count()
        for iteration in range(1, iterations + 1):
            scores = _propagate_scores(scores, transitions, damping)
            if iteration % _ITERATIONS_PER_WRITE == 0 or iteration == iterations:
                scores = materialize(scores)
    finally:
        transitions.unpersist()
    return nodes.join(scores, "id").select("node", "score")


def _build_nodes(edges: DataFrame, edges_per_shard: int) -> DataFrame:
    """Return each node's numeric ``id``, total outgoing weight, out-degree and shard count."""
    return (
        edges.selectExpr("stack(2, source, weight, target, NULL) AS (node, weight)")
        .groupBy("node")
        .agg(F.sum("weight").alias("outflow"), F.count("weight").alias("degree"))
        .withColumn("shards", F.expr(f"degree DIV {edges_per_shard} + 1"))
        .withColumn("id", F.monotonically_increasing_id())
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, num_nodes: int, damping: float, pool_shards: int
) -> DataFrame:
    """Build the transition matrix: the ``share`` of its score that node ``id`` sends to ``to``."""
    targets = nodes.selectExpr(
        "node AS target",
        "id AS to",
        "shards AS to_shards",
        "outflow IS NULL AS to_sink",
    )
    edge_transitions = (
        edges.join(nodes.withColumnRenamed("node", "source"), "source")
        .join(targets, "target")
        .selectExpr(
            "id",
            "pmod(xxhash64(to), shards) AS shard",
            f"{damping}D * double(weight) / double(outflow) AS share",
            *targets.columns[1:],
        )
    )
    pool_transitions = targets.selectExpr(
        f"{_POOL_NODE_ID}",
        f"pmod(xxhash64(to), {pool_shards})",
        f"1.0D / {num_nodes}",
        *targets.columns[1:],
    )
    # A sink's score is redistributed in the next iteration, so credit it to the pool immediately.
    to_target = "struct(to, to_shards, share)"
    to_pool = f"struct({_POOL_NODE_ID}L AS to, {pool_shards}L AS to_shards, {damping}D * share AS share)"
    transitions = edge_transitions.union(pool_transitions).selectExpr(
        "id",
        "shard",
        f"inline(IF(to_sink, array({to_target}, {to_pool}), array({to_target})))",
    )
    # A zero-weight self-loop keeps the pool node in the scores when the graph has no sinks.
    return transitions.union(
        edges.sparkSession.sql(
            f"VALUES ({_POOL_NODE_ID}, 0, {_POOL_NODE_ID}, {pool_shards}, 0)"
        )
    )


def _propagate_scores(
    scores: DataFrame, transitions: DataFrame, damping: float
) -> DataFrame:
    sharded = scores.selectExpr(
        "id", "score", "explode_outer(sequence(0, shards - 1)) AS shard"
    )
    return (
        transitions.join(sharded.hint("merge"), ["id", "shard"])
        .groupBy("to", "to_shards")
        .agg(F.expr("sum(share * score) AS received"))
        .selectExpr(
            "to AS id",
            "to_shards AS shards",
            f"received + IF(to = {_POOL_NODE_ID}, {1 - damping}D, 0) AS score",
        )
    )
