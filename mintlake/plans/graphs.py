"""Graph reports on collections and wallets, using connected components and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintlake.functions.amounts import sum_amounts
from mintlake.functions.sales import TOKEN_KEY
from mintlake.functions.text import UNDEFINED
from mintlake.networks import union_networks
from mintlake.operators.components import connected_components
from mintlake.operators.joins import semi_join, lookup_join, union_all
from mintlake.operators.pagerank import pagerank
from mintlake.plans.trading import read_sales
from mintlake.schemas import NFTS
from mintlake.scratch import materialize
from mintlake.sources.tables import Tables, open_tables


def umbrella_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group collections that share a social URL or account, directly or transitively.

    Each group is identified by its minimum ``nft_id``; an isolated collection forms its own group.
    """
    tables = open_tables(spark, data_dir)
    attributes = materialize(_social_attributes(tables))
    # Connect collections that share an attribute to one hub to avoid generating all pairs.
    hubs = attributes.groupBy("tie").agg(F.min("nft_id").alias("b"))
    edges = lookup_join(
        attributes.withColumnRenamed("nft_id", "a"), hubs, "tie", "inner"
    )
    components = connected_components(edges).withColumnRenamed("node", "nft_id")
    return (
        tables.read(NFTS)
        .join(components, "nft_id", "left")
        .selectExpr(
            "nft_id",
            "nft_symbol",
            "coalesce(component, nft_id) AS umbrella_id",
            "coalesce(size, 1) AS umbrella_size",
        )
    )


def trading_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wallets in trading rings, with each ring's internal sale count and volume.

    Two wallets are partners if each has sold the other the same token. A ring is a connected
    component of partners, identified by its minimum wallet address.
    """
    is_mutual = (
        "token_mint IS NOT NULL AND bool_or(buyer < seller) AND bool_or(buyer > seller)"
    )
    # Aggregate to one row per wallet pair, reused for both ring detection and ring totals.
    wallet_pairs = materialize(
        read_sales(spark, data_dir)
        .selectExpr("*", "least(buyer, seller) AS a", "greatest(buyer, seller) AS b")
        .groupBy(*TOKEN_KEY, "a", "b")
        .agg(
            F.expr(is_mutual).alias("both_ways"),
            F.count("*").alias("sales"),
            F.sum("price").alias("volume"),
        )
        .groupBy("a", "b")
        .agg(
            F.bool_or("both_ways").alias("are_partners"),
            F.sum("sales").alias("sales"),
            F.sum("volume").alias("volume"),
        )
    )
    components = connected_components(wallet_pairs.filter("are_partners"))
    rings = materialize(components.toDF("wallet", "ring_id", "ring_size"))
    ring_totals = (
        wallet_pairs.join(rings.selectExpr("wallet AS a", "ring_id"), "a")
        .join(rings.selectExpr("wallet AS b", "ring_id"), ["b", "ring_id"])
        .groupBy("ring_id")
        .agg(
            F.sum("sales").alias("ring_sales"),
            sum_amounts("volume").alias("ring_volume"),
        )
    )
    return lookup_join(rings, ring_totals, "ring_id")


def wallet_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each wallet's PageRank in the buyer-to-seller payment graph. Scores sum to 1."""
    payments = (
        read_sales(spark, data_dir)
        .filter("price > 0 AND buyer != seller")
        .selectExpr("buyer AS source", "seller AS target", "price AS weight")
    )
    return pagerank(payments, iterations, damping).withColumnRenamed("node", "wallet")


def _social_attributes(tables: Tables) -> DataFrame:
    """Return ``(nft_id, tie)`` pairs, where ``tie`` identifies a URL, symbol or account."""
    nfts = tables.read(NFTS)
    urls = nfts.unpivot("nft_id", ["discord", "twitter"], "network", "url")
    links = union_networks(lambda network: tables.read(network.links))
    # Rows with the same linked symbol are connected by it, and the lowest nft_id represents them.
    linked_nfts = semi_join(nfts.select("nft_id", "nft_symbol"), links, "nft_symbol")
    canonical_ids = nfts.groupBy("nft_symbol").agg(F.min("nft_id").alias("nft_id"))
    return union_all(
        [
            urls.filter(~F.col("url").isin("", UNDEFINED)).selectExpr(
                "nft_id", "concat_ws(' ', 'url', network, url) AS tie"
            ),
            linked_nfts.selectExpr(
                "nft_id", "concat_ws(' ', 'symbol', nft_symbol) AS tie"
            ),
            lookup_join(links, canonical_ids, "nft_symbol", "inner").selectExpr(
                "nft_id", "concat_ws(' ', 'account', network, account_id) AS tie"
            ),
        ]
    )
