"""Seed, backfill and repair links between collections and social accounts, including shared ones.

URLs are compared without normalization: case and whitespace matter, and an empty string or
``undefined`` matches like any other URL.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintlake.networks import DISCORD, NETWORKS, TWITTER, Network, union_networks
from mintlake.operators.joins import (
    anti_join,
    flag_matching_keys,
    salted_inner_join,
    lookup_join,
)
from mintlake.plans.worklists import eligible_discord, filter_has_social_url
from mintlake.schemas import NFTS, Table
from mintlake.scratch import materialize
from mintlake.session import run_in_parallel
from mintlake.sources.tables import Tables, Warehouse, open_tables, open_warehouse
from mintlake.sources.writes import append, replace

OWNERLESS_TWITTER = Table(
    "twitter_without_owner", {**TWITTER.accounts.types, "reason": "string"}
)


def shared_discord(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each collection with a valid invite, return its accounts and the others with its URL.

    ``nft_symbol`` is the other collection. The account columns are null if the first owns none.
    """
    return shared_accounts(open_tables(spark, data_dir), DISCORD)


def shared_twitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each Twitter account, return the other collections that share its owner's URL."""
    return shared_accounts(open_tables(spark, data_dir), TWITTER)


def backfill_discord_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose Discord links for unlinked collections from other collections with the same URL.

    A link with a null symbol could belong to any collection, so if one exists, no collection is
    known to be unlinked and the result is empty. ``repair_links`` removes such links.
    """
    tables = open_tables(spark, data_dir)
    links = tables.read(DISCORD.links)
    proposals = propose_links(tables.read(NFTS), links, DISCORD)
    return proposals.filter(~links.filter("nft_symbol IS NULL").exists())


def backfill_twitter_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose Twitter links for unlinked collections from other collections with the same URL."""
    tables = open_tables(spark, data_dir)
    return propose_links(tables.read(NFTS), tables.read(TWITTER.links), TWITTER)


def seed_discord_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append a link from every Discord account to its owner, even if the link already exists."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    append(warehouse, DISCORD.links, warehouse.read(DISCORD.accounts))
    warehouse.publish()
    return warehouse.read(DISCORD.links)


def seed_twitter_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append a link from every Twitter account to its owner; quarantine ownerless accounts."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    accounts = warehouse.read(TWITTER.accounts)
    ownerless = accounts.filter("nft_symbol IS NULL").withColumn(
        "reason", F.lit("no_collection")
    )
    run_in_parallel(
        spark,
        lambda: append(
            warehouse, TWITTER.links, accounts.filter("nft_symbol IS NOT NULL")
        ),
        lambda: replace(warehouse, OWNERLESS_TWITTER, ownerless),
    )
    warehouse.publish()
    return warehouse.read(TWITTER.links)


def apply_shared_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link collections to accounts owned by others with the same URL. Return both link tables.

    ``is_new`` marks the rows appended by this run. The operation is idempotent.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)

    def append_links(network: Network) -> DataFrame:
        stored = warehouse.read(network.links)
        proposed = shared_accounts(warehouse, network).select(stored.columns).dropna()
        new_links = materialize(anti_join(proposed.distinct(), stored, stored.columns))
        append(warehouse, network.links, new_links)
        return stored.withColumn("is_new", F.lit(False)).union(
            new_links.selectExpr("*", "true")
        )

    link_dfs = run_in_parallel(
        spark, *(partial(append_links, network) for network in NETWORKS)
    )
    warehouse.publish()
    return union_networks(dict(zip(NETWORKS, link_dfs)).get)


def repair_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild both link tables: deduplicate, link owners, then backfill by URL.

    Return every pair with its ``origin``: ``stored``, ``owner`` or ``backfill``.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    repaired = store_repaired_links(warehouse)
    warehouse.publish()
    return repaired


def unlinked_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return collections with a social URL but no link, and indicate how they could be linked.

    Seeding helps if ``owns_account`` is true; backfilling helps if ``linked_peers`` is above 0.
    """
    tables = open_tables(spark, data_dir)

    def diagnose_unlinked(network: Network) -> DataFrame:
        nft_urls = flag_matching_keys(
            _collection_urls(tables.read(NFTS), network, "nft_id"),
            tables.read(network.links),
            "nft_symbol",
            "is_linked",
        )
        peer_counts = (
            nft_urls.drop("nft_id")
            .distinct()
            .groupBy("url")
            .agg(
                (F.count("*") - 1).alias("peers"),
                F.count_if("is_linked").alias("linked_peers"),
            )
        )
        unlinked = flag_matching_keys(
            nft_urls.filter("NOT is_linked"),
            tables.read(network.accounts),
            "nft_symbol",
            "owns_account",
        )
        return lookup_join(unlinked, peer_counts, "url").drop("is_linked")

    return union_networks(diagnose_unlinked)


def shared_accounts(tables: Tables, network: Network) -> DataFrame:
    """Pair each collection's accounts with the other collections that share its URL.

    On Discord the source collection must be eligible and need not own an account; on Twitter it
    must own one.
    """
    nfts = tables.read(NFTS)
    owner_symbol = f"{network.name}_symbol"
    accounts = tables.read(network.accounts).selectExpr(
        "nft_symbol", f"nft_symbol AS {owner_symbol}", network.account_id
    )
    if network is DISCORD:
        sources = _collection_urls(eligible_discord(nfts), network).join(
            accounts, "nft_symbol", "left"
        )
    else:
        sources = _collection_urls(nfts, network).join(accounts, "nft_symbol")
    pairs = salted_inner_join(
        sources.withColumnRenamed("nft_symbol", "first_symbol"),
        _collection_urls(nfts, network),
        "url",
    )
    return pairs.filter("first_symbol != nft_symbol").selectExpr(
        f"url AS {network.name}", owner_symbol, network.account_id, "nft_symbol"
    )


def propose_links(nfts: DataFrame, links: DataFrame, network: Network) -> DataFrame:
    """Return distinct pairs of an unlinked collection and an account linked under the same URL.

    Each URL is first reduced to its distinct accounts, which avoids a self-join of collections.
    Only symbols with multiple URLs can produce duplicates, so only their pairs are shuffled again.
    """
    nft_urls = _collection_urls(nfts, network).distinct()
    url_counts = nft_urls.groupBy("nft_symbol").agg(F.count("*").alias("urls"))
    accounts, unlinked = run_in_parallel(
        nfts.sparkSession,
        lambda: materialize(
            nft_urls.join(links.distinct(), "nft_symbol").drop("nft_symbol").distinct()
        ),
        lambda: materialize(
            lookup_join(
                nft_urls,
                anti_join(url_counts, links, "nft_symbol"),
                "nft_symbol",
                "inner",
            )
        ),
    )

    def join_accounts(collections: DataFrame) -> DataFrame:
        return salted_inner_join(accounts, collections.drop("urls"), "url").drop("url")

    pairs = join_accounts(unlinked.filter("urls = 1"))
    multi_url_nfts = unlinked.filter("urls > 1")
    return (
        pairs
        if multi_url_nfts.isEmpty()
        else pairs.union(join_accounts(multi_url_nfts).distinct())
    )


def store_repaired_links(warehouse: Warehouse) -> DataFrame:
    """Overwrite both link tables with the repaired pairs, and return them with their origin."""

    def repair(network: Network) -> DataFrame:
        link_columns = network.links.columns
        stored = warehouse.read(network.links).withColumn("is_stored", F.lit(True))
        owner_links = warehouse.read(network.accounts).selectExpr(
            *link_columns, "false"
        )
        known = (
            stored.union(owner_links)
            .filter("nft_symbol IS NOT NULL")
            .groupBy(link_columns)
            .agg(F.expr("IF(bool_or(is_stored), 'stored', 'owner') AS origin"))
        )
        backfilled = propose_links(warehouse.read(NFTS), known.drop("origin"), network)
        repaired = materialize(
            known.union(backfilled.selectExpr(*link_columns, "'backfill'"))
        )
        replace(warehouse, network.links, repaired)
        return repaired

    repaired = run_in_parallel(
        warehouse.spark, *(partial(repair, network) for network in NETWORKS)
    )
    return union_networks(dict(zip(NETWORKS, repaired)).get)


def _collection_urls(
    nfts: DataFrame, network: Network, *extra_columns: str
) -> DataFrame:
    """Select ``extra_columns``, ``nft_symbol`` and ``url`` where both symbol and URL are set."""
    valid_nfts = filter_has_social_url(nfts, network).filter("nft_symbol IS NOT NULL")
    return valid_nfts.selectExpr(*extra_columns, "nft_symbol", f"{network.name} AS url")
