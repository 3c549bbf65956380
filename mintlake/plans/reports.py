"""The collection overview report and the sales leaderboards."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintlake.functions.amounts import to_coins, listed_ratio, mean
from mintlake.functions.sales import filter_completed_sales
from mintlake.functions.times import ceil_epoch_seconds, time_cutoff
from mintlake.networks import DISCORD, NETWORKS, TWITTER, Network
from mintlake.operators.joins import (
    salted_left_join,
    lookup_join,
    with_duplicate_index,
    plan_salt_grids,
)
from mintlake.operators.snapshots import latest_snapshot
from mintlake.schemas import AMOUNT_TYPE, NFT_ACTIVITY, NFT_MARKET, NFTS, Table
from mintlake.scratch import materialize
from mintlake.settings import AS_OF
from mintlake.sources.tables import Tables, open_tables

LEADERBOARD_HOURS = 72

# The entity key of each snapshot history table.
HISTORY_KEYS = {
    NFT_MARKET: "nft_symbol",
    DISCORD.stats: DISCORD.account_id,
    TWITTER.stats: TWITTER.account_id,
}

# Audience metrics per network, mapping report column to source column.
AUDIENCE_METRIC_COLUMNS = {
    DISCORD: {
        "discord_members": "approximate_member_count",
        "discord_active": "approximate_presence_count",
        "discord_boosts": "premium_subscription_count",
    },
    TWITTER: {"twitter_follows": "followers_count"},
}

# The columns of each history table that are included in the overview.
REPORTED_METRICS = {
    NFT_MARKET: ("floor_price", "listed_count", "average_24h_price", "total_volume"),
    **{
        network.stats: tuple(metrics.values())
        for network, metrics in AUDIENCE_METRIC_COLUMNS.items()
    },
}

OVERVIEW = Table(
    "collection_overview",
    {
        "name": "string",
        "twitter": "string",
        "discord": "string",
        "mint_size": "bigint",
        "mint_price": AMOUNT_TYPE,
        "mint_date": "timestamp",
        "discord_members": "bigint",
        "discord_active": "bigint",
        "discord_boosts": "int",
        "twitter_follows": "bigint",
        "floor_price": "double",
        "listed_count": "bigint",
        "avg_24h_price": "double",
        "total_volume": "double",
        "listed_pct": "double",
    },
)

# The stored report includes the collection key so that collections can be refreshed individually.
STORED_OVERVIEW = Table(
    OVERVIEW.name, {**OVERVIEW.types, "nft_symbol": "string"}, sharded_by="nft_symbol"
)

LEADERBOARD = Table(
    "sales_leaderboard",
    {"nft_symbol": "string", "total_72h_sales": "bigint", "avg": "double"},
)


def collection_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every traded collection with its latest market and audience metrics.

    A collection is excluded if its latest market snapshot has a null total volume. It appears once
    per combination of its Discord and Twitter links, so run ``repair_links`` on duplicate links.
    """
    tables = open_tables(spark, data_dir)
    return build_overview(
        tables.read(NFTS),
        read_latest_snapshots(tables, NFT_MARKET),
        {
            net: (tables.read(net.links), read_latest_snapshots(tables, net.stats))
            for net in NETWORKS
        },
    ).drop("nft_symbol")


def sales_leaderboard(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    hours: float = LEADERBOARD_HOURS,
) -> DataFrame:
    """Rank collections by their count of completed sales *older* than ``hours``, descending.

    The count is still named ``total_72h_sales`` because existing consumers read that column.
    :func:`sales_leaderboard_recent` counts the sales at or after the cutoff.
    """
    cutoff = ceil_epoch_seconds(time_cutoff(as_of, hours))
    activity = open_tables(spark, data_dir).read(NFT_ACTIVITY)
    return rank_by_sales(activity.filter(F.col("blocktime") < cutoff))


def sales_leaderboard_recent(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    hours: float = LEADERBOARD_HOURS,
) -> DataFrame:
    """Rank collections by completed sales since ``hours`` before ``as_of``, descending."""
    cutoff = time_cutoff(as_of, hours)
    activity = open_tables(spark, data_dir).read_since(NFT_ACTIVITY, cutoff)
    return rank_by_sales(
        activity.filter(F.col("blocktime") >= ceil_epoch_seconds(cutoff))
    )


def read_latest_snapshots(tables: Tables, history: Table, *metrics: str) -> DataFrame:
    """Return the latest snapshot per collection or account from one of the three history tables.

    Only the given ``metrics`` are read, defaulting to those included in the overview.
    """
    key = HISTORY_KEYS[history]
    columns = (key, *(metrics or REPORTED_METRICS[history]), "created_at", "seq")
    return latest_snapshot(tables.read(history).selectExpr(*columns), key)


def linked_audience(
    network: Network, links: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return one row per link with its ``nft_symbol`` and the linked account's audience metrics."""
    metrics = (
        f"{column} AS {alias}"
        for alias, column in AUDIENCE_METRIC_COLUMNS[network].items()
    )
    audience = snapshots.selectExpr(network.account_id, *metrics)
    return lookup_join(links, audience, network.account_id).drop(network.account_id)


def scale_amounts(market: DataFrame) -> DataFrame:
    """Convert the three amount columns of the market snapshots to coins."""
    amount_columns = ("floor_price", "average_24h_price", "total_volume")
    scaled = market.withColumns({column: to_coins(column) for column in amount_columns})
    return scaled.withColumnRenamed("average_24h_price", "avg_24h_price")


def build_overview(
    nfts: DataFrame,
    market: DataFrame,
    social: Mapping[Network, tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Build the overview from the latest snapshots; ``social`` holds (links, snapshots) pairs.

    Each collection fans out to the Cartesian product of its links, so skewed keys are salted.
    """
    salt_grids = plan_salt_grids(social[DISCORD][0], social[TWITTER][0], "nft_symbol")
    is_skewed = not salt_grids.isEmpty()

    def build_audience(network: Network) -> DataFrame:
        links, snapshots = social[network]
        if is_skewed:
            # Salts must be evenly distributed, even for duplicate links or identical metrics.
            salt_hash = F.xxhash64(network.account_id, "copy").alias(
                f"{network.name}_draw"
            )
            links = with_duplicate_index(links, "copy").select(
                *links.columns, salt_hash
            )
        return linked_audience(network, links, snapshots)

    collections = nfts.selectExpr(
        *(c for c in NFTS.columns if c in STORED_OVERVIEW.types)
    )
    traded = scale_amounts(market.filter("total_volume IS NOT NULL"))
    report = collections.join(traded, "nft_symbol").join(
        build_audience(DISCORD), "nft_symbol", "left"
    )
    if is_skewed:
        report = salted_left_join(
            report, build_audience(TWITTER), "nft_symbol", materialize(salt_grids)
        )
    else:
        report = report.join(build_audience(TWITTER), "nft_symbol", "left")
    return STORED_OVERVIEW.conform(
        report.withColumn("listed_pct", listed_ratio("listed_count", "mint_size"))
    )


def rank_by_sales(activity: DataFrame) -> DataFrame:
    """Return each collection's completed sales count and mean price, highest count first."""
    return (
        filter_completed_sales(activity)
        .groupBy("nft_symbol")
        .agg(F.count("*").alias("total_72h_sales"), mean("price").alias("avg"))
        .orderBy(F.desc("total_72h_sales"), "nft_symbol")
    )
