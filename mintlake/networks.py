"""Metadata for Discord and Twitter, so that the same code can process both networks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintlake import schemas
from mintlake.schemas import Table


@dataclass(frozen=True)
class Network:
    """A social network's tables and column names. ``name`` is also its URL column in ``nfts``."""

    name: str
    account_id: str
    audience: str
    accounts: Table
    links: Table
    stats: Table


DISCORD = Network(
    name="discord",
    account_id="discord_id",
    audience="approximate_member_count",
    accounts=schemas.DISCORD_ACCOUNTS,
    links=schemas.DISCORD_LINKS,
    stats=schemas.DISCORD_STATS,
)

TWITTER = Network(
    name="twitter",
    account_id="twitter_id",
    audience="followers_count",
    accounts=schemas.TWITTER_ACCOUNTS,
    links=schemas.TWITTER_LINKS,
    stats=schemas.TWITTER_STATS,
)

NETWORKS = (DISCORD, TWITTER)


def union_networks(build_df: Callable[[Network], DataFrame]) -> DataFrame:
    """Union both networks' rows, adding a ``network`` column and renaming ids to ``account_id``."""
    discord, twitter = (
        build_df(network)
        .withColumnRenamed(network.account_id, "account_id")
        .select(F.lit(network.name).alias("network"), "*")
        for network in NETWORKS
    )
    return discord.unionByName(twitter)
