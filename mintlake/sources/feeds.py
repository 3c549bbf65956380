"""Readers that parse the seven feeds into typed rows.

Every reader keeps the response's ``run_id``, ``seq``, ``feed`` and ``fetched_at`` and adds a reject
``reason``, which is null for valid rows. Nothing is dropped: a failed response produces a single
row with its failure reason, so that a load can quarantine it.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintlake.functions.amounts import zero_to_null
from mintlake.functions.text import empty_to_null
from mintlake.functions.times import parse_instant
from mintlake.operators.joins import union_all
from mintlake.schemas import AMOUNT_TYPE, Table
from mintlake.session import run_in_parallel
from mintlake.sources.documents import has_value, raw_member, raw_scalar
from mintlake.sources.pages import Paging, decode_pages
from mintlake.sources.responses import decode, explode_records

CATALOGUE_FEEDS = ("drops", "launchpad", "collections")
OBJECT_FEEDS = ("market", "discord")

# Response body schemas for each feed, limited to the fields in use.
DROPS_SCHEMA = """array<struct<
    symbol: string, name: string, description: string,
    links: string, assets: string, launchDate: string>>"""
LAUNCHPAD_SCHEMA = """array<struct<
    symbol: string, name: string, description: string, image: string,
    price: string, size: string, launchDatetime: string>>"""
COLLECTIONS_SCHEMA = """array<struct<
    symbol: string, name: string, description: string, image: string,
    twitter: string, discord: string, categories: array<string>>>"""
MARKET_SCHEMA = f"""struct<
    floorPrice: {AMOUNT_TYPE}, listedCount: bigint, avgPrice24hr: {AMOUNT_TYPE}, volumeAll: {AMOUNT_TYPE}>"""
ACTIVITY_SCHEMA = f"""array<struct<
    signature: string, type: string, source: string, tokenMint: string, collection: string,
    slot: bigint, blockTime: bigint, buyer: string, buyerReferral: string,
    seller: string, sellerReferral: string, price: {AMOUNT_TYPE}>>"""
DISCORD_SCHEMA = """struct<
    type: int, expires_at: string,
    guild: struct<
        id: string, name: string, splash: string, banner: string, description: string,
        icon: string, verification_level: int, vanity_url_code: string,
        premium_subscription_count: int, nsfw: boolean, nsfw_level: int>,
    approximate_member_count: bigint, approximate_presence_count: bigint>"""
TWITTER_SCHEMA = """array<struct<
    id: string, screen_name: string, name: string, protected: boolean,
    followers_count: bigint, formatted_followers_count: string, age_gated: boolean>>"""

# Common schema that the three catalogue feeds are conformed to.
CATALOGUE_RECORDS = Table(
    "catalogue_records",
    {
        "run_id": "bigint",
        "seq": "bigint",
        "position": "int",
        "feed": "string",
        "nft_symbol": "string",
        "name": "string",
        "description": "string",
        "image": "string",
        "twitter": "string",
        "discord": "string",
        "mint_size": "bigint",
        "mint_price": AMOUNT_TYPE,
        "mint_date": "timestamp",
        "fetched_at": "timestamp",
        "reason": "string",
    },
)

_LINEAGE_COLUMNS = ("run_id", "seq", "feed", "fetched_at")


def _filter_by_feed(responses: DataFrame, feed: str) -> DataFrame:
    return responses.filter(F.col("feed") == feed)


def _reject_reason(reason: str, condition: Column) -> Column:
    return F.coalesce("failure", F.when(condition, reason)).alias("reason")


def read_drops(responses: DataFrame) -> DataFrame:
    """Read announced drops, flagging those without ``links`` or ``assets`` as ``incomplete``."""
    records = explode_records(
        decode(_filter_by_feed(responses, "drops"), DROPS_SCHEMA, ["links", "assets"])
    )
    is_incomplete = ~(has_value("record.links") & has_value("record.assets"))
    return records.select(
        *_LINEAGE_COLUMNS,
        "position",
        F.col("record.symbol").alias("nft_symbol"),
        "record.name",
        "record.description",
        empty_to_null(raw_member("record.assets", "profileImage")).alias("image"),
        empty_to_null(raw_member("record.links", "twitter")).alias("twitter"),
        empty_to_null(raw_member("record.links", "discord")).alias("discord"),
        parse_instant(F.col("record.launchDate")).alias("mint_date"),
        _reject_reason("incomplete", is_incomplete),
    )


def read_launchpad(responses: DataFrame) -> DataFrame:
    """Read launchpad listings, flagging those with no ``size`` or ``price`` key as ``incomplete``."""
    decoded = decode(
        _filter_by_feed(responses, "launchpad"), LAUNCHPAD_SCHEMA, ["price", "size"]
    )
    return explode_records(decoded).select(
        *_LINEAGE_COLUMNS,
        "position",
        F.col("record.symbol").alias("nft_symbol"),
        "record.name",
        "record.description",
        "record.image",
        raw_scalar("record.size", "bigint").alias("mint_size"),
        raw_scalar("record.price", AMOUNT_TYPE).alias("mint_price"),
        parse_instant(F.col("record.launchDatetime")).alias("mint_date"),
        _reject_reason(
            "incomplete", F.expr("record.size IS NULL OR record.price IS NULL")
        ),
    )


def read_collections(responses: DataFrame, paging: Paging = Paging()) -> DataFrame:
    """Read the marketplace's paginated list of all collections, including their ``categories``."""
    pages = decode_pages(
        _filter_by_feed(responses, "collections"), COLLECTIONS_SCHEMA, paging
    )
    return explode_records(pages).select(
        *_LINEAGE_COLUMNS,
        "position",
        F.col("record.symbol").alias("nft_symbol"),
        "record.name",
        "record.description",
        "record.image",
        empty_to_null(F.col("record.twitter")).alias("twitter"),
        empty_to_null(F.col("record.discord")).alias("discord"),
        "record.categories",
        F.col("failure").alias("reason"),
    )


def read_catalogue(
    responses: DataFrame,
    feeds: Collection[str] = CATALOGUE_FEEDS,
    paging: Paging = Paging(),
) -> DataFrame:
    """Union the selected catalogue feeds under a common schema, filling missing columns with null."""
    readers = {
        "drops": read_drops,
        "launchpad": read_launchpad,
        "collections": partial(read_collections, paging=paging),
    }
    feed_dfs = run_in_parallel(
        responses.sparkSession, *(partial(readers[f], responses) for f in feeds)
    )
    return union_all(map(CATALOGUE_RECORDS.conform, feed_dfs))


def read_market_stats(responses: DataFrame) -> DataFrame:
    """Read market statistics in base units, keyed by the requested symbol. Zeros become null."""
    return decode(_filter_by_feed(responses, "market"), MARKET_SCHEMA).select(
        *_LINEAGE_COLUMNS,
        "nft_symbol",
        zero_to_null("document.floorPrice").alias("floor_price"),
        zero_to_null("document.listedCount").alias("listed_count"),
        zero_to_null("document.avgPrice24hr").alias("average_24h_price"),
        zero_to_null("document.volumeAll").alias("total_volume"),
        F.col("failure").alias("reason"),
    )


def read_activity(responses: DataFrame, paging: Paging = Paging()) -> DataFrame:
    """Read on-chain events of all types, taking ``nft_symbol`` from each event's ``collection``."""
    records = explode_records(
        decode_pages(_filter_by_feed(responses, "activity"), ACTIVITY_SCHEMA, paging)
    )
    return records.select(
        *_LINEAGE_COLUMNS,
        "position",
        "record.signature",
        "record.type",
        "record.source",
        F.col("record.tokenMint").alias("token_mint"),
        F.expr(
            "IF(position IS NULL, requested_symbol, record.collection) AS nft_symbol"
        ),
        "record.slot",
        F.col("record.blockTime").alias("blocktime"),
        empty_to_null(F.col("record.buyer")).alias("buyer"),
        empty_to_null(F.col("record.buyerReferral")).alias("buyer_referral"),
        empty_to_null(F.col("record.seller")).alias("seller"),
        empty_to_null(F.col("record.sellerReferral")).alias("seller_referral"),
        "record.price",
        F.col("failure").alias("reason"),
    )


def read_discord_invites(responses: DataFrame) -> DataFrame:
    """Read and flatten invite lookups, flagging responses without a guild as ``no_guild``."""
    return decode(_filter_by_feed(responses, "discord"), DISCORD_SCHEMA).select(
        *_LINEAGE_COLUMNS,
        "nft_symbol",
        "status",
        "document.type",
        parse_instant(F.col("document.expires_at")).alias("expires_at"),
        F.col("document.guild.id").try_cast("bigint").alias("guild_id"),
        "document.guild.name",
        "document.guild.splash",
        "document.guild.banner",
        "document.guild.description",
        "document.guild.icon",
        "document.guild.verification_level",
        "document.guild.vanity_url_code",
        "document.guild.nsfw",
        "document.guild.nsfw_level",
        "document.approximate_member_count",
        "document.approximate_presence_count",
        "document.guild.premium_subscription_count",
        _reject_reason("no_guild", F.col("document.guild").isNull()),
    )


def read_twitter_profiles(responses: DataFrame) -> DataFrame:
    """Read the first profile of each lookup, flagging empty results as ``no_profile``."""
    decoded = decode(_filter_by_feed(responses, "twitter"), TWITTER_SCHEMA)
    return decoded.withColumn("profile", F.get("document", 0)).select(
        *_LINEAGE_COLUMNS,
        "nft_symbol",
        F.col("profile.id").alias("remote_id"),
        "profile.screen_name",
        "profile.name",
        "profile.protected",
        "profile.age_gated",
        "profile.followers_count",
        "profile.formatted_followers_count",
        _reject_reason("no_profile", F.array_size("document") == 0),
    )
