"""Read-only previews of landed responses and dry runs of the loads that consume them."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintlake.merges.activity import find_activity_rejects
from mintlake.merges.catalogue import find_catalogue_rejects
from mintlake.merges.discord import (
    TRANSIENT_STATUSES,
    flag_dead_invites,
    create_discord_accounts,
    validate_invites,
)
from mintlake.merges.screening import filter_valid
from mintlake.merges.twitter import (
    merge_twitter,
    create_twitter_accounts,
    validate_profiles,
)
from mintlake.networks import DISCORD, TWITTER, Network, union_networks
from mintlake.operators.joins import lookup_join
from mintlake.operators.picking import last_per_key
from mintlake.schemas import NFT_ACTIVITY, NFTS, RESPONSES
from mintlake.scratch import materialize
from mintlake.sources import feeds
from mintlake.sources.pages import MAX_ACTIVITY_OFFSET, summarize_pages
from mintlake.sources.responses import (
    ANY_ARRAY,
    ANY_OBJECT,
    RECORD_ORDER,
    RESPONSE_ORDER,
    decode,
)
from mintlake.sources.tables import Tables, open_tables

# The stored fields that the feeds are known to revise.
_CATALOGUE_FIELDS = ["name", "description", "image", "twitter", "discord"]
_ACCOUNT_FIELDS = {
    DISCORD: ["guild_id", "name"],
    TWITTER: ["remote_id", "screen_name", "name"],
}


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return response counts by outcome and the fetch time range for each run and feed."""
    responses = open_tables(spark, data_dir).read(RESPONSES)
    is_object_feed = F.col("feed").isin(*feeds.OBJECT_FEEDS)
    objects = decode(responses.filter(is_object_feed), ANY_OBJECT).drop("document")
    arrays = decode(responses.filter(~is_object_feed), ANY_ARRAY).drop("document")
    failure = F.col("failure")
    return (
        objects.union(arrays)
        .groupBy("run_id", "feed")
        .agg(
            F.count("*").alias("response_count"),
            F.count_if(failure == "no_answer").alias("no_answer"),
            F.count_if(failure == "rate_limited").alias("rate_limited"),
            F.count_if(failure == "http_error").alias("http_errors"),
            F.count_if(failure == "bad_body").alias("bad_bodies"),
            F.count_if(failure.isNull()).alias("usable"),
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
        )
    )


def assemble_pages(
    spark: SparkSession, data_dir: str, max_offset: int = MAX_ACTIVITY_OFFSET
) -> DataFrame:
    """Summarize each paginated request: pages landed and accepted, record count and stop reason.

    A request with no stop reason on any of its pages is still ``open``.
    """
    return (
        summarize_pages(open_tables(spark, data_dir).read(RESPONSES), max_offset)
        .groupBy("run_id", "feed", "nft_symbol")
        .agg(
            F.count("*").alias("pages_landed"),
            F.count_if("taken").alias("pages_taken"),
            F.expr("sum(IF(taken, records, 0))").alias("records"),
            F.coalesce(F.max("stop_reason"), F.lit("open")).alias("stop_reason"),
        )
    )


def catalogue_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid records from the three catalogue feeds in one schema, including duplicates."""
    records = feeds.read_catalogue(open_tables(spark, data_dir).read(RESPONSES))
    return filter_valid(records).drop("run_id", "fetched_at")


def activity_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fetched on-chain events, including listings and bids, which loads do not store."""
    events = feeds.read_activity(open_tables(spark, data_dir).read(RESPONSES))
    payload_columns = [
        column for column in NFT_ACTIVITY.columns if column in events.columns
    ]
    return filter_valid(events).select(
        "seq", "position", *payload_columns, "fetched_at"
    )


def market_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every market response with its typed metrics in base units, or its failure reason."""
    return feeds.read_market_stats(open_tables(spark, data_dir).read(RESPONSES)).drop(
        "feed"
    )


def discord_invites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invite lookup with its fetched guild; the account table keeps only the first."""
    return feeds.read_discord_invites(
        open_tables(spark, data_dir).read(RESPONSES)
    ).drop("feed")


def twitter_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every profile lookup as fetched, showing renamed handles and changed remote ids."""
    return feeds.read_twitter_profiles(
        open_tables(spark, data_dir).read(RESPONSES)
    ).drop("feed")


def catalogue_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogue records that a load would reject as ``incomplete`` or ``name_mismatch``."""
    tables = open_tables(spark, data_dir)
    records = materialize(feeds.read_catalogue(tables.read(RESPONSES)))
    return (
        find_catalogue_rejects(tables.read(NFTS), records)
        .filter("position IS NOT NULL")
        .select("seq", "position", "feed", "nft_symbol", "name", "reason")
    )


def activity_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fetched sales that a load would reject, each with the first rule it violates."""
    tables = open_tables(spark, data_dir)
    events = feeds.read_activity(tables.read(RESPONSES))
    return (
        find_activity_rejects(tables.read(NFT_ACTIVITY), events, tables.read(NFTS))
        .filter("position IS NOT NULL")
        .select("seq", "position", "signature", "nft_symbol", "reason")
    )


def twitter_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile lookups that would produce no snapshot, with the rejection reason.

    ``no_link`` and ``several_links`` recur on every run until the links are fixed.
    """
    tables = open_tables(spark, data_dir)
    merge_result = merge_twitter(
        feeds.read_twitter_profiles(tables.read(RESPONSES)),
        *map(tables.read, (NFTS, TWITTER.accounts, TWITTER.links)),
    )
    return merge_result.rejects.select("seq", "nft_symbol", "remote_id", "reason")


def register_discord_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Discord accounts a load would insert, with the source response's ``seq``."""
    tables = open_tables(spark, data_dir)
    inserts = create_discord_accounts(
        _screened_invites(tables), [tables.read(DISCORD.accounts)]
    )
    return inserts.select(
        "discord_id", "nft_symbol", "seq", *DISCORD.accounts.columns[2:]
    )


def register_twitter_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Twitter accounts a load would insert, with the source response's ``seq``."""
    tables = open_tables(spark, data_dir)
    profiles = feeds.read_twitter_profiles(tables.read(RESPONSES))
    accounts = tables.read(TWITTER.accounts)
    validated = materialize(validate_profiles(profiles, tables.read(NFTS), accounts))
    return create_twitter_accounts(validated, [accounts]).select(
        "twitter_id",
        "nft_symbol",
        "seq",
        "remote_id",
        "screen_name",
        "name",
        "protected",
        "age_gated",
    )


def flag_invalid_discord(
    spark: SparkSession,
    data_dir: str,
    forgiven: Collection[int | None] = TRANSIENT_STATUSES,
) -> DataFrame:
    """Preview each collection's dead-invite flag with and without ignoring ``forgiven`` statuses.

    Flags are never cleared, so comparing the two shows how many invites an outage would invalidate.
    """
    tables = open_tables(spark, data_dir)
    validated = materialize(
        _screened_invites(tables).select("nft_symbol", "status", "reason")
    )
    lenient = flag_dead_invites(
        tables.read(NFTS), validated, forgiven, "lenient_invalid"
    )
    return flag_dead_invites(lenient, validated).select(
        "nft_id", "nft_symbol", "discord_invalid", "lenient_invalid"
    )


def ignored_catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff stored catalogue text against the latest feed values, as loads never overwrite it."""
    tables = open_tables(spark, data_dir)
    records = filter_valid(feeds.read_catalogue(tables.read(RESPONSES)))
    return _diff_fields(
        tables.read(NFTS), "nft_id", records, RECORD_ORDER, _CATALOGUE_FIELDS
    )


def ignored_account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff stored account fields against the owner's latest lookup, as loads never update them.

    A changed ``guild_id`` or ``remote_id`` means that the URL now points to another account, whose
    audience metrics are being recorded under the old one.
    """
    tables = open_tables(spark, data_dir)
    readers = {
        DISCORD: feeds.read_discord_invites,
        TWITTER: feeds.read_twitter_profiles,
    }

    def diff_accounts(network: Network) -> DataFrame:
        lookups = filter_valid(readers[network](tables.read(RESPONSES)))
        accounts = tables.read(network.accounts)
        fields = _ACCOUNT_FIELDS[network]
        return _diff_fields(
            accounts, network.account_id, lookups, RESPONSE_ORDER, fields
        )

    return union_networks(diff_accounts)


def _diff_fields(
    stored: DataFrame,
    id_column: str,
    fetched: DataFrame,
    order: Sequence[str],
    fields: list[str],
) -> DataFrame:
    """Return stored fields that differ from the latest non-null value fetched for their symbol."""
    string_casts = {field: F.col(field).cast("string") for field in fields}
    feed_values = (
        fetched.withColumns(string_casts)
        .unpivot(["nft_symbol", *order], fields, "field", "feed_value")
        .filter("nft_symbol IS NOT NULL AND feed_value IS NOT NULL")
    )
    stored_values = stored.withColumns(string_casts).unpivot(
        [id_column, "nft_symbol"], fields, "field", "stored_value"
    )
    join_key = ["nft_symbol", "field"]
    return (
        lookup_join(
            stored_values, last_per_key(feed_values, join_key, order), join_key, "inner"
        )
        .filter("stored_value != feed_value")
        .select(id_column, "nft_symbol", "field", "stored_value", "feed_value", "seq")
    )


def _screened_invites(tables: Tables) -> DataFrame:
    invites = feeds.read_discord_invites(tables.read(RESPONSES))
    return validate_invites(invites, tables.read(NFTS), tables.read(DISCORD.accounts))
