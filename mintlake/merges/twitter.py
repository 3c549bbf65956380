"""Merge Twitter profile lookups into accounts, links and follower snapshots.

Each profile is stored once, under the first collection to look it up. Snapshots are resolved
through the link table, so a collection that shares a profile gets none until it has been linked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintlake.merges.screening import (
    mark_rejected,
    reject_unknown_collections,
    filter_rejected,
    filter_valid,
)
from mintlake.merges.social import SocialMerge
from mintlake.operators.joins import flag_matching_keys, lookup_join
from mintlake.operators.matching import greedy_match
from mintlake.operators.numbering import ExistingIds, assign_ids
from mintlake.schemas import TWITTER_STATS
from mintlake.scratch import materialize
from mintlake.sources.responses import RESPONSE_ORDER


def merge_twitter(
    profiles: DataFrame,
    collections: DataFrame,
    accounts: DataFrame,
    links: DataFrame,
    other_ids: ExistingIds = (),
) -> SocialMerge:
    """Compute the changes from ``read_twitter_profiles`` rows, as if applied sequentially.

    New ids are also greater than those in ``links`` and ``other_ids``, so a new account never
    inherits orphaned rows.
    """
    validated = validate_profiles(profiles, collections, accounts)
    validated = materialize(
        lookup_join(validated, _summarize_stored_links(links, accounts), "nft_symbol")
    )
    new_accounts = create_twitter_accounts(validated, [accounts, links, *other_ids])
    resolved = _resolve_account_id(validated, new_accounts)
    snapshots = filter_valid(resolved).withColumnRenamed("fetched_at", "created_at")
    snapshots = snapshots.select(*TWITTER_STATS.columns, "run_id", "nft_symbol")
    return SocialMerge(new_accounts, snapshots, filter_rejected(resolved))


def validate_profiles(
    profiles: DataFrame, collections: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Reject unknown collections, and flag symbols and remote ids already in ``accounts``."""
    validated = reject_unknown_collections(profiles, collections)
    validated = flag_matching_keys(validated, accounts, "nft_symbol", "symbol_taken")
    return flag_matching_keys(validated, accounts, "remote_id", "id_taken")


def create_twitter_accounts(
    validated: DataFrame, existing_ids: ExistingIds
) -> DataFrame:
    """Create an account for each lookup whose symbol and remote id are both unused on arrival."""
    candidates = filter_valid(validated).filter("NOT symbol_taken AND NOT id_taken")
    matched = greedy_match(candidates, "nft_symbol", "remote_id", RESPONSE_ORDER)
    return assign_ids(matched, "twitter_id", RESPONSE_ORDER, existing_ids)


def _summarize_stored_links(links: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each symbol's link count, including duplicates, and lowest linked id that exists."""
    existing = accounts.selectExpr("twitter_id", "twitter_id AS linked_id")
    return (
        links.join(existing, "twitter_id", "left")
        .groupBy("nft_symbol")
        .agg(F.count("*").alias("stored_links"), F.min("linked_id").alias("linked_id"))
    )


def _resolve_account_id(validated: DataFrame, new_accounts: DataFrame) -> DataFrame:
    """Add ``twitter_id`` from the collection's single link as of each lookup's arrival."""
    arrival = F.struct(*RESPONSE_ORDER)
    new_links = new_accounts.select(
        "nft_symbol", F.col("twitter_id").alias("new_id"), arrival.alias("since")
    )
    new_id = F.when(arrival >= F.col("since"), F.col("new_id"))
    link_count = F.coalesce("stored_links", F.lit(0)) + new_id.isNotNull().cast("int")
    resolved = lookup_join(validated, new_links, "nft_symbol").withColumn(
        "twitter_id", F.coalesce(new_id, "linked_id")
    )
    reason = (
        F.when(link_count == 0, "no_link")
        .when(link_count > 1, "several_links")
        .when(F.col("twitter_id").isNull(), "unknown_account")
    )
    return mark_rejected(resolved, reason)
