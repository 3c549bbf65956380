"""Merge Discord invite lookups into accounts, links, audience snapshots and dead-invite flags.

An account is a guild scoped to one collection, so collections that share a guild each get one.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintlake.merges.screening import (
    mark_rejected,
    reject_unknown_collections,
    filter_rejected,
    filter_valid,
)
from mintlake.merges.social import SocialMerge
from mintlake.operators.joins import flag_matching_keys, lookup_join
from mintlake.operators.numbering import ExistingIds, assign_ids
from mintlake.operators.picking import first_per_key
from mintlake.schemas import DISCORD_STATS
from mintlake.scratch import materialize
from mintlake.sources.responses import RESPONSE_ORDER

# Failures that do not imply an invalid invite: no response, rate limiting or a server error.
TRANSIENT_STATUSES = (None, 429, *range(500, 600))


def merge_discord(
    invites: DataFrame,
    collections: DataFrame,
    accounts: DataFrame,
    other_ids: ExistingIds = (),
) -> SocialMerge:
    """Compute the changes from ``read_discord_invites`` rows.

    New ids are also greater than those in ``other_ids``, so a new account never inherits orphaned
    links or snapshots.
    """
    validated = materialize(validate_invites(invites, collections, accounts))
    new_accounts = create_discord_accounts(validated, [accounts, *other_ids])
    snapshots = (
        lookup_join(
            filter_valid(validated),
            new_accounts.select("nft_symbol", "discord_id"),
            "nft_symbol",
        )
        .withColumn("discord_id", F.coalesce("owned_id", "discord_id"))
        .withColumnRenamed("fetched_at", "created_at")
    )
    return SocialMerge(
        new_accounts,
        snapshots.select(*DISCORD_STATS.columns, "run_id"),
        filter_rejected(validated),
    )


def validate_invites(
    invites: DataFrame, collections: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Validate invite lookups and add the collection's stored account id as ``owned_id``.

    A lookup is rejected if its collection is missing, is unknown or has multiple accounts.
    """
    account_summary = accounts.groupBy("nft_symbol").agg(
        F.min("discord_id").alias("owned_id"), F.count("*").alias("owned")
    )
    resolved = lookup_join(
        reject_unknown_collections(invites, collections), account_summary, "nft_symbol"
    )
    return mark_rejected(resolved, F.when(F.col("owned") > 1, "several_accounts")).drop(
        "owned"
    )


def create_discord_accounts(
    validated: DataFrame, existing_ids: ExistingIds
) -> DataFrame:
    """Create an account for each collection without one, from its first successful lookup."""
    unmatched = filter_valid(validated).filter("owned_id IS NULL")
    first_lookups = first_per_key(unmatched, ["nft_symbol"], RESPONSE_ORDER)
    return assign_ids(first_lookups, "discord_id", RESPONSE_ORDER, existing_ids)


def dead_invites(
    validated: DataFrame, forgiven: Collection[int | None] = ()
) -> DataFrame:
    """Return rejected lookups, ignoring those whose HTTP status is in ``forgiven``."""
    return filter_rejected(validated).filter(~_has_status(forgiven))


def flag_dead_invites(
    nfts: DataFrame,
    validated: DataFrame,
    forgiven: Collection[int | None] = (),
    flag: str = "discord_invalid",
) -> DataFrame:
    """Set ``flag`` for each collection with a rejected lookup whose status is not in ``forgiven``.

    Other collections keep their stored flag, even if null. A successful lookup never clears it.
    """
    return (
        flag_matching_keys(
            nfts, dead_invites(validated, forgiven), "nft_symbol", "has_failed"
        )
        .withColumn(flag, F.col("has_failed") | F.col("discord_invalid"))
        .drop("has_failed")
    )


def _has_status(statuses: Collection[int | None]) -> Column:
    codes = ", ".join(str(int(code)) for code in statuses if code is not None)
    predicate = f"status IN ({codes})" if codes else "false"
    return F.expr(f"IF(status IS NULL, {None in statuses}, {predicate})")
