"""Upsert fetched sales into the activity table, deduplicating by signature.

Every run re-reads old events, so most fetched sales are duplicates. The first payload for each
signature is kept, and duplicates only update ``updated_at``. There is no cutoff for late events.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintlake.functions.sales import SALE_EVENT_TYPE, filter_sales
from mintlake.merges.screening import (
    mark_rejected,
    reject_unknown_collections,
    filter_rejected,
    filter_valid,
)
from mintlake.operators.joins import anti_join, semi_join, bloom_prefilter, union_all
from mintlake.operators.numbering import ExistingIds, assign_ids
from mintlake.operators.picking import first_per_key
from mintlake.scratch import materialize
from mintlake.sources.responses import RECORD_ORDER

_SALE_KEY = ["signature", "nft_symbol"]
# Batches with up to this many signatures also get an IN filter to enable bucket pruning.
_SMALL_BATCH_SIGNATURES = 1_000


class ActivityMerge(NamedTuple):
    """The change set for the activity table, which is much smaller than the table itself.

    ``seen_again`` holds the stored sales that were fetched again, with their new ``updated_at``.
    ``sales`` holds all fetched sales with a signature and a known collection.
    """

    added: DataFrame
    seen_again: DataFrame
    rejects: DataFrame
    sales: DataFrame


def merge_activity(
    stored: DataFrame,
    events: DataFrame,
    collections: DataFrame,
    existing_ids: ExistingIds,
) -> ActivityMerge:
    """Compute the changes from ``read_activity`` rows, as if applied in arrival order.

    ``stored`` holds the signature, symbol, id and blocktime of the stored sales, and is scanned
    once, eagerly. New ids are greater than all ``existing_ids``.
    """
    validated = _validate_events(events, collections)
    sales = filter_valid(validated)
    matched = materialize(find_stored_sales(stored, sales))
    candidates = first_per_key(
        anti_join(sales, matched, "signature"),
        _SALE_KEY,
        RECORD_ORDER,
        F.when(F.count("*") > 1, _last_seen()).alias("updated_at"),
    )
    new_sales = first_per_key(candidates, ["signature"], RECORD_ORDER)
    added = assign_ids(new_sales, "activity_id", RECORD_ORDER, existing_ids)
    return ActivityMerge(
        added=added.withColumnRenamed("fetched_at", "created_at"),
        seen_again=matched.filter("nft_symbol = seen_under").drop("seen_under"),
        rejects=_collect_rejects(validated, matched, added),
        sales=sales,
    )


def find_stored_sales(stored: DataFrame, sales: DataFrame) -> DataFrame:
    """Return stored rows matching a fetched signature, once per fetched symbol (``seen_under``).

    If ``stored`` is bucketed by signature, only the fetched side is shuffled, regardless of size.
    That side is pre-aggregated so that frequently fetched signatures do not skew the join.
    """
    last_seen = sales.groupBy("signature", F.col("nft_symbol").alias("seen_under")).agg(
        _last_seen().alias("updated_at")
    )
    signatures = sales.select(F.hex("signature")).take(_SMALL_BATCH_SIGNATURES + 1)
    if len(signatures) <= _SMALL_BATCH_SIGNATURES:
        in_list = ", ".join(
            f"string(X'{signature}')" for (signature,) in set(signatures)
        )
        stored = stored.filter(f"signature IN ({in_list})" if signatures else "false")
    return stored.join(last_seen, "signature")


def get_last_seen(updates: DataFrame) -> DataFrame:
    """Return each ``activity_id``'s ``updated_at`` from its highest ``load_number`` as ``seen``."""
    return updates.groupBy("activity_id").agg(
        F.max_by("updated_at", "load_number").alias("seen")
    )


def with_last_seen(activity: DataFrame, updates: DataFrame) -> DataFrame:
    """Set ``updated_at`` from each sale's update with the highest ``load_number``, if any."""
    # Grouping tells Spark the ids are unique, so it can eliminate the join if the column is unused.
    joined = activity.join(get_last_seen(updates), "activity_id", "left")
    return joined.withColumn("updated_at", F.coalesce("seen", "updated_at")).drop(
        "seen"
    )


def find_activity_rejects(
    activity: DataFrame, events: DataFrame, collections: DataFrame
) -> DataFrame:
    """Return the rows :func:`merge_activity` would reject, without running the full merge."""
    validated = _validate_events(
        events.select(*RECORD_ORDER, *_SALE_KEY, "type", "reason"), collections
    )
    sales = filter_valid(validated)
    stored = bloom_prefilter(
        filter_sales(activity).select(_SALE_KEY), sales, "signature"
    )
    matched = materialize(semi_join(stored, sales, "signature"))
    new_sales = first_per_key(
        anti_join(sales, matched, "signature"), ["signature"], RECORD_ORDER
    )
    return _collect_rejects(validated, matched, new_sales)


def _validate_events(events: DataFrame, collections: DataFrame) -> DataFrame:
    """Keep sales and failed responses, and apply the checks that do not depend on other sales."""
    relevant = events.filter(
        (F.col("type") == SALE_EVENT_TYPE) | F.col("reason").isNotNull()
    )
    checked = mark_rejected(
        relevant, F.when(F.col("signature").isNull(), "no_signature")
    )
    return materialize(reject_unknown_collections(checked, collections))


def _last_seen() -> Column:
    return F.max_by("fetched_at", F.struct(*RECORD_ORDER))


def _collect_rejects(validated: DataFrame, *accepted_dfs: DataFrame) -> DataFrame:
    """Return invalid rows and sales whose signature belongs to another collection."""
    accepted_keys = union_all(df.select(_SALE_KEY) for df in accepted_dfs)
    conflicts = anti_join(filter_valid(validated), accepted_keys, _SALE_KEY)
    return union_all(
        [
            filter_rejected(validated),
            conflicts.withColumn("reason", F.lit("signature_clash")),
        ]
    )
