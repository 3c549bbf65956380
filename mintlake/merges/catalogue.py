"""Upsert catalogue records into the collections table with first-write-wins semantics.

The first record for a new symbol creates the collection. Later records apply only if both symbol
and name match, and only fill nulls. Null keys never match, so a record without a symbol always
creates a collection and a collection without a name is never updated.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintlake.merges.screening import mark_rejected, filter_rejected, filter_valid
from mintlake.operators.joins import (
    anti_join,
    flag_matching_keys,
    lookup_join,
    union_all,
)
from mintlake.operators.numbering import ExistingIds, assign_ids
from mintlake.operators.picking import first_per_key
from mintlake.schemas import NFTS
from mintlake.sources.responses import RECORD_ORDER

FILLABLE_COLUMNS = ("twitter", "discord", "mint_size", "mint_price", "mint_date")

_COLLECTION_KEY = ["nft_symbol", "name"]
_ARRIVAL_ORDER = f"struct({', '.join(RECORD_ORDER)})"


class CatalogueMerge(NamedTuple):
    """Stored collections (``is_filled`` if a null was filled), new collections and rejects."""

    stored: DataFrame
    added: DataFrame
    rejects: DataFrame

    def marked(self) -> DataFrame:
        """Return the full merged catalogue, with ``is_changed`` set on updated or inserted rows."""
        stored = self.stored.withColumnRenamed("is_filled", "is_changed")
        return stored.union(NFTS.conform(self.added).selectExpr("*", "true"))


def merge_catalogue(
    nfts: DataFrame, records: DataFrame, existing_ids: ExistingIds = ()
) -> CatalogueMerge:
    """Merge ``read_catalogue`` rows into ``nfts``, as if applied sequentially in arrival order.

    ``records`` is scanned several times, so consider materializing it first. If ``existing_ids``
    is provided, ``nfts`` may omit collections whose symbol does not appear in ``records``.
    """
    candidates = _coalesce_candidates(filter_valid(records))
    new_collections = assign_ids(
        _find_new_collections(candidates, nfts),
        "nft_id",
        RECORD_ORDER,
        existing_ids or [nfts],
    )

    updates = candidates.selectExpr(
        *_COLLECTION_KEY, *(f"{c} AS offered_{c}" for c in FILLABLE_COLUMNS)
    )
    is_filled = " OR ".join(
        f"{c} IS NULL AND offered_{c} IS NOT NULL" for c in FILLABLE_COLUMNS
    )
    filled = lookup_join(nfts, updates, _COLLECTION_KEY).withColumns(
        {
            "is_filled": F.expr(is_filled),
            **{c: F.coalesce(c, f"offered_{c}") for c in FILLABLE_COLUMNS},
        }
    )
    added = new_collections.selectExpr(
        "*", "fetched_at AS created_at", "false AS discord_invalid"
    )
    return CatalogueMerge(
        stored=filled.select(*NFTS.columns, "is_filled"),
        added=added,
        rejects=_collect_rejects(records, nfts, new_collections),
    )


def find_catalogue_rejects(nfts: DataFrame, records: DataFrame) -> DataFrame:
    """Return the rows :func:`merge_catalogue` would reject, without running the full merge."""
    return _collect_rejects(
        records,
        nfts,
        _find_new_collections(_coalesce_candidates(filter_valid(records)), nfts),
    )


def symbols_after_merge(nfts: DataFrame, records: DataFrame) -> DataFrame:
    """Return the symbols the merged catalogue will contain, possibly with duplicates.

    A valid record's symbol is either inserted or already present, so no merge is needed.
    ``known_from_run`` is the record's run id, or null for a stored symbol.
    """
    fetched = filter_valid(records).selectExpr("nft_symbol", "run_id AS known_from_run")
    return union_all([nfts.select("nft_symbol"), fetched])


def reject_unknown_marketplaces(
    records: DataFrame, nfts: DataFrame, marketplaces: DataFrame
) -> DataFrame:
    """Reject records that would create a collection minted on an unknown marketplace.

    Records whose symbol already exists on arrival create no collection, so they are exempt.
    """
    known_ids = marketplaces.selectExpr("marketplace_id AS mint_marketplace_id")
    checked = flag_matching_keys(
        records, known_ids, "mint_marketplace_id", "may_found"
    ).withColumn("may_found", F.expr("may_found OR mint_marketplace_id IS NULL"))
    eligible_by_symbol = filter_valid(checked).filter("may_found").groupBy("nft_symbol")
    checked = lookup_join(
        checked,
        eligible_by_symbol.agg(F.expr(f"min({_ARRIVAL_ORDER}) AS founded")),
        "nft_symbol",
    )
    is_valid = F.expr(
        f"may_found OR is_stored OR coalesce(founded < {_ARRIVAL_ORDER}, false)"
    )
    checked = flag_matching_keys(checked, nfts, "nft_symbol", "is_stored")
    return mark_rejected(checked, F.when(~is_valid, "unknown_marketplace")).select(
        records.columns
    )


def _coalesce_candidates(records: DataFrame) -> DataFrame:
    """Keep the first record per symbol and name, with each fillable column's first non-null."""
    null_key_id = F.expr(
        f"IF(nft_symbol IS NULL OR name IS NULL, {_ARRIVAL_ORDER}, NULL)"
    )
    first_values = (
        F.expr(
            f"min_by({c}, {_ARRIVAL_ORDER}) FILTER (WHERE {c} IS NOT NULL) AS first_{c}"
        )
        for c in FILLABLE_COLUMNS
    )
    deduplicated = first_per_key(
        records.withColumn("apart", null_key_id),
        [*_COLLECTION_KEY, "apart"],
        RECORD_ORDER,
        *first_values,
    )
    return deduplicated.drop("apart", *FILLABLE_COLUMNS).withColumnsRenamed(
        {f"first_{c}": c for c in FILLABLE_COLUMNS}
    )


def _find_new_collections(candidates: DataFrame, nfts: DataFrame) -> DataFrame:
    """Return the first candidate for each new symbol, and all candidates with a null symbol."""
    unmatched = anti_join(candidates, nfts, "nft_symbol").withColumn(
        "apart", F.expr(f"IF(nft_symbol IS NULL, {_ARRIVAL_ORDER}, NULL)")
    )
    return first_per_key(unmatched, ["nft_symbol", "apart"], RECORD_ORDER).drop("apart")


def _collect_rejects(
    records: DataFrame, nfts: DataFrame, new_collections: DataFrame
) -> DataFrame:
    """Return invalid rows and records that neither create nor match a collection."""
    collections = nfts.select(_COLLECTION_KEY).union(
        new_collections.select(_COLLECTION_KEY)
    )
    unmatched = anti_join(filter_valid(records), collections, _COLLECTION_KEY)
    mismatched = unmatched.join(new_collections, ["seq", "position"], "left_anti")
    return union_all(
        [
            filter_rejected(records),
            mismatched.withColumn("reason", F.lit("name_mismatch")),
        ]
    )
