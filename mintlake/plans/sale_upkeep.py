"""Online compaction of the two auxiliary sale tables. The sales data is logically unchanged.

Each step has a slow write phase, which stages new folders, and a fast commit phase, which swaps
them into the latest manifest. Anything a concurrent load has rewritten is left for the next run.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from mintlake.files import Folder
from mintlake.operators.joins import union_all
from mintlake.plans.compaction import MergedDay
from mintlake.plans.sale_tables import write_with_sightings
from mintlake.schemas import NFT_ACTIVITY, SALE_SIGHTINGS, SALE_SIGNATURES
from mintlake.sources.layout import (
    Days,
    day_of,
    collect_partition_days,
    prune_folders,
    hash_partition_count,
    day_isin,
    partition_of,
    read_folders,
)
from mintlake.sources.tables import Warehouse, open_published, retry_on_conflict
from mintlake.sources.writes import estimate_partition_count, replace, write_staged


class CompactedSightings(NamedTuple):
    """The activity partitions (``days``) rewritten with the sightings from ``folders``.

    Any ``export`` that the table still referenced spans all days and must be swapped as a whole.
    """

    folders: list[str]
    days: dict[date | None, MergedDay]
    export: MergedDay


class CompactedSignatures(NamedTuple):
    """A ``new`` folder with exactly the rows of the ``old`` folders, and its bucket count."""

    old: list[str]
    new: list[str]
    buckets: int


def compact_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """Merge sightings into the sales and compact the signatures without blocking loads.

    Afterwards, readers of ``updated_at`` join only recent sightings, and loads open few files per
    bucket. The signature bucket count grows as needed. Readers see the same sales throughout, even
    after an interruption. Returns the remaining row and folder counts of both tables.
    """
    warehouse = open_published(spark, out_dir)
    if compacted_sightings := write_compacted_days(warehouse):
        publish_compacted_days(warehouse, compacted_sightings)
    if compacted_signatures := write_compacted_signatures(warehouse):
        publish_compacted_signatures(warehouse, compacted_signatures)
    return union_all(
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"{len(warehouse.folders(table))} AS folders",
        )
        for table in (SALE_SIGHTINGS, SALE_SIGNATURES)
    )


def write_compacted_days(warehouse: Warehouse) -> CompactedSightings | None:
    """Rewrite the day partitions that have sightings, refreshing ``updated_at``.

    Sales still in an export are partitioned by day in the same pass.
    """
    if not (
        days := collect_partition_days(warehouse.read(SALE_SIGHTINGS), NFT_ACTIVITY)
    ):
        return None
    affected_folders = prune_folders(warehouse.folders(NFT_ACTIVITY), days)
    old = [folder for folder in affected_folders if partition_of(folder)]
    exported = [folder for folder in affected_folders if not partition_of(folder)]
    new = write_with_sightings(warehouse, old)
    return CompactedSightings(
        warehouse.folders(SALE_SIGHTINGS),
        {
            d: MergedDay(NFT_ACTIVITY, prune_folders(old, [d]), prune_folders(new, [d]))
            for d in days
        },
        MergedDay(NFT_ACTIVITY, exported, write_with_sightings(warehouse, exported)),
    )


def publish_compacted_days(warehouse: Warehouse, compacted: CompactedSightings) -> int:
    """Swap in conflict-free partitions, drop their sightings, and return the number swapped."""

    def publish() -> int:
        live_folders = warehouse.all_folders()
        if not live_folders.issuperset(compacted.export.old):
            return 0
        unchanged_days = [
            day
            for day, merged in compacted.days.items()
            if live_folders.issuperset(merged.old)
        ]
        if unchanged_days or compacted.export.old:
            warehouse.swap(*compacted.export)
            for day in unchanged_days:
                warehouse.swap(*compacted.days[day])
            applied_folders = [
                folder for folder in compacted.folders if folder in live_folders
            ]
            _drop_sightings(
                warehouse, applied_folders, compacted.days.keys() - unchanged_days
            )
            warehouse.publish()
        return len(unchanged_days)

    warehouse.refresh()
    return retry_on_conflict(warehouse, publish)


def write_compacted_signatures(warehouse: Warehouse) -> CompactedSignatures | None:
    """Compact similarly sized folders, or all folders if the table needs more buckets.

    The latest folder is excluded because the next load may rewrite it.
    """
    if not (
        current_buckets := hash_partition_count(
            folders := warehouse.folders(SALE_SIGNATURES)
        )
    ):
        return None
    old = folders[:-1]
    num_buckets = max(current_buckets, estimate_partition_count(warehouse, folders))
    if (
        num_buckets == current_buckets
        and len(old := _select_similar_size_folders(warehouse.spark, old)) < 2
    ):
        return None
    return CompactedSignatures(
        old, _rebucket_signatures(warehouse, old, num_buckets), num_buckets
    )


def publish_compacted_signatures(
    warehouse: Warehouse, compacted: CompactedSignatures
) -> bool:
    """Swap in the compacted folders unless another job replaced any input. Return True on success.

    All folders must have the same bucket count, so those from recent loads are rebucketed to match.
    """
    old, new, num_buckets = compacted

    def publish() -> bool:
        live_folders = warehouse.folders(SALE_SIGNATURES)
        if not live_folders or not set(old).issubset(live_folders):
            return False
        warehouse.swap(SALE_SIGNATURES, old, new)
        if mismatched := [
            f
            for f in live_folders
            if f not in old and hash_partition_count([f]) != num_buckets
        ]:
            warehouse.swap(
                SALE_SIGNATURES,
                mismatched,
                _rebucket_signatures(warehouse, mismatched, num_buckets),
            )
        warehouse.publish()
        return True

    warehouse.refresh()
    return retry_on_conflict(warehouse, publish)


def _drop_sightings(
    warehouse: Warehouse, applied_folders: Sequence[str], skipped_days: Days
) -> None:
    """Drop the sightings in ``applied_folders``, except those for ``skipped_days``.

    A later folder may duplicate some of them if a load rewrote it to append rows. That is harmless
    while the manifest stays in load order, so retained older rows must never be listed last alone.
    """
    later_folders = [
        folder
        for folder in warehouse.folders(SALE_SIGHTINGS)
        if folder not in applied_folders
    ]
    if skipped_days:
        older = read_folders(warehouse.spark, SALE_SIGHTINGS, applied_folders)
        older = (
            older.withColumn("day", day_of(NFT_ACTIVITY))
            .filter(day_isin(skipped_days))
            .drop("day")
        )
        newer = read_folders(warehouse.spark, SALE_SIGHTINGS, later_folders)
        replace(warehouse, SALE_SIGHTINGS, older.union(newer).hint("rebalance"))
    elif later_folders:
        warehouse.swap(SALE_SIGHTINGS, applied_folders, ())
    else:
        warehouse.drop(SALE_SIGHTINGS)


def _select_similar_size_folders(
    spark: SparkSession, folders: Sequence[str]
) -> list[str]:
    """Select folders for size-tiered compaction.

    The largest folder is excluded while it is over twice the size of the rest combined. Each merge
    then grows a row's folder by at least 50%, so the folder count and write amplification are
    logarithmic in the table size.
    """
    by_size = sorted((Folder(spark, folder).size(), folder) for folder in folders)
    while by_size and by_size[-1][0] > 2 * sum(size for size, _ in by_size[:-1]):
        by_size.pop()
    return [folder for _, folder in by_size]


def _rebucket_signatures(
    warehouse: Warehouse, folders: Sequence[str], num_buckets: int
) -> list[str]:
    signatures = read_folders(warehouse.spark, SALE_SIGNATURES, folders)
    return (
        write_staged(warehouse, SALE_SIGNATURES, signatures, num_buckets)
        if folders
        else []
    )
