"""Two narrow auxiliary tables that let activity loads avoid shuffling or rewriting stored sales.

``sale_signatures`` indexes the stored sales. It is bucketed by signature, so joins shuffle only the
incoming batch, whatever its size. ``sale_sightings`` logs when stored sales were refetched. Those
sales span all day partitions, so setting ``updated_at`` in place would rewrite the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mintlake.functions.sales import filter_sales
from mintlake.merges.activity import get_last_seen, with_last_seen
from mintlake.operators.joins import lookup_join, union_all
from mintlake.schemas import (
    NFT_ACTIVITY,
    SALE_SIGHTINGS,
    SALE_SIGNATURES,
    STORED_TABLES,
    Table,
)
from mintlake.session import run_in_parallel, shuffle_partitions
from mintlake.sources.buckets import reading_buckets
from mintlake.sources.layout import (
    Days,
    day_of,
    collect_partition_days,
    prune_folders,
    partition_of,
    read_folders,
    write_without_shuffle,
)
from mintlake.sources.tables import Export, Warehouse
from mintlake.sources.writes import (
    append,
    copy_in,
    new_write_path,
    replace,
    list_written_folders,
)

# A day partition with more sales than this is split across multiple write tasks.
_SALES_PER_TASK = 250_000


def read_current(
    tables: Export | Warehouse, table: Table, days: Days | None = None
) -> DataFrame:
    """Read a table, optionally limited to ``days``, merging last-seen times into activity rows."""
    df = tables.read(table) if days is None else tables.read_days(table, days)
    if table is NFT_ACTIVITY and tables.holds(SALE_SIGHTINGS):
        return with_last_seen(df, tables.read(SALE_SIGHTINGS))
    return df


def index_signatures(warehouse: Warehouse) -> None:
    """Build the bucketed signature index from the stored sales if it does not exist."""
    if not warehouse.holds(SALE_SIGNATURES):
        sales = filter_sales(warehouse.read(NFT_ACTIVITY)).filter(
            "signature IS NOT NULL"
        )
        replace(warehouse, SALE_SIGNATURES, sales, like=NFT_ACTIVITY)


def open_signatures(warehouse: Warehouse) -> AbstractContextManager[DataFrame]:
    """Open the bucketed signature index for joins that execute inside the ``with`` block."""
    return reading_buckets(
        warehouse.spark, SALE_SIGNATURES, warehouse.folders(SALE_SIGNATURES)
    )


def store_sales(
    warehouse: Warehouse, new_sales: DataFrame, refetched_sales: DataFrame
) -> None:
    """Append new sales, their signatures, and the sightings of refetched sales."""
    sightings = refetched_sales.selectExpr(
        "*", f"{_next_load_number(warehouse)}L AS load_number"
    )
    writes = [(NFT_ACTIVITY, new_sales), (SALE_SIGHTINGS, sightings)]
    if warehouse.holds(SALE_SIGNATURES):
        writes.append((SALE_SIGNATURES, new_sales))
    run_in_parallel(
        warehouse.spark, *(partial(append, warehouse, *args) for args in writes)
    )


def partition_sales_by_day(warehouse: Warehouse) -> None:
    """Partition an exported activity table by day, applying the sightings in the same pass."""
    if None in map(partition_of, folders := warehouse.folders(NFT_ACTIVITY)):
        warehouse.swap(NFT_ACTIVITY, folders, write_with_sightings(warehouse, folders))
        warehouse.drop(SALE_SIGHTINGS)


def copy_tables_in(warehouse: Warehouse) -> None:
    """Copy the nine tables from the seed into the warehouse, with one pass over exported sales."""

    def copy_sales() -> None:
        partition_sales_by_day(warehouse)
        copy_in(warehouse, NFT_ACTIVITY)

    other_tables = (table for table in STORED_TABLES if table is not NFT_ACTIVITY)
    run_in_parallel(
        warehouse.spark, copy_sales, partial(copy_in, warehouse, *other_tables)
    )


def compact_sightings(warehouse: Warehouse) -> None:
    """Merge the latest sightings into the affected day partitions of the activity table."""
    if warehouse.holds(SALE_SIGHTINGS):
        days = collect_partition_days(warehouse.read(SALE_SIGHTINGS), NFT_ACTIVITY)
        old_folders = prune_folders(warehouse.folders(NFT_ACTIVITY), days)
        warehouse.swap(
            NFT_ACTIVITY, old_folders, write_with_sightings(warehouse, old_folders)
        )
        warehouse.drop(SALE_SIGHTINGS)


def write_with_sightings(warehouse: Warehouse, folders: Sequence[str]) -> list[str]:
    """Rewrite sales folders with their latest sightings and return the staged day folders."""
    if not folders:
        return []
    sales = read_folders(warehouse.spark, NFT_ACTIVITY, folders)
    path = new_write_path(warehouse, NFT_ACTIVITY)
    write_without_shuffle(
        apply_sightings_by_day(sales, warehouse.read(SALE_SIGHTINGS)),
        NFT_ACTIVITY,
        path,
    )
    return list_written_folders(warehouse, NFT_ACTIVITY, path)


def apply_sightings_by_day(
    sales: DataFrame, sightings: DataFrame, sales_per_task: int = _SALES_PER_TASK
) -> DataFrame:
    """Return the rows of ``with_last_seen`` plus ``day``, clustered into a few tasks per day.

    A join would shuffle the wide rows by id, and the write would shuffle them again by day. Here
    only the ids are joined, and sightings are applied in the one shuffle the write already needs.
    """
    sales = sales.withColumn("day", day_of(NFT_ACTIVITY))
    updates = sales.select("activity_id", "day").join(
        get_last_seen(sightings), "activity_id"
    )
    # Safe to broadcast: there is only one row per calendar day.
    salt_counts = F.broadcast(
        sales.groupBy("day").agg(F.ceil(F.count("*") / sales_per_task).alias("n"))
    )
    combined = union_all([sales.withColumn("is_sale", F.lit(True)), updates])
    salted = lookup_join(combined, salt_counts, "day", nulls_match=True).withColumn(
        "slice", F.expr("pmod(xxhash64(activity_id), n)")
    )
    num_tasks = sales.count() // sales_per_task
    repartition_args = (
        [num_tasks] if num_tasks > shuffle_partitions(sales.sparkSession) else []
    )
    last_seen = F.max("seen").over(Window.partitionBy("day", "slice", "activity_id"))
    return (
        salted.repartition(*repartition_args, "day", "slice")
        .withColumn("updated_at", F.coalesce(last_seen, "updated_at"))
        .filter("is_sale")
        .select(sales.columns)
    )


def _next_load_number(warehouse: Warehouse) -> int:
    """Return the highest stored load number plus one, as a seed may have a longer load history."""
    if not warehouse.holds(SALE_SIGHTINGS):
        return 1
    return (
        warehouse.read(SALE_SIGHTINGS).agg(F.max("load_number")).first()[0] or 0
    ) + 1
