"""Deduplicate social accounts. Duplicate accounts cause loads to reject lookups."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintlake.networks import DISCORD, NETWORKS, TWITTER, Network, union_networks
from mintlake.operators.components import connected_components
from mintlake.operators.joins import anti_join, semi_join, lookup_join, union_all
from mintlake.plans.ledger import record_highest_id, read_existing_ids
from mintlake.schemas import Table
from mintlake.scratch import materialize
from mintlake.session import run_in_parallel
from mintlake.sources.layout import collect_partition_days
from mintlake.sources.tables import Warehouse, open_warehouse
from mintlake.sources.writes import append, replace, overwrite_day_partitions

# Accounts are duplicates if they match on any of these columns. Collections that share a Discord
# guild each have their own account.
DEDUP_KEYS = {DISCORD: ("nft_symbol",), TWITTER: ("nft_symbol", "remote_id")}

# Archive of the removed accounts, each with the id of the account that replaces it.
MERGED_ACCOUNTS = {
    network: Table(
        f"{network.name}_merged", {**network.accounts.types, "kept_id": "bigint"}
    )
    for network in NETWORKS
}


def merge_duplicate_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each group of transitive duplicates into its lowest id, remapping links and snapshots.

    Links are then deduplicated, all snapshots are retained, and orphaned ids are left unchanged.
    All six tables are published atomically. Returns every account that existed before the merge,
    with its ``kept_id`` and its post-merge ``links`` and ``snapshots`` counts.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    summaries = run_in_parallel(
        spark,
        *(
            partial(_merge_duplicate_accounts, warehouse, network)
            for network in NETWORKS
        ),
    )
    warehouse.publish()
    return union_networks(dict(zip(NETWORKS, summaries)).get)


def find_duplicates(accounts: DataFrame, network: Network) -> DataFrame:
    """Return the id of each duplicate account to remove, with the ``kept_id`` that replaces it.

    Each account gets an edge only to the lowest id with the same value, avoiding an all-pairs join.
    """
    key = network.account_id

    def build_edges(column: str) -> DataFrame:
        groups = accounts.groupBy(column).agg(
            F.min(key).alias("kept_id"), F.max(key).alias("last")
        )
        matched = lookup_join(
            accounts, groups.filter("kept_id < last"), column, "inner"
        )
        return matched.filter(f"{key} != kept_id").select(key, "kept_id")

    edges = union_all(map(build_edges, DEDUP_KEYS[network]))
    if len(DEDUP_KEYS[network]) == 1:
        return edges
    components = connected_components(edges.toDF("a", "b")).filter("node != component")
    return components.selectExpr(f"node AS {key}", "component AS kept_id")


def _merge_duplicate_accounts(warehouse: Warehouse, network: Network) -> DataFrame:
    key = network.account_id
    accounts = warehouse.read(network.accounts.written)
    duplicates = materialize(find_duplicates(accounts, network))
    existing_ids = read_existing_ids(warehouse, key)

    def remap_ids(df: DataFrame) -> DataFrame:
        return (
            lookup_join(df, duplicates, key)
            .withColumn(key, F.coalesce("kept_id", key))
            .drop("kept_id")
        )

    def remap_snapshots(stats: Table) -> None:
        days = collect_partition_days(
            semi_join(warehouse.read(stats), duplicates, key), stats
        )
        overwrite_day_partitions(
            warehouse, stats, remap_ids(warehouse.read_days(stats.written, days)), days
        )

    run_in_parallel(
        warehouse.spark,
        partial(remap_snapshots, network.stats),
        partial(
            replace,
            warehouse,
            network.links,
            remap_ids(warehouse.read(network.links)).distinct(),
        ),
        partial(
            replace, warehouse, network.accounts, anti_join(accounts, duplicates, key)
        ),
        partial(
            append, warehouse, MERGED_ACCOUNTS[network], accounts.join(duplicates, key)
        ),
        # Record the high-water mark so the ids of removed accounts are never reused.
        partial(record_highest_id, warehouse, key, *existing_ids),
    )
    links, snapshots = (
        warehouse.read(table).select(key) for table in (network.links, network.stats)
    )
    counts = (
        union_all([links.withColumn("is_link", F.lit(True)), snapshots])
        .groupBy(key)
        .agg(
            F.count("is_link").alias("links"),
            F.expr("count_if(is_link IS NULL) AS snapshots"),
        )
    )
    return lookup_join(lookup_join(accounts, duplicates, key), counts, key).selectExpr(
        key,
        "nft_symbol",
        f"coalesce(kept_id, {key}) AS kept_id",
        *(f"coalesce({name}, 0) AS {name}" for name in ("links", "snapshots")),
    )
