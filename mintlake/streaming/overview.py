"""The overview report, updated incrementally from the snapshot streams without rescanning history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mintlake.networks import NETWORKS
from mintlake.operators.joins import semi_join, union_all
from mintlake.operators.picking import last_per_key
from mintlake.plans.reports import (
    HISTORY_KEYS,
    OVERVIEW,
    REPORTED_METRICS,
    STORED_OVERVIEW,
    build_overview,
)
from mintlake.schemas import NFT_MARKET, NFTS, Table
from mintlake.scratch import materialize
from mintlake.session import run_in_parallel
from mintlake.sources.tables import Warehouse, open_warehouse
from mintlake.sources.writes import read_matching_partitions, upsert_by_key
from mintlake.streaming.batches import start_landing_stream
from mintlake.streaming.replay import REPLAY_BATCHES, replay

# State tables: the latest snapshot per key for each history table. Only snapshots produced by a
# load have a ``run_id``.
LATEST_SNAPSHOT_TABLES = {
    history: Table(
        f"newest_{history.name}",
        {
            c: history.types[c]
            for c in (key, *REPORTED_METRICS[history], "created_at", "seq")
        }
        | {"run_id": "bigint"},
        sharded_by=key,
    )
    for history, key in HISTORY_KEYS.items()
}


def start_overview(
    warehouse: Warehouse, landing_dir: str, every: str | None = None
) -> StreamingQuery:
    """Refresh the report whenever market, Discord or Twitter snapshots land, in any order."""
    return start_landing_stream(
        warehouse,
        OVERVIEW.name,
        landing_dir,
        LATEST_SNAPSHOT_TABLES,
        update_overview,
        every,
    )


def stream_overview(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the three snapshot histories through the stream and return the final report."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    order_columns = dict.fromkeys(HISTORY_KEYS, "seq")
    replay(
        spark,
        data_dir,
        warehouse.path,
        order_columns,
        partial(start_overview, warehouse),
        batches,
    )
    return warehouse.reopen().read(OVERVIEW)


def update_overview(
    warehouse: Warehouse,
    added: Mapping[Table, DataFrame],
    touched: Sequence[DataFrame] = (),
) -> None:
    """Merge the snapshots in ``added`` into the state and recompute the affected collections.

    Collections whose ``nft_symbol`` appears in a ``touched`` DataFrame are also recomputed. Only
    the affected shards of the report and state tables are rewritten.
    """
    history_tables = [history for history in LATEST_SNAPSHOT_TABLES if history in added]
    update_tasks = (
        partial(_update_latest_snapshots, warehouse, history, added[history])
        for history in history_tables
    )
    latest_snapshots = dict(
        zip(history_tables, run_in_parallel(warehouse.spark, *update_tasks))
    )

    touched = [
        *touched,
        *([latest_snapshots[NFT_MARKET]] if NFT_MARKET in latest_snapshots else []),
    ]
    touched += [
        semi_join(
            warehouse.read(network.links),
            latest_snapshots[network.stats],
            network.account_id,
        )
        for network in NETWORKS
        if network.stats in latest_snapshots
    ]
    if not touched:
        return
    affected_symbols = materialize(
        union_all(df.select("nft_symbol") for df in touched).distinct()
    )

    def read_affected_rows(table: Table) -> DataFrame:
        return warehouse.read(table).join(affected_symbols, "nft_symbol", "left_semi")

    social_dfs = {
        net: (
            read_affected_rows(net.links),
            warehouse.read(LATEST_SNAPSHOT_TABLES[net.stats]),
        )
        for net in NETWORKS
    }
    overview_df = build_overview(
        read_affected_rows(NFTS),
        read_affected_rows(LATEST_SNAPSHOT_TABLES[NFT_MARKET]),
        social_dfs,
    )
    upsert_by_key(
        warehouse, STORED_OVERVIEW, "nft_symbol", overview_df, gone=affected_symbols
    )


def _update_latest_snapshots(
    warehouse: Warehouse, history: Table, snapshots: DataFrame
) -> DataFrame:
    """Upsert the state table for ``history`` and return its rows for the keys in ``snapshots``."""
    state_table = LATEST_SNAPSHOT_TABLES[history]
    key = HISTORY_KEYS[history]
    incoming_df = state_table.conform(snapshots).filter(f"{key} IS NOT NULL")
    order_columns = [F.isnull("created_at"), "created_at", "run_id", "seq"]
    candidates = semi_join(
        read_matching_partitions(warehouse, state_table, incoming_df), incoming_df, key
    ).union(incoming_df)
    return upsert_by_key(
        warehouse, state_table, key, last_per_key(candidates, [key], order_columns)
    )
