"""Buying sprees, detected by sessionizing each wallet's purchases within a collection.

A late sale can extend a spree or merge two, however old they are, so every session is stored, even
one with too few sales to be a spree. A session is written to each day partition it spans. A batch
therefore reads only the partitions near its sales and rewrites only those their sessions span.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mintlake.functions.amounts import sum_amounts
from mintlake.functions.sales import filter_completed_sales
from mintlake.functions.times import block_timestamp, utc_day_starts
from mintlake.operators.intervals import merge_close_intervals
from mintlake.operators.joins import semi_join, lookup_join
from mintlake.schemas import NFT_ACTIVITY, TOTAL_TYPE, Table
from mintlake.scratch import materialize
from mintlake.session import run_in_parallel
from mintlake.sources.layout import collect_partition_days
from mintlake.sources.tables import Warehouse, open_warehouse
from mintlake.sources.writes import overwrite_day_partitions
from mintlake.streaming.batches import start_landing_stream
from mintlake.streaming.replay import REPLAY_BATCHES, replay

SPREE_GAP_SECONDS = 600
SPREE_MIN_SALES = 3

_SESSION_KEY_COLUMNS = ["buyer", "nft_symbol"]

SPREES = Table(
    "buying_sprees",
    {
        "buyer": "string",
        "nft_symbol": "string",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "sale_count": "bigint",
        "spent": TOTAL_TYPE,
    },
    dated_by="started_at",
)

BUYING_SESSIONS = Table(
    "buying_runs",
    {
        "buyer": "string",
        "nft_symbol": "string",
        "start": "bigint",
        "end": "bigint",
        "sale_count": "bigint",
        "spent": TOTAL_TYPE,
        "filed_at": "bigint",
    },
    dated_by="filed_at",
)


def start_buying_sprees(
    warehouse: Warehouse,
    landing_dir: str,
    gap_seconds: int = SPREE_GAP_SECONDS,
    min_sales: int = SPREE_MIN_SALES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the sprees of at least ``min_sales`` purchases at most ``gap_seconds`` apart."""
    handler = partial(update_sprees, gap_seconds=gap_seconds, min_sales=min_sales)
    return start_landing_stream(
        warehouse, SPREES.name, landing_dir, [NFT_ACTIVITY], handler, every
    )


def stream_buying_sprees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_seconds: int = SPREE_GAP_SECONDS,
    min_sales: int = SPREE_MIN_SALES,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the stored activity through the stream and return all sprees, including open ones."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    start_query = partial(
        start_buying_sprees, warehouse, gap_seconds=gap_seconds, min_sales=min_sales
    )
    replay(
        spark,
        data_dir,
        warehouse.path,
        {NFT_ACTIVITY: "activity_id"},
        start_query,
        batches,
    )
    return warehouse.reopen().read(SPREES)


def update_sprees(
    warehouse: Warehouse,
    added: Mapping[Table, DataFrame],
    gap_seconds: int = SPREE_GAP_SECONDS,
    min_sales: int = SPREE_MIN_SALES,
) -> None:
    """Merge new sales with adjacent stored sessions, then replace those sessions and their sprees."""
    new_sessions = materialize(
        _aggregate_by_time_bucket(
            filter_completed_sales(added[NFT_ACTIVITY], "blocktime"), gap_seconds
        )
    )
    nearby_sessions = warehouse.read_days(
        BUYING_SESSIONS,
        collect_partition_days(
            _explode_by_day(new_sessions, gap_seconds), BUYING_SESSIONS
        ),
    )
    affected_sessions = materialize(
        semi_join(nearby_sessions, new_sessions, _SESSION_KEY_COLUMNS)
        .drop("filed_at")
        .distinct()
    )
    merged_sessions = materialize(
        merge_close_intervals(
            affected_sessions.unionByName(new_sessions),
            _SESSION_KEY_COLUMNS,
            gap_seconds,
            *_sales_aggregations(),
        )
    )
    affected_days = collect_partition_days(
        _explode_by_day(merged_sessions), BUYING_SESSIONS
    )

    def replace_affected_rows(
        table: Table, updates_df: DataFrame, start_column: str
    ) -> None:
        join_keys = [*_SESSION_KEY_COLUMNS, start_column]
        existing_df = warehouse.read_days(table, affected_days)
        replaced_keys_df = _with_timestamps(affected_sessions).select(join_keys)
        unchanged_df = lookup_join(
            existing_df, replaced_keys_df, join_keys, "left_anti", nulls_match=True
        )
        overwrite_day_partitions(
            warehouse,
            table,
            unchanged_df.union(table.conform(updates_df)),
            affected_days,
        )

    sprees = _with_timestamps(merged_sessions.filter(F.col("sale_count") >= min_sales))
    run_in_parallel(
        warehouse.spark,
        lambda: replace_affected_rows(
            BUYING_SESSIONS, _explode_by_day(merged_sessions), "start"
        ),
        lambda: replace_affected_rows(SPREES, sprees, "started_at"),
    )


def _aggregate_by_time_bucket(sales: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate purchases per session key into gap-sized time buckets to reduce skew from bots."""
    return (
        sales.selectExpr(
            *_SESSION_KEY_COLUMNS, "blocktime", "1L AS sale_count", "price AS spent"
        )
        .groupBy(
            *_SESSION_KEY_COLUMNS,
            F.expr(f"blocktime DIV {gap_seconds + 1}"),
            F.col("blocktime") < 0,
        )
        .agg(
            F.min("blocktime").alias("start"),
            F.max("blocktime").alias("end"),
            *_sales_aggregations(),
        )
        .select(*_SESSION_KEY_COLUMNS, "start", "end", "sale_count", "spent")
    )


def _explode_by_day(sessions: DataFrame, margin_seconds: int = 0) -> DataFrame:
    return sessions.withColumn(
        "filed_at",
        F.explode(utc_day_starts(F.col("start"), F.col("end"), margin_seconds)),
    )


def _with_timestamps(sessions: DataFrame) -> DataFrame:
    return sessions.withColumns(
        {
            "started_at": block_timestamp(F.col("start")),
            "ended_at": block_timestamp(F.col("end")),
        }
    )


def _sales_aggregations() -> list[Column]:
    return [
        F.sum("sale_count").alias("sale_count"),
        sum_amounts("spent").alias("spent"),
    ]
