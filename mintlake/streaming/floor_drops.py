"""Alerts for floor prices that fall sharply between consecutive snapshots."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mintlake.functions.amounts import to_coins
from mintlake.operators.joins import semi_join, union_all
from mintlake.operators.picking import last_per_key
from mintlake.operators.running import max_before, with_running_aggregates
from mintlake.plans.market import priced_snapshots
from mintlake.schemas import AMOUNT_TYPE, NFT_MARKET, Table
from mintlake.scratch import materialize
from mintlake.session import run_in_parallel
from mintlake.sources.tables import Warehouse, open_warehouse
from mintlake.sources.writes import append, read_matching_partitions, upsert_by_key
from mintlake.streaming.batches import start_run_stream
from mintlake.streaming.replay import REPLAY_BATCHES, replay

DROP_RATIO = 0.8

FLOOR_DROPS = Table(
    "floor_drops",
    {
        "seq": "bigint",
        "nft_symbol": "string",
        "created_at": "timestamp",
        "previous_at": "timestamp",
        "floor_price": "double",
        "previous_floor": "double",
    },
)

# State table: the last accepted snapshot for each collection.
CURRENT_FLOORS = Table(
    "current_floors",
    {
        "nft_symbol": "string",
        "created_at": "timestamp",
        "seq": "bigint",
        "floor_price": AMOUNT_TYPE,
    },
    sharded_by="nft_symbol",
)

# Arrival order. State rows sort first, and only snapshots produced by a load have a run ID.
_ARRIVAL_ORDER_COLUMNS = ("is_new", "run_id", "seq")


def start_floor_drops(
    warehouse: Warehouse,
    landing_dir: str,
    ratio: float = DROP_RATIO,
    every: str | None = None,
    runs_per_batch: int | None = None,
) -> StreamingQuery:
    """Append an alert whenever a floor price is at most ``ratio`` times the last accepted one.

    Snapshots must land in ``seq`` order. A snapshot that is not newer than all previous ones for
    its collection is ignored as stale or duplicate.

    With ``runs_per_batch``, each run lands in ``nft_market/run=<run_id>``, followed by a marker
    file ``ready/<run_id>`` containing its ID. A backlog is processed that many runs at a time.
    """
    handler = partial(update_floor_drops, ratio=ratio)
    name = FLOOR_DROPS.name
    return start_run_stream(
        warehouse, name, landing_dir, handler, every, runs_per_batch, NFT_MARKET
    )


def stream_floor_drops(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ratio: float = DROP_RATIO,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the market history through the stream and return all alerts, with prices in coins."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    start_query = partial(start_floor_drops, warehouse, ratio=ratio)
    replay(spark, data_dir, warehouse.path, {NFT_MARKET: "seq"}, start_query, batches)
    return warehouse.reopen().read(FLOOR_DROPS)


def update_floor_drops(
    warehouse: Warehouse, added: Mapping[Table, DataFrame], ratio: float = DROP_RATIO
) -> None:
    """Append the alerts triggered by new market snapshots and upsert the latest floor prices."""
    incoming_df = priced_snapshots(added[NFT_MARKET])
    state_df = read_matching_partitions(warehouse, CURRENT_FLOORS, incoming_df)
    previous_floors = semi_join(state_df, incoming_df, "nft_symbol").selectExpr(
        "*", "0 AS is_new", "0L AS run_id"
    )
    floors = materialize(
        union_all(
            [previous_floors, incoming_df.withColumn("is_new", F.lit(1)).distinct()]
        )
    )
    latest_floors = last_per_key(floors, ["nft_symbol"], _snapshot_ordering())
    run_in_parallel(
        warehouse.spark,
        lambda: append(warehouse, FLOOR_DROPS, _find_floor_drops(floors, ratio)),
        lambda: upsert_by_key(warehouse, CURRENT_FLOORS, "nft_symbol", latest_floors),
    )


def _snapshot_ordering() -> list[Column]:
    """Return sort keys that rank the latest snapshot highest, breaking ties by earliest arrival."""
    return [
        F.col("created_at"),
        *(F.bitwise_not(column).alias(column) for column in _ARRIVAL_ORDER_COLUMNS),
    ]


def _find_floor_drops(floors: DataFrame, ratio: float) -> DataFrame:
    """Detect drops, using one running maximum to both skip stale snapshots and find predecessors.

    A state row has no predecessor, so it never triggers a duplicate alert.
    """
    previous_snapshot = max_before(F.struct(*_snapshot_ordering(), "floor_price"))
    with_previous_df = with_running_aggregates(
        floors, ["nft_symbol"], _ARRIVAL_ORDER_COLUMNS, {"previous": previous_snapshot}
    )
    return with_previous_df.filter(
        F.expr("created_at > previous.created_at") & _has_dropped(ratio)
    ).select(
        "seq",
        "nft_symbol",
        "created_at",
        F.col("previous.created_at").alias("previous_at"),
        to_coins("floor_price").alias("floor_price"),
        to_coins("previous.floor_price").alias("previous_floor"),
    )


def _has_dropped(ratio: float) -> Column:
    """Compare by cross-multiplying, so that a drop to exactly ``ratio`` is not lost to rounding."""
    numerator, denominator = Fraction(str(ratio)).as_integer_ratio()
    return F.expr(f"floor_price * {denominator} <= previous.floor_price * {numerator}")
