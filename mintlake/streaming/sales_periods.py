"""Sales per collection over sliding 72-hour windows, updated incrementally as activity lands."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mintlake.functions.amounts import sum_amounts
from mintlake.functions.sales import filter_completed_sales
from mintlake.functions.times import block_timestamp
from mintlake.plans.reports import LEADERBOARD_HOURS
from mintlake.schemas import NFT_ACTIVITY, REJECTS, TOTAL_TYPE, Table
from mintlake.scratch import materialize
from mintlake.sources.layout import collect_partition_days
from mintlake.sources.tables import Warehouse, open_warehouse
from mintlake.sources.writes import append, overwrite_day_partitions
from mintlake.streaming.batches import start_landing_stream
from mintlake.streaming.replay import REPLAY_BATCHES, replay

# ``priced_count`` is the denominator of ``avg_price``, stored so that later batches can recompute it.
SALES_PERIODS = Table(
    "sales_72h",
    {
        "nft_symbol": "string",
        "period_start": "timestamp",
        "period_end": "timestamp",
        "sale_count": "bigint",
        "volume": TOTAL_TYPE,
        "avg_price": "double",
        "priced_count": "bigint",
    },
    dated_by="period_start",
)

_PERIOD_KEY_COLUMNS = ["nft_symbol", "period_start", "period_end"]


def start_sales_periods(
    warehouse: Warehouse, landing_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain sales aggregates over sliding windows that start at every UTC midnight.

    Sales can arrive weeks late, so there is no watermark; the table itself is the only state.
    """
    name = SALES_PERIODS.name
    return start_landing_stream(
        warehouse, name, landing_dir, [NFT_ACTIVITY], update_sales_periods, every
    )


def stream_sales_72h(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the stored activity through the stream and return every window that has a sale."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    start_query = partial(start_sales_periods, warehouse)
    replay(
        spark,
        data_dir,
        warehouse.path,
        {NFT_ACTIVITY: "activity_id"},
        start_query,
        batches,
    )
    return warehouse.reopen().read(SALES_PERIODS).drop("priced_count")


def update_sales_periods(
    warehouse: Warehouse, added: Mapping[Table, DataFrame]
) -> None:
    """Merge new sales into their window aggregates, reading only the affected day partitions.

    A sale with an out-of-range timestamp belongs to no window and is written to the rejects table.
    """
    sales = filter_completed_sales(added[NFT_ACTIVITY], "blocktime")
    sold_at = block_timestamp(F.col("blocktime"))
    if not (out_of_range_df := sales.filter(sold_at.isNull())).isEmpty():
        reject_columns = {
            "stage": F.lit(SALES_PERIODS.name),
            "reason": F.lit("outside_calendar"),
        }
        append(warehouse, REJECTS, out_of_range_df.withColumns(reject_columns))

    batch_aggregates = materialize(
        sales.groupBy(
            "nft_symbol", F.window(sold_at, f"{LEADERBOARD_HOURS} hours", "24 hours")
        )
        .agg(
            F.count("*").alias("sale_count"),
            F.count("price").alias("priced_count"),
            sum_amounts("price").alias("volume"),
        )
        .selectExpr("*", "window.start AS period_start", "window.end AS period_end")
        .transform(SALES_PERIODS.conform)
    )
    affected_days = collect_partition_days(batch_aggregates, SALES_PERIODS)
    merged_aggregates = (
        warehouse.read_days(SALES_PERIODS, affected_days)
        .union(batch_aggregates)
        .groupBy(_PERIOD_KEY_COLUMNS)
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("sale_count", "priced_count", "volume")
            )
        )
        .withColumn("avg_price", F.expr("try_divide(double(volume), priced_count)"))
    )
    overwrite_day_partitions(warehouse, SALES_PERIODS, merged_aggregates, affected_days)
