"""Build snapshots from fetched market metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mintlake.merges.screening import filter_valid
from mintlake.schemas import NFT_MARKET


def build_market_snapshots(observations: DataFrame) -> DataFrame:
    """Return a snapshot with its ``run_id`` per valid observation, even if all metrics are null."""
    snapshots = filter_valid(observations).withColumnRenamed("fetched_at", "created_at")
    return snapshots.select(*NFT_MARKET.columns, "run_id")
