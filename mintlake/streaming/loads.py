"""Streaming loads from a landing folder.

Each micro-batch uses the same merges as a batch load, so the tables do not depend on batch
boundaries, provided that runs land atomically and in order. There is no watermark: rows are
deduplicated against the tables, so a late event that has not been seen before is still added.

``start_*`` functions watch a live folder. ``stream_*`` jobs replay the stored ``responses``.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mintlake.plans.loads import (
    CATALOGUE_COLUMNS,
    added_discord_snapshots,
    added_twitter_snapshots,
)
from mintlake.plans.sale_tables import read_current
from mintlake.plans.stages import STAGES, apply_responses
from mintlake.schemas import NFT_ACTIVITY, NFTS, RESPONSES, Table
from mintlake.sources.feeds import CATALOGUE_FEEDS
from mintlake.sources.tables import Warehouse, open_warehouse
from mintlake.streaming.batches import start_run_stream
from mintlake.streaming.replay import REPLAY_BATCHES, replay_runs


def start_loading(
    warehouse: Warehouse,
    landing_dir: str,
    stages: Collection[str] = STAGES,
    forgiven: Collection[int | None] = (),
    every: str | None = None,
    runs_per_batch: int | None = None,
) -> StreamingQuery:
    """Apply the given stages to the responses that land under ``<landing_dir>/responses``.

    With ``runs_per_batch``, each run lands in ``responses/run=<run_id>``, followed by a marker
    file ``ready/<run_id>`` containing its ID. A backlog is processed that many runs at a time.
    """
    name = _stream_name(*stages)

    def load_batch(
        current_warehouse: Warehouse, landed: Mapping[Table, DataFrame]
    ) -> None:
        apply_responses(current_warehouse, landed[RESPONSES], stages, forgiven, name)

    return start_run_stream(
        warehouse, name, landing_dir, load_batch, every, runs_per_batch
    )


def stream_catalogue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Merge the three catalogue feeds in micro-batches and return the final catalogue."""
    warehouse = _replay_responses(spark, data_dir, out_dir, batches, *CATALOGUE_FEEDS)
    return warehouse.read(NFTS).select(*CATALOGUE_COLUMNS)


def stream_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Merge fetched sales in micro-batches and return the final activity table."""
    warehouse = _replay_responses(spark, data_dir, out_dir, batches, "activity")
    return read_current(warehouse, NFT_ACTIVITY)


def stream_discord(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Load Discord invite lookups in micro-batches and return the appended snapshots."""
    warehouse = _replay_responses(spark, data_dir, out_dir, batches, "discord")
    return added_discord_snapshots(warehouse, _stream_name("discord"))


def stream_twitter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Load Twitter profile lookups in micro-batches and return the appended snapshots."""
    warehouse = _replay_responses(spark, data_dir, out_dir, batches, "twitter")
    return added_twitter_snapshots(warehouse, _stream_name("twitter"))


def _stream_name(*stages: str) -> str:
    return "-".join(["load", *sorted(stages)])


def _replay_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None, batches: int, *stages: str
) -> Warehouse:
    warehouse = open_warehouse(spark, data_dir, out_dir)
    start_query = partial(start_loading, warehouse, stages=stages)
    replay_runs(spark, data_dir, warehouse.path, start_query, batches)
    return warehouse.reopen()
