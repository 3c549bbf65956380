"""A single stream from landed responses to the nine tables and the four live reports.

Each micro-batch is loaded, the reports are updated incrementally from the rows it added, and all
changes are published atomically. Nothing else should load into the same warehouse concurrently,
because the reports would miss those rows.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mintlake.networks import NETWORKS
from mintlake.operators.joins import union_all
from mintlake.plans.reports import OVERVIEW
from mintlake.plans.stages import applying
from mintlake.schemas import NFT_ACTIVITY, NFT_MARKET, RESPONSES, STORED_TABLES, Table
from mintlake.scratch import scratch_scope
from mintlake.session import run_in_parallel, with_broadcast_limit
from mintlake.sources.bookmarks import Bookmark
from mintlake.sources.tables import Warehouse, open_warehouse
from mintlake.sources.writes import copy_in
from mintlake.streaming.batches import start_run_stream
from mintlake.streaming.floor_drops import FLOOR_DROPS, update_floor_drops
from mintlake.streaming.overview import update_overview
from mintlake.streaming.replay import REPLAY_BATCHES, replay_runs
from mintlake.streaming.sales_periods import SALES_PERIODS, update_sales_periods
from mintlake.streaming.sprees import SPREES, update_sprees

REPORTS = {
    "overview": OVERVIEW,
    "sales_72h": SALES_PERIODS,
    "floor_drops": FLOOR_DROPS,
    "buying_sprees": SPREES,
}

_STREAM_NAME = "end-to-end"
# The warehouse version from which the reports were backfilled.
_BUILT_BOOKMARK = Bookmark(f"{_STREAM_NAME}-built")
# Keep broadcasts small: each batch runs dozens of joins, and every broadcast goes through the driver.
_BROADCAST_BYTES = 1 << 20


def start_end_to_end(
    warehouse: Warehouse,
    landing_dir: str,
    forgiven: Collection[int | None] = (),
    every: str | None = None,
    runs_per_batch: int | None = None,
) -> StreamingQuery:
    """Update tables and reports as complete runs land, in order, in ``<landing_dir>/responses``.

    The first start backfills the reports from the stored history. A new collection is visible from
    the run that adds it onward, so the result does not depend on batch boundaries.
    See ``start_loading`` for ``runs_per_batch``.
    """
    session = with_broadcast_limit(warehouse.spark, _BROADCAST_BYTES)
    if not (current_warehouse := warehouse.reopen(session)).holds(
        _BUILT_BOOKMARK.table
    ):
        _report_history(current_warehouse)
    handler = partial(_load_and_report, forgiven=forgiven)
    return start_run_stream(
        warehouse,
        _STREAM_NAME,
        landing_dir,
        handler,
        every,
        runs_per_batch,
        session=session,
    )


def stream_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the responses through the stream and return all report rows, tagged by ``report``."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    start_query = partial(start_end_to_end, warehouse)
    replay_runs(spark, data_dir, warehouse.path, start_query, batches)
    final_warehouse = warehouse.reopen()
    report_dfs = (
        final_warehouse.read(table).select(F.lit(name).alias("report"), "*")
        for name, table in REPORTS.items()
    )
    return union_all(report_dfs).drop("priced_count")


def _report_history(warehouse: Warehouse) -> None:
    if any(map(warehouse.holds, (SALES_PERIODS, FLOOR_DROPS, SPREES))):
        raise ValueError(f"other streams already keep reports in {warehouse.path}")
    stored_dfs = {table: warehouse.read(table) for table in STORED_TABLES}
    with scratch_scope():
        _update_reports(warehouse, stored_dfs)
    copy_in(warehouse, *STORED_TABLES)
    _BUILT_BOOKMARK.write(warehouse, warehouse.version)
    warehouse.publish()


def _load_and_report(
    warehouse: Warehouse,
    landed: Mapping[Table, DataFrame],
    forgiven: Collection[int | None],
) -> None:
    responses = landed[RESPONSES]
    with applying(
        warehouse, responses, forgiven=forgiven, name=_STREAM_NAME, run_by_run=True
    ) as changes:
        changed_dfs = [
            changes.collections,
            *(changes.added.get(network.links) for network in NETWORKS),
        ]
        _update_reports(
            warehouse, changes.added, [df for df in changed_dfs if df is not None]
        )


def _update_reports(
    warehouse: Warehouse,
    added: Mapping[Table, DataFrame],
    touched: Sequence[DataFrame] = (),
) -> None:
    updates = [partial(update_overview, touched=touched)]
    if NFT_MARKET in added:
        updates.append(update_floor_drops)
    if NFT_ACTIVITY in added:
        updates += [update_sales_periods, update_sprees]
    run_in_parallel(
        warehouse.spark, *(partial(update, warehouse, added) for update in updates)
    )
