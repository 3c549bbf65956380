"""Reprocess rejected snapshots and sales once their missing dependencies exist."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintlake.merges.activity import ActivityMerge
from mintlake.networks import NETWORKS
from mintlake.operators.joins import (
    flag_matching_keys,
    semi_join,
    lookup_join,
    union_all,
)
from mintlake.plans.histories import HISTORIES
from mintlake.plans.links import store_repaired_links
from mintlake.plans.stages import Changes, Load, applying
from mintlake.schemas import REJECTS, RESPONSES, Table
from mintlake.scratch import materialize, scratch_scope
from mintlake.sources.feeds import read_activity
from mintlake.sources.layout import empty_table
from mintlake.sources.tables import (
    Warehouse,
    open_published,
    open_tables,
    open_warehouse,
)
from mintlake.sources.writes import publish_table, replace

# Rows inserted by the latest retry. ``owner_symbol`` is the owner of a snapshot's account.
RECOVERED = Table(
    "recovered",
    {
        "table_name": "string",
        "seq": "bigint",
        "position": "int",
        "nft_symbol": "string",
        "owner_symbol": "string",
        "created_at": "timestamp",
    },
)

_RETRYABLE_CONDITION = """
    stage IN ('discord', 'twitter', 'market') OR stage = 'activity' AND position IS NOT NULL
"""


def replay_rejects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forgiven: Collection[int | None] = (),
) -> DataFrame:
    """Load run by run, repair the links, retry the rejects once, and return the recovered rows.

    The load and the retry are published in separate commits. After an interruption, a rerun
    completes whichever is missing; further reruns are no-ops until new responses arrive.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    responses = open_tables(spark, data_dir).read(RESPONSES)
    with applying(warehouse, responses, forgiven=forgiven, run_by_run=True) as changes:
        if changes.stages or not warehouse.holds(RECOVERED):
            store_repaired_links(warehouse)
            warehouse.drop(RECOVERED)
            warehouse.publish()
    if warehouse.holds(RECOVERED):
        return warehouse.read(RECOVERED)
    return retry_rejects(spark, data_dir, warehouse.path, forgiven)


def retry_rejects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    forgiven: Collection[int | None] = (),
) -> DataFrame:
    """Retry rejected sales and lookups against the current tables and return the recovered rows.

    Payloads are read from the responses in ``data_dir`` and processed in arrival order under the
    normal load rules, except that sales already stored are skipped. Records that fail again stay
    in ``rejects`` with an updated reason. Catalogue records, failed pages, and records whose
    response no longer exists stay there unchanged.
    """
    warehouse = open_published(spark, out_dir)
    landed = open_tables(spark, data_dir).read(RESPONSES)
    rejects = warehouse.read(REJECTS)
    retryable = rejects.filter(_RETRYABLE_CONDITION)
    with scratch_scope():
        responses = materialize(
            semi_join(landed, retryable, "seq").dropDuplicates(["seq"])
        )
        stages = {feed for (feed,) in responses.select("feed").distinct().collect()}
        retry = _RetryLoad(warehouse, responses, stages, forgiven, retryable)
        flagged = flag_matching_keys(rejects, responses, "seq", "has_landed")
        replace(
            warehouse,
            REJECTS,
            flagged.filter(f"NOT (has_landed AND ({_RETRYABLE_CONDITION}))"),
        )
        retry.run()
        return publish_table(
            warehouse, RECOVERED, _recovered_rows(warehouse, retry.changes)
        )


class _RetryLoad(Load):
    """A load that reprocesses responses, limiting activity pages to their ``retryable`` events."""

    def __init__(
        self,
        warehouse: Warehouse,
        responses: DataFrame,
        stages: set[str],
        forgiven: Collection[int | None],
        retryable: DataFrame,
    ):
        super().__init__(warehouse, responses, stages, forgiven, "retry")
        self._wanted = retryable

    def read_events(self) -> DataFrame:
        # These pages were all accepted by earlier loads, so none is past the end of pagination.
        return semi_join(
            read_activity(self.responses), self._wanted, ["seq", "position"]
        )

    def store_activity(self, merge: ActivityMerge) -> None:
        new_sales = merge.added.drop("updated_at")
        refetched_sales = merge.seen_again.limit(0)
        super().store_activity(
            merge._replace(added=new_sales, seen_again=refetched_sales)
        )


def _recovered_rows(warehouse: Warehouse, changes: Changes) -> DataFrame:
    added = {table: df for table, df in changes.added.items() if table in HISTORIES}
    for network in NETWORKS:
        if network.stats in added:
            accounts = warehouse.read(network.accounts)
            owners = accounts.selectExpr(
                network.account_id, "nft_symbol AS owner_symbol"
            )
            added[network.stats] = lookup_join(
                added[network.stats], owners, network.account_id
            )
    tagged = (
        df.withColumn("table_name", F.lit(table.name)) for table, df in added.items()
    )
    recovered = union_all(
        [empty_table(warehouse.spark, RECOVERED), *map(RECOVERED.conform, tagged)]
    )
    return recovered.fillna({"position": 0})
