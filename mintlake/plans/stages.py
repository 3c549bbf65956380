"""Apply landed responses to a warehouse. Shared by batch and streaming loads."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintlake.files import generate_unique_name
from mintlake.merges.activity import ActivityMerge, merge_activity
from mintlake.merges.catalogue import merge_catalogue, symbols_after_merge
from mintlake.merges.discord import dead_invites, flag_dead_invites, merge_discord
from mintlake.merges.market import build_market_snapshots
from mintlake.merges.screening import (
    filter_known_collections,
    reject_unknown_collections,
    filter_rejected,
)
from mintlake.merges.social import SocialMerge
from mintlake.merges.twitter import merge_twitter
from mintlake.networks import DISCORD, TWITTER, Network
from mintlake.operators.joins import union_all
from mintlake.plans.ledger import (
    pending_responses,
    record_highest_id,
    record_loaded,
    read_existing_ids,
)
from mintlake.plans.sale_tables import index_signatures, open_signatures, store_sales
from mintlake.schemas import NFT_ACTIVITY, NFT_MARKET, NFTS, PAGE_STOPS, REJECTS, Table
from mintlake.scratch import materialize, scratch_scope
from mintlake.session import run_in_parallel
from mintlake.sources import feeds
from mintlake.sources.pages import Paging
from mintlake.sources.tables import Warehouse, retry_on_conflict
from mintlake.sources.writes import append, read_matching_partitions, upsert_by_key

# One stage per feed, in the order in which they take effect.
STAGES = (*feeds.CATALOGUE_FEEDS, "discord", "twitter", "market", "activity")


@dataclass
class Changes:
    """The result of a load: the ``stages`` that had responses and the rows ``added`` per table.

    Added rows also identify their source response and record. The other fields are set by the
    relevant stages: new or updated ``collections``, the ``catalogue`` records, the lookups that
    found ``dead_invites``, and the ``activity`` merge result.
    """

    stages: set[str]
    added: dict[Table, DataFrame] = field(default_factory=dict)
    collections: DataFrame | None = None
    catalogue: DataFrame | None = None
    dead_invites: DataFrame | None = None
    activity: ActivityMerge | None = None


def populate(
    warehouse: Warehouse,
    responses: DataFrame,
    stages: Collection[str] = STAGES,
    forgiven: Collection[int | None] = (),
    name: str | None = None,
) -> None:
    """Apply pending responses to the warehouse and publish all changes atomically."""

    def load() -> None:
        if apply_responses(warehouse, responses, stages, forgiven, name):
            warehouse.publish()

    retry_on_conflict(warehouse, load)


def apply_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    stages: Collection[str] = STAGES,
    forgiven: Collection[int | None] = (),
    name: str | None = None,
) -> bool:
    """Apply pending responses for the given stages and return whether there were any."""
    with applying(warehouse, responses, stages, forgiven, name) as changes:
        return bool(changes.stages)


@contextmanager
def applying(
    warehouse: Warehouse,
    responses: DataFrame,
    stages: Collection[str] = STAGES,
    forgiven: Collection[int | None] = (),
    name: str | None = None,
    run_by_run: bool = False,
) -> Iterator[Changes]:
    """Apply pending responses and yield the changes, which stay readable inside the ``with`` block.

    The catalogue is read first so that its new collections are visible to the other stages; with
    ``run_by_run``, only from the run that adds them onward. ``forgiven`` lists the Discord lookup
    statuses that should not mark an invite as dead. ``name`` is written to ``loaded_by``.
    """
    unknown = set(stages) - set(STAGES)
    if unknown:
        raise ValueError(
            f"unknown stages {sorted(unknown)}; choose from {list(STAGES)}"
        )
    pending, pending_stages = pending_responses(warehouse, responses, stages)
    load = Load(warehouse, pending, pending_stages, forgiven, name)
    with scratch_scope():
        if pending_stages:
            run_in_parallel(
                warehouse.spark,
                lambda: load.run(run_by_run),
                lambda: record_loaded(warehouse, responses, pending_stages),
            )
        yield load.changes


class Load:
    """A single load that computes each stage's changes in parallel, then writes all tables."""

    def __init__(
        self,
        warehouse: Warehouse,
        responses: DataFrame,
        stages: set[str],
        forgiven: Collection[int | None] = (),
        name: str | None = None,
    ):
        self.warehouse = warehouse
        self.responses = responses
        self.forgiven = forgiven
        self.name = name or generate_unique_name()
        self.changes = Changes(stages)
        self._writes: list[Callable[[], None]] = []
        self._noted: dict[Table, list[DataFrame]] = defaultdict(list)

    def run(self, run_by_run: bool = False) -> None:
        symbols = self.responses.select("nft_symbol")
        tasks = {}
        if catalogue_feeds := [
            feed for feed in feeds.CATALOGUE_FEEDS if feed in self.changes.stages
        ]:
            records = materialize(
                feeds.read_catalogue(self.responses, catalogue_feeds, self._paging())
            )
            symbols = symbols.union(records.select("nft_symbol"))
        nfts = read_matching_partitions(
            self.warehouse, NFTS, symbols.filter("nft_symbol IS NOT NULL")
        )
        # Each sale carries its own collection key, so it may reference any shard.
        known_nfts = (
            self.warehouse.read(NFTS) if "activity" in self.changes.stages else nfts
        )
        if catalogue_feeds:
            known_nfts = symbols_after_merge(known_nfts, records)
            known_nfts = known_nfts if run_by_run else known_nfts.select("nft_symbol")
            tasks["catalogue"] = partial(self._catalogue, nfts, records)
        stage_handlers = {
            "discord": self._discord,
            "twitter": self._twitter,
            "market": self._market,
            "activity": self._activity,
        }
        for stage in self.changes.stages & set(stage_handlers):
            tasks[stage] = partial(stage_handlers[stage], known_nfts)
        results = dict(
            zip(tasks, run_in_parallel(self.warehouse.spark, *tasks.values()))
        )

        if "catalogue" in results or "discord" in results:
            merged = results.get("catalogue") or nfts.withColumn(
                "is_changed", F.lit(False)
            )
            self._writes.append(partial(self._store_collections, merged))
        for table, dfs in self._noted.items():
            self._writes.append(partial(append, self.warehouse, table, union_all(dfs)))
        run_in_parallel(self.warehouse.spark, *self._writes)

    def read_events(self) -> DataFrame:
        return feeds.read_activity(self.responses, self._paging())

    def store_activity(self, merge: ActivityMerge) -> None:
        store_sales(self.warehouse, merge.added, merge.seen_again)

    def _catalogue(self, nfts: DataFrame, records: DataFrame) -> DataFrame:
        merge = merge_catalogue(nfts, records, [self.warehouse.read(NFTS)])
        self._set_aside(merge.rejects)
        self.changes.added[NFTS], self.changes.catalogue = merge.added, records
        return merge.marked()

    def _store_collections(self, nfts: DataFrame) -> None:
        """Upsert changed collections, flagging dead invites after the merge to cover new ones."""
        if self.changes.dead_invites is not None:
            is_changed = F.expr("is_changed OR NOT is_dead <=> discord_invalid")
            nfts = flag_dead_invites(
                nfts, self.changes.dead_invites, flag="is_dead"
            ).withColumns(
                {"is_changed": is_changed, "discord_invalid": F.col("is_dead")}
            )
        changed = nfts.filter("is_changed")
        self.changes.collections = upsert_by_key(
            self.warehouse, NFTS, "nft_id", changed
        )

    def _discord(self, known_nfts: DataFrame) -> None:
        invites = feeds.read_discord_invites(self.responses)
        existing_ids = read_existing_ids(self.warehouse, DISCORD.account_id)
        merge = merge_discord(
            invites, known_nfts, self.warehouse.read(DISCORD.accounts), existing_ids
        )
        self._add_social(DISCORD, merge, existing_ids)
        failed = dead_invites(merge.rejects, self.forgiven)
        run_by_run = "known_from_run" in known_nfts.columns
        self.changes.dead_invites = (
            filter_known_collections(failed, known_nfts) if run_by_run else failed
        )

    def _twitter(self, known_nfts: DataFrame) -> None:
        profiles = feeds.read_twitter_profiles(self.responses)
        existing_ids = read_existing_ids(self.warehouse, TWITTER.account_id)
        accounts, links = map(self.warehouse.read, (TWITTER.accounts, TWITTER.links))
        self._add_social(
            TWITTER,
            merge_twitter(profiles, known_nfts, accounts, links, existing_ids),
            existing_ids,
        )

    def _market(self, known_nfts: DataFrame) -> None:
        market_stats = feeds.read_market_stats(self.responses)
        validated = materialize(reject_unknown_collections(market_stats, known_nfts))
        self._set_aside(filter_rejected(validated))
        self._add(NFT_MARKET, build_market_snapshots(validated))

    def _activity(self, known_nfts: DataFrame) -> None:
        warehouse = self.warehouse
        existing_ids = read_existing_ids(self.warehouse, "activity_id")
        build_index = partial(index_signatures, warehouse)
        events, _ = run_in_parallel(warehouse.spark, self.read_events, build_index)
        with open_signatures(warehouse) as stored_signatures:
            merge = merge_activity(stored_signatures, events, known_nfts, existing_ids)
        self._set_aside(merge.rejects)
        self.changes.added[NFT_ACTIVITY], self.changes.activity = merge.added, merge
        self._writes.append(partial(self.store_activity, merge))
        self._writes.append(
            partial(
                record_highest_id, warehouse, "activity_id", merge.added, *existing_ids
            )
        )

    def _add_social(
        self, network: Network, merge: SocialMerge, existing_ids: list[DataFrame]
    ) -> None:
        self._set_aside(merge.rejects)
        self._add(network.accounts, merge.accounts)
        self._add(network.links, merge.accounts)
        self._add(network.stats, merge.snapshots)
        self._writes.append(
            partial(
                record_highest_id,
                self.warehouse,
                network.account_id,
                merge.accounts,
                *existing_ids,
            )
        )

    def _add(self, table: Table, df: DataFrame) -> None:
        self.changes.added[table] = df
        tagged = df.withColumn("loaded_by", F.lit(self.name))
        self._writes.append(partial(append, self.warehouse, table, tagged))

    def _note(self, table: Table, df: DataFrame) -> None:
        """Buffer rows for a table shared by several stages, to be written in a single append."""
        self._noted[table].append(table.conform(df))

    def _set_aside(self, rejects: DataFrame) -> None:
        self._note(REJECTS, rejects.withColumnRenamed("feed", "stage"))

    def _paging(self) -> Paging:
        previous_stops = (
            self.warehouse.read(PAGE_STOPS)
            if self.warehouse.holds(PAGE_STOPS)
            else None
        )
        return Paging(
            earlier_stops=previous_stops, remember=partial(self._note, PAGE_STOPS)
        )
