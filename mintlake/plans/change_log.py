"""Change data capture (CDC): log every row a load inserts or updates, to keep a replica in sync.

Loads process whole batches, so the log derives each record's changes as if applied sequentially.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintlake.merges.activity import ActivityMerge
from mintlake.merges.catalogue import FILLABLE_COLUMNS
from mintlake.merges.screening import filter_valid
from mintlake.operators.joins import anti_join, semi_join, lookup_join, union_all
from mintlake.operators.picking import first_per_key
from mintlake.operators.running import max_before, with_running_aggregates
from mintlake.plans.loads import CHANGEABLE
from mintlake.plans.sale_tables import copy_tables_in, read_current, store_sales
from mintlake.plans.stages import STAGES, Changes, applying
from mintlake.schemas import (
    HIGHEST_IDS,
    NFT_ACTIVITY,
    NFTS,
    RESPONSES,
    STORED_TABLES,
    Table,
)
from mintlake.scratch import materialize, scratch_scope
from mintlake.session import run_in_parallel
from mintlake.sources.bookmarks import Bookmark
from mintlake.sources.layout import collect_partition_days
from mintlake.sources.responses import RECORD_ORDER, RESPONSE_ORDER
from mintlake.sources.tables import (
    Warehouse,
    open_published,
    open_tables,
    open_warehouse,
    retry_on_conflict,
)
from mintlake.sources.writes import append, read_matching_partitions, upsert_by_key

# Changes are applied in this order. ``step`` is the stage index within a load.
CHANGE_ORDER = ("load_number", "step", *RECORD_ORDER)

# The struct column named after the changed table holds the new values: all columns for an insert,
# and the ``changed_columns`` plus the key and partition columns for an update. ``row_id`` is the
# collection or sale id, and ``stored_id`` has the same value if the row existed before the load.
CHANGE_LOG = Table(
    "change_log",
    {
        "table_name": "string",
        "run_id": "bigint",
        "seq": "bigint",
        "position": "int",
        "operation": "string",
        "nft_symbol": "string",
        "stored_id": "bigint",
        "changed_columns": "string",
        "load_number": "bigint",
        "step": "int",
        "row_id": "bigint",
        **{table.name: f"struct<{table.ddl}>" for table in STORED_TABLES},
    },
)

_SUMMARY_COLUMNS = CHANGE_LOG.columns[:8]
_STEPS = ("nfts", "discord", "twitter", "nft_market", "nft_activity")
_RECORD_ORDER_SQL = ", ".join(RECORD_ORDER)
_LAST_APPLIED_LOAD = Bookmark("change-log-last-load")


def load_change_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    copy_dir: str | None = None,
    stages: Collection[str] = STAGES,
    forgiven: Collection[int | None] = (),
) -> DataFrame:
    """Load like ``populate_all``, log each change, apply the log to a replica and return the log.

    Each entry identifies its source record. No-op updates are not logged. The replica, by default
    ``<out_dir>/copy``, is seeded from the tables as they were before the first logged load, and
    stays in sync as long as this job is their only writer.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    seed = warehouse.path if warehouse.version else data_dir
    copy = Warehouse(spark, copy_dir or f"{warehouse.path}/copy", seed)
    if not copy.version:
        copy.publish()
    responses = open_tables(spark, data_dir).read(RESPONSES)
    retry_on_conflict(
        warehouse, partial(populate_and_log, warehouse, responses, stages, forgiven)
    )
    apply_changes(copy, warehouse.read(CHANGE_LOG))
    return warehouse.read(CHANGE_LOG).select(_SUMMARY_COLUMNS)


def apply_change_log(spark: SparkSession, data_dir: str, copy_dir: str) -> DataFrame:
    """Sync a replica with the change log in ``data_dir`` and return the newly applied entries."""
    log = open_published(spark, data_dir).read(CHANGE_LOG)
    return apply_changes(Warehouse(spark, copy_dir, copy_dir), log).select(
        _SUMMARY_COLUMNS
    )


def populate_and_log(
    warehouse: Warehouse,
    responses: DataFrame,
    stages: Collection[str] = STAGES,
    forgiven: Collection[int | None] = (),
) -> None:
    """Apply the new responses, and publish the tables and their change log atomically."""
    before_load = warehouse.reopen()
    with applying(warehouse, responses, stages, forgiven) as changes:
        if changes.stages:
            entries = union_all(build_change_log(before_load, changes))
            numbered = entries.withColumn("load_number", F.lit(warehouse.version + 1))
            append(warehouse, CHANGE_LOG, numbered)
            warehouse.publish()


def build_change_log(before_load: Warehouse, changes: Changes) -> Iterator[DataFrame]:
    """Yield the log entries for a load's changes, relative to the tables in ``before_load``."""
    for table, df in changes.added.items():
        if table not in CHANGEABLE:
            yield _build_log_entries(
                table, "insert", df.withColumn("position", F.lit(0))
            )
    if changes.catalogue is not None or changes.dead_invites is not None:
        yield from _collection_changes(before_load, changes)
    if changes.activity is not None:
        yield _build_log_entries(
            NFT_ACTIVITY, "insert", changes.activity.added.drop("updated_at")
        )
        yield _build_log_entries(
            NFT_ACTIVITY,
            "update",
            _sale_timestamp_updates(before_load, changes.activity),
        )


def apply_changes(copy: Warehouse, log: DataFrame) -> DataFrame:
    """Apply the pending loads in ``log`` to ``copy``, publish it and return the applied entries.

    The last applied load number is published with the tables, so replaying a log is idempotent.
    """
    if (last_applied := _LAST_APPLIED_LOAD.read(copy)) is not None:
        log = log.filter(F.col("load_number") > last_applied)
    latest_load, table_names = log.agg(
        F.max("load_number"), F.collect_set("table_name")
    ).first()
    if table_names:
        changed_tables = [table for table in STORED_TABLES if table.name in table_names]
        with scratch_scope():
            run_in_parallel(
                copy.spark,
                *(
                    partial(_apply_table_changes, copy, table, log)
                    for table in changed_tables
                ),
            )
        copy.drop(*HIGHEST_IDS.values())
        copy_tables_in(copy)
        _LAST_APPLIED_LOAD.write(copy, latest_load)
        copy.publish()
    return log


def _build_log_entries(
    table: Table, operation: str, df: DataFrame, stage: str | None = None
) -> DataFrame:
    step = next(
        i for i, name in enumerate(_STEPS) if (stage or table.name).startswith(name)
    )
    input_columns = set(df.columns)
    values = (
        f"CAST({column if column in input_columns else 'NULL'} AS {dtype}) AS {column}"
        for column, dtype in table.types.items()
    )
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"'{operation}' AS operation",
        f"{step} AS step",
        *RECORD_ORDER,
        "nft_symbol",
        *([f"{CHANGEABLE[table][0]} AS row_id"] if table in CHANGEABLE else []),
        *(["stored_id", "changed_columns"] if operation == "update" else []),
        f"struct({', '.join(values)}) AS {table.name}",
    )


def _collection_changes(
    before_load: Warehouse, changes: Changes
) -> Iterator[DataFrame]:
    """Yield log entries for only the collections the load changed, based on their initial state."""
    existing = semi_join(
        read_matching_partitions(before_load, NFTS, changes.collections),
        changes.collections,
        "nft_id",
    )
    originals = [existing.selectExpr("*", "nft_id AS stored_id")]
    if changes.catalogue is not None:
        records = filter_valid(changes.catalogue)
        new_ids = changes.added[NFTS].select("nft_id", *RECORD_ORDER)
        inserted = records.join(new_ids, list(RECORD_ORDER)).selectExpr(
            "*", "fetched_at AS created_at", "false AS discord_invalid"
        )
        yield _build_log_entries(NFTS, "insert", inserted)
        originals.append(inserted)
    columns = ("nft_id", "stored_id", "nft_symbol", "name", *CHANGEABLE[NFTS][1])
    originals = materialize(union_all(originals).select(*columns))
    if changes.catalogue is not None:
        yield _build_log_entries(NFTS, "update", _null_fill_updates(originals, records))
    if changes.dead_invites is not None:
        yield _build_log_entries(
            NFTS,
            "update",
            _discord_invalid_updates(originals, changes.dead_invites),
            "discord",
        )


def _null_fill_updates(originals: DataFrame, records: DataFrame) -> DataFrame:
    """Fill each null from the first record with a value; one update may fill several columns."""
    first_values = records.groupBy("nft_symbol", "name").agg(
        *(
            F.expr(
                f"min(IF({c} IS NULL, NULL, struct(struct({_RECORD_ORDER_SQL}) AS at, {c}))) AS for_{c}"
            )
            for c in FILLABLE_COLUMNS
        )
    )
    filled_at = {
        c: f"IF({c} IS NULL, for_{c}.at, NULL)" for c in sorted(FILLABLE_COLUMNS)
    }
    source_records_sql = f"explode(array_distinct(array_compact(array({', '.join(filled_at.values())}))))"
    changed_columns_sql = ", ".join(
        f"IF({position} = cause, '{c}', NULL)" for c, position in filled_at.items()
    )
    return (
        lookup_join(originals, first_values, ["nft_symbol", "name"], "inner")
        .withColumn("cause", F.expr(source_records_sql))
        .selectExpr(
            "nft_id",
            "stored_id",
            "nft_symbol",
            "cause.*",
            f"concat_ws(',', {changed_columns_sql}) AS changed_columns",
            *(
                f"IF({position} = cause, for_{c}.{c}, NULL) AS {c}"
                for c, position in filled_at.items()
            ),
        )
    )


def _discord_invalid_updates(originals: DataFrame, failures: DataFrame) -> DataFrame:
    first_failures = first_per_key(
        failures.select("nft_symbol", *RESPONSE_ORDER), ["nft_symbol"], RESPONSE_ORDER
    )
    unflagged = originals.filter("discord_invalid IS NOT TRUE").select(
        "nft_id", "stored_id", "nft_symbol"
    )
    return lookup_join(unflagged, first_failures, "nft_symbol", "inner").selectExpr(
        "*",
        "0 AS position",
        "true AS discord_invalid",
        "'discord_invalid' AS changed_columns",
    )


def _sale_timestamp_updates(before_load: Warehouse, merge: ActivityMerge) -> DataFrame:
    """Return duplicate records whose ``fetched_at`` differs from the sale's prior ``updated_at``."""
    keys = ["signature", "nft_symbol"]
    matched = merge.seen_again.drop("updated_at")
    prior_sales = read_current(
        before_load, NFT_ACTIVITY, collect_partition_days(matched, NFT_ACTIVITY)
    )
    existing = matched.join(
        prior_sales.selectExpr("activity_id", "updated_at AS was"), "activity_id"
    )
    inserted = merge.added.selectExpr(
        *matched.columns, f"struct({_RECORD_ORDER_SQL}) AS founded"
    )
    targets = union_all(
        [existing.withColumn("stored_id", F.col("activity_id")), inserted]
    )

    previous = max_before(
        F.expr(f"struct(struct({_RECORD_ORDER_SQL}) AS at, fetched_at)")
    )
    sales = merge.sales.select(*keys, *RECORD_ORDER, "fetched_at")
    prior_updated_at_sql = """CASE
        WHEN previous IS NULL THEN was
        WHEN NOT previous.at <=> founded THEN previous.fetched_at
    END"""
    return (
        lookup_join(
            with_running_aggregates(sales, keys, RECORD_ORDER, {"previous": previous}),
            targets,
            keys,
            "inner",
        )
        .filter(
            f"(founded IS NULL OR previous IS NOT NULL) AND NOT fetched_at <=> {prior_updated_at_sql}"
        )
        .selectExpr("*", "fetched_at AS updated_at", "'updated_at' AS changed_columns")
    )


def _apply_table_changes(copy: Warehouse, table: Table, log: DataFrame) -> None:
    entries = log.filter(F.col("table_name") == table.name)
    inserted = entries.filter("operation = 'insert'").select(f"{table.name}.*")
    if table not in CHANGEABLE:
        append(copy, table, inserted)
        return
    key, columns = CHANGEABLE[table]
    updates = _last_values(table, entries.filter("operation = 'update'"), columns)

    def apply_updates(df: DataFrame) -> DataFrame:
        assignments = {
            c: F.expr(f"IF(new_{c} IS NULL, {c}, new_{c}.{c})") for c in columns
        }
        new_values = updates.select(key, *(f"new_{c}" for c in columns))
        return table.conform(df.join(new_values, key, "left").withColumns(assignments))

    if table is NFTS:
        existing = semi_join(
            read_matching_partitions(copy, NFTS, updates), updates, key
        )
        upsert_by_key(copy, NFTS, key, apply_updates(existing.union(inserted)))
    else:
        existing_updates = anti_join(updates, inserted, key)
        store_sales(
            copy,
            apply_updates(inserted),
            existing_updates.select("*", "new_updated_at.updated_at"),
        )


def _last_values(table: Table, updates: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row's key and partition columns, with its latest updates.

    Each ``new_<column>`` struct holds the column's last value, or is null if it was not updated.
    """
    group_keys = (CHANGEABLE[table][0], "nft_symbol", *filter(None, [table.dated_by]))
    latest_values = (
        F.expr(
            f"max(struct({', '.join(CHANGE_ORDER)}, {table.name}.{c}))"
            f" FILTER (WHERE find_in_set('{c}', changed_columns) > 0) AS new_{c}"
        )
        for c in columns
    )
    return materialize(
        updates.groupBy(*(F.col(f"{table.name}.{c}").alias(c) for c in group_keys)).agg(
            *latest_values
        )
    )
