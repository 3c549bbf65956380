"""Incremental loads that update the tables one day at a time."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mintlake.functions.times import utc_day
from mintlake.operators.joins import flag_matching_keys, union_all
from mintlake.plans.sale_tables import copy_tables_in
from mintlake.plans.stages import STAGES, applying
from mintlake.schemas import RESPONSES, STORED_TABLES, Table
from mintlake.scratch import materialize, new_output_folder, scratch_scope
from mintlake.session import run_in_parallel
from mintlake.sources.tables import (
    Warehouse,
    open_tables,
    open_warehouse,
    retry_on_conflict,
)
from mintlake.sources.writes import append

# One row per published day and table. A day is logged again if it has late-arriving responses.
LOAD_LOG = Table(
    "load_log",
    {
        "load_day": "date",
        "table_name": "string",
        "rows_added": "bigint",
        "rows_after": "bigint",
    },
)

# The checksum of each run and feed at load time. A different checksum indicates new responses.
LOADED_RUNS = Table(
    "loaded_runs", {"run_id": "bigint", "feed": "string", "checksum": "decimal(38,0)"}
)


class LoadStopped(Exception):
    """Raised by an ``after_write`` hook to stop a load between two table writes."""


def populate_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stages: Collection[str] = STAGES,
    forgiven: Collection[int | None] = (),
) -> DataFrame:
    """Load pending responses one day at a time and return the row counts per day and table."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    responses = open_tables(spark, data_dir).read(RESPONSES)
    retry_on_conflict(
        warehouse, partial(populate_by_day, warehouse, responses, stages, forgiven)
    )
    return (
        warehouse.read(LOAD_LOG)
        .groupBy("load_day", "table_name")
        .agg(
            F.sum("rows_added").alias("rows_added"),
            F.max("rows_after").alias("rows_after"),
        )
    )


def populate_with_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Exercise failure recovery: stop the daily load after its first table write, then restart it.

    The result and the published tables match those of an uninterrupted :func:`populate_incremental`.
    """

    def inject_failure(table_name: str) -> None:
        if any(table.name == table_name for table in STORED_TABLES):
            raise LoadStopped(table_name)

    out_dir = out_dir or new_output_folder(spark)
    with suppress(LoadStopped):
        failing_warehouse = Warehouse(
            spark, out_dir, seed=data_dir, after_write=inject_failure
        )
        populate_by_day(failing_warehouse, open_tables(spark, data_dir).read(RESPONSES))
    return populate_incremental(spark, data_dir, out_dir)


def populate_by_day(
    warehouse: Warehouse,
    responses: DataFrame,
    stages: Collection[str] = STAGES,
    forgiven: Collection[int | None] = (),
) -> None:
    """Load and publish runs one day at a time, grouped by their UTC start date.

    A day's tables, rejects and record of loaded responses are published atomically, so readers
    only see complete days and a restart resumes from the first unfinished day.
    """
    with scratch_scope():
        runs = materialize(_summarize_runs(warehouse, responses, stages))
        pending_days = (
            flag_matching_keys(runs, warehouse.read(LOAD_LOG), "load_day", "is_logged")
            .filter("is_pending OR NOT is_logged")
            .groupBy("load_day")
            .agg(F.min("run_id"), F.max("run_id"))
            .collect()
        )
        total_counts = _count_rows_by_table(
            {table: warehouse.read(table) for table in STORED_TABLES if pending_days}
        )
        for day, first_run, last_run in sorted(pending_days):
            pending_runs = runs.filter(F.col("is_pending") & (F.col("load_day") == day))
            day_responses = responses.filter(
                F.col("run_id").between(first_run, last_run)
            ).join(pending_runs, ["run_id", "feed"], "left_semi")
            with applying(warehouse, day_responses, stages, forgiven) as changes:
                added_counts = _count_rows_by_table(changes.added)
            total_counts.update(added_counts)
            log_rows = _build_log_rows(warehouse.spark, day, added_counts, total_counts)
            run_in_parallel(
                warehouse.spark,
                partial(copy_tables_in, warehouse),
                partial(append, warehouse, LOADED_RUNS, pending_runs),
                partial(append, warehouse, LOAD_LOG, log_rows),
            )
            warehouse.publish()


def _summarize_runs(
    warehouse: Warehouse, responses: DataFrame, stages: Collection[str]
) -> DataFrame:
    """Return each run and feed with its ``load_day`` and whether it may have pending responses."""
    runs = responses.groupBy("run_id", "feed").agg(
        F.min("fetched_at").alias("began"),
        F.sum(F.xxhash64("seq").cast("decimal(38,0)")).alias("checksum"),
    )
    flagged = flag_matching_keys(
        runs, warehouse.read(LOADED_RUNS), LOADED_RUNS.columns, "is_loaded"
    )
    return flagged.withColumns(
        {
            "load_day": utc_day(F.min("began").over(Window.partitionBy("run_id"))),
            "is_pending": ~F.col("is_loaded") & F.col("feed").isin(*stages),
        }
    )


def _count_rows_by_table(dfs_by_table: Mapping[Table, DataFrame]) -> Counter[str]:
    name_dfs = [
        df.selectExpr(f"'{table.name}' AS name") for table, df in dfs_by_table.items()
    ]
    return Counter(
        dict(union_all(name_dfs).groupBy("name").count().collect()) if name_dfs else {}
    )


def _build_log_rows(
    spark: SparkSession, day: date, added_counts: Counter, total_counts: Counter
) -> DataFrame:
    rows = (
        f"(DATE '{day}', '{t.name}', {added_counts[t.name]}, {total_counts[t.name]})"
        for t in STORED_TABLES
    )
    return spark.sql(f"VALUES {', '.join(rows)}").toDF(*LOAD_LOG.columns)
