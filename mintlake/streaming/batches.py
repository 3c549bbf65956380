"""Helpers for running streaming queries that keep their state in warehouse tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mintlake.files import Folder
from mintlake.operators.joins import union_all
from mintlake.schemas import RESPONSES, Table
from mintlake.scratch import scratch_scope
from mintlake.session import run_in_parallel
from mintlake.sources.bookmarks import Bookmark
from mintlake.sources.tables import Warehouse, retry_on_conflict
from mintlake.sources.writes import ReplacedFolderCleaner

# Maximum number of files per micro-batch for streams that accept rows in any order.
FILES_PER_BATCH = 10_000

# Retention period for replaced folders, which readers of older table versions may still need.
KEEP_REPLACED_SECONDS = "spark.mintlake.keepReplacedSeconds"
_DEFAULT_KEEP_SECONDS = 6 * 3_600

BatchHandler = Callable[[Warehouse, Mapping[Table, DataFrame]], object]


def start_landing_stream(
    warehouse: Warehouse,
    name: str,
    landing_dir: str,
    tables: Collection[Table],
    handler: BatchHandler,
    every: str | None = None,
    max_files: int | None = FILES_PER_BATCH,
    session: SparkSession | None = None,
) -> StreamingQuery:
    """Call ``handler`` with the rows of new Parquet files under ``<landing_dir>/<table>``.

    Only tables with new rows are passed. The stream itself only discovers new files and reads no
    data columns, so a batch is never copied and each consumer reads only what it needs.

    If files must be processed together, set ``max_files`` to ``None`` and land them atomically:
    write them to a staging folder and then rename that folder into place.
    """
    spark = warehouse.spark
    file_stream = union_all(
        read_landing(spark, landing_dir, table, max_files).select(
            F.lit(table.name).alias("table"), "_metadata.file_path"
        )
        for table in tables
    )

    def process_files(current_warehouse: Warehouse, batch_df: DataFrame) -> None:
        files_by_table = dict(
            batch_df.groupBy("table").agg(F.collect_set("file_path")).collect()
        )
        landed = {
            table: _read_files(
                current_warehouse.spark, table, map(unquote, files_by_table[table.name])
            )
            for table in tables
            if table.name in files_by_table
        }
        if landed:
            handler(current_warehouse, landed)

    return start_publishing_stream(
        warehouse, name, file_stream, process_files, every, session
    )


def start_run_stream(
    warehouse: Warehouse,
    name: str,
    landing_dir: str,
    handler: BatchHandler,
    every: str | None = None,
    runs_per_batch: int | None = None,
    table: Table = RESPONSES,
    session: SparkSession | None = None,
) -> StreamingQuery:
    """Call ``handler`` with the ``table`` rows of complete runs, in run order.

    With ``runs_per_batch``, the stream watches the markers written by :func:`mark_run_ready` and
    processes any backlog that many new runs at a time. Without it, no markers are needed and a
    batch includes all available files. A run marked ready out of order is still loaded.
    """
    if not runs_per_batch:
        return start_landing_stream(
            warehouse, name, landing_dir, [table], handler, every, None, session
        )
    spark = warehouse.spark
    landing = Folder(warehouse.spark, landing_dir)
    landing.make_folder("ready")
    marker_dir = _escape_glob(f"{landing.path}/ready")
    bookmark = Bookmark(f"{name}-last-run")
    run_id_col = F.expr("try_cast(_metadata.file_name AS bigint) AS run_id")

    def process_runs(current_warehouse: Warehouse, batch_df: DataFrame) -> None:
        # Spark orders files by modification time, which can tie. The batch's markers therefore only
        # determine how many pending runs to process, and the lowest ready run IDs are selected.
        batch_runs = [run for (run,) in batch_df.distinct().collect()]
        last_run = bookmark.read(current_warehouse)
        pending_df = spark.read.text(marker_dir).select(run_id_col).dropna().distinct()
        pending_df = (
            pending_df
            if last_run is None
            else pending_df.filter(F.col("run_id") > last_run)
        )
        next_runs = [
            run for (run,) in pending_df.orderBy("run_id").take(len(batch_runs))
        ]
        late_runs = [
            run for run in batch_runs if last_run is not None and run <= last_run
        ]
        if folders := list(
            filter(
                landing.exists,
                (run_folder(run, table) for run in late_runs + next_runs),
            )
        ):
            paths = (f"{landing.path}/{folder}" for folder in folders)
            handler(
                current_warehouse,
                {table: _read_files(current_warehouse.spark, table, paths)},
            )
        if next_runs:
            bookmark.write(current_warehouse, next_runs[-1])

    marker_stream = spark.readStream.option("maxFilesPerTrigger", runs_per_batch).text(
        marker_dir
    )
    return start_publishing_stream(
        warehouse,
        f"{name}-runs",
        marker_stream.select(run_id_col).dropna(),
        process_runs,
        every,
        session,
    )


def run_folder(run_id: int, table: Table = RESPONSES) -> str:
    """Return the path of a run's Parquet folder, relative to the landing folder."""
    return f"{table.name}/run={run_id}"


def mark_run_ready(spark: SparkSession, landing_dir: str, run_id: int) -> None:
    """Mark a :func:`run_folder` as complete by writing the run ID to ``ready/<run_id>``."""
    landing = Folder(spark, landing_dir)
    if not landing.exists(f"ready/{run_id}"):
        landing.create_text(f"ready/{run_id}", f"{run_id}\n")


def read_landing(
    spark: SparkSession, landing_dir: str, table: Table, max_files: int | None
) -> DataFrame:
    """Read the Parquet files under ``<landing_dir>/<table>`` as a streaming DataFrame."""
    rate_limit_options = {"maxFilesPerTrigger": max_files} if max_files else {}
    reader = spark.readStream.schema(table.ddl).options(
        recursiveFileLookup=True, **rate_limit_options
    )
    return reader.parquet(f"{landing_dir}/{table.name}")


def with_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    """Set the trigger interval to ``every`` (e.g. ``"1 minute"``), or use ``availableNow`` if unset."""
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_publishing_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    handler: Callable[[Warehouse, DataFrame], object],
    every: str | None = None,
    session: SparkSession | None = None,
) -> StreamingQuery:
    """Start a stream that applies each micro-batch to the latest tables and publishes the result.

    The batch ID is committed atomically with the tables, which makes replays after a restart
    idempotent: an uncommitted batch is applied and a committed one is skipped.

    Batches are processed in ``session`` if given; the streaming query stays in its own session.
    """
    current_warehouse = warehouse.reopen(session)
    spark = current_warehouse.spark
    bookmark = Bookmark(f"{name}-last-batch")
    retention_seconds = float(
        spark.conf.get(KEEP_REPLACED_SECONDS, str(_DEFAULT_KEEP_SECONDS))
    )
    cleaner = ReplacedFolderCleaner(current_warehouse, retention_seconds)
    last_batch_id = bookmark.read(current_warehouse)

    def apply_and_publish(batch_df: DataFrame, batch_id: int) -> None:
        previous_folders = current_warehouse.all_folders()
        with scratch_scope():
            run_in_parallel(
                spark,
                lambda: handler(current_warehouse, batch_df),
                lambda: bookmark.write(current_warehouse, batch_id),
            )
        current_warehouse.publish()
        cleaner.sweep(previous_folders - current_warehouse.all_folders())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if last_batch_id is None or batch_id > last_batch_id:
            current_warehouse.refresh()
            retry_on_conflict(
                current_warehouse, lambda: apply_and_publish(batch_df, batch_id)
            )
        elif batch_id < last_batch_id:
            raise RuntimeError(
                f"the checkpoint of {name} is older than the published tables"
            )

    writer = with_trigger(stream_df.writeStream.foreachBatch(process_batch), every)
    return writer.start(checkpointLocation=f"{warehouse.path}/_checkpoints/{name}")


def _read_files(spark: SparkSession, table: Table, paths: Collection[str]) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(*map(_escape_glob, paths))


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark reads the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
