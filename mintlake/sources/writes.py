"""Copy-on-write table updates: write affected partitions to new folders and update the manifest.

Changes are not visible to readers until the warehouse is published.
"""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Collection, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from mintlake.files import Folder, generate_unique_name
from mintlake.operators.joins import anti_join, union_all
from mintlake.schemas import Table
from mintlake.scratch import materialize
from mintlake.session import run_in_parallel
from mintlake.sources.buckets import write_buckets
from mintlake.sources.layout import (
    Days,
    day_of,
    prune_folders,
    hash_partition_count,
    day_isin,
    is_sink,
    partition_of,
    read_folders,
    shard_of,
    write_table,
)
from mintlake.sources.tables import Tables, Warehouse

TARGET_FILE_BYTES = 128 << 20
APPEND_COMPACTION_BYTES = 32 << 20

# Minimum number of shards or buckets. Increase it before a large load into an empty warehouse.
MIN_SHARDS = "spark.mintlake.minShards"
_DEFAULT_MIN_SHARDS = 8


def append(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    top_up_bytes: int = APPEND_COMPACTION_BYTES,
) -> None:
    """Append rows to a table, compacting small folders in the same write.

    The latest folder of each affected partition is rewritten together with the new rows, up to a
    total of ``top_up_bytes`` of existing data. The manifest therefore grows with data volume rather
    than with the number of loads.
    """
    table = table.written
    rows = table.conform(rows)
    if folders_to_compact := top_up_bytes and _small_folders(
        warehouse, table, rows, top_up_bytes
    ):
        rows = read_folders(warehouse.spark, table, folders_to_compact).union(rows)
    if not table.folder_columns and not table.bucketed_by:
        # Without rebalancing, a selective filter over a large scan writes one tiny file per task.
        rows = rows.hint("rebalance")
    _replace_folders(warehouse, table, folders_to_compact or (), rows)


def replace(
    warehouse: Warehouse, table: Table, rows: DataFrame, like: Table | None = None
) -> None:
    """Overwrite the whole table with ``rows``, which may be derived from the table itself.

    The shard or bucket count is based on the current size of the table, or of ``like`` if provided.
    """
    num_partitions = _table_partition_count(warehouse, table, like)
    _replace_folders(warehouse, table, warehouse.folders(table), rows, num_partitions)


def overwrite_day_partitions(
    warehouse: Warehouse, table: Table, rows: DataFrame, days: Days
) -> None:
    """Delete the existing rows for ``days`` and add ``rows``; other day partitions are retained."""
    table, old_folders = table.written, prune_folders(warehouse.folders(table), days)
    rows = table.conform(rows)
    if unprunable_folders := [
        folder for folder in old_folders if partition_of(folder) is None
    ]:
        existing_rows = read_folders(
            warehouse.spark, table, unprunable_folders, with_day=True
        )
        rows = existing_rows.filter(~day_isin(days)).drop("day").union(rows)
    _replace_folders(warehouse, table, old_folders, rows)


def upsert_by_key(
    warehouse: Warehouse,
    table: Table,
    key: str,
    rows: DataFrame,
    gone: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``rows`` into a sharded table, and delete existing rows whose key is in ``gone``.

    ``rows`` is materialized once and returned for cheap reuse. The same pass observes which shards
    are affected, and only those are read and rewritten.
    """
    folders = warehouse.folders(table)
    observation = Observation()
    num_shards = hash_partition_count(folders) or _table_partition_count(
        warehouse, table
    )
    changes = table.conform(rows).withColumn("_stays", F.lit(True))
    if gone is not None:
        changes = union_all([changes, table.conform(gone)])
    shards = F.collect_set(shard_of(table, num_shards)).alias("shards")
    changes = materialize(changes.observe(observation, shards))
    rows = changes.filter("_stays").drop("_stays")
    if affected_shards := observation.get["shards"]:
        old_folders = prune_folders(folders, affected_shards)
        unchanged_rows = anti_join(
            read_folders(warehouse.spark, table, old_folders), changes, key
        )
        _replace_folders(
            warehouse, table, old_folders, unchanged_rows.union(rows), num_shards
        )
    return rows


def read_matching_partitions(
    tables: Tables, table: Table, rows: DataFrame
) -> DataFrame:
    """Read the shard or day partitions that ``rows`` map to. The result may include other rows."""
    return read_folders(
        tables.spark, table, _find_matching_folders(tables, table, rows)
    )


def read_loaded_by(warehouse: Warehouse, table: Table, load_name: str) -> DataFrame:
    """Read the rows that the named load or stream wrote to this warehouse, using ``loaded_by``."""
    owned_folders = [
        f
        for f in warehouse.folders(table)
        if f.startswith(f"{warehouse.path}/{table.name}/")
    ]
    rows = read_folders(warehouse.spark, table.written, owned_folders)
    return rows.filter(F.col("loaded_by") == load_name).drop("loaded_by")


def copy_in(warehouse: Warehouse, *tables: Table) -> None:
    """Copy referenced seed data into the warehouse, so the tables no longer depend on the seed."""

    def copy_seed_folders(table: Table) -> None:
        if seed_folders := [
            f
            for f in warehouse.folders(table)
            if not (_is_owned_partition(warehouse, f) or is_sink(f))
        ]:
            _replace_folders(
                warehouse,
                table,
                seed_folders,
                read_folders(warehouse.spark, table.written, seed_folders),
            )

    run_in_parallel(
        warehouse.spark, *(partial(copy_seed_folders, table) for table in tables)
    )


def publish_table(warehouse: Warehouse, table: Table, rows: DataFrame) -> DataFrame:
    """Overwrite a table with ``rows``, publish the warehouse, and return the table as written."""
    replace(warehouse, table, rows)
    warehouse.publish()
    return warehouse.read(table)


def write_staged(
    warehouse: Warehouse, table: Table, rows: DataFrame, num_partitions: int = 0
) -> list[str]:
    """Write ``rows`` to new folders and return their paths.

    A nonzero ``num_partitions`` overrides the shard or bucket count.
    """
    num_partitions = (
        num_partitions
        or hash_partition_count(warehouse.folders(table))
        or _table_partition_count(warehouse, table)
    )
    path = new_write_path(warehouse, table)
    if table.bucketed_by:
        path = f"{path}/buckets={num_partitions}"
        write_buckets(rows, table, path, num_partitions)
    else:
        write_table(rows, table.written, path, num_partitions)
    return list_written_folders(warehouse, table, path)


def new_write_path(warehouse: Warehouse, table: Table) -> str:
    """Return a unique output path for a single write to a table."""
    return f"{warehouse.path}/{table.name}/write={generate_unique_name()}"


def list_written_folders(warehouse: Warehouse, table: Table, path: str) -> list[str]:
    """List the leaf folders just written under a path from :func:`new_write_path`."""
    folders = [path]
    for column in table.folder_columns:
        folders = [
            f"{folder}/{name}"
            for folder in folders
            for name in warehouse.root.names_in(_relative_path(warehouse, folder))
            if name.startswith(f"{column}=")
        ]
    if not folders:
        warehouse.root.remove(_relative_path(warehouse, path))
    warehouse.made.update(folders)
    return folders


class ReplacedFolderCleaner:
    """Deletes folders that this run wrote and later replaced, after a grace period for readers.

    Folders written by other runs are never deleted; the ``unlisted_folders`` job reports them.
    """

    def __init__(self, warehouse: Warehouse, retention_seconds: float):
        self._warehouse = warehouse
        self._keep_seconds = retention_seconds
        self._waiting: deque[tuple[float, str]] = deque()

    def sweep(self, replaced_folders: set[str]) -> None:
        """Queue the folders replaced by the latest publish, and delete those past their retention."""
        now, written_folders = time.monotonic(), self._warehouse.made
        self._waiting.extend(
            (now + self._keep_seconds, folder)
            for folder in written_folders & replaced_folders
        )
        written_folders -= replaced_folders
        while self._waiting and self._waiting[0][0] <= now:
            self._remove(self._waiting.popleft()[1])

    def _remove(self, folder: str) -> None:
        """Delete a folder, and its parent ``write=`` folder if no partitions remain in it."""
        root = self._warehouse.root
        relative_path = _relative_path(self._warehouse, folder)
        root.remove(relative_path)
        write_path = relative_path.removesuffix(partition_of(folder))
        if not any("=" in entry for entry in root.names_in(write_path)):
            root.remove(write_path)


def estimate_partition_count(warehouse: Warehouse, folders: Sequence[str]) -> int:
    """Estimate the shard or bucket count from the size of ``folders`` and the target file size."""
    total_bytes = sum(Folder(warehouse.spark, folder).size() for folder in folders)
    min_shards = int(warehouse.spark.conf.get(MIN_SHARDS, str(_DEFAULT_MIN_SHARDS)))
    return max(min_shards, 1 << (total_bytes // TARGET_FILE_BYTES).bit_length())


def _table_partition_count(
    warehouse: Warehouse, table: Table, like: Table | None = None
) -> int:
    is_hash_partitioned = table.sharded_by or table.bucketed_by
    return (
        estimate_partition_count(warehouse, warehouse.folders(like or table))
        if is_hash_partitioned
        else 1
    )


def _replace_folders(
    warehouse: Warehouse,
    table: Table,
    old_folders: Collection[str],
    rows: DataFrame,
    num_partitions: int = 0,
) -> None:
    warehouse.swap(
        table, old_folders, write_staged(warehouse, table, rows, num_partitions)
    )


def _relative_path(warehouse: Warehouse, folder: str) -> str:
    return folder.removeprefix(f"{warehouse.path}/")


def _is_owned_partition(warehouse: Warehouse, folder: str) -> bool:
    return folder.startswith(f"{warehouse.path}/") and partition_of(folder) is not None


def _find_matching_folders(tables: Tables, table: Table, rows: DataFrame) -> list[str]:
    folders = tables.folders(table)
    if not (table.dated_by or table.sharded_by) or not any(map(partition_of, folders)):
        return folders
    partition_col = (
        day_of(table).cast("string")
        if table.dated_by
        else shard_of(table, hash_partition_count(folders))
    )
    partition_values = table.conform(rows).select(partition_col).distinct().collect()
    return prune_folders(folders, [value for (value,) in partition_values])


def _small_folders(
    warehouse: Warehouse, table: Table, rows: DataFrame, max_bytes: int
) -> list[str]:
    matching_folders = _find_matching_folders(warehouse, table, rows)
    latest_by_partition = {
        partition_of(folder): folder
        for folder in matching_folders
        if _is_owned_partition(warehouse, folder)
    }
    by_size = sorted(
        (Folder(warehouse.spark, folder).size(), folder)
        for folder in latest_by_partition.values()
    )
    cumulative_bytes = accumulate(size for size, _ in by_size)
    return [
        folder
        for (_, folder), total in zip(by_size, cumulative_bytes)
        if total <= max_bytes
    ]
