"""Table storage: plain exports used as seed data, and the warehouse that jobs write to.

A load updates several tables, and each write goes to a new folder. The load commits by publishing a
small manifest, such as ``_published/00000002.json``, that lists the folders of every table. Readers
use the latest manifest, so an interrupted load is never visible and can safely be rerun.
"""

from __future__ import annotations

import json
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from copy import copy
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintlake.files import Folder
from mintlake.functions.times import as_utc
from mintlake.schemas import LOAD_STATE, MARKETPLACES, RESPONSES, STORED_TABLES, Table
from mintlake.scratch import new_output_folder
from mintlake.sources.layout import Days, prune_folders, day_isin, read_folders

# Tables that a new warehouse inherits from its seed. Reports and streaming state are not inherited.
_INHERITED_TABLES = (*STORED_TABLES, MARKETPLACES, RESPONSES, *LOAD_STATE)
_MAX_ATTEMPTS = 5


class ConcurrentPublishError(FileExistsError):
    """Raised when another job has published since this job read the manifest."""


class Tables(ABC):
    """A set of tables that can be read with their declared schemas."""

    spark: SparkSession

    @abstractmethod
    def folders(self, table: Table) -> list[str]:
        """Return the full paths of a table's data folders."""

    def read(self, table: Table) -> DataFrame:
        """Read all rows of a table."""
        return read_folders(self.spark, table, self.folders(table))

    def read_with_day(self, table: Table) -> DataFrame:
        """Read a date-partitioned table with its ``day`` column, to allow partition pruning."""
        return read_folders(self.spark, table, self.folders(table), with_day=True)

    def read_since(self, table: Table, since: datetime) -> DataFrame:
        """Read rows on or after the UTC day of ``since``, plus rows with a null timestamp."""
        is_recent = F.col("day").isNull() | (F.col("day") >= as_utc(since).date())
        return self.read_with_day(table).filter(is_recent).drop("day")

    def read_days(self, table: Table, days: Days) -> DataFrame:
        """Read the given day partitions; ``None`` selects rows with a null timestamp."""
        df = read_folders(
            self.spark, table, prune_folders(self.folders(table), days), with_day=True
        )
        return df.filter(day_isin(days)).drop("day")


class Export(Tables):
    """A folder with one ``<table>.parquet`` file or folder per table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Folder(spark, path)

    def holds(self, table: Table) -> bool:
        # Assume the nine stored tables exist, so that a mistyped path fails on read.
        return table in STORED_TABLES or self._root.exists(f"{table.name}.parquet")

    def folders(self, table: Table) -> list[str]:
        return [f"{self._root.path}/{table.name}.parquet"]


class Warehouse(Tables):
    """A snapshot of the latest published manifest, plus this instance's unpublished changes.

    A new warehouse initially references the folders of its ``seed``; a table with no folders is
    empty. ``after_write`` is called with the table name after each write and may raise to abort the
    job. ``made`` tracks the folders written by this instance and its reopened copies.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seed: str | None = None,
        after_write: Callable[[str], None] | None = None,
    ):
        self.spark, self.root = spark, Folder(spark, path)
        self.path = self.root.path
        self.made: set[str] = set()
        self._seed = seed
        self._after_write = after_write
        self._lock = threading.Lock()
        self.version = int(
            (self.root.last_match("_published/*.json") or "0").removesuffix(".json")
        )
        self.refresh()

    def refresh(self) -> None:
        """Load the latest manifest, discarding any unpublished changes."""
        while self.root.exists(_manifest_path(self.version + 1)):
            self.version += 1
        manifest_json = (
            self.root.read_text(_manifest_path(self.version)) if self.version else "{}"
        )
        self._folders: dict[str, list[str]] = {
            name: [
                folder if ":/" in folder else f"{self.path}/{folder}"
                for folder in folders
            ]
            for name, folders in json.loads(manifest_json).get("folders", {}).items()
        }
        if self._seed and not self._folders:
            seed = open_tables(self.spark, self._seed)
            self._folders = {
                t.name: seed.folders(t) for t in _INHERITED_TABLES if seed.holds(t)
            }

    def reopen(self, spark: SparkSession | None = None) -> Warehouse:
        """Return a new instance at the latest published version, using ``spark`` if provided."""
        reopened = copy(self)
        reopened.spark = spark or self.spark
        reopened.refresh()
        return reopened

    def holds(self, table: Table) -> bool:
        return table.name in self._folders

    def folders(self, table: Table) -> list[str]:
        return list(self._folders.get(table.name, ()))

    def all_folders(self) -> set[str]:
        return {folder for folders in self._folders.values() for folder in folders}

    def swap(
        self, table: Table, old_folders: Collection[str], new_folders: Sequence[str]
    ) -> None:
        """Remove ``old_folders`` from a table's manifest entry and append ``new_folders``."""
        with self._lock:
            current_folders, old_folders = self.folders(table), set(old_folders)
            if not old_folders.issubset(current_folders):
                raise ValueError(f"folders of {table.name} were replaced twice")
            self._folders[table.name] = [
                *(f for f in current_folders if f not in old_folders),
                *new_folders,
            ]
        if self._after_write:
            self._after_write(table.name)

    def drop(self, *tables: Table) -> None:
        """Remove tables from the manifest."""
        for table in tables:
            self._folders.pop(table.name, None)

    def publish(self) -> None:
        """Commit this instance's manifest as the next version, making it visible to readers."""
        folders = {
            name: [folder.removeprefix(f"{self.path}/") for folder in folders]
            for name, folders in self._folders.items()
        }
        manifest_json = json.dumps(
            {"version": self.version + 1, "folders": folders}, indent=1
        )
        try:
            self.root.create_text(_manifest_path(self.version + 1), manifest_json)
        except FileExistsError as error:
            raise ConcurrentPublishError(*error.args) from None
        self.version += 1


def open_tables(spark: SparkSession, data_dir: str) -> Export | Warehouse:
    """Open a folder for reading, whether it is an export or a warehouse."""
    warehouse = Warehouse(spark, data_dir)
    return warehouse if warehouse.version else Export(spark, data_dir)


def open_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Warehouse:
    """Open a job's output warehouse, seeding it from ``data_dir`` if it is new."""
    return Warehouse(spark, out_dir or new_output_folder(spark), seed=data_dir)


def open_published(spark: SparkSession, out_dir: str) -> Warehouse:
    """Open an existing warehouse, raising ``FileNotFoundError`` if it has no published version."""
    warehouse = Warehouse(spark, out_dir)
    if not warehouse.version:
        raise FileNotFoundError(f"nothing has been published in {out_dir}")
    return warehouse


def retry_on_conflict[Result](
    warehouse: Warehouse, job: Callable[[], Result]
) -> Result:
    """Run ``job``, refreshing the warehouse and retrying if another job publishes first."""
    for _ in range(_MAX_ATTEMPTS - 1):
        try:
            return job()
        except ConcurrentPublishError:
            warehouse.refresh()
    return job()


def _manifest_path(version: int) -> str:
    return f"_published/{version:08d}.json"
