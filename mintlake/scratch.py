"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from mintlake.files import Folder, generate_unique_name
from mintlake.session import raise_if_sibling_failed

_scoped_folders: ContextVar[list[tuple[Folder, str]] | None] = ContextVar(
    "scratch", default=None
)


def scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _temporary_folder()


@cache
def _temporary_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="mintlake-")).as_uri()


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique scratch path for a job that was not given an output directory."""
    return f"{scratch_root(spark)}/output-{generate_unique_name()}"


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, rows_per_file: int | None = None
) -> DataFrame:
    """Write ``rows`` to the scratch directory and read them back, using ``spark`` if given.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the Parquet copy
    supports column pruning and has a known size, which Spark checks before broadcasting. It is
    deleted when the enclosing :func:`scratch_scope` exits, or otherwise when the application does.
    """
    raise_if_sibling_failed()
    spark = spark or rows.sparkSession
    folder = Folder(spark, scratch_root(spark))
    name = f"step-{generate_unique_name()}"
    path = f"{folder.path}/{name}"
    pending_cleanup = _scoped_folders.get()
    if pending_cleanup is not None:
        pending_cleanup.append((folder, name))
    rows.write.option("maxRecordsPerFile", rows_per_file or 0).parquet(path)
    if pending_cleanup is None:
        folder.remove_at_exit(name)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized in the block on exit, so long-running jobs do not accumulate files."""
    pending_cleanup: list[tuple[Folder, str]] = []
    token = _scoped_folders.set(pending_cleanup)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder, name in pending_cleanup:
            folder.remove(name)
