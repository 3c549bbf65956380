"""Physical table layout, based on Spark's native partitioning and bucketing.

Parquet files are immutable, so every write goes to a new folder::

    discord/write=41f0…/part-….parquet
    nft_market/write=90ab…/day=2024-01-30/part-….parquet
    nfts/write=5d1c…/shard=3-of-8/part-….parquet
    sale_signatures/write=77e2…/buckets=8/part-…_00003.c000.parquet
    nft_market/stream=0c3d…/                  streaming Parquet sink, managed by Spark
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintlake.functions.times import block_day, utc_day
from mintlake.operators.joins import union_all
from mintlake.schemas import Table

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_WRITE_PATH_PATTERN = re.compile(r"(.*)/write=[^/]+((?:/\w+=[^/]*)*)")
_SINK_PATH_PATTERN = re.compile(r".*/stream=[^/]+")
_HASH_PARTITION_COUNT_PATTERN = re.compile(r".*/(?:shard=\d+-of-|buckets=)(\d+)")

Days = Collection[date | None]


def day_of(table: Table) -> Column:
    """Return each row's UTC partition day in a date-partitioned table; null without a timestamp."""
    time_col = F.col(table.dated_by)
    return (
        utc_day(time_col)
        if table.types[table.dated_by] == "timestamp"
        else block_day(time_col)
    )


def collect_partition_days(df: DataFrame, table: Table) -> Days:
    """Collect the distinct partition days in ``df``. The result is small: one value per day."""
    return [day for (day,) in df.select(day_of(table)).distinct().collect()]


def day_isin(days: Days) -> Column:
    """Build a predicate that checks whether ``day`` is in ``days``, where ``None`` matches null."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days if day)
    return F.expr(
        f"IF(day IS NULL, {None in days}, {f'day IN ({date_literals})' if date_literals else False})"
    )


def shard_of(table: Table, num_shards: int) -> Column:
    """Return each row's shard partition value for a table with ``num_shards`` shards."""
    return F.expr(
        f"concat(string(pmod(xxhash64({table.sharded_by}), {num_shards})), '-of-{num_shards}')"
    )


def hash_partition_count(folders: Sequence[str]) -> int | None:
    """Parse the shard or bucket count from a table's folder paths, or return ``None`` if absent."""
    return next(
        (
            int(match[1])
            for f in folders
            if (match := _HASH_PARTITION_COUNT_PATTERN.fullmatch(f))
        ),
        None,
    )


def partition_of(folder: str) -> str | None:
    """Return the partition suffix of a folder path, such as ``/day=2024-01-30``.

    The suffix is empty for unpartitioned tables and ``None`` for exports and streaming sinks.
    """
    match = _WRITE_PATH_PATTERN.fullmatch(folder)
    return match and match[2]


def is_sink(folder: str) -> bool:
    """Return whether the folder is a streaming file sink, which keeps its own commit log."""
    return bool(_SINK_PATH_PATTERN.fullmatch(folder))


def prune_folders(
    folders: Sequence[str], partition_values: Collection[object]
) -> list[str]:
    """Return the folders that may contain rows for the given days or shards."""
    suffixes = tuple(f"={value or NULL_PARTITION}" for value in partition_values)
    return [f for f in folders if partition_of(f) is None or f.endswith(suffixes)]


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the schema of ``table``."""
    return table.conform(spark.range(0).select().limit(0))


def write_table(df: DataFrame, table: Table, path: str, num_shards: int = 1) -> None:
    """Write ``df`` to a new folder using the table's partitioning.

    Rebalancing yields a few well-sized files per partition and splits skewed partitions across tasks.
    """
    df = table.conform(df)
    if table.dated_by:
        df = df.withColumn("day", day_of(table)).hint(
            "rebalance", *table.folder_columns
        )
    if table.sharded_by:
        df = df.withColumn("shard", shard_of(table, num_shards)).hint(
            "rebalance", "shard"
        )
    write_without_shuffle(df, table, path)


def write_without_shuffle(df: DataFrame, table: Table, path: str) -> None:
    """Write ``df`` without repartitioning. It must already have the table's partition columns."""
    df.write.parquet(
        path, partitionBy=table.folder_columns, compression=table.compression
    )


def read_folders(
    spark: SparkSession, table: Table, folders: Sequence[str], with_day: bool = False
) -> DataFrame:
    """Read the given folders of a table. Filtering the result on ``day`` prunes partitions."""
    folders_by_base_path, dfs = defaultdict(list), []
    partitioned_ddl = f"{table.ddl}, day date" if table.dated_by else table.ddl
    for folder in folders:
        if match := _WRITE_PATH_PATTERN.fullmatch(folder):
            folders_by_base_path[match[1]].append(folder)
        else:
            dfs.append(
                spark.read.schema(
                    partitioned_ddl if is_sink(folder) else table.ddl
                ).parquet(folder)
            )
    for base_path, paths in folders_by_base_path.items():
        dfs.append(
            spark.read.schema(f"{partitioned_ddl}, write string").load(
                paths, "parquet", basePath=base_path
            )
        )

    def select_table_columns(df: DataFrame) -> DataFrame:
        if with_day:
            return df.select(*table.columns, _day_column(df, table))
        return df if df.columns == table.columns else df.selectExpr(*table.columns)

    df = union_all(map(select_table_columns, dfs or [empty_table(spark, table)]))
    # Partition paths do not distinguish empty strings from null, and this column is never null.
    return (
        df.fillna({table.divided_by: ""})
        if table.divided_by and folders_by_base_path
        else df
    )


def _day_column(df: DataFrame, table: Table) -> Column:
    return F.col("day") if "day" in df.columns else day_of(table).alias("day")
