"""Read and write bucketed tables, which can be joined on the bucket key without being shuffled.

Spark keeps bucketing metadata only in its catalog, so the directories are registered as an external
table for the duration of each read or write. Dropping an external table does not delete its files.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from mintlake.files import generate_unique_name
from mintlake.schemas import Table
from mintlake.sources.layout import hash_partition_count


def write_buckets(df: DataFrame, table: Table, path: str, num_buckets: int) -> None:
    """Write ``df`` to a new directory with at most one file per bucket, sorted by the bucket key."""
    key = table.bucketed_by
    # Repartitioning and bucketing use the same hash, so each task writes exactly one bucket.
    writer = (
        table.conform(df)
        .repartition(num_buckets, key)
        .write.bucketBy(num_buckets, key)
        .sortBy(key)
    )
    if table.compression:
        writer = writer.option("compression", table.compression)
    with _temporary_table_name(df.sparkSession, table) as table_name:
        writer.saveAsTable(table_name, "parquet", path=path)


@contextmanager
def reading_buckets(
    spark: SparkSession, table: Table, folders: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield a DataFrame over one or more bucketed directories. Actions must run inside the block."""
    key = table.bucketed_by
    base_path = folders[0].rpartition("/write=")[0]
    partition_specs = (
        f"PARTITION (folder = {i}) LOCATION {_quote_sql_string(path)}"
        for i, path in enumerate(folders)
    )
    with _temporary_table_name(spark, table) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({table.ddl}, folder int) USING parquet PARTITIONED BY (folder)
            CLUSTERED BY ({key}) SORTED BY ({key}) INTO {hash_partition_count(folders)} BUCKETS
            LOCATION {_quote_sql_string(base_path)}"""
        )
        spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}")
        yield spark.table(table_name).drop("folder")


@contextmanager
def _temporary_table_name(spark: SparkSession, table: Table) -> Iterator[str]:
    table_name = f"mintlake_{table.name}_{generate_unique_name()}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _quote_sql_string(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
