"""Merge curated records, which have more collection metadata than any feed, into the catalogue."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintlake.functions.times import as_utc
from mintlake.merges.catalogue import merge_catalogue, reject_unknown_marketplaces
from mintlake.operators.numbering import number_rows
from mintlake.schemas import MARKETPLACES, NFTS, REJECTS, Table
from mintlake.scratch import materialize, scratch_scope
from mintlake.session import run_in_parallel
from mintlake.settings import AS_OF
from mintlake.sources.tables import Warehouse, open_warehouse
from mintlake.sources.writes import append, upsert_by_key

_NON_CURATED_COLUMNS = ("nft_id", "website", "created_at", "discord_invalid")
CURATED_RECORDS = Table(
    "curated_records",
    {c: dtype for c, dtype in NFTS.types.items() if c not in _NON_CURATED_COLUMNS},
)


def load_curated_catalogue(
    spark: SparkSession,
    data_dir: str,
    records_dir: str,
    out_dir: str | None = None,
    order: Sequence[str] = ("seq",),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Merge the Parquet records in ``records_dir``, sorted by ``order``. Return the catalogue."""
    records = spark.read.parquet(records_dir)
    return merge_curated(
        open_warehouse(spark, data_dir, out_dir), records, order, as_of
    )


def merge_curated(
    warehouse: Warehouse,
    records: DataFrame,
    order: Sequence[str],
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Merge the :data:`CURATED_RECORDS` columns into the catalogue, then publish and return it.

    The feed merge rules apply: a new collection takes all values from its first record, and an
    existing one only has nulls in its links and mint terms filled. A record is rejected if its
    symbol belongs to another name, or if it would create a collection on an unknown marketplace.
    A rejected record's ``seq`` is its 1-based row number when sorted by ``order``.
    """
    nfts = warehouse.read(NFTS)
    with scratch_scope():
        numbered = number_rows(records, order, "seq").select(
            *(
                F.col(column).cast(dtype)
                for column, dtype in CURATED_RECORDS.types.items()
            ),
            F.lit(0).alias("run_id"),
            "seq",
            F.lit(0).alias("position"),
            F.lit("curated").alias("stage"),
            F.lit(as_utc(as_of)).alias("fetched_at"),
            F.lit(None).cast("string").alias("reason"),
        )
        validated = reject_unknown_marketplaces(
            numbered, nfts, warehouse.read(MARKETPLACES)
        )
        merge = merge_catalogue(nfts, materialize(validated))
        run_in_parallel(
            warehouse.spark,
            lambda: upsert_by_key(
                warehouse, NFTS, "nft_id", merge.marked().filter("is_changed")
            ),
            lambda: append(warehouse, REJECTS, merge.rejects),
        )
    warehouse.publish()
    return warehouse.read(NFTS)
