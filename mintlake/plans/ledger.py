"""Incremental load state: processed response ranges and high-water marks for assigned ids."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintlake.operators.joins import union_all
from mintlake.operators.ranges import flag_covered, merge_ranges
from mintlake.schemas import HIGHEST_IDS, LOADED_RANGES, NFT_MARKET, STORED_TABLES
from mintlake.sources.layout import is_sink, read_folders
from mintlake.sources.tables import Warehouse
from mintlake.sources.writes import append, replace


def pending_responses(
    warehouse: Warehouse, responses: DataFrame, stages: Collection[str]
) -> tuple[DataFrame, set[str]]:
    """Return the deduplicated, unloaded responses for ``stages``, and the stages that have any.

    Only sequence numbers are checked against the loaded ranges. Usually every new number is above
    every loaded one, in which case a filter pushed down to the scan is enough to select them.
    """
    responses = responses.filter(F.col("feed").isin(*stages))
    min_seq, max_seq = (
        responses.select(agg_fn("seq")).scalar() for agg_fn in (F.min, F.max)
    )
    # The market stream's sink grows with every batch, and only a market load has to read it.
    loaded = (
        loaded_ranges(warehouse)
        if "market" in stages
        else warehouse.read(LOADED_RANGES)
    )
    loaded = loaded.filter((F.col("last") >= min_seq) & (F.col("first") <= max_seq))
    min_pending_seq, max_loaded_seq, pending_stages, has_duplicates = (
        flag_covered(
            responses.select("seq", "feed"), loaded, "feed", "seq", "is_loaded"
        )
        .groupBy(F.expr("IF(is_loaded, NULL, seq)"), "feed", "is_loaded")
        .agg(F.max("seq").alias("seq"), F.count("*").alias("count"))
        .selectExpr(
            "min(seq) FILTER (WHERE NOT is_loaded)",
            "max(seq) FILTER (WHERE is_loaded)",
            "collect_set(feed) FILTER (WHERE NOT is_loaded)",
            "bool_or(count > 1) FILTER (WHERE NOT is_loaded)",
        )
        .first()
    )
    pending = responses.filter(F.col("seq") >= min_pending_seq)
    if (
        pending_stages
        and max_loaded_seq is not None
        and max_loaded_seq >= min_pending_seq
    ):
        pending = filter_unloaded(pending, loaded)
    return pending.dropDuplicates(["seq"]) if has_duplicates else pending, set(
        pending_stages
    )


def filter_unloaded(responses: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return the responses outside all ``loaded`` ranges. Supports streaming ``responses``."""
    flagged = flag_covered(responses, loaded, "feed", "seq", "is_loaded")
    return flagged.filter("NOT is_loaded").drop("is_loaded")


def loaded_ranges(warehouse: Warehouse) -> DataFrame:
    """Return the recorded ranges merged with the sequence numbers in the market stream's sink."""
    recorded = warehouse.read(LOADED_RANGES)
    if not (sinks := market_sinks(warehouse)):
        return recorded
    streamed = read_folders(warehouse.spark, NFT_MARKET, sinks).selectExpr(
        "'market'", "seq", "seq"
    )
    return merge_ranges(recorded.union(streamed), ["feed"])


def record_loaded(
    warehouse: Warehouse, responses: DataFrame, stages: Collection[str]
) -> None:
    """Mark all ``responses`` for ``stages`` as processed, whether applied or rejected.

    Sequence numbers are unique across feeds, so a feed's range may span other feeds' responses.
    A run with contiguous numbers therefore needs one row per feed, however they are interleaved.
    """
    feed = F.when(F.col("feed").isin(*stages), F.col("feed")).alias("feed")
    seq_ranges = responses.select(
        feed, F.col("seq").alias("first"), F.col("seq").alias("last")
    )
    new = merge_ranges(seq_ranges, [], F.collect_set("feed").alias("feeds"))
    ranges = warehouse.read(LOADED_RANGES).union(
        new.selectExpr("explode(feeds)", "first", "last")
    )
    replace(warehouse, LOADED_RANGES, merge_ranges(ranges, ["feed"]))


def market_sinks(warehouse: Warehouse) -> list[str]:
    """Return the market history folders managed by a streaming Parquet sink."""
    return list(filter(is_sink, warehouse.folders(NFT_MARKET)))


def close_market_sinks(warehouse: Warehouse) -> None:
    """Move the stopped market stream's output into regular table folders and mark it as loaded."""
    if sinks := market_sinks(warehouse):
        replace(warehouse, LOADED_RANGES, loaded_ranges(warehouse))
        append(
            warehouse,
            NFT_MARKET,
            read_folders(warehouse.spark, NFT_MARKET.written, sinks),
        )
        warehouse.swap(NFT_MARKET, sinks, [])


def read_existing_ids(warehouse: Warehouse, column: str) -> list[DataFrame]:
    """Read the ids from all tables, so new rows never reuse an id that orphaned rows reference.

    History tables are scanned only if no high-water mark has been recorded yet.
    """
    tables = [table for table in STORED_TABLES if column in table.types]
    if warehouse.holds(HIGHEST_IDS[column]):
        tables = [
            HIGHEST_IDS[column],
            *(table for table in tables if not table.dated_by),
        ]
    return [warehouse.read(table).select(column) for table in tables]


def record_highest_id(warehouse: Warehouse, column: str, *holders: DataFrame) -> None:
    """Record the maximum id in ``holders``, which must include :func:`read_existing_ids` output."""
    ids = union_all(df.select(column) for df in holders)
    replace(warehouse, HIGHEST_IDS[column], ids.agg(F.max(column).alias(column)))
