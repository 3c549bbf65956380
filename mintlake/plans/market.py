"""Reports on metrics published by the marketplace: floor prices, listings and volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mintlake.functions.amounts import to_base_units, to_coins
from mintlake.functions.sales import filter_completed_sales
from mintlake.functions.times import SECONDS_PER_DAY, block_timestamp, utc_day
from mintlake.merges.screening import filter_valid
from mintlake.operators.intervals import trailing_window_totals
from mintlake.operators.joins import lookup_join
from mintlake.operators.picking import last_per_key
from mintlake.operators.ranks import exact_median
from mintlake.operators.running import find_hot_keys
from mintlake.operators.snapshots import earliest_snapshot, join_as_of
from mintlake.plans.reports import (
    REPORTED_METRICS,
    read_latest_snapshots,
    scale_amounts,
)
from mintlake.schemas import MARKETPLACES, NFT_ACTIVITY, NFT_MARKET, NFTS, RESPONSES
from mintlake.scratch import materialize
from mintlake.sources.feeds import read_collections
from mintlake.sources.responses import RECORD_ORDER
from mintlake.sources.tables import open_tables


def latest_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest market snapshot in coins, even if it has no volume."""
    return scale_amounts(
        read_latest_snapshots(open_tables(spark, data_dir), NFT_MARKET)
    )


def earliest_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's earliest snapshot in coins, as the baseline for ``latest_market``."""
    history = open_tables(spark, data_dir).read(NFT_MARKET)
    return scale_amounts(earliest_snapshot(history, "nft_symbol"))


def daily_floor_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collection's open, high, low and close floor price per UTC day, in coins.

    ``close_ratio`` is the close divided by the close of the collection's previous bar.
    """
    floors = priced_snapshots(open_tables(spark, data_dir).read(NFT_MARKET)).distinct()
    snapshot_order = F.struct("created_at", "seq")
    bars = (
        floors.withColumn("price", to_coins("floor_price"))
        .groupBy("nft_symbol", utc_day(F.col("created_at")).alias("day"))
        .agg(
            F.count("*").alias("samples"),
            F.min_by("price", snapshot_order).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max_by("price", snapshot_order).alias("close_price"),
        )
    )
    # With one row per day, window partitions stay small even for the busiest collection.
    previous_close = F.lag("close_price").over(
        Window.partitionBy("nft_symbol").orderBy("day")
    )
    return bars.withColumn("close_ratio", F.col("close_price") / previous_close)


def sales_against_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each sale to the floor price, with no staleness limit, and compute their ratio."""
    tables = open_tables(spark, data_dir)
    sales = filter_completed_sales(tables.read(NFT_ACTIVITY), "blocktime").select(
        "activity_id",
        "nft_symbol",
        block_timestamp(F.col("blocktime")).alias("sold_at"),
        "price",
    )
    floors = priced_snapshots(tables.read(NFT_MARKET))
    floor_price = to_coins("snapshot.floor_price")
    return join_as_of(sales, floors, "nft_symbol", "sold_at", "activity_id").select(
        *sales.columns,
        F.col("snapshot.created_at").alias("floor_at"),
        floor_price.alias("floor_price"),
        (F.col("price") / floor_price).alias("price_to_floor"),
    )


def reported_average_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reported 24-hour average price with the average of stored sales in that window.

    A ``ratio`` far from 1, or no sales at all, indicates that one of the sources is missing trades.
    """
    tables = open_tables(spark, data_dir)
    snapshots = priced_snapshots(tables.read(NFT_MARKET), "average_24h_price")
    sales = filter_completed_sales(
        tables.read(NFT_ACTIVITY), "blocktime", "price"
    ).selectExpr(
        "nft_symbol", "activity_id AS id", "blocktime AS second", "price AS amount"
    )
    symbols = sales.select("nft_symbol").union(snapshots.select("nft_symbol"))
    totals = trailing_window_totals(
        snapshots.distinct()
        .withColumnRenamed("seq", "id")
        .withColumn("second", F.unix_seconds("created_at")),
        sales,
        "nft_symbol",
        SECONDS_PER_DAY,
        find_hot_keys(symbols, ["nft_symbol"]),
    )
    reported_average = to_coins("average_24h_price")
    stored_average = F.try_divide(F.col("amount").cast("double"), "events")
    return totals.select(
        F.col("id").alias("seq"),
        "nft_symbol",
        "created_at",
        reported_average.alias("reported_average"),
        F.col("events").alias("sale_count"),
        stored_average.alias("stored_average"),
        (stored_average / reported_average).alias("ratio"),
    )


def mint_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current floor prices with mint prices, by minting marketplace and month."""
    tables = open_tables(spark, data_dir)
    floors = read_latest_snapshots(tables, NFT_MARKET, "floor_price").filter(
        "floor_price > 0"
    )
    returns = materialize(
        tables.read(NFTS)
        .filter("mint_price > 0")
        .join(floors, "nft_symbol")
        .select(
            "mint_marketplace_id",
            F.trunc(utc_day(F.col("mint_date")), "month").alias("mint_month"),
            (F.col("floor_price") < to_base_units("mint_price")).alias("is_below_mint"),
            (to_coins("floor_price") / F.col("mint_price")).alias("multiple"),
        )
    )
    cohort_key = ["mint_marketplace_id", "mint_month"]
    counts = returns.groupBy(cohort_key).agg(
        F.count("*").alias("collections"),
        F.count_if("is_below_mint").alias("below_mint"),
    )
    medians = exact_median(returns, cohort_key, "multiple", "median_multiple")
    marketplace_names = tables.read(MARKETPLACES).selectExpr(
        "marketplace_id AS mint_marketplace_id", "name AS marketplace"
    )
    return (
        lookup_join(counts, medians, cohort_key, nulls_match=True)
        .join(marketplace_names, "mint_marketplace_id", "left")
        .select(
            *cohort_key, "marketplace", "collections", "below_mint", "median_multiple"
        )
    )


def category_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collection count and all-time volume in coins for each category."""
    tables = open_tables(spark, data_dir)
    return (
        collection_categories(spark, data_dir)
        .join(
            read_latest_snapshots(tables, NFT_MARKET, "total_volume"),
            "nft_symbol",
            "left",
        )
        .groupBy("category")
        .agg(
            F.count("*").alias("collections"),
            F.count("total_volume").alias("with_volume"),
            F.sum("total_volume").alias("total_volume"),
        )
        .withColumn("total_volume", to_coins("total_volume"))
    )


def collection_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per symbol and category, from each symbol's latest fetched category list.

    Categories are lower-cased and trimmed. The catalogue load does not persist these lists.
    """
    records = filter_valid(
        read_collections(open_tables(spark, data_dir).read(RESPONSES))
    )
    category_lists = records.select("nft_symbol", "categories", *RECORD_ORDER).dropna()
    normalized = F.array_distinct(
        F.transform("categories", lambda name: F.lower(F.trim(name)))
    )
    return (
        last_per_key(category_lists, ["nft_symbol"], RECORD_ORDER)
        .select("nft_symbol", F.explode(normalized).alias("category"))
        .filter("category != ''")
    )


def priced_snapshots(market: DataFrame, price_column: str = "floor_price") -> DataFrame:
    """Return market snapshots that have a symbol, a timestamp and a positive ``price_column``.

    The other metric columns are dropped.
    """
    is_valid = (
        f"nft_symbol IS NOT NULL AND created_at IS NOT NULL AND {price_column} > 0"
    )
    return market.filter(is_valid).drop(
        *(set(REPORTED_METRICS[NFT_MARKET]) - {price_column})
    )
