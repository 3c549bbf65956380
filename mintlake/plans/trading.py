"""Sales reports by day, venue, token and wallet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from mintlake.functions.amounts import sum_amounts
from mintlake.functions.sales import TOKEN_KEY, filter_completed_sales
from mintlake.functions.text import UNDEFINED
from mintlake.functions.times import SECONDS_PER_DAY, block_day, block_timestamp
from mintlake.operators.joins import lookup_join
from mintlake.operators.picking import last_per_key
from mintlake.operators.ranks import exact_median
from mintlake.operators.running import (
    find_hot_keys,
    max_before,
    with_running_aggregates,
)
from mintlake.schemas import NFT_ACTIVITY, TOTAL_TYPE
from mintlake.scratch import materialize
from mintlake.sources.tables import open_tables

_TOP_HOLDER_COUNT = 10


def read_sales(spark: SparkSession, data_dir: str, *required_cols: str) -> DataFrame:
    """Read completed sales, dropping rows with a null in any of ``required_cols``."""
    return filter_completed_sales(
        open_tables(spark, data_dir).read(NFT_ACTIVITY), *required_cols
    )


def trailing_week_window() -> WindowSpec:
    """Return a 7-day window ending on the current day. Expects one row per collection and day."""
    return (
        Window.partitionBy("nft_symbol").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    )


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sale and wallet counts, volume and exact median price per collection and UTC day.

    ``volume_7d`` is the rolling sum over that day and the previous six.
    """
    group_cols = ["nft_symbol", "day"]
    day = block_day(F.col("blocktime"))
    sales = read_sales(spark, data_dir, "blocktime").withColumn("day", day)
    wallet_totals = (
        _explode_sale_wallets(sales, *group_cols)
        .groupBy(*group_cols, "wallet")
        .agg(
            F.count_if("is_buyer").alias("buys"),
            F.bool_or(~F.col("is_buyer")).alias("has_sold"),
            F.expr("sum(price) FILTER (WHERE is_buyer) AS spent"),
        )
    )
    daily_totals = wallet_totals.groupBy(group_cols).agg(
        F.sum("buys").alias("sale_count"),
        F.count_if(F.col("buys") > 0).alias("buyers"),
        F.count_if("has_sold").alias("sellers"),
        sum_amounts("spent").alias("volume"),
    )
    return daily_totals.join(
        exact_median(sales, group_cols, "price", "median_price"), group_cols, "left"
    ).withColumn("volume_7d", F.sum("volume").over(trailing_week_window()))


def source_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly sale count and volume share of each trading venue.

    A null ``week`` or ``source`` marks a total row; sales without a venue count as ``undefined``.
    Sales with an out-of-range timestamp have no week and count only in the totals across weeks.
    """
    weekly = (
        read_sales(spark, data_dir, "blocktime")
        .groupBy(
            F.trunc(block_day(F.col("blocktime")), "week").alias("week"),
            F.coalesce("source", F.lit(UNDEFINED)).alias("source"),
        )
        .agg(
            F.count("*").alias("sale_count"),
            F.count(F.coalesce("buyer_referral", "seller_referral")).alias(
                "referred_count"
            ),
            sum_amounts("price").alias("volume"),
        )
    )
    with_totals = materialize(
        weekly.cube("week", "source")
        .agg(
            *(F.sum(c).alias(c) for c in weekly.columns[2:]),
            F.grouping("week").alias("is_total"),
        )
        .filter("week IS NOT NULL OR is_total = 1")
        .drop("is_total")
    )
    total_volume = with_totals.filter("source IS NULL").selectExpr(
        "week", "volume AS whole"
    )
    return lookup_join(with_totals, total_volume, "week", nulls_match=True).selectExpr(
        *with_totals.columns,
        "try_divide(double(volume), double(whole)) AS volume_share",
    )


def top_sales(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """Return the top ``places`` sales by price per collection. Ties go to the first one loaded."""
    # Spark applies the rank limit before and after the shuffle, so hot partitions stay small.
    price_desc_window = Window.partitionBy("nft_symbol").orderBy(
        F.desc("price"), "activity_id"
    )
    return (
        read_sales(spark, data_dir, "price")
        .withColumn("place", F.row_number().over(price_desc_window))
        .filter(F.col("place") <= places)
        .withColumn("sold_at", block_timestamp(F.col("blocktime")))
        .select(
            "nft_symbol",
            "place",
            "activity_id",
            "token_mint",
            "buyer",
            "price",
            "sold_at",
        )
    )


def token_resales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales made by the token's previous buyer, with the holding period and profit."""
    sales = read_sales(spark, data_dir, "token_mint", "blocktime").select(
        *TOKEN_KEY, "blocktime", "activity_id", "buyer", "seller", "price"
    )
    previous_sale = max_before(F.struct("blocktime", "activity_id", "buyer", "price"))
    return (
        with_running_aggregates(
            sales, TOKEN_KEY, ["blocktime", "activity_id"], {"bought": previous_sale}
        )
        .filter("seller = bought.buyer")
        .selectExpr(
            "activity_id",
            "nft_symbol",
            "token_mint",
            "seller AS wallet",
            "bought.activity_id AS bought_activity_id",
            "blocktime - bought.blocktime AS held_seconds",
            f"CAST(price - bought.price AS {TOTAL_TYPE}) AS profit",
        )
    )


def holder_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ownership concentration per collection, treating a token's last buyer as its holder.

    ``concentration`` is the Herfindahl index: the sum of the holders' squared shares.
    """
    sales = read_sales(spark, data_dir, "token_mint", "blocktime")
    order_cols = ["blocktime", "activity_id"]
    holdings = (
        last_per_key(
            sales.select(*TOKEN_KEY, *order_cols, "buyer"), TOKEN_KEY, order_cols
        )
        .groupBy("nft_symbol", "buyer")
        .agg(F.count("*").alias("held"))
    )
    # Pre-aggregate holders by token count: n tokens allow only about sqrt(2n) distinct counts,
    # so the window partition stays small regardless of how many holders a collection has.
    tiers = holdings.groupBy("nft_symbol", "held").agg(
        F.count("*").alias("wallets"), F.min("buyer").alias("first_wallet")
    )
    held_desc_window = Window.partitionBy("nft_symbol").orderBy(F.desc("held"))
    larger_holder_count = F.sum("wallets").over(held_desc_window) - F.col("wallets")
    top_holders_in_tier = F.least(
        "wallets", F.greatest(_TOP_HOLDER_COUNT - larger_holder_count, F.lit(0))
    )
    return (
        tiers.withColumn("in_top", top_holders_in_tier)
        .groupBy("nft_symbol")
        .agg(
            F.expr("sum(wallets * held) AS tokens"),
            F.expr("sum(wallets) AS holders"),
            F.expr("max_by(first_wallet, held) AS top_holder"),
            F.expr("sum(in_top * held) / sum(wallets * held) AS top10_share"),
            F.expr(
                "sum(wallets * pow(held, 2)) / pow(sum(wallets * held), 2) AS concentration"
            ),
        )
    )


def wallet_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each wallet's buys, sells and first and last trade times across all collections."""
    return (
        _explode_sale_wallets(read_sales(spark, data_dir), "nft_symbol", "blocktime")
        .groupBy("wallet")
        .agg(
            F.count_if("is_buyer").alias("buys"),
            F.count_if(~F.col("is_buyer")).alias("sells"),
            sum_amounts(F.expr("IF(is_buyer, price, NULL)")).alias("spent"),
            sum_amounts(F.expr("IF(is_buyer, NULL, price)")).alias("received"),
            sum_amounts(F.expr("IF(is_buyer, -price, price)")).alias("net_flow"),
            F.count_distinct("nft_symbol").alias("collections"),
            block_timestamp(F.min("blocktime")).alias("first_at"),
            block_timestamp(F.max("blocktime")).alias("last_at"),
        )
    )


def round_trip_sales(
    spark: SparkSession, data_dir: str, within_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Find suspected wash trades: self-trades (``self``) and quick round trips (``round_trip``).

    Only the nearest sale in the opposite direction matters, so a token's trades between two
    wallets are scanned once forwards and once backwards in time, avoiding a self-join.
    """
    sales = read_sales(spark, data_dir, "token_mint", "blocktime").selectExpr(
        "activity_id",
        *TOKEN_KEY,
        "price",
        "least(buyer, seller) AS wallet_a",
        "greatest(buyer, seller) AS wallet_b",
        "buyer < seller AS a_buys",
        "blocktime",
        "false AS is_returned",
    )
    partition_cols = [*TOKEN_KEY, "wallet_a", "wallet_b"]
    hot_keys = find_hot_keys(sales, partition_cols)
    last_purchase_aggs = {
        "a_bought": max_before(F.expr("IF(a_buys, clock, NULL)")),
        "b_bought": max_before(F.expr("IF(a_buys, NULL, clock)")),
    }
    is_round_trip = (
        F.expr("try_subtract(clock, IF(a_buys, b_bought, a_bought))") <= within_seconds
    )
    for direction in (1, -1):
        with_sort_keys = sales.withColumns(
            {
                "clock": F.col("blocktime") * direction,
                "turn": F.col("activity_id") * direction,
            }
        )
        sales = (
            with_running_aggregates(
                with_sort_keys,
                partition_cols,
                ["clock", "turn"],
                last_purchase_aggs,
                hot_keys,
            )
            .withColumn("is_returned", F.col("is_returned") | is_round_trip)
            .drop(*last_purchase_aggs)
        )
    return sales.filter("wallet_a = wallet_b OR is_returned").selectExpr(
        "activity_id",
        "nft_symbol",
        "token_mint",
        "price",
        "IF(wallet_a = wallet_b, 'self', 'round_trip') AS reason",
    )


def wash_trade_share(
    spark: SparkSession, data_dir: str, within_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Compute the count and volume share of sales that ``round_trip_sales`` flags per collection."""
    suspect_sales = round_trip_sales(spark, data_dir, within_seconds).drop(
        "activity_id", "token_mint"
    )
    sales = read_sales(spark, data_dir).selectExpr(
        "nft_symbol", "price", "NULL AS reason"
    )
    # Each suspect sale appears twice in the union: once with its reason and once with a null one.
    return (
        sales.unionByName(suspect_sales)
        .groupBy("nft_symbol")
        .agg(
            F.count_if(F.col("reason").isNull()).alias("sale_count"),
            F.count("reason").alias("suspect_count"),
            sum_amounts(F.expr("IF(reason IS NULL, price, NULL)")).alias("volume"),
            sum_amounts(F.expr("IF(reason IS NULL, NULL, price)")).alias(
                "suspect_volume"
            ),
        )
        .withColumn(
            "suspect_share",
            F.expr("try_divide(double(suspect_volume), double(volume))"),
        )
    )


def referral_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sale count, distinct referred wallets and volume per referrer and trade ``side``."""
    unpivot_expr = (
        "stack(2, buyer_referral, 'buyer', buyer, seller_referral, 'seller', seller)"
        " AS (referrer, side, wallet)"
    )
    return (
        read_sales(spark, data_dir)
        .selectExpr(unpivot_expr, "price")
        .filter("referrer != ''")
        .groupBy("referrer", "side")
        .agg(
            F.count("*").alias("sale_count"),
            F.count_distinct("wallet").alias("wallets"),
            sum_amounts("price").alias("volume"),
        )
    )


def load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion lag per UTC sale day, to show when a day's data can be treated as complete."""
    lag_hours = (F.col("created_at").cast("double") - F.col("blocktime")) / 3_600
    return (
        read_sales(spark, data_dir, "blocktime", "created_at")
        .groupBy(block_day(F.col("blocktime")).alias("day"))
        .agg(
            F.count("*").alias("sale_count"),
            F.count_if(lag_hours > 24).alias("over_a_day"),
            F.count_if(lag_hours > 7 * 24).alias("over_a_week"),
            F.avg(lag_hours).alias("mean_lag_hours"),
            F.max(lag_hours).alias("longest_lag_hours"),
        )
    )


def _explode_sale_wallets(sales: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each sale into two rows, one for the buyer's ``wallet`` and one for the seller's."""
    unpivot_expr = "stack(2, buyer, true, seller, false) AS (wallet, is_buyer)"
    return sales.selectExpr(*columns, "price", unpivot_expr)
