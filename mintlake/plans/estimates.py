"""Approximate reports that use fixed-size sketches in exchange for a small, bounded error."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mintlake.functions.times import block_day
from mintlake.operators.joins import lookup_join
from mintlake.operators.similarity import find_similar_sets
from mintlake.plans.trading import read_sales, trailing_week_window
from mintlake.scratch import materialize

PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# HyperLogLog with 2^14 buckets has a standard error of 0.8%, and stays small at low cardinality.
_DISTINCT_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

# Number of intermediate groups for merging top-k buyer sketches before the final merge.
_MERGE_GROUPS = 256


def approx_weekly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 7-day sale counts and approximate distinct buyers per collection and trading day.

    Each sale is added to one daily sketch, which is reused across overlapping rolling windows.
    """
    buyer_sketch = F.hll_sketch_agg(F.xxhash64("buyer"), _DISTINCT_SKETCH_BITS)
    return (
        read_sales(spark, data_dir, "blocktime")
        .groupBy("nft_symbol", block_day(F.col("blocktime")).alias("day"))
        .agg(F.count("*").alias("sales"), buyer_sketch.alias("buyers"))
        .select(
            "nft_symbol",
            "day",
            F.sum("sales").over(trailing_week_window()).alias("sale_count_7d"),
            F.hll_sketch_estimate(
                F.hll_union_agg("buyers").over(trailing_week_window())
            ).alias("buyers_7d"),
        )
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale price quantiles per collection, and for the whole market under a null symbol.

    Every quantile is an actual sale price. A sketch over doubles picks a pivot for each quantile;
    a second pass finds the stored prices that round to it and selects the closest by rank.
    """
    prices = read_sales(spark, data_dir, "price").selectExpr(
        "explode(array(nft_symbol, NULL)) AS nft_symbol",
        "price",
        "double(price) AS rounded",
    )
    sketch = F.percentile_approx(
        "rounded", list(PRICE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    # Materialize the pivots because recomputing the sketch is non-deterministic.
    pivots = materialize(prices.groupBy("nft_symbol").agg(sketch.alias("pivots")))
    # Prices between two pivots are reduced to a count, which leaves only a few rows per group.
    bucket_expr = " + ".join(
        f"int(rounded > pivots[{i}])" for i in range(len(PRICE_QUANTILES))
    )
    rank_window = Window.partitionBy("nft_symbol").orderBy("passed", "price")
    ranked_prices = (
        lookup_join(prices, pivots, "nft_symbol", nulls_match=True)
        .withColumn("price", F.expr("IF(array_contains(pivots, rounded), price, NULL)"))
        .groupBy("nft_symbol", F.expr(bucket_expr).alias("passed"), "price")
        .agg(F.count("*").alias("copies"))
        .withColumn("last_place", F.sum("copies").over(rank_window))
        .withColumn("places", F.sum("copies").over(Window.partitionBy("nft_symbol")))
    )

    def select_nearest_price(quantile: float) -> Column:
        rank_offset = F.col("last_place") - quantile * F.col("places")
        rank_error = F.greatest(-rank_offset, rank_offset - F.col("copies"), F.lit(0))
        return F.min_by("price", F.struct(rank_error, "price"))

    return (
        ranked_prices.filter("price IS NOT NULL")
        .groupBy("nft_symbol")
        .agg(
            F.max("places").alias("sale_count"),
            *(
                select_nearest_price(q).alias(name)
                for name, q in PRICE_QUANTILES.items()
            ),
        )
    )


def approx_top_buyers(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Return wallets that account for at least ``min_share`` of all purchases, such as bots.

    A frequent-items sketch finds them in one pass without shuffling wallets. It never undercounts,
    so there are no false negatives, and overcounts by at most ``0.35 * min_share`` of all sales.
    """
    max_items = math.ceil(10 / min_share)
    sketches = (
        read_sales(spark, data_dir)
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)))
        .agg(
            F.expr(f"approx_top_k_accumulate(buyer, {max_items}) AS sketch"),
            F.count("*").alias("sales"),
        )
    )
    return (
        sketches.groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items}) AS sketch"),
            F.sum("sales").alias("total_sales"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_items})) AS (buyer, buys)",
            "total_sales",
        )
        .filter(f"buys >= {min_share:f} * total_sales")
    )


def approx_similar_collections(
    spark: SparkSession, data_dir: str, threshold: float = 0.25, min_buyers: int = 5
) -> DataFrame:
    """Return collection pairs whose buyer sets meet the Jaccard similarity ``threshold``."""
    buyers = read_sales(spark, data_dir).selectExpr(
        "nft_symbol AS set", "buyer AS member"
    )
    return find_similar_sets(buyers, threshold, min_buyers).toDF(
        "symbol_a", "symbol_b", "similarity"
    )
