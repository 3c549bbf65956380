"""Reports on Discord and Twitter audiences: size, growth, sampling and market correlation."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintlake.functions.amounts import to_coins
from mintlake.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR
from mintlake.networks import DISCORD, NETWORKS, TWITTER, Network, union_networks
from mintlake.operators.joins import lookup_join, union_all
from mintlake.operators.ranks import rank_values
from mintlake.operators.running import (
    find_hot_keys,
    max_before,
    with_running_aggregates,
)
from mintlake.operators.snapshots import earliest_and_latest_snapshots, snapshot_per_day
from mintlake.plans.reports import (
    AUDIENCE_METRIC_COLUMNS,
    linked_audience,
    read_latest_snapshots,
)
from mintlake.schemas import NFT_MARKET, NFTS, Table
from mintlake.scratch import materialize
from mintlake.settings import AS_OF, REFRESH_HOURS
from mintlake.sources.tables import open_tables

AUDIENCE_METRICS = (
    *AUDIENCE_METRIC_COLUMNS[DISCORD],
    *AUDIENCE_METRIC_COLUMNS[TWITTER],
)
MARKET_METRICS = ("floor_price", "listed_count", "total_volume")

_ACCOUNT_KEY = ["network", "account_id"]


def collection_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one row per collection, with its latest market and audience metrics.

    Unlike the main report, this neither drops nor duplicates collections, so statistics and models
    are built on it. Each audience metric is the maximum across the collection's linked accounts.
    """
    tables = open_tables(spark, data_dir)
    market = read_latest_snapshots(tables, NFT_MARKET, *MARKET_METRICS).withColumns(
        {column: to_coins(column) for column in ("floor_price", "total_volume")}
    )
    profile = lookup_join(tables.read(NFTS), market, "nft_symbol")
    for network in NETWORKS:
        audience = linked_audience(
            network,
            tables.read(network.links),
            read_latest_snapshots(tables, network.stats),
        )
        max_audience = audience.groupBy("nft_symbol").agg(
            *(
                F.max(metric).alias(metric)
                for metric in AUDIENCE_METRIC_COLUMNS[network]
            )
        )
        profile = lookup_join(profile, max_audience, "nft_symbol")
    return profile.selectExpr(
        "nft_id",
        "nft_symbol",
        "mint_size",
        "mint_price",
        *MARKET_METRICS,
        *AUDIENCE_METRICS,
    )


def overview_daily(
    spark: SparkSession,
    data_dir: str,
    first_day: date = AS_OF.date() - timedelta(days=30),
    last_day: date = AS_OF.date() - timedelta(days=1),
) -> DataFrame:
    """Return each collection's market and audience metrics as of the end of every UTC day.

    Links have no history, so the current links apply to all days.
    """
    tables = open_tables(spark, data_dir)

    def read_daily_snapshots(table: Table, key: str, *metrics: str) -> DataFrame:
        history = tables.read(table).select(key, "created_at", "seq", *metrics)
        return snapshot_per_day(
            history.filter(F.col(key).isNotNull()), key, first_day, last_day
        )

    report = read_daily_snapshots(NFT_MARKET, "nft_symbol", *MARKET_METRICS).select(
        "nft_symbol",
        "day",
        F.col("created_at").alias("market_at"),
        to_coins("floor_price").alias("floor_price"),
        "listed_count",
        to_coins("total_volume").alias("total_volume"),
    )
    for network, metric in ((DISCORD, "discord_members"), (TWITTER, "twitter_follows")):
        daily_stats = read_daily_snapshots(
            network.stats, network.account_id, network.audience
        )
        max_audience = (
            lookup_join(
                tables.read(network.links).distinct(),
                daily_stats,
                network.account_id,
                "inner",
            )
            .groupBy("nft_symbol", "day")
            .agg(F.max(network.audience).alias(metric))
        )
        report = report.join(max_audience, ["nft_symbol", "day"], "left")
    return report


def audience_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each social account's earliest and latest audience size and the growth in between."""
    tables = open_tables(spark, data_dir)
    counts = union_networks(
        lambda network: tables.read(network.stats).selectExpr(
            network.account_id, "created_at", "seq", f"{network.audience} AS count"
        )
    )
    growth = F.col("latest.count") - F.col("earliest.count")
    elapsed_micros = F.unix_micros("latest.created_at") - F.unix_micros(
        "earliest.created_at"
    )
    return earliest_and_latest_snapshots(counts, ["account_id", "network"]).select(
        *_ACCOUNT_KEY,
        F.col("earliest.created_at").alias("first_at"),
        F.col("earliest.count").alias("first_count"),
        F.col("latest.created_at").alias("last_at"),
        F.col("latest.count").alias("last_count"),
        growth.alias("growth"),
        F.try_divide(growth, elapsed_micros / MICROS_PER_DAY).alias("growth_per_day"),
    )


def last_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collection's sample count and last sample time for market, Discord and Twitter.

    Only a collection's own samples count, not those of shared accounts. ``last_at`` is null if any
    sample has a null timestamp, because that sample might be the latest.
    """
    tables = open_tables(spark, data_dir)

    def summarize_samples(table: Table, key: str) -> DataFrame:
        snapshots = tables.read(table).select(key, "seq", "created_at").distinct()
        return snapshots.groupBy(key).agg(
            F.count("*").alias("samples"),
            F.count("created_at").alias("timed"),
            F.max("created_at").alias("last_at"),
        )

    stats_by_feed = {
        "market": summarize_samples(NFT_MARKET, "nft_symbol"),
        "discord": summarize_samples(DISCORD.stats, "nft_symbol"),
        "twitter": summarize_samples(TWITTER.stats, "twitter_id")
        .join(tables.read(TWITTER.accounts), "twitter_id")
        .groupBy("nft_symbol")
        .agg(
            F.sum("samples").alias("samples"),
            F.sum("timed").alias("timed"),
            F.max("last_at").alias("last_at"),
        ),
    }
    expected = tables.read(NFTS).select(
        "nft_id", "nft_symbol", F.explode(F.lit(list(stats_by_feed))).alias("feed")
    )
    sample_stats = union_all(
        df.withColumn("feed", F.lit(feed)) for feed, df in stats_by_feed.items()
    )
    return lookup_join(expected, sample_stats, ["nft_symbol", "feed"]).selectExpr(
        *expected.columns,
        "coalesce(samples, 0) AS samples",
        "IF(timed = samples, last_at, NULL) AS last_at",
    )


def refresh_gaps(
    spark: SparkSession, data_dir: str, hours: float = REFRESH_HOURS
) -> DataFrame:
    """Count each social account's sampling gaps longer than ``hours`` and find its longest gap."""
    tables = open_tables(spark, data_dir)

    def read_sample_times(network: Network) -> DataFrame:
        return (
            tables.read(network.stats).select(network.account_id, "created_at").dropna()
        )

    sample_times = union_networks(read_sample_times)
    keys = ["account_id", "network"]
    gaps = with_running_aggregates(
        sample_times.distinct(),
        keys,
        ["created_at"],
        {"gap_start": max_before(F.col("created_at"))},
        find_hot_keys(sample_times, keys),
    ).withColumn("gap", F.unix_micros("created_at") - F.unix_micros("gap_start"))
    longest_first = F.when(
        F.col("gap").isNotNull(), F.struct(-F.col("gap"), "gap_start")
    )
    return (
        gaps.groupBy(keys)
        .agg(
            F.count("*").alias("sample_times"),
            F.count_if(F.col("gap") > hours * MICROS_PER_HOUR).alias("late_gaps"),
            (F.max("gap") / MICROS_PER_HOUR).alias("longest_gap_hours"),
            F.min_by("gap_start", longest_first).alias("longest_gap_start"),
        )
        .select(
            *_ACCOUNT_KEY,
            "sample_times",
            "late_gaps",
            "longest_gap_hours",
            "longest_gap_start",
        )
    )


def audience_market_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each audience metric with each market metric across collections.

    Both are heavy-tailed, so ``pearson_log`` correlates their logarithms and ``spearman`` their
    ranks. Each pair of metrics uses only the collections where both are positive.
    """
    pair_keys = ["audience_metric", "market_metric"]
    metric_pairs = list(product(AUDIENCE_METRICS, MARKET_METRICS))
    stack_args = ", ".join(
        f"'{a}', '{m}', double({a}), double({m})" for a, m in metric_pairs
    )
    points = materialize(
        collection_profile(spark, data_dir)
        .selectExpr(
            f"stack({len(metric_pairs)}, {stack_args}) AS ({', '.join(pair_keys)}, x, y)"
        )
        .filter("x > 0 AND y > 0")
    )
    ranks = rank_values(
        points.unpivot(pair_keys, ["x", "y"], "axis", "value"),
        [*pair_keys, "axis"],
        "value",
    )
    for axis in ("x", "y"):
        mean_ranks = ranks.filter(F.col("axis") == axis).selectExpr(
            *pair_keys,
            f"value AS {axis}",
            f"(first_place + last_place) / 2 AS rank_{axis}",
        )
        points = lookup_join(points, mean_ranks, [*pair_keys, axis])

    correlations = points.groupBy(pair_keys).agg(
        F.count("*").alias("collections"),
        _correlation(F.log("x"), F.log("y")).alias("pearson_log"),
        _correlation(F.col("rank_x"), F.col("rank_y")).alias("spearman"),
    )
    pairs_sql = ", ".join(map(str, metric_pairs))
    expected = spark.sql(f"VALUES {pairs_sql} AS metrics({', '.join(pair_keys)})")
    return expected.join(correlations, pair_keys, "left").fillna({"collections": 0})


def _correlation(x: Column, y: Column) -> Column:
    """Build a Pearson correlation aggregate that gives null, not an error, for a constant input."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
