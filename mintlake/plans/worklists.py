"""Fetch worklists: collections with stale stats and the requests that refresh them.

The latest snapshot is fresh if and only if any snapshot is, so these jobs scan only the last hours
of a history table instead of finding the latest row. A collection with no snapshots is always due.

Fetch lists are written to ``out_dir`` as plain Parquet files. The directory must not already exist,
so that the fetcher finds exactly one list there and can use ``_SUCCESS`` as the completion marker.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintlake.functions.text import (
    UNDEFINED,
    extract_discord_invite_code,
    build_request_url,
    extract_twitter_handle,
)
from mintlake.functions.times import time_cutoff
from mintlake.networks import DISCORD, TWITTER, Network
from mintlake.operators.joins import anti_join, semi_join
from mintlake.operators.snapshots import fresh_snapshots
from mintlake.schemas import NFTS, RESPONSES, Table
from mintlake.scratch import new_output_folder
from mintlake.settings import AS_OF, REFRESH_HOURS, Hosts
from mintlake.sources.layout import write_table
from mintlake.sources.pages import (
    ACTIVITY_PAGE_SIZE,
    COLLECTIONS_PAGE_SIZE,
    MAX_ACTIVITY_OFFSET,
    next_pages,
)
from mintlake.sources.responses import ANY_ARRAY, decode
from mintlake.sources.tables import Tables, open_tables

DISCORD_FETCH_LIST = Table(
    "discord_fetch_list",
    {
        "nft_id": "bigint",
        "nft_symbol": "string",
        "invite_code": "string",
        "url": "string",
    },
)
TWITTER_FETCH_LIST = Table(
    "twitter_fetch_list",
    {"nft_id": "bigint", "nft_symbol": "string", "handle": "string", "url": "string"},
)
MARKETPLACE_FETCH_LIST = Table(
    "marketplace_fetch_list",
    {"nft_id": "bigint", "feed": "string", "nft_symbol": "string", "url": "string"},
)
CATALOGUE_FETCH_LIST = Table(
    "catalogue_fetch_list",
    {
        "feed": "string",
        "fetch_order": "int",
        "url": "string",
        "last_fetched_at": "timestamp",
        "last_usable_at": "timestamp",
    },
)
NEXT_PAGE_FETCH_LIST = Table(
    "next_page_fetch_list",
    {
        "run_id": "bigint",
        "feed": "string",
        "nft_symbol": "string",
        "page_offset": "bigint",
        "page_limit": "int",
        "url": "string",
    },
)

# The initial request path of each catalogue feed, in fetch order.
_CATALOGUE_PATHS = {
    "drops": "/drops?limit=250&offset=0",
    "launchpad": "/v2/launchpad/collections?offset=0&limit=200",
    "collections": f"/v2/collections?offset=0&limit={COLLECTIONS_PAGE_SIZE}",
}


def discord_refresh_due(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    hours: float = REFRESH_HOURS,
) -> DataFrame:
    """Return collections with a valid invite and no Discord snapshot of their own within ``hours``."""
    return stale_discord(open_tables(spark, data_dir), as_of, hours).select(
        "nft_symbol", "discord"
    )


def twitter_refresh_due(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    hours: float = REFRESH_HOURS,
) -> DataFrame:
    """Return collections with a Twitter URL that own no account with a snapshot within ``hours``."""
    return stale_twitter(open_tables(spark, data_dir), as_of, hours).select(
        "nft_symbol", "twitter"
    )


def discord_fetch_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    hours: float = REFRESH_HOURS,
    hosts: Hosts = Hosts(),
) -> DataFrame:
    """Write Discord invite lookup requests for the collections due for a refresh."""
    stale_nfts = usable_targets(
        stale_discord(open_tables(spark, data_dir), as_of, hours), "discord"
    )
    url = build_request_url(
        f"https://{hosts.discord}/api/v8/invites/",
        F.col("invite_code"),
        "?with_counts=true",
    )
    requests = (
        stale_nfts.filter(F.col("discord") != UNDEFINED)
        .withColumn("invite_code", extract_discord_invite_code(F.col("discord"), hosts))
        .withColumn("url", url)
    )
    return _write_fetch_list(requests, DISCORD_FETCH_LIST, out_dir)


def twitter_fetch_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    hours: float = REFRESH_HOURS,
    hosts: Hosts = Hosts(),
) -> DataFrame:
    """Write Twitter profile lookup requests for the collections due for a refresh."""
    stale_nfts = usable_targets(
        stale_twitter(open_tables(spark, data_dir), as_of, hours), "twitter"
    )
    url = build_request_url(
        f"https://{hosts.twitter_widgets}/widgets/followbutton/info.json?screen_names=",
        F.col("handle"),
    )
    requests = stale_nfts.withColumn(
        "handle", extract_twitter_handle(F.col("twitter"), hosts)
    )
    return _write_fetch_list(
        requests.withColumn("url", url), TWITTER_FETCH_LIST, out_dir
    )


def marketplace_fetch_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hosts: Hosts = Hosts(),
) -> DataFrame:
    """Write requests for each collection's market stats and first activity page."""
    endpoints = F.create_map(
        F.lit("market"),
        F.lit("/stats"),
        F.lit("activity"),
        F.lit(f"/activities?offset=0&limit={ACTIVITY_PAGE_SIZE}"),
    )
    collection_url = build_request_url(
        f"https://{hosts.marketplace}/v2/collections/", F.col("nft_symbol")
    )
    requests = (
        usable_targets(open_tables(spark, data_dir).read(NFTS))
        .select("nft_id", "nft_symbol", F.explode(endpoints).alias("feed", "endpoint"))
        .withColumn("url", F.concat(collection_url, "endpoint"))
    )
    return _write_fetch_list(requests, MARKETPLACE_FETCH_LIST, out_dir)


def catalogue_fetch_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hosts: Hosts = Hosts(),
) -> DataFrame:
    """Write the three requests that start a catalogue refresh, with each feed's last fetch time.

    ``last_usable_at`` considers only successful responses whose body is a JSON array.
    """
    responses = open_tables(spark, data_dir).read(RESPONSES)
    last_fetch_times = (
        decode(responses.filter(F.col("feed").isin(*_CATALOGUE_PATHS)), ANY_ARRAY)
        .groupBy("feed")
        .agg(
            F.max("fetched_at").alias("last_fetched_at"),
            F.expr("max(fetched_at) FILTER (WHERE failure IS NULL) AS last_usable_at"),
        )
    )
    request_structs = (
        F.struct(
            F.lit(feed), F.lit(fetch_order), F.lit(f"https://{hosts.marketplace}{path}")
        )
        for fetch_order, (feed, path) in enumerate(_CATALOGUE_PATHS.items(), 1)
    )
    requests = spark.range(1).select(
        F.inline(F.array(*request_structs)).alias("feed", "fetch_order", "url")
    )
    return _write_fetch_list(
        requests.join(last_fetch_times, "feed", "left"), CATALOGUE_FETCH_LIST, out_dir
    )


def next_page_fetch_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_offset: int = MAX_ACTIVITY_OFFSET,
    hosts: Hosts = Hosts(),
) -> DataFrame:
    """Write the next-page request for each paginated request that has returned only full pages."""
    activities_path = build_request_url("/", F.col("nft_symbol"), "/activities")
    url = F.concat(
        F.lit(f"https://{hosts.marketplace}/v2/collections"),
        F.when(F.col("feed") == "activity", activities_path).otherwise(""),
        F.format_string("?offset=%d&limit=%d", "page_offset", "page_limit"),
    )
    requests = next_pages(
        open_tables(spark, data_dir).read(RESPONSES), max_offset
    ).filter("feed != 'activity' OR nft_symbol != ''")
    return _write_fetch_list(
        requests.withColumn("url", url), NEXT_PAGE_FETCH_LIST, out_dir
    )


def filter_has_social_url(nfts: DataFrame, network: Network) -> DataFrame:
    """Return collections with a non-null URL for ``network``. The URL is not validated."""
    return nfts.filter(F.col(network.name).isNotNull())


def eligible_discord(nfts: DataFrame) -> DataFrame:
    """Return collections with a Discord URL whose ``discord_invalid`` flag is false (not null)."""
    return filter_has_social_url(nfts, DISCORD).filter("discord_invalid = false")


def usable_targets(nfts: DataFrame, *url_cols: str) -> DataFrame:
    """Return collections with the non-empty symbol and ``url_cols`` needed to build a request."""
    return nfts.filter(
        " AND ".join(f"{column} != ''" for column in ("nft_symbol", *url_cols))
    )


def stale_discord(tables: Tables, as_of: datetime, hours: float) -> DataFrame:
    """Return eligible ``nfts`` rows that have no fresh Discord snapshot for their symbol."""
    snapshots = _read_fresh_snapshots(tables, DISCORD, as_of, hours)
    return anti_join(eligible_discord(tables.read(NFTS)), snapshots, "nft_symbol")


def stale_twitter(tables: Tables, as_of: datetime, hours: float) -> DataFrame:
    """Return ``nfts`` rows with a Twitter URL that own no fresh account. Shared links are ignored."""
    snapshots = _read_fresh_snapshots(tables, TWITTER, as_of, hours)
    fresh_accounts = semi_join(
        tables.read(TWITTER.accounts), snapshots, TWITTER.account_id
    )
    return anti_join(
        filter_has_social_url(tables.read(NFTS), TWITTER), fresh_accounts, "nft_symbol"
    )


def _read_fresh_snapshots(
    tables: Tables, network: Network, as_of: datetime, hours: float
) -> DataFrame:
    cutoff = time_cutoff(as_of, hours)
    return fresh_snapshots(tables.read_since(network.stats, cutoff), cutoff)


def _write_fetch_list(
    requests: DataFrame, table: Table, out_dir: str | None
) -> DataFrame:
    spark = requests.sparkSession
    output_path = out_dir or new_output_folder(spark)
    write_table(requests, table, output_path)
    return spark.read.schema(table.ddl).parquet(output_path)
