"""Table definitions. All reads and writes use these explicit schemas; none is inferred."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

AMOUNT_TYPE = "decimal(28,9)"
TOTAL_TYPE = "decimal(38,9)"

# Signatures and addresses are random strings over a small alphabet, which Snappy cannot compress.
_HIGH_ENTROPY_CODEC = "zstd"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and storage layout.

    ``dated_by`` is the timestamp or epoch-seconds column used to partition the table by UTC day.
    ``divided_by`` is a non-null string column used as the partition level above the day.
    ``sharded_by`` is a SQL expression used to hash-partition the table instead, so that updating a
    few rows rewrites only a few partitions. ``bucketed_by`` is the bucketing column, on which the
    table can be joined without a shuffle.

    The files of a ``traced`` table have an extra lineage column, ``loaded_by``: the name of the
    load or stream that inserted the row, or null for rows in the initial data.
    ``compression`` overrides the session's compression codec.
    """

    name: str
    types: dict[str, str]
    dated_by: str | None = None
    divided_by: str | None = None
    sharded_by: str | None = None
    bucketed_by: str | None = None
    traced: bool = False
    compression: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )

    @property
    def folder_columns(self) -> list[str]:
        """The partition columns, outermost first."""
        names = (self.divided_by, self.dated_by and "day", self.sharded_by and "shard")
        return [name for name in names if name]

    @cached_property
    def written(self) -> Table:
        """This table with its physical schema, which includes ``loaded_by`` if it is traced."""
        if not self.traced:
            return self
        return replace(self, types={**self.types, "loaded_by": "string"}, traced=False)

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to this table's schema, filling missing columns with null."""
        input_cols = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({column if column in input_cols else 'NULL'} AS {data_type}) AS {column}"
                for column, data_type in self.types.items()
            )
        )


RESPONSES = Table(
    "responses",
    {
        "seq": "bigint",
        "run_id": "bigint",
        "feed": "string",
        "nft_symbol": "string",
        "page_offset": "int",
        "page_limit": "int",
        "status": "int",
        "fetched_at": "timestamp",
        "body": "string",
    },
    dated_by="fetched_at",
    divided_by="feed",
)

NFTS = Table(
    "nfts",
    {
        "nft_id": "bigint",
        "nft_symbol": "string",
        "name": "string",
        "description": "string",
        "image": "string",
        "twitter": "string",
        "discord": "string",
        "website": "string",
        "code": "string",
        "mint_size": "bigint",
        "mint_price": AMOUNT_TYPE,
        "mint_date": "timestamp",
        "has_issue": "boolean",
        "notes": "string",
        "chain": "string",
        "has_staking": "boolean",
        "has_token": "boolean",
        "is_doxxed": "boolean",
        "mint_marketplace_id": "bigint",
        "created_at": "timestamp",
        "discord_invalid": "boolean",
    },
    sharded_by="coalesce(nft_symbol, string(nft_id))",
)

NFT_MARKET = Table(
    "nft_market",
    {
        "nft_symbol": "string",
        "floor_price": AMOUNT_TYPE,
        "listed_count": "bigint",
        "average_24h_price": AMOUNT_TYPE,
        "total_volume": AMOUNT_TYPE,
        "created_at": "timestamp",
        "seq": "bigint",
    },
    dated_by="created_at",
    traced=True,
)

NFT_ACTIVITY = Table(
    "nft_activity",
    {
        "activity_id": "bigint",
        "signature": "string",
        "type": "string",
        "source": "string",
        "token_mint": "string",
        "nft_symbol": "string",
        "slot": "bigint",
        "blocktime": "bigint",
        "buyer": "string",
        "buyer_referral": "string",
        "seller": "string",
        "seller_referral": "string",
        "price": AMOUNT_TYPE,
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    dated_by="blocktime",
    compression=_HIGH_ENTROPY_CODEC,
)

DISCORD_ACCOUNTS = Table(
    "discord",
    {
        "discord_id": "bigint",
        "nft_symbol": "string",
        "type": "int",
        "expires_at": "timestamp",
        "guild_id": "bigint",
        "name": "string",
        "splash": "string",
        "banner": "string",
        "description": "string",
        "icon": "string",
        "verification_level": "int",
        "vanity_url_code": "string",
        "nsfw": "boolean",
        "nsfw_level": "int",
    },
    traced=True,
)

DISCORD_STATS = Table(
    "discord_stats",
    {
        "discord_id": "bigint",
        "nft_symbol": "string",
        "approximate_member_count": "bigint",
        "approximate_presence_count": "bigint",
        "premium_subscription_count": "int",
        "created_at": "timestamp",
        "seq": "bigint",
    },
    dated_by="created_at",
    traced=True,
)

DISCORD_LINKS = Table("discord_nfts", {"discord_id": "bigint", "nft_symbol": "string"})

TWITTER_ACCOUNTS = Table(
    "twitter",
    {
        "twitter_id": "bigint",
        "nft_symbol": "string",
        "screen_name": "string",
        "name": "string",
        "protected": "boolean",
        "age_gated": "boolean",
        "remote_id": "string",
    },
    traced=True,
)

TWITTER_STATS = Table(
    "twitter_stats",
    {
        "twitter_id": "bigint",
        "followers_count": "bigint",
        "formatted_followers_count": "string",
        "created_at": "timestamp",
        "seq": "bigint",
    },
    dated_by="created_at",
    traced=True,
)

TWITTER_LINKS = Table("twitter_nfts", {"twitter_id": "bigint", "nft_symbol": "string"})

MARKETPLACES = Table(
    "marketplaces", {"marketplace_id": "bigint", "name": "string", "url": "string"}
)

# The target tables maintained by the load jobs.
STORED_TABLES = (
    NFTS,
    NFT_MARKET,
    NFT_ACTIVITY,
    DISCORD_ACCOUNTS,
    DISCORD_STATS,
    DISCORD_LINKS,
    TWITTER_ACCOUNTS,
    TWITTER_STATS,
    TWITTER_LINKS,
)

# Records rejected during a load. ``seq`` identifies the response and ``position`` the record in it;
# ``position`` is null when the whole response was rejected.
REJECTS = Table(
    "rejects",
    {
        "stage": "string",
        "reason": "string",
        "run_id": "bigint",
        "seq": "bigint",
        "position": "int",
        "nft_symbol": "string",
        "name": "string",
        "signature": "string",
        "fetched_at": "timestamp",
    },
)

# Processed ``seq`` ranges per feed: each response from ``first`` to ``last`` was loaded or rejected.
LOADED_RANGES = Table(
    "loaded_ranges", {"feed": "string", "first": "bigint", "last": "bigint"}
)

# Loaded pages that ended a request's pagination, so that later loads skip any page past them.
PAGE_STOPS = Table(
    "page_stops",
    {
        "run_id": "bigint",
        "feed": "string",
        "nft_symbol": "string",
        "page_offset": "int",
        "seq": "bigint",
        "stop_reason": "string",
    },
)

# Lookup index of stored sales by signature, with only the columns an activity load needs.
SALE_SIGNATURES = Table(
    "sale_signatures",
    {
        c: NFT_ACTIVITY.types[c]
        for c in ("signature", "nft_symbol", "activity_id", "blocktime")
    },
    bucketed_by="signature",
    compression=_HIGH_ENTROPY_CODEC,
)

# Re-fetch times of stored sales. For each sale, the row with the highest ``load_number`` is current.
SALE_SIGHTINGS = Table(
    "sale_sightings",
    {c: NFT_ACTIVITY.types[c] for c in ("activity_id", "blocktime", "updated_at")}
    | {"load_number": "bigint"},
)

# Single-row tables holding each ID column's high-water mark, to avoid scanning a history table.
HIGHEST_IDS = {
    column: Table(f"highest_{column}", {column: "bigint"})
    for column in ("activity_id", "discord_id", "twitter_id")
}

# State tables that the load jobs maintain alongside the target tables.
LOAD_STATE = (
    LOADED_RANGES,
    PAGE_STOPS,
    SALE_SIGNATURES,
    SALE_SIGHTINGS,
    *HIGHEST_IDS.values(),
)
