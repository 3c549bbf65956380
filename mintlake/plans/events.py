"""Activity reconciliation and open listings, derived from fetched events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintlake.functions.sales import SALE_EVENT_TYPE, TOKEN_KEY
from mintlake.functions.text import UNDEFINED
from mintlake.merges.screening import filter_valid
from mintlake.operators.joins import lookup_join, bloom_prefilter, union_all
from mintlake.operators.picking import first_per_key
from mintlake.schemas import AMOUNT_TYPE, NFT_ACTIVITY, RESPONSES, Table
from mintlake.scratch import materialize, scratch_scope
from mintlake.sources.feeds import read_activity
from mintlake.sources.layout import collect_partition_days
from mintlake.sources.responses import RECORD_ORDER
from mintlake.sources.tables import Warehouse, open_tables, open_warehouse
from mintlake.sources.writes import publish_table, overwrite_day_partitions

LISTING, DELISTING = "list", "delist"

RESTATEMENTS = Table(
    "activity_restatements",
    {
        "activity_id": "bigint",
        "nft_symbol": "string",
        "field": "string",
        "stored_value": "string",
        "feed_value": "string",
        "seq": "bigint",
        "repaired": "boolean",
    },
)

_EVENT_KEY = ["signature", "type", "nft_symbol"]
_PAYLOAD_COLUMNS = (
    "source",
    "token_mint",
    "slot",
    "blocktime",
    "buyer",
    "buyer_referral",
    "seller",
    "seller_referral",
    "price",
)
_OFFER_COLUMNS = ("signature", "source", "seller", "price", "blocktime")


def reconcile_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report stored values that differ from the latest feed values, and backfill unknown sources.

    Loads keep the first payload of an event, so they ignore these restatements. Only a source that
    is null or ``undefined`` is ``repaired``, and only the affected day partitions are rewritten.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    with scratch_scope():
        events = filter_valid(
            read_activity(open_tables(spark, data_dir).read(RESPONSES))
        )
        restatements = materialize(
            find_restatements(warehouse.read(NFT_ACTIVITY), events)
        )
        _repair_sources(warehouse, restatements.filter("repaired"))
        return publish_table(warehouse, RESTATEMENTS, restatements)


def open_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's latest listing, unless it was delisted or sold in that second or later.

    Stored events are ordered before fetched ones. Among events with the same signature and type,
    and among listings in the same second, the earliest arrival is kept.
    """
    tables = open_tables(spark, data_dir)
    # Stored events have a null run, so they sort first.
    arrival_order = [*RECORD_ORDER, "activity_id"]
    events = (
        union_all(
            [
                tables.read(NFT_ACTIVITY),
                filter_valid(read_activity(tables.read(RESPONSES))),
            ]
        )
        .filter(F.col("type").isin(LISTING, DELISTING, SALE_EVENT_TYPE))
        .filter(
            " AND ".join(
                f"{c} IS NOT NULL" for c in (*TOKEN_KEY, "signature", "blocktime")
            )
        )
        .select(*TOKEN_KEY, "type", *_OFFER_COLUMNS, *arrival_order)
    )
    newest_first = [
        F.bitwise_not("blocktime"),
        F.col("type") == LISTING,
        *arrival_order,
    ]
    deduplicated = first_per_key(events, ["signature", "type"], arrival_order)
    latest = first_per_key(deduplicated, TOKEN_KEY, newest_first)
    return latest.filter(F.col("type") == LISTING).select(
        "nft_symbol", "token_mint", *_OFFER_COLUMNS
    )


def find_restatements(activity: DataFrame, events: DataFrame) -> DataFrame:
    """Return restated fields in the :data:`RESTATEMENTS` schema, plus the stored ``blocktime``."""

    def get_latest_non_null(field: str) -> Column:
        observation = F.struct(*RECORD_ORDER, F.col(field).alias("value"))
        return F.max(F.when(F.col(field).isNotNull(), observation)).alias(
            f"last_{field}"
        )

    def diff_field(field: str) -> Column:
        stored = F.col(field)
        latest = F.col(f"last_{field}")
        return F.when(
            latest.isNotNull() & ~stored.eqNullSafe(latest["value"]),
            F.struct(
                F.lit(field).alias("field"),
                _as_text(stored, field).alias("stored_value"),
                _as_text(latest["value"], field).alias("feed_value"),
                latest["seq"].alias("seq"),
            ),
        )

    fetched = materialize(
        events.withColumn("source", F.nullif("source", F.lit(UNDEFINED)))
        .groupBy(_EVENT_KEY)
        .agg(*map(get_latest_non_null, _PAYLOAD_COLUMNS))
    )
    is_unknown = F.coalesce("stored_value", F.lit(UNDEFINED)) == UNDEFINED
    restated_fields = F.inline(
        F.array_compact(F.array(*map(diff_field, _PAYLOAD_COLUMNS)))
    )
    return (
        lookup_join(
            bloom_prefilter(activity, fetched, "signature"),
            fetched,
            _EVENT_KEY,
            "inner",
        )
        .select("activity_id", "nft_symbol", "blocktime", restated_fields)
        .withColumn("repaired", (F.col("field") == "source") & is_unknown)
    )


def _as_text(value: Column, field: str) -> Column:
    if NFT_ACTIVITY.types[field] == AMOUNT_TYPE:
        # Depending on the session config, a cast may render small amounts in scientific notation.
        return F.translate(F.format_number(value, 9), ",", "")
    return value.cast("string")


def _repair_sources(warehouse: Warehouse, repairs: DataFrame) -> None:
    days = collect_partition_days(repairs, NFT_ACTIVITY)
    repaired = (
        warehouse.read_days(NFT_ACTIVITY, days)
        .join(repairs.select("activity_id", "feed_value"), "activity_id", "left")
        .withColumn("source", F.coalesce("feed_value", "source"))
    )
    overwrite_day_partitions(warehouse, NFT_ACTIVITY, repaired, days)
