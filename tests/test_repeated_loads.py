"""Tests that incremental loads are correct and do work proportional to their new responses."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from mintlake.plans import daily_loads
from mintlake.plans.stages import populate
from mintlake.schemas import (
    DISCORD_ACCOUNTS,
    DISCORD_STATS,
    LOADED_RANGES,
    NFT_ACTIVITY,
    NFT_MARKET,
    NFTS,
    REJECTS,
    RESPONSES,
)
from mintlake.sources.tables import Warehouse, open_tables
from mintlake.sources.writes import append, copy_in, upsert_by_key
from mintlake.streaming.market import stream_market
from tests.support import (
    timestamp_at,
    collections,
    make_sale_event,
    make_response,
    as_sorted_tuples,
    make_sale,
    corrupt_parquet_files,
    values,
    write_rows,
)

GUILD_RESPONSE_BODY = {"guild": {"id": "7"}}


def test_market_stream_runs_without_stored_history(spark, tmp_path):
    write_rows(tmp_path / "nfts.parquet", NFTS, collections("a"))
    write_rows(
        tmp_path / "responses.parquet", RESPONSES, [make_response(1, "market", {}, "a")]
    )

    assert values(stream_market(spark, str(tmp_path), batches=1), "seq") == [1]


def test_single_row_upsert_reads_and_rewrites_only_its_shard(spark, export, out_dir):
    def make_launchpad_response(seq, symbol, size=None):
        listing = {
            "symbol": symbol,
            "name": symbol.upper(),
            "size": size,
            "price": None,
        }
        return make_response(seq, "launchpad", [listing])

    def run_load(*responses):
        """Load the responses and return the catalogue's write count and new directories."""
        written_tables = []
        warehouse = Warehouse(spark, out_dir, after_write=written_tables.append)
        existing_dirs = set(warehouse.folders(NFTS))
        populate(
            warehouse, open_tables(spark, export(responses=responses)).read(RESPONSES)
        )
        assert len(warehouse.folders(NFTS)) == 8
        return (
            written_tables.count("nfts"),
            set(warehouse.folders(NFTS)) - existing_dirs,
        )

    initial_warehouse = Warehouse(
        spark, out_dir, export(nfts=collections(*(f"c{n}" for n in range(100))))
    )
    copy_in(initial_warehouse, NFTS)
    initial_warehouse.publish()

    assert run_load(
        make_launchpad_response(1, "c1"),
        make_response(2, "discord", GUILD_RESPONSE_BODY, "c1"),
    ) == (0, set())
    for batch in (
        [make_launchpad_response(3, "new")],
        [
            make_launchpad_response(4, "c1", size=1),
            make_response(5, "discord", "", "c1"),
        ],
    ):
        write_count, (rewritten_dir,) = run_load(*batch)
        assert write_count == 1
    value_counts = Counter(
        values(initial_warehouse.reopen().read(NFTS), "mint_size", "discord_invalid")
    )
    assert value_counts == {(None, False): 100, (1, True): 1}
    corrupt_parquet_files(
        *set(initial_warehouse.reopen().folders(NFTS)) - {rewritten_dir}
    )
    assert run_load(make_response(6, "discord", "", "c1")) == (0, set())


def test_upsert_evaluates_updates_once(spark, export, out_dir):
    warehouse = Warehouse(spark, out_dir, export(nfts=collections(*"abc")))
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda symbol: call_count.add(1) or symbol == "a", "boolean")
    updates_df = (
        warehouse.read(NFTS)
        .filter(counting_udf("nft_symbol"))
        .withColumn("name", F.lit("new"))
    )

    assert values(upsert_by_key(warehouse, NFTS, "nft_id", updates_df), "nft_id") == [1]
    assert values(warehouse.read(NFTS), "name") == ["B", "C", "new"]
    assert call_count.value == 3


def test_interleaved_responses_merge_into_one_loaded_range_per_feed(
    spark, export, out_dir
):
    def run_load(seqs, *stages):
        responses = [
            make_response(seq, ("market", "twitter", "other")[seq % 3], {}, "a")
            for seq in seqs
        ]
        warehouse = Warehouse(spark, out_dir)
        populate(
            warehouse,
            open_tables(spark, export(responses=responses)).read(RESPONSES),
            stages,
        )
        return (
            as_sorted_tuples(warehouse.read(LOADED_RANGES)),
            warehouse.read(REJECTS).count(),
        )

    seqs_with_gap = [*range(30), *range(31, 1_200)]
    assert run_load(seqs_with_gap, "market") == (
        [("market", 0, 29), ("market", 31, 1_199)],
        399,
    )
    full_ranges = [("market", 0, 1_199), ("twitter", 0, 1_199)]
    assert run_load(range(1_200), "market", "twitter") == (full_ranges, 800)


def test_daily_load_processes_late_arriving_responses_for_completed_run(
    spark, export, out_dir
):
    all_responses = [make_response(seq, "market", {}, "a") for seq in (2, 1)]
    source_tables = {"nfts": collections("a"), "nft_market": [{"seq": 0}]}

    for responses in (all_responses[:1], all_responses):
        data_dir = export(**source_tables, responses=responses)
        log_df = daily_loads.populate_incremental(spark, data_dir, out_dir)

    assert values(log_df.filter("rows_added > 0"), "rows_added", "rows_after") == [
        (2, 3)
    ]
    assert values(Warehouse(spark, out_dir).read(NFT_MARKET), "seq") == [0, 1, 2]


def test_restarted_daily_load_copies_existing_sales_once(spark, export, out_dir):
    responses = [
        make_response(1, "activity", [make_sale_event("sig1"), make_sale_event("new")])
    ]
    data_dir = export(
        nfts=collections("a"), nft_activity=[make_sale(1)], responses=responses
    )

    daily_loads.populate_with_restart(spark, data_dir, out_dir)

    written_table = pq.read_table(f"{out_dir}/nft_activity", partitioning=None)
    assert values(written_table, "signature").count("sig1") == 1
    activity_df = Warehouse(spark, out_dir).read(NFT_ACTIVITY)
    assert values(activity_df, "activity_id", "updated_at") == [
        (1, timestamp_at(minutes=1)),
        (2, None),
    ]
