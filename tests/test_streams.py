"""Tests that streaming results match the batch jobs regardless of micro-batch boundaries or restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from mintlake.schemas import NFT_ACTIVITY, NFT_MARKET, NFTS, REJECTS, RESPONSES
from mintlake.sources.tables import Warehouse
from mintlake.streaming import (
    end_to_end,
    floor_drops,
    loads,
    market,
    overview,
    sales_periods,
    sprees,
)
from tests.one_at_a_time import ReferenceModel
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collections,
    make_sale_event,
    read_export,
    make_response,
    run_sql,
    make_sale,
    epoch_seconds_at,
    corrupt_parquet_files,
    values,
    write_rows,
)


def make_snapshot(seq, hour, floor_price=1, **overrides):
    row = {
        "nft_symbol": "a",
        "floor_price": floor_price,
        "created_at": timestamp_at(hours=hour),
    }
    return {**row, "seq": seq, **overrides}


def test_twitter_replay_matches_reference_model(spark, odd_dir):
    source_tables = read_export(odd_dir)
    model = ReferenceModel(source_tables)
    model.twitter(source_tables["responses"])

    assert_same_rows(
        loads.stream_twitter(spark, odd_dir), model.added_twitter_snapshots()
    )


def test_rerunning_completed_replay_is_idempotent(spark, odd_dir, out_dir):
    first_run_df = market.stream_market(spark, odd_dir, out_dir, batches=2)

    assert_same_rows(
        market.stream_market(spark, odd_dir, out_dir, batches=2), first_run_df
    )


@pytest.mark.parametrize("is_published", [False, True])
def test_batch_is_applied_exactly_once_on_failure_before_or_after_publish(
    spark, out_dir, land, monkeypatch, is_published
):
    landing_dir = land(
        NFT_ACTIVITY, [make_sale(activity_id) for activity_id in (1, 2, 3)]
    )
    warehouse = Warehouse(spark, out_dir)
    original_publish = Warehouse.publish

    def interrupt_publish(self):
        if is_published:
            original_publish(self)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "publish", interrupt_publish)
        sprees.start_buying_sprees(warehouse, landing_dir).awaitTermination()
    sprees.start_buying_sprees(warehouse, landing_dir).awaitTermination()

    assert values(warehouse.reopen().read(sprees.SPREES), "sale_count") == [3]


def test_duplicate_response_is_applied_once(spark, export, out_dir, land):
    warehouse = Warehouse(
        spark, out_dir, export(nfts=[{"nft_id": 1, "nft_symbol": "a"}])
    )
    for _ in range(2):
        landing_dir = land(RESPONSES, [make_response(1, "market", {}, "a")])
        loads.start_loading(warehouse, landing_dir, ["market"]).awaitTermination()

    assert values(warehouse.reopen().read(NFT_MARKET), "seq") == [1]


def test_late_sale_merges_two_sprees(spark, out_dir, land):
    warehouse = Warehouse(spark, out_dir)

    def process_sales(*offsets):
        landing_dir = land(
            NFT_ACTIVITY,
            [make_sale(n, blocktime=epoch_seconds_at(seconds=n)) for n in offsets],
        )
        sprees.start_buying_sprees(warehouse, landing_dir).awaitTermination()
        return values(
            warehouse.reopen().read(sprees.SPREES), "started_at", "sale_count"
        )

    assert process_sales(0, 1, 2, 1202, 1203, 1204, 1805) == [
        (timestamp_at(), 3),
        (timestamp_at(seconds=1202), 3),
    ]
    assert process_sales(602) == [(timestamp_at(), 7)]


def test_overview_drops_and_restores_collection_based_on_latest_snapshot(
    spark, export, out_dir, land
):
    warehouse = Warehouse(
        spark, out_dir, export(nfts=[{"nft_id": 1, "nft_symbol": "a"}])
    )

    def process_snapshot(row):
        landing_dir = land(NFT_MARKET, [row])
        for table_name in ("discord_stats", "twitter_stats"):
            Path(landing_dir, table_name).mkdir(exist_ok=True)
        overview.start_overview(warehouse, landing_dir).awaitTermination()
        return values(warehouse.reopen().read(overview.OVERVIEW), "total_volume")

    assert process_snapshot(make_snapshot(1, hour=1, total_volume=10**9)) == [1.0]
    assert process_snapshot(make_snapshot(2, hour=3)) == []
    assert process_snapshot(make_snapshot(3, hour=2, total_volume=10**9)) == []
    assert process_snapshot(make_snapshot(4, hour=4, total_volume=2 * 10**9)) == [2.0]


def test_floor_drops_ignore_late_and_duplicate_rows_across_batches(
    spark, out_dir, land
):
    warehouse = Warehouse(spark, out_dir)
    exact_20_percent_drop = make_snapshot(2, hour=2, floor_price="0.000000028")
    batches = [
        [make_snapshot(1, hour=1, floor_price="0.000000035"), exact_20_percent_drop],
        [
            exact_20_percent_drop,
            make_snapshot(3, hour=2, floor_price=100),
            make_snapshot(4, 3, "0.000000023"),
        ],
    ]
    for rows in batches:
        floor_drops.start_floor_drops(
            warehouse, land(NFT_MARKET, rows)
        ).awaitTermination()

    assert values(warehouse.reopen().read(floor_drops.FLOOR_DROPS), "seq") == [2]


def test_running_stream_processes_sale_arriving_weeks_late(
    spark, out_dir, land, tmp_path
):
    warehouse = Warehouse(spark, out_dir)
    landing_dir = land(NFT_ACTIVITY, [make_sale(1, blocktime=epoch_seconds_at())])
    write_rows(
        tmp_path / "late.parquet",
        NFT_ACTIVITY,
        [make_sale(2, blocktime=epoch_seconds_at(days=-40))],
    )

    query = sales_periods.start_sales_periods(
        warehouse, landing_dir, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        initial_partitions = warehouse.reopen().folders(sales_periods.SALES_PERIODS)
        (tmp_path / "late.parquet").rename(
            Path(landing_dir, "nft_activity", "late.parquet")
        )
        query.processAllAvailable()
    finally:
        query.stop()

    assert warehouse.reopen().read(sales_periods.SALES_PERIODS).count() == 6
    assert set(initial_partitions) < set(
        warehouse.reopen().folders(sales_periods.SALES_PERIODS)
    )


def test_redelivered_batch_does_not_duplicate_alert(spark, out_dir, land):
    warehouse = Warehouse(spark, out_dir)
    for _ in range(2):
        landing_dir = land(
            NFT_MARKET,
            [make_snapshot(1, hour=1, floor_price=9), make_snapshot(2, hour=2)],
        )
        floor_drops.start_floor_drops(warehouse, landing_dir).awaitTermination()

    assert values(warehouse.reopen().read(floor_drops.FLOOR_DROPS), "seq") == [2]


def test_sale_with_out_of_range_blocktime_is_rejected(spark, out_dir, land):
    warehouse = Warehouse(spark, out_dir)
    landing_dir = land(
        NFT_ACTIVITY, [make_sale(1), make_sale(2, blocktime=epoch_seconds_at() * 1_000)]
    )

    sales_periods.start_sales_periods(warehouse, landing_dir).awaitTermination()

    assert warehouse.reopen().read(sales_periods.SALES_PERIODS).count() == 3
    rejects = values(warehouse.reopen().read(REJECTS), "stage", "signature", "reason")
    assert rejects == [("sales_72h", "sig2", "outside_calendar")]


@pytest.mark.parametrize(
    ("start", "tables"),
    [
        (sales_periods.start_sales_periods, [sales_periods.SALES_PERIODS]),
        (sprees.start_buying_sprees, [sprees.SPREES, sprees.BUYING_SESSIONS]),
    ],
)
def test_small_batch_prunes_unaffected_day_partitions(
    spark, out_dir, land, start, tables
):
    warehouse = Warehouse(spark, out_dir)
    recent_sales = [
        make_sale(n, blocktime=epoch_seconds_at(seconds=n)) for n in (-2, -1, 0, 1)
    ]
    old_sales = [make_sale(7), make_sale(8), make_sale(9)]
    start(
        warehouse, land(NFT_ACTIVITY, old_sales + recent_sales[:3])
    ).awaitTermination()
    for table in tables:
        corrupt_parquet_files(
            *(f for f in warehouse.reopen().folders(table) if f[-10:] < "2024-01-25")
        )

    start(warehouse, land(NFT_ACTIVITY, recent_sales[3:])).awaitTermination()

    assert (
        max(
            values(
                warehouse.reopen().read_since(tables[0], timestamp_at(days=-5)),
                "sale_count",
            )
        )
        == 4
    )


def test_end_to_end_stream_updates_overview_and_emits_alert(
    spark, export, out_dir, land
):
    data_dir = export(
        nfts=collections("a"),
        nft_market=[make_snapshot(99, hour=-1, floor_price=10, total_volume=1)],
        nft_activity=[make_sale(1), make_sale(2)],
    )
    warehouse = Warehouse(spark, out_dir, data_dir)
    sale_fields = {"buyer": "b", "seller": "s", "blockTime": epoch_seconds_at(days=-10)}
    listings = [{"symbol": s, "name": s.upper(), "size": 5, "price": 1} for s in "an"]
    initial_responses = [
        make_response(1, "market", {"floorPrice": 8, "volumeAll": 10**9}, "a"),
        make_response(
            2,
            "activity",
            [
                make_sale_event("sig1", **sale_fields),
                make_sale_event("new", **sale_fields),
            ],
            "a",
        ),
        make_response(3, "market", {"volumeAll": 1}, "n"),
        make_response(4, "discord", "", "n", status=404),
        make_response(5, "launchpad", listings[1:], run_id=2),
    ]

    for responses in (
        initial_responses,
        [make_response(6, "launchpad", listings, run_id=3)],
    ):
        end_to_end.start_end_to_end(
            warehouse, land(RESPONSES, responses)
        ).awaitTermination()

    read = warehouse.reopen().read
    assert values(read(overview.OVERVIEW), "name", "mint_size", "total_volume") == [
        ("A", 5, 1.0)
    ]
    assert values(read(floor_drops.FLOOR_DROPS), "seq") == [1]
    assert values(read(sprees.SPREES), "sale_count") == [3]
    assert values(read(NFTS), "discord_invalid") == [False, False]
