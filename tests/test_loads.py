"""Tests that loads match the row-by-row reference model and recover from interruptions."""

import pytest
from mintlake.plans import daily_loads
from mintlake.plans.daily_loads import LoadStopped, populate_by_day
from mintlake.plans.stages import populate
from mintlake.schemas import (
    DISCORD_ACCOUNTS,
    DISCORD_LINKS,
    DISCORD_STATS,
    LOADED_RANGES,
    NFT_ACTIVITY,
    NFT_MARKET,
    NFTS,
    REJECTS,
    RESPONSES,
)
from mintlake.sources.tables import Warehouse, open_tables
from tests.one_at_a_time import ReferenceModel
from tests.support import (
    assert_warehouse_matches,
    assert_same_rows,
    timestamp_at,
    collections,
    read_export,
    make_response,
    run_sql,
    values,
)

GUILD_RESPONSE_BODY = {
    "guild": {"id": "9000000000000000001"},
    "approximate_member_count": 5,
}


def test_restarted_daily_load_matches_reference_model(spark, odd_dir, out_dir):
    source_tables = read_export(odd_dir)
    model = ReferenceModel(source_tables)
    expected_log = model.load_by_day(source_tables["responses"])

    assert_same_rows(
        daily_loads.populate_with_restart(spark, odd_dir, out_dir), expected_log
    )
    assert_warehouse_matches(Warehouse(spark, out_dir), model.tables)

    assert_same_rows(
        daily_loads.populate_incremental(spark, odd_dir, out_dir), expected_log
    )
    assert (
        Warehouse(spark, out_dir).version
        == len({row["load_day"] for row in expected_log})
        == 2
    )


@pytest.mark.parametrize("last_written", ["discord", "discord_stats", "nfts"])
def test_interrupted_load_commits_nothing_and_can_be_rerun(
    spark, export, out_dir, last_written
):
    responses = [
        make_response(1, "discord", GUILD_RESPONSE_BODY, "a"),
        make_response(2, "discord", "", "b", status=404),
    ]
    data_dir = export(nfts=collections("a", "b"), responses=responses)
    responses_df = open_tables(spark, data_dir).read(RESPONSES)

    def interrupt_load(table_name):
        if table_name == last_written:
            raise LoadStopped

    def read_state():
        warehouse = Warehouse(spark, out_dir, data_dir)
        tables = (DISCORD_ACCOUNTS, DISCORD_LINKS, DISCORD_STATS, REJECTS)
        invalid_flags = values(warehouse.read(NFTS), "discord_invalid")
        return [warehouse.read(table).count() for table in tables], invalid_flags

    with pytest.raises(LoadStopped):
        populate(
            Warehouse(spark, out_dir, data_dir, interrupt_load),
            responses_df,
            ["discord"],
        )
    assert read_state() == ([0, 0, 0, 0], [False, False])

    populate(Warehouse(spark, out_dir, data_dir), responses_df, ["discord"])
    assert read_state() == ([1, 1, 1, 1], [False, True])


def test_readers_see_last_committed_day_after_interrupted_load(spark, export, out_dir):
    responses = [
        make_response(n, "market", {}, "a", run_id=n, fetched_at=timestamp_at(days=n))
        for n in (1, 2)
    ]
    data_dir = export(nfts=collections("a"), responses=responses)

    def interrupt_on_second_day(table_name):
        if table_name == "nft_market" and Warehouse(spark, out_dir).version:
            raise LoadStopped

    with pytest.raises(LoadStopped):
        failing_warehouse = Warehouse(spark, out_dir, data_dir, interrupt_on_second_day)
        populate_by_day(
            failing_warehouse, failing_warehouse.read(RESPONSES), ["market"]
        )
    assert values(open_tables(spark, out_dir).read(NFT_MARKET), "seq") == [1]
    assert values(open_tables(spark, out_dir).read(LOADED_RANGES), "first", "last") == [
        (1, 1)
    ]

    daily_loads.populate_incremental(spark, data_dir, out_dir, ["market"])
    assert values(open_tables(spark, out_dir).read(NFT_MARKET), "seq") == [1, 2]


def test_load_bootstraps_an_empty_warehouse(spark, export, out_dir):
    listing = {"symbol": "a", "name": "A", "size": 5, "price": 1}
    data_dir = export(
        responses=[
            make_response(1, "launchpad", [listing]),
            make_response(2, "market", {}, "a"),
        ]
    )
    responses_df = open_tables(spark, data_dir).read(RESPONSES)

    populate(Warehouse(spark, out_dir), responses_df, ["launchpad", "market"])

    tables = open_tables(spark, out_dir)
    assert values(tables.read(NFTS), "nft_id", "nft_symbol", "mint_size") == [
        (1, "a", 5)
    ]
    assert values(tables.read(NFT_MARKET), "nft_symbol") == ["a"]
