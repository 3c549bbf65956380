"""Tests for edge cases and parameters of the report, worklist and link jobs."""

from datetime import date

import pytest
from mintlake.networks import DISCORD
from mintlake.plans import audience, links, quality, reports, trading, views, worklists
from mintlake.schemas import NFTS
from mintlake.sources.tables import open_tables
from tests.support import (
    timestamp_at,
    physical_plan,
    run_sql,
    make_sale,
    epoch_seconds_at,
    values,
)


def make_collection(nft_id, symbol, **overrides):
    defaults = {"discord": "url", "twitter": "url", "discord_invalid": False}
    return {
        "nft_id": nft_id,
        "nft_symbol": symbol,
        "name": symbol,
        **defaults,
        **overrides,
    }


def test_overview_uses_latest_snapshot_and_fans_out_on_links(spark, export):
    data_dir = export(
        nfts=[make_collection(1, "hidden"), make_collection(2, "untimed")],
        nft_market=[
            {
                "nft_symbol": "hidden",
                "total_volume": 1,
                "created_at": timestamp_at(hours=-2),
                "seq": 2,
            },
            {"nft_symbol": "hidden", "created_at": timestamp_at(hours=-1), "seq": 1},
            {
                "nft_symbol": "untimed",
                "total_volume": 1,
                "floor_price": 790_000_000,
                "seq": 3,
            },
            {
                "nft_symbol": "untimed",
                "total_volume": 1,
                "created_at": timestamp_at(),
                "seq": 4,
            },
        ],
        discord_nfts=[{"discord_id": 1, "nft_symbol": "untimed"}] * 2,
        twitter_nfts=[{"twitter_id": n, "nft_symbol": "untimed"} for n in (1, 2)],
    )
    report_df = reports.collection_overview(spark, data_dir)

    assert values(report_df, "name", "floor_price") == [("untimed", 0.79)] * 4


def test_leaderboards_split_at_cutoff_and_sort_by_sale_count_desc(spark, export):
    hours_ago = {1: 73, 2: 72, 3: 1, 4: -5}
    prices = {1: 5, 2: 1, 3: None, 4: 3}
    rows = [
        make_sale(n, nft_symbol="z", blocktime=epoch_seconds_at(hours=-hours_ago[n]))
        for n in hours_ago
    ]
    rows = [{**row, "price": prices[row["activity_id"]]} for row in rows]
    data_dir = export(
        nft_activity=[
            *rows,
            make_sale(5, blocktime=epoch_seconds_at()),
            make_sale(6, blocktime=None),
        ]
    )

    older_df = reports.sales_leaderboard(spark, data_dir)
    recent_df = reports.sales_leaderboard_recent(spark, data_dir)
    later_cutoff_df = reports.sales_leaderboard(
        spark, data_dir, as_of=timestamp_at(milliseconds=1)
    )

    assert list(map(tuple, older_df.collect())) == [("z", 1, 5.0)]
    assert list(map(tuple, recent_df.collect())) == [("z", 3, 2.0), ("a", 1, 1.0)]
    assert values(later_cutoff_df, "total_72h_sales") == [2]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")

    leaderboard_plan = physical_plan(reports.sales_leaderboard(spark, odd_dir))
    worklist_plan = physical_plan(worklists.discord_refresh_due(spark, odd_dir))

    assert (
        "LessThan(blocktime," in leaderboard_plan
        and "EqualTo(type,buyNow)" in leaderboard_plan
    )
    assert "signature" not in leaderboard_plan
    assert "GreaterThan(created_at," in worklist_plan
    assert "description" not in physical_plan(
        reports.collection_overview(spark, odd_dir)
    )
    assert (
        physical_plan(trading.top_sales(spark, odd_dir)).count("WindowGroupLimit") == 2
    )


def test_backfill_is_empty_when_a_link_has_null_symbol(spark, export):
    nfts = [make_collection(1, "a"), make_collection(2, "b"), make_collection(3, "c")]
    existing_links = [
        {"discord_id": 1, "nft_symbol": "a"},
        {"discord_id": 2, "nft_symbol": "b"},
    ]

    def run_backfill(*extra_links):
        data_dir = export(nfts=nfts, discord_nfts=[*existing_links, *extra_links])
        return values(
            links.backfill_discord_links(spark, data_dir), "discord_id", "nft_symbol"
        )

    assert run_backfill() == [(1, "c"), (2, "c")]
    assert run_backfill({"discord_id": 3}) == []


def test_link_jobs_are_idempotent(spark, odd_dir, tmp_path):
    repaired_dir = str(tmp_path / "repaired")
    extended_dir = str(tmp_path / "extended")
    link_columns = ("network", "account_id", "nft_symbol")

    first_result = values(
        links.repair_links(spark, odd_dir, repaired_dir), *link_columns
    )
    assert (
        values(links.repair_links(spark, repaired_dir, repaired_dir), *link_columns)
        == first_result
    )
    assert links.backfill_discord_links(spark, repaired_dir).count() == 0

    assert (
        links.apply_shared_links(spark, odd_dir, extended_dir).filter("is_new").count()
        > 0
    )
    assert (
        links.apply_shared_links(spark, odd_dir, extended_dir).filter("is_new").count()
        == 0
    )


def test_twitter_account_without_owner_is_quarantined(spark, export, out_dir):
    data_dir = export(twitter=[{"twitter_id": 1, "nft_symbol": "a"}, {"twitter_id": 2}])

    assert values(links.seed_twitter_links(spark, data_dir, out_dir), "twitter_id") == [
        1
    ]
    assert values(
        open_tables(spark, out_dir).read(links.OWNERLESS_TWITTER), "twitter_id"
    ) == [2]


def test_audit_separates_valid_rows_from_constraint_violations(spark, export, out_dir):
    data_dir = export(
        nfts=[
            make_collection(1, "a"),
            make_collection(2, "a"),
            make_collection(3, None),
            make_collection(4, None),
        ],
        discord_nfts=[{"discord_id": None}, {"discord_id": 9, "nft_symbol": "lost"}],
    )

    quality.check_constraints(spark, data_dir, out_dir)

    read = open_tables(spark, out_dir).read
    assert values(
        read(quality.get_audit_table(NFTS)).filter("verdict = 'valid'"), "nft_id"
    ) == [3, 4]
    assert values(
        read(quality.get_audit_table(DISCORD.links)), "discord_id", "broken_rules"
    ) == [
        (None, ["not_null:discord_id"]),
        (9, ["reference:discord_id", "reference:nft_symbol"]),
    ]


def test_daily_overview_forward_fills_days_without_snapshots(spark, export):
    timestamps = [timestamp_at(days=-400), timestamp_at(days=2), timestamp_at(days=3)]
    data_dir = export(
        nft_market=[
            {"nft_symbol": "a", "created_at": t, "seq": n}
            for n, t in enumerate(timestamps)
        ]
    )

    report_df = audience.overview_daily(
        spark, data_dir, date(2024, 1, 31), date(2024, 2, 2)
    )

    assert values(report_df, "market_at") == [
        timestamps[0],
        timestamps[0],
        timestamps[1],
    ]
    assert (
        audience.overview_daily(
            spark, data_dir, date(2024, 2, 2), date(2024, 2, 1)
        ).count()
        == 0
    )


def test_discords_pending_update_pushes_down_last_hour_filter(spark, odd_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")

    assert "GreaterThan(created_at," in physical_plan(
        views.discords_pending_update(spark, odd_dir)
    )
