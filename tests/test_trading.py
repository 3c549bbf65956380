"""Tests for the trading reports using small datasets with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from mintlake.plans import graphs, trading
from tests.support import (
    timestamp_at,
    as_sorted_tuples,
    make_sale,
    epoch_seconds_at,
    values,
)


def make_trade(activity_id, seller, buyer, offset_seconds=0, **overrides):
    return make_sale(
        activity_id,
        seller=seller,
        buyer=buyer,
        blocktime=epoch_seconds_at(seconds=offset_seconds),
        **overrides,
    )


def test_daily_sales_at_seven_day_window_boundary(spark, export):
    data_dir = export(
        nft_activity=[
            make_sale(1, blocktime=epoch_seconds_at(days=-7), price=100),
            make_sale(2, blocktime=epoch_seconds_at(days=-5, seconds=-1), price=10),
            make_sale(3, blocktime=epoch_seconds_at(seconds=-1), price=None),
            make_trade(4, "s", "x", price=1),
            make_trade(5, "s", "y", price=4),
            make_trade(6, "x", "x", price=None),
            make_sale(7, blocktime=None),
            make_trade(8, None, "x"),
        ]
    )
    assert as_sorted_tuples(trading.daily_sales(spark, data_dir)) == [
        ("a", date(2024, 1, 24), 1, 1, 1, 100, 100.0, 100),
        ("a", date(2024, 1, 25), 1, 1, 1, 10, 10.0, 110),
        ("a", date(2024, 1, 30), 1, 1, 1, 0, None, 110),
        ("a", date(2024, 1, 31), 3, 2, 2, 5, 2.5, 15),
    ]


def test_source_share_totals_include_sale_with_null_week(spark, export):
    monday = epoch_seconds_at(days=-2)
    data_dir = export(
        nft_activity=[
            make_sale(1, blocktime=monday - 1, source="x", price=0),
            make_sale(2, blocktime=monday, source="x", price=1, buyer_referral=""),
            make_sale(3, blocktime=monday, price=3),
            make_sale(4, blocktime=monday, source="undefined", price=None),
            make_sale(5, blocktime=monday * 1_000, source="x", price=4),
        ]
    )
    assert as_sorted_tuples(trading.source_share(spark, data_dir)) == [
        (None, None, 5, 1, 8, 1.0),
        (None, "undefined", 2, 0, 3, 0.375),
        (None, "x", 3, 1, 5, 0.625),
        (date(2024, 1, 22), None, 1, 0, 0, None),
        (date(2024, 1, 22), "x", 1, 0, 0, None),
        (date(2024, 1, 29), None, 3, 1, 4, 1.0),
        (date(2024, 1, 29), "undefined", 2, 0, 3, 0.75),
        (date(2024, 1, 29), "x", 1, 1, 1, 0.25),
    ]


def test_resale_requires_seller_to_be_immediately_preceding_buyer(spark, export):
    data_dir = export(
        nft_activity=[
            make_trade(2, "q", "r", 0, price=5),
            make_trade(1, "p", "q", 0, price=2),
            make_trade(3, "q", "z", 10),
            make_trade(4, "z", "z", 70, price=None),
            make_trade(5, "z", "p", 80, nft_symbol="b"),
        ]
    )
    assert as_sorted_tuples(trading.token_resales(spark, data_dir)) == [
        (2, "a", "t", "q", 1, 0, 3),
        (4, "a", "t", "z", 3, 60, None),
    ]


def test_concentration_selects_exactly_ten_top_holders_despite_ties(spark, export):
    holders = ["b", "b", "B", "B", *(f"w{n}" for n in range(12))]
    rows = [
        make_sale(10 + n, token_mint=f"t{n}", buyer=holder)
        for n, holder in enumerate(holders)
    ]
    data_dir = export(
        nft_activity=[*rows, make_sale(1, token_mint="t0", buyer="sold on")]
    )

    assert as_sorted_tuples(trading.holder_concentration(spark, data_dir)) == [
        ("a", 16, 14, "B", 12 / 16, (4 + 4 + 12) / 256)
    ]


def test_ledger_counts_self_trade_as_both_purchase_and_sale(spark, export):
    data_dir = export(
        nft_activity=[
            make_trade(1, "p", "p", 0, price=2),
            make_trade(2, "p", "q", 5, price=3, nft_symbol="b"),
            make_sale(3, seller="r", buyer="q", price=None, blocktime=None),
        ]
    )
    assert as_sorted_tuples(trading.wallet_ledger(spark, data_dir)) == [
        ("p", 1, 2, 2, 5, 3, 2, timestamp_at(), timestamp_at(seconds=5)),
        ("q", 2, 0, 3, 0, -3, 2, timestamp_at(seconds=5), timestamp_at(seconds=5)),
        ("r", 0, 1, 0, 0, 0, 1, None, None),
    ]


@pytest.fixture
def washed(export):
    return export(
        nft_activity=[
            make_trade(1, "p", "q", 0),
            make_trade(2, "x", "y", 5),
            make_trade(3, "q", "p", 86_400),
            make_trade(4, "p", "q", 0, token_mint="u"),
            make_trade(5, "q", "p", 86_401, token_mint="u"),
            make_trade(6, "p", "p", 0, price=None),
            make_trade(7, "p", "p", 0, token_mint=None, price=3),
        ]
    )


def test_round_trip_one_day_limit_is_inclusive(spark, washed):
    assert values(trading.round_trip_sales(spark, washed), "activity_id", "reason") == [
        (1, "round_trip"),
        (3, "round_trip"),
        (6, "self"),
    ]


def test_wash_trade_share(spark, washed):
    assert as_sorted_tuples(trading.wash_trade_share(spark, washed)) == [
        ("a", 7, 3, 8, 2, 0.25)
    ]


def test_referral_volume(spark, export):
    data_dir = export(
        nft_activity=[
            make_sale(1, buyer_referral="r", seller_referral="r", price="0.5"),
            make_sale(2, buyer_referral="r", seller_referral="", price=None),
        ]
    )
    assert as_sorted_tuples(trading.referral_volume(spark, data_dir)) == [
        ("r", "buyer", 2, 1, Decimal("0.5")),
        ("r", "seller", 1, 1, Decimal("0.5")),
    ]


def test_load_lag_at_threshold_boundaries(spark, export):
    lag_hours = [24, 25, 168, 171]
    rows = [
        make_sale(
            hours, blocktime=epoch_seconds_at(), created_at=timestamp_at(hours=hours)
        )
        for hours in lag_hours
    ]

    assert as_sorted_tuples(
        trading.load_lag(spark, export(nft_activity=[*rows, make_sale(1)]))
    ) == [(date(2024, 1, 31), 4, 3, 1, 97.0, 171.0)]


def test_trading_ring_is_connected_component_of_reciprocal_same_token_trades(
    spark, export
):
    data_dir = export(
        nft_activity=[
            make_trade(1, "p", "q"),
            make_trade(2, "q", "p"),
            make_trade(3, "q", "R", token_mint="u"),
            make_trade(4, "R", "q", token_mint="u"),
            make_trade(5, "p", "R", token_mint=None, price=None),
            make_trade(6, "p", "p"),
            make_trade(7, "p", "other token"),
            make_trade(8, "other token", "p", token_mint="u"),
            make_trade(9, "p", "no token", token_mint=None),
            make_trade(10, "no token", "p", token_mint=None),
        ]
    )
    assert as_sorted_tuples(graphs.trading_rings(spark, data_dir)) == [
        (wallet, "R", 3, 6, 5) for wallet in "Rpq"
    ]
