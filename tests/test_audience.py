"""Tests for audience reports and link jobs, using small inputs with hand-computed results."""

import re

import pytest

from mintlake.plans import audience, graphs, links
from tests.support import timestamp_at, physical_plan, as_sorted_tuples


def make_follower_snapshot(seq, hours, count=None, account=1):
    created_at = None if hours is None else timestamp_at(hours=hours)
    return {
        "seq": seq,
        "twitter_id": account,
        "followers_count": count,
        "created_at": created_at,
    }


def collections(network, *pairs):
    return [
        {"nft_id": nft_id, "nft_symbol": symbol, network: url, "discord_invalid": False}
        for nft_id, (symbol, url) in enumerate(pairs, 1)
    ]


def make_social_rows(network, *pairs):
    """Build account or link rows from (account ID, symbol) pairs."""
    return [
        {f"{network}_id": account, "nft_symbol": symbol} for account, symbol in pairs
    ]


def test_audience_growth(spark, export):
    data_dir = export(
        twitter_stats=[
            *(
                make_follower_snapshot(3, 0, 10),
                make_follower_snapshot(1, 12, 99),
                make_follower_snapshot(2, 12, 40),
            ),
            *(
                make_follower_snapshot(4, 0, 5, account=2),
                make_follower_snapshot(5, None, 7, account=2),
            ),
        ],
        discord_stats=[
            {
                "discord_id": 1,
                "approximate_member_count": 3,
                "created_at": timestamp_at(),
            }
        ],
    )
    assert as_sorted_tuples(audience.audience_growth(spark, data_dir)) == [
        ("discord", 1, timestamp_at(), 3, timestamp_at(), 3, 0, None),
        ("twitter", 1, timestamp_at(), 10, timestamp_at(hours=12), 40, 30, 60.0),
        ("twitter", 2, timestamp_at(), 5, None, 7, 2, None),
    ]


def test_gap_of_exactly_three_hours_is_not_late(spark, export):
    hours = [12, 0, 3, 3, 7.5, None]
    rows = [make_follower_snapshot(seq, hour) for seq, hour in enumerate(hours)]
    rows += [
        make_follower_snapshot(8, 0, account=2),
        make_follower_snapshot(9, None, account=3),
    ]
    data_dir = export(twitter_stats=rows)

    assert as_sorted_tuples(audience.refresh_gaps(spark, data_dir)) == [
        ("twitter", 1, 4, 2, 4.5, timestamp_at(hours=3)),
        ("twitter", 2, 1, 0, None, None),
    ]


def test_last_refresh(spark, export):
    data_dir = export(
        nfts=collections("twitter", ("a", None)),
        nft_market=[
            {"nft_symbol": "a", "seq": 1},
            {"nft_symbol": "a", "seq": 2, "created_at": timestamp_at()},
        ],
        twitter=make_social_rows("twitter", (1, "a"), (2, "a")),
        twitter_nfts=make_social_rows("twitter", (3, "a")),
        twitter_stats=[make_follower_snapshot(n, n, account=n) for n in (1, 1, 2, 3)],
    )
    assert as_sorted_tuples(audience.last_refresh(spark, data_dir)) == [
        (1, "a", "discord", 0, None),
        (1, "a", "market", 2, None),
        (1, "a", "twitter", 2, timestamp_at(hours=2)),
    ]


def test_correlation_uses_average_rank_for_ties(spark, export):
    metrics = dict(enumerate([(1, 1), (10, 100), (10, 10), (1_000, 1_000), (0, 5)]))
    data_dir = export(
        nfts=collections("twitter", *((str(n), None) for n in metrics)),
        twitter_nfts=make_social_rows("twitter", *((n, str(n)) for n in metrics)),
        twitter_stats=[
            make_follower_snapshot(n, 0, count, account=n)
            for n, (count, _) in metrics.items()
        ],
        nft_market=[
            {
                "nft_symbol": str(n),
                "seq": n,
                "listed_count": listed_count,
                "floor_price": 7,
            }
            for n, (_, listed_count) in metrics.items()
        ],
    )
    correlations = as_sorted_tuples(
        audience.audience_market_correlation(spark, data_dir)
    )
    result = {row[:2]: row[2:] for row in correlations}

    # The log10 values are 0 1 1 3 and 0 2 1 3; the ranks are 1 2.5 2.5 4 and 1 3 2 4.
    expected = (4, 4.5 / (4.75 * 5) ** 0.5, 4.5 / (4.5 * 5) ** 0.5)
    assert result.pop(("twitter_follows", "listed_count")) == pytest.approx(expected)
    assert result.pop(("twitter_follows", "floor_price")) == (4, None, None)
    assert list(result.values()) == [(0, None, None)] * 10


def test_umbrella_groups_connect_by_url_and_link_ignoring_placeholders(spark, export):
    urls = [
        ("u", None),
        ("u", "v"),
        (None, "v"),
        (None, "u"),
        ("", "undefined"),
        ("", "undefined"),
    ]
    data_dir = export(
        nfts=[
            {"nft_id": n, "nft_symbol": str(n), "discord": discord, "twitter": twitter}
            for n, (discord, twitter) in enumerate(urls, 1)
        ],
        discord_nfts=make_social_rows(
            "discord", (1, "3"), (1, "6"), (1, "lost"), (2, "lost"), (2, "4")
        ),
        twitter_nfts=make_social_rows("twitter", (1, "5")),
    )
    groups = as_sorted_tuples(
        graphs.umbrella_groups(spark, data_dir).drop("nft_symbol")
    )

    assert groups == [(1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 4, 1), (5, 5, 1), (6, 1, 4)]


def test_shared_discord_requires_only_first_collection_to_be_eligible(spark, export):
    nfts = collections(
        "discord", ("a", ""), ("b", ""), ("c", ""), (None, ""), ("d", " ")
    )
    nfts[2]["discord_invalid"] = None
    data_dir = export(
        nfts=nfts, discord=make_social_rows("discord", (1, "a"), (2, "a"), (3, "c"))
    )

    assert as_sorted_tuples(links.shared_discord(spark, data_dir)) == [
        *(("", None, None, peer) for peer in "ac"),
        *(("", "a", account, peer) for account in (1, 2) for peer in "bc"),
    ]


def test_shared_twitter_requires_first_collection_to_own_an_account(spark, export):
    data_dir = export(
        nfts=collections("twitter", ("a", "u"), ("b", "u"), ("b", "u"), ("c", "U")),
        twitter=make_social_rows("twitter", (1, "a"), (2, "c")),
    )
    assert (
        as_sorted_tuples(links.shared_twitter(spark, data_dir))
        == [("u", "a", 1, "b")] * 2
    )


def test_backfill_deduplicates_links(spark, export):
    data_dir = export(
        nfts=collections(
            "twitter", ("a", "u"), ("b", "v"), ("c", "u"), ("c", "v"), ("d", "v")
        ),
        twitter_nfts=make_social_rows(
            "twitter", (1, "a"), (1, "a"), (1, "b"), (2, "b")
        ),
    )
    expected = [(1, "c"), (1, "d"), (2, "c"), (2, "d")]
    assert as_sorted_tuples(links.backfill_twitter_links(spark, data_dir)) == expected


@pytest.mark.parametrize("network", ["discord", "twitter"])
def test_backfill_does_not_shuffle_after_url_join(spark, export, network):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    nfts = collections(network, ("a", "u"), ("b", "u"))
    data_dir = export(
        nfts=nfts, **{f"{network}_nfts": make_social_rows(network, (1, "a"))}
    )

    plan = physical_plan(getattr(links, f"backfill_{network}_links")(spark, data_dir))

    post_join_plan, _ = re.split(r"SortMergeJoin \[url#\d+, _block", plan)
    assert "hashpartitioning" not in post_join_plan


def test_unlinked_collections(spark, export):
    data_dir = export(
        nfts=collections(
            "discord", ("a", "u"), ("b", "u"), ("c", "u"), (None, "u"), ("d", "")
        ),
        discord=make_social_rows("discord", (1, "b")),
        discord_nfts=make_social_rows("discord", (1, "a"), (2, "a"), (3, None)),
    )
    assert as_sorted_tuples(links.unlinked_collections(spark, data_dir)) == [
        ("discord", 2, "b", "u", True, 2, 1),
        ("discord", 3, "c", "u", False, 2, 1),
        ("discord", 5, "d", "", False, 0, 0),
    ]


def test_seeding_appends_one_link_per_account_regardless_of_existing_links(
    spark, export
):
    data_dir = export(
        discord=make_social_rows("discord", (1, "a"), (2, None)),
        discord_nfts=make_social_rows("discord", (1, "a")),
    )
    assert as_sorted_tuples(links.seed_discord_links(spark, data_dir)) == [
        (1, "a"),
        (1, "a"),
        (2, None),
    ]
