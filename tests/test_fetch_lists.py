"""Tests for the request lists generated for the fetcher."""

import pytest
from pyspark.errors import AnalysisException

from mintlake.plans import worklists
from tests.support import timestamp_at, make_response, as_sorted_tuples, values

MARKETPLACE_API_URL = "https://api.market.example"


def test_social_fetch_lists_skip_invalid_targets_and_write_plain_parquet(
    spark, export, out_dir
):
    targets = [
        ("a", "https://dsc.example/invite/x y"),
        ("b", "undefined"),
        ("c", ""),
        ("", "u"),
    ]
    targets += [(None, "u"), ("d", "https://www.twitter.example/@z")]
    data_dir = export(
        nfts=[
            {
                "nft_id": n,
                "nft_symbol": symbol,
                "discord": url,
                "twitter": url,
                "discord_invalid": False,
            }
            for n, (symbol, url) in enumerate(targets)
        ]
    )

    worklists.discord_fetch_list(spark, data_dir, out_dir)
    profiles_df = worklists.twitter_fetch_list(spark, data_dir)

    assert values(spark.read.parquet(out_dir), "nft_symbol", "url") == [
        ("a", "https://discord.example/api/v8/invites/x y?with_counts=true"),
        (
            "d",
            f"https://discord.example/api/v8/invites/{targets[5][1]}?with_counts=true",
        ),
    ]
    assert values(profiles_df, "nft_id", "handle") == [
        (0, targets[0][1]),
        (1, "undefined"),
        (5, "@z"),
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        worklists.discord_fetch_list(spark, data_dir, out_dir)


def test_catalogue_fetch_list_includes_all_three_feeds(spark, export):
    responses = [
        make_response(1, "drops", []),
        make_response(2, "drops", {}),
        make_response(3, "Drops", []),
    ]
    data_dir = export(
        responses=[*responses, make_response(4, "collections", [], status=500)]
    )

    assert as_sorted_tuples(worklists.catalogue_fetch_list(spark, data_dir)) == [
        (
            "collections",
            3,
            f"{MARKETPLACE_API_URL}/v2/collections?offset=0&limit=200",
            timestamp_at(minutes=4),
            None,
        ),
        (
            "drops",
            1,
            f"{MARKETPLACE_API_URL}/drops?limit=250&offset=0",
            timestamp_at(minutes=2),
            timestamp_at(minutes=1),
        ),
        (
            "launchpad",
            2,
            f"{MARKETPLACE_API_URL}/v2/launchpad/collections?offset=0&limit=200",
            None,
            None,
        ),
    ]


def test_only_open_requests_get_a_next_page(spark, export):
    full_page = [{}] * 2
    pages = [
        ("open", 6, [{}] * 3),
        ("open", 0, full_page),
        ("last", 9_998, full_page),
        ("deep", 9_999, full_page),
    ]
    pages += [
        ("short", 0, [{}]),
        ("short", 2, full_page),
        ("failed", 0, full_page),
        ("failed", 2, "["),
    ]
    pages += [("capped", 10_001, full_page), ("", 0, full_page), (None, 0, full_page)]
    responses = [
        make_response(seq, "activity", body, symbol, page_offset=offset, page_limit=2)
        for seq, (symbol, offset, body) in enumerate(pages)
    ]
    data_dir = export(
        responses=[*responses, make_response(99, "collections", [{}] * 200)]
    )

    base_url = f"{MARKETPLACE_API_URL}/v2/collections"
    assert as_sorted_tuples(worklists.next_page_fetch_list(spark, data_dir)) == [
        (
            1,
            "activity",
            "last",
            10_000,
            2,
            f"{base_url}/last/activities?offset=10000&limit=2",
        ),
        (1, "activity", "open", 8, 2, f"{base_url}/open/activities?offset=8&limit=2"),
        (1, "collections", None, 200, 200, f"{base_url}?offset=200&limit=200"),
    ]
    capped_df = worklists.next_page_fetch_list(spark, data_dir, max_offset=8)
    assert values(capped_df, "page_offset") == [8, 200]
