"""Tests for merging duplicate accounts."""

from mintlake.networks import TWITTER
from mintlake.plans.duplicates import MERGED_ACCOUNTS, merge_duplicate_accounts
from mintlake.schemas import STORED_TABLES
from mintlake.sources.tables import Warehouse
from tests.support import (
    assert_warehouse_matches,
    timestamp_at,
    collections,
    as_sorted_tuples,
    values,
)


def test_transitive_duplicates_merge_into_lowest_id(spark, export, out_dir):
    # Consecutive accounts alternate between sharing a symbol and sharing a remote ID.
    chained_accounts = [
        {
            "twitter_id": 40 - n,
            "nft_symbol": f"s{n // 2}",
            "remote_id": "r" * ((n + 1) // 2),
        }
        for n in range(30)
    ]
    links = [(11, "a"), (40, "a"), (25, "b"), (99, "a"), (99, "a")]
    data_dir = export(
        twitter=[*chained_accounts, {"twitter_id": 1}, {"twitter_id": 2}],
        twitter_nfts=[{"twitter_id": n, "nft_symbol": symbol} for n, symbol in links],
        twitter_stats=[
            {"twitter_id": n, "created_at": timestamp_at(days=-n)}
            for n in (2, 30, 30, 99)
        ],
    )

    report_df = merge_duplicate_accounts(spark, data_dir, out_dir)

    assert values(report_df, "account_id", "kept_id", "links", "snapshots") == [
        (1, 1, 0, 0),
        (2, 2, 0, 1),
        (11, 11, 2, 2),
        *((n, 11, 0, 0) for n in range(12, 41)),
    ]
    warehouse = Warehouse(spark, out_dir)
    assert as_sorted_tuples(warehouse.read(TWITTER.links)) == [
        (11, "a"),
        (11, "b"),
        (99, "a"),
    ]
    assert values(warehouse.read(TWITTER.stats), "twitter_id") == [2, 11, 11, 99]
    assert values(merge_duplicate_accounts(spark, out_dir, out_dir), "kept_id") == [
        1,
        2,
        11,
    ]
    assert_warehouse_matches(
        warehouse.reopen(),
        {table.name: warehouse.read(table) for table in STORED_TABLES},
    )
    assert (
        values(warehouse.reopen().read(MERGED_ACCOUNTS[TWITTER]), "kept_id")
        == [11] * 29
    )
