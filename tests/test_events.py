"""Tests for activity reconciliation, open listings and curated loads with hand-computed results."""

import pyarrow as pa
import pyarrow.parquet as pq

from mintlake.plans.curation import CURATED_RECORDS, load_curated_catalogue
from mintlake.plans.events import open_listings, reconcile_activity
from mintlake.schemas import NFT_ACTIVITY, REJECTS
from mintlake.sources.tables import open_tables
from tests.support import (
    as_dicts,
    timestamp_at,
    collections,
    make_sale_event,
    make_response,
    as_sorted_tuples,
    make_sale,
    values,
)


def test_reconciliation_reports_mismatches_and_repairs_only_unknown_sources(
    spark, export, out_dir
):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    second_run = [
        make_sale_event("sig1", source="undefined", price=0),
        make_sale_event("sig2", source="y", price=-1e-9),
    ]
    first_run = [
        make_sale_event("sig1", source="x", price=7, slot=3),
        make_sale_event("sig3", "b", source="x"),
    ]
    first_run += [
        make_sale_event("sig3", type="list", source="x"),
        make_sale_event("sig4", source="z", buyer="b"),
    ]
    stored_sales = [
        make_sale(1),
        make_sale(2, source="x"),
        make_sale(3),
        make_sale(4, source="undefined", blocktime=None),
    ]
    data_dir = export(
        nft_activity=stored_sales,
        responses=[
            make_response(1, "activity", second_run, run_id=2),
            make_response(2, "activity", first_run),
        ],
    )

    assert as_sorted_tuples(reconcile_activity(spark, data_dir, out_dir)) == [
        (1, "a", "price", "1.000000000", "0.000000000", 1, False),
        (1, "a", "slot", None, "3", 2, False),
        (1, "a", "source", None, "x", 2, True),
        (2, "a", "price", "1.000000000", "-0.000000001", 1, False),
        (2, "a", "source", "x", "y", 1, False),
        (4, "a", "source", "undefined", "z", 2, True),
    ]
    assert (
        values(reconcile_activity(spark, data_dir, out_dir), "repaired") == [False] * 4
    )
    activity_df = open_tables(spark, out_dir).read(NFT_ACTIVITY)
    assert values(activity_df, "activity_id", "source", "price", "updated_at") == [
        (activity_id, source, 1, None)
        for activity_id, source in enumerate(["x", "x", None, "z"], 1)
    ]


def test_listing_stays_open_until_event_at_same_or_later_blocktime(spark, export):
    def make_event(signature, event_type, token_mint, blocktime):
        return make_sale_event(
            signature, type=event_type, tokenMint=token_mint, blockTime=blocktime
        )

    fetched_events = [
        make_event("tie", "list", "stored first", 5),
        make_event("sig2", "list", "repeated", 9),
        make_event("a", "delist", "repeated", 5),
        make_event("b", "buyNow", "relisted", 4),
        make_event("c", "list", "relisted", 5),
        make_event("d", "list", "relisted", 3),
        make_event("e", "bid", "relisted", 9),
        make_event(None, "delist", "relisted", 9),
    ]
    stored_listings = [
        make_sale(activity_id, type="list", token_mint=token_mint, blocktime=5, price=0)
        for activity_id, token_mint in enumerate(["stored first", "repeated"], 1)
    ]
    data_dir = export(
        nft_activity=stored_listings,
        responses=[make_response(-1, "activity", fetched_events, run_id=-1)],
    )

    assert as_sorted_tuples(open_listings(spark, data_dir)) == [
        ("a", "relisted", "c", None, None, None, 5),
        ("a", "stored first", "sig1", None, "s", 0, 5),
    ]


def test_curated_load_inserts_new_rows_and_only_fills_missing_values_on_match(
    spark, export, out_dir, tmp_path
):
    curated_fields = {
        "code": "c",
        "has_issue": True,
        "notes": "n",
        "chain": "x",
        "has_staking": True,
    }
    curated_fields |= {"has_token": False, "is_doxxed": True}
    inputs = [
        ("a", "A", -1, {"mint_size": 5, "description": "ignored"}),
        ("a", "Renamed", 1, {"twitter": "lost"}),
        ("n", "N", -1, {"twitter": "lost"}),
        ("n", "N", 1, {"website": "not curated"}),
        ("n", "N", -1, {"twitter": "t"}),
        (None, "N", -1, {}),
        (None, "N", None, {}),
    ]
    null_row = dict.fromkeys([*CURATED_RECORDS.columns, "website"])
    records = [
        {**null_row, **curated_fields, **overrides, "seq": 10 * n}
        | {"nft_symbol": symbol, "name": name, "mint_marketplace_id": marketplace_id}
        for n, (symbol, name, marketplace_id, overrides) in enumerate(inputs)
    ]
    pq.write_table(pa.Table.from_pylist(records[::-1]), tmp_path / "records.parquet")
    data_dir = export(nfts=collections("a"), marketplaces=[{"marketplace_id": 1}])

    merged_df = load_curated_catalogue(
        spark, data_dir, str(tmp_path / "records.parquet"), out_dir
    )

    inserted_fields = {
        **curated_fields,
        "name": "N",
        "created_at": timestamp_at(),
        "discord_invalid": False,
    }
    assert [
        {column: value for column, value in row.items() if value is not None}
        for row in as_dicts(merged_df.orderBy("nft_id"))
    ] == [
        {**collections("a")[0], "mint_size": 5},
        {
            **inserted_fields,
            "nft_id": 2,
            "nft_symbol": "n",
            "twitter": "t",
            "mint_marketplace_id": 1,
        },
        {**inserted_fields, "nft_id": 3},
    ]
    assert values(
        open_tables(spark, out_dir).read(REJECTS), "seq", "stage", "reason"
    ) == [
        (2, "curated", "name_mismatch"),
        (3, "curated", "unknown_marketplace"),
        (6, "curated", "unknown_marketplace"),
    ]
