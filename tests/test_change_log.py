"""Tests that the change log matches the reference model and is sufficient to sync a replica."""

import pyarrow.parquet as pq

from mintlake.plans.change_log import (
    CHANGE_LOG,
    CHANGE_ORDER,
    apply_change_log,
    load_change_log,
)
from mintlake.plans.sale_tables import read_current
from mintlake.schemas import NFT_ACTIVITY, NFTS
from mintlake.sources.tables import Warehouse
from tests.one_at_a_time import ReferenceModel
from tests.support import (
    assert_warehouse_matches,
    assert_same_rows,
    timestamp_at,
    collections,
    make_sale_event,
    read_export,
    make_response,
    make_sale,
    values,
)


def make_listing(symbol, size=None, price=None):
    return {"symbol": symbol, "name": symbol.upper(), "size": size, "price": price}


def test_change_log_and_replica_match_reference_model(spark, data_dir, out_dir):
    input_tables = read_export(data_dir)
    model = ReferenceModel(input_tables).load(input_tables["responses"])

    assert_same_rows(load_change_log(spark, data_dir, out_dir), model.log)

    replica = Warehouse(spark, f"{out_dir}/copy")
    assert_warehouse_matches(replica, model.tables)
    assert_same_rows(load_change_log(spark, data_dir, out_dir), model.log)
    assert apply_change_log(spark, out_dir, replica.path).isEmpty()
    assert replica.reopen().version == replica.version


def test_insert_is_logged_with_initial_values_before_updates(spark, export, out_dir):
    listings = [make_listing("n"), make_listing("n", 5, 2), make_listing("n", 6, 3)]
    responses = [
        make_response(1, "discord", "", "n", status=404),
        make_response(2, "discord", "", "n", status=404),
        make_response(3, "launchpad", listings),
        make_response(
            4, "activity", [make_sale_event("s", "n")] * 3 + [make_sale_event("sig1")]
        ),
    ]
    input_tables = {
        "nfts": collections("a"),
        "nft_activity": [make_sale(1, updated_at=timestamp_at(minutes=4))],
    }

    load_change_log(spark, export(**input_tables, responses=responses), out_dir)

    log_df = Warehouse(spark, out_dir).read(CHANGE_LOG).orderBy(*CHANGE_ORDER)
    columns = (
        "table_name",
        "seq",
        "position",
        "row_id",
        "changed_columns",
        "nfts.mint_size",
    )
    assert list(map(tuple, log_df.select(*columns).collect())) == [
        ("nfts", 3, 0, 2, None, None),
        ("nfts", 3, 1, 2, "mint_price,mint_size", 5),
        ("nfts", 1, 0, 2, "discord_invalid", None),
        ("nft_activity", 4, 0, 2, None, None),
        ("nft_activity", 4, 1, 2, "updated_at", None),
    ]


def test_replicas_sync_multiple_loads_incrementally_or_in_one_batch(
    spark, export, out_dir
):
    input_tables = {"nfts": collections("a"), "nft_activity": [make_sale(1)]}
    events = [make_sale_event("sig1"), make_sale_event("s", "n")]
    batches = [
        [
            make_response(1, "launchpad", [make_listing("n", 5)]),
            make_response(2, "activity", events),
        ],
        [
            make_response(
                3,
                "launchpad",
                [make_listing("n", 6, 1), make_listing("a", 7)],
                run_id=0,
            ),
            make_response(
                4, "activity", events, run_id=0, fetched_at=timestamp_at(days=-1)
            ),
        ],
    ]
    lagging_replica_dir = export(**input_tables)
    model = ReferenceModel(read_export(lagging_replica_dir))

    for responses in batches:
        data_dir = export(**input_tables, responses=responses)
        load_change_log(spark, data_dir, out_dir)
        model.load(read_export(data_dir)["responses"])
    apply_change_log(spark, out_dir, lagging_replica_dir)

    for replica_dir in (f"{out_dir}/copy", lagging_replica_dir):
        assert_warehouse_matches(Warehouse(spark, replica_dir), model.tables)
    assert values(Warehouse(spark, lagging_replica_dir).read(NFTS), "mint_size") == [
        5,
        7,
    ]


def test_existing_sales_are_rewritten_only_in_replica(spark, export, out_dir):
    responses = [
        make_response(1, "activity", [make_sale_event("sig1"), make_sale_event("new")])
    ]
    data_dir = export(
        nfts=collections("a"), nft_activity=[make_sale(1)], responses=responses
    )

    load_change_log(spark, data_dir, out_dir)

    written_sales = pq.read_table(f"{out_dir}/nft_activity", partitioning=None)
    assert values(written_sales, "signature") == ["new"]
    replica_df = Warehouse(spark, f"{out_dir}/copy").read(NFT_ACTIVITY)
    assert values(replica_df, "activity_id", "updated_at") == [
        (1, timestamp_at(minutes=1)),
        (2, None),
    ]
    assert_same_rows(read_current(Warehouse(spark, out_dir), NFT_ACTIVITY), replica_df)
