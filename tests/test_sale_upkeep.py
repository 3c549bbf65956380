"""Tests that compacting the sale tables alongside concurrent loads loses no sales or sightings."""

import pytest

from mintlake.plans import sale_upkeep
from mintlake.plans.sale_tables import read_current, open_signatures
from mintlake.schemas import NFT_ACTIVITY, SALE_SIGHTINGS, SALE_SIGNATURES
from mintlake.sources.layout import hash_partition_count
from mintlake.sources.tables import Warehouse
from mintlake.sources.writes import MIN_SHARDS, append, copy_in
from tests.support import (
    timestamp_at,
    collections,
    as_sorted_tuples,
    make_sale,
    epoch_seconds_at,
    values,
)


@pytest.fixture
def warehouse(spark, export, out_dir):
    """Return a warehouse with sales 1-3 in separate day partitions and sale 4 with a null blocktime."""
    sales = [make_sale(n, blocktime=epoch_seconds_at(days=-n)) for n in (1, 2, 3)] + [
        make_sale(4, blocktime=None)
    ]
    seeded_warehouse = Warehouse(
        spark, out_dir, export(nfts=collections("a"), nft_activity=sales)
    )
    copy_in(seeded_warehouse, NFT_ACTIVITY)
    seeded_warehouse.publish()
    return seeded_warehouse


def publish_seen_sales(warehouse, load_number, *activity_ids, **options):
    """Publish one load's sightings of the given sales, ``load_number`` minutes after the base timestamp."""
    rows = [
        (
            n,
            epoch_seconds_at(days=-n) if n < 4 else None,
            timestamp_at(minutes=load_number),
            load_number,
        )
        for n in activity_ids
    ]
    warehouse.refresh()
    sightings_df = warehouse.spark.createDataFrame(rows, SALE_SIGHTINGS.ddl).coalesce(1)
    append(warehouse, SALE_SIGHTINGS, sightings_df, **options)
    warehouse.publish()


def publish_signatures(warehouse, start_id, end_id, **options):
    """Publish signatures for the sales with IDs in ``[start_id, end_id)``."""
    ids_df = warehouse.spark.range(start_id, end_id)
    warehouse.refresh()
    signatures_df = ids_df.selectExpr(
        "md5(string(id)) AS signature", "id AS activity_id"
    )
    append(warehouse, SALE_SIGNATURES, signatures_df, **{"top_up_bytes": 0} | options)
    warehouse.publish()


def get_last_seen_minutes(sales_df):
    rows = values(
        sales_df.filter("updated_at IS NOT NULL"), "activity_id", "updated_at"
    )
    return {
        activity_id: (updated_at - timestamp_at()).seconds // 60
        for activity_id, updated_at in rows
    }


def find_sales_by_bucketed_join(warehouse, end_id):
    """Return the sale IDs below ``end_id`` matched by a bucketed join on signature."""
    spark = warehouse.spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_keys_df = spark.range(end_id).selectExpr("md5(string(id)) AS signature")
    with open_signatures(warehouse.reopen()) as signatures_df:
        return values(signatures_df.join(lookup_keys_df, "signature"), "activity_id")


def test_compaction_rewrites_only_partitions_with_sightings(spark, warehouse, out_dir):
    publish_seen_sales(warehouse, 1, 1, 2, 4)
    publish_seen_sales(warehouse, 2, 2)

    report_df = sale_upkeep.compact_sales(spark, out_dir)

    compacted_warehouse = warehouse.reopen()
    assert get_last_seen_minutes(compacted_warehouse.read(NFT_ACTIVITY)) == {
        1: 1,
        2: 2,
        4: 1,
    }
    assert values(compacted_warehouse.read(NFT_ACTIVITY), "activity_id") == [1, 2, 3, 4]
    assert (
        len(set(compacted_warehouse.folders(NFT_ACTIVITY)) & warehouse.all_folders())
        == 1
    )
    assert as_sorted_tuples(report_df) == [
        ("sale_sightings", 0, 0),
        ("sale_signatures", 0, 0),
    ]
    sale_upkeep.compact_sales(spark, out_dir)
    assert compacted_warehouse.reopen().version == compacted_warehouse.version


@pytest.mark.parametrize(("top_up_bytes", "left"), [(0, [3]), (1 << 20, [2, 3])])
def test_compaction_preserves_concurrently_published_sightings(
    warehouse, top_up_bytes, left
):
    publish_seen_sales(warehouse, 1, 1, 2)
    publish_seen_sales(warehouse, 2, 2, top_up_bytes=0)
    compaction = sale_upkeep.write_compacted_days(warehouse)
    assert warehouse.reopen().all_folders() == warehouse.all_folders()
    publish_seen_sales(warehouse.reopen(), 3, 1, top_up_bytes=top_up_bytes)

    assert sale_upkeep.publish_compacted_days(warehouse, compaction) == 2

    assert get_last_seen_minutes(read_current(warehouse, NFT_ACTIVITY)) == {1: 3, 2: 2}
    assert values(warehouse.read(SALE_SIGHTINGS), "load_number") == left


def test_compaction_retains_sightings_only_for_concurrently_modified_partition(
    spark, warehouse
):
    publish_seen_sales(warehouse, 1, 1, 2, 4)
    compaction = sale_upkeep.write_compacted_days(warehouse)
    writer = warehouse.reopen()
    append(writer, NFT_ACTIVITY, spark.sql("SELECT 5 AS activity_id"))
    writer.publish()

    assert sale_upkeep.publish_compacted_days(warehouse, compaction) == 2

    assert values(warehouse.read(SALE_SIGHTINGS), "activity_id") == [4]
    assert get_last_seen_minutes(read_current(warehouse, NFT_ACTIVITY)) == {
        1: 1,
        2: 1,
        4: 1,
    }


def test_compaction_merges_small_signature_folders_and_skips_large_one(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    for start_id, end_id in ((4, 5_000), (0, 1), (1, 2), (2, 3), (3, 4)):
        publish_signatures(warehouse, start_id, end_id)
    large_folder, *_, latest_folder = warehouse.folders(SALE_SIGNATURES)

    report_df = sale_upkeep.compact_sales(spark, out_dir)

    assert ("sale_signatures", 5_000, 3) in as_sorted_tuples(report_df)
    assert {large_folder, latest_folder} < warehouse.reopen().all_folders()
    assert find_sales_by_bucketed_join(warehouse, 6_000) == list(range(5_000))


def test_signatures_are_rebucketed_during_concurrent_appends(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    publish_signatures(warehouse, 0, 100)
    publish_signatures(warehouse, 100, 200)
    spark.conf.set(MIN_SHARDS, "16")
    compaction = sale_upkeep.write_compacted_signatures(warehouse)
    publish_signatures(warehouse.reopen(), 200, 300, top_up_bytes=1 << 20)
    publish_signatures(warehouse.reopen(), 300, 400)

    assert sale_upkeep.publish_compacted_signatures(warehouse, compaction)
    assert not sale_upkeep.publish_compacted_signatures(warehouse, compaction)

    publish_signatures(warehouse, 400, 500)
    assert [
        hash_partition_count([folder]) for folder in warehouse.folders(SALE_SIGNATURES)
    ] == [16] * 3
    assert find_sales_by_bucketed_join(warehouse, 600) == list(range(500))


@pytest.mark.parametrize(
    ("is_copied_meanwhile", "days_folded"), [(False, 1), (True, 0)]
)
def test_compaction_partitions_export_by_day_while_merging_sightings(
    spark, export, out_dir, is_copied_meanwhile, days_folded
):
    def stage_sale(activity_id):
        writer = warehouse.reopen()
        sale_df = spark.sql(
            f"SELECT {activity_id} AS activity_id, {epoch_seconds_at(days=-1)} AS blocktime"
        )
        append(writer, NFT_ACTIVITY, sale_df)
        return writer

    sales = [make_sale(n, blocktime=epoch_seconds_at(days=-n)) for n in (1, 2, 3)]
    warehouse = Warehouse(spark, out_dir, export(nft_activity=sales))
    stage_sale(4).publish()
    publish_seen_sales(warehouse, 1, 1, 2)
    compaction = sale_upkeep.write_compacted_days(warehouse)
    writer = stage_sale(5)
    if is_copied_meanwhile:
        copy_in(writer, NFT_ACTIVITY)
    writer.publish()

    assert sale_upkeep.publish_compacted_days(warehouse, compaction) == days_folded

    assert all("/day=" in folder for folder in warehouse.reopen().folders(NFT_ACTIVITY))
    assert get_last_seen_minutes(read_current(warehouse, NFT_ACTIVITY)) == {1: 1, 2: 1}
    sale_upkeep.compact_sales(spark, out_dir)
    compacted_df = warehouse.reopen().read(NFT_ACTIVITY)
    assert values(compacted_df, "activity_id") == [1, 2, 3, 4, 5]
    assert get_last_seen_minutes(compacted_df) == {1: 1, 2: 1}
