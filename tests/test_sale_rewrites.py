"""Sale rows are wide, so jobs should shuffle and rewrite them as little as possible."""

import pyarrow.parquet as pq

from mintlake.merges.activity import with_last_seen
from mintlake.plans.sale_tables import apply_sightings_by_day
from mintlake.schemas import NFT_ACTIVITY, SALE_SIGHTINGS
from mintlake.sources.tables import open_tables
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collections,
    largest_task_share,
    physical_plan,
    make_sale,
    values,
)


def test_apply_sightings_shuffles_sales_once_and_splits_skewed_day(
    spark, export, as_if_large
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    sale_rows = [make_sale(n, updated_at=timestamp_at()) for n in range(1_000)]
    sale_rows += [make_sale(1), make_sale(2, blocktime=None), make_sale(None)]
    sales_df = open_tables(spark, export(nft_activity=sale_rows)).read(NFT_ACTIVITY)
    sighting_rows = [
        (n, None, timestamp_at(hours=-load), load)
        for n in (1, 2, 5_000, None)
        for load in (1, 2)
    ]
    sightings_df = spark.createDataFrame(sighting_rows, SALE_SIGHTINGS.ddl)

    updated_df = apply_sightings_by_day(sales_df, sightings_df, sales_per_task=20)

    plan_lines = physical_plan(updated_df).splitlines()
    shuffle_inputs = [
        child for line, child in zip(plan_lines, plan_lines[1:]) if " Exchange " in line
    ]
    assert sum("token_mint#" in node for node in shuffle_inputs) == 1
    assert_same_rows(updated_df.drop("day"), with_last_seen(sales_df, sightings_df))
    assert largest_task_share(updated_df) < 0.2
