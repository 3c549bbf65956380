"""Tests that retrying rejects matches the row-by-row reference model and writes no duplicates."""

from mintlake.plans.duplicates import merge_duplicate_accounts
from mintlake.plans.retries import replay_rejects, retry_rejects
from mintlake.schemas import NFT_ACTIVITY, REJECTS
from mintlake.sources.tables import Warehouse
from tests.one_at_a_time import ReferenceModel
from tests.support import (
    assert_warehouse_matches,
    assert_same_rows,
    collections,
    read_export,
    expected_repaired_links,
    make_response,
    values,
)

HISTORY_TABLE_BY_FEED = {
    "market": "nft_market",
    "discord": "discord_stats",
    "twitter": "twitter_stats",
}


def find_responses_without_snapshot(model, responses):
    loaded_seqs = {
        entry["seq"]
        for entry in model.log
        if entry["table_name"] in HISTORY_TABLE_BY_FEED.values()
    }
    return [
        row
        for row in responses
        if row["feed"] in HISTORY_TABLE_BY_FEED and row["seq"] not in loaded_seqs
    ]


def get_recovered_rows(model, log_entries):
    for table_name in (*HISTORY_TABLE_BY_FEED.values(), "nft_activity"):
        table_entries = [
            entry for entry in log_entries if entry["table_name"] == table_name
        ]
        for entry, row in zip(
            reversed(table_entries), reversed(model.tables[table_name])
        ):
            network = table_name.removesuffix("_stats")
            id_column = f"{network}_id"
            (account,) = (
                model.find(network, **{id_column: row[id_column]})
                if id_column in row
                else [{}]
            )
            log_fields = {
                c: entry[c] for c in ("table_name", "seq", "position", "nft_symbol")
            }
            yield log_fields | {
                "owner_symbol": account.get("nft_symbol"),
                "created_at": row["created_at"],
            }


def test_replay_matches_reference_model(spark, data_dir, export, out_dir):
    source_tables = read_export(data_dir)
    responses = source_tables["responses"]
    model = ReferenceModel(source_tables).load_by_run(responses)
    model.tables |= expected_repaired_links(export(**model.tables))
    log_offset = len(model.log)
    model.load(find_responses_without_snapshot(model, responses)).activity(
        responses, is_retry=True
    )
    expected = list(get_recovered_rows(model, model.log[log_offset:]))

    assert_same_rows(replay_rejects(spark, data_dir, out_dir), expected)

    warehouse = Warehouse(spark, out_dir)
    assert expected
    assert_warehouse_matches(warehouse, model.tables)
    rejects = values(warehouse.read(REJECTS), "seq", "position", "stage")
    rejected_lookups = [
        seq for seq, _, stage in rejects if stage in HISTORY_TABLE_BY_FEED
    ]
    rejected_sales = [
        (seq, position)
        for seq, position, stage in rejects
        if stage == "activity" and position is not None
    ]
    assert rejected_lookups == values(
        find_responses_without_snapshot(model, responses), "seq"
    )
    assert rejected_sales == sorted(model.rejected_sales)
    assert_same_rows(replay_rejects(spark, data_dir, out_dir), expected)
    assert warehouse.reopen().version == warehouse.version == 2


def test_rejected_lookup_succeeds_after_merging_duplicate_accounts(
    spark, export, out_dir
):
    data_dir = export(
        nfts=collections("a"),
        discord=[{"discord_id": n, "nft_symbol": "a"} for n in (1, 2)],
        responses=[make_response(1, "discord", {"guild": {}}, "a")],
    )
    assert replay_rejects(spark, data_dir, out_dir).isEmpty()

    merge_duplicate_accounts(spark, out_dir, out_dir)

    assert values(retry_rejects(spark, out_dir, out_dir), "seq", "owner_symbol") == [
        (1, "a")
    ]


def test_replay_without_rejects_returns_no_rows(spark, export):
    assert replay_rejects(spark, export()).isEmpty()
