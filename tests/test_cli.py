"""Tests for the command-line interface."""

import json

import pytest

from mintlake.cli import main
from mintlake.schemas import NFT_MARKET, RESPONSES
from mintlake.sources.tables import open_tables
from tests.support import make_response, make_sale, epoch_seconds_at, values, write_rows


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr("mintlake.cli.build_session", lambda: spark)


def test_passes_options_to_job_and_saves_result(spark, export, tmp_path):
    data_dir = export(
        nft_activity=[make_sale(1, blocktime=epoch_seconds_at(hours=-2)), make_sale(2)]
    )
    output_path = str(tmp_path / "result")
    options = ["--as-of", "2024-01-31T00:00:00", "--hours", "3", "--save", output_path]

    main(["sales_leaderboard_recent", "--data-dir", data_dir, *options])

    assert values(spark.read.parquet(output_path), "total_72h_sales") == [1]


def test_reads_hosts_from_file(spark, export, out_dir, tmp_path, capsys):
    hosts_file = tmp_path / "hosts.json"
    hosts_file.write_text(json.dumps({"marketplace": "shop.test"}))
    dir_args = [
        "--data-dir",
        export(nfts=[{"nft_id": 1, "nft_symbol": "a"}]),
        "--out-dir",
        out_dir,
    ]

    main(["marketplace_fetch_list", *dir_args, "--hosts", str(hosts_file)])

    assert "https://shop.test/v2/collections/a/stats" in capsys.readouterr().out


def test_stream_processes_available_data_and_stops(spark, export, out_dir, tmp_path):
    write_rows(
        tmp_path / "in/responses/1.parquet",
        RESPONSES,
        [make_response(1, "market", {}, "a")],
    )
    dir_args = [
        "--data-dir",
        export(nfts=[{"nft_id": 1, "nft_symbol": "a"}]),
        "--out-dir",
        out_dir,
    ]

    main(
        [
            "start_loading",
            *dir_args,
            "--landing-dir",
            str(tmp_path / "in"),
            "--stages",
            "market",
        ]
    )

    assert values(open_tables(spark, out_dir).read(NFT_MARKET), "seq") == [1]
