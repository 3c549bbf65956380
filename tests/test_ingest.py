"""Tests that ingestion loads landing files into responses as is and quarantines invalid lines."""

import json
from pathlib import Path
from mintlake.schemas import NFT_MARKET, RESPONSES
from mintlake.sources.tables import Warehouse
from mintlake.streaming.ingest import (
    QUARANTINED_LINES,
    ingest_landing_files,
    start_ingesting,
)
from tests.support import (
    assert_same_rows,
    timestamp_at,
    physical_plan,
    read_export,
    make_response,
    values,
)


def line(row):
    return json.dumps(
        row, default=lambda timestamp: timestamp.isoformat(), ensure_ascii=False
    )


def write_lines(path: Path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in lines), encoding="utf-8")


def test_responses_round_trip_unchanged(spark, odd_dir, out_dir, tmp_path):
    edge_cases = [
        make_response(-1, "", "", "", fetched_at=timestamp_at(microseconds=1)),
        make_response(-2, "007", "line\nbreak\r  \x00 😀", None, status=None),
        make_response(-3, "a/b=c %20*", None),
    ]
    null_row = dict.fromkeys(RESPONSES.columns)
    rows = read_export(odd_dir)["responses"] + [null_row | row for row in edge_cases]
    write_lines(tmp_path / "landing" / "run" / "a.jsonl", map(line, rows))

    responses_df = ingest_landing_files(spark, str(tmp_path / "landing"), out_dir)

    assert_same_rows(responses_df, rows)
    assert "PartitionFilters: []" not in physical_plan(
        responses_df.filter("feed = 'market'")
    )


def test_invalid_lines_are_quarantined_and_files_are_ingested_once(
    spark, out_dir, tmp_path
):
    valid_row = make_response(1, "market", {}, "a")
    # Intentionally invalid lines, mapped to their expected quarantine reasons.
    invalid_lines = {
        line(valid_row)[:40]: "malformed",
        line(valid_row) + line(valid_row): "malformed",
        f"[{line(valid_row)}]": "malformed",
        "": "malformed",
        line(valid_row | {"seq": None}): "no_seq",
        line(valid_row | {"fetched_at": "yesterday"}): "no_fetched_at",
    }
    landing_dir = tmp_path / "landing"
    write_lines(landing_dir / "a.jsonl", [line(valid_row), *invalid_lines])
    ingest_landing_files(spark, str(landing_dir), out_dir)
    write_lines(
        landing_dir / "b.jsonl", [line(valid_row | {"seq": 2, "status": "unreadable"})]
    )

    responses_df = ingest_landing_files(spark, str(landing_dir), out_dir)

    assert values(responses_df, "seq", "status") == [(1, 200), (2, None)]
    quarantined_df = Warehouse(spark, out_dir).read(QUARANTINED_LINES)
    assert values(quarantined_df, "line", "reason") == sorted(invalid_lines.items())
