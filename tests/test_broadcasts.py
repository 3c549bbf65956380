"""Tests that the long-running stream broadcasts only small join inputs through the driver."""

import pytest

from mintlake.schemas import RESPONSES
from mintlake.session import with_broadcast_limit
from mintlake.sources.tables import Warehouse
from mintlake.streaming import end_to_end
from tests.support import physical_plan, make_response

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
ADAPTIVE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def uses_broadcast_join(spark, size_bytes):
    """Return whether Spark broadcasts a join input of the given size."""
    joined_df = spark.range(10**9).join(spark.range(size_bytes // 8), "id")
    return "BroadcastExchange" in physical_plan(joined_df)


@pytest.mark.parametrize(
    ("given", "expected"), [("10MB", "2048"), ("1k", "1k"), ("-1", "-1")]
)
def test_broadcast_limit_only_lowers_thresholds_and_preserves_other_settings(
    spark, given, expected
):
    for key in (BROADCAST_THRESHOLD_KEY, ADAPTIVE_BROADCAST_THRESHOLD_KEY):
        spark.conf.set(key, given)
    settings = spark.conf.getAll

    limited_spark = with_broadcast_limit(spark, 2048)

    assert limited_spark.conf.getAll == settings | {
        BROADCAST_THRESHOLD_KEY: expected,
        ADAPTIVE_BROADCAST_THRESHOLD_KEY: expected,
    }
    assert spark.conf.getAll == settings


def test_history_and_batches_broadcast_only_small_tables(
    spark, export, out_dir, land, monkeypatch
):
    sessions = []

    def capture_batch_sessions(warehouse, landed, forgiven):
        sessions.extend([warehouse.spark, landed[RESPONSES].sparkSession])

    monkeypatch.setattr(
        end_to_end, "_report_history", lambda tables: sessions.append(tables.spark)
    )
    monkeypatch.setattr(end_to_end, "_load_and_report", capture_batch_sessions)
    landing_dir = land(RESPONSES, [make_response(1, "market", {}, "a")])

    end_to_end.start_end_to_end(
        Warehouse(spark, out_dir, export()), landing_dir
    ).awaitTermination()

    assert len(sessions) == 3
    assert all(
        uses_broadcast_join(s, 1 << 16) and not uses_broadcast_join(s, 4 << 20)
        for s in sessions
    )
    assert uses_broadcast_join(spark, 4 << 20)
