"""Ingestion of the fetcher's JSON Lines files into the ``responses`` table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mintlake.functions.times import parse_instant
from mintlake.merges.screening import filter_rejected, filter_valid
from mintlake.plans.stages import apply_responses
from mintlake.schemas import RESPONSES, Table
from mintlake.scratch import materialize
from mintlake.session import run_in_parallel
from mintlake.sources.documents import with_document
from mintlake.sources.tables import Warehouse
from mintlake.sources.writes import append
from mintlake.streaming.batches import start_publishing_stream

QUARANTINED_LINES = Table(
    "quarantined_lines", {"file": "string", "line": "string", "reason": "string"}
)

_LINE_FIELD_TYPES = {**RESPONSES.types, "fetched_at": "string"}
_LINE_SCHEMA = f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in _LINE_FIELD_TYPES.items())}>"
_REQUIRED_FIELDS = ("seq", "run_id", "feed", "fetched_at")


def ingest_landing_files(
    spark: SparkSession, landing_dir: str, out_dir: str
) -> DataFrame:
    """Ingest the new files in ``landing_dir`` and return all stored responses.

    Responses are stored by feed and day, regardless of status or body. Invalid lines are written
    unchanged to the ``quarantined_lines`` table.
    """
    warehouse = Warehouse(spark, out_dir)
    start_ingesting(warehouse, landing_dir).awaitTermination()
    return warehouse.reopen().read(RESPONSES)


def start_ingesting(
    warehouse: Warehouse,
    landing_dir: str,
    stages: Collection[str] = (),
    forgiven: Collection[int | None] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Stream JSON Lines files from a folder; the checkpoint ensures each is ingested only once.

    With ``stages``, each batch is also loaded into the tables, so runs must land atomically.
    """

    def ingest_batch(current_warehouse: Warehouse, batch_df: DataFrame) -> None:
        parsed_df = materialize(batch_df, current_warehouse.spark)
        responses = RESPONSES.conform(filter_valid(parsed_df))
        run_in_parallel(
            current_warehouse.spark,
            lambda: append(current_warehouse, RESPONSES, responses),
            lambda: append(
                current_warehouse, QUARANTINED_LINES, filter_rejected(parsed_df)
            ),
        )
        if stages:
            apply_responses(current_warehouse, responses, stages, forgiven, "ingest")

    lines = warehouse.spark.readStream.text(
        landing_dir, recursiveFileLookup=True
    ).selectExpr("value AS line", "_metadata.file_path AS file")
    return start_publishing_stream(
        warehouse, "ingest", parse_lines(lines), ingest_batch, every
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into response columns, with a rejection ``reason`` if it is invalid.

    The raw text is retained only for invalid lines.
    """
    parsed_df = (
        with_document(lines, F.col("line"), _LINE_SCHEMA)
        .selectExpr(*lines.columns, "document.*", "document IS NULL AS is_malformed")
        .withColumn("fetched_at", parse_instant(F.col("fetched_at")))
    )
    reason = F.when(F.col("is_malformed"), "malformed")
    for field in _REQUIRED_FIELDS:
        reason = reason.when(F.col(field).isNull(), f"no_{field}")
    return (
        parsed_df.withColumn("reason", reason)
        .withColumn("line", F.expr("IF(reason IS NULL, NULL, line)"))
        .drop("is_malformed")
    )
