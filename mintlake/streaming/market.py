"""Market snapshots, appended by Spark's Parquet sink. They need no merge, so the stream is stateless."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mintlake.files import generate_unique_name
from mintlake.merges.market import build_market_snapshots
from mintlake.merges.screening import reject_unknown_collections
from mintlake.plans.ledger import close_market_sinks, market_sinks, filter_unloaded
from mintlake.schemas import LOADED_RANGES, NFT_MARKET, NFTS, RESPONSES
from mintlake.scratch import materialize
from mintlake.sources.feeds import read_market_stats
from mintlake.sources.layout import day_of
from mintlake.sources.tables import Warehouse, open_warehouse, retry_on_conflict
from mintlake.sources.writes import read_loaded_by
from mintlake.streaming.batches import FILES_PER_BATCH, read_landing, with_trigger
from mintlake.streaming.replay import REPLAY_BATCHES, replay

_STREAM_NAME = "market-stream"


def start_market(
    warehouse: Warehouse,
    landing_dir: str,
    every: str | None = None,
    max_files: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append a snapshot per valid market response that lands under ``<landing_dir>/responses``.

    Each response must land exactly once, in any order. The sink is registered in the warehouse
    once, and reports see each batch as soon as Spark commits it; nothing is published per batch.

    Responses are joined with the catalogue as of stream startup. Skipped responses are counted in
    the query's observed metrics under ``market`` and remain pending: while the stream is stopped,
    ``load_market`` loads those whose collection is known by then and rejects the rest.
    The stream and the batch load never duplicate each other's rows.
    """
    current_warehouse = warehouse.reopen()
    sink_path = retry_on_conflict(
        current_warehouse, partial(_open_sink, current_warehouse)
    )
    # Materialize static inputs for a long-running stream, which would outlive their source folders.
    maybe_materialize = materialize if every else lambda df: df
    responses = read_landing(current_warehouse.spark, landing_dir, RESPONSES, max_files)
    if current_warehouse.holds(LOADED_RANGES):
        responses = filter_unloaded(
            responses,
            maybe_materialize(
                current_warehouse.read(LOADED_RANGES).filter("feed = 'market'")
            ),
        )
    known_symbols = maybe_materialize(current_warehouse.read(NFTS).select("nft_symbol"))
    validated_df = reject_unknown_collections(
        read_market_stats(responses), known_symbols
    ).observe(
        "market",
        F.count("*").alias("responses"),
        F.count("reason").alias("skipped"),
        F.expr("count_if(reason = 'unknown_collection') AS unknown_collections"),
    )
    snapshots = build_market_snapshots(validated_df).withColumn(
        "loaded_by", F.lit(_STREAM_NAME)
    )
    writer = (
        NFT_MARKET.written.conform(snapshots)
        .withColumn("day", day_of(NFT_MARKET))
        .writeStream
    )
    checkpoint_path = f"{current_warehouse.path}/_checkpoints/{_STREAM_NAME}-{sink_path.rpartition('=')[2]}"
    return with_trigger(writer, every).start(
        sink_path, "parquet", partitionBy="day", checkpointLocation=checkpoint_path
    )


def stream_market(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the responses through the stream and return the snapshots it appended."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    start_query = partial(start_market, warehouse)
    replay(spark, data_dir, warehouse.path, {RESPONSES: "run_id"}, start_query, batches)
    return read_loaded_by(warehouse.reopen(), NFT_MARKET, _STREAM_NAME)


def _open_sink(warehouse: Warehouse) -> str:
    """Get or create the sink path. A new sink gets a new checkpoint, so it reads all landed files."""
    for sink_path in market_sinks(warehouse):
        if sink_path.startswith(f"{warehouse.path}/{NFT_MARKET.name}/"):
            return sink_path
    close_market_sinks(warehouse)
    relative_path = f"{NFT_MARKET.name}/stream={generate_unique_name()}"
    # Create the metadata folder up front so that readers only ever see committed files.
    warehouse.root.make_folder(f"{relative_path}/_spark_metadata")
    warehouse.swap(NFT_MARKET, (), [f"{warehouse.path}/{relative_path}"])
    warehouse.publish()
    return f"{warehouse.path}/{relative_path}"
