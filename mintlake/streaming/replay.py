"""Replay of stored rows through a stream, to bootstrap its state before it processes live files."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mintlake.files import Folder, generate_unique_name
from mintlake.schemas import RESPONSES, Table
from mintlake.session import run_in_parallel
from mintlake.sources.tables import open_tables
from mintlake.streaming.batches import mark_run_ready

REPLAY_BATCHES = 3


def replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    order: Mapping[Table, str],
    start_query: Callable[[str], StreamingQuery],
    batches: int = REPLAY_BATCHES,
) -> None:
    """Land tables under ``<out_dir>/landing`` in ``batches`` batches, running a stream after each.

    Each table is range-partitioned by its ``order`` column and landed in ascending order; rows with
    equal values stay in the same batch. ``start_query`` takes the landing folder and starts the
    stream, which resumes from its checkpoint each time. An interrupted replay resumes where it
    left off.
    """
    folder = Folder(spark, out_dir)
    if not folder.exists("_replay/staged"):
        tables, staging_dir = (
            open_tables(spark, data_dir),
            f"_replay/{generate_unique_name()}",
        )
        run_in_parallel(
            spark,
            *(
                partial(
                    _stage_batches,
                    tables.read(t),
                    order[t],
                    batches,
                    f"{out_dir}/{staging_dir}/{t.name}",
                )
                for t in order
            ),
        )
        folder.create_text("_replay/staged", staging_dir)

    staging_dir = folder.read_text("_replay/staged")
    for batch_index in range(batches):
        for table in order:
            folder.make_folder(f"landing/{table.name}")
            if folder.exists(f"{staging_dir}/{table.name}/part={batch_index}"):
                folder.rename(
                    f"{staging_dir}/{table.name}/part={batch_index}",
                    f"landing/{table.name}/{batch_index}",
                )
        start_query(f"{out_dir}/landing").awaitTermination()


def replay_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    start_query: Callable[..., StreamingQuery],
    batches: int = REPLAY_BATCHES,
) -> None:
    """Land the responses under ``<out_dir>/landing`` by run, for a stream that watches ready markers.

    The stream starts with only the first batch of runs. The rest are marked ready while it is
    stopped and processed as a backlog after a restart, for about ``batches`` batches in total.
    """
    folder = Folder(spark, out_dir)
    landing_dir = f"{out_dir}/landing"
    if not folder.exists(f"landing/{RESPONSES.name}"):
        responses = open_tables(spark, data_dir).read(RESPONSES)
        staging_dir = f"_replay/{generate_unique_name()}"
        writer = responses.withColumn("run", F.col("run_id")).write.partitionBy("run")
        writer.parquet(f"{out_dir}/{staging_dir}")
        folder.make_folder("landing")
        folder.rename(staging_dir, f"landing/{RESPONSES.name}")

    names = folder.names_in(f"landing/{RESPONSES.name}")
    run_ids = sorted(
        int(name.removeprefix("run=")) for name in names if name.startswith("run=")
    )
    first_batch_size = max(len(run_ids) // batches, 1)
    for ready_run_ids in (run_ids[:first_batch_size], run_ids[first_batch_size:]):
        for run_id in ready_run_ids:
            mark_run_ready(spark, landing_dir, run_id)
        start_query(
            landing_dir, runs_per_batch=max(-(-len(run_ids) // batches), 1)
        ).awaitTermination()


def _stage_batches(rows: DataFrame, order: str, batches: int, path: str) -> None:
    percentiles = [batch_index / batches for batch_index in range(batches)]
    boundaries = rows.agg(F.percentile_approx(order, percentiles, 100)).first()[0] or []
    partition_col = sum(
        ((F.col(order) > boundary).cast("int") for boundary in boundaries[1:]), F.lit(0)
    )
    rows.withColumn("part", partition_col).write.partitionBy("part").parquet(path)
