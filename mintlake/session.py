"""Spark session setup and concurrent execution of independent actions."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from concurrent.futures import CancelledError, ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Optional performance and reliability tuning. Jobs run on any session and never modify its config.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load runs a few hundred small stages, and a stream repeats them for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # History tables have daily partitions; listing a few hundred is faster on the driver.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_BROADCAST_LIMITS = (
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.adaptive.autoBroadcastJoinThreshold",
)

# Errors raised by the current concurrent actions, shared across nested ``run_in_parallel`` calls.
_errors: ContextVar[list[Exception]] = ContextVar("errors")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("mintlake")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_broadcast_limit(spark: SparkSession, max_bytes: int) -> SparkSession:
    """Return a new session with the same config and broadcast thresholds capped at ``max_bytes``.

    Thresholds that are already lower in ``spark`` are preserved.
    """
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    for key in _BROADCAST_LIMITS:
        if (size := new_session.conf.get(key)) and _parse_bytes(size) > max_bytes:
            new_session.conf.set(key, max_bytes)
    return new_session


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This keeps executors busy while one action waits on straggler tasks. If an action fails, the
    others abort at their next step and are awaited, so no writes continue in the background.
    """
    raise_if_sibling_failed()
    if len(actions) < 2:
        return [action() for action in actions]
    errors = _errors.get([])

    def run_action(action: Callable[[], Any]) -> Any:
        _errors.set(errors)
        try:
            return action()
        except Exception as error:
            errors.append(error)

    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_action), action
            )
            for action in actions
        ]
    if errors:
        raise errors[0]
    return [future.result() for future in futures]


def raise_if_sibling_failed() -> None:
    """Raise ``CancelledError`` if a concurrent action has failed, to avoid wasted work."""
    if _errors.get(None):
        raise CancelledError
