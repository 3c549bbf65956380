"""Operators for snapshot histories: rows with a ``created_at`` and their response's ``seq``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintlake.functions.times import utc_day
from mintlake.operators.joins import union_all
from mintlake.operators.picking import first_per_key, last_per_key
from mintlake.operators.running import (
    find_hot_keys,
    max_before,
    with_running_aggregates,
)


def snapshot_order() -> list[Column]:
    """Return the sort columns: oldest first, null timestamps last, ties broken by ``seq``."""
    return [F.expr("created_at IS NULL AS untimed"), F.col("created_at"), F.col("seq")]


def latest_snapshot(history: DataFrame, key: str, *tie_breakers: str) -> DataFrame:
    """Return the latest row per key, without filling its nulls from older rows."""
    return last_per_key(history, [key], [*snapshot_order(), *tie_breakers])


def earliest_snapshot(history: DataFrame, key: str) -> DataFrame:
    """Return the earliest row per key, without filling its nulls from newer rows."""
    return first_per_key(history, [key], snapshot_order())


def earliest_and_latest_snapshots(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's ``earliest`` and ``latest`` rows as structs, computed in one pass."""
    row = F.struct(*(column for column in history.columns if column not in keys))
    sort_key = F.struct(*snapshot_order())
    return history.groupBy(*keys).agg(
        F.min_by(row, sort_key).alias("earliest"),
        F.max_by(row, sort_key).alias("latest"),
    )


def fresh_snapshots(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the rows whose ``created_at`` is null or strictly after ``cutoff``."""
    return history.filter(F.col("created_at").isNull() | (F.col("created_at") > cutoff))


def snapshot_per_day(
    history: DataFrame, key: str, first_day: date, last_day: date
) -> DataFrame:
    """Return the end-of-day snapshot for every key and ``day`` in the date range.

    The history is first reduced to one row per key and day, so the window that forward-fills
    missing days never holds more rows than there are days in the range.
    """
    end = datetime.combine(last_day + timedelta(days=1), time(), timezone.utc)
    dated = history.filter(
        (F.col("created_at") < end) & F.lit(first_day <= last_day)
    ).withColumn("day", F.greatest(utc_day(F.col("created_at")), F.lit(first_day)))
    daily_latest = last_per_key(dated, [key, "day"], ["created_at", "seq"])
    next_snapshot_day = F.lead("day").over(Window.partitionBy(key).orderBy("day"))
    return (
        daily_latest.withColumn(
            "_until", F.coalesce(F.date_sub(next_snapshot_day, 1), F.lit(last_day))
        )
        .withColumn("day", F.explode(F.sequence("day", "_until")))
        .drop("_until")
    )


def join_as_of(
    events: DataFrame, history: DataFrame, key: str, event_time: str, event_id: str
) -> DataFrame:
    """Add a ``snapshot`` struct to each event: its key's latest snapshot at or before the event.

    Events and snapshots are unioned into one timeline and scanned once, so no event is ever joined
    to more than one snapshot. ``event_id`` is a numeric tie-breaker for simultaneous events.
    """
    history = history.filter(f"{key} IS NOT NULL AND created_at IS NOT NULL")
    snapshots = last_per_key(history, [key, "created_at"], ["seq"])
    timeline = union_all(
        [
            events.selectExpr(
                "*", f"{event_time} AS _at", "1 AS _turn", f"{event_id} AS _id"
            ),
            snapshots.selectExpr(
                key,
                "created_at AS _at",
                "0 AS _turn",
                f"struct({', '.join(snapshots.columns[1:])}) AS _snapshot",
            ),
        ]
    )
    scanned = with_running_aggregates(
        timeline,
        [key],
        ["_at", "_turn", "_id"],
        {"snapshot": max_before(F.col("_snapshot"))},
        find_hot_keys(events.select(key).union(history.select(key)), [key]),
    )
    return scanned.filter("_turn = 1").drop("_at", "_turn", "_id", "_snapshot")
