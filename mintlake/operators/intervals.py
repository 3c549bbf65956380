"""Aggregates over time intervals, computed without range joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintlake.operators.joins import union_all
from mintlake.operators.running import sum_before, with_running_aggregates


def trailing_window_totals(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    window_seconds: int,
    hot_keys: Sequence[int] | None = None,
) -> DataFrame:
    """Add the ``events`` count and total ``amount`` for each probe's key over a trailing window.

    Both DataFrames have ``key``, ``second`` (epoch seconds) and a unique numeric ``id``; the events
    also have ``amount``. The window is ``(second - window_seconds, second]``.

    Each result is the difference between the running totals at the two window boundaries, so the
    cost does not depend on the number of events in a window.
    """
    boundaries = probes.withColumn("_sign", F.expr("explode(array(1, -1))")).withColumn(
        "_at", F.expr(f"IF(_sign = 1, second, second - {window_seconds})")
    )
    # Events have a null sign, so they sort before probes with the same timestamp.
    timeline = union_all(
        [boundaries, events.selectExpr(key, "id", "amount", "second AS _at")]
    )
    running_totals = with_running_aggregates(
        timeline,
        [key],
        ["_at", "_sign", "id"],
        {
            "_events": sum_before(F.expr("IF(_sign IS NULL, 1, 0)")),
            "_amount": sum_before(F.col("amount")),
        },
        hot_keys,
    )
    return (
        running_totals.filter("_sign IS NOT NULL")
        .groupBy(probes.columns)
        .agg(
            F.expr("coalesce(sum(_sign * _events), 0) AS events"),
            F.expr("sum(IF(_sign = 1, _amount, -_amount)) AS amount"),
        )
    )


def merge_close_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: int, *aggregates: Column
) -> DataFrame:
    """Merge each key's intervals (``start`` to ``end``) that are at most ``max_gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        intervals.withColumn("_opens", F.col("start") - max_gap > prev_max_end)
        .withColumn("_run", F.count_if("_opens").over(window))
        .groupBy(*keys, "_run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *aggregates)
        .drop("_run")
    )
