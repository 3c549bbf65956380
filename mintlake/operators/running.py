"""Running aggregates per key, with skew handling for hot keys.

A window shuffles all rows of a key to one task. That is the cheapest plan for non-skewed keys, so
they use it. Rows with hot keys are instead range-partitioned into slices of equal size. The same
window runs over each slice, padded with two summary rows that aggregate the preceding and following
slices. Sum and max support partial aggregation, so slicing does not change values or types.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintlake.operators.joins import union_all
from mintlake.scratch import materialize
from mintlake.session import shuffle_partitions

# Minimum row count for a hot key. Smaller keys are not worth splitting.
HOT_KEY_ROWS = "spark.mintlake.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 10_000

# Hash buckets per shuffle task used to detect hot keys, regardless of key cardinality.
_BUCKETS_PER_TASK = 64


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a key's preceding rows, or over all its rows."""

    value: Column
    aggregate: Callable[[Column], Column]
    whole_key: bool = False


def sum_before(value: Column) -> RunningAggregate:
    """Sum ``value`` over the preceding rows; null if there are no non-null values."""
    return RunningAggregate(value, F.sum)


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum of ``value`` over the preceding rows.

    For a struct that begins with the ordering columns, this is the last preceding non-null value,
    so it can serve as a ``lag`` or as the lookup of an as-of join.
    """
    return RunningAggregate(value, F.max)


def sum_per_key(value: Column) -> RunningAggregate:
    """Sum ``value`` over all rows of the key."""
    return RunningAggregate(value, F.sum, whole_key=True)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the key hash buckets that hold more than one shuffle task's share of ``df``.

    There are fewer such buckets than shuffle tasks, which bounds the data collected to the driver.
    Only the key columns are read, and only the bucket counts are shuffled.
    """
    spark = df.sparkSession
    num_partitions = shuffle_partitions(spark)
    min_rows = int(spark.conf.get(HOT_KEY_ROWS, str(_DEFAULT_HOT_KEY_ROWS)))
    top_buckets = dict(
        df.select(_hash_bucket(df, keys).alias("bucket"))
        .rollup("bucket")
        .count()
        .filter(F.col("count") >= min_rows)
        .orderBy(F.desc("count"))
        .take(num_partitions + 1)
    )
    total_rows = top_buckets.pop(None, 0)
    return [
        bucket
        for bucket, count in top_buckets.items()
        if count * num_partitions > total_rows
    ]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    hot_buckets: Sequence[int] | None = None,
) -> DataFrame:
    """Add running aggregates over each key's rows, sorted ascending by ``order_by``.

    ``order_by`` should be unique within a key, since tied rows cannot be split across slices.
    Pass ``hot_buckets`` from :func:`find_hot_keys` when they are cheaper to compute from a
    DataFrame other than ``df``.
    """
    if hot_buckets is None:
        hot_buckets = find_hot_keys(df, keys)
    df = df.withColumns({name: agg.value for name, agg in aggregates.items()})
    if not hot_buckets:
        return _scan(df, keys, order_by, aggregates)
    is_hot = _hash_bucket(df, keys).isin(*hot_buckets)
    regular_df = _scan(df.filter(~is_hot), keys, order_by, aggregates)
    hot_df = _scan_in_slices(df.filter(is_hot), keys, order_by, aggregates)
    # Summing partial sums widens the type, so cast back to the types of the unsliced result.
    casts = {
        name: F.col(name).cast(dtype)
        for name, dtype in regular_df.dtypes
        if name in aggregates
    }
    return regular_df.unionByName(hot_df.withColumns(casts))


def _hash_bucket(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.pmod(
        F.xxhash64(*keys), _BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession)
    )


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Replace each column named in ``aggregates`` with its running aggregate."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            name: agg.aggregate(F.col(name)).over(
                full_window if agg.whole_key else preceding_window
            )
            for name, agg in aggregates.items()
        }
    )


def _scan_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    num_partitions = shuffle_partitions(df.sparkSession)
    # Range boundaries are sampled, so materialize to give both uses below the same slices.
    sliced = materialize(
        df.repartitionByRange(num_partitions, *keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_keys = [*keys, "_slice"]

    def summarize_slices(side: int, start: int, end: int) -> Column:
        window = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(start, end)
        values = (
            agg.aggregate(F.col(name)).over(window).alias(name)
            for name, agg in aggregates.items()
        )
        return F.struct(F.lit(side).alias("_side"), *values)

    boundary_rows = F.array(
        summarize_slices(-1, Window.unboundedPreceding, -1),
        summarize_slices(1, 1, Window.unboundedFollowing),
    )
    summaries = (
        sliced.groupBy(*slice_keys)
        .agg(
            *(
                agg.aggregate(F.col(name)).alias(name)
                for name, agg in aggregates.items()
            )
        )
        .select(*slice_keys, boundary_rows.alias("_around"))
        .select(*slice_keys, F.inline("_around"))
    )
    padded = union_all([sliced.withColumn("_side", F.lit(0)), summaries])
    scanned = _scan(
        padded.repartitionById(num_partitions, "_slice"),
        slice_keys,
        ["_side", *order_by],
        aggregates,
    )
    return scanned.filter("_side = 0").drop("_slice", "_side")
