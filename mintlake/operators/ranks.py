"""Exact ranks and medians per key, without holding a key's values in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintlake.operators.running import (
    find_hot_keys,
    sum_before,
    sum_per_key,
    with_running_aggregates,
)


def rank_values(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return one row per key and distinct non-null value, with its minimum and maximum rank.

    Ranks are 1-based and ascending: ``first_place`` to ``last_place``, out of ``places`` in total.
    """
    non_null_df = df.filter(F.col(value_column).isNotNull())
    frequency = F.col("copies")
    ranked = with_running_aggregates(
        non_null_df.groupBy(*keys, value_column).agg(F.count("*").alias("copies")),
        keys,
        [value_column],
        {"below": sum_before(frequency), "places": sum_per_key(frequency)},
        find_hot_keys(non_null_df, keys),
    )
    return ranked.selectExpr(
        *keys,
        value_column,
        "coalesce(below, 0) + 1 AS first_place",
        "coalesce(below, 0) + copies AS last_place",
        "places",
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Return each key's median, averaging the two middle values if needed. Nulls are ignored."""
    return (
        rank_values(df, keys, value_column)
        .filter("first_place <= places DIV 2 + 1 AND last_place >= (places + 1) DIV 2")
        .groupBy(*keys)
        .agg(F.avg(F.col(value_column).cast("double")).alias(output_column))
    )
