"""Deduplication to one row per key. Partial aggregation reduces hot keys before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    *aggregates: Column,
) -> DataFrame:
    """Return each key's first row by ``order_by``, with any extra ``aggregates`` appended."""
    return _select_per_key(F.min_by, df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    *aggregates: Column,
) -> DataFrame:
    """Return each key's last row by ``order_by``, with any extra ``aggregates`` appended."""
    return _select_per_key(F.max_by, df, keys, order_by, aggregates)


def _select_per_key(
    agg_fn: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    values = F.expr(f"struct({', '.join(c for c in df.columns if c not in keys)})")
    deduped = df.groupBy(*keys).agg(
        agg_fn(values, F.struct(*order_by)).alias("_picked"), *aggregates
    )
    return deduped.selectExpr(
        *("_picked.*" if c == "_picked" else c for c in deduped.columns)
    )
