"""Parallel greedy matching, equivalent to processing the candidates sequentially."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintlake.operators.joins import lookup_join, union_all
from mintlake.operators.picking import first_per_key
from mintlake.scratch import materialize


def greedy_match(
    candidates: DataFrame, left_key: str, right_key: str, order_by: Sequence[str]
) -> DataFrame:
    """Accept each candidate pair, in ``order_by`` order, if neither key is already matched.

    An accepted candidate consumes both keys; a rejected one consumes neither. ``left_key`` must not
    be null, and a null ``right_key`` never conflicts. ``order_by`` must be unique per candidate.

    The earliest remaining candidate for both of its keys is always accepted. Each iteration accepts
    all such candidates and drops those that conflict with them, until none remain. Only chains of
    conflicts need more iterations. A repeated key pair can never match, so only the first is kept.
    """
    sort_key = F.struct(*order_by)
    matches = []
    while True:
        earliest = candidates.groupBy(right_key).agg(F.min(sort_key).alias("_earliest"))
        accepted = materialize(
            lookup_join(
                first_per_key(candidates, [left_key], order_by), earliest, right_key
            )
            .filter(F.col(right_key).isNull() | (sort_key == F.col("_earliest")))
            .drop("_earliest")
        )
        matches.append(accepted)
        remaining = candidates.join(accepted, left_key, "left_anti").join(
            accepted, right_key, "left_anti"
        )
        candidates = materialize(
            first_per_key(remaining, [left_key, right_key], order_by)
        )
        if candidates.isEmpty():
            return union_all(matches)
