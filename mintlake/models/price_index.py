"""Repeat-sales price index for the market (Bailey, Muth and Nourse, 1963).

Mean prices shift with the mix of collections traded. Comparing sales of the same token avoids this.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintlake.functions.sales import TOKEN_KEY
from mintlake.functions.times import block_day
from mintlake.operators.running import max_before, with_running_aggregates
from mintlake.plans.trading import read_sales
from mintlake.schemas import Table
from mintlake.sources.layout import empty_table

PRICE_INDEX = Table(
    "price_index",
    {"day": "date", "base_day": "date", "pairs": "bigint", "price_index": "double"},
)

_TOLERANCE = 1e-15


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price index for each UTC day on which a pair of consecutive sales starts or ends.

    Index levels are a least-squares fit to the pairs' log price ratios. Days are comparable only if
    connected through sale pairs, so each connected component uses its earliest day as ``base_day``,
    with a ``price_index`` of 100. Sales without a positive price or a blocktime that maps to a
    valid date are excluded.

    Spark pairs the sales and aggregates them by start and end day. Only these aggregates are
    collected for the fit, and their count is bounded by the date range regardless of sales volume.
    """
    pair_stats = (
        repeat_sales(read_sales(spark, data_dir, *TOKEN_KEY, "blocktime"))
        .groupBy("start", "end")
        .agg(F.count("*").alias("pairs"), F.sum("log_ratio").alias("rise"))
        .groupBy("start")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", "end", "pairs", "rise"))
            ).alias("steps")
        )
        .select("steps.start", "steps.end", "steps.pairs", "steps.rise")
        .collect()
    )
    if not pair_stats:
        return empty_table(spark, PRICE_INDEX)
    starts, ends, pair_counts, log_ratio_sums = map(
        np.concatenate, zip(*sorted(pair_stats))
    )
    days, (starts, ends) = np.unique([starts, ends], return_inverse=True)
    base_indices = _find_base_days(len(days), starts, ends)
    levels = _fit_levels(base_indices, starts, ends, pair_counts, log_ratio_sums)
    daily_counts = np.bincount(starts, pair_counts, len(days)) + np.bincount(
        ends, pair_counts, len(days)
    )
    rows = zip(days, days[base_indices], daily_counts.astype(int), levels)
    values_sql = ", ".join(
        f"({day}, {base}, {count}L, {level:.17e})" for day, base, count, level in rows
    )
    return spark.sql(
        f"""SELECT date_from_unix_date(col1), date_from_unix_date(col2), col3, 100 * exp(col4)
        FROM VALUES {values_sql}"""
    ).toDF(*PRICE_INDEX.columns)


def repeat_sales(sales: DataFrame) -> DataFrame:
    """Return ``start`` and ``end`` epoch days and ``log_ratio`` for a token's consecutive sales."""
    day = F.unix_date(block_day(F.col("blocktime"))).alias("day")
    priced = sales.select(*TOKEN_KEY, "blocktime", "activity_id", day, "price").filter(
        "price > 0 AND day IS NOT NULL"
    )
    previous_sale = max_before(F.struct("blocktime", "activity_id", "day", "price"))
    return (
        with_running_aggregates(
            priced, TOKEN_KEY, ["blocktime", "activity_id"], {"earlier": previous_sale}
        )
        .filter("earlier.day < day")
        .selectExpr(
            "earlier.day AS start",
            "day AS end",
            "ln(double(price) / double(earlier.price)) AS log_ratio",
        )
    )


def _find_base_days(n_days: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    parents = np.arange(n_days)
    while (parents[starts] != parents[ends]).any():
        lower, higher = np.sort([parents[starts], parents[ends]], axis=0)
        np.minimum.at(parents, higher, lower)
        while (parents[parents] != parents).any():
            parents = parents[parents]
    return parents


def _fit_levels(
    base_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    pair_counts: np.ndarray,
    log_ratio_sums: np.ndarray,
) -> np.ndarray:
    """Solve the normal equations by conjugate gradients, without building a days-by-days matrix."""
    n_days = len(base_indices)
    is_free = base_indices != np.arange(len(base_indices))

    def apply_design_transpose(values: np.ndarray) -> np.ndarray:
        return is_free * (
            np.bincount(ends, values, n_days) - np.bincount(starts, values, n_days)
        )

    diagonal = np.bincount(starts, pair_counts, n_days) + np.bincount(
        ends, pair_counts, n_days
    )
    levels = np.zeros(n_days)
    residual = apply_design_transpose(log_ratio_sums)
    direction = residual / diagonal
    error = initial_error = residual @ direction
    while error > _TOLERANCE**2 * initial_error:
        matvec = apply_design_transpose(
            pair_counts * (direction[ends] - direction[starts])
        )
        step = error / (direction @ matvec)
        levels = levels + step * direction
        residual = residual - step * matvec
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    return levels
