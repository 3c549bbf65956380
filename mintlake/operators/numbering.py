"""Global row numbers and sequential ids without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintlake.operators.joins import union_all
from mintlake.scratch import materialize
from mintlake.session import run_in_parallel

# ``monotonically_increasing_id`` stores a row's offset within its partition in the low 33 bits.
_PARTITION_OFFSET_MASK = 2**33 - 1

# DataFrames containing ids that are already assigned.
ExistingIds = Sequence[DataFrame]


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_column: str
) -> DataFrame:
    """Add 1-based row numbers in ``order_by`` order. The numbers are stable across reads.

    Rows are range-partitioned and numbered within each partition. Only the partition sizes are
    collected to the driver, to offset each partition's numbers by the rows that precede it.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id().bitwiseAND(
                    _PARTITION_OFFSET_MASK
                ),
            }
        )
    )
    return sorted_df.withColumn(
        output_column, _first_row_number(sorted_df) + F.col("_place")
    ).drop("_range", "_place")


def assign_ids(
    df: DataFrame, id_column: str, order_by: Sequence[str], existing_ids: ExistingIds
) -> DataFrame:
    """Assign sequential ids in ``order_by`` order, starting after the maximum existing id."""
    numbered, max_id = run_in_parallel(
        df.sparkSession,
        lambda: number_rows(df, order_by, id_column),
        lambda: get_max_id(existing_ids, id_column),
    )
    return numbered.withColumn(id_column, F.col(id_column) + max_id)


def get_max_id(existing_ids: ExistingIds, id_column: str) -> int:
    """Return the maximum existing id, or 0 if there are no positive ids."""
    max_id = (
        union_all(df.select(id_column) for df in existing_ids)
        .agg(F.max(id_column))
        .first()[0]
    )
    return max(max_id or 0, 0)


def _first_row_number(sorted_df: DataFrame) -> Column:
    """Return an expression for the first row number in each row's partition."""
    if len(sorted_df.inputFiles()) == 1:
        return F.lit(1)
    sizes = dict(sorted_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")
