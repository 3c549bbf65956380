"""Integer sets stored as inclusive ranges from ``first`` to ``last``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# No range crosses a multiple of 2**20, so a window partition has at most that many distinct ones.
_SEGMENT_BITS = 20
# A value is compared only with the ranges that overlap its cell of 2**8 integers.
_CELL_BITS = 8


def merge_ranges(
    ranges: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge overlapping or adjacent ranges per key. Inputs are single values or earlier results."""
    window = Window.partitionBy(*keys, "_stretch").orderBy("first")
    prev_max_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        ranges.withColumn("_stretch", F.shiftright("first", _SEGMENT_BITS))
        .withColumn("_opens", F.col("first") - prev_max_end > 1)
        .withColumn("_run", F.count_if("_opens").over(window))
        .groupBy(*keys, "_stretch", "_run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), *aggregates)
        .drop("_stretch", "_run")
    )


def flag_covered(
    df: DataFrame, ranges: DataFrame, key: str, value_column: str, flag_column: str
) -> DataFrame:
    """Add a boolean column marking rows whose value is in one of their key's disjoint ranges.

    Each range is exploded into the cells it overlaps, which turns the range join into an equi-join.
    """
    cells = ranges.selectExpr(
        f"{key} AS _key",
        f"explode(sequence(first >> {_CELL_BITS}, last >> {_CELL_BITS})) AS _cell",
        "first AS _first",
        "last AS _last",
    )
    is_same_cell = F.expr(f"{key} = _key AND {value_column} >> {_CELL_BITS} = _cell")
    joined = df.join(
        cells, is_same_cell & F.expr(f"{value_column} BETWEEN _first AND _last"), "left"
    )
    return joined.selectExpr(*df.columns, f"_cell IS NOT NULL AS {flag_column}")
