"""Amount and count helpers. Market stats are stored in base units; mint and sale prices in coins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mintlake.schemas import TOTAL_TYPE

BASE_UNITS_PER_COIN = 10**9


def to_coins(column: str) -> Column:
    """Convert an amount from base units to coins, as a double."""
    return F.col(column).cast("double") / float(BASE_UNITS_PER_COIN)


def to_base_units(column: str) -> Column:
    """Convert an amount from coins to an exact number of base units."""
    return (F.col(column) * BASE_UNITS_PER_COIN).cast(TOTAL_TYPE)


def zero_to_null(column: str) -> Column:
    """Replace zero with null, since the feeds use zero for missing values."""
    return F.nullif(F.col(column), F.lit(0))


def listed_ratio(listed_count: str, mint_size: str) -> Column:
    """Return the fraction of a collection listed for sale; null if either input is zero or null."""
    return zero_to_null(listed_count) / zero_to_null(mint_size)


def sum_amounts(amount: Column | str) -> Column:
    """Return the exact sum of a group's non-null amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0).cast(TOTAL_TYPE))


def mean(amount: Column | str) -> Column:
    """Return the mean of a group's non-null amounts, summing exactly before dividing."""
    return F.try_divide(F.sum(amount).cast("double"), F.count(amount))
