"""Filters that select sales from activity events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALE_EVENT_TYPE = "buyNow"

# Composite token key: mint address and collection. The higher-cardinality column comes first so
# that most comparisons short-circuit when sorting by token.
TOKEN_KEY = ("token_mint", "nft_symbol")


def filter_sales(activity: DataFrame) -> DataFrame:
    """Return sale events, excluding listings and bids. The type match is case-sensitive."""
    return activity.filter(F.col("type") == SALE_EVENT_TYPE)


def filter_completed_sales(activity: DataFrame, *required_cols: str) -> DataFrame:
    """Return sales where the buyer, seller and all ``required_cols`` are non-null."""
    predicate = " AND ".join(
        f"{col} IS NOT NULL" for col in ("buyer", "seller", *required_cols)
    )
    return filter_sales(activity).filter(predicate)
