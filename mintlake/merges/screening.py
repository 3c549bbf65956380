"""Split fetched rows into valid and rejected rows using the ``reason`` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintlake.operators.joins import flag_matching_keys, lookup_join


def filter_valid(df: DataFrame) -> DataFrame:
    """Return the rows with no rejection reason."""
    return df.filter("reason IS NULL").drop("reason")


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rejected rows with their rejection reasons."""
    return df.filter("reason IS NOT NULL")


def mark_rejected(df: DataFrame, reason: Column) -> DataFrame:
    """Reject rows where ``reason`` is non-null, preserving any existing rejection reason."""
    return df.withColumn("reason", F.coalesce("reason", reason))


def reject_unknown_collections(df: DataFrame, collections: DataFrame) -> DataFrame:
    """Reject null symbols as ``no_collection`` and unknown symbols as ``unknown_collection``.

    ``collections`` is any DataFrame with the known symbols in ``nft_symbol``. If it also has
    ``known_from_run``, a symbol is unknown to earlier runs; null means it is known to all runs.
    """
    reason = F.when(F.col("nft_symbol").isNull(), "no_collection").when(
        ~F.col("is_known"), "unknown_collection"
    )
    return mark_rejected(_flag_known(df, collections), reason).drop("is_known")


def filter_known_collections(df: DataFrame, collections: DataFrame) -> DataFrame:
    """Return the rows that pass the :func:`reject_unknown_collections` check."""
    return _flag_known(df, collections).filter("is_known").drop("is_known")


def _flag_known(df: DataFrame, collections: DataFrame) -> DataFrame:
    if "known_from_run" not in collections.columns:
        return flag_matching_keys(df, collections, "nft_symbol", "is_known")
    # Wrap in a struct so that min() treats null as the smallest value instead of ignoring it.
    first_runs = collections.groupBy("nft_symbol").agg(
        F.expr("min(struct(known_from_run)) AS first")
    )
    is_known = F.expr(
        "first IS NOT NULL AND coalesce(run_id >= first.known_from_run, true)"
    )
    return (
        lookup_join(df, first_runs, "nft_symbol")
        .withColumn("is_known", is_known)
        .drop("first")
    )
