"""Build model features from heavy-tailed metrics with frequent missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

# Collections whose id is a multiple of this are held out from training for model evaluation.
HOLD_OUT_EVERY = 5


def is_held_out() -> Column:
    """Return whether a collection belongs to the test set."""
    return F.col("nft_id") % HOLD_OUT_EVERY == 0


def assemble_features(exprs: Sequence[str]) -> Column:
    """Assemble a feature vector from SQL expressions, which must never evaluate to null."""
    return array_to_vector(
        F.expr(f"array({', '.join(f'double({expr})' for expr in exprs)})")
    )


def assemble_features_with_null_flags(exprs: Sequence[str]) -> Column:
    """Assemble a feature vector with nulls imputed as 0 and a missing-value indicator per input.

    This lets a linear model learn the effect of each missing value without dropping rows.
    The logarithm of a non-positive value is null, so it is treated as missing.
    """
    imputed = [f"coalesce(double({expr}), 0)" for expr in exprs]
    return assemble_features([*imputed, *(f"({expr}) IS NULL" for expr in exprs)])
