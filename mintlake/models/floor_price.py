"""Predict a collection's floor price from its audience metrics, mint size and mint price."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintlake.models.features import is_held_out, assemble_features_with_null_flags
from mintlake.plans.audience import AUDIENCE_METRICS, collection_profile
from mintlake.scratch import materialize

_FEATURE_EXPRS = [
    f"ln({metric})" for metric in (*AUDIENCE_METRICS, "mint_size", "mint_price")
]


def floor_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted log floor price for each priced collection.

    A floor well below the prediction suggests an undervalued collection. The model is a log-log
    ridge regression without market features, fitted in one pass. ``is_test`` rows are held out.
    """
    examples = materialize(
        collection_profile(spark, data_dir)
        .filter("floor_price > 0")
        .select(
            "nft_id",
            is_held_out().alias("is_test"),
            F.log("floor_price").alias("log_floor"),
            assemble_features_with_null_flags(_FEATURE_EXPRS).alias("features"),
        )
    )
    training = examples.filter("NOT is_test")
    if training.isEmpty():
        return examples.drop("features").withColumn("predicted_log_floor", F.lit(0.0))
    ridge = LinearRegression(
        labelCol="log_floor",
        predictionCol="predicted_log_floor",
        regParam=1e-3,
        solver="normal",
    )
    return ridge.fit(training).transform(examples).drop("features")
