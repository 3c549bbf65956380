"""Predict the probability that a collection has an issue, using curator labels for training."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintlake.functions.times import SECONDS_PER_DAY
from mintlake.models.features import is_held_out, assemble_features_with_null_flags
from mintlake.operators.joins import lookup_join
from mintlake.plans.audience import collection_profile
from mintlake.plans.market import priced_snapshots
from mintlake.schemas import NFT_MARKET, NFTS
from mintlake.scratch import materialize
from mintlake.sources.tables import open_tables

_FLAG_COLUMNS = ("is_doxxed", "has_staking", "has_token", "discord_invalid")

# Risk signals: a falling floor price, a high share of listed tokens and low community engagement.
_FEATURE_EXPRS = (
    "floor_trend",
    "ln(floor_price)",
    "ln(floor_price) - ln(mint_price)",
    "ln(listed_count) - ln(mint_size)",
    "ln(total_volume)",
    "ln(discord_members)",
    "ln(discord_active) - ln(discord_members)",
    "ln(twitter_follows)",
    *_FLAG_COLUMNS,
)

# Clip the daily log floor slope: larger values are artifacts of a few closely spaced samples.
_MAX_ABS_TREND = 0.1


def issue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every collection from 0 to 1 with a logistic regression fitted on the ``train`` split.

    The other values of ``split`` are ``test`` and ``unlabelled``.
    """
    tables = open_tables(spark, data_dir)
    labelled = collection_profile(spark, data_dir).join(
        tables.read(NFTS).select("nft_id", "has_issue", *_FLAG_COLUMNS), "nft_id"
    )
    split = F.when(F.col("has_issue").isNull(), "unlabelled").when(
        is_held_out(), "test"
    )
    examples = materialize(
        lookup_join(
            labelled, _floor_trends(tables.read(NFT_MARKET)), "nft_symbol"
        ).select(
            "nft_id",
            "has_issue",
            split.otherwise("train").alias("split"),
            assemble_features_with_null_flags(_FEATURE_EXPRS).alias("features"),
        )
    )
    training = examples.filter("split = 'train'").withColumn(
        "label", F.expr("double(has_issue)")
    )
    positive_rate = training.agg(F.avg("label")).first()[0]
    if positive_rate in (None, 0, 1):
        score = F.lit(0.5 if positive_rate is None else positive_rate)
    else:
        score = _predict_probability(
            LogisticRegression(regParam=0.01, tol=1e-4).fit(training)
        )
    return examples.select("nft_id", "has_issue", "split", score.alias("issue_score"))


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Compute the issue probability directly from the model's coefficients.

    ``transform`` would serialize the model with its training summary, which references the
    SparkSession. A session that has observed metrics, as the load jobs do, is not serializable.
    """
    weights = F.lit(model.coefficients.toArray().tolist())
    terms = F.zip_with(
        vector_to_array(F.col("features")), weights, lambda x, weight: x * weight
    )
    margin = (
        F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term) + model.intercept
    )
    return 1 / (1 + F.exp(-margin))


def _floor_trends(market: DataFrame) -> DataFrame:
    """Return each symbol's clipped least-squares slope of log floor price per day."""
    slope = F.regr_slope(
        F.log("floor_price"), F.unix_seconds("created_at") / SECONDS_PER_DAY
    )
    clipped = F.signum(slope) * F.least(F.abs(slope), F.lit(_MAX_ABS_TREND))
    return (
        priced_snapshots(market).groupBy("nft_symbol").agg(clipped.alias("floor_trend"))
    )
