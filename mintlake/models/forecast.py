"""Forecast next week's sales count per collection."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintlake.functions.times import SECONDS_PER_DAY, ceil_epoch_seconds
from mintlake.models.features import assemble_features
from mintlake.plans.trading import read_sales
from mintlake.scratch import materialize
from mintlake.settings import TRAINING_CUTOFF

_SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
_LAG_COLUMNS = ("lag_1", "lag_2", "lag_3")


def sales_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return each collection's predicted and actual sales for the week starting at ``cutoff``.

    A single autoregressive model is trained on all collections and all weeks before the cutoff.
    It predicts each week's sales from the previous three weeks.
    """
    start = ceil_epoch_seconds(cutoff)
    # Week 0 is the forecast week, and week N is N weeks earlier.
    weekly_sales = (
        read_sales(spark, data_dir, "blocktime")
        .filter(F.col("blocktime") < start + _SECONDS_PER_WEEK)
        .groupBy(
            "nft_symbol",
            F.ceil((float(start) - F.col("blocktime")) / _SECONDS_PER_WEEK).alias(
                "week"
            ),
        )
        .agg(F.count("*").alias("sales"))
    )
    examples = materialize(_with_lags(weekly_sales)).withColumn(
        "features", assemble_features(_LAG_COLUMNS)
    )
    # Variance grows with the count, so the busiest collection would dominate an unweighted fit.
    lag_sum = F.expr(" + ".join(_LAG_COLUMNS))
    training = examples.filter("week >= 1").withColumn(
        "weight", 1 / F.greatest(lag_sum, F.lit(1))
    )
    forecast_week = examples.filter("week = 0")
    if training.filter((F.col("lag_0") > 0) & (lag_sum > 0)).isEmpty():
        forecast = forecast_week.withColumn("prediction", F.col("lag_1"))
    else:
        regression = LinearRegression(
            labelCol="lag_0", weightCol="weight", fitIntercept=False, regParam=1e-3
        )
        forecast = regression.fit(training).transform(forecast_week)
    return (
        training.select("nft_symbol")
        .distinct()
        .join(forecast, "nft_symbol", "left")
        .selectExpr(
            "nft_symbol",
            "coalesce(lag_1, 0) AS previous_sales",
            "coalesce(lag_0, 0) AS actual_sales",
            "greatest(double(prediction), 0) AS predicted_sales",
        )
    )


def _with_lags(weekly_sales: DataFrame) -> DataFrame:
    """Return each week's sales as ``lag_0`` with its lag features, omitting all-zero rows."""
    lags = range(len(_LAG_COLUMNS) + 1)
    return (
        weekly_sales.withColumn("lag", F.explode(F.lit(list(lags))))
        .groupBy("nft_symbol", F.expr("week - lag AS week"))
        .agg(*(F.expr(f"sum(IF(lag = {lag}, sales, 0)) AS lag_{lag}") for lag in lags))
        .filter("week >= 0")
    )
