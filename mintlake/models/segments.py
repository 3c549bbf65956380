"""Segmentation of collections by market value and audience size."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintlake.models.features import assemble_features
from mintlake.plans.audience import collection_profile
from mintlake.scratch import materialize

_FEATURE_COLUMNS = ("floor_price", "total_volume", "discord_members", "twitter_follows")


def collection_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster collections that have all four features, using k-means on standardised log values.

    Segments are numbered from the smallest collections to the largest. ``distance`` is the
    Euclidean distance from a collection to its segment's centroid.
    """
    log_features = materialize(
        collection_profile(spark, data_dir)
        .selectExpr(
            "nft_id", *(f"ln({feature}) AS {feature}" for feature in _FEATURE_COLUMNS)
        )
        .dropna()
    )
    stats = log_features.agg(
        *(F.struct(F.avg(c), F.stddev_pop(c)) for c in _FEATURE_COLUMNS)
    ).first()
    if stats[0][0] is None:
        return log_features.selectExpr("nft_id", "0 AS segment", "0.0D AS distance")
    standardised = {
        feature: (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(_FEATURE_COLUMNS, stats)
    }
    points = log_features.withColumns(standardised).withColumn(
        "features", assemble_features(_FEATURE_COLUMNS)
    )
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    k_means = KMeans(k=segments, maxIter=100, tol=0.01, seed=1, solver="row")
    clustered = (
        k_means.fit(points).transform(points).withColumnRenamed("prediction", "cluster")
    )

    centroids = clustered.groupBy("cluster").avg(*_FEATURE_COLUMNS).collect()
    segment, distance = F.lit(None), F.lit(None)
    for segment_id, (cluster, *centroid) in enumerate(
        sorted(centroids, key=lambda row: sum(row[1:]))
    ):
        squared_dist = sum(
            (F.col(feature) - centre) ** 2
            for feature, centre in zip(_FEATURE_COLUMNS, centroid)
        )
        segment = F.when(F.col("cluster") == cluster, segment_id).otherwise(segment)
        distance = F.when(F.col("cluster") == cluster, F.sqrt(squared_dist)).otherwise(
            distance
        )
    return clustered.select(
        "nft_id", segment.alias("segment"), distance.alias("distance")
    )
