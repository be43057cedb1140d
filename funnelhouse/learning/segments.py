"""Cluster campaigns by impressions, click-through rate, conversion rate and cost per click."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.numbers import finite_or_null, safe_ratio
from funnelhouse.learning.logistic import MAX_ITERATIONS
from funnelhouse.operators.mart import funnel_measures
from funnelhouse.session import materialize

_FEATURE_COLUMNS = ("log_impressions", "ctr", "cvr", "cpc")


def build_campaign_features(ads: DataFrame) -> DataFrame:
    """Compute lifetime features for each campaign with at least one impression and one click."""
    return (
        ads.where("campaign_id IS NOT NULL")
        .groupBy("campaign_id")
        .agg(*funnel_measures())
        .where("impressions > 0 AND clicks > 0")
        .selectExpr(
            "campaign_id",
            "ln(impressions) AS log_impressions",
            "clicks / impressions AS ctr",
            "conversions / clicks AS cvr",
            "ad_cost / clicks AS cpc",
        )
    )


def segment_campaigns(
    ads: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a ``segment`` to :func:`build_campaign_features` using k-means on the feature z-scores.

    Constant features are excluded because they do not distinguish campaigns.
    """
    features = materialize(build_campaign_features(ads))
    stat_functions = (F.min, F.max, F.avg, F.stddev_pop)
    feature_stats = features.select(
        *(
            F.array(*(stat(finite_or_null(column)) for stat in stat_functions))
            for column in _FEATURE_COLUMNS
        )
    ).first()
    z_scores = [
        safe_ratio(finite_or_null(column) - mean, F.lit(stddev))
        for column, (min_value, max_value, mean, stddev) in zip(
            _FEATURE_COLUMNS, feature_stats
        )
        if min_value != max_value
    ]
    if not z_scores:
        return features.withColumn("segment", F.lit(0))
    vectorized = features.withColumn("features", array_to_vector(F.array(*z_scores)))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=MAX_ITERATIONS, predictionCol="segment"
    )
    return kmeans.fit(vectorized).transform(vectorized).drop("features")
