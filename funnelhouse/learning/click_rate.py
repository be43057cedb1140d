"""Predict click-through rate (CTR) by campaign, device and country."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.learning.logistic import Classifier, build_terms
from funnelhouse.operators.mart import funnel_measures

GROUP_COLUMNS = ["campaign_id", "device_os", "country"]


def aggregate_clicks(ads: DataFrame, *extra_keys: str) -> DataFrame:
    """Count impressions and clicks by campaign, device and country, for groups with impressions."""
    counts = (
        ads.where("campaign_id IS NOT NULL")
        .groupBy(*extra_keys, *GROUP_COLUMNS)
        .agg(*funnel_measures())
    )
    return counts.where("impressions > 0").select(
        *extra_keys, *GROUP_COLUMNS, "impressions", "clicks"
    )


def fit(click_counts: DataFrame) -> Classifier:
    """Fit one coefficient for each campaign, device and country.

    Each group becomes two weighted examples, so training does not rescan the raw events.
    """
    outcomes = """stack(2, true, least(clicks, impressions), false, impressions - clicks)
                  AS (label, weight)"""
    examples = _with_features(click_counts).selectExpr("terms", "numbers", outcomes)
    return Classifier.fit(examples, prior_spread=0.5)


def predict(classifier: Classifier, df: DataFrame) -> DataFrame:
    """Add ``predicted_ctr``. Categories not seen in training are ignored."""
    return classifier.predict(_with_features(df), "predicted_ctr")


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumns({"terms": build_terms(*GROUP_COLUMNS), "numbers": F.array()})
