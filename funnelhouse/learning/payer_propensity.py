"""Predict a user's propensity to pay from the frequency and recency of ad and payment events."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.learning.logistic import Classifier
from funnelhouse.operators.mart import filter_valid_dates

HORIZON_DAYS = 14

# Each signal yields two exponentially decayed counts, with a short and a long half-life.
_SIGNALS = ("ad_events", "clicks", "conversions", "successes", "failures")
_HALF_LIFE_DAYS = (7, 56)


def aggregate_daily_user_signals(ads: DataFrame, payments: DataFrame) -> DataFrame:
    """Count each signal per user and day."""
    events = ads.selectExpr(
        "user_id", "event_date", "true AS is_ad", "event_type"
    ).unionByName(
        payments.select("user_id", "event_date", "status"), allowMissingColumns=True
    )
    return (
        filter_valid_dates(events.where("user_id IS NOT NULL"))
        .groupBy("user_id", "event_date")
        .agg(
            F.expr("count_if(is_ad) AS ad_events"),
            F.expr("count_if(event_type = 'click') AS clicks"),
            F.expr("count_if(event_type = 'conversion') AS conversions"),
            F.expr("count_if(status = 'success') AS successes"),
            F.expr("count_if(status = 'failed') AS failures"),
        )
    )


def build_user_snapshot(
    daily_signals: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build point-in-time features from events before ``cutoff``, for users with a prior ad event.

    The ``paid`` label indicates whether a successful payment followed within the horizon.
    """
    decayed_counts = [
        F.expr(f"log1p(sum(if(age > 0, {signal} * pow(0.5, age / {half_life}), 0)))")
        for signal in _SIGNALS
        for half_life in _HALF_LIFE_DAYS
    ]
    return (
        daily_signals.withColumn("age", F.datediff(F.lit(cutoff), "event_date"))
        .groupBy("user_id")
        .agg(
            F.expr("sum(if(age > 0, ad_events, 0)) AS history_events"),
            F.expr(
                f"any(successes > 0 AND age <= 0 AND age > -{horizon_days}) AS paid"
            ),
            F.array(*decayed_counts).alias("numbers"),
        )
        .where("history_events > 0")
        .withColumn("terms", F.array().cast("array<string>"))
    )


def fit(
    daily_signals: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> Classifier:
    """Train on labels from the last horizon before ``cutoff`` to avoid data leakage."""
    snapshot = build_user_snapshot(
        daily_signals, cutoff - timedelta(horizon_days), horizon_days
    )
    examples = snapshot.selectExpr("terms", "numbers", "paid AS label", "1 AS weight")
    return Classifier.fit(examples, len(_SIGNALS) * len(_HALF_LIFE_DAYS))


def predict(classifier: Classifier, users: DataFrame) -> DataFrame:
    """Add ``pay_probability`` to the output of :func:`build_user_snapshot`."""
    return classifier.predict(users, "pay_probability")
