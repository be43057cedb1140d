"""ML models, each trained on the days before a cutoff and evaluated on the remaining days.

Each fit saves a new version to ``<folder>/model``; ``Classifier.load`` loads the latest one.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.learning import (
    anomalies,
    click_rate,
    payer_propensity,
    payment_failure,
    question_rejection,
    revenue_forecast,
    segments,
)
from funnelhouse.learning.logistic import Classifier
from funnelhouse.operators.mart import filter_valid_dates
from funnelhouse.operators.sql_audit import audit_sql
from funnelhouse.plans.common import (
    build_mart_from_events,
    read_ask_log,
    resolve_work_folder,
)
from funnelhouse.session import materialize
from funnelhouse.sources.inputs import read_ads, read_events, read_payments

CUTOFF = date(2026, 2, 16)


def _split_at_cutoff(
    df: DataFrame, time: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows before ``cutoff`` and the rows on or after it."""
    is_before_cutoff = F.col(time) < F.lit(cutoff).cast(df.schema[time].dataType)
    return df.where(is_before_cutoff), df.where(~is_before_cutoff)


def _save_classifier(
    spark: SparkSession, classifier: Classifier, folder: str | None
) -> Classifier:
    classifier.save(f"{resolve_work_folder(spark, folder)}/model")
    return classifier


def click_rate_model(
    spark: SparkSession, data_dir: str, folder: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the click rate per campaign, device and country, alongside the test-set counts."""
    ads = filter_valid_dates(read_ads(spark, data_dir)).withColumn(
        "is_earlier", F.col("event_date") < cutoff
    )
    click_counts = materialize(click_rate.aggregate_clicks(ads, "is_earlier"))
    classifier = _save_classifier(
        spark, click_rate.fit(click_counts.where("is_earlier")), folder
    )
    return click_rate.predict(
        classifier, click_counts.where("NOT is_earlier").drop("is_earlier")
    )


def payment_failure_model(
    spark: SparkSession, data_dir: str, folder: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the failure probability of each test-set payment attempt, alongside its outcome."""
    attempts = materialize(
        payment_failure.build_payment_attempts(read_payments(spark, data_dir))
    )
    train_df, test_df = _split_at_cutoff(attempts, "event_ts", cutoff)
    scored = payment_failure.predict(
        _save_classifier(spark, payment_failure.fit(train_df), folder), test_df
    )
    return scored.select("order_id", "event_ts", "failed", "fail_probability")


def payer_propensity_model(
    spark: SparkSession, data_dir: str, folder: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each known user's probability of paying within two weeks, alongside the outcome."""
    daily_signals = materialize(
        payer_propensity.aggregate_daily_user_signals(*read_events(spark, data_dir))
    )
    classifier = _save_classifier(
        spark, payer_propensity.fit(daily_signals, cutoff), folder
    )
    return payer_propensity.predict(
        classifier, payer_propensity.build_user_snapshot(daily_signals, cutoff)
    )


def question_rejection_model(
    spark: SparkSession, data_dir: str, folder: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the SQL rejection probability of each test-set question, alongside its outcome."""
    audited = audit_sql(read_ask_log(spark, data_dir))
    requests = audited.select("request_id", "asked_at", "question", "model", "accepted")
    train_df, test_df = _split_at_cutoff(materialize(requests), "asked_at", cutoff)
    classifier = _save_classifier(spark, question_rejection.fit(train_df), folder)
    scored = question_rejection.predict(classifier, test_df)
    return scored.selectExpr(
        "request_id", "NOT accepted AS rejected", "reject_probability"
    )


def campaign_revenue_forecast(
    spark: SparkSession, data_dir: str, last_day: date = date(2026, 2, 22)
) -> DataFrame:
    """Forecast each campaign's revenue for the week after ``last_day``, alongside the actuals."""
    return revenue_forecast.backtest(read_ads(spark, data_dir), last_day)


def campaign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group campaigns into five segments by size, click rate, conversion rate and CPC."""
    return segments.segment_campaigns(read_ads(spark, data_dir))


def kpi_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most anomalous campaigns per day, each with its most anomalous signal."""
    return anomalies.get_top_anomalies(build_mart_from_events(spark, data_dir))
