"""Streaming jobs, each run until all available input has been processed.

When rerun with the same ``folder``, a job resumes and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.functions.columns import total
from funnelhouse.plans.common import resolve_work_folder
from funnelhouse.schemas import FEEDS
from funnelhouse.sources.inputs import read_table
from funnelhouse.sources.streams import stream_in_batches, stream_table
from funnelhouse.streaming import aggregates, entities, ingest


def stream_landing_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Route landing lines to the feed tables or quarantine, and return totals per file."""
    landing_files = read_table(spark, data_dir, "landing_files")
    job = ingest.LandingIngest(spark, resolve_work_folder(spark, folder), landing_files)
    return job.catch_up(stream_table(spark, data_dir, "landing_lines"))


def stream_daily_campaign_kpi(
    spark: SparkSession, data_dir: str, folder: str | None = None, min_batches: int = 3
) -> DataFrame:
    """Stream both event tables in micro-batches into a stored mart, and return that mart."""
    job = aggregates.StreamingMart(spark, resolve_work_folder(spark, folder))
    streams = [
        stream_in_batches(spark, data_dir, feed.name, min_batches, job.root)
        for feed in FEEDS
    ]
    return job.catch_up(*streams)


def stream_hourly_funnel(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate hourly funnel metrics and spend per campaign."""
    job = aggregates.HourlyFunnel(spark, resolve_work_folder(spark, folder))
    return job.catch_up(stream_table(spark, data_dir, "ad_events"))


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return payment failure alerts per campaign and one-hour window."""
    job = aggregates.FailureAlerts(spark, resolve_work_folder(spark, folder))
    return job.catch_up(stream_table(spark, data_dir, "payment_events"))


def stream_dedup_ad_events(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store ad events with redeliveries deduplicated, and return totals per day and event type."""
    job = ingest.AdEventDeduplication(spark, resolve_work_folder(spark, folder))
    return (
        job.catch_up(stream_table(spark, data_dir, "ad_events"))
        .groupBy("event_date", "event_type")
        .agg(
            F.expr("count(*) AS row_count"),
            total("cost").alias("ad_cost"),
            total("revenue").alias("ad_revenue"),
        )
    )


def stream_click_conversion_match(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Match each conversion to the click that led to it."""
    job = entities.ClickConversionMatch(spark, resolve_work_folder(spark, folder))
    return job.catch_up(stream_table(spark, data_dir, "ad_events"))


def stream_order_status(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the current status of every order."""
    job = entities.OrderStatus(spark, resolve_work_folder(spark, folder))
    return job.catch_up(stream_table(spark, data_dir, "payment_events"))


def stream_user_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity gap."""
    job = entities.UserSessions(spark, resolve_work_folder(spark, folder))
    return job.catch_up(stream_table(spark, data_dir, "ad_events"))


def stream_sql_audit(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count SQL audit outcomes per day and model."""
    job = aggregates.StreamingSqlAudit(spark, resolve_work_folder(spark, folder))
    return job.catch_up(stream_table(spark, data_dir, "ask_log"))
