"""Plans for ingestion, the stored mart, data quality and the daily batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.functions.dates import format_iso_date
from funnelhouse.jobs import daily_batch, loading, mart_refresh, quality_checks
from funnelhouse.operators import deliveries, drift, mart, profiling
from funnelhouse.operators.insights import build_insight_replay_model
from funnelhouse.operators.trends import WEEK_DAYS
from funnelhouse.plans.common import (
    read_events_for_days,
    build_mart_from_events,
    open_store,
    resolve_work_folder,
)
from funnelhouse.schemas import ADS, FEEDS, PAYMENTS
from funnelhouse.sources.csv_export import read_daily_csv
from funnelhouse.sources.inputs import read_events, read_landing, read_table
from funnelhouse.sources.landing import LandingData
from funnelhouse.sources.tables import is_in_days


def _read_runs_and_landing(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, LandingData]:
    return read_table(spark, data_dir, "load_runs"), read_landing(spark, data_dir)


def read_ad_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered ad lines into typed events, with an error reason for malformed lines."""
    return deliveries.read_feed(read_landing(spark, data_dir), ADS)


def read_payment_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered payment lines into typed events, with an error reason for malformed lines."""
    return deliveries.read_feed(read_landing(spark, data_dir), PAYMENTS)


def validate_load_runs(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Check that both files of each requested load are present, parseable and correctly dated."""
    loads = deliveries.RequestedLoads(
        *_read_runs_and_landing(spark, data_dir), keep_events=False
    )
    validated_runs = loading.validate_runs(open_store(spark, folder), loads)
    return validated_runs.drop("requested_at", "with_insight")


def load_daily_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply the requested loads to the raw history and return the stored totals per date."""
    store = open_store(spark, folder)
    loading.import_history(store, *read_events(spark, data_dir))
    loading.load_runs(store, *_read_runs_and_landing(spark, data_dir))
    totals = profiling.summarize_feeds(profiling.load_totals, *store.events())
    join_condition = F.col("event_date") == format_iso_date("run_date")
    return totals.join(loading.get_source_runs(store), join_condition, "left").drop(
        "run_date"
    )


def daily_campaign_kpi(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rebuild and store the mart: funnel, spend, revenue and payments per day and campaign."""
    store = open_store(spark, folder)
    store.mart.replace_all(build_mart_from_events(spark, data_dir))
    return store.mart.read()


def refresh_reloaded_days(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply the requested loads and return the mart, recomputing only the reloaded dates."""
    store = open_store(spark, folder)
    loading.import_history(store, *read_events(spark, data_dir))
    if not store.mart.is_complete():
        mart_refresh.rebuild_mart(store)
    loading.load_runs(store, *_read_runs_and_landing(spark, data_dir))
    refreshed_days = mart_refresh.refresh_mart(store)
    return store.mart.read().withColumn(
        "refreshed", is_in_days(store.mart.day, refreshed_days)
    )


def mart_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the requested loads and return the mart rows they would add, remove or change."""
    loads = deliveries.RequestedLoads(*_read_runs_and_landing(spark, data_dir))
    accepted_runs = deliveries.get_latest_accepted_runs(loads.judge())
    is_reloaded = F.col("event_date").isin([day.isoformat() for day in accepted_runs])
    stored = [events.where(is_reloaded) for events in read_events(spark, data_dir)]
    delivered = [loads.events(feed, accepted_runs.values()) for feed in FEEDS]
    return mart.find_restatements(
        mart.daily_campaign_kpi(*stored), mart.daily_campaign_kpi(*delivered)
    )


def daily_quality_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score data quality for each report date, including empty ones, and write the reports."""
    report_days = read_table(spark, data_dir, "report_days")
    store = open_store(spark, folder)
    return quality_checks.report_quality(
        store, report_days, *read_events_for_days(report_days, data_dir)
    )


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each report date's volume and value distribution with the preceding week."""
    report_days = read_table(spark, data_dir, "report_days")
    events = read_events_for_days(report_days, data_dir, WEEK_DAYS)
    report = profiling.summarize_feeds(partial(drift.feed_drift, report_days), *events)
    return report.selectExpr("report_date", "* EXCEPT (report_date)")


def daily_batch_run(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the full batch for the requested dates, replaying the recorded insight responses."""
    store = open_store(spark, folder)
    loading.import_history(store, *read_events(spark, data_dir))
    model = build_insight_replay_model(read_table(spark, data_dir, "insight_responses"))
    return daily_batch.run_daily_batch(
        *_read_runs_and_landing(spark, data_dir), store.root, model
    )


def export_daily_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export both feeds as daily CSV files, then read them back to compute control totals."""
    folder = resolve_work_folder(spark, folder)
    daily_batch.export_events(*read_events(spark, data_dir), folder)
    exported = [read_daily_csv(spark, folder, feed) for feed in FEEDS]
    return profiling.summarize_feeds(profiling.export_totals, *exported)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: nulls, distinct values, empty strings and maximum string length."""
    return profiling.summarize_feeds(
        profiling.column_profile, *read_events(spark, data_dir)
    )


def raw_rule_checks(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine raw rows that fail a validation rule, and count them per day and rule."""
    store = open_store(spark, folder)
    return quality_checks.quarantine_invalid_rows(store, *read_events(spark, data_dir))


def repeated_row_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much exact duplicates inflate each day's counts and monetary totals."""
    return profiling.summarize_feeds(
        profiling.repeat_impact, *read_events(spark, data_dir)
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag in days from event time to booking date, to size the reload window."""
    return profiling.summarize_feeds(
        profiling.arrival_lags, *read_events(spark, data_dir)
    )
