"""Shared helpers for the predefined queries."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.operators.mart import filter_date_range, daily_campaign_kpi
from funnelhouse.session import create_scratch_dir, ensure_min_partitions
from funnelhouse.sources.inputs import read_events, read_table
from funnelhouse.sources.store import Store


def resolve_work_folder(spark: SparkSession, folder: str | None) -> str:
    return str(folder or create_scratch_dir(spark, "query"))


def open_store(spark: SparkSession, folder: str | None) -> Store:
    return Store(spark, resolve_work_folder(spark, folder)).create()


def build_mart_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart directly from the events, so column pruning applies to the source scans."""
    return daily_campaign_kpi(*read_events(spark, data_dir))


def read_events_for_days(
    report_days: DataFrame, data_dir: str, lookback_days: int = 0
) -> list[DataFrame]:
    """Read both event tables for the ``report_date`` range plus lookback, with filter pushdown."""
    min_date, max_date = report_days.selectExpr(
        "min(report_date)", "max(report_date)"
    ).first()
    date_range = (
        (min_date - timedelta(lookback_days), max_date)
        if min_date
        else (date.max, date.min)
    )
    return [
        filter_date_range(events, *date_range)
        for events in read_events(report_days.sparkSession, data_dir)
    ]


def read_insight_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "insight_responses"))


def read_ask_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "ask_log"))
