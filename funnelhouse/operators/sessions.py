"""Sessionize each user's ad events by inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.functions.columns import sum_columns, total
from funnelhouse.functions.dates import duration_to_micros

SESSION_GAP = timedelta(minutes=30)


def build_partial_sessions(ads: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Pre-aggregate each user's events into tumbling windows of length ``gap``.

    A window never spans two sessions. With the default gap, this yields at most 48 rows per user
    per day, regardless of event volume.
    """
    return (
        ads.where("user_id IS NOT NULL AND event_ts IS NOT NULL")
        .groupBy(
            "user_id", F.window("event_ts", f"{duration_to_micros(gap)} microseconds")
        )
        .agg(
            F.expr("min(event_ts) AS session_start"),
            F.expr("max(event_ts) AS session_end"),
            F.expr("count(*) AS event_count"),
            F.expr("count_if(event_type = 'click') AS clicks"),
            F.expr("count_if(event_type = 'conversion') AS conversions"),
            total("cost").alias("ad_cost"),
        )
        .drop("window")
    )


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge a user's partial or complete sessions that overlap or are at most ``gap`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_pause", F.col("session_start") > max_previous_end + gap
        )
        .withColumn("session", F.count_if("after_pause").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.expr("min(session_start) AS session_start"),
            F.expr("max(session_end) AS session_end"),
            *sum_columns("event_count", "clicks", "conversions", "ad_cost"),
        )
        .drop("session")
    )
