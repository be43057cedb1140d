"""Daily volume and distribution drift relative to the preceding week.

A day that is truncated at noon or missing a country still has rows, so the quality score alone
does not catch it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.operators.mart import filter_valid_dates
from funnelhouse.operators.trends import WEEK_DAYS
from funnelhouse.schemas import ADS, PAYMENTS, Feed
from funnelhouse.session import materialize

MONITORED_FIELDS = {
    ADS.name: ("event_type", "campaign_id", "ad_id", "device_os", "country", "hour"),
    PAYMENTS.name: ("campaign_id", "currency", "status", "fail_reason", "hour"),
}


def feed_drift(days: DataFrame, events: DataFrame, feed: Feed) -> DataFrame:
    """Measure drift per ``report_date`` and ``field`` against the pooled previous seven days.

    ``drift`` is the total variation distance between the two distributions, treating null as a
    value. It is null if either side has no rows, as are the counts of new and lost values.
    """
    fields = MONITORED_FIELDS[feed.name]
    value_counts = _explode_daily_value_counts(events, fields)
    count_aggs = [
        F.expr("sum(if(days_later = 0, count, 0)) AS on_day"),
        F.expr("sum(if(days_later > 0, count, 0)) AS before"),
    ]
    totals = F.broadcast(
        value_counts.where("field = 'hour'")
        .groupBy("report_date")
        .agg(*count_aggs, F.expr("size(collect_set(nullif(days_later, 0)))"))
        .toDF("report_date", "row_count", "base_count", "base_days")
    )
    drift_metrics = (
        value_counts.groupBy("report_date", "field", "value")
        .agg(*count_aggs)
        .join(totals.where("row_count > 0 AND base_count > 0"), "report_date")
        .groupBy("report_date", "field")
        .agg(
            F.expr("sum(abs(on_day / row_count - before / base_count)) / 2 AS drift"),
            F.expr("count_if(before = 0) AS new_values"),
            F.expr("count_if(on_day = 0) AS lost_values"),
        )
    )
    return (
        days.select("report_date", F.explode(F.lit(list(fields))).alias("field"))
        .join(totals, "report_date", "left")
        .selectExpr(
            "report_date",
            "field",
            "coalesce(row_count, 0) AS row_count",
            "try_divide(row_count * base_days, base_count) AS volume_ratio",
        )
        .join(drift_metrics, ["report_date", "field"], "left")
    )


def _explode_daily_value_counts(
    events: DataFrame, fields: tuple[str, ...]
) -> DataFrame:
    """Count each field's values per day, and emit each count for that day and the next seven."""
    stack_args = ", ".join(f"'{name}', string({name})" for name in fields)
    daily_counts = (
        events.withColumn("hour", F.hour("event_ts"))
        .selectExpr(
            "event_date", f"stack({len(fields)}, {stack_args}) AS (field, value)"
        )
        .groupBy("event_date", "field", "value")
        .count()
    )
    return (
        filter_valid_dates(materialize(daily_counts))
        .selectExpr("*", f"explode(sequence(0, {WEEK_DAYS})) AS days_later")
        .withColumn("report_date", F.date_add("event_date", "days_later"))
    )
