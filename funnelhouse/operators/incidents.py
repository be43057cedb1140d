"""Inject synthetic incidents into real events to test the alerts that should detect them.

Alerts use the preceding week as their baseline, so an incident must not modify that week.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.columns import total
from funnelhouse.functions.draws import RandomColumnGenerator
from funnelhouse.operators import mart, trends
from funnelhouse.operators.payments import KNOWN_REASONS

INCIDENT_CAMPAIGN = "C007"
# Standard incident: the fraction of conversion revenue remaining, and the payment failure rate.
REVENUE_LEFT, FAIL_RATE = 0.15, 0.25


def inject_revenue_drop(
    ads: DataFrame,
    days: Collection[date],
    campaign_id: str = INCIDENT_CAMPAIGN,
    factor: float = REVENUE_LEFT,
) -> DataFrame:
    """Scale down the revenue of one campaign's conversions on ``days``."""
    is_affected = _in_incident(days, campaign_id) & (
        F.col("event_type") == "conversion"
    )
    return ads.withColumn(
        "revenue", F.col("revenue") * F.when(is_affected, factor).otherwise(1.0)
    )


def inject_failure_spike(
    payments: DataFrame,
    days: Collection[date],
    campaign_id: str = INCIDENT_CAMPAIGN,
    share: float = 0.2,
) -> DataFrame:
    """Mark a ``share`` of one campaign's successful payments on ``days`` as failed.

    The default raises a typical 6% failure rate to about 25%. Sampling is deterministic, so the
    same payments fail in every run.
    """
    rng = RandomColumnGenerator("order_id", "event_ts", "user_id")
    is_eligible = _in_incident(days, campaign_id) & (F.col("status") == "success")
    is_affected = is_eligible & (rng.uniform("outcome") < share)
    failure_values = {
        "status": F.lit("failed"),
        "fail_reason": rng.choice("reason", dict.fromkeys(KNOWN_REASONS, 1.0)),
    }
    return payments.withColumns(
        {
            name: F.when(is_affected, value).otherwise(F.col(name))
            for name, value in failure_values.items()
        }
    )


def alert_blind_spots(ads: DataFrame, payments: DataFrame) -> DataFrame:
    """Count the days the standard incident would be detected, per alert ``kind`` and campaign.

    Each day is tested independently against its actual preceding week, so one scan covers them all.
    """
    scaled_revenue = F.expr(
        f"revenue * if(event_type = 'conversion', {REVENUE_LEFT}, 1)"
    )
    funnel = mart.aggregate_by_campaign_day(
        ads, *mart.funnel_measures(), total(scaled_revenue).alias("left_over")
    )
    revenue_alerts = trends.revenue_drop_alerts(funnel, keep=["left_over"]).withColumns(
        {"kind": F.lit("revenue_drop"), "noticed": trends.is_revenue_drop("left_over")}
    )
    failed_count_sql = f"greatest(payments_failed, ceil(payments_total * {FAIL_RATE}))"
    failure_alerts = trends.failure_spikes(
        mart.aggregate_payment_outcomes(payments)
    ).withColumns(
        {
            "kind": F.lit("failure_spike"),
            "noticed": trends.is_failure_spike(failed_count_sql),
        }
    )
    return (
        revenue_alerts.unionByName(failure_alerts, allowMissingColumns=True)
        .groupBy("kind", "campaign_id")
        .agg(
            F.expr("count(*) AS days_tested"),
            F.expr("count_if(alert) AS days_alerting"),
            F.expr("count_if(NOT alert AND noticed) AS days_caught"),
            F.expr("count_if(NOT alert AND NOT noticed) AS days_missed"),
        )
        .withColumn(
            "catch_rate", F.expr("try_divide(days_caught, days_caught + days_missed)")
        )
    )


def _in_incident(days: Collection[date], campaign_id: str) -> Column:
    is_incident_day = F.col("event_date").isin([day.isoformat() for day in days])
    return is_incident_day & (F.col("campaign_id") == campaign_id)
