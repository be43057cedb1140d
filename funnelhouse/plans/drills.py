"""Inject synthetic incidents and check whether the alerts would detect them."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.operators import incidents
from funnelhouse.sources.inputs import read_ads, read_events, read_payments

INCIDENT_DAYS = (date(2026, 2, 25),)
# The alert requires three failures and three times the baseline rate, even for a small campaign.
OUTAGE_SHARE = 0.75


def inject_revenue_drop(
    spark: SparkSession, data_dir: str, days: Collection[date] = INCIDENT_DAYS
) -> DataFrame:
    """Return the ad events with a sharp revenue drop injected for one campaign on ``days``."""
    return incidents.inject_revenue_drop(read_ads(spark, data_dir), days)


def inject_failure_spike(
    spark: SparkSession, data_dir: str, days: Collection[date] = INCIDENT_DAYS
) -> DataFrame:
    """Return the payment events with most of one campaign's payments marked failed on ``days``."""
    return incidents.inject_failure_spike(
        read_payments(spark, data_dir), days, share=OUTAGE_SHARE
    )


def alert_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per campaign, the days when the standard incident would be detected or missed."""
    return incidents.alert_blind_spots(*read_events(spark, data_dir))
