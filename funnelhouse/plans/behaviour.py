"""User behaviour queries: payments, attribution, journeys, audiences, sketches and click fraud."""

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.operators import (
    attribution,
    audiences,
    click_fraud,
    journeys,
    payments,
    sketches,
)
from funnelhouse.plans.common import open_store
from funnelhouse.sources.inputs import read_ads, read_events, read_payments


def payment_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failed payments by day, reason and currency."""
    return payments.failure_reasons(read_payments(spark, data_dir))


def payment_retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recovery rate and time to recovery for orders with failed payments."""
    return payments.retry_recovery(read_payments(spark, data_dir))


def conversion_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched conversions and payments per campaign."""
    return payments.conversion_payment_match(*read_events(spark, data_dir))


def last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute successful payments to the campaign that the user last clicked."""
    return attribution.last_click_attribution(*read_events(spark, data_dir))


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions and revenue equally to the touchpoints in a one-week lookback."""
    return attribution.multi_touch_attribution(read_ads(spark, data_dir))


def ordered_user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per campaign with an impression, then a click, then a conversion."""
    return attribution.ordered_user_funnel(read_ads(spark, data_dir))


def journey_conversion_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a click on each campaign eventually leads to a conversion."""
    return journeys.compute_conversion_probability(read_ads(spark, data_dir))


def removal_effect_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of conversions lost by removing each of the top ten campaigns by volume."""
    return journeys.compute_removal_effects(read_ads(spark, data_dir))


def reach_and_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's reach and click activity by impression frequency."""
    return audiences.reach_and_frequency(read_ads(spark, data_dir))


def campaign_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of campaigns that pay for clicks from the same users."""
    return audiences.audience_overlap(read_ads(spark, data_dir))


def weekly_cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention, paying users and amounts paid for each weekly cohort of new users."""
    return audiences.weekly_cohort_value(*read_events(spark, data_dir))


def click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect users who click one ad many times within a minute, and report the cost."""
    return click_fraud.detect_click_bursts(read_ads(spark, data_dir))


def click_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into click fraud rings by the ads that they click suspiciously often."""
    return click_fraud.detect_click_rings(read_ads(spark, data_dir))


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per campaign and day."""
    return sketches.daily_reach(sketches.reach_summaries(read_ads(spark, data_dir)))


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store daily sketches per campaign, then estimate weekly and cumulative reach from them."""
    sketch_table = open_store(spark, folder).reach_summaries
    sketch_table.replace_days(sketches.reach_summaries(read_ads(spark, data_dir)))
    return sketches.rolling_reach(sketch_table.read())


def approx_money_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of click cost, conversion value and payment amount per campaign."""
    return sketches.money_percentiles(*read_events(spark, data_dir))


def approx_heavy_clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users and ads with a disproportionate share of all clicks."""
    return sketches.click_heavy_hitters(read_ads(spark, data_dir))


def approx_reach_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate union and intersection reach for each pair of the twenty largest campaigns."""
    return sketches.reach_overlap(read_ads(spark, data_dir))
