"""Trend, alert and dashboard queries over the mart."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.operators import dashboards, mart, mix_adjustment, trends
from funnelhouse.plans.common import build_mart_from_events
from funnelhouse.sources.inputs import read_ads, read_events, read_payments


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the top-level KPIs by day."""
    return trends.daily_totals(build_mart_from_events(spark, data_dir))


def kpi_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare six daily metrics with their previous-day values and trailing-week means."""
    metric_columns = [
        prefix + name
        for prefix in ("", "prev_", "week_")
        for name in trends.COMPARED_METRICS
    ]
    comparison = trends.kpi_comparison(build_mart_from_events(spark, data_dir))
    return comparison.select("event_date", *metric_columns, "week_days", "week_range")


def kpi_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six percentage changes cited in each daily summary."""
    comparison = trends.kpi_comparison(build_mart_from_events(spark, data_dir))
    return trends.with_changes(comparison).select("event_date", *trends.CHANGES)


def campaign_kpi_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's daily metrics with its previous-day and trailing-week baselines."""
    return trends.campaign_baselines(build_mart_from_events(spark, data_dir))


def revenue_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sharp drops in a campaign's revenue per conversion relative to its trailing week."""
    return trends.revenue_drop_alerts(
        mart.aggregate_ad_funnel(read_ads(spark, data_dir))
    )


def payment_failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes in a campaign's payment failure rate relative to its trailing week."""
    return trends.failure_spikes(
        mart.aggregate_payment_outcomes(read_payments(spark, data_dir))
    )


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top three campaigns by absolute day-over-day revenue change."""
    return trends.revenue_movers(build_mart_from_events(spark, data_dir))


def top_campaigns_by_roas(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2026, 2, 15),
    last: date = date(2026, 2, 19),
    count: int = 10,
) -> DataFrame:
    """Return the top campaigns by return on ad spend (ROAS) over a date range."""
    # A filter cannot be pushed down through the mart's outer join, so filter the events first.
    events = [
        mart.filter_date_range(df, first, last) for df in read_events(spark, data_dir)
    ]
    return dashboards.top_campaigns_by_roas(
        mart.daily_campaign_kpi(*events), first, last, count
    )


def adhoc_loss_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when a campaign's cost exceeded its revenue. Payments do not affect this."""
    return dashboards.loss_days(mart.aggregate_ad_funnel(read_ads(spark, data_dir)))


def adhoc_campaign_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime totals for every campaign with at least a week of data."""
    return dashboards.campaign_totals(build_mart_from_events(spark, data_dir))


def adhoc_active_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report campaigns with impressions, clicks, conversions and payments per week."""
    return dashboards.active_campaigns(build_mart_from_events(spark, data_dir))


def adhoc_failed_payments_page(
    spark: SparkSession, data_dir: str, page: int = 2
) -> DataFrame:
    """Return a page of 100 campaign-day rows, ordered by failed payments."""
    return dashboards.failed_payments_page(
        build_mart_from_events(spark, data_dir), page
    )


def adhoc_month_campaign_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend and revenue by month and campaign, with subtotals."""
    return dashboards.month_campaign_rollup(build_mart_from_events(spark, data_dir))


def adhoc_campaign_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, retained and churned converting campaigns per week."""
    return dashboards.campaign_turnover(build_mart_from_events(spark, data_dir))


def adhoc_campaign_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank campaigns by clicks each day, with cumulative spend and revenue."""
    return dashboards.campaign_standings(build_mart_from_events(spark, data_dir))


def adhoc_standout_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a campaign with payments had more than twice its usual clicks."""
    return dashboards.standout_days(build_mart_from_events(spark, data_dir))


def adhoc_weekly_unit_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cost per thousand impressions (CPM), click (CPC) and conversion (CPA)."""
    return dashboards.weekly_unit_costs(build_mart_from_events(spark, data_dir))


def segment_funnel_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel metrics for every combination of campaign, device and country."""
    return dashboards.segment_funnel_cube(read_ads(spark, data_dir))


def top_ads_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's three best-converting ads."""
    return dashboards.top_ads_per_campaign(read_ads(spark, data_dir))


def mix_adjusted_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click-through rates adjusted for differences in device and country mix."""
    return mix_adjustment.mix_adjusted_ctr(read_ads(spark, data_dir))
