"""Analyst and dashboard queries over the mart and the ad funnel."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.functions.columns import sum_columns
from funnelhouse.functions.dates import iso_week, week_start
from funnelhouse.functions.numbers import safe_ratio
from funnelhouse.operators.mart import (
    AD_MEASURES,
    KEY_COLUMNS,
    filter_date_range,
    drop_null_keys,
    funnel_measures,
    with_ratios,
)
from funnelhouse.operators.ranking import get_top_n
from funnelhouse.session import materialize


def _roas() -> Column:
    return F.try_divide("ad_revenue", "ad_cost")


def top_campaigns_by_roas(
    mart: DataFrame, start_date: date, end_date: date, limit: int = 10
) -> DataFrame:
    """Return the top campaigns by return on ad spend over a date range. Zero spend ranks last."""
    campaign_roas = (
        filter_date_range(drop_null_keys(mart), start_date, end_date)
        .groupBy("campaign_id")
        .agg(*sum_columns("ad_cost", "ad_revenue"))
        .withColumn("roas", _roas())
    )
    return get_top_n(campaign_roas, [F.desc_nulls_last("roas"), "campaign_id"], limit)


def loss_days(mart: DataFrame) -> DataFrame:
    """Return campaign days where cost exceeded revenue, with the funnel stage responsible."""
    return (
        drop_null_keys(mart)
        .where("ad_cost > ad_revenue")
        .selectExpr(
            *KEY_COLUMNS,
            "clicks",
            "conversions",
            "ad_cost",
            "ad_revenue",
            "ad_cost - ad_revenue AS loss",
            """CASE WHEN clicks = 0 THEN 'no_clicks'
                    WHEN conversions = 0 THEN 'no_conversions'
                    ELSE 'low_value' END AS cause""",
        )
    )


def campaign_totals(mart: DataFrame, min_days: int = 7) -> DataFrame:
    """Return lifetime metrics for each campaign with at least ``min_days`` days of data."""
    return (
        drop_null_keys(mart)
        .groupBy("campaign_id")
        .agg(
            F.expr("count(*) AS day_count"),
            F.expr("min(event_date) AS first_day"),
            F.expr("max(event_date) AS last_day"),
            *sum_columns(*AD_MEASURES, "pay_amount_success"),
            F.expr("avg(ctr) AS mean_ctr"),
            safe_ratio(F.sum("clicks"), F.sum("impressions")).alias("overall_ctr"),
            F.expr("max(ad_revenue) AS best_day_revenue"),
        )
        .where(F.col("day_count") >= min_days)
    )


def active_campaigns(mart: DataFrame) -> DataFrame:
    """Count the distinct campaigns with impressions, clicks, conversions and payments per week.

    Pre-aggregating to one row per campaign and week, with a weekday bitmask, replaces six
    distinct counts, for which Spark would expand every row six times.
    """
    stage_metrics = {
        "shown": "impressions",
        "clicked": "clicks",
        "converted": "conversions",
        "paid": "payments_success",
    }
    return (
        drop_null_keys(mart)
        .groupBy(week_start("event_date").alias("week_start"), "campaign_id")
        .agg(
            F.expr("bit_or(shiftleft(1, weekday(event_date))) AS weekdays"),
            *(
                F.expr(f"any({metric} > 0) AS {stage}")
                for stage, metric in stage_metrics.items()
            ),
        )
        .groupBy("week_start")
        .agg(
            F.expr("bigint(bit_count(bit_or(weekdays))) AS day_count"),
            F.expr("count(*) AS campaigns"),
            *(F.expr(f"count_if({stage}) AS {stage}") for stage in stage_metrics),
        )
    )


def failed_payments_page(mart: DataFrame, page: int, page_size: int = 100) -> DataFrame:
    """Return one page (1-based) of campaign days, sorted by failed payments descending."""
    sort_order = [
        F.desc("payments_failed"),
        F.desc("payments_total"),
        F.desc("event_date"),
        "campaign_id",
    ]
    campaign_days = drop_null_keys(mart).select(
        *KEY_COLUMNS, "payments_failed", "payments_total", "payment_success_rate"
    )
    return (
        get_top_n(campaign_days, sort_order, page * page_size)
        .where(F.col("place") > (page - 1) * page_size)
        .withColumn("place", F.col("place").cast("long"))
    )


def month_campaign_rollup(mart: DataFrame) -> DataFrame:
    """Roll up spend and revenue by month and campaign, with monthly subtotals and a grand total."""
    measures = ["clicks", "conversions", "ad_cost", "ad_revenue", "pay_amount_success"]
    grain_sql = (
        "CASE grouping_id() WHEN 0 THEN 'campaign' WHEN 1 THEN 'month' ELSE 'total' END"
    )
    return (
        mart.where("event_date IS NOT NULL")
        .withColumn("month_start", F.trunc("event_date", "month"))
        .rollup("month_start", "campaign_id")
        .agg(F.expr(f"{grain_sql} AS grain"), *sum_columns(*measures))
        .select("grain", "month_start", "campaign_id", *measures, _roas().alias("roas"))
    )


def campaign_turnover(mart: DataFrame) -> DataFrame:
    """Classify converting campaigns as gained, kept or lost for each week after the first."""
    weekly = materialize(
        drop_null_keys(mart)
        .groupBy(week_start("event_date").alias("week"), "campaign_id")
        .agg(F.expr("any(conversions > 0) AS converted"))
    )
    week = F.col("week_start")
    first_week, last_week = (
        weekly.select(agg_fn("week")).scalar() for agg_fn in (F.min, F.max)
    )
    movement_sql = "CASE WHEN count(*) = 2 THEN 'kept' WHEN any(own_week) THEN 'gained' ELSE 'lost' END"
    return (
        weekly.where("converted")
        .selectExpr(
            "campaign_id",
            "stack(2, week, true, date_add(week, 7), false) AS (week_start, own_week)",
        )
        .where((week > first_week) & (week <= last_week))
        .groupBy("week_start", "campaign_id")
        .agg(F.expr(f"{movement_sql} AS movement"))
    )


def campaign_standings(mart: DataFrame) -> DataFrame:
    """Return click rank, previous rank, click share and running cost and revenue per campaign day.

    Ranks are derived from a daily histogram of click counts to avoid sorting all of a day's
    campaigns in one task. A day with n clicks has at most about sqrt(2n) distinct counts.
    """
    campaign_days = materialize(
        drop_null_keys(mart).select(*KEY_COLUMNS, "clicks", "ad_cost", "ad_revenue")
    )
    day_window = Window.partitionBy("event_date")
    preceding_window = day_window.orderBy(F.desc("clicks")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        campaign_days.groupBy("event_date", "clicks")
        .count()
        .select(
            "event_date",
            "clicks",
            (F.coalesce(F.sum("count").over(preceding_window), F.lit(0)) + 1)
            .cast("int")
            .alias("click_rank"),
            safe_ratio(
                "clicks", F.sum(F.expr("clicks * count")).over(day_window)
            ).alias("click_share"),
        )
    )
    campaign_window = Window.partitionBy("campaign_id").orderBy("event_date")
    return campaign_days.join(ranks, ["event_date", "clicks"]).select(
        *KEY_COLUMNS,
        "clicks",
        "click_rank",
        F.lag("click_rank").over(campaign_window).alias("previous_rank"),
        "click_share",
        F.sum("ad_cost").over(campaign_window).alias("running_cost"),
        F.sum("ad_revenue").over(campaign_window).alias("running_revenue"),
    )


def standout_days(mart: DataFrame, factor: float = 2) -> DataFrame:
    """Return the days on which a campaign's clicks exceeded ``factor`` times its daily mean.

    Only campaigns with at least one successful payment are included.
    """
    campaign_window = Window.partitionBy("campaign_id")
    next_day_window = campaign_window.orderBy(F.unix_date("event_date")).rangeBetween(
        1, 1
    )
    return (
        drop_null_keys(mart)
        .withColumns(
            {
                "mean_clicks": F.avg("clicks").over(campaign_window),
                "most_paid": F.max("payments_success").over(campaign_window),
                "next_failed": F.max("payments_failed").over(next_day_window),
            }
        )
        .where(f"most_paid > 0 AND clicks > {factor} * mean_clicks")
        .selectExpr(
            *KEY_COLUMNS,
            "clicks",
            "mean_clicks",
            "(next_failed > 0) IS TRUE AS failed_next_day",
        )
    )


def weekly_unit_costs(mart: DataFrame) -> DataFrame:
    """Compute weekly CPM, CPC and CPA per normalized (trimmed and uppercased) campaign ID."""
    normalized_campaign = F.expr(
        "coalesce(nullif(upper(trim(campaign_id)), ''), '(none)') AS campaign"
    )
    return (
        mart.where("event_date IS NOT NULL")
        .select(
            iso_week("event_date").alias("iso_week"), normalized_campaign, *AD_MEASURES
        )
        .groupBy("iso_week", "campaign")
        .agg(*sum_columns(*AD_MEASURES))
        .selectExpr(
            "iso_week",
            "campaign",
            "ad_cost",
            "try_divide(1000 * ad_cost, impressions) AS cpm",
            "try_divide(ad_cost, clicks) AS cpc",
            "try_divide(ad_cost, conversions) AS cpa",
        )
    )


def segment_funnel_cube(ads: DataFrame) -> DataFrame:
    """Compute a cube of funnel metrics over campaign, device and country.

    Events are pre-aggregated to the finest grain, so the cube's eightfold expansion applies to
    aggregated rows rather than raw events. ``rolled_up`` is a bitmask of the dimensions a row is
    aggregated over, with campaign as the most significant bit.
    """
    dimensions = ["campaign_id", "device_os", "country"]
    cube = (
        ads.groupBy(dimensions)
        .agg(*funnel_measures())
        .cube(*dimensions)
        .agg(F.expr("int(grouping_id()) AS rolled_up"), *sum_columns(*AD_MEASURES))
    )
    return with_ratios(
        cube.select("rolled_up", *dimensions, *AD_MEASURES), "ctr", "cvr"
    )


def top_ads_per_campaign(ads: DataFrame, limit: int = 3) -> DataFrame:
    """Return each campaign's top ``limit`` ads by conversions, with their share of its spend.

    Campaign spend is a separate aggregation rather than a second window, which lets Spark apply
    the top-N limit within each task before the ranking shuffle.
    """
    ad_metrics = materialize(
        ads.where("campaign_id IS NOT NULL AND ad_id IS NOT NULL")
        .groupBy("campaign_id", "ad_id")
        .agg(*funnel_measures())
        .drop("ad_revenue")
    )
    campaign_spend = ad_metrics.groupBy("campaign_id").agg(
        F.expr("sum(ad_cost) AS campaign_cost")
    )
    sort_order = [F.desc("conversions"), F.desc("clicks"), "impressions", "ad_id"]
    top_ads = get_top_n(ad_metrics, sort_order, limit, per=["campaign_id"])
    return top_ads.join(campaign_spend, "campaign_id").selectExpr(
        *top_ads.columns, "try_divide(ad_cost, campaign_cost) AS cost_share"
    )
