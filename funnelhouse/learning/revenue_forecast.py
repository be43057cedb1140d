"""Forecast each campaign's daily ad revenue one week ahead."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.functions.columns import sum_columns, total
from funnelhouse.functions.numbers import finite_or_null, safe_ratio
from funnelhouse.learning.seasonality import with_weekday_index
from funnelhouse.operators.mart import KEY_COLUMNS, filter_valid_dates
from funnelhouse.operators.trends import WEEK_DAYS
from funnelhouse.session import materialize

TRAFFIC_HALF_LIFE_DAYS = 3

# Prior strength, in conversions, for shrinking campaign rates towards the global rates.
PRIOR_CONVERSIONS = 3

# Approximate amount, in conversions, by which median daily revenue falls below the mean.
MEDIAN_SHORTFALL = 0.3


def aggregate_daily_campaign_revenue(ads: DataFrame) -> DataFrame:
    """Aggregate events, conversions and revenue by day and campaign."""
    return (
        filter_valid_dates(ads.where("campaign_id IS NOT NULL"))
        .groupBy(KEY_COLUMNS)
        .agg(
            F.expr("count(*) AS events"),
            F.expr("count_if(event_type = 'conversion') AS conversions"),
            total("revenue").alias("revenue"),
        )
    )


def forecast_week(daily_revenue: DataFrame, as_of_date: date) -> DataFrame:
    """Return the median ``forecast`` for the seven days after ``as_of_date``, using data up to it.

    Revenue is too sparse to extrapolate directly, so it is modeled as the product of recent
    traffic, the weekday index, and the campaign's long-run conversions per event and revenue per
    conversion. Traffic data is dense and reflects campaign pauses quickly.
    """
    history = daily_revenue.where(F.col("event_date") <= as_of_date).withColumn(
        "revenue", F.greatest(finite_or_null("revenue"), F.lit(0.0))
    )
    measures = sum_columns("events", "conversions", "revenue")
    calendar = _build_weighted_calendar(
        history.groupBy("event_date").agg(*measures), as_of_date
    )
    global_rate, avg_conversion_value = calendar.select(
        safe_ratio(F.sum("conversions"), F.sum("events")),
        safe_ratio(F.sum("revenue"), F.sum("conversions")),
    ).first()
    prior_events = PRIOR_CONVERSIONS / global_rate if global_rate else 1.0
    smoothed_conversions = F.sum("conversions") + PRIOR_CONVERSIONS
    campaigns = (
        history.join(
            F.broadcast(calendar.select("event_date", "weight", "exposure")),
            "event_date",
        )
        .groupBy("campaign_id")
        .agg(
            safe_ratio(F.expr("sum(weight * events)"), F.max("exposure")).alias(
                "traffic"
            ),
            (smoothed_conversions / (F.sum("events") + prior_events)).alias("rate"),
            (
                (F.sum("revenue") + PRIOR_CONVERSIONS * avg_conversion_value)
                / smoothed_conversions
            ).alias("value"),
        )
    )
    weekdays = calendar.select(
        F.weekday("event_date").alias("weekday"), "weekday_index"
    ).distinct()
    forecast_dates = F.sequence(
        F.date_add(F.lit(as_of_date), 1), F.date_add(F.lit(as_of_date), WEEK_DAYS)
    )
    conversions = f"traffic * coalesce(weekday_index, 1) * rate - {MEDIAN_SHORTFALL}"
    return (
        campaigns.withColumn("event_date", F.explode(forecast_dates))
        .join(F.broadcast(weekdays), F.expr("weekday = weekday(event_date)"), "left")
        .selectExpr(
            "campaign_id",
            "event_date",
            f"value * greatest({conversions}, 0) AS forecast",
        )
    )


def _build_weighted_calendar(daily_totals: DataFrame, as_of_date: date) -> DataFrame:
    """Build a decay-weighted calendar, small enough to broadcast at one row per date with data.

    ``exposure`` is the weighted sum of weekday indexes from that date onwards. Dates without data
    are treated as ingestion gaps rather than campaign pauses, so they get no weight.
    """
    age_days = F.datediff(F.lit(as_of_date), "event_date")
    date_desc_window = Window.orderBy(F.desc("event_date"))
    return materialize(
        with_weekday_index(daily_totals, "events")
        .withColumn("weight", F.pow(0.5, age_days / TRAFFIC_HALF_LIFE_DAYS))
        .withColumn(
            "exposure", F.expr("sum(weight * weekday_index)").over(date_desc_window)
        )
    )


def backtest(ads: DataFrame, as_of_date: date) -> DataFrame:
    """Return the forecast with ``actual`` revenue and the seasonal naive baseline ``last_week``."""
    daily_revenue = materialize(aggregate_daily_campaign_revenue(ads))
    join_keys = ["campaign_id", "event_date"]
    actual = daily_revenue.selectExpr(*join_keys, "revenue AS actual")
    last_week = daily_revenue.selectExpr(
        "campaign_id",
        f"date_add(event_date, {WEEK_DAYS}) AS event_date",
        "revenue AS last_week",
    )
    is_holdout = F.col("event_date") > as_of_date
    return (
        forecast_week(daily_revenue, as_of_date)
        .join(actual.where(is_holdout), join_keys, "left")
        .join(last_week.where(is_holdout), join_keys, "left")
        .selectExpr(
            *join_keys,
            "coalesce(actual, 0) AS actual",
            "coalesce(last_week, 0) AS last_week",
            "forecast",
        )
    )
