"""Attribute conversions and payments to preceding ad events.

These functions use running aggregates over each user's timeline instead of a self-join, which
would be quadratic in the event count of a high-volume user.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.functions.columns import sum_columns, total
from funnelhouse.functions.dates import (
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
    duration_to_micros,
)
from funnelhouse.functions.numbers import finite_or_null
from funnelhouse.operators.timeline import (
    SLICE_COLUMN,
    running_max,
    running_min,
    running,
    slice_hot_keys,
    running_sum,
)
from funnelhouse.session import materialize

LOOKBACK = timedelta(hours=168)
CLICK_TO_CONVERSION = timedelta(hours=24)


def last_click_attribution(
    ads: DataFrame, payments: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Aggregate successful payments by the campaign the user last clicked within ``lookback``.

    The campaign is null if there is no such click. Timestamp ties go to the smallest campaign id.
    ``same_tag`` counts payments whose own campaign matches the attributed one.
    """
    event_time = epoch_micros().alias("at")
    clicks = (
        ads.where("event_type = 'click'")
        .dropna(subset=["user_id", "campaign_id", "event_ts"])
        .select("user_id", event_time, F.expr("campaign_id AS clicked"))
    )
    successful_payments = payments.where("status = 'success'").select(
        "user_id",
        event_time,
        F.expr("campaign_id AS tag"),
        "amount",
        F.expr("1 AS payments"),
    )
    timeline = (
        slice_hot_keys(
            clicks.unionByName(successful_payments, allowMissingColumns=True),
            ["user_id"],
        )
        .groupBy("user_id", SLICE_COLUMN, "at", "tag", "clicked")
        .agg(*sum_columns("payments", "amount"))
    )
    click_sort_key = F.expr("if(clicked IS NOT NULL, struct(-at, clicked, at), NULL)")
    campaign_sql = f"if(at - last_click.at <= {duration_to_micros(lookback)}, last_click.clicked, NULL)"
    return (
        running(timeline, ["user_id"], {"last_click": running_min(click_sort_key)})
        .where("payments > 0")
        .withColumn("campaign_id", F.expr(campaign_sql))
        .groupBy("campaign_id")
        .agg(
            *sum_columns("payments"),
            total("amount").alias("amount"),
            F.expr("sum(if(tag = campaign_id, payments, 0)) AS same_tag"),
        )
    )


def click_before_conversion(
    ads: DataFrame, lookback: timedelta = CLICK_TO_CONVERSION
) -> DataFrame:
    """Match each distinct conversion to the user's latest click on that ad within ``lookback``.

    Conversions without such a click are kept, with null ``click_ts`` and ``delay_seconds``.
    """
    keys = ["user_id", "ad_id"]
    events = (
        ads.where("event_type IN ('click', 'conversion')")
        .dropna(subset=[*keys, "event_ts"])
        .select(
            *keys,
            epoch_micros().alias("at"),
            F.expr("event_type = 'click' AS is_click"),
        )
    )
    timeline = slice_hot_keys(events, keys).distinct()
    return (
        running(
            timeline,
            keys,
            {"last_click": running_max(F.expr("if(is_click, at, NULL)"))},
        )
        .where("NOT is_click")
        .withColumn(
            "click",
            F.expr(
                f"if(at - last_click <= {duration_to_micros(lookback)}, last_click, NULL)"
            ),
        )
        .select(
            *keys,
            from_epoch_micros("at").alias("conversion_ts"),
            from_epoch_micros("click").alias("click_ts"),
            F.expr(f"(at - click) div {MICROS_PER_SECOND} AS delay_seconds"),
        )
    )


def multi_touch_attribution(
    ads: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Split each conversion and its revenue equally among the user's recent impressions and clicks.

    Uses a two-pass sweep line over the boundaries of each conversion's lookback window. The first
    pass counts the touches in each window. The second adds the conversion's per-touch share at the
    window start and subtracts it at the end, so the running sum at a touch is its total credit.
    Conversions without a touch are attributed to a null campaign.
    """
    timeline = materialize(_build_touch_timeline(ads, duration_to_micros(lookback)))
    conversion_window = Window.partitionBy("user_id", "converted_at")
    boundaries = timeline.where("edge <> 0").withColumn(
        "sharers", F.expr("sum(-edge * touches_so_far)").over(conversion_window)
    )
    unattributed = boundaries.where("edge = 1 AND sharers = 0").select(
        "campaign_id", F.expr("double(events) AS conversions"), "revenue"
    )
    sweep_events = timeline.where("edge = 0").unionByName(
        boundaries.where("sharers > 0"), allowMissingColumns=True
    )
    # Use decimals so additions and subtractions cancel exactly. Shares that overflow the decimal
    # type are summed separately and, like infinity and NaN, apply only while their window is open.
    share = finite_or_null("revenue") / F.expr("edge * sharers")
    decimal_share = share.try_cast("decimal(32, 12)")
    is_overflow = share.isNotNull() & decimal_share.isNull()
    credit_aggs = {
        "conversions_each": running_sum(F.expr("edge * events / sharers")),
        "revenue_each": running_sum(decimal_share),
        "vast_each": running_sum(F.when(is_overflow, share)),
        "open_vast": running_sum(F.when(is_overflow, F.col("edge"))),
        "open_above": running_sum(F.expr("if(revenue >= double('inf'), edge, 0)")),
        "open_below": running_sum(F.expr("if(-revenue >= double('inf'), edge, 0)")),
    }
    attributed = (
        running(sweep_events, ["user_id"], credit_aggs, ties=["is_touch"])
        .where("is_touch")
        .selectExpr(
            "campaign_id",
            "events * conversions_each AS conversions",
            """events * (double(revenue_each) + if(open_vast > 0, vast_each, 0))
               + if(open_above > 0, double('inf'), 0)
               - if(open_below > 0, double('inf'), 0) AS revenue""",
        )
    )
    return (
        attributed.unionByName(unattributed)
        .groupBy("campaign_id")
        .agg(
            total("conversions").alias("credited_conversions"),
            total("revenue").alias("credited_revenue"),
        )
    )


def _build_touch_timeline(ads: DataFrame, lookback_micros: int) -> DataFrame:
    """Return lookback window boundaries and the touches inside them, with ``touches_so_far``.

    ``edge`` is 1 at a window start, -1 at a window end and 0 for a touch.
    """
    is_touch = """event_type IN ('impression', 'click')
                  AND campaign_id IS NOT NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL"""
    sweep_events = (
        ads.where(f"event_type = 'conversion' OR ({is_touch})")
        .withColumn("time", epoch_micros())
        .selectExpr(
            "*",
            "explode(if(event_type = 'conversion', array(1, -1), array(0))) AS edge",
        )
        .selectExpr(
            "user_id",
            "edge",
            f"time + CASE edge WHEN 1 THEN -{lookback_micros} WHEN -1 THEN 1 ELSE 0 END AS at",
            "if(edge = 0, campaign_id, NULL) AS campaign_id",
            "if(edge = 0, NULL, revenue) AS revenue",
        )
    )
    timeline = (
        slice_hot_keys(sweep_events, ["user_id"])
        .groupBy("user_id", SLICE_COLUMN, "at", "edge", "campaign_id")
        .agg(F.expr("count(*) AS events"), *sum_columns("revenue"))
        .withColumn("is_touch", F.expr("edge = 0"))
    )
    count_aggs = {
        "touches_so_far": running_sum(F.expr("if(is_touch, events, 0)")),
        "open_spans": running_sum("edge"),
    }
    return (
        running(timeline, ["user_id"], count_aggs, ties=["is_touch"])
        .where("NOT is_touch OR open_spans > 0")
        .withColumn(
            "converted_at", F.expr(f"if(edge = 1, at + {lookback_micros}, at - 1)")
        )
        .drop("open_spans")
    )


def ordered_user_funnel(ads: DataFrame) -> DataFrame:
    """Count users per campaign at each step of the ordered impression, click, conversion funnel.

    A conversion completes the funnel if and only if the latest click at or before it is no earlier
    than the first impression, so all three steps are evaluated in a single pass.
    """
    keys = ["user_id", "campaign_id"]
    events = (
        ads.where("event_type IN ('impression', 'click', 'conversion')")
        .dropna(subset=[*keys, "event_ts"])
        .select(*keys, "event_type", epoch_micros().alias("at"))
    )
    # Only the earliest impression matters, so partial aggregation drops the rest before shuffling.
    time_key = F.expr("if(event_type = 'impression', NULL, at) AS instant")
    steps = (
        slice_hot_keys(events, keys)
        .groupBy(*keys, SLICE_COLUMN, "event_type", time_key)
        .agg(F.expr("min(at) AS at"))
    )
    funnel_aggs = {
        "first_seen": running_min(F.expr("if(event_type = 'impression', at, NULL)")),
        "last_click": running_max(F.expr("if(event_type = 'click', at, NULL)")),
    }
    # This key is null until the user clicks, so most rows are combined before the next shuffle.
    clicked_user_id = F.expr("if(last_click >= first_seen, user_id, NULL)")
    completes_funnel = "event_type = 'conversion' AND clicker IS NOT NULL"
    return (
        running(steps, keys, funnel_aggs)
        .where("first_seen IS NOT NULL")
        .withColumn("clicker", clicked_user_id)
        .groupBy("campaign_id", "clicker")
        .agg(
            F.expr("count_if(event_type = 'impression' AND at = first_seen) AS saw"),
            F.expr(
                f"min(at - first_seen) FILTER (WHERE {completes_funnel}) AS time_to_convert"
            ),
        )
        .groupBy("campaign_id")
        .agg(
            *sum_columns("saw"),
            F.expr("count(clicker) AS clicked"),
            F.expr("count(time_to_convert) AS converted"),
            F.expr(
                f"avg(time_to_convert) / {MICROS_PER_SECOND} AS mean_seconds_to_convert"
            ),
        )
    )
