"""Click fraud detection: click bursts on a single ad, and rings of users clicking the same ads."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.columns import sum_columns, total
from funnelhouse.functions.dates import epoch_micros, duration_to_micros
from funnelhouse.operators.components import connected_components
from funnelhouse.operators.timeline import running, slice_hot_keys, running_sum
from funnelhouse.session import materialize_lookup, materialize

_USER_AD_KEY = ["user_id", "ad_id"]


def _filter_valid_clicks(ads: DataFrame) -> DataFrame:
    return ads.where("event_type = 'click'").dropna(subset=[*_USER_AD_KEY, "event_ts"])


def detect_click_bursts(
    ads: DataFrame, min_clicks: int = 5, window: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Return the user-ad pairs with at least ``min_clicks`` clicks in a sliding time ``window``.

    Exact duplicate rows are redeliveries and count once. A window's click count is the running
    count at its end minus the running count just before its start. It is computed only for the
    few pairs with at least ``min_clicks`` clicks in total.
    """
    clicks = _filter_valid_clicks(ads)
    candidate_pairs = materialize_lookup(
        clicks.groupBy(_USER_AD_KEY).count().where(F.col("count") >= min_clicks)
    )
    # Deduplicating on a single struct needs its own shuffle, which lets Spark split a skewed join.
    clicks_by_timestamp = materialize(
        clicks.join(candidate_pairs, _USER_AD_KEY, "left_semi")
        .select(F.struct("*").alias("click"))
        .distinct()
        .groupBy("click.user_id", "click.ad_id", "click.event_ts")
        .agg(F.expr("count(*) AS clicks"), F.expr("sum(click.cost) AS cost"))
    )
    window_bounds = clicks_by_timestamp.withColumn("time", epoch_micros()).selectExpr(
        "*",
        f"stack(2, true, time, false, time - {duration_to_micros(window) + 1}) AS (is_end, at)",
    )
    running_count = {"so_far": running_sum(F.expr("if(is_end, clicks, 0)"))}
    return (
        running(
            slice_hot_keys(window_bounds, _USER_AD_KEY), _USER_AD_KEY, running_count
        )
        .groupBy(clicks_by_timestamp.columns)
        .agg(F.expr(f"sum(if(is_end, so_far, -so_far)) >= {min_clicks} AS flagged"))
        .groupBy(_USER_AD_KEY)
        .agg(
            *sum_columns("clicks"),
            F.expr("sum(if(flagged, clicks, 0)) AS flagged_clicks"),
            total(F.expr("if(flagged, cost, 0)")).alias("flagged_cost"),
            F.expr("min(if(flagged, event_ts, NULL)) AS first_flagged"),
        )
        .where("flagged_clicks > 0")
    )


def detect_click_rings(ads: DataFrame, min_clicks: int = 5) -> DataFrame:
    """Group users into click rings, the connected components of the user-ad graph.

    An edge links a user to an ad they clicked at ``min_clicks`` or more distinct timestamps.
    """
    edges = materialize(
        _filter_valid_clicks(ads)
        .groupBy(_USER_AD_KEY)
        .agg(F.expr("count(DISTINCT event_ts) AS times"))
        .where(F.col("times") >= min_clicks)
        .selectExpr("'u' || user_id AS one", "'a' || ad_id AS other")
    )
    components = connected_components(edges)
    rings = components.groupBy("component").agg(
        F.expr("min(substr(node, 2)) FILTER (WHERE node LIKE 'u%') AS ring_id"),
        F.expr("count_if(node LIKE 'u%') AS ring_users"),
        F.expr("count_if(node LIKE 'a%') AS ring_ads"),
    )
    return (
        edges.groupBy(F.col("one").alias("node"))
        .agg(F.expr("count(*) AS linked_ads"))
        .join(components, "node")
        .join(materialize_lookup(rings), "component")
        .selectExpr(
            "substr(node, 2) AS user_id",
            "linked_ads",
            "ring_id",
            "ring_users",
            "ring_ads",
        )
    )
