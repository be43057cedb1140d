"""Approximate aggregations using mergeable sketches of bounded size.

Each task aggregates its rows into sketches before the shuffle, so the cost of processing a
campaign does not grow with its audience.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.operators.mart import KEY_COLUMNS, filter_valid_dates
from funnelhouse.operators.ranking import get_top_n
from funnelhouse.operators.trends import WEEK_DAYS

# Sketches have 2**14 buckets, for a standard error of about 0.8%.
SKETCH_BITS = 14

# Quantile sketches of this size have a rank error of about 0.15%, and are exact for fewer values.
QUANTILE_SKETCH_SIZE = 2048

MERGE_SALT_BUCKETS = 1024


def _merge_salt_expr() -> Column:
    """Return a salt column for merging a group's sketches in two stages.

    A large campaign gets a sketch from each of up to a million scan tasks, which is too many for
    one task to merge. Any assignment to salt buckets gives a valid sketch, so retries are safe.
    """
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_SALT_BUCKETS))


def _prepare_impressions(ads: DataFrame) -> DataFrame:
    """Select impressions and hash ``user_id`` into ``viewer``, since sketches skip empty IDs."""
    return ads.where(
        "event_type = 'impression' AND campaign_id IS NOT NULL AND user_id IS NOT NULL"
    ).withColumn("viewer", F.xxhash64("user_id"))


def reach_summaries(ads: DataFrame) -> DataFrame:
    """Count ``impressions`` and build a HyperLogLog sketch of ``viewers`` per day and campaign."""
    return (
        filter_valid_dates(_prepare_impressions(ads))
        .groupBy(KEY_COLUMNS)
        .agg(
            F.expr("count(*) AS impressions"),
            F.hll_sketch_agg("viewer", SKETCH_BITS).alias("viewers"),
        )
    )


def daily_reach(summaries: DataFrame) -> DataFrame:
    """Estimate distinct users per day and campaign from :func:`reach_summaries`."""
    return summaries.select(
        *KEY_COLUMNS, "impressions", F.hll_sketch_estimate("viewers").alias("reach")
    )


def rolling_reach(summaries: DataFrame) -> DataFrame:
    """Estimate seven-day and cumulative reach per campaign using only :func:`reach_summaries`."""
    cumulative_window = Window.partitionBy("campaign_id").orderBy(
        F.unix_date("event_date")
    )
    week_window = cumulative_window.rangeBetween(1 - WEEK_DAYS, 0)
    return summaries.select(
        *KEY_COLUMNS,
        F.sum("impressions").over(week_window).alias("week_impressions"),
        F.hll_sketch_estimate(F.hll_union_agg("viewers").over(week_window)).alias(
            "week_reach"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("viewers").over(cumulative_window)).alias(
            "total_reach"
        ),
    )


def reach_overlap(ads: DataFrame, top_n: int = 20) -> DataFrame:
    """Estimate combined and shared reach for each pair of the ``top_n`` campaigns by impressions.

    Theta sketches can be intersected, which is more accurate than subtracting estimates.
    """
    impressions = _prepare_impressions(ads)
    impression_counts = impressions.groupBy("campaign_id").count()
    top_campaigns = get_top_n(
        impression_counts, [F.desc("count"), "campaign_id"], top_n
    ).select("campaign_id", "place")
    audience_sketches = (
        impressions.join(F.broadcast(top_campaigns), "campaign_id")
        .groupBy("campaign_id", "place", _merge_salt_expr())
        .agg(F.theta_sketch_agg("viewer", SKETCH_BITS).alias("viewers"))
        .groupBy("campaign_id", "place")
        .agg(F.theta_union_agg("viewers", SKETCH_BITS).alias("viewers"))
    )
    return (
        audience_sketches.withColumn(
            "partner", F.explode(F.sequence(F.lit(1), F.lit(top_n)))
        )
        .groupBy(F.least("place", "partner"), F.greatest("place", "partner"))
        .agg(
            F.expr("min(struct(campaign_id, viewers)) AS a"),
            F.expr("max(struct(campaign_id, viewers)) AS b"),
        )
        .where("a.campaign_id < b.campaign_id")
        .selectExpr(
            "a.campaign_id AS campaign_a",
            "b.campaign_id AS campaign_b",
            f"""theta_sketch_estimate(theta_union(a.viewers, b.viewers, {SKETCH_BITS}))
                AS combined_reach""",
            "theta_sketch_estimate(theta_intersection(a.viewers, b.viewers)) AS shared_reach",
        )
    )


def money_percentiles(ads: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute per-campaign min, max and KLL quantiles of click costs, revenues and paid amounts."""
    ad_amounts = ads.where("event_type IN ('click', 'conversion')").selectExpr(
        "if(event_type = 'click', 'click_cost', 'conversion_revenue') AS measure",
        "campaign_id",
        "if(event_type = 'click', cost, revenue) AS value",
    )
    payment_amounts = payments.where("status = 'success'").selectExpr(
        "'paid_amount' AS measure", "campaign_id", "amount AS value"
    )
    merge_sql = f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE})"
    return (
        ad_amounts.unionByName(payment_amounts)
        .where("campaign_id IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)")
        .groupBy("measure", "campaign_id", _merge_salt_expr())
        .agg(
            F.expr("count(*) AS value_count"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr(f"kll_sketch_agg_double(value, {QUANTILE_SKETCH_SIZE}) AS sketch"),
        )
        .groupBy("measure", "campaign_id")
        .agg(
            F.expr("sum(value_count) AS value_count"),
            F.expr("min(min_value) AS min_value"),
            F.expr("max(max_value) AS max_value"),
            F.expr(
                f"kll_sketch_get_quantile_double({merge_sql}, array(0.5D, 0.9D, 0.99D)) AS p"
            ),
        )
        .selectExpr("* EXCEPT (p)", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99")
    )


def click_heavy_hitters(ads: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the users and ads with more than ``min_share`` of all clicks, in a single pass.

    Items below half of ``min_share`` are never returned. A frequent-items sketch with m counters
    has an error below 3.5 / m of all clicks. m is sized to keep that under a quarter of
    ``min_share``, and the cutoff is halfway between ``min_share / 2`` and ``min_share``.
    """
    num_counters = math.ceil(16 / min_share)
    num_candidates = math.ceil(2 / min_share)
    return (
        ads.where("event_type = 'click'")
        .unpivot([], ["user_id", "ad_id"], "dimension", "item")
        .where("item IS NOT NULL")
        .groupBy("dimension", _merge_salt_expr())
        .agg(
            F.expr("count(*) AS clicks"),
            F.expr(f"approx_top_k_accumulate(item, {num_counters}) AS sketch"),
        )
        .groupBy("dimension")
        .agg(
            F.expr("sum(clicks) AS total_clicks"),
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        )
        .selectExpr("*", f"inline(approx_top_k_estimate(sketch, {num_candidates}))")
        .where(F.col("count") > F.col("total_clicks") * (0.75 * min_share))
        .selectExpr("dimension", "item", "count AS estimated_clicks", "total_clicks")
    )
