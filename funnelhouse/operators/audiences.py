"""Exact user-level metrics: reach and frequency, cohorts, and campaign audience overlap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.functions.columns import sum_columns, total
from funnelhouse.functions.dates import week_start
from funnelhouse.operators.mart import filter_valid_dates, funnel_measures, with_ratios
from funnelhouse.operators.ranking import get_top_n
from funnelhouse.session import materialize_lookup, materialize

_CAMPAIGN_PAIR_KEY = ["campaign_a", "campaign_b"]


def reach_and_frequency(ads: DataFrame) -> DataFrame:
    """Bucket each campaign's users by impression count and compute click metrics per bucket."""
    band_sql = """CASE WHEN impressions <= 2 THEN string(impressions)
                   WHEN impressions <= 4 THEN '3-4'
                   WHEN impressions <= 9 THEN '5-9'
                   ELSE '10+' END"""
    bands = (
        ads.where("user_id IS NOT NULL AND campaign_id IS NOT NULL")
        .groupBy("campaign_id", "user_id")
        .agg(*funnel_measures())
        .where("impressions > 0")
        .groupBy("campaign_id", F.expr(f"{band_sql} AS band"))
        .agg(
            F.expr("count(*) AS users"),
            *sum_columns("impressions", "clicks"),
            F.expr("count_if(clicks > 0) AS clickers"),
        )
    )
    return with_ratios(bands, "ctr")


def weekly_cohort_value(ads: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute weekly retention and value, with cohorts defined by each user's first ad event week.

    Events are pre-aggregated, so the per-user window has one row per week regardless of volume.
    """
    week = week_start("event_date").alias("week")
    ad_activity = filter_valid_dates(ads).select(
        "user_id", week, F.expr("false AS is_payment")
    )
    successful_payments = filter_valid_dates(
        payments.where("status = 'success'")
    ).select("user_id", week, F.expr("true AS is_payment"), "amount")
    first_active_week = F.expr("min(if(active, week, NULL))").over(
        Window.partitionBy("user_id")
    )
    cohort_weeks = (
        ad_activity.unionByName(successful_payments, allowMissingColumns=True)
        .where("user_id IS NOT NULL")
        .groupBy("user_id", "week")
        .agg(
            F.expr("any(NOT is_payment) AS active"),
            F.expr("any(is_payment) AS paid"),
            *sum_columns("amount"),
        )
        .withColumn("cohort_week", first_active_week)
        .where("week >= cohort_week")
        .groupBy(
            "cohort_week", F.expr("int(datediff(week, cohort_week) div 7) AS week_no")
        )
        .agg(
            F.expr("count_if(active) AS active_users"),
            F.expr("count_if(paid) AS payers"),
            total("amount").alias("paid_amount"),
        )
    )
    # Every cohort member is active in week 0, so that week's active user count is the cohort size.
    cohort_window = Window.partitionBy("cohort_week").orderBy("week_no")
    return cohort_weeks.withColumns(
        {
            "cohort_users": F.first("active_users").over(cohort_window),
            "paid_so_far": F.sum("paid_amount").over(cohort_window),
        }
    ).selectExpr(
        "cohort_week",
        "week_no",
        "cohort_users",
        "active_users",
        "active_users / cohort_users AS retention",
        "payers",
        "paid_amount",
        "paid_so_far / cohort_users AS value_per_user",
    )


def audience_overlap(
    ads: DataFrame, min_shared: int = 3, tile_size: int = 64
) -> DataFrame:
    """Return the campaign pairs clicked by at least ``min_shared`` of the same users.

    A *heavy* user, one with more than ``tile_size`` campaigns, would generate a quadratic number
    of candidate pairs. Prefix filtering avoids this losslessly: each campaign defers its top
    ``min_shared - 1`` heavy users by campaign count. A qualifying pair still shares a user that
    neither campaign deferred, so it remains a candidate, and the deferred users are then counted
    by lookup. A heavy user's remaining campaigns are split into tiles and spread across tasks.
    """
    members = materialize(
        ads.where(
            "event_type = 'click' AND user_id IS NOT NULL AND campaign_id IS NOT NULL"
        )
        .select("user_id", "campaign_id")
        .distinct()
    )
    heavy_users = members.groupBy("user_id").count().where(F.col("count") > tile_size)
    heavy_members = materialize_lookup(
        members.join(materialize_lookup(heavy_users), "user_id")
    )
    deferred = get_top_n(
        heavy_members, [F.desc("count"), "user_id"], min_shared - 1, per=["campaign_id"]
    )
    prefix_members = (
        members.join(heavy_members, ["user_id", "campaign_id"], "left")
        .join(deferred, ["user_id", "campaign_id"], "left_anti")
        .withColumn("tiles", F.expr(f"coalesce(ceil(count / {tile_size}), 1)"))
    )
    pair_counts = _add_deferred_users(
        _count_shared_users_by_tile(prefix_members), deferred, heavy_members, min_shared
    )
    audience_sizes = members.groupBy("campaign_id").count()
    return (
        pair_counts.where(F.col("shared_users") >= min_shared)
        .join(audience_sizes.toDF("campaign_a", "users_a"), "campaign_a")
        .join(audience_sizes.toDF("campaign_b", "users_b"), "campaign_b")
        .selectExpr(
            *_CAMPAIGN_PAIR_KEY,
            "users_a",
            "users_b",
            "shared_users",
            "shared_users / (users_a + users_b - shared_users) AS jaccard",
        )
    )


def _count_shared_users_by_tile(members: DataFrame) -> DataFrame:
    """Count shared users per pair, hashing each user's campaigns into ``tiles`` small buckets."""
    tiles = members.groupBy(
        "user_id", "tiles", F.expr("pmod(xxhash64(campaign_id), tiles) AS tile")
    ).agg(F.expr("collect_list(campaign_id) AS campaigns"))
    same_tile_pairs = (
        tiles.selectExpr("campaigns", "explode(campaigns) AS one")
        .selectExpr("one", "explode(campaigns) AS other")
        .where("one < other")
    )
    multi_tile_users = tiles.where("tiles > 1")
    cross_tile_pairs = (
        multi_tile_users.where("tile > 0")
        .selectExpr(
            "user_id", "campaigns AS others", "explode(sequence(0, tile - 1)) AS tile"
        )
        .join(multi_tile_users.hint("merge"), ["user_id", "tile"])
        .selectExpr("others", "explode(campaigns) AS one")
        .selectExpr("one", "explode(others) AS other")
    )
    return (
        same_tile_pairs.union(
            cross_tile_pairs.selectExpr("least(one, other)", "greatest(one, other)")
        )
        .toDF(*_CAMPAIGN_PAIR_KEY)
        .groupBy(_CAMPAIGN_PAIR_KEY)
        .agg(F.expr("count(*) AS shared_users"))
    )


def _add_deferred_users(
    pairs: DataFrame, deferred: DataFrame, members: DataFrame, min_shared: int
) -> DataFrame:
    """Add to each pair's count the users that either campaign deferred and that belong to both.

    Pairs that cannot reach ``min_shared`` even with all their deferred users are pruned first.
    A campaign with no deferred users has no heavy users, so it cannot share any.
    """
    deferred_lists = materialize_lookup(
        deferred.groupBy("campaign_id").agg(F.collect_list("user_id"))
    )
    membership = members.select("user_id", "campaign_id", F.lit(True))
    return (
        pairs.join(deferred_lists.toDF("campaign_a", "held_a"), "campaign_a", "left")
        .join(deferred_lists.toDF("campaign_b", "held_b"), "campaign_b", "left")
        .withColumn("held", F.expr("coalesce(array_union(held_a, held_b), array())"))
        .where(F.col("shared_users") + F.size("held") >= min_shared)
        .selectExpr(*pairs.columns, "explode_outer(held) AS user_id")
        .join(
            membership.toDF("user_id", "campaign_a", "in_a"),
            ["user_id", "campaign_a"],
            "left",
        )
        .join(
            membership.toDF("user_id", "campaign_b", "in_b"),
            ["user_id", "campaign_b"],
            "left",
        )
        .groupBy(_CAMPAIGN_PAIR_KEY)
        .agg(F.expr("max(shared_users) + count_if(in_a AND in_b) AS shared_users"))
    )
