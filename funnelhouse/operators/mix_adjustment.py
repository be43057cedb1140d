"""Click-through rates (CTR) adjusted for each campaign's device and country mix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.columns import sum_columns
from funnelhouse.functions.numbers import safe_ratio
from funnelhouse.operators.mart import funnel_measures
from funnelhouse.session import cached, fits_broadcast, materialize


def mix_adjusted_ctr(ads: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each campaign's CTR under the overall mix of devices and countries.

    Fits ``clicks = impressions * campaign rate * segment factor`` by alternately updating the rates
    and the factors. Events are read once. The iterations work on one row per campaign and segment,
    partitioned by campaign, so that only the per-segment sums are shuffled.
    """
    campaign_segments = materialize(
        ads.where("campaign_id IS NOT NULL")
        .groupBy("campaign_id", "device_os", "country")
        .agg(*funnel_measures())
        .where("impressions > 0")
        .selectExpr(
            "campaign_id",
            "struct(device_os, country) AS segment",
            "impressions",
            "clicks",
        )
    )
    with cached(
        campaign_segments.repartition(
            max(1, campaign_segments.rdd.getNumPartitions()), "campaign_id"
        )
    ) as partitioned:
        factors = materialize(
            partitioned.select("segment").distinct().withColumn("effect", F.lit(1.0))
        )
        join_strategy = "broadcast" if fits_broadcast(factors) else "merge"
        for _ in range(iterations):
            rates = _refit_effects(
                partitioned.join(factors.hint(join_strategy), "segment"), "campaign_id"
            )
            with_rates = partitioned.join(rates.hint("merge"), "campaign_id")
            factors = materialize(_refit_effects(with_rates, "segment"))

        with_factors = partitioned.join(factors.hint(join_strategy), "segment")
        mean_factor = with_factors.selectExpr(
            "sum(impressions * effect) / sum(impressions)"
        ).scalar()
        return materialize(
            partitioned.groupBy("campaign_id")
            .agg(*sum_columns("impressions", "clicks"))
            .join(rates.hint("merge"), "campaign_id")
            .withColumn("raw_ctr", F.expr("clicks / impressions"))
            .withColumn("adjusted_ctr", F.col("effect") * mean_factor)
            .drop("effect")
        )


def _refit_effects(campaign_segments: DataFrame, key: str) -> DataFrame:
    """Fit the ``effect`` per ``key`` to its clicks, holding the other dimension's effects fixed."""
    effect = safe_ratio(F.sum("clicks"), F.expr("sum(impressions * effect)")).alias(
        "effect"
    )
    return campaign_segments.groupBy(key).agg(effect)
