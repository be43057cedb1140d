"""Model click journeys as a Markov chain over campaigns.

Each click transitions from its campaign to the user's next click, a conversion, or a drop-off. The
transition matrix is a DataFrame and each step is a join and a sum, so it scales to any number of
campaigns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.columns import sum_columns
from funnelhouse.functions.dates import epoch_micros
from funnelhouse.operators.ranking import get_top_n
from funnelhouse.operators.timeline import running_max, running, slice_hot_keys
from funnelhouse.session import materialize

MAX_TRANSITIONS = 15

_STEPS_PER_CHECKPOINT = 5


def count_journey_transitions(ads: DataFrame) -> DataFrame:
    """Count how often a click on ``source`` is directly followed by a click on ``target``.

    A null ``source`` is the start of a journey and a null ``target`` is a conversion.
    """
    tiebreakers = ["is_conversion", "campaign_id"]
    events = (
        ads.where("event_type IN ('click', 'conversion')")
        .dropna(subset=["user_id", "event_ts", "campaign_id"])
        .withColumn("is_conversion", F.expr("event_type = 'conversion'"))
        .select("user_id", epoch_micros().alias("at"), *tiebreakers)
    )
    distinct_events = slice_hot_keys(events, ["user_id"]).distinct()
    running_aggs = {"previous": running_max(F.struct("at", *tiebreakers))}
    return (
        running(
            distinct_events, ["user_id"], running_aggs, ties=tiebreakers, before=True
        )
        .groupBy(
            F.expr("if(previous.is_conversion, NULL, previous.campaign_id) AS source"),
            F.expr("if(is_conversion, NULL, campaign_id) AS target"),
        )
        .agg(F.expr("count(*) AS steps"))
    )


def _aggregate_campaign_transitions(transition_counts: DataFrame) -> DataFrame:
    """Compute each campaign's clicks (``moves``), journey ``starts`` and ``direct_chance``."""
    return (
        transition_counts.groupBy(F.expr("coalesce(target, source) AS campaign_id"))
        .agg(
            F.expr("sum(if(target IS NOT NULL, steps, 0)) AS moves"),
            F.expr("sum(if(source IS NULL, steps, 0)) AS starts"),
            F.expr("sum(if(target IS NULL, steps, 0)) AS converted"),
        )
        .where("campaign_id IS NOT NULL")
        .selectExpr("* EXCEPT (converted)", "converted / moves AS direct_chance")
    )


def _compute_scenario_probabilities(
    transition_counts: DataFrame,
    campaigns: DataFrame,
    max_moves: int,
    scenarios: Sequence[int],
) -> DataFrame:
    """Compute each campaign's probability of converting within ``max_moves`` transitions.

    ``chance_n`` holds the result for scenario n, which removes the campaign whose ``off_in`` is n.
    All scenarios share the same joins.
    """
    probability_cols = [f"chance_{n}" for n in scenarios]
    direct_probs = campaigns.selectExpr(
        "campaign_id",
        *(f"if(off_in = {n}, 0, direct_chance) AS chance_{n}" for n in scenarios),
    )
    transitions = materialize(
        transition_counts.where("target IS NOT NULL")
        .join(campaigns, F.expr("source = campaign_id"))
        .selectExpr(
            "source", "target AS campaign_id", "steps / moves AS share", "off_in"
        )
    )
    weighted_exprs = [
        f"if(off_in = {n}, 0, share * chance_{n}) AS chance_{n}" for n in scenarios
    ]
    probabilities = direct_probs
    for step in range(1, max_moves):
        target_probs = transitions.join(probabilities, "campaign_id")
        contributions = direct_probs.union(
            target_probs.selectExpr("source", *weighted_exprs)
        )
        probabilities = contributions.groupBy("campaign_id").agg(
            *sum_columns(*probability_cols)
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            probabilities = materialize(probabilities)
    return probabilities


def compute_conversion_probability(
    ads: DataFrame, max_moves: int = MAX_TRANSITIONS
) -> DataFrame:
    """Compute the probability per campaign that a click converts, directly or after more clicks."""
    transition_counts = materialize(count_journey_transitions(ads))
    campaigns = materialize(
        _aggregate_campaign_transitions(transition_counts).withColumn(
            "off_in", F.expr("int(NULL)")
        )
    )
    return campaigns.join(
        _compute_scenario_probabilities(transition_counts, campaigns, max_moves, [0]),
        "campaign_id",
    ).selectExpr(
        "campaign_id",
        "moves",
        "direct_chance",
        "least(chance_0, 1) AS conversion_chance",
    )


def compute_removal_effects(
    ads: DataFrame, top_n: int = 10, max_moves: int = MAX_TRANSITIONS
) -> DataFrame:
    """Compute the share of conversions lost without each of the ``top_n`` campaigns by clicks."""
    transition_counts = materialize(count_journey_transitions(ads))
    campaign_stats = _aggregate_campaign_transitions(transition_counts)
    top_campaigns = get_top_n(campaign_stats, [F.desc("moves"), "campaign_id"], top_n)
    campaigns = materialize(
        campaign_stats.join(
            top_campaigns.selectExpr("campaign_id", "place AS off_in"),
            "campaign_id",
            "left",
        )
    )
    scenarios = range(top_n + 1)
    weighted_means_sql = ", ".join(
        f"try_divide(sum(starts * chance_{n}), sum(starts))" for n in scenarios
    )
    scenario_results = (
        campaigns.join(
            _compute_scenario_probabilities(
                transition_counts, campaigns, max_moves, scenarios
            ),
            "campaign_id",
        )
        .selectExpr(f"array({weighted_means_sql}) AS means")
        .selectExpr(
            "means[0] AS base_chance", "posexplode(means) AS (off_in, chance_without)"
        )
    )
    return campaigns.join(scenario_results, "off_in").selectExpr(
        "campaign_id",
        "moves",
        "base_chance",
        "chance_without",
        "greatest(1 - try_divide(chance_without, base_chance), 0) AS removal_effect",
    )
