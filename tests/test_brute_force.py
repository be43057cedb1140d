"""Compare iterative and skew-resistant operators with brute-force Python implementations."""

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from funnelhouse.operators import (
    attribution,
    audiences,
    click_fraud,
    journeys,
    timeline,
)
from funnelhouse.operators.components import connected_components
from funnelhouse.operators.mix_adjustment import mix_adjusted_ctr
from funnelhouse.operators.ranking import exact_median
from funnelhouse.schemas import LONG, STRING, build_schema
from funnelhouse.session import temporary_setting
from funnelhouse.sources.inputs import read_ads
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_ad_event,
    create_ads_df,
    assert_same_rows,
    noon_plus,
    create_df,
)

AD_ROWS = generate_edge_case_tables()["ad_events"] + [
    make_ad_event("click", campaign_id="converted", user_id="loner"),
    make_ad_event("click", noon_plus(seconds=1), campaign_id="lost", user_id="loner"),
]


def distinct_non_null_values(rows, *columns) -> set[tuple]:
    """Return the distinct value tuples of the given columns, excluding any that contain a null."""
    values = {tuple(row[name] for name in columns) for row in rows}
    return {value for value in values if None not in value}


@pytest.mark.parametrize("before", [False, True])
def test_running_aggregates_accumulate_across_hot_key_slices(
    spark, many_hot_keys, before
):
    rng = random.Random(1)
    rows = [
        (
            "hot" if rng.random() < 0.7 else str(rng.randrange(60)),
            time,
            rng.choice([None, time]),
        )
        for time in rng.sample(range(-5000, 5000), 300)
        + rng.sample(range(10**10, 10**11), 300)
    ]
    events = create_df(spark, rows, build_schema(key=STRING, at=LONG, value=LONG))
    sliced = timeline.slice_hot_keys(events, ["key"])
    aggregates = {
        "total": timeline.running_sum("value"),
        "top": timeline.running_max("value"),
    }

    expected = []
    for key, time, _ in rows:
        window_values = [
            v for k, t, v in rows if k == key and t <= time - before and v is not None
        ]
        expected.append(
            (key, time, sum(window_values), max(window_values, default=None))
        )
    result = timeline.running(sliced, ["key"], aggregates, before=before)
    assert_same_rows(result.select("key", "at", "total", "top"), expected)
    assert (
        max(
            row[2]
            for row in sliced.groupBy("key", timeline.SLICE_COLUMN).count().collect()
        )
        < 60
    )


def test_exact_medians(spark):
    rng = random.Random(2)
    groups = {
        str(size): [int(10 ** rng.uniform(0, 5)) - 1 for _ in range(size)]
        for size in range(1, 40)
    }
    counts = [
        (key, *item)
        for key, values in groups.items()
        for item in Counter(values).items()
    ]
    histogram = create_df(
        spark, counts, build_schema(key=STRING, value=LONG, count=LONG)
    )
    expected = [
        (key, float(statistics.median(values))) for key, values in groups.items()
    ]
    assert_same_rows(exact_median(histogram, ["key"], "value"), expected)


def build_markov_chain(rows):
    """Return next states by campaign (a campaign, 1.0 converted, 0.0 lost) and all start states."""
    states_by_user = defaultdict(list)
    for user, *entry in sorted(
        distinct_non_null_values(
            rows, "user_id", "event_ts", "event_type", "campaign_id"
        )
    ):
        if entry[1] in ("click", "conversion"):
            states_by_user[user].append(entry[2] if entry[1] == "click" else 1.0)
    transitions, start_states = defaultdict(list), []
    for states in states_by_user.values():
        for prev_state, entry, next_state in zip(
            [1.0, *states], states, [*states[1:], 0.0]
        ):
            if entry != 1.0:
                transitions[entry].append(next_state)
                start_states += [entry] * (prev_state == 1.0)
    return transitions, start_states


def compute_conversion_probabilities(transitions, removed_campaign=None) -> dict:
    probabilities = dict.fromkeys(transitions, 0.0)
    for _ in range(15):
        probabilities = {
            campaign: statistics.fmean(
                probabilities.get(state, state) for state in targets
            )
            * (campaign != removed_campaign)
            for campaign, targets in transitions.items()
        }
    return probabilities


def test_conversion_probabilities(spark, many_hot_keys):
    transitions, _ = build_markov_chain(AD_ROWS)
    probabilities = compute_conversion_probabilities(transitions)
    expected = [
        (c, len(targets), targets.count(1.0) / len(targets), probabilities[c])
        for c, targets in transitions.items()
    ]
    assert_same_rows(
        journeys.compute_conversion_probability(create_ads_df(spark, AD_ROWS)), expected
    )


def test_removal_effects(spark):
    transitions, start_states = build_markov_chain(AD_ROWS)
    assert len(transitions) > 10
    baseline = statistics.fmean(
        map(compute_conversion_probabilities(transitions).get, start_states)
    )
    expected = []
    for campaign in sorted(
        transitions, key=lambda name: (-len(transitions[name]), name)
    )[:10]:
        after_removal = statistics.fmean(
            map(
                compute_conversion_probabilities(transitions, campaign).get,
                start_states,
            )
        )
        expected.append(
            (
                campaign,
                len(transitions[campaign]),
                baseline,
                after_removal,
                1 - after_removal / baseline,
            )
        )
    assert_same_rows(
        journeys.compute_removal_effects(create_ads_df(spark, AD_ROWS)), expected
    )


def test_removal_effect_is_zero_without_conversions(spark):
    effects = journeys.compute_removal_effects(
        create_ads_df(spark, [make_ad_event("click")]), max_moves=2
    )
    assert_same_rows(effects, [("C001", 1, 0.0, 0.0, 0.0)])


def test_mix_adjusted_ctr(spark):
    rows = [
        *AD_ROWS,
        make_ad_event(campaign_id="unclicked", country="XX"),
        make_ad_event("click", country="YY"),
    ]
    counts = Counter(
        (row["event_type"], row["campaign_id"], (row["device_os"], row["country"]))
        for row in rows
    )
    cells = [
        (campaign, segment, impressions, counts["click", campaign, segment])
        for (event_type, campaign, segment), impressions in counts.items()
        if event_type == "impression" and campaign is not None
    ]

    def fit_effects(axis: int, other_effects: dict) -> dict:
        clicks, exposure = Counter(), Counter()
        for cell in cells:
            clicks[cell[axis]] += cell[3]
            exposure[cell[axis]] += cell[2] * other_effects[cell[1 - axis]]
        return {
            key: clicks[key] / total if total else 0.0
            for key, total in exposure.items()
        }

    segment_factors = {cell[1]: 1.0 for cell in cells}
    for _ in range(10):
        campaign_rates = fit_effects(0, segment_factors)
        segment_factors = fit_effects(1, campaign_rates)
    mean_factor = statistics.fmean(
        [segment_factors[cell[1]] for cell in cells], [cell[2] for cell in cells]
    )
    expected = []
    for campaign, rate in campaign_rates.items():
        impressions, clicks = (
            sum(cell[n] for cell in cells if cell[0] == campaign) for n in (2, 3)
        )
        expected.append(
            (campaign, impressions, clicks, clicks / impressions, rate * mean_factor)
        )
    assert_same_rows(mix_adjusted_ctr(create_ads_df(spark, rows)), expected)


def find_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, frozenset([src])) | component_by_node.get(
            dst, frozenset([dst])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_connected_components_merges_chains_and_hubs_across_blocks(spark):
    rng = random.Random(3)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(400)]
    edges += [("hub", f"spoke{n}") for n in range(300)]
    edges += [(str(rng.randrange(300)), str(rng.randrange(300))) for _ in range(150)]
    edges += [("nul\0one", "left"), ("nul\0two", "right")]
    rng.shuffle(edges)
    graph = create_df(spark, edges, build_schema(one=STRING, other=STRING))
    with temporary_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        labels = connected_components(graph, block_size=7).collect()
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_connected_components(edges)
    assert len(labels) == sum(map(len, nodes_by_component.values()))


def test_click_rings(spark):
    edges = [("b", "x"), ("a", "x"), ("a", "y"), ("c", "y"), ("x", "a"), ("", "")]
    rows = [
        make_ad_event("click", noon_plus(seconds=n), user_id=u, ad_id=a)
        for u, a in edges
        for n in range(5)
    ]
    rows += [
        make_ad_event("click", noon_plus(seconds=n), user_id="x", ad_id="x")
        for n in (0, 1, 2, 3, 3, 3)
    ]
    rows += [
        make_ad_event("click", noon_plus(seconds=n), user_id=None, ad_id="x")
        for n in range(5)
    ]
    assert_same_rows(
        click_fraud.detect_click_rings(create_ads_df(spark, rows)),
        [
            ("a", 2, "a", 3, 2),
            ("b", 1, "a", 3, 2),
            ("c", 1, "a", 3, 2),
            ("x", 1, "x", 1, 1),
            ("", 1, "", 1, 1),
        ],
    )


def test_click_rings_on_typical_data(spark, data_dir):
    ads = read_ads(spark, data_dir)
    clicks = distinct_non_null_values(
        ads.where("event_type = 'click'").collect(), "user_id", "ad_id", "event_ts"
    )
    click_counts = Counter((("user", user), ("ad", ad_id)) for user, ad_id, _ in clicks)
    edges = [edge for edge, count in click_counts.items() if count >= 5]
    linked_ads = Counter(user for (_, user), _ in edges)
    expected = []
    for ring in find_connected_components(edges):
        users = [name for node_type, name in ring if node_type == "user"]
        size = (len(users), len(ring) - len(users))
        expected += [(user, linked_ads[user], min(users), *size) for user in users]
    assert max(row[3] for row in expected) > 2
    assert_same_rows(click_fraud.detect_click_rings(ads), expected)


@pytest.mark.parametrize("min_shared", [1, 3])
def test_audience_overlap_is_exact_for_users_in_many_campaigns(spark, min_shared):
    rng = random.Random(4)
    users_by_campaign = defaultdict(set)
    for user, campaign_count in enumerate(
        [40, 40, 30, 25, 12, 9, 5, *[3] * 60, *[1] * 20]
    ):
        for campaign in rng.sample(range(45), campaign_count):
            users_by_campaign[f"C{campaign}"].add(str(user))
    rows = [
        make_ad_event("click", campaign_id=c, user_id=u)
        for c, users in users_by_campaign.items()
        for u in users
    ]
    expected = [
        (
            a,
            b,
            len(left),
            len(right),
            len(left & right),
            len(left & right) / len(left | right),
        )
        for (a, left), (b, right) in combinations(sorted(users_by_campaign.items()), 2)
        if len(left & right) >= min_shared
    ]
    result = audiences.audience_overlap(
        create_ads_df(spark, rows * 2), min_shared, tile_size=4
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("revenue", [math.nan, math.inf, -math.inf])
def test_non_finite_revenue_affects_only_attributed_campaigns(spark, revenue):
    rows = [
        make_ad_event("click", noon_plus(days=0), campaign_id="early"),
        make_ad_event("conversion", noon_plus(days=1), revenue=revenue),
        make_ad_event("click", noon_plus(days=20), campaign_id="late"),
        make_ad_event("conversion", noon_plus(days=21), revenue=4.0),
    ]
    credits = attribution.multi_touch_attribution(create_ads_df(spark, rows))
    assert_same_rows(credits, [("early", 1.0, revenue), ("late", 1.0, 4.0)])


@pytest.mark.parametrize("huge", [1e12, 1e17, 1e300])
def test_attribution_preserves_precision_after_large_revenue(spark, huge):
    rows = [
        make_ad_event("click", noon_plus(days=-5), campaign_id="early"),
        make_ad_event("conversion", noon_plus(), revenue=huge),
        make_ad_event("click", noon_plus(days=1), campaign_id="late"),
        make_ad_event("conversion", noon_plus(days=4), revenue=2.01),
    ]
    credits = attribution.multi_touch_attribution(create_ads_df(spark, rows))
    assert_same_rows(credits, [("early", 1.0, huge), ("late", 1.0, 2.01)])
