"""Compare sketch estimates with exact results on data large enough to saturate the sketches."""

import math

import duckdb
import pytest

from funnelhouse.plans import behaviour
from tests.support import connect_duckdb, write_tables

_IMPRESSIONS = """(SELECT *, TRY_CAST(event_date AS DATE) AS day FROM ad_events
                   WHERE event_type = 'impression' AND campaign_id IS NOT NULL
                     AND user_id IS NOT NULL)"""
_DATED_IMPRESSIONS = f"(FROM {_IMPRESSIONS} WHERE day::VARCHAR = event_date)"


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    folder = write_tables(tmp_path_factory.mktemp("crowded"))
    duckdb.sql(
        """SELECT (DATE '2026-01-01' + (3 * (hash(n, 1) % 5))::INT)::VARCHAR AS event_date,
                  if(n % 4 = 0, 'click', 'impression') AS event_type,
                  'C' || bit_count(n % 61) AS campaign_id,
                  'A' || floor(1e6 / (1 + hash(n * 3) % 1000000)) AS ad_id,
                  floor(exp((hash(n * 7) % 1000000) / 6e4))::VARCHAR AS user_id,
                  (hash(n * 11) % 1000000)::DOUBLE - 1000 AS cost,
                  0::DOUBLE AS revenue
           FROM range(1200000) AS numbers(n)"""
    ).write_parquet(f"{folder}/ad_events.parquet")
    return folder


@pytest.fixture(params=["crowded_dir", "data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_exact_results(folder, num_key_columns: int, sql: str) -> dict:
    return {
        row[:num_key_columns]: row[num_key_columns:]
        for row in connect_duckdb(folder).sql(sql).fetchall()
    }


def test_daily_and_rolling_reach(spark, folder):
    exact_results = query_exact_results(
        folder,
        2,
        f"""SELECT d.day, d.campaign_id,
                   count(*) FILTER (e.day = d.day), count(DISTINCT user_id) FILTER (e.day = d.day),
                   count(*) FILTER (e.day > d.day - 7),
                   count(DISTINCT user_id) FILTER (e.day > d.day - 7), count(DISTINCT user_id)
            FROM (SELECT DISTINCT day, campaign_id FROM {_DATED_IMPRESSIONS}) d
            JOIN {_DATED_IMPRESSIONS} e ON e.campaign_id = d.campaign_id AND e.day <= d.day
            GROUP BY ALL""",
    )
    daily = behaviour.approx_daily_reach(spark, folder).collect()
    rolling = behaviour.approx_rolling_reach(spark, folder).collect()
    assert len(daily) == len(rolling) == len(exact_results)
    for row in daily:
        impressions, reach = exact_results[row[:2]][:2]
        assert row.impressions == impressions
        assert row.reach == pytest.approx(reach, rel=0.05, abs=2)
    for row in rolling:
        impressions, *reach_counts = exact_results[row[:2]][2:]
        assert row.week_impressions == impressions
        assert [row.week_reach, row.total_reach] == pytest.approx(
            reach_counts, rel=0.05, abs=2
        )


def test_reach_overlap(spark, folder):
    top_campaigns_sql = f"""SELECT campaign_id, list(DISTINCT user_id) FROM {_IMPRESSIONS}
                  GROUP BY campaign_id ORDER BY count(*) DESC, campaign_id LIMIT 20"""
    audiences = {
        campaign_id: set(users)
        for campaign_id, users in connect_duckdb(folder)
        .sql(top_campaigns_sql)
        .fetchall()
    }
    pairs = behaviour.approx_reach_overlap(spark, folder).collect()
    assert (
        len(pairs) == len({pair[:2] for pair in pairs}) == math.comb(len(audiences), 2)
    )
    for a, b, combined_reach, shared_reach in pairs:
        union_size = len(audiences[a] | audiences[b])
        assert a < b and shared_reach >= 0
        expected = [union_size, len(audiences[a] & audiences[b])]
        assert [combined_reach, shared_reach] == pytest.approx(
            expected, abs=max(3, 0.05 * union_size)
        )


def test_heavy_clickers(spark, folder):
    rows = behaviour.approx_heavy_clickers(spark, folder).collect()
    for dimension in ("user_id", "ad_id"):
        count_sql = f"""SELECT {dimension}, count(*) FROM ad_events
                       WHERE event_type = 'click' AND {dimension} IS NOT NULL GROUP BY ALL"""
        exact_clicks = dict(connect_duckdb(folder).sql(count_sql).fetchall())
        total = sum(exact_clicks.values())
        estimates = {row.item: row for row in rows if row.dimension == dimension}
        heavy_hitters = {
            item for item, count in exact_clicks.items() if count > 0.002 * total
        }
        assert heavy_hitters and heavy_hitters <= estimates.keys()
        for item, row in estimates.items():
            assert row.total_clicks == total and exact_clicks[item] >= 0.001 * total
            assert abs(row.estimated_clicks - exact_clicks[item]) <= 0.001 * total


def test_money_percentiles(spark, folder):
    exact_results = query_exact_results(
        folder,
        2,
        """SELECT measure, campaign_id, list(value ORDER BY value)
           FROM (SELECT 'click_cost', campaign_id, cost FROM ad_events WHERE event_type = 'click'
                 UNION ALL SELECT 'conversion_revenue', campaign_id, revenue FROM ad_events
                           WHERE event_type = 'conversion'
                 UNION ALL SELECT 'paid_amount', campaign_id, amount FROM payment_events
                           WHERE status = 'success') AS money(measure, campaign_id, value)
           WHERE campaign_id IS NOT NULL AND NOT isnan(value)
           GROUP BY ALL""",
    )
    rows = behaviour.approx_money_percentiles(spark, folder).collect()
    assert len(rows) == len(exact_results)
    for row in rows:
        (values,) = exact_results[row[:2]]
        count = len(values)
        assert (row.value_count, row.min_value, row.max_value) == (
            count,
            values[0],
            values[-1],
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), (row.p50, row.p90, row.p99)):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
