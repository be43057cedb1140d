"""Test the mart, its quality score and its trends against hand-calculated results."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from funnelhouse.jobs.quality_checks import quarantine_invalid_rows, report_quality
from funnelhouse.operators import dashboards, mart, profiling, trends
from funnelhouse.schemas import ADS, MART, PAYMENTS, REPORT_DAYS
from tests.support import (
    make_ad_event,
    create_ads_df,
    assert_same_rows,
    create_df,
    make_payment_event,
    create_payments_df,
)

DAY = date(2024, 1, 8)
EVENT_DATE_KWARGS = {"event_date": "2024-01-08"}

AD_ROWS = [
    *[make_ad_event("impression", **EVENT_DATE_KWARGS)] * 4,
    *[make_ad_event("click", cost=1.0, **EVENT_DATE_KWARGS)] * 2,
    make_ad_event("conversion", revenue=12.0, **EVENT_DATE_KWARGS),
    make_ad_event("click", campaign_id="C002", cost=1.0, **EVENT_DATE_KWARGS),
    make_ad_event("Click", campaign_id="C002", cost=2.0, **EVENT_DATE_KWARGS),
    make_ad_event(
        "impression", campaign_id=None, cost=None, revenue=None, **EVENT_DATE_KWARGS
    ),
    make_ad_event("conversion", revenue=8.0, event_date="2024-01-07"),
    make_ad_event("conversion", revenue=2.0, event_date="2024-01-01"),
    make_ad_event("conversion", revenue=100.0, event_date="2023-12-31"),
]
PAYMENT_ROWS = [
    make_payment_event("success", amount=30.0, **EVENT_DATE_KWARGS),
    make_payment_event("success", amount=10.0, **EVENT_DATE_KWARGS),
    make_payment_event("failed", amount=20.0, **EVENT_DATE_KWARGS),
    make_payment_event("pending", amount=5.0, **EVENT_DATE_KWARGS),
    make_payment_event("success", campaign_id="C003", amount=7.0, **EVENT_DATE_KWARGS),
    make_payment_event("failed", campaign_id=None, amount=9.0, **EVENT_DATE_KWARGS),
]


@pytest.fixture(scope="module")
def events(spark):
    return create_ads_df(spark, AD_ROWS), create_payments_df(spark, PAYMENT_ROWS)


@pytest.fixture(scope="module")
def kpis(events):
    return mart.daily_campaign_kpi(*events)


def test_mart_schema_and_rows_for_single_day(kpis):
    assert kpis.dtypes == [
        (field.name, field.dataType.simpleString()) for field in MART
    ]
    assert_same_rows(
        mart.filter_by_date(kpis, DAY).drop("event_date"),
        [
            ("C001", 4, 2, 1, 0.5, 0.5, 2.0, 12.0, 4, 2, 1, 0.5, 40.0),
            ("C002", 0, 1, 0, 0.0, 0.0, 3.0, 0.0, 0, 0, 0, 0.0, 0.0),
            ("C003", 0, 0, 0, 0.0, 0.0, 0.0, 0.0, 1, 1, 0, 1.0, 7.0),
            (None, 1, 0, 0, 0.0, 0.0, 0.0, 0.0, 0, 0, 0, 0.0, 0.0),
            (None, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, 1, 0, 1, 0.0, 0.0),
        ],
    )


def test_date_range_filter_excludes_malformed_date_strings(spark):
    date_strings = [
        "2024-01-06",
        "2024-01-07",
        "2024-01-07x",
        "2024-01-08",
        "2024-01-09",
        None,
    ]
    ads = create_ads_df(
        spark, [make_ad_event(event_date=value) for value in date_strings]
    )
    filtered_df = mart.filter_date_range(ads, date(2024, 1, 7), DAY).select(
        "event_date"
    )
    assert_same_rows(filtered_df, [("2024-01-07",), ("2024-01-08",)])


def test_merged_partial_marts_match_full_mart(spark, kpis):
    first, second = (
        mart.daily_campaign_kpi(
            create_ads_df(spark, AD_ROWS[offset::2]),
            create_payments_df(spark, PAYMENT_ROWS[offset::2]),
        )
        for offset in (0, 1)
    )
    assert_same_rows(mart.add_up_marts(first.union(second)), kpis)


def test_daily_ratios_are_unweighted_means(kpis):
    totals = mart.filter_by_date(trends.daily_totals(kpis), DAY).first()
    assert (totals.ctr, totals.payment_success_rate) == pytest.approx((0.1, 0.3))


def test_baselines_use_calendar_days_when_dates_are_missing(kpis):
    changes = trends.with_changes(trends.kpi_comparison(kpis)).where(
        "event_date > '2024-01-01'"
    )
    assert_same_rows(
        changes.select(
            "prev_ad_revenue", "week_ad_revenue", "revenue_vs_prev", "revenue_vs_week"
        ),
        [(None, 51.0, "N/A", "-84.31%"), (8.0, 5.0, "50.00%", "140.00%")],
    )


def test_campaigns_without_spend_rank_last(kpis):
    ranking = dashboards.top_campaigns_by_roas(kpis, DAY, DAY).drop(
        "ad_cost", "ad_revenue"
    )
    assert_same_rows(ranking, [(1, "C001", 6.0), (2, "C002", 0.0), (3, "C003", None)])


def test_pagination_has_no_overlaps_or_gaps(kpis):
    pages = [
        dashboards.failed_payments_page(kpis, page, 4).collect() for page in (1, 2, 3)
    ]
    assert [len(page) for page in pages] == [4, 2, 0]
    assert_same_rows(pages[0] + pages[1], dashboards.failed_payments_page(kpis, 1))


def test_quality_scores_and_reports(spark, store, events, kpis):
    days = create_df(spark, [(date(2024, 1, day),) for day in (7, 8, 9)], REPORT_DAYS)
    reports_dir = Path(store.reports)
    reports_dir.mkdir()
    (reports_dir / "dq_report_20240109.md").write_text("an earlier report " * 1000)

    scores_df = report_quality(store, days, *events, kpis)

    assert_same_rows(
        scores_df.drop("report_date", "report_md"),
        [
            (1, 0, 1, 0, 0.0, 60, "dq_report_20240107.md"),
            (10, 6, 5, 1, 1 / 3, 70, "dq_report_20240108.md"),
            (0, 0, 0, 0, None, 0, "dq_report_20240109.md"),
        ],
    )
    for row, fail_rate in zip(sorted(scores_df.collect()), ["0.0000", "0.3333", "N/A"]):
        assert (reports_dir / row.report_name).read_text() == row.report_md
        assert str(row.report_date) in row.report_md.splitlines()[0]
        assert len(re.findall("^## ", row.report_md, re.MULTILINE)) == 5
        assert (
            f": {fail_rate}\n" in row.report_md
            and f"\n{row.score} / 100" in row.report_md
        )


def test_quarantine_stores_each_invalid_row_once_with_all_violations(spark, store):
    ads = create_ads_df(
        spark,
        [
            make_ad_event(),
            make_ad_event("Click", None, revenue=1.0, cost=-1.0, ad_id="bad"),
        ],
    )
    for _ in range(2):
        quarantine_invalid_rows(
            store, ads, create_payments_df(spark, [make_payment_event()])
        )
    quarantined_df = store.rule_breakers(ADS).read().select("ad_id", "broken_rules")
    violations = ["no_time", "negative_money", "unknown_type", "stray_revenue"]
    assert_same_rows(quarantined_df, [("bad", violations)])
    assert store.rule_breakers(PAYMENTS).read().isEmpty()


def test_empty_table_profile_includes_all_columns(spark):
    profile = profiling.column_profile(create_ads_df(spark, []), ADS).where(
        F.col("row_count") == 0
    )
    assert sorted(row.column_name for row in profile.collect()) == sorted(ADS.columns)
