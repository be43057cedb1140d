"""Tests for synthetic event distributions and the alerts triggered by injected incidents."""

from datetime import date

import pytest

from funnelhouse.operators import incidents, mart, profiling, trends
from funnelhouse.plans import drills
from funnelhouse.schemas import ADS, DATE, LONG, PAYMENTS, build_schema
from funnelhouse.sources.inputs import read_events
from tests import synthetic
from tests.support import assert_same_rows, create_df

VOLUMES_SCHEMA = build_schema(day=DATE, row_count=LONG)
BUSY, QUIET = date(2026, 2, 18), date(2026, 2, 19)


def relative_frequencies(values) -> dict:
    return values.value_counts(normalize=True).to_dict()


@pytest.fixture(scope="module")
def ads(spark):
    return synthetic.generate_ad_events(
        create_df(spark, [(BUSY, 200_001), (QUIET, 50)], VOLUMES_SCHEMA)
    )


def test_ad_distributions(ads):
    traffic = synthetic.DEFAULT_TRAFFIC_PROFILE
    ads_pdf = ads.toArrow().to_pandas()
    assert [(f.name, f.dataType) for f in ads.schema] == [
        (f.name, f.dataType) for f in ADS.schema
    ]
    assert ads_pdf.event_date.value_counts().to_dict() == {
        str(BUSY): 200_001,
        str(QUIET): 50,
    }
    assert (ads_pdf.event_ts.dt.strftime("%Y-%m-%d") == ads_pdf.event_date).all()
    assert relative_frequencies(ads_pdf.event_type) == pytest.approx(
        traffic.event_types, abs=0.004
    )
    assert relative_frequencies(ads_pdf.device_os) == pytest.approx(
        traffic.devices, abs=0.004
    )
    assert relative_frequencies(ads_pdf.country) == pytest.approx(
        traffic.countries, abs=0.004
    )
    assert set(ads_pdf.campaign_id) == {f"C{n:03}" for n in range(1, 21)}
    assert set(ads_pdf.ad_id) == {f"A{n:04}" for n in range(1, 401)}
    moments = [("click", "cost", 0.6, 0.18), ("conversion", "revenue", 12, 36)]
    for event_type, amount_column, mean, variance in moments:
        assert (
            (ads_pdf[amount_column] > 0) == (ads_pdf.event_type == event_type)
        ).all()
        samples = ads_pdf[amount_column][ads_pdf.event_type == event_type]
        assert samples.mean() == pytest.approx(mean, rel=0.03)
        assert samples.var() == pytest.approx(variance, rel=0.1)


def test_payment_volume_scales_with_conversions_above_minimum(ads):
    payments_df = synthetic.generate_payment_events(ads)
    payments_pdf = payments_df.toArrow().to_pandas()
    conversion_count = ads.where(
        f"event_type = 'conversion' AND event_date = '{BUSY}'"
    ).count()
    expected = {str(BUSY): int(0.6 * conversion_count), str(QUIET): 300}
    assert payments_df.columns == PAYMENTS.columns
    assert payments_pdf.event_date.value_counts().to_dict() == expected
    assert (
        payments_pdf.order_id.is_unique
        and payments_pdf.order_id.max() == "O20260219000299"
    )
    assert relative_frequencies(payments_pdf.status)["failed"] == pytest.approx(
        0.06, abs=0.015
    )
    assert (payments_pdf.fail_reason.notna() == (payments_pdf.status == "failed")).all()
    assert payments_pdf.amount.mean() == pytest.approx(30, rel=0.04)
    assert (payments_pdf.amount == payments_pdf.amount.round(2)).all()
    assert profiling.rule_breakers(payments_df, PAYMENTS).isEmpty()


def test_daily_events_depend_only_on_date_and_seed(spark, monkeypatch):
    def generate_first_day_rows(days, seed=None):
        events_df = synthetic.generate_ad_events(
            create_df(spark, [(d, 99) for d in days], VOLUMES_SCHEMA), seed
        )
        return sorted(
            events_df.where(f"event_date = '{days[0]}'")
            .select("user_id", "cost")
            .collect()
        )

    baseline = generate_first_day_rows([BUSY])
    monkeypatch.setattr(synthetic, "_ROWS_PER_CHUNK", 7)
    assert generate_first_day_rows([BUSY, QUIET]) == baseline
    assert (
        baseline
        != generate_first_day_rows([BUSY], seed=42)
        != generate_first_day_rows([QUIET], seed=42)
    )


def test_failure_spike_affects_only_target_campaign(ads):
    baseline_df = synthetic.generate_payment_events(
        ads, traffic=synthetic.TrafficProfile(min_payments=20_000)
    )
    spiked_df = incidents.inject_failure_spike(baseline_df, [BUSY, QUIET])
    affected_pdf = spiked_df.where("campaign_id = 'C007'").toArrow().to_pandas()
    assert relative_frequencies(affected_pdf.status)["failed"] == pytest.approx(
        0.25, abs=0.03
    )
    assert (affected_pdf.fail_reason.notna() == (affected_pdf.status == "failed")).all()
    assert_same_rows(
        spiked_df.exceptAll(baseline_df).select("campaign_id").distinct(), [("C007",)]
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_each_injected_incident_triggers_new_alert_on_incident_date(
    spark, data_root, scale
):
    def collect_alert_keys(ads_df, payments_df):
        revenue_alerts_df = trends.revenue_drop_alerts(mart.aggregate_ad_funnel(ads_df))
        for alerts_df in (
            revenue_alerts_df,
            trends.failure_spikes(mart.aggregate_payment_outcomes(payments_df)),
        ):
            yield set(
                map(tuple, alerts_df.where("alert").select(mart.KEY_COLUMNS).collect())
            )

    data_dir = str(data_root / scale)
    baseline_dfs = read_events(spark, data_dir)
    incident_dfs = drills.inject_revenue_drop(
        spark, data_dir
    ), drills.inject_failure_spike(spark, data_dir)
    for before, after in zip(
        collect_alert_keys(*baseline_dfs), collect_alert_keys(*incident_dfs)
    ):
        assert after - before == {(*drills.INCIDENT_DAYS, incidents.INCIDENT_CAMPAIGN)}
    assert_same_rows(
        baseline_dfs[1].exceptAll(incident_dfs[1]).select("status").distinct(),
        [("success",)],
    )
