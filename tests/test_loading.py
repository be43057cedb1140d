"""Test loads, mart refreshes and the daily batch: reruns, empty reloads and crashes at each stage."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import NumberFormatException

from funnelhouse.jobs import daily_batch, loading, mart_refresh
from funnelhouse.operators.mart import daily_campaign_kpi
from funnelhouse.plans import warehouse
from funnelhouse.schemas import ADS, LANDING_FILES, LANDING_LINES, LOAD_RUNS, PAYMENTS
from funnelhouse.sources.landing import LandingData
from funnelhouse.sources.language_models import OFFLINE_TEMPLATE_MODEL
from funnelhouse.sources.store import Store
from tests.support import (
    SimulatedCrash,
    make_ad_event,
    create_ads_df,
    assert_same_rows,
    noon_plus,
    create_df,
    make_payment_event,
    create_payments_df,
    stopping_before_write,
)

KEPT, RELOADED, EMPTIED, NEW = (date(2026, 2, day) for day in (16, 17, 18, 19))

OLD_ADS = [
    *(make_ad_event("click", noon_plus(days=day), cost=1.0) for day in range(3)),
    make_ad_event(event_date=""),
]
OLD_PAYMENTS = [make_payment_event("success", noon_plus(days=day)) for day in range(3)]
NEW_ADS = [
    make_ad_event("conversion", noon_plus(days=day), campaign_id="C002", revenue=5.0)
    for day in (1, 3)
]
NEW_PAYMENTS = [make_payment_event("failed", noon_plus(days=1), campaign_id="C002")]

# The first run is rejected for a row with a mismatched date. The second is superseded by the third.
DELIVERIES = [
    (KEPT, [make_ad_event(), make_ad_event(event_date="2026-02-15")], []),
    (RELOADED, [make_ad_event("click", noon_plus(days=1), cost=9.0)], []),
    (RELOADED, NEW_ADS[:1], NEW_PAYMENTS),
    (EMPTIED, [], []),
    (NEW, NEW_ADS[1:], []),
]
FINAL_ADS = [OLD_ADS[0], OLD_ADS[3], *NEW_ADS]
FINAL_PAYMENTS = [OLD_PAYMENTS[0], *NEW_PAYMENTS]


def deliver(spark, deliveries=DELIVERIES):
    runs, files, lines = [], [], []
    for run_id, (day, *events) in enumerate(deliveries):
        runs.append((run_id, day, datetime(2026, 3, 1), True))
        for feed, rows in zip((ADS, PAYMENTS), events):
            file_name = f"{feed.name}_{day:%Y%m%d}.csv"
            files.append((len(files), run_id, file_name, ",".join(feed.columns)))
            for row in rows:
                line_text = ",".join(
                    "" if value is None else str(value) for value in row.values()
                )
                lines.append((len(lines), len(files) - 1, line_text))
    landing = LandingData(
        create_df(spark, files, LANDING_FILES), create_df(spark, lines, LANDING_LINES)
    )
    return create_df(spark, runs, LOAD_RUNS), landing


@pytest.fixture
def history(spark, store):
    loading.import_history(
        store, create_ads_df(spark, OLD_ADS), create_payments_df(spark, OLD_PAYMENTS)
    )
    mart_refresh.rebuild_mart(store)
    return store


def assert_final_state(store) -> None:
    ads, payments = store.events()
    assert_same_rows(ads, FINAL_ADS)
    assert_same_rows(payments, FINAL_PAYMENTS)
    assert_same_rows(store.mart.read(), daily_campaign_kpi(ads, payments))


def list_partition_files(store, day: date) -> set[Path]:
    layers = [Path(store.root, "raw"), Path(store.root, "mart")]
    return {path for layer in layers for path in layer.glob(f"*/*{day}/*")}


def test_load_overwrites_only_its_partitions_and_is_idempotent(spark, history):
    original_files = list_partition_files(history, KEPT)
    for _ in range(2):
        assert loading.load_runs(history, *deliver(spark)) == {
            RELOADED: 2,
            EMPTIED: 3,
            NEW: 4,
        }
        assert sorted(mart_refresh.refresh_mart(history)) == [RELOADED, EMPTIED, NEW]
        assert_final_state(history)
    assert mart_refresh.refresh_mart(history) == []
    assert original_files and list_partition_files(history, KEPT) == original_files


def test_reimport_does_not_overwrite_later_loads(spark, history):
    loading.load_runs(history, *deliver(spark))
    loading.import_history(
        history, create_ads_df(spark, OLD_ADS), create_payments_df(spark, OLD_PAYMENTS)
    )
    assert_same_rows(history.raw(ADS).read(), FINAL_ADS)


def test_import_selects_columns_by_name_and_casts_strictly(spark, store):
    string_df = create_ads_df(spark, [make_ad_event()]).selectExpr(
        *(f"string({c}) AS {c}" for c in ADS.columns[::-1])
    )
    payments = create_payments_df(spark, [])
    with pytest.raises(NumberFormatException):
        loading.import_history(store, string_df.replace("0.0", "free"), payments)
    loading.import_history(store, string_df.selectExpr("*", "1 AS extra"), payments)
    assert_same_rows(store.raw(ADS).read(), [make_ad_event()])


def test_corrected_delivery_clears_quarantined_lines(spark, store):
    assert loading.load_runs(store, *deliver(spark, DELIVERIES[:1])) == {}
    rejected_df = store.refused_lines.read().select("file_name", "line_id", "reason")
    assert_same_rows(rejected_df, [("ad_events_20260216.csv", 1, "stray_date")])
    assert store.raw(ADS).read().isEmpty()

    assert loading.load_runs(
        store, *deliver(spark, [(KEPT, [make_ad_event()], [])])
    ) == {KEPT: 0}
    assert store.refused_lines.read().isEmpty()


def test_full_rebuild_matches_incremental_refresh(spark, awkward_dir, tmp_path):
    refreshed = warehouse.refresh_reloaded_days(spark, awkward_dir, tmp_path).collect()
    store = Store(spark, tmp_path)
    mart_refresh.rebuild_mart(store)
    assert_same_rows(store.mart.read(), [row[:-1] for row in refreshed])


def test_interrupted_refresh_resumes_without_landing_files(spark, history):
    loading.load_runs(history, *deliver(spark))
    with stopping_before_write("mart/daily_campaign_kpi"), pytest.raises(
        SimulatedCrash
    ):
        mart_refresh.refresh_mart(history)
    mart_refresh.refresh_mart(history)
    assert_final_state(history)


@pytest.mark.parametrize(
    "table",
    ["raw/payment_events", "logs/loads", "logs/mart_refreshes", "mart/daily_insight"],
)
def test_daily_batch_recovers_from_crash(spark, history, table):
    batch_args = (*deliver(spark), history.root, OFFLINE_TEMPLATE_MODEL)
    with stopping_before_write(table), pytest.raises(SimulatedCrash):
        daily_batch.run_daily_batch(*batch_args)

    summary = daily_batch.run_daily_batch(*batch_args)

    assert_final_state(history)
    assert_same_rows(
        summary.drop("headline"),
        [
            (KEPT, "failed", None, None, None, None, None, None, None),
            (RELOADED, "done", 2, 1, 1, 1, 100, 5.0, "LOW"),
            (EMPTIED, "done", 3, 0, 0, 0, 0, 0.0, None),
            (NEW, "done", 4, 1, 0, 1, 60, 5.0, "LOW"),
        ],
    )
    assert history.insights.read().count() == 2
    assert sorted(path.name for path in Path(history.reports).iterdir()) == [
        *(f"dq_report_202602{day}.md" for day in (17, 18, 19)),
        *(f"insight_202602{day}.md" for day in (17, 19)),
    ]
