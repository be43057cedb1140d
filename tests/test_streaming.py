"""Tests that streaming matches batch results regardless of arrival order, batch size or restarts."""

import random
import re
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException

from funnelhouse.plans import live
from funnelhouse.schemas import ADS, PAYMENTS
from funnelhouse.session import temporary_setting
from funnelhouse.sources.inputs import INPUT_SCHEMAS
from funnelhouse.sources.streams import stream_folder
from funnelhouse.sources.tables import day_of
from funnelhouse.streaming import aggregates, changes, entities, ingest
from funnelhouse.streaming.job import STATE_STORE_CONF
from tests.support import (
    make_ad_event,
    create_ads_df,
    create_arrow_table,
    assert_same_rows,
    noon_plus,
    connect_duckdb,
    executed_plans,
    make_payment_event,
    stopping_before_write,
)

JOBS = {
    "stream_daily_campaign_kpi": (
        aggregates.StreamingMart,
        ["ad_events", "payment_events"],
    ),
    "stream_hourly_funnel": (aggregates.HourlyFunnel, ["ad_events"]),
    "stream_failure_alerts": (aggregates.FailureAlerts, ["payment_events"]),
    "stream_sql_audit": (aggregates.StreamingSqlAudit, ["ask_log"]),
    "stream_click_conversion_match": (entities.ClickConversionMatch, ["ad_events"]),
    "stream_order_status": (entities.OrderStatus, ["payment_events"]),
    "stream_user_sessions": (entities.UserSessions, ["ad_events"]),
    "stream_dedup_ad_events": (ingest.AdEventDeduplication, ["ad_events"]),
    "stream_landing_ingest": (ingest.LandingIngest, ["landing_lines", "landing_files"]),
}


class Inbox:
    """A streaming file source for one input table that reads one file per micro-batch."""

    def __init__(self, spark, folder, table: str):
        self.schema = INPUT_SCHEMAS[table]
        self.folder = folder / f"{table}.parquet"
        self.folder.mkdir()
        self.stream = stream_folder(spark, self.folder, self.schema, files_per_batch=1)

    def deliver(self, rows) -> "Inbox":
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        pyarrow.parquet.write_table(
            create_arrow_table(rows, self.schema), self.folder / filename
        )
        return self


def test_uncommitted_files_from_failed_write_are_not_published(spark, store):
    table = store.raw(ADS)
    uncommitted_dir = Path(
        table.path, "_temporary/0/task_1_0001_m_000000/day=2026-02-16"
    )
    uncommitted_dir.mkdir(parents=True)
    pyarrow.parquet.write_table(
        create_arrow_table([make_ad_event()], ADS.schema),
        uncommitted_dir / "part-0.parquet",
    )
    table.append(create_ads_df(spark, [make_ad_event()]))
    assert_same_rows(table.read(), [make_ad_event()])


@pytest.mark.parametrize("table", ["orders_staged", "orders"])
def test_order_status_recovers_from_mid_batch_failure(
    spark, tmp_path, monkeypatch, table
):
    monkeypatch.setattr(changes, "COMPACTION_INTERVAL", 1)
    inbox = Inbox(spark, tmp_path, PAYMENTS.name)
    job = entities.OrderStatus(spark, tmp_path / "job")
    job.catch_up(inbox.deliver([make_payment_event("success")]).stream)
    inbox.deliver(
        [
            make_payment_event("success"),
            make_payment_event("failed", noon_plus(days=-30)),
        ]
    )
    with stopping_before_write(table), pytest.raises(StreamingQueryException):
        job.catch_up(inbox.stream)
    expected = [
        ("O1", 2, 1, noon_plus(days=-30), noon_plus(), "success", noon_plus(), False)
    ]
    assert_same_rows(job.catch_up(inbox.stream), expected)


def test_order_status_writes_one_file_per_month_and_state_partition(spark, tmp_path):
    rows = [
        make_payment_event("success", noon_plus(days=-(n % 15)), order_id=f"O{n}")
        for n in range(300)
    ]
    job = entities.OrderStatus(spark, tmp_path / "job")
    with temporary_setting(spark, "spark.sql.shuffle.partitions", "2"):
        orders_df = job.catch_up(
            Inbox(spark, tmp_path, PAYMENTS.name).deliver(rows).stream
        )
    assert orders_df.count() == 300
    assert len(orders_df.inputFiles()) == 2


def test_order_status_reads_each_state_key_at_most_once_per_batch(spark, tmp_path):
    rows = [
        make_payment_event(status, order_id=f"O{n}")
        for n in range(50)
        for status in ("failed", "success")
    ]
    stream = Inbox(spark, tmp_path, PAYMENTS.name).deliver(rows).stream
    query = entities.OrderStatus(spark, tmp_path / "job").start(
        stream, availableNow=True
    )
    query.awaitTermination()
    state_operators = query.recentProgress[0].stateOperators
    assert sorted(op.numRowsUpdated for op in state_operators) == [50, 100]
    assert all(
        op.customMetrics["rocksdbGetCount"] <= op.numRowsUpdated
        for op in state_operators
    )


def test_order_status_drops_incomplete_and_duplicate_attempts_but_keeps_edge_cases(
    spark, tmp_path
):
    inbox = Inbox(spark, tmp_path, PAYMENTS.name)
    job = entities.OrderStatus(spark, tmp_path / "job")
    incomplete_events = [
        make_payment_event(order_id=None),
        make_payment_event(None),
        make_payment_event("failed", None),
    ]
    assert job.catch_up(inbox.deliver(incomplete_events).stream).isEmpty()
    edge_case_events = [
        make_payment_event("", datetime.max, order_id=""),
        make_payment_event("success", datetime.min),
        make_payment_event(),
    ]
    expected = [
        ("", 1, 0, datetime.max, datetime.max, "", None, False),
        ("O1", 2, 0, datetime.min, noon_plus(), "success", datetime.min, True),
    ]
    assert_same_rows(job.catch_up(inbox.deliver(edge_case_events * 2).stream), expected)


def test_order_status_resumes_from_legacy_state_config_and_daily_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(changes, "COMPACTION_INTERVAL", 1)
    first_of_month = noon_plus(days=-15)
    inbox = Inbox(spark, tmp_path, PAYMENTS.name)
    inbox.deliver(
        [
            make_payment_event("failed"),
            make_payment_event("failed", first_of_month, order_id="O2"),
        ]
    )
    with mock.patch.object(entities, "day_of", return_value=day_of("first_ts")):
        legacy_job = entities.OrderStatus(spark, tmp_path / "job")
    legacy_job.state_settings = STATE_STORE_CONF
    legacy_job.catch_up(inbox.stream)
    assert (tmp_path / "job/orders/day=2026-02-16").exists()
    inbox.deliver([make_payment_event("success", noon_plus(days=1))]).deliver(
        [make_payment_event("failed", noon_plus(days=-30))]
    )
    expected = [
        (
            "O1",
            3,
            2,
            noon_plus(days=-30),
            noon_plus(days=1),
            "success",
            noon_plus(days=1),
            False,
        ),
        ("O2", 1, 1, first_of_month, first_of_month, "failed", None, False),
    ]
    assert_same_rows(
        entities.OrderStatus(spark, tmp_path / "job").catch_up(inbox.stream), expected
    )


@pytest.mark.parametrize(
    "name, table, most_written",
    [
        ("stream_click_conversion_match", "matches", 1),
        ("stream_order_status", "orders", 1),
        ("stream_user_sessions", "sessions", 2),
        ("stream_dedup_ad_events", "ad_events", 1),
    ],
)
def test_small_late_batch_does_not_shuffle_or_rewrite_unaffected_keys(
    spark, tmp_path, name, table, most_written
):
    if name == "stream_order_status":
        history = [make_payment_event(order_id=f"O{n}") for n in range(500)]
        late_event = make_payment_event("failed", noon_plus(minutes=-5))
    else:
        history = [make_ad_event("conversion", user_id=str(n)) for n in range(500)]
        late_event = make_ad_event("click", noon_plus(minutes=-5))
    inbox = Inbox(spark, tmp_path, *JOBS[name][1]).deliver(history)
    job_dir = tmp_path / "job"
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        getattr(live, name)(spark, tmp_path, job_dir)
        files_before = set((job_dir / table).rglob("*.parquet"))
        inbox.deliver([late_event])
        with executed_plans() as plans:
            getattr(live, name)(spark, tmp_path, job_dir)

    files_after = set((job_dir / table).rglob("*.parquet"))
    assert files_before < files_after
    assert (
        sum(
            pyarrow.parquet.read_metadata(file).num_rows
            for file in files_after - files_before
        )
        == most_written
    )
    for plan in plans:
        for scan in re.finditer(r"FileScan parquet \[[^\]]*\bday#", plan):
            plan_prefix = plan[: scan.start()]
            assert plan_prefix.rfind("BroadcastHashJoin") > plan_prefix.rfind(
                "Exchange hashpartitioning"
            )


def test_later_successful_payments_retract_failure_alerts(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, PAYMENTS.name)
    job = aggregates.FailureAlerts(spark, tmp_path / "job")
    assert (
        job.catch_up(inbox.deliver([make_payment_event("failed")] * 3).stream).count()
        == 4
    )
    assert job.catch_up(
        inbox.deliver([make_payment_event("success")] * 10).stream
    ).isEmpty()


def test_late_event_merges_sessions_spanning_multiple_days(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, ADS.name)
    job = entities.UserSessions(spark, tmp_path / "job")
    long_session_events = [
        make_ad_event("impression", noon_plus() + step * timedelta(minutes=30))
        for step in range(200)
    ]
    assert (
        job.catch_up(
            inbox.deliver(
                [make_ad_event("click", noon_plus(hours=-1)), *long_session_events]
            ).stream
        ).count()
        == 2
    )
    merged_df = job.catch_up(
        inbox.deliver([make_ad_event("conversion", noon_plus(minutes=-30))]).stream
    )
    assert_same_rows(
        merged_df,
        [
            (
                "1",
                noon_plus(hours=-1),
                long_session_events[-1]["event_ts"],
                202,
                1,
                1,
                0.0,
            )
        ],
    )


def test_streams_handle_sentinel_timestamps(spark, tmp_path):
    timestamps = [datetime.min, datetime.max]
    rows = [
        make_ad_event(event_type, ts)
        for ts in timestamps
        for event_type in ("click", "conversion")
    ]
    stream = Inbox(spark, tmp_path, ADS.name).deliver(rows).stream
    matches_df = entities.ClickConversionMatch(spark, tmp_path / "matches").catch_up(
        stream
    )
    assert_same_rows(matches_df.select("delay_seconds"), [(0,), (0,)])
    sessions_df = entities.UserSessions(spark, tmp_path / "visits").catch_up(stream)
    assert_same_rows(sessions_df.select("event_count"), [(2,), (2,)])


def test_batch_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, ADS.name)
    job = aggregates.HourlyFunnel(spark, tmp_path / "job")
    job.catch_up(inbox.deliver([make_ad_event()]).stream)
    files_before = set(tmp_path.glob("job/hours/*/*"))
    job.catch_up(inbox.deliver([make_ad_event("click", noon_plus(days=-20))]).stream)
    assert files_before and files_before < set(tmp_path.glob("job/hours/*/*"))


def test_single_file_table_streams_in_multiple_batches_and_resumes(spark, tmp_path):
    ads_inbox = Inbox(spark, tmp_path, ADS.name).deliver([make_ad_event()] * 9)
    Inbox(spark, tmp_path, PAYMENTS.name).deliver([make_payment_event()] * 3)
    with stopping_before_write("_staged"), pytest.raises(StreamingQueryException):
        live.stream_daily_campaign_kpi(spark, tmp_path, tmp_path / "job")
    ads_inbox.deliver([make_ad_event()])
    mart_df = live.stream_daily_campaign_kpi(spark, tmp_path, tmp_path / "job")
    assert_same_rows(mart_df.select("impressions", "payments_total"), [(10, 3)])
    assert len(list(tmp_path.glob("job/checkpoint/commits/[0-9]"))) == 4
