"""Test query plan and session properties that only matter on a large cluster."""

import re
from types import SimpleNamespace

import pytest

from funnelhouse import session
from funnelhouse.plans import kpis, warehouse
from funnelhouse.plans.catalog import all_plans
from funnelhouse.session import (
    materialize_lookup,
    materialize,
    get_shared_dir,
    temporary_setting,
)
from tests.support import executed_plans, get_formatted_plan, count_parquet_scans


def test_scan_uses_date_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_formatted_plan(kpis.top_campaigns_by_roas(spark, data_dir))
    pushed_filters = re.findall(
        r"PushedFilters:.*GreaterThanOrEqual\(event_date,2026-02-15\)", plan
    )
    assert len(pushed_filters) == 2
    assert (
        "struct<event_date:string,campaign_id:string,cost:double,revenue:double>"
        in plan
    )


@pytest.mark.parametrize("name", ["last_click_attribution", "ordered_user_funnel"])
def test_hot_key_detection_adds_only_one_scan(spark, awkward_dir, many_hot_keys, name):
    with executed_plans() as plans:
        all_plans()[name](spark, awkward_dir).collect()
    assert count_parquet_scans(plans, "event_ts", "event_type") == 2


def test_quality_report_scans_each_feed_once_with_date_pushdown(spark, awkward_dir):
    with executed_plans() as plans:
        warehouse.daily_quality_report(spark, awkward_dir).collect()
    assert (
        count_parquet_scans(plans, "event_date")
        == "".join(plans).count("GreaterThanOrEqual(event_date")
        == 2
    )


def test_load_parses_lines_once_without_shuffling_by_file(spark, awkward_dir):
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with executed_plans() as plans:
            warehouse.load_daily_files(spark, awkward_dir)
        (parse_plan,) = [plan for plan in plans if "split(line_text" in plan]
        for plan in (
            parse_plan,
            get_formatted_plan(warehouse.read_ad_event_files(spark, awkward_dir)),
        ):
            assert "hashpartitioning(file_id" not in plan


def test_date_filter_prunes_mart_partitions(spark, data_dir):
    single_day_df = warehouse.daily_campaign_kpi(spark, data_dir).where(
        "event_date = '2026-02-15'"
    )
    assert re.search("PartitionFilters:.*2026-02-15", get_formatted_plan(single_day_df))


@pytest.mark.parametrize(
    "name", ["top_ads_per_campaign", "revenue_change_drivers", "latest_insights"]
)
def test_top_n_applies_window_group_limit_before_shuffle(spark, data_dir, name):
    assert re.search(
        r"row_number\(\), \d, Partial",
        get_formatted_plan(all_plans()[name](spark, data_dir)),
    )


@pytest.mark.parametrize("allowed_bytes, broadcast", [(10_000, True), (100, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, monkeypatch, allowed_bytes, broadcast
):
    monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", allowed_bytes)
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined = spark.range(1000).join(materialize_lookup(spark.range(100)), "id")
        assert ("BroadcastHashJoin" in get_formatted_plan(joined)) == broadcast


def test_scratch_files_use_configured_checkpoint_dir(spark, tmp_path):
    with temporary_setting(
        spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    ):
        with temporary_setting(spark, session.CHECKPOINT_SETTING, str(tmp_path)):
            assert session.create_scratch_dir(spark, "trial").startswith(
                f"{tmp_path}/trial-"
            )
    assert b"ReliableCheckpointRDD" in materialize(spark.range(3)).rdd.toDebugString()


def test_missing_shared_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
