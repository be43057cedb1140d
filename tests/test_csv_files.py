"""Test reading and writing CSV files on disk. The malformed lines are synthetic test data."""

import random
import re
from datetime import date

import pyarrow.parquet
import pytest

from funnelhouse import session
from funnelhouse.jobs.restoring import restore_store
from funnelhouse.operators import timeline
from funnelhouse.operators.deliveries import RequestedLoads, read_feed
from funnelhouse.schemas import ADS, PAYMENTS
from funnelhouse.session import temporary_setting
from funnelhouse.sources.csv_export import UNDATED, read_daily_csv, write_daily_csv
from funnelhouse.sources.landing import read_landing_folder, build_load_requests
from tests.support import (
    make_ad_event,
    create_ads_df,
    create_arrow_table,
    assert_same_rows,
    noon_plus,
    executed_plans,
    make_payment_event,
    create_payments_df,
    get_formatted_plan,
    count_parquet_scans,
)

EDGE_CASE_TEXTS = [
    *(
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\slash\\",
        '\\"',
        " padded ",
        " ",
        "\t",
        "#hash",
    ),
    *(
        "line\nfeed",
        "\n",
        "carriage\rreturn",
        "both\r\nends",
        "\r",
        '"\n\n"',
        "한국 😀",
        "NA",
        "null",
    ),
    *("nul\0byte", "\ufeffmark", "x" * 100_000),
]
EDGE_CASE_ADS = [
    make_ad_event(
        "click",
        noon_plus(microseconds=index),
        ad_id=text,
        cost=0.1 + 0.2,
        revenue=-1e-300,
    )
    for index, text in enumerate(EDGE_CASE_TEXTS)
]


def test_export_round_trips_edge_case_values(spark, tmp_path):
    rows = [*EDGE_CASE_ADS, make_ad_event(None, None, cost=None, revenue=float("inf"))]
    write_daily_csv(
        create_ads_df(spark, [*rows, make_ad_event(user_id="")]), tmp_path, ADS
    )
    exported = read_daily_csv(spark, tmp_path, ADS).drop("date_key")
    assert_same_rows(exported, [*rows, make_ad_event(user_id=None)])


def test_export_overwrites_matching_partitions_and_separates_undated_rows(
    spark, tmp_path
):
    next_day_event = make_ad_event("click", noon_plus(days=1))
    write_daily_csv(
        create_ads_df(
            spark,
            [make_ad_event(), next_day_event, make_ad_event(event_date="2026-2-1")],
        ),
        tmp_path,
        ADS,
    )
    write_daily_csv(create_ads_df(spark, [make_ad_event("conversion")]), tmp_path, ADS)

    exported = read_daily_csv(spark, tmp_path, ADS).drop("date_key")
    assert_same_rows(exported, [make_ad_event("conversion"), next_day_event])
    (undated_file,) = tmp_path.glob(f"ad_events/date_key={UNDATED}/*.csv")
    header, line = undated_file.read_text().splitlines()
    assert header == ",".join(ADS.columns) and line.startswith("2026-2-1,")


def test_export_splits_large_daily_file_into_part_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "SMALL_SPLIT_BYTES", 10_000)
    rows = [make_ad_event(user_id=str(index)) for index in range(2000)]
    source = str(tmp_path / "day.parquet")
    pyarrow.parquet.write_table(
        create_arrow_table(rows, ADS.schema), source, row_group_size=100
    )
    with temporary_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k"
    ):
        write_daily_csv(spark.read.parquet(source), tmp_path, ADS)
    assert len(list(tmp_path.glob("ad_events/*/*.csv"))) > 1
    assert_same_rows(read_daily_csv(spark, tmp_path, ADS).drop("date_key"), rows)


def test_export_loads_when_records_span_input_splits(spark, tmp_path):
    rows = EDGE_CASE_ADS[:-1] * 5
    write_daily_csv(create_ads_df(spark, rows), tmp_path, ADS)
    with temporary_setting(spark, "spark.sql.files.maxPartitionBytes", "211"):
        landing = read_landing_folder(spark, tmp_path)
    assert_same_rows(read_feed(landing, ADS).select(ADS.columns), rows)


def test_long_multiline_record_loads_intact(spark, tmp_path):
    rows = [make_ad_event(ad_id="x\n" * 100_001), make_ad_event("click")]
    write_daily_csv(create_ads_df(spark, rows), tmp_path, ADS)
    assert_same_rows(
        read_feed(read_landing_folder(spark, tmp_path), ADS).select(ADS.columns), rows
    )


def assemble_reference_records(lines: list[str]) -> list[str]:
    field_re = '("([^"]|"")*+"|[^,"]*+)'
    complete_re = f"{field_re}(,{field_re})*"
    unclosed_re = f'({field_re},)*"([^"]|"")*'
    records, pending = [], []
    for line in lines:
        if pending and not re.fullmatch(
            f"{complete_re}|{unclosed_re}", "\n".join([*pending, line])
        ):
            records, pending = records + pending, []
        pending.append(line)
        if not re.fullmatch(unclosed_re, "\n".join(pending)):
            records = [*records, "\n".join(pending)]
            pending = []
    return records + pending


def test_unbalanced_quotes_do_not_merge_lines_into_malformed_records(spark, tmp_path):
    rng = random.Random(3)
    fuzzed_lines = [
        "".join(rng.choices('""",,ab', k=rng.randrange(5))) for _ in range(600)
    ]
    unclosed_lines = ['"stray', *["line"] * 9]
    for day, lines in ((16, fuzzed_lines), (17, unclosed_lines)):
        (tmp_path / f"ad_events_202602{day}.csv").write_text(
            "\n".join(["header", *lines, ""])
        )
    with temporary_setting(spark, "spark.sql.files.maxPartitionBytes", "211"):
        records = read_landing_folder(spark, tmp_path).lines.select("line_text")
    assert_same_rows(
        records,
        [(text,) for text in assemble_reference_records(fuzzed_lines) + unclosed_lines],
    )


def test_record_boundary_detection_uses_only_quoted_lines(spark, tmp_path, monkeypatch):
    calls, original_running = [], timeline.running

    def spy_running(df, *args, **kwargs):
        calls.append((df.count(), "line_text" in df.columns))
        return original_running(df, *args, **kwargs)

    monkeypatch.setattr(timeline, "running", spy_running)
    records = [*["a,b"] * 500, 'a,"one\ntwo\nthree"', *["c,d"] * 500]
    (tmp_path / "ad_events_20260216.csv").write_text("\n".join(["header", *records]))
    lines = read_landing_folder(spark, tmp_path).lines.orderBy("line_id")
    assert [line.line_text for line in lines.collect()] == records
    assert set(calls) == {(2, False)}


@pytest.mark.parametrize("allowed_bytes", [session.MAX_BROADCAST_BYTES, 0])
def test_variable_length_records_are_assembled_with_or_without_broadcast(
    spark, tmp_path, monkeypatch, allowed_bytes
):
    monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", allowed_bytes)
    header = '"two\nlines",name'
    records = [
        text
        for size in range(70)
        for text in ('"' + "x\n" * size + '"', f"plain,{size}")
    ]
    (tmp_path / "ad_events_20260216.csv").write_text("\n".join([header, *records]))
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with temporary_setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
            landing = read_landing_folder(spark, tmp_path)
        assert_same_rows(landing.files.select("header_line"), [(header,)])
        assert_same_rows(
            landing.lines.select("line_text"), [(text,) for text in records]
        )


@pytest.mark.parametrize("allowed_bytes", [session.MAX_BROADCAST_BYTES, 0])
def test_headers_and_records_are_preserved_with_or_without_unclosed_quotes(
    spark, tmp_path, monkeypatch, allowed_bytes
):
    monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", allowed_bytes)
    files = {
        20260216: ["spanning", '"a\n\nb"', "", '"a\n\nb"', "c"],
        20260217: ["plain", '"a,b"', "", "c", "c"],
        20260218: ['"never closed', "c"],
        20260219: ["", "c"],
        20260220: ["header alone"],
        20260221: [],
    }
    for key, records in files.items():
        (tmp_path / f"ad_events_{key}.csv").write_text(
            "".join(f"{text}\r\n" for text in records)
        )
    landing = read_landing_folder(spark, tmp_path)
    headers = [(key, records[0]) for key, records in files.items() if records]
    assert_same_rows(landing.files.select("run_id", "header_line"), headers)
    lines = landing.lines.join(landing.files, "file_id").select("run_id", "line_text")
    assert_same_rows(
        lines, [(key, text) for key, records in files.items() for text in records[1:]]
    )
    assert ("NOT file_opens" in get_formatted_plan(landing.lines)) == (
        allowed_bytes == 0
    )


@pytest.fixture
def folder(tmp_path):
    files = {
        "payment_events_20260216.csv": (
            '\ufeffSTATUS,"amount",remark,status,event_date,event_ts,order_id,user_id,campaign_id,'
            "currency,fail_reason\r\n"
            + 'success,1e1,"a, b",x,2026-02-16,2026-02-16T12:00:00,O1,1,C001,KRW,""\r\n\r\n'
            * 30
        ),
        "ad_events_20260216.csv": ",".join(ADS.columns),
        "payment_events_20260217.csv": ",".join(PAYMENTS.columns)
        + '\n"cut,short\n,noon,,,,,,,\n',
        "ad_events_20260217.csv": ",".join(ADS.columns) + "\n",
        "payment_events_20260218.csv": "event_date\n2026-02-18\n",
        "ad_events_20260218.csv.tmp": ",".join(ADS.columns),
    }
    landing_dir = tmp_path / "landing zone"
    landing_dir.mkdir()
    for name, text in files.items():
        (landing_dir / name).write_bytes(text.encode())
    return landing_dir


def test_each_file_is_parsed_with_its_own_header(spark, folder):
    with temporary_setting(spark, "spark.sql.files.maxPartitionBytes", "300"):
        lines = read_feed(read_landing_folder(spark, folder), PAYMENTS)
    assert_same_rows(
        lines.where("problem IS NULL").select(PAYMENTS.columns),
        [make_payment_event()] * 30,
    )
    parse_errors = lines.select("problem").dropna()
    assert_same_rows(
        parse_errors, [("bad_shape",), ("bad_value",), ("missing_column",)]
    )


@pytest.mark.parametrize(
    "verdicts",
    [{16: "ok", 17: "bad_line", 18: "missing_file"}, {20: "missing_file"}, {}],
)
def test_landing_dates_are_validated_as_load_runs(spark, folder, verdicts):
    days = [date(2026, 2, day) for day in verdicts]
    loads = RequestedLoads(
        build_load_requests(spark, days), read_landing_folder(spark, folder, days)
    )
    validated_runs = loads.judge().collect()
    assert {run.run_date.day: run.verdict for run in validated_runs} == verdicts


def test_restore_discovers_dates_and_is_idempotent(store, folder):
    (folder / "ad_events_20260230.csv").write_text("no such date")
    expected = [
        (date(2026, 2, 16), "loaded", 0, 30, 1, 0, 0, 0.0, 300.0),
        (date(2026, 2, 17), "bad_line", *[None] * 7),
        (date(2026, 2, 18), "missing_file", *[None] * 7),
    ]
    for _ in range(2):
        assert_same_rows(restore_store(store, folder), expected)
    assert_same_rows(store.raw(PAYMENTS).read(), [make_payment_event()] * 30)


def test_restore_avoids_sorting_lines_and_shuffling_events(store, folder):
    with executed_plans() as plans:
        restore_store(store, folder)
    assert not re.search("SortAggregate.*line_text", "\n".join(plans))
    raw_writes = [plan for plan in plans if "AS day#" in plan]
    assert len(raw_writes) == 2 and not any("Exchange" in plan for plan in raw_writes)


def test_restore_preserves_edge_case_rows_without_redundant_scans(
    spark, store, tmp_path
):
    ads = [
        make_ad_event(ad_id="a\r\n\nb"),
        make_ad_event(None, None, campaign_id=None, ad_id=None, cost=None),
    ] * 2
    payments = [
        make_payment_event("failed", order_id=None, fail_reason="no\nfunds"),
        make_payment_event(),
        make_payment_event(),
    ]
    export_dir = tmp_path / "export"
    write_daily_csv(
        create_ads_df(
            spark, [*ads, make_ad_event(user_id=""), make_ad_event(event_date=None)]
        ),
        export_dir,
        ADS,
    )
    write_daily_csv(create_payments_df(spark, payments), export_dir, PAYMENTS)
    with executed_plans() as plans:
        totals = restore_store(store, export_dir).collect()
    assert_same_rows(totals, [(date(2026, 2, 16), "loaded", 5, 3, 2, 3, 23, 0.0, 20.0)])
    assert_same_rows(store.raw(ADS).read(), [*ads, make_ad_event(user_id=None)])
    assert_same_rows(store.raw(PAYMENTS).read(), payments)
    # Staged lines are scanned once each for numbering, quote detection, assembly and parsing.
    assert count_parquet_scans(plans, "split_start") == 4
    # Parsed lines are scanned once for quarantining and once for counting.
    assert count_parquet_scans(plans, "run_id", ",reason") == 2
