"""Tests for prompts, model calls and the insight table. All responses and API keys are fake."""

import io
import json
import re
import threading
import time
import uuid
from datetime import date
from itertools import permutations
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException

from funnelhouse.jobs import write_ups
from funnelhouse.operators import insights
from funnelhouse.plans import narratives
from funnelhouse.schemas import (
    INSIGHT_RESPONSES,
    MART,
    REPORT_DAYS,
    STRING,
    build_schema,
)
from funnelhouse.session import temporary_setting
from funnelhouse.sources import chat_clients, language_models
from funnelhouse.sources.language_models import ClientModel
from tests.support import NOON, assert_same_rows, noon_plus, connect_duckdb, create_df

INSIGHT_TEXT = "## 1) 오늘 요약\n- 매출 급락"


def make_scripted_model(
    call_log_dir: Path, responses_by_date: dict[str, str]
) -> ClientModel:
    """Return a stub model that responds by prompt date and fails on unknown dates.

    Each call is recorded as a file in ``call_log_dir``.
    """

    def client(model, system_prompt, prompt, temperature):
        day = re.search("event_date: (.*)", prompt)[1]
        (call_log_dir / f"{uuid.uuid4()}.call").write_text(f"{day} {temperature}")
        return responses_by_date[day]

    return ClientModel(lambda: client, "scripted", attempts=2, first_pause_seconds=0)


def read_recorded_calls(call_log_dir: Path) -> list[str]:
    return sorted(path.read_text() for path in call_log_dir.glob("*.call"))


@pytest.fixture
def days_and_mart(spark):
    days = [date(2026, 2, day) for day in (1, 2, 3, 4)]
    rows = [
        (day, "C001", 9, 3, 1, 0.3, 0.3, 2.0, 5.0, 2, 1, 1, 0.5, 7.0)
        for day in days[:3]
    ]
    return create_df(spark, [(day,) for day in days], REPORT_DAYS), create_df(
        spark, rows, MART
    )


def test_daily_insights_report_status_and_retry_only_unanswered_days(
    store, tmp_path, days_and_mart
):
    model = make_scripted_model(
        tmp_path, {"2026-02-01": INSIGHT_TEXT, "2026-02-02": "\u3000\n"}
    )
    outcomes_df = write_ups.write_daily_insights(store, *days_and_mart, model, now=NOON)
    assert_same_rows(
        outcomes_df,
        [
            (
                "2026-02-01",
                "stored",
                "매출 급락",
                "MEDIUM",
                INSIGHT_TEXT,
                "insight_20260201.md",
                NOON,
            ),
            ("2026-02-02", "empty_response", *[None] * 5),
            ("2026-02-03", "model_error", *[None] * 5),
            ("2026-02-04", "no_kpis", *[None] * 5),
        ],
    )
    assert read_recorded_calls(tmp_path) == [
        f"2026-02-0{day} 0.2" for day in (1, 2, 3, 3)
    ]
    assert [path.read_text() for path in Path(store.reports).iterdir()] == [
        INSIGHT_TEXT
    ]

    model = make_scripted_model(
        tmp_path, {f"2026-02-0{day}": "later" for day in (1, 2, 3)}
    )
    write_ups.write_daily_insights(store, *days_and_mart, model)
    assert read_recorded_calls(tmp_path) == [
        f"2026-02-0{day} 0.2" for day in (1, 2, 2, 3, 3, 3)
    ]
    summaries_df = store.published_insights().select("summary_md")
    assert_same_rows(summaries_df, [(INSIGHT_TEXT,), ("later",), ("later",)])

    write_ups.write_daily_insights(store, *days_and_mart, model, ask_again=True)
    assert_same_rows(store.published_insights().select("summary_md"), [("later",)] * 3)


def test_failed_regeneration_preserves_previous_response(
    store, tmp_path, days_and_mart
):
    working_model, failing_model = (
        make_scripted_model(tmp_path, responses)
        for responses in ({"2026-02-01": INSIGHT_TEXT}, {})
    )
    statuses = [
        min(
            write_ups.write_daily_insights(
                store, *days_and_mart, model, regenerate
            ).collect()
        ).status
        for model, regenerate in [
            (working_model, False),
            (failing_model, True),
            (failing_model, False),
        ]
    ]
    assert statuses == ["stored", "model_error", "stored"]


BATCHES = [
    [
        (1, "2026-02-01", "m", "old", noon_plus(hours=-1)),
        (2, "../x", "m", "odd date", None),
    ],
    [
        (3, "2026-02-01", "m", "tied", NOON),
        (4, "20260201", "m", "other spelling", NOON),
    ],
    [
        (5, "2026-02-01", "m", "newest\r\n", NOON),
        (6, "2026-02-01", "m", " ", noon_plus(hours=1)),
    ],
]


@pytest.mark.parametrize("order", list(permutations(range(3)))[::5])
def test_upserts_are_order_independent_and_keep_reports_in_sync(spark, store, order):
    for batch_index in order:
        write_ups.upsert_insights(
            store, create_df(spark, BATCHES[batch_index], INSIGHT_RESPONSES)
        )
    files_before = set(Path(store.insights.path).rglob("*"))
    write_ups.upsert_insights(
        store, create_df(spark, sum(BATCHES, []), INSIGHT_RESPONSES)
    )

    assert set(Path(store.insights.path).rglob("*")) == files_before
    expected = {
        "2026-02-01": "newest\r\n",
        "../x": "odd date",
        "20260201": "other spelling",
    }
    assert (
        dict(store.insights.read().select("event_date", "summary_md").collect())
        == expected
    )
    reports = {
        path.name: path.read_bytes().decode() for path in Path(store.reports).iterdir()
    }
    assert sorted(reports.values()) == sorted(expected.values())
    assert reports["insight_20260201.md"] == "newest\r\n"


def test_offline_model_output_matches_requested_format(spark, data_dir):
    texts_df = narratives.generate_insight_texts(spark, data_dir)
    assert_same_rows(
        texts_df.select("model", "status").distinct(), [("offline-template", "stored")]
    )
    responses_df = texts_df.selectExpr("*", "unix_date(event_date) AS response_id")
    assert (
        insights.check_format(responses_df).where("well_formed").count()
        == texts_df.count()
    )
    assert (
        insights.extract_action_items(responses_df).dropna().count()
        == 3 * texts_df.count()
    )


def test_transient_failure_is_retried(spark):
    def make_client():
        divisors = iter([0, 1])
        return lambda *request: f"answer {1 // next(divisors)}"

    model = ClientModel(make_client, "flaky", first_pause_seconds=0)
    requests_df = create_df(
        spark, [("flaky", "hello")], build_schema(model=STRING, prompt=STRING)
    )
    responses_df = model.answer(requests_df, insights.INSIGHT_PROMPT_CONFIG)
    assert_same_rows(responses_df, [("flaky", "hello", "answer 1", None)])


def create_requests_df(spark, count: int):
    return spark.range(count).selectExpr("'m' AS model", "string(id) AS prompt")


def test_interruption_loses_only_in_flight_responses(spark, store, tmp_path):
    def make_interrupting_model(max_calls: int) -> ClientModel:
        def client(model, system_prompt, prompt, temperature):
            if len(list(tmp_path.glob("*.call"))) >= max_calls:
                raise KeyboardInterrupt("stopped on purpose")
            (tmp_path / f"{uuid.uuid4()}.call").write_text(prompt)
            return f"answer {prompt}"

        return ClientModel(lambda: client, "m", calls_per_task=2)

    def fetch_responses(model):
        requests_df = create_requests_df(spark, 80)
        return language_models.get_or_fetch_responses(
            requests_df, insights.INSIGHT_PROMPT_CONFIG, model, store.sql_answers
        )

    with pytest.raises((PythonException, Py4JJavaError), match="stopped on purpose"):
        fetch_responses(make_interrupting_model(70))
    cached_prompts = [row.prompt for row in store.sql_answers.read().collect()]
    assert len(cached_prompts) >= 70 - 1.5 * make_interrupting_model(0).capacity(spark)

    responses_df = fetch_responses(make_interrupting_model(1000)).select(
        "prompt", "response"
    )
    assert_same_rows(responses_df, [(f"{n}", f"answer {n}") for n in range(80)])
    assert all(
        read_recorded_calls(tmp_path).count(prompt) == 1 for prompt in cached_prompts
    )


@pytest.mark.parametrize("requests, tasks", [(2, 1), (9, 5), (1000, 8)])
def test_partition_count_scales_with_request_count(spark, requests, tasks):
    model = ClientModel(chat_clients.TemplateChatClient, "m", calls_per_task=2)
    responses_df = model.answer(
        create_requests_df(spark, requests), insights.INSIGHT_PROMPT_CONFIG
    )
    assert responses_df.rdd.getNumPartitions() == tasks


def test_calls_within_task_are_concurrent_and_rate_limited(spark):
    def client(*request):
        start_time = time.monotonic()
        time.sleep(2)
        return f"{start_time} {threading.get_ident()}"

    model = ClientModel(lambda: client, "m", calls_per_task=3, calls_per_second=4)
    responses = model.answer(
        create_requests_df(spark, 3), insights.INSIGHT_PROMPT_CONFIG
    ).collect()
    start_times, thread_ids = zip(
        *(map(float, row.response.split()) for row in responses)
    )
    assert len(set(thread_ids)) == 3 and 0.4 <= max(start_times) - min(start_times) < 2


def test_hosted_client_sends_chat_request(spark, monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        return io.BytesIO(
            json.dumps({"choices": [{"message": {"content": "안녕"}}]}).encode()
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    monkeypatch.setenv(chat_clients.API_KEY_ENV_VAR, "made-up-key")
    with (
        temporary_setting(
            spark, language_models.MODEL_URL_CONF, "https://model.invalid/chat"
        ),
        temporary_setting(spark, language_models.MODEL_NAME_CONF, "writer"),
        temporary_setting(spark, language_models.SQL_MODEL_NAME_CONF, "coder"),
    ):
        model = language_models.hosted_model(spark)
        assert (
            language_models.hosted_model(
                spark, language_models.SQL_MODEL_NAME_CONF
            ).name
            == "coder"
        )

    assert model.client_factory()(model.name, "rules", "figures", 0.2) == "안녕"
    assert sent_requests[0].full_url == "https://model.invalid/chat"
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up-key"
    assert json.loads(sent_requests[0].data) == {
        "model": "writer",
        "temperature": 0.2,
        "messages": [
            {"role": "system", "content": "rules"},
            {"role": "user", "content": "figures"},
        ],
    }
