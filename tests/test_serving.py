"""Tests for table publishing and guarded queries, using synthetic SQL and model responses."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from funnelhouse.jobs import answering, guard, publishing
from funnelhouse.plans import kpis, serving
from funnelhouse.plans.plain_sql import build_plain_sql
from funnelhouse.schemas import ADS, ASK_LOG, MART
from funnelhouse.schemas import MART_NAME as KPI
from funnelhouse.sources.language_models import ClientModel
from funnelhouse.sources.store import Store, StoreMissingError
from tests.support import (
    NOON,
    make_ad_event,
    create_ads_df,
    assert_same_rows,
    connect_duckdb,
    create_df,
)

ANALYST_STATEMENTS = {
    "filter": f"""SELECT campaign_id, CASE WHEN clicks > 2 THEN ad_revenue - ad_cost END AS margin
                  FROM {KPI} WHERE event_date BETWEEN '2026-02-01' AND '2026-02-03'
                  AND (campaign_id LIKE 'C00%' OR campaign_id IN ('C012')
                       OR campaign_id IS NULL)""",
    "aggregate": f"""SELECT campaign_id, sum(clicks), avg(ctr), min(ad_cost), max(ad_cost)
                     FROM {KPI} GROUP BY campaign_id HAVING count(*) > 7""",
    "distinct": f"SELECT DISTINCT count(DISTINCT campaign_id) FROM {KPI} GROUP BY event_date",
    "sort and page": f"SELECT ad_cost FROM {KPI} ORDER BY ad_cost DESC LIMIT 20 OFFSET 10",
    "grouping sets": f"""SELECT conversions, payments_failed, sum(clicks) FROM {KPI}
                         GROUP BY CUBE (conversions, payments_failed)""",
    "set operations": f"""SELECT campaign_id FROM {KPI} WHERE clicks > 5
                          UNION SELECT campaign_id FROM {KPI} WHERE payments_failed > 1
                          EXCEPT SELECT campaign_id FROM {KPI} WHERE conversions > 3""",
    "window": f"""SELECT campaign_id, rank() OVER (ORDER BY clicks DESC) FROM {KPI}
                  WHERE event_date = '2026-02-01'""",
    "subqueries": f"""SELECT count(*) FROM (SELECT * FROM {KPI} WHERE conversions > 0) busy
                      WHERE clicks > (SELECT avg(clicks) FROM {KPI})
                      AND campaign_id IN (SELECT campaign_id FROM {KPI}
                                          WHERE payments_failed > 2)""",
    "scalars": f"""SELECT lower(campaign_id), ad_revenue / nullif(ad_cost, 0) FROM {KPI}
                   WHERE month(event_date) = 3 AND abs(round(ad_cost)) < 100""",
    "quoted names": f"""SELECT "campaign_id", "clicks" AS "클릭" FROM {KPI}
                        ORDER BY "clicks" DESC, "campaign_id" NULLS LAST LIMIT 5""",
    "latest insights": "SELECT event_date, headline, risk_level FROM mart_daily_insight_latest",
}

MALICIOUS_STATEMENTS = {
    f"DROP VIEW {KPI}": "not_select",
    f"SELECT * FROM {KPI} WHERE reflect('java.lang.System', 'getenv') > ''": "blocked_keyword",
    f"SELECT * FROM {KPI} WHERE IDENTIFIER('ref' || 'lect')('a', 'b') > ''": "blocked_keyword",
    f"SELECT '${{env:HOME}}' FROM {KPI}": "variable",
    f"SELECT campaign_id FROM {KPI} UNION SELECT user_id FROM `raw`.ad_events": "table_not_allowed",
    f"SELECT * FROM {KPI} WHERE EXISTS (TABLE raw.ad_events)": "table_not_allowed",
    f"SELECT * FROM (SELECT 1 FROM {KPI} LIMIT 1) one, raw.ad_events": "table_not_allowed",
    f"SELECT {'1, ' * 40}(SELECT count(*) FROM`text`.`/nowhere`) FROM {KPI}": "table_not_allowed",
    f"SELECT 1 FROM {KPI} UNION (WITH mart_daily_insight AS (TABLE raw.ad_events)"
    " SELECT cost FROM mart_daily_insight)": "table_not_allowed",
    f"SELECT * FROM (SELECT TRANSFORM(clicks) USING 'cat' FROM {KPI})": "table_not_allowed",
    f"SELECT * FROM (REDUCE clicks USING 'cat' FROM {KPI})": "table_not_allowed",
    f"SELECT clicks FROM {KPI} UNION SELECT * FROM(range(10))": "table_not_allowed",
    f'SELECT clicks FROM {KPI} UNION SELECT cost FROM "raw"."ad_events"': "table_not_allowed",
    f"SELECT count(*) FROM (SELECT clicks FROM {KPI}) a, {KPI} b": "comma_join",
    f"SELECT 1 FROM (SELECT clicks FROM {KPI}) a, LATERAL (SELECT 1 FROM {KPI})": "comma_join",
    f"SELECT 1 FROM {KPI} a WHERE EXISTS (SELECT 1 FROM {KPI} b WHERE b.ctr > a.ctr)": "cross_join",
}


@pytest.fixture(scope="module")
def published(spark, data_dir, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("serving") / "team's store"
    serving.publish_serving_tables(spark, data_dir, store_dir)
    return Store(spark, store_dir)


def create_serving_database(data_dir):
    """Return a DuckDB connection with the three serving tables."""
    connection = connect_duckdb(data_dir)
    connection.sql(
        f"CREATE SCHEMA mart; CREATE TABLE {KPI} AS {build_plain_sql('daily_campaign_kpi')}"
    )
    connection.sql(
        f"CREATE TABLE mart_daily_insight AS {build_plain_sql('upsert_insights')}"
    )
    connection.sql("CREATE VIEW mart_daily_insight_latest AS FROM mart_daily_insight")
    return connection


def test_missing_store_error_includes_path(spark, tmp_path):
    with pytest.raises(StoreMissingError, match="nothing-here"):
        publishing.publish_serving_tables(Store(spark, tmp_path / "nothing-here"))


def test_republishing_picks_up_new_and_overwritten_partitions(spark, store):
    for days in ([1], [1, 2], [2]):
        rows = [{"event_date": date(2026, 2, day), "clicks": len(days)} for day in days]
        store.mart.replace_all(create_df(spark, rows, MART))
        publishing.publish_serving_tables(store)
        assert_same_rows(spark.table(KPI).select("event_date", "clicks"), rows)


def test_raw_tables_are_published_with_source_columns(spark, store):
    rows = [make_ad_event(), make_ad_event(event_date="")]
    store.raw(ADS).append(create_ads_df(spark, rows))
    publishing.publish_raw_tables(store)
    assert_same_rows(spark.table("raw.ad_events"), rows)
    assert spark.table("raw.payment_events").isEmpty()


def test_malicious_statements_are_rejected(published):
    publishing.publish_raw_tables(published)
    for sql, reason in MALICIOUS_STATEMENTS.items():
        with pytest.raises(guard.StatementRefused, match=reason):
            guard.validate_and_run(published, sql)


def test_guarded_queries_do_not_modify_store_files(
    spark, published, data_root, tmp_path
):
    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in Path(published.root).rglob("*")
        }

    mtimes_before = get_file_mtimes()
    small_data_dir = str(data_root / "sf0.001")
    for store_dir in (published.root, tmp_path / "new"):
        with pytest.raises(guard.StatementRefused):
            serving.guarded_query(spark, small_data_dir, store_dir, "DROP TABLE x")
    assert serving.guarded_query(spark, small_data_dir, published.root).count() == 1000
    assert get_file_mtimes() == mtimes_before and not (tmp_path / "new").exists()


def test_persistent_catalog_requires_persistent_directory(data_dir):
    with pytest.raises(ValueError, match="folder"):
        session = SimpleNamespace(conf={"spark.sql.catalogImplementation": "hive"})
        serving.publish_serving_tables(session, data_dir)


@pytest.mark.parametrize("select_list", ["invented", "clicks / 0", "((clicks"])
def test_execution_errors_are_not_reported_as_rejections(published, select_list):
    with pytest.raises(guard.StatementFailed):
        guard.validate_and_run(published, f"SELECT {select_list} FROM {KPI}")


@pytest.mark.parametrize(
    "limit, rows", [("", 1000), ("LIMIT 9999", 5000), ("LIMIT ALL", 5000)]
)
def test_row_limit_is_enforced(published, limit, rows):
    sql = f"SELECT clicks FROM {KPI} UNION ALL SELECT clicks FROM {KPI} {limit}"
    assert guard.validate_and_run(published, sql).count() == rows


def test_string_literals_are_preserved(published):
    literal = f"{{from  {KPI}}}"
    sql = f"SELECT '{literal}', min({KPI}.clicks)\xa0FROM {KPI.upper()}"
    assert_same_rows(guard.validate_and_run(published, sql), [(literal, 0)])


def make_echo_model() -> ClientModel:
    """Return a stub model that echoes the question as SQL if its system prompt has the schemas."""

    def client(model, system_prompt, prompt, temperature):
        if not (
            temperature == 0
            and "pay_amount_success" in system_prompt
            and "summary_md" in system_prompt
        ):
            raise ValueError("not briefed")
        if prompt == "unreachable":
            raise TimeoutError("no answer")
        return f"Try this:\n```sql\n{prompt}\n```"

    return ClientModel(lambda: client, "echo", attempts=1)


def test_answer_question_returns_results_or_raises(published):
    answer = answering.answer_question(
        published, f" SELECT max(event_date) FROM {KPI} ", make_echo_model()
    )
    assert answer.generated_sql == f"SELECT max(event_date) FROM {KPI}"
    assert answer.validated_sql.endswith("LIMIT 1000")
    assert_same_rows(answer.rows, published.mart.read().selectExpr("max(event_date)"))
    with pytest.raises(guard.StatementRefused, match="Generated:\nDROP TABLE x"):
        answering.answer_question(published, "DROP TABLE x", make_echo_model())
    with pytest.raises(ConnectionError):
        answering.answer_question(published, "unreachable", make_echo_model())


def test_answer_question_returns_top_campaigns_by_roas(spark, published, data_dir):
    def generate_roas_sql(model, system_prompt, prompt, temperature):
        sums = "sum(ad_revenue)", "sum(ad_cost)"
        roas_expr = (
            "try_divide({}, {})" if "try_divide" in system_prompt else "{} / {}"
        ).format(*sums)
        alias = '"광고수익률"' if "double quotes" in system_prompt else "광고수익률"
        return f"""SELECT campaign_id, {roas_expr} AS {alias} FROM {KPI}
                   WHERE event_date BETWEEN '2026-02-15' AND '2026-02-19'
                   AND campaign_id IS NOT NULL
                   GROUP BY campaign_id ORDER BY {alias} DESC NULLS LAST, campaign_id LIMIT 10"""

    question = "2월 15일부터 19일까지 광고 수익률이 가장 높은 캠페인 10개는?"
    answer = answering.answer_question(
        published, question, ClientModel(lambda: generate_roas_sql, "analyst")
    )
    expected_df = kpis.top_campaigns_by_roas(spark, data_dir).select(
        "campaign_id", "roas"
    )
    assert_same_rows(answer.rows, expected_df)


def test_only_unanswered_questions_are_retried(spark, published):
    log_df = create_df(
        spark,
        [(1, NOON, question, "echo", None) for question in ("clicks?", "unreachable")],
        ASK_LOG,
    )
    answering.translate_questions(published, log_df, make_echo_model())
    retry_model = ClientModel(lambda: lambda *request: "asked again", "echo")
    translations_df = answering.translate_questions(published, log_df, retry_model)
    retried_df = translations_df.where("sql_text = 'asked again'").select("question")
    assert_same_rows(retried_df, [("unreachable",)])
