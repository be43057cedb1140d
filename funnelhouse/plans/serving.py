"""Plans that publish the serving tables and answer questions from them."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelhouse.jobs import answering, guard, publishing, write_ups
from funnelhouse.operators.questions import build_sql_replay_model
from funnelhouse.plans.common import build_mart_from_events, open_store
from funnelhouse.session import run_concurrently
from funnelhouse.sources.inputs import read_table
from funnelhouse.sources.language_models import ClientModel, LanguageModel
from funnelhouse.sources.store import Store

BUSIEST_DAYS_RESPONSE = """\
These are the campaign days with the most clicks, and what each earned over its cost.
```sql
SELECT event_date, campaign_id, clicks, ad_revenue - ad_cost AS margin
FROM mart.daily_campaign_kpi
WHERE event_date IS NOT NULL AND campaign_id IS NOT NULL
ORDER BY clicks DESC, event_date, campaign_id;
```"""

BEST_RETURN_QUESTION = (
    "2026년 2월 15일부터 19일까지 광고비 대비 매출이 가장 높은 캠페인 10개는?"
)
BEST_RETURN_SQL = (
    'SELECT "campaign_id", SUM(ad_revenue) AS "매출", '
    "SUM(ad_revenue) / NULLIF(SUM(ad_cost), 0) AS roas FROM mart.daily_campaign_kpi "
    "WHERE event_date BETWEEN '2026-02-15' AND '2026-02-19' "
    'AND "campaign_id" IS NOT NULL GROUP BY "campaign_id" '
    'ORDER BY "roas" DESC NULLS LAST, "campaign_id" LIMIT 10;'
)


def _stub_translator(model: str, system: str, prompt: str, temperature: float) -> str:
    return f"```sql\n{BEST_RETURN_SQL}\n```" if prompt == BEST_RETURN_QUESTION else ""


def _open_store_with_mart(
    spark: SparkSession, data_dir: str, folder: str | None
) -> Store:
    store = open_store(spark, folder)
    if not store.mart.is_complete() and not store.mart.days():
        store.mart.replace_all(build_mart_from_events(spark, data_dir))
    return store


def publish_serving_tables(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and publish the serving tables, then summarize each by querying its catalog name.

    The catalog entries point at this store, so a persistent catalog requires a ``folder``.
    """
    if (
        folder is None
        and spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
    ):
        raise ValueError(
            "A lasting catalog must not point at a temporary store: give a folder."
        )
    store = open_store(spark, folder)
    run_concurrently(
        spark,
        lambda: store.mart.replace_all(build_mart_from_events(spark, data_dir)),
        lambda: write_ups.upsert_insights(
            store, read_table(spark, data_dir, "insight_responses")
        ),
    )
    publishing.publish_serving_tables(store)

    def summarize_table(name: str) -> DataFrame:
        table = spark.table(name)
        return table.agg(
            F.lit(name).alias("table_name"),
            F.lit(",".join(table.columns)).alias("column_names"),
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT event_date) AS day_count"),
            F.expr("string(min(event_date)) AS first_day"),
            F.expr("string(max(event_date)) AS last_day"),
        )

    return reduce(DataFrame.unionByName, map(summarize_table, publishing.SERVING_NAMES))


def guarded_query(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    text: str = BUSIEST_DAYS_RESPONSE,
) -> DataFrame:
    """Validate the SQL in a model response and run it read-only, building the mart if missing."""
    statement = guard.validate_statement(spark, text)
    return statement.run(_open_store_with_mart(spark, data_dir, folder))


def ask_question(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    question: str = BEST_RETURN_QUESTION,
    translator: LanguageModel | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Answer a question, returning numbered rows with the generated and the executed SQL.

    ``translator`` defaults to a stub that only handles the default question. ``names`` renames
    the result columns; their original names are listed in ``column_names``.
    """
    if translator is None:
        translator = ClientModel(lambda: _stub_translator, "stand-in")
        names = names or ("campaign_id", "ad_revenue", "roas")
    store_factory = partial(_open_store_with_mart, spark, data_dir, folder)
    answer = answering.answer_with_lazy_store(
        spark, store_factory, question, translator
    )
    row_number = F.row_number().over(Window.orderBy(F.monotonically_increasing_id()))
    return answer.rows.toDF(*(names or answer.rows.columns)).select(
        row_number.alias("place"),
        "*",
        F.lit(answer.generated_sql).alias("generated_sql"),
        F.lit(answer.validated_sql).alias("safe_sql"),
        F.lit(",".join(answer.rows.columns)).alias("column_names"),
    )


def questions_to_sql(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Translate each distinct logged question to SQL by replaying the logged model responses."""
    store = open_store(spark, folder)
    ask_log = read_table(spark, data_dir, "ask_log")
    answers = answering.translate_questions(
        store, ask_log, build_sql_replay_model(ask_log)
    )
    return answers.select("model", "question", "requests", "sql_text")
