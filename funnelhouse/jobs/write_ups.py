"""Generate daily LLM summaries and update the insights table and its reports."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.dates import format_iso_date, utc_now
from funnelhouse.functions.markdown import report_name
from funnelhouse.functions.text import has_content
from funnelhouse.operators import insights
from funnelhouse.schemas import LONG, TIMESTAMP
from funnelhouse.session import materialize, run_concurrently
from funnelhouse.sources.language_models import LanguageModel, get_or_fetch_responses
from funnelhouse.sources.reports import write_reports
from funnelhouse.sources.store import Store
from funnelhouse.sources.tables import is_in_days, collect_distinct_days


def generate_summaries(
    store: Store, prompts: DataFrame, model: LanguageModel, ask_again: bool = False
) -> DataFrame:
    """Send uncached prompts to ``model`` and return both cached and new responses.

    ``status`` is 'stored' when there is a ``summary_md``, otherwise 'empty_response' or
    'model_error'. Failed dates are retried on the next run.
    """
    requests = prompts.select("event_date", "prompt", F.lit(model.name).alias("model"))
    responses = get_or_fetch_responses(
        requests,
        insights.INSIGHT_PROMPT_CONFIG,
        model,
        store.insight_answers,
        ask_again,
    )
    has_response = has_content("response")
    failure_status = F.expr("if(error IS NULL, 'empty_response', 'model_error')")
    return responses.select(
        "event_date",
        "model",
        F.when(has_response, "stored").otherwise(failure_status).alias("status"),
        F.when(has_response, F.col("response")).alias("summary_md"),
        "error",
        "answered_at",
    )


def write_daily_insights(
    store: Store,
    report_dates: DataFrame,
    mart: DataFrame,
    model: LanguageModel,
    ask_again: bool = False,
    now: datetime | None = None,
) -> DataFrame:
    """Generate a summary for each ``report_date``, overwriting its insight row and report.

    ``mart`` must cover the week before each date. A date without KPIs gets the status 'no_kpis'
    and skips the model call. A date with no usable response keeps its existing data. A rerun with
    unchanged metrics reuses the cached response unless ``ask_again`` is set.
    """
    requested_dates = report_dates.selectExpr("report_date AS event_date").distinct()
    prompts = insights.build_insight_prompts(mart).join(
        requested_dates, "event_date", "left_semi"
    )
    summaries = generate_summaries(store, prompts, model, ask_again)
    insight_columns = {
        "headline": F.col("headline"),
        "risk_level": F.col("risk_level"),
        "summary_md": F.col("summary_md"),
        "report_name": report_name("insight", "event_date"),
        "created_at": (
            utc_now() if now is None else F.lit(now.isoformat()).cast(TIMESTAMP)
        ),
    }
    is_stored = F.expr("status = 'stored'")
    results = materialize(
        insights.with_labels(
            requested_dates.join(summaries, "event_date", "left")
        ).select(
            format_iso_date("event_date").alias("event_date"),
            F.expr("coalesce(status, 'no_kpis') AS status"),
            *(
                F.when(is_stored, value).alias(name)
                for name, value in insight_columns.items()
            ),
        )
    )
    new_rows = results.where(is_stored).withColumn(
        "response_id", F.lit(None).cast(LONG)
    )
    store.insights.create()
    run_concurrently(
        store.spark,
        lambda: store.insights.replace_days(new_rows),
        lambda: _write_reports(store, new_rows),
    )
    return results


def upsert_insights(store: Store, responses: DataFrame) -> None:
    """Upsert a batch of summaries, keeping the latest one for each date.

    Only dates with a newer summary are rewritten. Reports are written before the table, so
    retrying the batch after a failure between the two writes repeats both.
    """
    table = store.insights
    table.create()
    columns = ["event_date", "created_at", "response_id", "summary_md"]
    incoming = insights.drop_blank_responses(responses).selectExpr(
        *columns, "false AS is_stored"
    )
    existing = table.read(collect_distinct_days(responses, table.day)).selectExpr(
        *columns, "true"
    )
    latest = materialize(
        insights.get_latest_responses(
            incoming.union(existing), ["response_id", "is_stored"]
        )
    )
    updates = latest.where("NOT is_stored")
    if changed_days := collect_distinct_days(updates, table.day):
        _write_reports(store, updates)
        table.replace_days(
            insights.with_labels(latest.where(is_in_days(table.day, changed_days)))
        )


def _write_reports(store: Store, df: DataFrame) -> None:
    write_reports(df, store.reports, report_name("insight", "event_date"), "summary_md")
