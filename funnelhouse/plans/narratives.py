"""Generate, store and query the daily LLM summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.jobs import write_ups
from funnelhouse.operators import insights
from funnelhouse.operators.mart import daily_campaign_kpi
from funnelhouse.operators.trends import WEEK_DAYS
from funnelhouse.plans.common import (
    read_events_for_days,
    build_mart_from_events,
    open_store,
    read_insight_responses,
)
from funnelhouse.sources.inputs import read_table
from funnelhouse.sources.language_models import OFFLINE_TEMPLATE_MODEL, LanguageModel


def insight_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each day's prompt from its KPIs, their baselines and the response format."""
    return insights.build_insight_prompts(build_mart_from_events(spark, data_dir))


def generate_insight_texts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    model: LanguageModel = OFFLINE_TEMPLATE_MODEL,
) -> DataFrame:
    """Send each day's prompt to ``model``, and store each response once.

    Pass ``hosted_model(spark)`` for real responses. The default is a stub for dry runs, identified
    in the ``model`` column. This query never writes to the insight table.
    """
    prompts = insight_prompts(spark, data_dir)
    summaries = write_ups.generate_summaries(open_store(spark, folder), prompts, model)
    return summaries.drop("answered_at")


def daily_insights(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Generate, label and store a summary for each day that is due, replaying recorded responses."""
    report_days = read_table(spark, data_dir, "report_days")
    return write_ups.write_daily_insights(
        open_store(spark, folder),
        report_days,
        daily_campaign_kpi(*read_events_for_days(report_days, data_dir, WEEK_DAYS)),
        insights.build_insight_replay_model(
            read_table(spark, data_dir, "insight_responses")
        ),
    )


def upsert_insights(
    spark: SparkSession, data_dir: str, folder: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert all recorded summaries into the insight table in batches, and return the table."""
    store = open_store(spark, folder)
    responses = read_table(spark, data_dir, "insight_responses")
    batch_id_expr = F.pmod(F.xxhash64("response_id"), F.lit(batches))
    for batch_id in range(batches):
        write_ups.upsert_insights(store, responses.where(batch_id_expr == batch_id))
    return store.published_insights()


def insight_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline and risk level of every non-blank summary."""
    labelled = insights.with_labels(
        insights.drop_blank_responses(read_insight_responses(spark, data_dir))
    )
    return labelled.select("response_id", "event_date", "headline", "risk_level")


def latest_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's latest summary and whether that revision changed the risk level."""
    return insights.get_latest_versions(
        read_table(spark, data_dir, "insight_responses")
    )


def insight_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each summary follows the four-section format."""
    return insights.check_format(read_insight_responses(spark, data_dir))


def insight_action_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract action items (owner, due date and task) from the summaries."""
    return insights.extract_action_items(read_insight_responses(spark, data_dir))


def insight_campaign_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract campaign mentions from the summaries and validate them against the mart."""
    return insights.extract_campaign_mentions(
        read_insight_responses(spark, data_dir), build_mart_from_events(spark, data_dir)
    )
