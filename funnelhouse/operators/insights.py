"""Build LLM prompts for the daily insight report and parse the responses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.functions import markdown
from funnelhouse.functions.dates import format_iso_date, parse_day
from funnelhouse.functions.numbers import MISSING, format_significant_digits
from funnelhouse.functions.text import empty_as_null, find_all, has_content, strip
from funnelhouse.operators import trends
from funnelhouse.operators.mart import KEY_COLUMNS, METRICS, drop_null_keys
from funnelhouse.schemas import DOUBLE
from funnelhouse.sources.language_models import RequestConfig, RecordedModel

INSIGHT_PROMPT_CONFIG = RequestConfig(
    system="You write the morning briefing for the team that runs ad campaigns and payments.",
    temperature=0.2,
)

_PROMPT_SECTIONS = {
    "The day": ["event_date", *METRICS],
    "The day before": [
        "prev_date",
        *(f"prev_{name}" for name in trends.COMPARED_METRICS),
    ],
    "Daily means over the week before": [
        "week_range",
        *(f"week_{name}" for name in trends.COMPARED_METRICS),
    ],
    "Changes": list(trends.CHANGES),
}

_PROMPT_TASK = f"""\
Write up the day in Korean (한국어), as Markdown. N/A means that there is no figure.
Mark every guess as a hypothesis (가설). Use exactly these four sections:

{markdown.SUMMARY_HEADING}
A summary of three lines, each starting with "- ".

## 2) 살펴볼 신호
Three numbered warning signs, each with what was seen, a possible cause and a way to check it.

## 3) 할 일
Three measurable actions with owner and due date, each as "- [Owner: who | DUE: YYYY-MM-DD] task".

## 4) 부족한 자료
The missing data that would settle the open questions, or "- 없음".
"""

_ACTION_ITEM_PATTERN = r"- *\[Owner:([^|\]\v]*)\| *DUE:([^\]\v]*)\](\V*)"
_CAMPAIGN_MENTION_PATTERN = "C(?<![A-Za-z0-9]C)[0-9]{3,}+(?![A-Za-z0-9])"


def build_insight_prompts(mart: DataFrame) -> DataFrame:
    """Build one prompt per day in the mart, with its metrics, baselines and the response format."""
    kpis = trends.with_changes(trends.kpi_comparison(mart))

    def format_value(name: str) -> Column:
        if kpis.schema[name].dataType == DOUBLE:
            return format_significant_digits(name)
        return F.expr(f"coalesce(string({name}), '{MISSING}')")

    section_templates = [
        "\n".join([f"[{title}]", *(f"{name}: %s" for name in names)])
        for title, names in _PROMPT_SECTIONS.items()
    ]
    values = [
        format_value(name) for names in _PROMPT_SECTIONS.values() for name in names
    ]
    prompt = F.format_string("\n\n".join([*section_templates, _PROMPT_TASK]), *values)
    return kpis.select("event_date", "prev_date", "week_range", prompt.alias("prompt"))


def drop_blank_responses(responses: DataFrame) -> DataFrame:
    """Return the responses whose ``summary_md`` is not blank."""
    return responses.where(has_content("summary_md"))


def with_labels(responses: DataFrame) -> DataFrame:
    """Add ``headline`` and ``risk_level`` columns derived from ``summary_md``."""
    return responses.withColumns(
        {
            "headline": markdown.extract_headline("summary_md"),
            "risk_level": markdown.classify_risk_level("summary_md"),
        }
    )


def get_latest_responses(
    responses: DataFrame, ties: Sequence[str] = ("response_id",)
) -> DataFrame:
    """Return the latest response for each ``event_date``, by ``created_at``.

    Null timestamps sort oldest. Ties are broken by the greatest values in the ``ties`` columns.
    """
    sort_columns = ["created_at", *ties]
    other_columns = [
        name for name in responses.columns if name not in ("event_date", *sort_columns)
    ]
    return (
        responses.groupBy("event_date")
        .agg(F.max(F.struct(*sort_columns, *other_columns)).alias("newest"))
        .select("event_date", "newest.*")
        .select(responses.columns)
    )


def build_insight_replay_model(responses: DataFrame) -> RecordedModel:
    """Build a model that replays the latest non-blank response for each prompt's date."""
    recorded = get_latest_responses(drop_blank_responses(responses)).select(
        parse_day().alias("event_date"), F.col("summary_md").alias("response")
    )
    return RecordedModel(recorded, ["event_date"])


def get_latest_versions(responses: DataFrame) -> DataFrame:
    """Return each date's latest report, its version count, and whether its risk level changed.

    Each task emits only its two latest versions per date, and labels are computed after filtering.
    """
    non_blank = drop_blank_responses(responses)
    version_counts = non_blank.groupBy("event_date").agg(F.expr("count(*) AS versions"))
    recency_window = Window.partitionBy("event_date").orderBy(
        F.desc_nulls_last("created_at"), F.desc("response_id")
    )
    latest_two = non_blank.withColumn("age", F.row_number().over(recency_window)).where(
        "age <= 2"
    )
    return (
        with_labels(latest_two)
        .withColumn("previous_risk_level", F.lead("risk_level").over(recency_window))
        .where("age = 1")
        .join(version_counts, "event_date")
        .selectExpr(
            "event_date",
            "response_id",
            "model",
            "created_at",
            "headline",
            "risk_level",
            "versions",
            "previous_risk_level",
            "(previous_risk_level <> risk_level) IS TRUE AS risk_changed",
        )
    )


def check_format(responses: DataFrame) -> DataFrame:
    """Check each report for four ordered sections, three summary bullets and three action items."""
    return (
        drop_blank_responses(responses)
        .select(
            "response_id",
            markdown.extract_section_order("summary_md").alias("section_order"),
            markdown.count_section_bullets("summary_md", 1).alias("summary_bullets"),
            markdown.count_section_bullets("summary_md", 3).alias("action_bullets"),
            markdown.classify_risk_level("summary_md", ignore_headings=True).alias(
                "body_risk_level"
            ),
        )
        .selectExpr(
            "* EXCEPT (body_risk_level)",
            "section_order = '1234' AND summary_bullets = 3 AND action_bullets = 3 AS well_formed",
            "body_risk_level",
        )
    )


def extract_action_items(responses: DataFrame) -> DataFrame:
    """Return one row per line matching ``- [Owner: who | DUE: when] task``."""
    lines = markdown.extract_line_matches("summary_md", f"({_ACTION_ITEM_PATTERN})")
    item_fields = {
        name: empty_as_null(
            strip(F.regexp_extract("line", _ACTION_ITEM_PATTERN, group))
        )
        for group, name in enumerate(["owner", "due_text", "task"], start=1)
    }
    return (
        responses.select(
            "response_id", "event_date", F.posexplode(lines).alias("position", "line")
        )
        .withColumns(item_fields)
        .select(
            "response_id",
            F.expr("position + 1 AS item_no"),
            "event_date",
            "owner",
            "due_text",
            parse_day("due_text").alias("due_date"),
            "task",
        )
    )


def extract_campaign_mentions(responses: DataFrame, mart: DataFrame) -> DataFrame:
    """Count campaign mentions in each date's reports and left-join that day's mart metrics."""
    campaign_id = F.explode(find_all("summary_md", _CAMPAIGN_MENTION_PATTERN)).alias(
        "campaign_id"
    )
    mention_counts = (
        responses.select("response_id", "event_date", campaign_id)
        .groupBy(KEY_COLUMNS)
        .agg(
            F.expr("count(*) AS mentions"),
            F.expr("count(DISTINCT response_id) AS responses"),
        )
    )
    mart_metrics = drop_null_keys(mart).withColumn(
        "event_date", format_iso_date("event_date")
    )
    return mention_counts.join(mart_metrics, KEY_COLUMNS, "left").selectExpr(
        *mention_counts.columns,
        "payments_failed IS NOT NULL AS in_mart",
        "ad_revenue",
        "payments_failed",
    )
