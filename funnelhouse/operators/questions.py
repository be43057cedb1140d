"""Text-to-SQL generation for a table of natural-language questions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelhouse import schemas
from funnelhouse.functions.text import has_content, strip
from funnelhouse.operators.sql_audit import DEFAULT_POLICY
from funnelhouse.sources.language_models import RequestConfig, RecordedModel


def _describe_table(table_name: str, schema: StructType) -> str:
    columns = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
    return f"{table_name} ({columns})"


SQL_PROMPT_CONFIG = RequestConfig(
    system=f"""\
Translate the user's question into Spark SQL. Reply with the statement alone, without a code fence.

Tables:
{_describe_table(schemas.MART_NAME, schemas.MART)}
{_describe_table(schemas.INSIGHTS_NAME, schemas.INSIGHTS)}

The statement is refused unless it is a single SELECT on these tables, free of joins, comments and
semicolons. Name the columns that you need, and end with a LIMIT of at most \
{DEFAULT_POLICY.default_limit}.

A divisor may be zero, and / then fails. Write every ratio as try_divide(a, b), and sort it with
NULLS LAST. Return on ad spend is try_divide(sum(ad_revenue), sum(ad_cost)).
Put an alias in double quotes unless it is plain ASCII: sum(ad_revenue) AS "매출".
""",
    temperature=0.0,
    blank_is_answer=True,
)


def _clean_questions(request_log: DataFrame) -> DataFrame:
    return request_log.where(has_content("question")).withColumn(
        "question", strip("question")
    )


def get_distinct_questions(request_log: DataFrame) -> DataFrame:
    """Count ``requests`` per distinct ``model`` and trimmed, non-empty ``question``."""
    return (
        _clean_questions(request_log)
        .groupBy("model", "question")
        .agg(F.expr("count(*) AS requests"))
    )


def build_sql_replay_model(request_log: DataFrame) -> RecordedModel:
    """Build a model that replays the latest logged response for each model and question."""
    latest_responses = (
        _clean_questions(request_log)
        .groupBy("model", "question")
        .agg(F.expr("max(struct(asked_at, request_id, response)).response AS response"))
    )
    return RecordedModel(latest_responses, ["model", "question"])
