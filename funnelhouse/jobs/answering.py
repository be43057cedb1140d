"""Translate natural-language questions to SQL and run the resulting queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.functions.sql_text import generated_sql, strip_code_fences
from funnelhouse.functions.text import strip
from funnelhouse.jobs import guard
from funnelhouse.operators.questions import SQL_PROMPT_CONFIG, get_distinct_questions
from funnelhouse.operators.sql_audit import DEFAULT_POLICY, SqlPolicy
from funnelhouse.sources.language_models import LanguageModel, get_or_fetch_responses
from funnelhouse.sources.store import Store


def translate_questions(
    store: Store, question_log: DataFrame, model: LanguageModel
) -> DataFrame:
    """Generate SQL once per distinct (``model``, ``question``) pair and cache the responses.

    Returns the raw ``response`` and ``sql_text`` with code fences removed. No SQL is validated.
    """
    requests = get_distinct_questions(question_log).withColumn(
        "prompt", F.col("question")
    )
    responses = get_or_fetch_responses(
        requests, SQL_PROMPT_CONFIG, model, store.sql_answers
    )
    return responses.withColumn(
        "sql_text", strip_code_fences(F.coalesce("response", F.lit("")))
    )


@dataclass(frozen=True)
class Answer:
    """The model-generated SQL, the validated SQL and the query result."""

    generated_sql: str
    validated_sql: str
    rows: DataFrame


def answer_question(
    store: Store,
    question: str,
    model: LanguageModel,
    policy: SqlPolicy = DEFAULT_POLICY,
) -> Answer:
    """Answer one question from the serving tables.

    Raises the same errors as :func:`guard.validate_and_run`, with the generated SQL as a note.
    """
    store.require()
    return answer_with_lazy_store(store.spark, lambda: store, question, model, policy)


def answer_with_lazy_store(
    spark: SparkSession,
    store_factory: Callable[[], Store],
    question: str,
    model: LanguageModel,
    policy: SqlPolicy = DEFAULT_POLICY,
) -> Answer:
    """Like :func:`answer_question`, but open or populate the store only after validation passes."""
    text = F.lit(question.strip())
    request_df = spark.range(1, numPartitions=1).select(
        F.lit(model.name).alias("model"), text.alias("question"), text.alias("prompt")
    )
    response_df = model.answer(request_df, SQL_PROMPT_CONFIG)
    answer = response_df.withColumn("sql", strip(generated_sql("response"))).first()
    if answer.error:
        raise ConnectionError(f"The model did not answer: {answer.error}")
    try:
        statement = guard.validate_statement(spark, answer.response, policy)
        return Answer(answer.sql, statement.safe_sql, statement.run(store_factory()))
    except (guard.StatementRefused, guard.StatementFailed) as exc:
        exc.add_note(f"Generated:\n{answer.sql or ''}")
        raise
