"""Validate a model-generated SQL statement and run it read-only on a store's serving tables.

The statement runs in an isolated session with the tables bound as DataFrames to unqualified names,
so it neither depends on nor modifies the catalog.
"""

import re
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse import schemas
from funnelhouse.functions.text import NON_WHITESPACE, find_all, whole_words_pattern
from funnelhouse.operators.insights import get_latest_responses
from funnelhouse.operators.sql_audit import DEFAULT_POLICY, SqlPolicy, audit_sql
from funnelhouse.session import materialize
from funnelhouse.sources.store import Store

# These let a Spark SELECT call into the JVM or build dynamic identifiers that bypass text rules.
ENGINE_BLOCKED_WORDS = ("reflect", "try_reflect", "java_method", "identifier")

# ANSI SQL: "clicks" is an identifier, not a string, and errors raise instead of returning null.
STATEMENT_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    "spark.sql.runSQLOnFiles": "false",
}

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)

_QUOTED = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|`[^`]*+`)"""
_RELATION = re.compile(r"UnresolvedRelation \[(.*?)\], \[", re.DOTALL)
# Matches script transforms, table-valued functions, or a truncated plan that may hide either.
_OTHER_SOURCE = re.compile(
    r"ScriptTransformation|TableValuedFunction|\d more characters\s*\Z"
)
_JOIN_NODE = re.compile(r"^[ :+-]*'?\w*Join\b", re.MULTILINE)
_CROSS_JOIN_NODE = re.compile(
    r"^[ :+-]*(?:CartesianProduct|BroadcastNestedLoopJoin)", re.MULTILINE
)


class StatementRefused(Exception):
    """The statement violates the policy and was not executed."""

    def __init__(self, reason: str):
        super().__init__(f"Statement refused: {reason}")
        self.reason = reason


class StatementFailed(Exception):
    """The policy allows the statement, but Spark could not run it."""


@dataclass(frozen=True)
class ValidatedStatement:
    """A statement that passed policy validation. ``safe_sql`` includes the enforced row limit."""

    safe_sql: str
    local_sql: str
    session: SparkSession
    policy: SqlPolicy

    def run(self, store: Store) -> DataFrame:
        """Run the statement and materialize the result so that errors surface immediately.

        The row cap also applies with ``LIMIT ALL`` or when only a subquery has a limit. A subquery
        that requires a Cartesian product or nested loop join is still rejected.
        """
        tables = get_allowed_tables(Store(self.session, store.root), self.policy)
        ctes = ", ".join(f"{name} AS (TABLE {{{name}}})" for name in tables)
        escaped_sql = self.local_sql.replace("{", "{{").replace("}", "}}")
        try:
            result = self.session.sql(f"WITH {ctes} {escaped_sql}", **tables)
            result = result.limit(self.policy.max_limit)
            if _CROSS_JOIN_NODE.search(
                result._jdf.queryExecution().executedPlan().treeString()
            ):
                raise StatementRefused("cross_join")
            return materialize(result)
        except SPARK_EXCEPTIONS as exc:
            raise StatementFailed(describe_failure(exc)) from exc


def validate_statement(
    spark: SparkSession, text: str | None, policy: SqlPolicy = DEFAULT_POLICY
) -> ValidatedStatement:
    """Validate a model response against the policy without accessing any table."""
    response_df = spark.range(1, numPartitions=1).select(
        F.lit(text or "").alias("response")
    )
    audit = (
        audit_for_execution(response_df, policy)
        .select("reason", "safe_sql", "local_sql")
        .first()
    )
    if audit.reason:
        raise StatementRefused(audit.reason)
    session = _create_statement_session(spark)
    try:
        check_sources(session, audit.local_sql, policy)
    except SPARK_EXCEPTIONS as exc:
        raise StatementFailed(describe_failure(exc)) from exc
    return ValidatedStatement(audit.safe_sql, audit.local_sql, session, policy)


def validate_and_run(
    store: Store, text: str | None, policy: SqlPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Validate a model response and run its SQL.

    Raises :class:`StatementRefused` or :class:`StatementFailed`.
    """
    return validate_statement(store.spark, text, policy).run(store)


def _create_statement_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in (spark.conf.getAll | STATEMENT_SETTINGS).items():
        if initial_conf.get(key) != value and spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def get_allowed_tables(
    store: Store, policy: SqlPolicy = DEFAULT_POLICY
) -> dict[str, DataFrame]:
    """Return the serving tables allowed by the policy, keyed by unqualified name."""
    insights = store.require().published_insights()
    tables = {
        schemas.MART_NAME: store.mart.read(),
        schemas.INSIGHTS_NAME: insights,
        schemas.LATEST_INSIGHTS_NAME: get_latest_responses(
            insights, ties=["summary_md"]
        ),
    }
    return {
        name.rpartition(".")[2]: tables[name]
        for name in tables
        if name in policy.tables
    }


def audit_for_execution(
    responses: DataFrame, policy: SqlPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Run the strict audit, also blocking unsafe Spark keywords, and add runnable ``local_sql``."""
    blocked_words = (*policy.blocked_words, *ENGINE_BLOCKED_WORDS)
    audited = audit_sql(
        responses, policy=replace(policy, blocked_words=blocked_words), strict=True
    )
    return audited.withColumn("local_sql", _to_local_sql("safe_sql"))


def _to_local_sql(sql_column: str) -> Column:
    """Remove the mart's namespace qualifier and collapse whitespace, preserving quoted text."""
    namespace, _, table = schemas.MART_NAME.partition(".")
    qualifier = (
        rf"{whole_words_pattern([namespace])}\.(?={whole_words_pattern([table])})"
    )
    unqualified = F.regexp_replace(sql_column, f"(?is)({_QUOTED})|{qualifier}", "$1")
    return F.array_join(
        find_all(unqualified, f"(?s)(?:{_QUOTED}|{NON_WHITESPACE})++"), " "
    )


def check_sources(spark: SparkSession, local_sql: str, policy: SqlPolicy) -> None:
    """Reject a statement that passed the audit but reads disallowed tables or uses a comma join.

    Text rules miss quoted identifiers and unusual syntax, so this inspects the unresolved logical
    plan. ``${...}`` is rejected because it would substitute config or environment values.
    """
    if "${" in local_sql:
        raise StatementRefused("variable")
    plan = _parse_logical_plan(spark, local_sql)
    referenced = {name.lower() for name in _RELATION.findall(plan)}
    allowed = {name.rpartition(".")[2] for name in policy.tables}
    if _OTHER_SOURCE.search(plan) or not referenced or not referenced.issubset(allowed):
        raise StatementRefused("table_not_allowed")
    if _JOIN_NODE.search(plan) and not policy.allow_join:
        raise StatementRefused("comma_join")


def _parse_logical_plan(spark: SparkSession, statement: str) -> str:
    """Return the statement's unresolved logical plan as a tree string.

    The parser uses the config of the thread's active session, so ``spark`` is temporarily activated.
    """
    session_class = getattr(spark._jvm, "org.apache.spark.sql.SparkSession")
    previous = session_class.getActiveSession()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        return (
            spark._jsparkSession.sessionState()
            .sqlParser()
            .parseQuery(statement)
            .treeString()
        )
    finally:
        session_class.setActiveSession(previous.get() if previous.isDefined() else None)


def describe_failure(exc: Exception) -> str:
    """Return the first line of a Spark error message."""
    message = exc.java_exception.toString() if isinstance(exc, Py4JJavaError) else exc
    return str(message).strip().partition("\n")[0]
