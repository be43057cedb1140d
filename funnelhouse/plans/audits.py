"""SQL policy queries over the request log: individual checks and the full audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.operators import sql_audit
from funnelhouse.plans.common import read_ask_log

_MAX_TOKENS_SHOWN = 10


def _read_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_audit.with_statement(read_ask_log(spark, data_dir))


def sql_extract_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the statement from each response, stripping code fences and a trailing semicolon."""
    statements = _read_statements(spark, data_dir)
    return statements.select(
        "request_id", "fenced", "statement", "normalized", "problem"
    )


def sql_keyword_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each statement is a plain SELECT, has a join or contains blocked keywords."""
    statements = _read_statements(spark, data_dir).where("normalized IS NOT NULL")
    return sql_audit.with_keywords(statements).selectExpr(
        "request_id",
        "is_select",
        "has_join",
        "array_join(blocked_words, ',') AS blocked_words",
    )


def sql_table_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each statement's table references against the allowlist of serving tables."""
    statements = _read_statements(spark, data_dir).where("normalized IS NOT NULL")
    return sql_audit.with_tables(statements).selectExpr(
        "request_id",
        "first_table",
        "first_allowed",
        "reference_count",
        "array_join(other_tables, ',') AS other_tables",
    )


def sql_unknown_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown columns and identifiers in the select list of each serving-table query."""
    statements = sql_audit.with_tables(_read_statements(spark, data_dir)).where(
        "first_allowed"
    )
    return sql_audit.with_unknown_tokens(statements).selectExpr(
        "request_id",
        "size(unknown_tokens) AS unknown_count",
        f"array_join(slice(unknown_tokens, 1, {_MAX_TOKENS_SHOWN}), ',') AS unknown_tokens",
        "too_many_unknown AS rejected",
    )


def sql_limit_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a missing LIMIT or cap an excessive one in each single-statement response."""
    statements = _read_statements(spark, data_dir).where("problem IS NULL")
    return sql_audit.with_limit(statements).select(
        "request_id", "limit_action", "limited_sql"
    )


def sql_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection reason or the approved SQL for each response."""
    audited = sql_audit.audit_sql(read_ask_log(spark, data_dir))
    return audited.select("request_id", "accepted", "reason", "table_name", "safe_sql")


def sql_strict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check accepted statements for comments, comma joins and disallowed additional tables."""
    return (
        sql_audit.audit_sql(read_ask_log(spark, data_dir))
        .where("accepted")
        .withColumn("strict_reason", sql_audit.strict_rejection_reason())
        .withColumn("strict_accepted", F.isnull("strict_reason"))
        .select("request_id", "model", "strict_accepted", "strict_reason")
    )


def sql_query_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accepted statements by query fingerprint to find dashboard candidates."""
    return sql_audit.group_by_query_fingerprint(
        sql_audit.audit_sql(read_ask_log(spark, data_dir))
    )
