"""Validate a table of LLM-generated SQL against a read-only policy without executing it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse import schemas
from funnelhouse.functions import sql_text
from funnelhouse.functions.columns import with_columns_evaluated_once
from funnelhouse.functions.text import has_content, string_array_literal

SERVING_TABLES = {
    schemas.MART_NAME: schemas.MART.fieldNames(),
    schemas.INSIGHTS_NAME: schemas.INSIGHTS.fieldNames(),
    schemas.LATEST_INSIGHTS_NAME: schemas.INSIGHTS.fieldNames(),
}

# Keywords that could modify data or access anything outside the serving tables.
BLOCKED_WORDS = tuple(
    """insert update delete merge drop create alter truncate grant revoke
    copy export import attach detach pragma call execute""".split()
)

# SQL keywords and functions allowed in a select list, besides the table's name and columns.
KNOWN_WORDS = tuple("""sum avg min max count distinct case when then else end
    select from where between and or order by limit asc desc""".split())


@dataclass(frozen=True)
class SqlPolicy:
    """Validation rules for SQL statements. ``tables`` maps each allowed table to its columns.

    All identifiers and keywords must be lowercase.
    """

    tables: Mapping[str, Sequence[str]] = field(default_factory=SERVING_TABLES.copy)
    blocked_words: Sequence[str] = BLOCKED_WORDS
    known_words: Sequence[str] = KNOWN_WORDS
    max_unknown_tokens: int = 2
    allow_join: bool = False
    default_limit: int = 1000
    max_limit: int = 5000


DEFAULT_POLICY = SqlPolicy()


def with_statement(request_log: DataFrame, response: str = "response") -> DataFrame:
    """Add ``fenced``, ``statement``, ``normalized`` and any extraction error as ``problem``."""
    statement = F.when(has_content(response), sql_text.extract_statement(response))
    extracted = request_log.withColumns(
        {"fenced": sql_text.is_fenced(response), "statement": statement}
    )
    problem_expr = """CASE WHEN normalized IS NULL THEN 'empty'
                      WHEN contains(normalized, ';') THEN 'multi_statement' END"""
    normalized = with_columns_evaluated_once(
        extracted, normalized=sql_text.normalize("statement")
    )
    return normalized.withColumn("problem", F.expr(problem_expr))


def with_keywords(
    statements: DataFrame, policy: SqlPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``is_select``, ``has_join`` and the array ``blocked_words``."""
    return statements.withColumns(
        {
            "is_select": sql_text.is_select("normalized"),
            "has_join": sql_text.has_any_word("normalized", ["join"]),
            "blocked_words": sql_text.find_matching_words(
                "normalized", policy.blocked_words
            ),
        }
    )


def with_tables(statements: DataFrame, policy: SqlPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add ``first_table``, ``first_allowed``, ``reference_count`` and ``other_tables``."""
    allowed_tables = string_array_literal(policy.tables)
    first_table = F.get("references", 0)
    return (
        with_columns_evaluated_once(
            statements, references=sql_text.extract_table_references("normalized")
        )
        .withColumns(
            {
                "first_table": first_table,
                "first_allowed": F.coalesce(
                    F.array_contains(allowed_tables, first_table), F.lit(False)
                ),
                "reference_count": F.array_size("references"),
                "other_tables": F.sort_array(
                    F.array_except("references", allowed_tables)
                ),
            }
        )
        .drop("references")
    )


def with_unknown_tokens(
    statements: DataFrame, policy: SqlPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add sorted ``unknown_tokens`` and ``too_many_unknown`` to :func:`with_tables` output."""
    known_tokens_per_table = [
        F.when(
            F.col("first_table") == table,
            string_array_literal(
                [table.rpartition(".")[2], *columns, *policy.known_words]
            ),
        )
        for table, columns in policy.tables.items()
    ]
    tokens = sql_text.extract_select_list_tokens("normalized")
    unknown_tokens = F.array_except(tokens, F.coalesce(*known_tokens_per_table))
    return statements.withColumn(
        "unknown_tokens", F.sort_array(unknown_tokens)
    ).withColumn(
        "too_many_unknown", F.array_size("unknown_tokens") > policy.max_unknown_tokens
    )


def with_limit(statements: DataFrame, policy: SqlPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add ``limit_action`` and ``limited_sql``, the statement with the row limit enforced."""
    limit_action = sql_text.get_limit_action(
        "statement", "normalized", policy.max_limit
    )
    limited_sql = sql_text.apply_limit(
        "statement", "limit_action", policy.default_limit, policy.max_limit
    )
    return statements.withColumn("limit_action", limit_action).withColumn(
        "limited_sql", limited_sql
    )


def strict_rejection_reason() -> Column:
    """Return the strict-mode violation: a comment, comma join or disallowed additional table."""
    return (
        F.when(sql_text.has_comment("normalized"), "comment")
        .when(sql_text.has_comma_join("normalized"), "comma_join")
        .when(F.array_size("other_tables") > 0, "table_not_allowed")
    )


def audit_sql(
    request_log: DataFrame,
    response: str = "response",
    policy: SqlPolicy = DEFAULT_POLICY,
    strict: bool = False,
) -> DataFrame:
    """Validate every response. There is no shuffle, so ``request_log`` may be a stream.

    Adds ``accepted``, the first rejection ``reason``, and for accepted statements
    ``table_name`` and ``safe_sql``, along with the columns from each check above.
    """
    checked = with_statement(request_log, response)
    for check in (with_keywords, with_tables, with_unknown_tokens):
        checked = check(checked, policy)
    reason = F.expr(f"""CASE WHEN problem IS NOT NULL THEN problem
                 WHEN NOT is_select THEN 'not_select'
                 WHEN has_join AND NOT {policy.allow_join} THEN 'join'
                 WHEN size(blocked_words) > 0 THEN 'blocked_keyword'
                 WHEN first_table IS NULL THEN 'missing_from'
                 WHEN NOT first_allowed THEN 'table_not_allowed'
                 WHEN too_many_unknown THEN 'unknown_tokens' END""")
    if strict:
        reason = F.coalesce(reason, strict_rejection_reason())
    return with_limit(
        with_columns_evaluated_once(checked, reason=reason), policy
    ).selectExpr(
        "*",
        "reason IS NULL AS accepted",
        "if(reason IS NULL, first_table, NULL) AS table_name",
        "if(reason IS NULL, limited_sql, NULL) AS safe_sql",
    )


def group_by_query_fingerprint(audited: DataFrame) -> DataFrame:
    """Group accepted statements by fingerprint (SQL without literals) to find dashboard candidates.

    Identical statements are pre-aggregated, so a fingerprint is computed once per variant and model.
    """
    return (
        audited.where("accepted")
        .groupBy("normalized", "model")
        .agg(
            F.expr("count(*) AS requests"),
            F.expr("min(asked_at) AS first_asked"),
            F.expr("max(asked_at) AS last_asked"),
        )
        .groupBy(sql_text.shape("normalized").alias("shape"))
        .agg(
            F.expr("sum(requests) AS requests"),
            F.expr("count(DISTINCT normalized) AS variants"),
            F.expr("count(DISTINCT model) AS models"),
            F.expr("min(first_asked) AS first_asked"),
            F.expr("max(last_asked) AS last_asked"),
        )
    )
