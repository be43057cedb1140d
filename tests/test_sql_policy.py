"""Tests for SQL policy validation of individual statements. All statements are synthetic."""

from funnelhouse.operators.sql_audit import SqlPolicy, audit_sql
from funnelhouse.schemas import MART_NAME, STRING, build_schema
from tests.support import create_df

FROM_MART = f"FROM {MART_NAME}"

REJECTION_CASES = {
    None: "empty",
    "\xa0": "empty",
    "SELECT 1; SELECT 2": "multi_statement",
    f"SELECT ';' {FROM_MART}": "multi_statement",
    "DELETE FROM mart_daily_insight": "not_select",
    "WITH x AS (SELECT 1) SELECT * FROM x": "not_select",
    f"SELECT * {FROM_MART} JOIN mart_daily_insight ON 1=1": "join",
    f"SELECT clicks {FROM_MART} WHERE campaign_id = 'drop'": "blocked_keyword",
    "SELECT 1": "missing_from",
    "SELECT * FROM mart.some_other_table": "table_not_allowed",
    f"SELECT EXTRACT(year FROM event_date) {FROM_MART}": "table_not_allowed",
    f"SELECT a, b, c {FROM_MART}": "unknown_tokens",
}
STRICT_REJECTION_CASES = {
    f"SELECT * {FROM_MART} -- comment": "comment",
    f"SELECT * {FROM_MART}, mart_daily_insight": "comma_join",
    f"SELECT * {FROM_MART} AS k , mart_daily_insight": "comma_join",
    f"SELECT campaign_id {FROM_MART} UNION SELECT user_id FROM raw.ad_events": "table_not_allowed",
}
REWRITE_CASES = {
    f"SELECT * {FROM_MART} WHERE clicks>1": f"SELECT * {FROM_MART} WHERE clicks>1 LIMIT 1000",
    f"SELECT ad_revenue {FROM_MART} LIMIT 10;": f"SELECT ad_revenue {FROM_MART} LIMIT 10",
    f"SELECT a, b, a {FROM_MART} limit\n5001": f"SELECT a, b, a {FROM_MART} LIMIT 5000",
    f"Here:\n```SQL\nSELECT ctr {FROM_MART};\n```\nDone; ok?": f"SELECT ctr {FROM_MART} LIMIT 1000",
    "SELECT created_at FROM mart_daily_insight LIMIT ALL": (
        "SELECT created_at FROM mart_daily_insight LIMIT ALL"
    ),
}


def run_audit(spark, statements, result_column: str, **options) -> dict:
    statements_df = create_df(
        spark, [(sql,) for sql in statements], build_schema(text=STRING)
    )
    return dict(
        audit_sql(statements_df, "text", **options)
        .select("text", result_column)
        .collect()
    )


def test_default_policy_rejection_reasons(spark):
    expected = REJECTION_CASES | dict.fromkeys(
        [*STRICT_REJECTION_CASES, *REWRITE_CASES]
    )
    assert run_audit(spark, expected, "reason") == expected


def test_strict_policy_rejection_reasons(spark):
    expected = REJECTION_CASES | STRICT_REJECTION_CASES | dict.fromkeys(REWRITE_CASES)
    assert run_audit(spark, expected, "reason", strict=True) == expected


def test_safe_sql_is_set_only_for_accepted_statements(spark):
    expected = REWRITE_CASES | dict.fromkeys(REJECTION_CASES)
    assert run_audit(spark, expected, "safe_sql") == expected


def test_policy_rules_are_configurable(spark):
    policy = SqlPolicy(
        tables={"shop.sales": ["total"]},
        blocked_words=["secret"],
        known_words=["round"],
        max_unknown_tokens=0,
        allow_join=True,
        default_limit=5,
        max_limit=9,
    )
    expected = {
        "SELECT round(total) FROM shop.sales": "SELECT round(total) FROM shop.sales LIMIT 5",
        "SELECT * FROM shop.sales JOIN copy LIMIT 10": "SELECT * FROM shop.sales JOIN copy LIMIT 9",
        "SELECT sum(total) FROM shop.sales": None,
        "SELECT total FROM shop.sales WHERE secret": None,
        f"SELECT clicks {FROM_MART}": None,
    }
    assert run_audit(spark, expected, "safe_sql", policy=policy) == expected
