"""Raw table profiling: control totals, column stats, rule violations, duplicates and arrival lag."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.functions.columns import sum_columns, total
from funnelhouse.functions.dates import parse_day
from funnelhouse.schemas import ADS, DOUBLE, PAYMENTS, STRING, TIMESTAMP, Feed

_COMMON_RULES = {
    "no_time": "event_ts IS NULL",
    "no_campaign": "campaign_id IS NULL OR campaign_id = ''",
}

# The condition under which a row violates each rule. Both feeds also have the 'bad_date' rule.
RULES = {
    ADS.name: {
        **_COMMON_RULES,
        "negative_money": "cost < 0 OR revenue < 0",
        "unknown_type": "(event_type IN ('impression', 'click', 'conversion')) IS NOT TRUE",
        "stray_revenue": "revenue > 0 AND event_type IS DISTINCT FROM 'conversion'",
    },
    PAYMENTS.name: {
        **_COMMON_RULES,
        "negative_money": "amount < 0",
        "unknown_status": "(status IN ('success', 'failed')) IS NOT TRUE",
        "stray_reason": "fail_reason <> '' AND status IS DISTINCT FROM 'failed'",
    },
}

# The amount a row contributes to the mart, which is double-counted if the row is duplicated.
_BOOKED_AMOUNT_SQL = {
    ADS.name: "cost",
    PAYMENTS.name: "if(status = 'success', amount, NULL)",
}


def summarize_feeds(
    summarize: Callable[[DataFrame, Feed], DataFrame],
    ads: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Apply ``summarize`` to each feed and union the results, with a leading ``feed`` column."""
    ad_summary, payment_summary = (
        summarize(events, feed).selectExpr(f"'{feed.name}' AS feed", "*")
        for events, feed in ((ads, ADS), (payments, PAYMENTS))
    )
    return ad_summary.unionByName(payment_summary)


def load_totals(events: DataFrame, feed: Feed) -> DataFrame:
    """Compute row, distinct user and amount totals per raw ``event_date`` to reconcile a load."""
    return (
        events.groupBy("event_date", "user_id")
        .agg(F.expr("count(*) AS row_count"), F.sum(feed.money).alias("money"))
        .groupBy("event_date")
        .agg(
            *sum_columns("row_count"),
            F.expr("count(user_id) AS user_count"),
            total("money").alias("money"),
        )
    )


def export_totals(exported: DataFrame, feed: Feed) -> DataFrame:
    """Compute export control totals per ``date_key`` to detect lost rows, values or characters."""
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in feed.columns)
    char_count_sql = " + ".join(
        f"coalesce(length({name}), 0L)" for name in feed.text_columns
    )
    return exported.groupBy("date_key").agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"sum({null_count_sql}) AS null_values"),
        F.expr(f"sum({char_count_sql}) AS text_chars"),
        total(feed.money).alias("money"),
        F.expr("max(event_ts) AS last_ts"),
    )


def column_profile(events: DataFrame, feed: Feed) -> DataFrame:
    """Compute each column's null, exact distinct and empty string counts, and its maximum length.

    A single scan unpivots the rows, and equal values are counted before the shuffle. Each data
    type has its own value column, so nothing is cast to string.
    """
    value_cols = {"text": STRING, "time": TIMESTAMP, "number": DOUBLE}
    stack_rows = []
    for position, field in enumerate(feed.schema):
        values = [
            field.name if field.dataType == dtype else "NULL"
            for dtype in value_cols.values()
        ]
        stack_rows.append(", ".join([str(position), *values]))
    unpivot_sql = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (position, {', '.join(value_cols)})"
    column_stats = (
        events.selectExpr(unpivot_sql)
        .groupBy("position", *value_cols)
        .count()
        .withColumn(
            "is_null", F.expr(" AND ".join(f"{name} IS NULL" for name in value_cols))
        )
        .groupBy("position")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(if(is_null, count, 0)) AS null_count"),
            F.expr("count_if(NOT is_null) AS distinct_count"),
            F.expr("sum(if(text = '', count, 0)) AS empty_count"),
            F.expr("max(length(text)) AS max_length"),
        )
    )
    metadata_sql = ", ".join(
        f"({position}, '{field.name}', {field.dataType == STRING})"
        for position, field in enumerate(feed.schema)
    )
    column_metadata = events.sparkSession.sql(
        f"VALUES {metadata_sql} AS t(position, column_name, is_text)"
    )
    return column_metadata.join(column_stats, "position", "left").selectExpr(
        "column_name",
        "coalesce(row_count, 0) AS row_count",
        "coalesce(null_count, 0) AS null_count",
        "coalesce(distinct_count, 0) AS distinct_count",
        "if(is_text, coalesce(empty_count, 0), NULL) AS empty_count",
        "max_length",
    )


def rule_breakers(events: DataFrame, feed: Feed) -> DataFrame:
    """Return rows that violate any of :data:`RULES`, with the rule names in ``broken_rules``."""
    violation_exprs = [F.when(F.isnull(parse_day()), "bad_date")] + [
        F.when(F.expr(condition), name) for name, condition in RULES[feed.name].items()
    ]
    return events.where(F.isnotnull(F.coalesce(*violation_exprs))).withColumn(
        "broken_rules", F.array_compact(F.array(*violation_exprs))
    )


def count_violations(invalid_rows: DataFrame) -> DataFrame:
    """Count violations per raw ``event_date`` and rule in the output of :func:`rule_breakers`."""
    return (
        invalid_rows.selectExpr("event_date", "explode(broken_rules) AS rule_name")
        .groupBy("event_date", "rule_name")
        .agg(F.expr("count(*) AS violations"))
    )


def repeat_impact(events: DataFrame, feed: Feed) -> DataFrame:
    """Measure the extra rows and amount caused by exact duplicates, per raw ``event_date``."""
    return (
        events.groupBy(feed.columns)
        .agg(F.expr("count(*) AS copies"))
        .groupBy("event_date")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("count_if(copies > 1) AS repeated_sets"),
            F.expr("sum(copies - 1) AS surplus_rows"),
            total(
                F.expr(
                    f"if(copies > 1, (copies - 1) * {_BOOKED_AMOUNT_SQL[feed.name]}, 0)"
                )
            ).alias("surplus_money"),
        )
    )


def arrival_lags(events: DataFrame, feed: Feed) -> DataFrame:
    """Aggregate row counts and amounts by the lag in days from ``event_ts`` to ``event_date``.

    ``cumulative_share`` is the fraction of the feed that a reload with that lookback would cover.
    Its window only processes one row per distinct lag.
    """
    lag_days = F.datediff(parse_day(), F.col("event_ts").cast("date"))
    lag_window = Window.partitionBy(F.isnull("lag_days"))
    cumulative_share = F.sum("row_count").over(lag_window.orderBy("lag_days")) / F.sum(
        "row_count"
    ).over(lag_window)
    return (
        events.groupBy(lag_days.alias("lag_days"))
        .agg(F.expr("count(*) AS row_count"), total(feed.money).alias("money"))
        .withColumn(
            "cumulative_share", F.when(F.isnotnull("lag_days"), cumulative_share)
        )
    )
