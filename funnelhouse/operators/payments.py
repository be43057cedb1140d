"""Payment failure reasons, failed order recovery, and conversion-to-payment reconciliation."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.columns import sum_columns, total
from funnelhouse.functions.dates import (
    MICROS_PER_SECOND,
    epoch_micros,
    duration_to_micros,
)
from funnelhouse.operators.mart import filter_valid_dates
from funnelhouse.operators.ranking import exact_median
from funnelhouse.operators.timeline import (
    SLICE_COLUMN,
    running_max,
    running_min,
    running,
    slice_hot_keys,
)
from funnelhouse.session import materialize

# Maps each known failure reason to its output column.
KNOWN_REASONS = {
    "timeout": "timeouts",
    "insufficient_funds": "insufficient_funds",
    "3ds_failed": "failed_3ds",
}


def failure_reasons(payments: DataFrame) -> DataFrame:
    """Count failed payments by reason and sum the failed amount, per day and currency."""
    is_failed = F.expr("status = 'failed'")
    reason = F.expr("if(status = 'failed', coalesce(fail_reason, ''), NULL)")
    reason_to_column = {**KNOWN_REASONS, "": "no_reason"}
    return (
        filter_valid_dates(payments)
        .groupBy("event_date", "currency")
        .agg(
            F.expr("count(*) AS payments_total"),
            F.count_if(is_failed).alias("payments_failed"),
            *(
                F.count_if(reason == code).alias(column)
                for code, column in reason_to_column.items()
            ),
            F.count_if(~reason.isin(*reason_to_column)).alias("other_reason"),
            total(F.when(is_failed, F.col("amount"))).alias("failed_amount"),
        )
    )


def attempts_to_order_states(attempts: DataFrame) -> DataFrame:
    """Convert each already deduplicated payment attempt into a single-attempt order state."""
    return attempts.selectExpr(
        "order_id",
        "1L AS attempts",
        "bigint(status = 'failed') AS failed_attempts",
        "event_ts AS first_ts",
        "event_ts AS last_ts",
        "status AS last_status",
        "if(status = 'success', event_ts, NULL) AS paid_at",
        "false AS paid_twice",
    )


def merge_order_states(states: DataFrame) -> DataFrame:
    """Merge partial order states from different attempts into one row per order."""
    return states.groupBy("order_id").agg(
        *sum_columns("attempts", "failed_attempts"),
        F.expr("min(first_ts) AS first_ts"),
        F.expr("max(last_ts) AS last_ts"),
        F.expr("max(struct(last_ts, last_status)).last_status AS last_status"),
        F.expr("min(paid_at) AS paid_at"),
        F.expr("any(paid_twice) OR count(paid_at) > 1 AS paid_twice"),
    )


def failed_orders(payments: DataFrame) -> DataFrame:
    """Return the first failure reason and the recovery time of each order with a failed payment.

    ``wait`` is the microseconds from the first failure to the next success, or null if none
    follows.
    """
    attempts = payments.where(
        "order_id IS NOT NULL AND event_ts IS NOT NULL AND status IN ('failed', 'success')"
    ).select(
        "order_id",
        epoch_micros().alias("at"),
        F.expr(
            "if(status = 'failed', ifnull(nullif(fail_reason, ''), '(none)'), NULL) AS reason"
        ),
    )
    by_timestamp = (
        slice_hot_keys(attempts, ["order_id"])
        .groupBy("order_id", SLICE_COLUMN, "at")
        .agg(F.expr("min(reason) AS reason"), F.expr("any(reason IS NULL) AS paid"))
    )
    failure = F.expr("if(reason IS NOT NULL, struct(at, reason), NULL)")
    return (
        running(by_timestamp, ["order_id"], {"first_failure": running_min(failure)})
        .where("first_failure IS NOT NULL")
        .groupBy("order_id", F.col("first_failure.reason").alias("first_reason"))
        .agg(F.expr("min(at - first_failure.at) FILTER (WHERE paid) AS wait"))
    )


def retry_recovery(payments: DataFrame) -> DataFrame:
    """Compute the order recovery rate and median seconds to recover, by first failure reason."""
    wait_histogram = materialize(
        failed_orders(payments).groupBy("first_reason", "wait").count()
    )
    order_counts = wait_histogram.groupBy("first_reason").agg(
        F.expr("sum(count) AS failed_orders"),
        F.expr("sum(if(wait IS NULL, 0, count)) AS recovered_orders"),
    )
    medians = exact_median(wait_histogram, ["first_reason"], "wait")
    return order_counts.join(medians, "first_reason", "left").selectExpr(
        *order_counts.columns,
        "recovered_orders / failed_orders AS recovery_rate",
        f"median / {MICROS_PER_SECOND} AS median_wait",
    )


def conversion_payment_match(
    ads: DataFrame, payments: DataFrame, match_window: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Reconcile conversions with successful payments, per campaign.

    They match if they share a user and campaign and the payment follows within ``match_window``.
    Only the nearest event on the other side matters, so an as-of lookup avoids a pairwise join:
    each payment looks up the preceding conversion, and each conversion finds the following payment
    with the same lookup on negated timestamps.
    """
    match_keys = ["user_id", "campaign_id"]
    partition_keys = [*match_keys, "mirrored"]

    def prepare_events(
        events: DataFrame, is_payment: bool, amount_col: str
    ) -> DataFrame:
        return (
            events.dropna(subset=[*match_keys, "event_ts"])
            .select(
                *match_keys,
                epoch_micros().alias("time"),
                F.col(amount_col).alias("money"),
            )
            .selectExpr("*", "stack(2, false, time, true, -time) AS (mirrored, at)")
            .withColumn("is_looking", F.col("mirrored") != is_payment)
        )

    conversions = prepare_events(
        ads.where("event_type = 'conversion'"), False, "revenue"
    )
    successful_payments = prepare_events(
        payments.where("status = 'success'"), True, "amount"
    )
    by_timestamp = (
        slice_hot_keys(conversions.unionByName(successful_payments), partition_keys)
        .groupBy(*partition_keys, SLICE_COLUMN, "at", "is_looking")
        .agg(F.expr("count(*) AS events"), *sum_columns("money"))
    )

    def build_match_aggs(
        side_filter: str, count_name: str, amount_name: str
    ) -> list[Column]:
        return [
            F.expr(f"sum(if({side_filter}, events, 0)) AS {count_name}"),
            F.expr(
                f"sum(if({side_filter} AND matched, events, 0)) AS matched_{count_name}"
            ),
            total(F.expr(f"if({side_filter} AND NOT matched, money, 0)")).alias(
                f"unmatched_{amount_name}"
            ),
        ]

    return (
        running(
            by_timestamp,
            partition_keys,
            {"nearest": running_max(F.expr("if(is_looking, NULL, at)"))},
        )
        .where("is_looking")
        .withColumn(
            "matched",
            F.expr(f"(at - nearest <= {duration_to_micros(match_window)}) IS TRUE"),
        )
        .groupBy("campaign_id")
        .agg(
            *build_match_aggs("mirrored", "conversions", "revenue"),
            *build_match_aggs("NOT mirrored", "payments", "amount"),
        )
    )
