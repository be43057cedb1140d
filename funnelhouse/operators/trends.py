"""Compare daily metrics with previous-day and trailing-week baselines, overall and per campaign.

Windows use range frames over calendar days, so an older day never substitutes for a missing one.
Each window partition has one row per day, regardless of event volume.
"""

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from funnelhouse.functions.columns import sum_columns
from funnelhouse.functions.dates import days_before
from funnelhouse.functions.numbers import pct_change
from funnelhouse.operators.mart import KEY_COLUMNS, METRICS, RATIOS, drop_null_keys
from funnelhouse.operators.ranking import get_top_n
from funnelhouse.session import materialize

WEEK_DAYS = 7
REVENUE_DROP_TO, MIN_BASE_CONVERSIONS = 0.3, 3
FAILURE_FACTOR, MIN_FAILED = 3, 3

COMPARED_METRICS = (
    "ad_revenue",
    "ad_cost",
    "payments_failed",
    "payment_success_rate",
    "clicks",
    "conversions",
)

# Percentage changes cited in the daily summary, mapped to their (metric, baseline) columns.
CHANGES = {
    "revenue_vs_prev": ("ad_revenue", "prev_ad_revenue"),
    "cost_vs_prev": ("ad_cost", "prev_ad_cost"),
    "failed_vs_prev": ("payments_failed", "prev_payments_failed"),
    "success_rate_vs_prev": ("payment_success_rate", "prev_payment_success_rate"),
    "revenue_vs_week": ("ad_revenue", "week_ad_revenue"),
    "failed_vs_week": ("payments_failed", "week_payments_failed"),
}


def trailing_days_window(days: int, partition_by: Sequence[str] = ()) -> WindowSpec:
    """Return a window over the ``days`` calendar days before each row's ``event_date``."""
    return (
        Window.partitionBy(*partition_by)
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-days, -1)
    )


def include_lookback_days(days: Collection[date]) -> set[date]:
    """Return ``days`` plus the lookback days needed to compute their baselines."""
    return {day - timedelta(offset) for day in days for offset in range(WEEK_DAYS + 1)}


def daily_totals(mart: DataFrame) -> DataFrame:
    """Aggregate the mart by day. Ratios are unweighted means of the rows, not ratios of sums."""
    metric_aggs = [
        F.expr(f"{'avg' if name in RATIOS else 'sum'}({name}) AS {name}")
        for name in METRICS
    ]
    return (
        mart.where("event_date IS NOT NULL")
        .groupBy("event_date")
        .agg(F.expr("count(*) AS mart_rows"), *metric_aggs)
    )


def with_previous_day(
    df: DataFrame, metrics: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``prev_<metric>``: the value on the previous calendar day, null if there is none."""
    prev_day_window = trailing_days_window(1, partition_by)
    return df.withColumns(
        {f"prev_{name}": F.max(name).over(prev_day_window) for name in metrics}
    )


def with_trailing_week(
    df: DataFrame, metrics: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``week_<metric>``: the prior seven-day mean over the ``week_days`` days with data."""
    week_window = trailing_days_window(WEEK_DAYS, partition_by)
    means = {f"week_{name}": F.avg(name).over(week_window) for name in metrics}
    return df.withColumns(
        {**means, "week_days": F.count("*").over(week_window).cast("int")}
    )


def kpi_comparison(mart: DataFrame) -> DataFrame:
    """Return daily totals with their previous-day and trailing-week baselines."""
    with_previous = with_previous_day(daily_totals(mart), COMPARED_METRICS)
    week_range = F.concat_ws(
        "~", *(days_before("event_date", days) for days in (WEEK_DAYS, 1))
    )
    return with_trailing_week(with_previous, COMPARED_METRICS).withColumns(
        {"prev_date": F.date_sub("event_date", 1), "week_range": week_range}
    )


def with_changes(comparison: DataFrame) -> DataFrame:
    """Add the percentage changes in :data:`CHANGES` to :func:`kpi_comparison` output."""
    return comparison.withColumns(
        {name: pct_change(*columns) for name, columns in CHANGES.items()}
    )


def campaign_baselines(
    mart: DataFrame,
    metrics: Sequence[str] = ("ad_revenue", "ad_cost", "payments_failed"),
) -> DataFrame:
    """Return each campaign's daily metrics with its previous-day and trailing-week baselines."""
    keys = ["campaign_id"]
    baselines = with_trailing_week(
        with_previous_day(drop_null_keys(mart), metrics, keys), metrics, keys
    )
    return baselines.select(
        *KEY_COLUMNS,
        *metrics,
        *(f"prev_{name}" for name in metrics),
        "week_days",
        *(f"week_{name}" for name in metrics),
    )


def is_revenue_drop(
    revenue_expr: str,
    threshold_ratio: float = REVENUE_DROP_TO,
    min_base_conversions: int = MIN_BASE_CONVERSIONS,
) -> Column:
    """Return the :func:`revenue_drop_alerts` condition, using ``revenue_expr`` as daily revenue."""
    condition = f"""base_conversions >= {min_base_conversions} AND base_value > 0
                AND {revenue_expr} / conversions < {threshold_ratio} * base_value"""
    return F.expr(f"({condition}) IS TRUE")


def is_failure_spike(
    failed_expr: str, factor: int = FAILURE_FACTOR, min_failed: int = MIN_FAILED
) -> Column:
    """Return the :func:`failure_spikes` condition, using ``failed_expr`` as the failure count.

    The two rates are cross-multiplied as decimals, so the comparison is exact and cannot overflow.
    """
    rate_condition = f"""CAST({failed_expr} AS DECIMAL(18)) * base_total
                 >= CAST(base_failed AS DECIMAL(18)) * payments_total * {factor}"""
    return F.expr(
        f"{failed_expr} >= {min_failed} AND base_total > 0 AND {rate_condition}"
    )


def revenue_drop_alerts(
    funnel: DataFrame,
    threshold_ratio: float = REVENUE_DROP_TO,
    min_base_conversions: int = MIN_BASE_CONVERSIONS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Flag days when revenue per conversion is below ``threshold_ratio`` of the trailing week's."""
    week_window = trailing_days_window(WEEK_DAYS, ["campaign_id"])
    return (
        drop_null_keys(funnel)
        .withColumns(
            {
                "base_conversions": F.coalesce(
                    F.sum("conversions").over(week_window), F.lit(0)
                ),
                "base_revenue": F.sum("ad_revenue").over(week_window),
            }
        )
        .where("conversions > 0")
        .selectExpr(
            *KEY_COLUMNS,
            "conversions",
            "ad_revenue / conversions AS value_per_conversion",
            "base_conversions",
            "try_divide(base_revenue, base_conversions) AS base_value",
            "ad_revenue",
            *keep,
        )
        .withColumn(
            "alert",
            is_revenue_drop("ad_revenue", threshold_ratio, min_base_conversions),
        )
        .drop("ad_revenue")
    )


def failure_spikes(
    outcomes: DataFrame, factor: int = FAILURE_FACTOR, min_failed: int = MIN_FAILED
) -> DataFrame:
    """Flag days when a campaign's failure rate is at least ``factor`` times the trailing week's."""
    week_window = trailing_days_window(WEEK_DAYS, ["campaign_id"])
    return (
        drop_null_keys(outcomes)
        .withColumns(
            {
                "base_total": F.coalesce(
                    F.sum("payments_total").over(week_window), F.lit(0)
                ),
                "base_failed": F.coalesce(
                    F.sum("payments_failed").over(week_window), F.lit(0)
                ),
            }
        )
        .selectExpr(
            *KEY_COLUMNS,
            "payments_total",
            "payments_failed",
            "try_divide(payments_failed, payments_total) AS fail_rate",
            "base_total",
            "base_failed",
            "try_divide(base_failed, base_total) AS base_rate",
        )
        .withColumn("alert", is_failure_spike("payments_failed", factor, min_failed))
    )


def revenue_movers(
    mart: DataFrame, top_n: int = 3, min_change: float = 0.005
) -> DataFrame:
    """Return each day's ``top_n`` campaigns by absolute day-over-day revenue change.

    A day is excluded if it or the previous day has no data to compare.
    """
    # Emit each row twice: once for its own day and once as the next day's baseline.
    stacked = drop_null_keys(mart).selectExpr(
        "campaign_id",
        """stack(2, event_date, ad_revenue, NULL, date_add(event_date, 1), NULL, ad_revenue)
           AS (event_date, ad_revenue, prev_ad_revenue)""",
    )
    revenue_pairs = materialize(
        stacked.groupBy(KEY_COLUMNS).agg(*sum_columns("ad_revenue", "prev_ad_revenue"))
    )
    comparable_days = (
        revenue_pairs.groupBy("event_date")
        .agg(
            F.expr("count(ad_revenue) > 0 AND count(prev_ad_revenue) > 0 AS comparable")
        )
        .where("comparable")
    )
    changes = (
        revenue_pairs.withColumns(
            {name: F.zeroifnull(name) for name in ("ad_revenue", "prev_ad_revenue")}
        )
        .withColumn("revenue_change", F.expr("ad_revenue - prev_ad_revenue"))
        .where(F.abs("revenue_change") >= min_change)
    )
    sort_order = [F.expr("round(abs(revenue_change), 6)").desc(), "campaign_id"]
    top_movers = get_top_n(changes, sort_order, top_n, per=["event_date"])
    return top_movers.join(comparable_days, "event_date", "left_semi")
