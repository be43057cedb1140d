"""The KPI mart: one row per day and campaign, built from raw ad and payment events."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.columns import sum_columns
from funnelhouse.functions.dates import parse_day
from funnelhouse.functions.numbers import safe_ratio
from funnelhouse.schemas import DATE, MART

KEY_COLUMNS = ["event_date", "campaign_id"]
AD_MEASURES = ["impressions", "clicks", "conversions", "ad_cost", "ad_revenue"]
PAYMENT_MEASURES = [
    "payments_total",
    "payments_success",
    "payments_failed",
    "pay_amount_success",
]
MEASURES = AD_MEASURES + PAYMENT_MEASURES
AMOUNT_MEASURES = ["ad_cost", "ad_revenue", "pay_amount_success"]
COUNT_MEASURES = [name for name in MEASURES if name not in AMOUNT_MEASURES]
METRICS = [name for name in MART.fieldNames() if name not in KEY_COLUMNS]

# Maps each ratio to its (numerator, denominator) columns.
RATIOS = {
    "ctr": ("clicks", "impressions"),
    "cvr": ("conversions", "clicks"),
    "payment_success_rate": ("payments_success", "payments_total"),
}


def funnel_measures() -> list[Column]:
    """Return the ad event aggregates. Cost and revenue are summed across all event types."""
    return [
        F.expr("count_if(event_type = 'impression') AS impressions"),
        F.expr("count_if(event_type = 'click') AS clicks"),
        F.expr("count_if(event_type = 'conversion') AS conversions"),
        F.expr("coalesce(sum(cost), 0) AS ad_cost"),
        F.expr("coalesce(sum(revenue), 0) AS ad_revenue"),
    ]


def payment_measures() -> list[Column]:
    """Return the payment event aggregates. An unknown status only counts toward the total."""
    return [
        F.expr("count(*) AS payments_total"),
        F.expr("count_if(status = 'success') AS payments_success"),
        F.expr("count_if(status = 'failed') AS payments_failed"),
        F.expr(
            "coalesce(sum(if(status = 'success', amount, NULL)), 0) AS pay_amount_success"
        ),
    ]


def with_ratios(rows: DataFrame, *ratio_names: str) -> DataFrame:
    """Add the named :data:`RATIOS`. ``rows`` must contain their numerators and denominators."""
    return rows.withColumns({name: safe_ratio(*RATIOS[name]) for name in ratio_names})


def normalize_event_date(events: DataFrame) -> DataFrame:
    """Parse the ``event_date`` string as a date, or null if malformed. ``event_ts`` is not used."""
    return events.withColumn("event_date", parse_day())


def filter_valid_dates(events: DataFrame) -> DataFrame:
    """Parse ``event_date`` and drop events where it is missing or malformed."""
    return normalize_event_date(events).where("event_date IS NOT NULL")


def filter_date_range(rows: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Filter raw or mart rows to the inclusive range from ``start_date`` to ``end_date``.

    Raw dates are compared as strings so that the predicate is pushed down to the Parquet scan.
    """
    event_date = F.col("event_date")
    if rows.schema["event_date"].dataType == DATE:
        return rows.where(event_date.between(start_date, end_date))
    return rows.where(
        event_date.between(start_date.isoformat(), end_date.isoformat())
        & F.isnotnull(parse_day())
    )


def filter_by_date(rows: DataFrame, day: date) -> DataFrame:
    """Filter raw or mart rows to a single day."""
    return filter_date_range(rows, day, day)


def aggregate_by_campaign_day(events: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate additive ``measures`` by day and campaign, parsing the date only once per group."""
    by_raw_date = events.groupBy(KEY_COLUMNS).agg(*measures)
    return (
        normalize_event_date(by_raw_date)
        .groupBy(KEY_COLUMNS)
        .agg(*sum_columns(*by_raw_date.columns[len(KEY_COLUMNS) :]))
    )


def aggregate_ad_funnel(ads: DataFrame) -> DataFrame:
    return aggregate_by_campaign_day(ads, *funnel_measures())


def aggregate_payment_outcomes(payments: DataFrame) -> DataFrame:
    return aggregate_by_campaign_day(payments, *payment_measures())


def join_ads_and_payments(
    ad_funnel: DataFrame, payment_outcomes: DataFrame
) -> DataFrame:
    """Full outer join ad and payment aggregates into mart rows, filling missing measures with 0.

    Null join keys never match, so each side keeps its own row when the day or campaign is null.
    """
    joined = ad_funnel.join(payment_outcomes, KEY_COLUMNS, "full")
    filled = joined.selectExpr(
        *KEY_COLUMNS, *(f"coalesce({name}, 0) AS {name}" for name in MEASURES)
    )
    return with_ratios(filled, *RATIOS).select(MART.fieldNames())


def daily_campaign_kpi(ads: DataFrame, payments: DataFrame) -> DataFrame:
    """Build the KPI mart from ad and payment events.

    Each side is partially aggregated before its shuffle, which limits skew from hot campaigns, and
    the join reuses the partitioning of the two aggregations.
    """
    return join_ads_and_payments(
        aggregate_ad_funnel(ads), aggregate_payment_outcomes(payments)
    )


def add_up_marts(rows: DataFrame) -> DataFrame:
    """Re-aggregate a union of partial marts into a single mart covering all their events.

    Ad and payment rows with a null key stay separate. Only payment rows have a positive
    ``payments_total``, which distinguishes the two.
    """
    is_null_key_payment = F.expr(
        "(event_date IS NULL OR campaign_id IS NULL) AND payments_total > 0 AS side"
    )
    totals = rows.groupBy(*KEY_COLUMNS, is_null_key_payment).agg(
        *sum_columns(*MEASURES)
    )
    return with_ratios(totals, *RATIOS).select(MART.fieldNames())


def drop_null_keys(mart: DataFrame) -> DataFrame:
    """Drop mart rows with a null day or campaign. The remaining rows have unique keys."""
    return mart.where("event_date IS NOT NULL AND campaign_id IS NOT NULL")


def find_restatements(
    old_mart: DataFrame, new_mart: DataFrame, tolerance: float = 5e-7
) -> DataFrame:
    """Find the campaign days that were added, removed or changed between two mart versions.

    Amounts within ``tolerance`` are treated as equal, because floating-point sums depend on order.
    """

    def pack_measures(mart: DataFrame, label: str) -> DataFrame:
        return drop_null_keys(mart).select(
            *KEY_COLUMNS, F.struct(*MEASURES).alias(label)
        )

    change_conditions = [f"old.{name} <> new.{name}" for name in COUNT_MEASURES] + [
        f"(old.{name} <> new.{name} AND abs(old.{name} - new.{name}) > {tolerance})"
        for name in AMOUNT_MEASURES
    ]
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(F.expr(" OR ".join(change_conditions)), "changed")
    )
    comparison_cols = [
        F.expr(f"{label}.{name} AS {label}_{name}")
        for name in ["impressions", *AMOUNT_MEASURES]
        for label in ("old", "new")
    ]
    return (
        pack_measures(old_mart, "old")
        .join(pack_measures(new_mart, "new"), KEY_COLUMNS, "full")
        .select(*KEY_COLUMNS, change_type.alias("change_type"), *comparison_cols)
        .where("change_type IS NOT NULL")
    )
