"""Daily data quality scoring and reporting."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.columns import sum_columns
from funnelhouse.functions.dates import format_iso_date, parse_day
from funnelhouse.functions.markdown import report_name
from funnelhouse.functions.numbers import format_fixed_point, safe_ratio
from funnelhouse.operators.mart import (
    KEY_COLUMNS,
    aggregate_payment_outcomes,
    aggregate_by_campaign_day,
)

MAX_SCORE = 100

_REPORT_TEMPLATE = """\
# Data quality on %s

## Row counts

| Table | Rows |
| --- | ---: |
| Ad events | %d |
| Payment events | %d |
| KPI mart | %d |

## Integrity

Campaigns with duplicate keys in the mart: %d

## Fail rate

Failed payments as a share of all payments: %s

## Score

%d / 100

## Notes

%s
"""


@dataclass(frozen=True)
class QualityCheck:
    """A check on the daily metrics: its SQL failure condition, score penalty and report note."""

    condition: str
    penalty: int
    note: str


# Each failed check lowers the daily score. The payment fail rate is reported but not scored.
QUALITY_CHECKS = (
    QualityCheck(
        "ad_rows = 0", 40, "No ad events are stored; check the day's delivery."
    ),
    QualityCheck(
        "payment_rows = 0",
        40,
        "No payment events are stored; check the day's delivery.",
    ),
    QualityCheck(
        "mart_rows = 0", 30, "The mart has no rows, so dashboards show a gap."
    ),
    QualityCheck(
        "duplicate_keys > 0",
        30,
        "A mart key repeats; look for events without a campaign.",
    ),
)


def count_raw_rows(events: DataFrame, count_col: str) -> DataFrame:
    """Count rows per ``report_date``. Dates are parsed after counting, once per distinct string."""
    row_counts = events.groupBy("event_date").agg(F.count("*").alias(count_col))
    return row_counts.select(parse_day().alias("report_date"), count_col)


def compute_mart_health(mart: DataFrame, *extra_measures: str) -> DataFrame:
    """Compute daily mart row counts, duplicate keys, fail rate and sums of ``extra_measures``."""
    return (
        mart.groupBy(F.col("event_date").alias("report_date"), "campaign_id")
        .agg(
            F.expr("count(*) AS key_rows"),
            *sum_columns("payments_failed", "payments_total", *extra_measures),
        )
        .groupBy("report_date")
        .agg(
            *sum_columns(*extra_measures),
            F.expr("sum(key_rows) AS mart_rows"),
            F.expr("count_if(key_rows > 1) AS duplicate_keys"),
            safe_ratio(F.sum("payments_failed"), F.sum("payments_total")).alias(
                "fail_rate"
            ),
        )
    )


def compute_quality_metrics(
    report_dates: DataFrame,
    ads: DataFrame,
    payments: DataFrame,
    mart: DataFrame | None = None,
) -> DataFrame:
    """Compute quality metrics for each date in ``report_dates``, including dates with no data.

    If no stored ``mart`` is given, its rows are derived in the same scan that counts the
    events.
    """
    if mart is None:
        ad_counts = aggregate_by_campaign_day(ads, F.expr("count(*) AS ad_rows"))
        payment_outcomes = aggregate_payment_outcomes(payments).withColumn(
            "payment_rows", F.col("payments_total")
        )
        metric_dfs = [
            compute_mart_health(
                ad_counts.join(payment_outcomes, KEY_COLUMNS, "full"),
                "ad_rows",
                "payment_rows",
            )
        ]
    else:
        metric_dfs = [
            count_raw_rows(ads, "ad_rows"),
            count_raw_rows(payments, "payment_rows"),
            compute_mart_health(mart),
        ]
    metrics = report_dates.select("report_date")
    for metric_df in metric_dfs:
        metrics = metrics.join(metric_df, "report_date", "left")
    return metrics.fillna(0, ["ad_rows", "payment_rows", "mart_rows", "duplicate_keys"])


def with_score(
    metrics: DataFrame, checks: tuple[QualityCheck, ...] = QUALITY_CHECKS
) -> DataFrame:
    total_penalty = sum(
        F.when(F.expr(check.condition), check.penalty).otherwise(0) for check in checks
    )
    return metrics.withColumn(
        "score", F.greatest(F.lit(0), F.lit(MAX_SCORE) - total_penalty)
    )


def with_report(
    scored: DataFrame, checks: tuple[QualityCheck, ...] = QUALITY_CHECKS
) -> DataFrame:
    """Add ``report_name`` and the Markdown ``report_md``, whose notes explain each deduction."""
    notes = F.concat_ws(
        "\n",
        *(
            F.when(F.expr(c.condition), f"- {c.note} (-{c.penalty} points)")
            for c in checks
        ),
        F.lit("- The fail rate is shown for monitoring and does not affect the score."),
    )
    report_md = F.format_string(
        _REPORT_TEMPLATE,
        format_iso_date("report_date"),
        "ad_rows",
        "payment_rows",
        "mart_rows",
        "duplicate_keys",
        format_fixed_point("fail_rate", 4),
        "score",
        notes,
    )
    return scored.withColumns(
        {"report_name": report_name("dq_report", "report_date"), "report_md": report_md}
    )
