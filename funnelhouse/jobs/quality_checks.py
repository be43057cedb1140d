"""Score daily data quality and quarantine invalid rows. Violations never fail a job."""

from functools import partial

from pyspark.sql import DataFrame

from funnelhouse.operators import profiling, quality
from funnelhouse.schemas import ADS, PAYMENTS, Feed
from funnelhouse.session import materialize, run_concurrently
from funnelhouse.sources.reports import write_reports
from funnelhouse.sources.store import Store


def report_quality(
    store: Store,
    report_dates: DataFrame,
    ads: DataFrame,
    payments: DataFrame,
    mart: DataFrame | None = None,
) -> DataFrame:
    """Score data quality for each ``report_date``, write its report, and return the scored rows."""
    metrics = quality.compute_quality_metrics(report_dates, ads, payments, mart)
    scored = materialize(quality.with_report(quality.with_score(metrics)))
    write_reports(scored, store.reports, "report_name", "report_md")
    return scored


def quarantine_invalid_rows(
    store: Store, ads: DataFrame, payments: DataFrame
) -> DataFrame:
    """Overwrite the quarantine tables with the invalid rows and return violation counts."""

    def quarantine_feed(feed: Feed, events: DataFrame) -> DataFrame:
        table = store.rule_breakers(feed)
        table.replace_all(profiling.rule_breakers(events, feed))
        return table.read()

    quarantined = run_concurrently(
        store.spark,
        partial(quarantine_feed, ADS, ads),
        partial(quarantine_feed, PAYMENTS, payments),
    )
    return profiling.summarize_feeds(
        lambda df, _: profiling.count_violations(df), *quarantined
    )
