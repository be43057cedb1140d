"""End-to-end daily batch job. Each stage processes all requested dates at once."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.columns import sum_columns
from funnelhouse.functions.dates import parse_day
from funnelhouse.jobs.loading import load_runs
from funnelhouse.jobs.mart_refresh import refresh_mart
from funnelhouse.jobs.quality_checks import report_quality
from funnelhouse.jobs.write_ups import write_daily_insights
from funnelhouse.operators.trends import include_lookback_days
from funnelhouse.schemas import ADS, PAYMENTS
from funnelhouse.session import materialize, run_concurrently
from funnelhouse.sources.csv_export import write_daily_csv
from funnelhouse.sources.landing import (
    LandingData,
    read_landing_folder,
    build_load_requests,
)
from funnelhouse.sources.language_models import LanguageModel
from funnelhouse.sources.store import Store


def run_daily_batch(
    runs: DataFrame,
    landing: LandingData,
    store_folder: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Load ``runs``, refresh the mart, and write quality and insight reports for the loaded dates.

    Returns one row per requested date. A date without an accepted run is marked 'failed' and keeps
    its existing data; it does not block other dates. Insights require a ``model`` and a run with
    ``with_insight`` set. Every stage overwrites whole dates, so the job is safe to rerun.
    """
    store = Store(runs.sparkSession, store_folder).create()
    run_id_by_date = load_runs(store, runs, landing)
    refresh_mart(store)

    days = run_id_by_date.keys()
    requests = runs.withColumnRenamed("run_date", "report_date")
    loaded_runs = requests.where(F.col("run_id").isin(list(run_id_by_date.values())))
    mart = store.mart.read(include_lookback_days(days))

    def generate_insights() -> DataFrame:
        if model is None:
            null_columns = ["string(NULL) AS headline", "string(NULL) AS risk_level"]
            return loaded_runs.selectExpr("report_date", *null_columns)
        reports = write_daily_insights(
            store, loaded_runs.where("with_insight"), mart, model
        )
        return reports.select(
            parse_day().alias("report_date"), "headline", "risk_level"
        )

    scores, insights = run_concurrently(
        store.spark,
        lambda: report_quality(store, loaded_runs, *store.events(days), mart),
        generate_insights,
    )
    revenue = mart.groupBy(F.col("event_date").alias("report_date")).agg(
        *sum_columns("ad_revenue")
    )
    summary = requests.select("report_date").distinct()
    for metrics_df in (loaded_runs, scores, revenue, insights):
        summary = summary.join(metrics_df, "report_date", "left")
    return materialize(
        summary.selectExpr(
            "report_date AS run_date",
            "if(run_id IS NULL, 'failed', 'done') AS status",
            "run_id",
            "ad_rows",
            "payment_rows",
            "mart_rows",
            "score",
            "if(run_id IS NULL, NULL, coalesce(ad_revenue, 0)) AS ad_revenue",
            "headline",
            "risk_level",
        )
    )


def run_from_folder(
    store: Store,
    landing_folder: str,
    days: Collection[date],
    model: LanguageModel | None = None,
) -> DataFrame:
    """Run the daily batch for ``days`` from the CSV files in ``landing_folder``."""
    runs = build_load_requests(store.spark, days, with_insight=model is not None)
    landing = read_landing_folder(store.spark, landing_folder, days)
    return run_daily_batch(runs, landing, store.root, model)


def export_events(ads: DataFrame, payments: DataFrame, landing_folder: str) -> None:
    """Write both feeds as daily CSV files that :func:`run_from_folder` can load."""
    run_concurrently(
        ads.sparkSession,
        lambda: write_daily_csv(ads, landing_folder, ADS),
        lambda: write_daily_csv(payments, landing_folder, PAYMENTS),
    )
