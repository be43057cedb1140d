"""Restore a store from a folder of daily CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.columns import sum_columns
from funnelhouse.jobs.loading import apply_validated_loads
from funnelhouse.jobs.mart_refresh import refresh_mart
from funnelhouse.operators.deliveries import RequestedLoads
from funnelhouse.operators.mart import filter_valid_dates
from funnelhouse.schemas import ADS, PAYMENTS, Feed
from funnelhouse.sources.landing import (
    list_delivery_dates,
    read_landing_folder,
    build_load_requests,
)
from funnelhouse.sources.store import Store


def restore_store(store: Store, csv_folder: str) -> DataFrame:
    """Load every date that has a file, build its mart rows, and return control totals per date.

    ``status`` is 'loaded', or the validation verdict if the date was rejected and not loaded.
    The totals are read back from the store. The restore is idempotent.
    """
    spark = store.spark
    runs = build_load_requests(spark, list_delivery_dates(spark, csv_folder))
    loads = RequestedLoads(runs, read_landing_folder(spark, csv_folder))
    days = apply_validated_loads(store, loads).keys()
    refresh_mart(store)

    ads, payments = store.events(days)
    mart_by_date = store.mart.read(days).groupBy("event_date")
    totals = mart_by_date.agg(
        F.expr("count(*) AS mart_rows"),
        *sum_columns("ad_revenue", "pay_amount_success"),
    )
    for feed_totals in (
        _compute_control_totals(ads, ADS, "ad_rows", "ad_id"),
        _compute_control_totals(payments, PAYMENTS, "payment_rows", "fail_reason"),
    ):
        totals = totals.unionByName(feed_totals, allowMissingColumns=True)
    count_columns = [
        "ad_rows",
        "payment_rows",
        "mart_rows",
        "multiline_rows",
        "text_chars",
    ]
    aggregations = [
        F.expr(f"if(status = 'loaded', coalesce(sum({name}), 0), NULL) AS {name}")
        for name in (*count_columns, "ad_revenue", "pay_amount_success")
    ]
    return (
        loads.judge()
        .selectExpr(
            "run_date AS event_date", "if(verdict = 'ok', 'loaded', verdict) AS status"
        )
        .join(totals, "event_date", "left")
        .groupBy("event_date", "status")
        .agg(*aggregations)
    )


def _compute_control_totals(
    events: DataFrame, feed: Feed, count_alias: str, text_column: str
) -> DataFrame:
    """Compute daily totals for detecting truncated text or records split at a newline."""
    return filter_valid_dates(
        events.groupBy("event_date").agg(
            F.count("*").alias(count_alias),
            F.count_if(F.concat_ws("", *feed.text_columns).contains("\n")).alias(
                "multiline_rows"
            ),
            F.sum(F.length(text_column)).alias("text_chars"),
        )
    )
