"""Load landing files into the raw tables, overwriting each date in full."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.dates import utc_now
from funnelhouse.operators.deliveries import RequestedLoads, get_latest_accepted_runs
from funnelhouse.schemas import ADS, FEEDS, PAYMENTS, Feed
from funnelhouse.session import run_concurrently
from funnelhouse.sources.landing import LandingData
from funnelhouse.sources.store import Store
from funnelhouse.sources.tables import collect_distinct_days


def import_history(store: Store, ads: DataFrame, payments: DataFrame) -> None:
    """Backfill the raw tables of a new store, skipping tables already marked complete."""

    def backfill_feed(feed: Feed, events: DataFrame) -> None:
        table = store.raw(feed)
        if not table.is_complete():
            table.replace_days(events)
            table.mark_complete()

    store.create()
    run_concurrently(
        store.spark,
        partial(backfill_feed, ADS, ads),
        partial(backfill_feed, PAYMENTS, payments),
    )


def validate_runs(store: Store, loads: RequestedLoads) -> DataFrame:
    """Validate each run, quarantine its rejected lines, and return the verdicts.

    The quarantine retains only the latest validation results for each date.
    """
    days = collect_distinct_days(loads.runs, "run_date")
    store.refused_lines.replace_days(loads.refused_lines(), days)
    return loads.judge()


def load_runs(store: Store, runs: DataFrame, landing: LandingData) -> dict[date, int]:
    """Overwrite each date with an accepted run in both raw tables, and return run IDs by date.

    Both files of a run are validated before either table changes. The write is not atomic across
    the two tables, but it is idempotent, so a rerun recovers from a partial failure. The load log
    is written last because it drives the incremental mart refresh.
    """
    return apply_validated_loads(store, RequestedLoads(runs, landing))


def apply_validated_loads(store: Store, loads: RequestedLoads) -> dict[date, int]:
    """Variant of :func:`load_runs` for callers that also need the verdicts of ``loads``."""
    store.create()
    accepted_runs = get_latest_accepted_runs(validate_runs(store, loads))
    run_ids = list(accepted_runs.values())

    def overwrite_partitions(feed: Feed) -> None:
        events = loads.events(feed, run_ids)
        store.raw(feed).replace_days(events, accepted_runs.keys(), grouped=loads.by_day)

    run_concurrently(
        store.spark, *(partial(overwrite_partitions, feed) for feed in FEEDS)
    )
    log_entries = loads.runs.where(F.col("run_id").isin(run_ids))
    store.load_log.append(
        log_entries.withColumns({"load_id": F.uuid(), "loaded_at": utc_now()})
    )
    return accepted_runs


def get_source_runs(store: Store) -> DataFrame:
    """Return the most recently loaded ``run_id`` for each ``run_date``."""
    latest_run_id = F.expr("max_by(run_id, loaded_at) AS run_id")
    return store.load_log.read().groupBy("run_date").agg(latest_run_id)
