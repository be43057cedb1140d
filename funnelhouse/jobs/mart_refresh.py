"""Full and incremental refreshes of the mart from the raw tables."""

from datetime import date

from pyspark.sql import DataFrame

from funnelhouse.operators.mart import daily_campaign_kpi
from funnelhouse.sources.store import Store
from funnelhouse.sources.tables import Days, collect_distinct_days


def rebuild_mart(store: Store, days: Days | None = None) -> None:
    """Recompute the mart from the raw tables, either in full or only for ``days``.

    Each mart row depends on a single day, so both modes produce the same rows for those days.
    """
    mart = daily_campaign_kpi(*store.events(days))
    if days is None:
        store.mart.replace_all(mart)
    else:
        store.mart.replace_days(mart, days)


def get_pending_loads(store: Store) -> DataFrame:
    """Return the load log entries not yet applied to the mart."""
    return store.load_log.read().join(store.refresh_log.read(), "load_id", "left_anti")


def refresh_mart(store: Store) -> list[date]:
    """Recompute the dates loaded since the last refresh, and return them.

    Loads are marked as processed only after the mart is written, so the next call recovers from an
    interrupted refresh. If the mart is not marked complete, it is rebuilt in full.
    """
    pending_loads = get_pending_loads(store)
    days = collect_distinct_days(pending_loads, "run_date")
    if not store.mart.is_complete():
        rebuild_mart(store)
    elif days:
        rebuild_mart(store, days)
    if days:
        store.refresh_log.append(pending_loads)
    return days
