"""Register a store's tables in the Spark catalog under their public names."""

import hashlib

from funnelhouse import schemas
from funnelhouse.sources.paths import SharedPath
from funnelhouse.sources.store import Store
from funnelhouse.sources.tables import DayPartitionedTable

SERVING_NAMES = (schemas.MART_NAME, schemas.INSIGHTS_NAME, schemas.LATEST_INSIGHTS_NAME)


def publish_serving_tables(store: Store) -> None:
    """Point the three serving views at ``store``. Call again to pick up new partitions."""
    store.require()
    _create_namespace(store, "mart")
    _publish_table(store, store.mart, schemas.MART_NAME, schemas.MART.fieldNames())
    _publish_table(
        store, store.insights, schemas.INSIGHTS_NAME, schemas.INSIGHTS.fieldNames()
    )
    store.spark.sql(f"""CREATE VIEW IF NOT EXISTS {schemas.LATEST_INSIGHTS_NAME} AS
            SELECT {", ".join(schemas.INSIGHTS.fieldNames())}
            FROM (SELECT *, row_number() OVER (PARTITION BY event_date
                                               ORDER BY created_at DESC, summary_md) AS age
                  FROM {schemas.INSIGHTS_NAME})
            WHERE age = 1""")


def publish_raw_tables(store: Store) -> None:
    """Point ``raw.ad_events`` and ``raw.payment_events`` at ``store``, for engineers' own SQL."""
    store.require()
    _create_namespace(store, "raw")
    for feed in schemas.FEEDS:
        _publish_table(store, store.raw(feed), f"raw.{feed.name}", feed.columns)


def _create_namespace(store: Store, name: str) -> None:
    location = _quote_sql_string(
        SharedPath(store.spark, f"{store.root}/catalog/{name}").absolute()
    )
    store.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {location}")


def _publish_table(
    store: Store, table: DayPartitionedTable, name: str, columns: list[str]
) -> None:
    """Register the files as an external table and expose it through a view called ``name``.

    Spark lists partition columns last, so the view restores the documented schema. It also lets
    the name be repointed to another store in one statement, without dropping anything.
    """
    spark = store.spark
    location = table.folder.absolute()
    digest = hashlib.sha256(location.encode()).hexdigest()[:12]
    external_table = f"stored.{name.rpartition('.')[2]}_{digest}"
    _create_namespace(store, "stored")
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {external_table} ({table.stored_schema.toDDL()})
            USING parquet PARTITIONED BY ({table.partition}) LOCATION {_quote_sql_string(location)}"""
    )
    spark.sql(f"REPAIR TABLE {external_table} SYNC PARTITIONS")
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(columns)} FROM {external_table}"
    )


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
