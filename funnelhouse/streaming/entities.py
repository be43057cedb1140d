"""Streaming jobs that track individual conversions, orders and sessions from out-of-order events.

A micro-batch shuffles and writes only the keys it contains, no matter how late its rows arrive.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.functions.dates import partition_date
from funnelhouse.operators import sessions
from funnelhouse.operators.attribution import (
    CLICK_TO_CONVERSION,
    click_before_conversion,
)
from funnelhouse.operators.payments import attempts_to_order_states, merge_order_states
from funnelhouse.schemas import DOUBLE, BOOLEAN, LONG, STRING, TIMESTAMP, build_schema
from funnelhouse.session import cached
from funnelhouse.sources.tables import (
    Days,
    DayPartitionedTable,
    day_of,
    collect_distinct_days,
)
from funnelhouse.streaming.changes import ChangeLogTable, get_distinct_keys
from funnelhouse.streaming.job import StreamJob

CLICKS_AND_CONVERSIONS_SCHEMA = build_schema(
    user_id=STRING, ad_id=STRING, event_ts=TIMESTAMP, event_type=STRING
)
MATCHES_SCHEMA = build_schema(
    user_id=STRING,
    ad_id=STRING,
    conversion_ts=TIMESTAMP,
    click_ts=TIMESTAMP,
    delay_seconds=LONG,
)
ORDERS_SCHEMA = build_schema(
    order_id=STRING,
    attempts=LONG,
    failed_attempts=LONG,
    first_ts=TIMESTAMP,
    last_ts=TIMESTAMP,
    last_status=STRING,
    paid_at=TIMESTAMP,
    paid_twice=BOOLEAN,
)
SESSIONS_SCHEMA = build_schema(
    user_id=STRING,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    event_count=LONG,
    clicks=LONG,
    conversions=LONG,
    ad_cost=DOUBLE,
)

_LONG_SESSION_THRESHOLD = timedelta(days=1)


class ClickConversionMatch(StreamJob):
    """Attributes each conversion to the latest preceding click, even if that click arrives late.

    Clicks and conversions are logged, and matches for a batch's (user, ad) pairs are recomputed
    from the surrounding day partitions. A replay logs duplicate rows, which do not affect matches.
    """

    def __init__(
        self, spark: SparkSession, root: str, within: timedelta = CLICK_TO_CONVERSION
    ):
        super().__init__(spark, root)
        self.within = within
        self.log = DayPartitionedTable(
            spark, f"{self.root}/log", CLICKS_AND_CONVERSIONS_SCHEMA, day_of("event_ts")
        )
        key = ["user_id", "ad_id", "conversion_ts"]
        day = day_of("conversion_ts")
        self.matches = ChangeLogTable(
            spark, f"{self.root}/matches", MATCHES_SCHEMA, key, day
        )

    def prepare(self, ads: DataFrame) -> DataFrame:
        return (
            ads.where("event_type IN ('click', 'conversion')")
            .select(self.log.columns)
            .dropna()
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.matches.compact_if_due(batch_id)
        day_offsets = [
            timedelta(days) for days in range(math.ceil(self.within / timedelta(1)) + 1)
        ]
        with cached(batch.distinct()) as new_events:
            self.log.append(new_events)
            affected_days = {
                day + offset
                for day in collect_distinct_days(new_events, self.log.day)
                for offset in day_offsets
            }
            lookback_df = self.log.read(
                {day - offset for day in affected_days for offset in day_offsets}
            )
            keys_df = get_distinct_keys(new_events, "user_id", "ad_id")
            with cached(
                lookback_df.join(keys_df, keys_df.columns, "left_semi")
            ) as events:
                matches = click_before_conversion(events, self.within)
                self.matches.record(
                    batch_id,
                    matches.where(self.matches.versions.day.isin(affected_days)),
                )

    def result(self) -> DataFrame:
        return self.matches.read()


class OrderStatus(StreamJob):
    """Maintains one row per order, with no time limit on payment retries.

    Spark's state store deduplicates redelivered attempts and holds each order's aggregates, so a
    batch looks up only its own orders and never reads the output table.

    Spark does not rebalance the output of a stateful batch, so each state partition writes a file
    to every table partition it touches. To limit the file count, orders are partitioned by the
    first day of the month of their first attempt.
    """

    # Tracking the total row count would cost RocksDB an extra lookup before every write. Progress
    # reports still include the state size and the number of rows updated per batch.
    state_settings = StreamJob.state_settings | {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
    }

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        path = f"{self.root}/orders"
        month = F.trunc("first_ts", "month")
        self.orders = ChangeLogTable(
            spark, path, ORDERS_SCHEMA, ["order_id"], day_of(month)
        )

    def prepare(self, payments: DataFrame) -> DataFrame:
        attempts = (
            payments.select("order_id", "event_ts", "status").dropna().dropDuplicates()
        )
        return merge_order_states(attempts_to_order_states(attempts))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.orders.compact_if_due(batch_id)
        self.orders.record(batch_id, batch)

    def result(self) -> DataFrame:
        return self.orders.read()


class UserSessions(StreamJob):
    """Maintains each user's sessions, including open ones.

    Sessions are partitioned by end date. The few that last over a day go to the null partition, so
    finding the session that spans a late event does not require scanning all later partitions.
    """

    def __init__(
        self, spark: SparkSession, root: str, gap: timedelta = sessions.SESSION_GAP
    ):
        super().__init__(spark, root)
        self.gap = gap
        key = ["user_id", "session_start", "session_end"]
        self.sessions = ChangeLogTable(
            spark, f"{self.root}/sessions", SESSIONS_SCHEMA, key, _session_partition_day
        )

    def prepare(self, ads: DataFrame) -> DataFrame:
        return ads.select("user_id", "event_ts", "event_type", "cost")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        table = self.sessions
        table.compact_if_due(batch_id)
        with cached(
            sessions.build_partial_sessions(batch, self.gap)
        ) as partial_sessions:
            existing_df = table.before(
                batch_id,
                self._days_near(partial_sessions),
                get_distinct_keys(partial_sessions, "user_id"),
            )
            merged_df = sessions.merge_sessions(
                existing_df.unionByName(partial_sessions), self.gap
            )
            with cached(existing_df), cached(merged_df):
                upserts = merged_df.join(
                    existing_df, [*table.key, "event_count"], "left_anti"
                )
                table.record(
                    batch_id,
                    upserts,
                    existing_df.join(merged_df, table.key, "left_anti"),
                )

    def _days_near(self, partial_sessions: DataFrame) -> Days:
        """Return the partitions that may hold sessions within ``gap`` of a new partial session."""
        first_day = partition_date(F.col("session_start") - self.gap)
        last_day = partition_date(
            F.col("session_end") + self.gap + _LONG_SESSION_THRESHOLD
        )
        return [
            None,
            *collect_distinct_days(
                partial_sessions, F.explode(F.sequence(first_day, last_day))
            ),
        ]

    def result(self) -> DataFrame:
        return self.sessions.read()


def _session_partition_day() -> Column:
    is_short = F.col("session_end") <= F.col("session_start") + _LONG_SESSION_THRESHOLD
    return F.when(is_short, partition_date("session_end"))
