"""Base class and shared helpers for streaming jobs.

No job uses a watermark: watermarks bound state by dropping late rows, but rows here can arrive
weeks late and must all be counted. Small aggregates are stored in day-partitioned tables, and each
micro-batch overwrites only the affected partitions. Per-event and per-order state is stored on disk
in RocksDB, and per-user state in append-only tables.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from funnelhouse.session import cached, temporary_setting
from funnelhouse.sources.tables import (
    Days,
    DayPartitionedTable,
    Table,
    collect_distinct_days,
)

# The complete replacement rows and the day partitions they overwrite.
PartitionRewrite = tuple[DataFrame, Days]

# Changelog checkpointing uploads only the state each batch changed. Disk preallocation is disabled.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and tables under ``root``."""

    state_settings = STATE_STORE_CONF

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming plan whose new and updated rows are passed to :meth:`apply`."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Spark replays an interrupted batch on restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job, with a trigger such as ``processingTime="5 minutes"``."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with ExitStack() as stack:
            for name, value in self.state_settings.items():
                stack.enter_context(temporary_setting(self.spark, name, value))
            return writer.option(
                "checkpointLocation", f"{self.root}/checkpoint"
            ).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input, stop, and return :meth:`result`."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.result()


def rewrite_partitions_once(
    table: DayPartitionedTable,
    batch_id: int,
    compute_rewrite: Callable[[], PartitionRewrite],
) -> PartitionRewrite:
    """Rewrite day partitions from their existing rows, exactly once per micro-batch.

    The replacement rows are fully staged before the table is modified. A replay republishes any
    staged output, rather than reapplying the batch to rows that may already include it.
    """
    staging_table = Table(table.spark, f"{table.path}_staged", table.schema)
    marker = staging_table.folder / f"_BATCH_{batch_id}"
    if not marker.exists():
        replacement_df, days = compute_rewrite()
        staging_table.replace_all(replacement_df)
        marker.write_marker(json.dumps(list(days), default=date.isoformat))
    days = [day and date.fromisoformat(day) for day in json.loads(marker.read_text())]
    replacement_df = staging_table.read()
    table.replace_days(replacement_df, days)
    return replacement_df, days


def merge_batch_aggregates(
    table: DayPartitionedTable,
    updates_df: DataFrame,
    batch_id: int,
    combine: Callable[[DataFrame], DataFrame],
) -> PartitionRewrite:
    """Merge a micro-batch's aggregates into a table. ``combine`` aggregates rows by key."""

    def compute_rewrite() -> PartitionRewrite:
        days = collect_distinct_days(updates_df, table.day)
        return combine(table.read(days).unionByName(updates_df)), days

    with cached(updates_df):
        return rewrite_partitions_once(table, batch_id, compute_rewrite)
