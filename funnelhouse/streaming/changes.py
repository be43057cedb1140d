"""A merge-on-read table for streaming upserts, where each micro-batch appends only its changes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelhouse.schemas import BOOLEAN, LONG, build_schema
from funnelhouse.session import fits_broadcast
from funnelhouse.sources.tables import Days, DayPartitionedTable, collect_distinct_days
from funnelhouse.streaming.job import PartitionRewrite, rewrite_partitions_once

COMPACTION_INTERVAL = 32
# Compact a partition once this fraction of its rows is uncompacted, to limit write amplification.
COMPACTION_RATIO = 0.2

_VERSION_SCHEMA = build_schema(batch_id=LONG, is_removed=BOOLEAN, is_compacted=BOOLEAN)


def get_distinct_keys(batch: DataFrame, *key_columns: str) -> DataFrame:
    """Return a cached batch's distinct keys, broadcast if small to avoid shuffling stored rows."""
    keys_df = batch.select(*key_columns).distinct()
    return F.broadcast(keys_df) if fits_broadcast(keys_df) else keys_df


class ChangeLogTable:
    """A day-partitioned log of row versions. For each ``key``, the latest batch's row is current.

    Replays are idempotent: appending the same versions again does not change the result. To compute
    the same versions on replay, a batch reads the table snapshot from :meth:`before` it ran.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        day: Callable[[], Column],
    ):
        self.versions = DayPartitionedTable(
            spark, path, StructType([*schema, *_VERSION_SCHEMA]), day
        )
        self.columns = schema.fieldNames()
        self.key = list(key)

    def read(self) -> DataFrame:
        """Return the latest version of each row, excluding deleted rows."""
        return self._latest(self.versions.read()).select(self.columns)

    def before(self, batch_id: int, days: Days, keys: DataFrame) -> DataFrame:
        """Return the rows in ``days`` that match ``keys``, as of the batch before ``batch_id``."""
        prior_df = self.versions.read(days).where(F.col("batch_id") < batch_id)
        return self._latest(prior_df.join(keys, keys.columns, "left_semi")).select(
            self.columns
        )

    def record(
        self, batch_id: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Append a batch's ``upserts`` as new versions and its ``deletes`` as tombstones."""
        versions = upserts.selectExpr(*self.columns, "false AS is_removed")
        if deletes is not None:
            versions = versions.union(deletes.selectExpr(*self.columns, "true"))
        self.versions.append(
            versions.withColumns(
                {"batch_id": F.lit(batch_id), "is_compacted": F.lit(False)}
            )
        )

    def compact_if_due(self, batch_id: int) -> None:
        """Periodically drop old versions from high-churn partitions. Call first in each batch."""
        if batch_id and batch_id % COMPACTION_INTERVAL == 0:
            rewrite_partitions_once(self.versions, batch_id, self._compacted)

    def _compacted(self) -> PartitionRewrite:
        by_day = self.versions.read().groupBy(self.versions.day.alias("day"))
        uncompacted_ratios = by_day.agg(F.expr("avg(int(NOT is_compacted)) AS share"))
        days = collect_distinct_days(
            uncompacted_ratios.where(F.col("share") >= COMPACTION_RATIO), "day"
        )
        return (
            self._latest(self.versions.read(days)).withColumn(
                "is_compacted", F.lit(True)
            ),
            days,
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(self.key).orderBy(F.desc("batch_id"))
        )
        return versions.withColumn("age", version_rank).where(
            "age = 1 AND NOT is_removed"
        )
