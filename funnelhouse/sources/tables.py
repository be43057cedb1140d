"""Parquet-backed tables with fixed schemas."""

import secrets
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from funnelhouse.functions.columns import ColumnOrName, conform_to_schema
from funnelhouse.functions.dates import partition_date
from funnelhouse.schemas import DATE
from funnelhouse.session import small_splits, temporary_setting
from funnelhouse.sources.paths import SharedPath

# None represents the null partition, which holds rows without a valid date.
Days = Collection[date | None]

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def day_of(time_column: ColumnOrName) -> Callable[[], Column]:
    """Return a :class:`DayPartitionedTable` partition function for the date of ``time_column``."""
    return lambda: partition_date(time_column)


def collect_distinct_days(rows: DataFrame, day: ColumnOrName) -> list[date | None]:
    """Collect the distinct days in ``rows``. The result is bounded by date range, not row count."""
    return [row[0] for row in rows.select(day).distinct().collect()]


def is_in_days(day: Column, days: Days) -> Column:
    """Return a null-safe predicate that checks whether ``day`` is in ``days``."""
    return F.when(day.isNull(), None in days).otherwise(
        day.isin([d for d in days if d])
    )


@contextmanager
def partitioned_writer(
    rows: DataFrame, column: str, grouped: bool = False
) -> Iterator[DataFrameWriter]:
    """Yield a writer that partitions by ``column`` and produces evenly sized files.

    Rebalancing splits a skewed partition across tasks. Without a lower ``minPartitionSize``, Spark
    would coalesce a small table into one task, which would write every partition sequentially.

    Set ``grouped`` to skip the shuffle if the source table is already clustered by ``column``. It
    is then read in small splits, because the writer sorts all of a task's rows.
    """
    if grouped:
        with small_splits(rows.sparkSession):
            yield rows.write.partitionBy(column)
        return
    min_size_conf = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    with temporary_setting(rows.sparkSession, min_size_conf, "1k"):
        yield rows.hint("rebalance", column).write.partitionBy(column)


def _isolated_append_options() -> dict[str, str]:
    """Return writer options that make an append commit only its own files.

    By default, all writes to a table share one temporary directory, so an append would also commit
    files left there by the completed tasks of a crashed job.
    """
    return {"mapreduce.job.application.attempt.id": str(1 + secrets.randbits(30))}


class Table:
    """An unpartitioned table for logs, quarantined rows or staging data."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.folder = SharedPath(spark, path)
        self.path = str(self.folder)
        self.schema = schema
        self.columns = schema.fieldNames()

    def exists(self) -> bool:
        return self.folder.exists()

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self.folder.make_folder()

    def no_rows(self) -> DataFrame:
        nulls_df = self.spark.range(1).selectExpr(
            *(f"NULL AS {name}" for name in self.columns)
        )
        return conform_to_schema(nulls_df, self.schema).limit(0)

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if nothing has been written yet."""
        if self.folder.any_child() is None:
            return self.no_rows()
        return self.spark.read.schema(self.schema).parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        writer = conform_to_schema(rows, self.schema).write.options(
            **_isolated_append_options()
        )
        writer.mode("append").parquet(self.path)

    def replace_all(self, rows: DataFrame) -> None:
        conform_to_schema(rows, self.schema).write.mode("overwrite").parquet(self.path)


class BatchTable(Table):
    """A streaming sink with one partition per micro-batch, which is overwritten on replay."""

    def put(self, rows: DataFrame, batch_id: int) -> None:
        conform_to_schema(rows, self.schema).write.mode("overwrite").parquet(
            f"{self.path}/batch={batch_id}"
        )

    def read(self) -> DataFrame:
        return super().read().select(self.columns)


class DayPartitionedTable(Table):
    """A table partitioned by day. Reads and overwrites operate on whole partitions.

    ``day`` is either the name of a date column in the schema or a function that returns the
    partition expression. In the latter case the partition column is ``day`` and is hidden on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day: str | Callable[[], Column],
    ):
        super().__init__(spark, path, schema)
        self._day = day
        self.partition = day if isinstance(day, str) else "day"
        data_fields = [field for field in schema if field.name != self.partition]
        self.stored_schema = StructType(
            [*data_fields, StructField(self.partition, DATE)]
        )

    @property
    def day(self) -> Column:
        """The expression for a row's partition date."""
        return F.col(self._day) if isinstance(self._day, str) else self._day()

    def days(self) -> list[date | None]:
        """List the days that have a partition directory."""
        name_parts = [name.partition("=") for name in self.folder.child_names()]
        values = [value for column, _, value in name_parts if column == self.partition]
        return [
            None if value == _NULL_PARTITION_VALUE else date.fromisoformat(value)
            for value in values
        ]

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the partitions for ``days`` (default: all) without listing files in the others."""
        existing_days = set(self.days())
        selected_days = (
            existing_days if days is None else existing_days.intersection(days)
        )
        if not selected_days:
            return self.no_rows()
        paths = (
            [self.path]
            if selected_days == existing_days
            else sorted(str(self._folder_of(d)) for d in selected_days)
        )
        reader = self.spark.read.schema(self.stored_schema).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).select(self.columns)

    def append(self, rows: DataFrame) -> None:
        self._write(rows, "append", **_isolated_append_options())

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the whole table. The old rows stay readable until the new ones are written."""
        self.replace_days(rows, self.days())
        self.mark_complete()

    def replace_days(
        self, rows: DataFrame, days: Days = (), grouped: bool = False
    ) -> None:
        """Overwrite the partitions present in ``rows`` and truncate any others listed in ``days``.

        Set ``grouped`` to skip the shuffle if the rows are already clustered by day.
        """
        old_files = {
            day: self._folder_of(day).any_child() for day in self.days() if day in days
        }
        self._write(rows, "overwrite", grouped, partitionOverwriteMode="dynamic")
        for day, old_file in old_files.items():
            # Dynamic overwrite skips partitions with no new rows, leaving their old files in place.
            if old_file is not None and old_file.exists():
                empty_df = self.no_rows().drop(self.partition)
                empty_df.write.mode("overwrite").parquet(str(self._folder_of(day)))

    def mark_complete(self) -> None:
        """Mark the table as covering the full history, so later runs can be incremental."""
        (self.folder / "_COMPLETE").write_marker()

    def is_complete(self) -> bool:
        return (self.folder / "_COMPLETE").exists()

    def _folder_of(self, day: date | None) -> SharedPath:
        return self.folder / f"{self.partition}={day or _NULL_PARTITION_VALUE}"

    def _write(
        self, rows: DataFrame, mode: str, grouped: bool = False, **options: str
    ) -> None:
        output_df = conform_to_schema(rows, self.schema).withColumn(
            self.partition, self.day
        )
        with partitioned_writer(output_df, self.partition, grouped) as writer:
            writer.mode(mode).options(**options).parquet(self.path)
