"""Read and write events as daily CSV files: ``<folder>/<feed>/date_key=YYYYMMDD/part-*.csv``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelhouse.functions.dates import date_key, parse_day
from funnelhouse.schemas import STRING, Feed, build_schema
from funnelhouse.session import small_splits
from funnelhouse.sources.tables import partitioned_writer

# Partition value for rows without a valid date.
UNDATED = "undated"

# RFC 4180, with whitespace preserved and microsecond-precision timestamps.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_daily_csv(events: DataFrame, folder: str, feed: Feed) -> None:
    """Export events partitioned by day, overwriting only the partitions present in ``events``.

    Input splits are kept small because rebalancing cannot subdivide one task's rows for a day.
    """
    partition_key = F.when(F.isnotnull(parse_day()), date_key("event_date")).otherwise(
        UNDATED
    )
    export_df = events.select(*feed.columns, partition_key.alias("date_key"))
    with small_splits(events.sparkSession), partitioned_writer(
        export_df, "date_key"
    ) as writer:
        writer.options(**_CSV_OPTIONS, emptyValue="", partitionOverwriteMode="dynamic")
        writer.mode("overwrite").csv(f"{folder}/{feed.name}")


def read_daily_csv(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read an export's dated rows with their ``date_key``. Empty strings are read as null."""
    schema = StructType([*feed.schema, *build_schema(date_key=STRING)])
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST")
        .csv(f"{folder}/{feed.name}")
        .where(F.col("date_key") != UNDATED)
    )
