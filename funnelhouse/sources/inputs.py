"""Readers for input tables stored as ``<name>.parquet`` files or directories under ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from funnelhouse import schemas
from funnelhouse.session import ensure_min_partitions
from funnelhouse.sources.landing import LandingData

INPUT_SCHEMAS = {
    "ad_events": schemas.ADS.schema,
    "payment_events": schemas.PAYMENTS.schema,
    "report_days": schemas.REPORT_DAYS,
    "load_runs": schemas.LOAD_RUNS,
    "landing_files": schemas.LANDING_FILES,
    "landing_lines": schemas.LANDING_LINES,
    "insight_responses": schemas.INSIGHT_RESPONSES,
    "ask_log": schemas.ASK_LOG,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its explicit schema to avoid a schema inference job."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_events")


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_events")


def read_events(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the ad events and the payment events."""
    return read_ads(spark, data_dir), read_payments(spark, data_dir)


def read_landing(spark: SparkSession, data_dir: str) -> LandingData:
    """Read delivered CSV data from the ``landing_files`` and ``landing_lines`` tables."""
    return LandingData(
        files=read_table(spark, data_dir, "landing_files"),
        lines=ensure_min_partitions(read_table(spark, data_dir, "landing_lines")),
    )
