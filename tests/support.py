"""Test helpers for building small tables and comparing results."""

import math
import re
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from funnelhouse.plans.plain_sql import build_plain_sql
from funnelhouse.schemas import ADS, PAYMENTS
from funnelhouse.sources.inputs import INPUT_SCHEMAS

NOON = datetime(2026, 2, 16, 12)

# Hot-key row threshold, low enough to trigger skew handling on small tables.
SMALL_ROW_COUNT = 8

_SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def noon_plus(**offset) -> datetime:
    return NOON + timedelta(**offset)


def make_ad_event(event_type="impression", event_ts=NOON, **overrides) -> dict:
    """Build an ad event, deriving ``event_date`` from ``event_ts`` unless overridden."""
    return {
        "event_date": str((event_ts or NOON).date()),
        "event_ts": event_ts,
        "event_type": event_type,
        "campaign_id": "C001",
        "ad_id": "A0001",
        "user_id": "1",
        "device_os": "iOS",
        "country": "KR",
        "cost": 0.0,
        "revenue": 0.0,
    } | overrides


def make_payment_event(status="success", event_ts=NOON, **overrides) -> dict:
    """Build a payment event, deriving ``event_date`` from ``event_ts`` unless overridden."""
    return {
        "event_date": str((event_ts or NOON).date()),
        "event_ts": event_ts,
        "order_id": "O1",
        "user_id": "1",
        "campaign_id": "C001",
        "amount": 10.0,
        "currency": "KRW",
        "status": status,
        "fail_reason": None,
    } | overrides


def create_arrow_table(rows, schema) -> pyarrow.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pyarrow.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, rows, schema):
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_ads_df(spark, rows):
    return create_df(spark, rows, ADS.schema)


def create_payments_df(spark, rows):
    return create_df(spark, rows, PAYMENTS.schema)


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        arrow_table = create_arrow_table(tables.get(name, []), schema)
        pyarrow.parquet.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


@contextmanager
def stopping_before_write(table: str) -> Iterator[None]:
    """Raise ``SimulatedCrash`` before any Parquet write to a path ending in ``table``."""
    original_write = DataFrameWriter.parquet

    def write_or_crash(writer, path, *args, **kwargs):
        if path.endswith(table):
            raise SimulatedCrash(path)
        original_write(writer, path, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", write_or_crash):
        yield


def get_formatted_plan(df) -> str:
    """Return the output of ``df.explain("formatted")`` as a string."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


@contextmanager
def executed_plans() -> Iterator[list[str]]:
    """Capture the physical plan of each write, checkpoint, collect or count in the context."""
    plans = []

    def with_plan_capture(action):
        def capture_and_run(target, *args, **kwargs):
            df = target._df if isinstance(target, DataFrameWriter) else target
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(target, *args, **kwargs)

        return capture_and_run

    actions = {
        DataFrameWriter: ["parquet", "csv"],
        DataFrame: ["checkpoint", "collect", "count"],
    }
    with ExitStack() as patches:
        for cls, method_names in actions.items():
            for name in method_names:
                patches.enter_context(
                    mock.patch.object(cls, name, with_plan_capture(getattr(cls, name)))
                )
        yield plans


def count_parquet_scans(plans: list[str], *columns: str) -> int:
    """Count the Parquet scans that read all of ``columns``."""
    scans = re.findall(r"FileScan parquet \[[^\]]*", "\n".join(plans))
    return sum(all(f"{column}#" in scan for column in columns) for scan in scans)


def collect_sorted_rows(result) -> list[tuple]:
    """Return the rows of a DataFrame or list, sorted in a way that tolerates rounding error."""
    rows = result if isinstance(result, list) else result.collect()
    rows = [tuple(row.values() if isinstance(row, dict) else row) for row in rows]
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual_df, query_name: str, data_dir) -> None:
    """Assert that column names, types and rows match the query's plain SQL run in DuckDB."""
    expected = connect_duckdb(data_dir).sql(build_plain_sql(query_name))
    spark_types = [
        _SQL_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, spark_types))
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} != {expected_dtypes}"
    assert_same_rows(actual_df, expected.fetchall())


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.5f}" for value in row if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
