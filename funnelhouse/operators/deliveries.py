"""Parse delivered CSV lines into typed events and validate their load runs."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from funnelhouse.functions.columns import with_columns_evaluated_once
from funnelhouse.functions.csv_text import split_record
from funnelhouse.functions.dates import date_key, parse_time
from funnelhouse.functions.numbers import parse_number
from funnelhouse.functions.text import string_array_literal
from funnelhouse.schemas import DOUBLE, FEEDS, TIMESTAMP, Feed
from funnelhouse.session import materialize_lookup, materialize, materialize_compressed
from funnelhouse.sources.landing import LandingData

_STRICT_PARSERS = {TIMESTAMP: parse_time, DOUBLE: parse_number}
_REJECTED_LINE_COLUMNS = [
    "run_id",
    "run_date",
    "file_id",
    "file_name",
    "line_id",
    "line_text",
    "reason",
]

_RUN_VALIDATION_SQL = """CASE WHEN (has_ads AND has_payments) IS NOT TRUE THEN 'missing_file'
                   WHEN NOT headers_complete THEN 'missing_column'
                   WHEN bad_lines > 0 THEN 'bad_line'
                   WHEN stray_lines > 0 THEN 'stray_date'
                   ELSE 'ok' END"""


def read_headers(files: DataFrame) -> DataFrame:
    """Return files of known feeds with ``feed``, a lowercase ``header`` and ``header_complete``."""
    feed_name_cases, required_column_cases = [], []
    for feed in FEEDS:
        matches_feed = F.startswith("file_name", F.lit(f"{feed.name}_"))
        feed_name_cases.append(F.when(matches_feed, feed.name))
        required_column_cases.append(
            F.when(matches_feed, string_array_literal(feed.columns))
        )
    missing_count = F.array_size(
        F.array_except(F.coalesce(*required_column_cases), "header")
    )
    return (
        files.withColumns(
            {
                "feed": F.coalesce(*feed_name_cases),
                "header": split_record(F.lower("header_line")),
            }
        )
        .where("feed IS NOT NULL")
        .withColumn("header_complete", missing_count.eqNullSafe(0))
        .drop("header_line")
    )


def parse_lines(
    headers: DataFrame, lines: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Parse each non-empty line using its file's header, in a single streaming-compatible pass.

    Returns the line and file columns, the error code ``problem``, and the typed columns of
    ``feeds``, which are all null when ``problem`` is set. Column indexes are computed once per file.
    """
    fields = list(
        {field.name: field for feed in feeds for field in feed.schema}.values()
    )
    typed_fields = [field for field in fields if field.dataType in _STRICT_PARSERS]
    layouts = headers.where(
        F.col("feed").isin([feed.name for feed in feeds])
    ).selectExpr(
        "* EXCEPT (header)",
        "size(header) AS width",
        *(_column_index_sql(field, feeds) for field in fields),
    )
    lines_with_layout = lines.where("line_text <> ''").join(layouts, "file_id")
    raw_values = lines_with_layout.withColumn(
        "cells", split_record("line_text")
    ).selectExpr(
        "*", *(f"nullif(get(cells, {f.name}_at), '') AS {f.name}" for f in fields)
    )
    parsed_values = raw_values.withColumns(
        {f"{f.name}_value": _STRICT_PARSERS[f.dataType](f.name) for f in typed_fields}
    )
    file_columns = [
        name for name in headers.columns if name not in ("file_id", "header")
    ]
    value_exprs = [
        f"if(problem IS NULL, {f.name}{'_value' if f in typed_fields else ''}, NULL) AS {f.name}"
        for f in fields
    ]
    return with_columns_evaluated_once(
        parsed_values, problem=_parse_error_expr(typed_fields)
    ).selectExpr(*lines.columns, *file_columns, "problem", *value_exprs)


def _column_index_sql(field: StructField, feeds: Sequence[Feed]) -> str:
    """Build SQL for a column's zero-based header index, or null if the feed has no such column."""
    feed_names = ", ".join(
        f"'{feed.name}'" for feed in feeds if field.name in feed.columns
    )
    index_sql = f"int(array_position(header, '{field.name}')) - 1"
    return f"if(feed IN ({feed_names}), {index_sql}, NULL) AS {field.name}_at"


def _parse_error_expr(typed_fields: Sequence[StructField]) -> Column:
    parse_failed_sql = " OR ".join(
        f"({f.name} IS NOT NULL AND {f.name}_value IS NULL)" for f in typed_fields
    )
    return (
        F.when(F.expr("NOT header_complete"), "missing_column")
        .when(F.expr("cells IS NULL OR size(cells) <> width"), "bad_shape")
        .when(F.expr(parse_failed_sql), "bad_value")
    )


def read_feed(landing: LandingData, feed: Feed) -> DataFrame:
    """Return one row per non-empty line in a feed's files, with its typed event or parse error."""
    parsed = parse_lines(
        materialize_lookup(read_headers(landing.files)), landing.lines, [feed]
    )
    return parsed.select("line_id", "file_id", "problem", *feed.columns)


class RequestedLoads:
    """Load runs and the files delivered for them.

    A file counts as delivered only if its name exactly matches the one its run expects. Lines are
    parsed once into a staging table shared by validation and loading. If ``keep_events`` is false,
    that table holds only the columns needed for validation. An accepted file covers a single day,
    so events are clustered by day (``by_day``) if the input lines were clustered by file.
    """

    def __init__(self, runs: DataFrame, landing: LandingData, keep_events: bool = True):
        expected_name = F.concat(
            "feed", F.lit("_"), date_key("run_date"), F.lit(".csv")
        )
        self.runs = runs
        self.by_day = landing.by_file
        self._files = materialize_lookup(
            read_headers(landing.files)
            .join(runs.select("run_id", "run_date"), "run_id")
            .where(F.col("file_name") == expected_name)
        )
        date_mismatch_sql = "if(event_date <=> string(run_date), NULL, 'stray_date')"
        parsed = (
            parse_lines(self._files, landing.lines)
            .withColumn("reason", F.expr(f"coalesce(problem, {date_mismatch_sql})"))
            .withColumn("line_text", F.expr("if(reason IS NULL, NULL, line_text)"))
        )
        self._lines = materialize_compressed(
            parsed if keep_events else parsed.select("feed", *_REJECTED_LINE_COLUMNS)
        )

    def refused_lines(self) -> DataFrame:
        """Return the lines that fail their run, with the reason: a parse error or date mismatch."""
        return self._lines.where("reason IS NOT NULL").select(_REJECTED_LINE_COLUMNS)

    def judge(self) -> DataFrame:
        """Return each run with its line counts and validation ``verdict``. The result is cached."""
        return self._judged

    @cached_property
    def _judged(self) -> DataFrame:
        file_checks = self._files.groupBy("run_id").agg(
            F.expr("any(feed = 'ad_events') AS has_ads"),
            F.expr("any(feed = 'payment_events') AS has_payments"),
            F.expr("every(header_complete) AS headers_complete"),
        )
        line_counts = self._lines.groupBy("run_id").agg(
            F.expr("count_if(feed = 'ad_events') AS ad_lines"),
            F.expr("count_if(feed = 'payment_events') AS payment_lines"),
            F.expr("count_if(reason <> 'stray_date') AS bad_lines"),
            F.expr("count_if(reason = 'stray_date') AS stray_lines"),
        )
        return materialize(
            self.runs.join(file_checks, "run_id", "left")
            .join(line_counts, "run_id", "left")
            .selectExpr(
                *self.runs.columns,
                "if(has_ads, coalesce(ad_lines, 0), NULL) AS ad_lines",
                "if(has_payments, coalesce(payment_lines, 0), NULL) AS payment_lines",
                "coalesce(bad_lines, 0) AS bad_lines",
                "coalesce(stray_lines, 0) AS stray_lines",
                f"{_RUN_VALIDATION_SQL} AS verdict",
            )
        )

    def events(self, feed: Feed, run_ids: Collection[int]) -> DataFrame:
        """Return one feed's events from the given accepted runs, including duplicates."""
        predicate = F.col("run_id").isin(list(run_ids)) & (F.col("feed") == feed.name)
        return self._lines.where(predicate).select(feed.columns)


def get_latest_accepted_runs(validated_runs: DataFrame) -> dict[date, int]:
    """Map each date to its latest accepted run ID, since each run overwrites the entire date."""
    latest_run_id = F.expr("max(struct(requested_at, run_id)).run_id")
    return dict(
        validated_runs.where("verdict = 'ok'")
        .groupBy("run_date")
        .agg(latest_run_id)
        .collect()
    )
