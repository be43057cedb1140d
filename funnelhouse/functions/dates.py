"""Date and ``TIMESTAMP_NTZ`` helpers, all independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelhouse.functions.columns import ColumnOrName, as_column

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"

MICROS_PER_SECOND = 1_000_000


def parse_day(text: ColumnOrName = "event_date") -> Column:
    """Parse a YYYY-MM-DD date; null if invalid. A plain cast would accept ``2026-1-9``."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_time(text: ColumnOrName) -> Column:
    """Parse YYYY-MM-DD HH:MM:SS, allowing a T separator and fractional seconds; null if invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )


def format_iso_date(day: ColumnOrName) -> Column:
    """Format a date as YYYY-MM-DD."""
    return as_column(day).cast("string")


def date_key(day: ColumnOrName) -> Column:
    """Format a date as YYYYMMDD, for file names and order IDs."""
    return F.replace(format_iso_date(day), F.lit("-"))


def days_before(day: ColumnOrName, days: int) -> Column:
    """Subtract ``days`` calendar days from a date and format the result as YYYY-MM-DD."""
    return format_iso_date(F.date_sub(day, days))


def partition_date(timestamp: ColumnOrName) -> Column:
    """Return a timestamp's partition date, clamping sentinel years such as 1 or 9999."""
    day = as_column(timestamp).cast("date")
    return F.least(
        F.greatest(day, F.expr("DATE '1900-01-01'")), F.expr("DATE '2200-01-01'")
    )


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday of a date's week."""
    return F.trunc(day, "week")


def iso_week(day: ColumnOrName) -> Column:
    """Return the ISO week-year and week of a date, such as ``2026-W01`` for 2025-12-29."""
    return F.format_string(
        "%04d-W%02d", F.extract(F.lit("YEAROFWEEK"), day), F.weekofyear(day)
    )


def utc_now() -> Column:
    """Return the query timestamp in UTC, avoiding the daylight saving ambiguity of local time."""
    return from_epoch_micros(F.unix_micros(F.current_timestamp()))


def timestamp_from_midnight(day: ColumnOrName, seconds: Column) -> Column:
    """Return the timestamp ``seconds`` after midnight on ``day``."""
    return as_column(day).cast("timestamp_ntz") + seconds * F.expr("INTERVAL 1 SECOND")


def epoch_micros(timestamp: ColumnOrName = "event_ts") -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to epoch microseconds, for exact arithmetic and range frames."""
    elapsed = as_column(timestamp) - F.expr("TIMESTAMP_NTZ '1970-01-01'")
    return F.call_function("div", elapsed, F.expr("INTERVAL 1 MICROSECOND"))


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a ``TIMESTAMP_NTZ``; the inverse of :func:`epoch_micros`."""
    elapsed = as_column(micros) * F.expr("INTERVAL 1 MICROSECOND")
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + elapsed


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, for use with :func:`epoch_micros`."""
    return duration // timedelta(microseconds=1)
