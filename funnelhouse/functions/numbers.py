"""Helpers for parsing numbers, formatting them and computing ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelhouse.functions.columns import ColumnOrName, as_column

MISSING = "N/A"

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_number(text: ColumnOrName) -> Column:
    """Parse a number; null if invalid. A plain cast would accept ``NaN``, ``1d`` and padding."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), as_column(value))


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, returning 0 for a zero denominator or null input. The result is not capped at 1."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def pct_change(value: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Format the percent change from ``baseline``, such as ``-84.31%``; ``N/A`` if undefined.

    Rounding to eight places first removes floating-point summation error, so that exact ties
    always round half to even.
    """
    change = F.try_divide(as_column(value) - as_column(baseline), baseline) * 100
    text = F.format_string("%.2f%%", F.bround(F.round(change, 8), 2))
    return F.when(F.isnotnull(finite_or_null(change)), text).otherwise(MISSING)


def format_fixed_point(value: ColumnOrName, decimals: int) -> Column:
    """Format a number with fixed decimal places and no thousands separator; ``N/A`` for null."""
    text = F.call_function(
        "format_number", as_column(value), F.lit("0." + "0" * decimals)
    )
    return F.coalesce(text, F.lit(MISSING))


def format_significant_digits(value: ColumnOrName) -> Column:
    """Format a double in plain notation to eight significant digits; ``N/A`` for null.

    Rounding to twelve digits first makes the output independent of summation order.
    """
    pre_rounded = F.format_string("%.11e", value).try_cast("double")
    rounded = F.format_string("%.7e", pre_rounded).try_cast("double")
    text = F.call_function("format_number", rounded, F.lit("0." + "#" * 30))
    return F.coalesce(text, F.lit(MISSING))
