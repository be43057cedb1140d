"""Strict parsing of CSV records.

``from_csv`` silently repairs invalid quoting and pads or truncates records to fit its schema, so
it cannot detect malformed lines. These expressions can.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelhouse.functions.columns import ColumnOrName, as_column
from funnelhouse.functions.text import find_all

# One RFC 4180 field. Possessive quantifiers avoid a regex stack overflow on long fields.
_OPEN_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_FIELD}"|[^,"]*+)'


def is_complete_record(text: Column) -> Column:
    """Check whether ``text`` is a complete record with valid quoting."""
    return text.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def ends_inside_quotes(text: Column) -> Column:
    """Check whether ``text`` is an otherwise valid record ending in an unclosed quoted field."""
    return text.contains('"') & text.rlike(rf"\A(?:{_FIELD},)*+{_OPEN_FIELD}\z")


def split_record(record: ColumnOrName) -> Column:
    """Split a CSV record into unquoted fields, or return null if its quoting is invalid."""
    record = as_column(record)
    raw_fields = find_all(F.concat(record, F.lit(",")), f"({_FIELD}),", 1)
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        is_complete_record(record), F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    content = F.substring(field, 2, F.length(field) - 2)
    unescaped = F.replace(content, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)
