"""Small helpers for building column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.expr(f"sum({name}) AS {name}") for name in names]


def total(value: ColumnOrName) -> Column:
    """Sum a monetary column, ignoring nulls and returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select columns by name and cast them to ``schema``. Invalid values raise in ANSI mode."""
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. Wrapping the columns in a generator blocks this predicate pushdown.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))
