"""Top-N and median operators that avoid collecting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.functions.columns import ColumnOrName
from funnelhouse.operators.timeline import SLICE_COLUMN, running, running_sum


def get_top_n(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows, overall or ``per`` group, with a 1-based rank in ``place``.

    In both cases, each task shuffles only its local top rows.
    """
    if not per:
        df = df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    other_cols = [name for name in df.columns if name not in per]
    return df.select(*per, row_number.alias("place"), *other_cols).where(
        f"place <= {n}"
    )


def exact_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``median`` per key from the ``count`` of each distinct non-negative value.

    Spark's ``median`` holds all distinct values of a group in one task's memory. This ranks them
    in narrow log-scale buckets instead.
    """
    bucketed = histogram.where(F.isnotnull(value_col)).selectExpr(
        *keys,
        "count",
        f"{value_col} AS at",
        f"floor(64 * log1p({value_col})) AS {SLICE_COLUMN}",
    )
    group_sizes = bucketed.groupBy(*keys).agg(F.expr("sum(count) AS size"))
    return (
        running(bucketed, keys, {"rank": running_sum("count")})
        .join(group_sizes, list(keys))
        .where("size BETWEEN 2 * (rank - count) AND 2 * rank")
        .groupBy(*keys)
        .agg(F.expr("avg(at) AS median"))
    )
