"""Skew-resistant running aggregates per user, order or other key.

A window partitioned by user puts all of a bot's events into one task. Instead,
:func:`slice_hot_keys` splits hot keys into time slices, and :func:`running` aggregates within
each slice and then merges in the partial aggregates of earlier slices. The results are exact.

The ``at`` column holds the event time in microseconds. Callers merge rows with the same key and
timestamp between the two steps, so that large numbers of duplicates collapse before the shuffle.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.functions.columns import ColumnOrName
from funnelhouse.functions.dates import duration_to_micros
from funnelhouse.session import materialize, materialize_as_table

SLICE_COLUMN = "time_slice"

HOT_KEY_ROWS = 10_000
MAX_HOT_SPOTS = 100_000
PERIOD = timedelta(hours=1)
SLICES_PER_HOT_PERIOD = 256

_HOT_KEY_DETECTION_ROWS = 200
_HAS_HOT_KEYS = "has_hot_keys"


def slice_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add :data:`SLICE_COLUMN`, which increases with ``at`` for hot keys and is null otherwise.

    A hot key gets one slice per period. A period that is itself hot is split further, into slices
    of at most 15 seconds.
    """
    hashed = rows.selectExpr(
        "*", f"at - pmod(at, {duration_to_micros(PERIOD)}) AS period"
    ).withColumns(
        {"key_hash": F.xxhash64(*keys), "period_hash": F.xxhash64(*keys, "period")}
    )
    hot_spots = F.broadcast(materialize(_find_hot_spots(hashed)))
    if hot_spots.isEmpty():
        return rows.withColumn(SLICE_COLUMN, F.lit(None).cast("long"))
    # Unlike CASE, arithmetic propagates nulls, so Catalyst infers that only hot keys have a slice.
    slice_expr = "period + coalesce((at - period) div slice_width, 0) + 0 * key_width"
    return (
        hashed.join(hot_spots.toDF("key_hash", "key_width"), "key_hash", "left")
        .join(hot_spots.toDF("period_hash", "slice_width"), "period_hash", "left")
        .selectExpr(*rows.columns, f"{slice_expr} AS {SLICE_COLUMN}")
        .withMetadata(SLICE_COLUMN, {_HAS_HOT_KEYS: True})
    )


def _find_hot_spots(hashed: DataFrame) -> DataFrame:
    """Return the hash and slice width of each hot key and hot (key, period) pair.

    Slicing only affects partitioning and never drops rows, so row counts are estimated from a
    hash-based sample of timestamps. The result holds two longs for each of at most
    ``MAX_HOT_SPOTS`` rows, which bounds the broadcast size. Anything beyond that limit has too
    small a share of the rows to cause a straggler task.
    """
    sampling_factor = math.ceil(HOT_KEY_ROWS / _HOT_KEY_DETECTION_ROWS)
    return (
        hashed.where(
            f"abs(double(xxhash64(key_hash, at))) <= {2**63 / sampling_factor}"
        )
        .selectExpr("explode(array(key_hash, period_hash)) AS hash", "at")
        .groupBy("hash")
        .agg(
            F.expr(f"count(*) * {sampling_factor} AS size"),
            F.expr("max(at) - min(at) + 1 AS span"),
        )
        .where(f"size > {HOT_KEY_ROWS}")
        .orderBy(F.desc("size"), "hash")
        .limit(MAX_HOT_SPOTS)
        .selectExpr("hash", f"ceil(span / {SLICES_PER_HOT_PERIOD})")
    )


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results over two ranges of rows can be merged."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(
        value, F.sum, lambda acc, x: F.zeroifnull(acc) + F.zeroifnull(x)
    )


def running_max(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(value, F.max, F.greatest)


def running_min(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(value, F.min, F.least)


def running(
    rows: DataFrame,
    keys: Sequence[str],
    folds: dict[str, MergeableAggregate],
    ties: Sequence[str] = (),
    before: bool = False,
) -> DataFrame:
    """Add a running aggregate per key for each entry in ``folds``, ordered by ``at`` and ``ties``.

    The window frame includes rows tied with the current row. With ``before``, it includes only
    preceding rows, and the ordering must be unique. ``rows`` must come from :func:`slice_hot_keys`.
    """
    if rows.schema[SLICE_COLUMN].metadata.get(_HAS_HOT_KEYS):
        # The window and the partial aggregates both read the input, so avoid computing it twice.
        rows = materialize_as_table(rows)
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy("at", *ties)
    if before:
        slice_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_slices_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_aggs = []
    prefix_aggs = []
    within_slice_aggs = []
    merged_aggs = []
    for name, agg in folds.items():
        agg_expr = agg.aggregate(agg.value)
        partial_aggs.append(agg_expr.alias(name))
        prefix_aggs.append(
            agg.aggregate(name).over(preceding_slices_window).alias(f"carried_{name}")
        )
        within_slice_aggs.append(agg_expr.over(slice_window).alias(name))
        merged_aggs.append(
            agg.combine(F.col(f"carried_{name}"), F.col(name)).alias(name)
        )
    slice_prefixes = (
        rows.where(F.isnotnull(SLICE_COLUMN))
        .groupBy(*keys, SLICE_COLUMN)
        .agg(*partial_aggs)
        .select(*keys, SLICE_COLUMN, *prefix_aggs)
    )
    # Join after the window to reuse its shuffle and sort.
    joined = rows.select("*", *within_slice_aggs).join(
        slice_prefixes, [*keys, SLICE_COLUMN], "left"
    )
    return joined.select(*rows.columns, *merged_aggs)
