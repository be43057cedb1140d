"""Run Arrow functions on bounded slices of a DataFrame so task memory does not grow with input."""

import gc
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelhouse.session import distribute_package

SLICE_BYTES = 3 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_worker_cache: dict[tuple, object] = {}
_task_cache_keys: set[tuple] = set()


def get_or_build_cached[T](factory: Callable[..., T], *args: Hashable) -> T:
    """Build a large object once per Python worker and cache it until a task does not use it."""
    key = (factory, *args)
    _task_cache_keys.add(key)
    if key not in _worker_cache:
        _worker_cache[key] = factory(*args)
    return _worker_cache[key]


def _release_worker_memory() -> None:
    """Free unused cache entries and Arrow memory, since workers are reused by later stages."""
    if unused_keys := _worker_cache.keys() - _task_cache_keys:
        for key in unused_keys:
            del _worker_cache[key]
        gc.collect()
    _task_cache_keys.clear()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Distribute the package and set the Arrow batch size to ``SLICE_BYTES`` if it is unset."""
    distribute_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(SLICE_BYTES))


def named(name: str) -> Column:
    """Return the column with this exact name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(named(name).cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name conflicts with intermediate columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges of about ``target_size`` each, without splitting items."""
    slice_ids = (np.cumsum(sizes) - sizes) // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    )


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``SLICE_BYTES`` of ``text``."""
    for batch in batches:
        for start, stop in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch.slice(start, stop - start)


def map_partitions(
    df: DataFrame, func: Callable, schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with this package distributed, freeing worker memory after each task."""

    def run_task(batches):
        yield from func(batches)
        _release_worker_memory()

    _configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(run_task, schema)


def annotate(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    schema_ddl: str,
    text_col: Column | None = None,
) -> DataFrame:
    """Add the columns declared in ``schema_ddl`` by applying ``func`` to slices of the texts.

    By default, ``func`` receives the ``text`` column with nulls replaced by empty strings. Pass a
    non-null expression as ``text_col`` to use a different input.
    """
    _configure_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    output_names = schema.names

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            slices = slice_text_batches([pa.record_batch({"text": texts})])
            yield pa.concat_arrays(
                [
                    pa.StructArray.from_arrays(func(batch["text"]), output_names)
                    for batch in slices
                ]
            )
        _release_worker_memory()

    # Mark as nondeterministic, or predicate pushdown on an added column would run the UDF twice.
    annotate_udf = F.arrow_udf(annotate_batches, schema).asNondeterministic()
    base_cols = [named(name) for name in df.columns if name.lower() not in output_names]
    struct_name = output_names[0]
    texts = text_or_empty() if text_col is None else text_col
    return df.select(*base_cols, annotate_udf(texts).alias(struct_name)).select(
        *base_cols, f"{struct_name}.*"
    )
