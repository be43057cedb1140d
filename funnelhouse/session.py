"""SparkSession setup, the cluster's shared work directory and helpers for running Spark actions."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.sources.paths import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 64 * 2**20
# A Parquet split of this size decompresses to a few hundred MB, which a task can sort in memory.
SMALL_SPLIT_BYTES = 16 * 2**20
LIBRARY_ARCHIVE = "funnelhouse-tasks.zip"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are small, so many groups fit in memory before the sort-based fallback is needed.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site costs several JVM round trips per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the library defaults. Master and sizing come from ``spark-submit``."""
    options = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("funnelhouse").config(map=options).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local-mode session sized for a single machine."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": str(cores),
            # Listing local directories on the driver is faster than launching a listing job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
            **(settings or {}),
        }
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory, which all executors can access and survives executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that the whole cluster shares."
        )
    temp_dir = (
        SharedPath(spark, tempfile.gettempdir()) / f"funnelhouse-{uuid.uuid4().hex}"
    )
    temp_dir.make_temporary_folder()
    sc.setCheckpointDir(str(temp_dir))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a subdirectory of the shared directory that lasts until the application ends."""
    scratch_dir = (
        SharedPath(spark, get_shared_dir(spark)) / f"{label}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_temporary_folder()
    return str(scratch_dir)


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, once per application.

    If the package was imported from an archive, ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if not package_dir.is_dir() or any(
        name.endswith(LIBRARY_ARCHIVE) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    archive_path = (
        SharedPath(spark, create_scratch_dir(spark, "code")) / LIBRARY_ARCHIVE
    )
    archive_path.write_bytes(buffer.getvalue())
    sc.addPyFile(archive_path.uri())


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame, **options: str) -> DataFrame:
    """Like :func:`materialize`, but backed by Parquet, for iterative self-joins.

    A checkpoint keeps its plan's size estimate. Each self-join squares that estimate, until
    planning alone takes hours. Writing a table resets the estimate to the actual size.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'step')}/rows"
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_compressed(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize_as_table`, but tuned for compact snapshots of an entire input.

    Parquet v2 delta-encodes increasing ids and stores common string prefixes only once.
    """
    parquet_options = {
        "parquet.writer.version": "v2",
        "parquet.block.size": str(SMALL_SPLIT_BYTES),
    }
    return materialize_as_table(rows, compression="zstd", **parquet_options)


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure ``rows`` and return whether they are small enough to broadcast."""
    size_bytes = rows.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return size_bytes <= MAX_BROADCAST_BYTES


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for joins, adding a broadcast hint if they are small enough."""
    lookup_df = materialize(rows)
    return F.broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from the source."""
    # Let AQE coalesce partitions; otherwise even a tiny cached result keeps all shuffle partitions.
    coalesce_setting = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with temporary_setting(rows.sparkSession, coalesce_setting, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits across all cores before expensive per-row work.

    A large table already has enough splits and is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting within a ``with`` block and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    if previous_value == value:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Limit file splits to :data:`SMALL_SPLIT_BYTES` within a ``with`` block."""
    with temporary_setting(
        spark, "spark.sql.files.maxPartitionBytes", str(SMALL_SPLIT_BYTES)
    ):
        yield


def run_concurrently(spark: SparkSession, *actions: Callable, width: int = 8) -> list:
    """Run independent Spark actions on up to ``width`` threads and return their results."""
    with ThreadPoolExecutor(width) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
