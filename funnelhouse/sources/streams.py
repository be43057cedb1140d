"""Read input tables as Structured Streaming file sources."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from funnelhouse.sources.inputs import INPUT_SCHEMAS, read_table, table_path
from funnelhouse.sources.paths import SharedPath

FILES_PER_CORE = 8


def stream_folder(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``source_dir``. The default batch size scales with the cluster."""
    max_files = (
        files_per_batch or FILES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    # With the default maxFileAge, Spark may skip a file that is a week older than the newest.
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=max_files, maxFileAge="36500d"
    )
    return reader.parquet(str(source_dir))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table directly from its source files."""
    path = table_path(data_dir, name)
    if not SharedPath(spark, path).is_folder():
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    return stream_folder(spark, path, INPUT_SCHEMAS[name], files_per_batch)


def stream_in_batches(
    spark: SparkSession, data_dir: str, name: str, min_batches: int, staging_dir: str
) -> DataFrame:
    """Stream an input table in at least ``min_batches`` micro-batches, if it has that many rows.

    A table with too few files is split into smaller ones under ``staging_dir``. The staging stream
    has its own checkpoint, so later calls copy only new data and return the same source.
    """
    source_df = read_table(spark, data_dir, name)
    staging_path = SharedPath(spark, f"{staging_dir}/relay/{name}")
    num_files = len(source_df.inputFiles())
    if num_files >= min_batches and not staging_path.exists():
        max_files = FILES_PER_CORE * spark.sparkContext.defaultParallelism
        return stream_table(
            spark, data_dir, name, min(num_files // min_batches, max_files)
        )
    writer = stream_table(spark, data_dir, name).writeStream.trigger(availableNow=True)
    writer.start(
        f"{staging_path}/files",
        "parquet",
        checkpointLocation=f"{staging_path}/checkpoint",
        maxRecordsPerFile=math.ceil(source_df.count() / min_batches),
    ).awaitTermination()
    return stream_folder(
        spark, f"{staging_path}/files", source_df.schema, files_per_batch=1
    )
