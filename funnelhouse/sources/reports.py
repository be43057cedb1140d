"""Write Markdown reports as individually named files."""

from pyarrow import ArrowException
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from funnelhouse.functions.columns import ColumnOrName
from funnelhouse.sources.paths import SharedPath


def write_reports(
    reports: DataFrame,
    output_dir: str,
    name_column: ColumnOrName,
    text_column: ColumnOrName,
) -> None:
    """Write each row's text as a UTF-8 file in ``output_dir``, overwriting any of the same name.

    Spark's writers generate their own file names, so the executors write through Arrow file systems
    instead. Task retries are idempotent. If Arrow does not support the file system, the reports
    (one per date) are fetched to the driver and written through Hadoop.
    """
    output_path = SharedPath(reports.sparkSession, output_dir)
    output_path.make_folder()
    uri = output_path.uri().replace("s3a://", "s3://", 1)
    files_df = reports.select(name_column, text_column)

    def write_partition(rows) -> None:
        fs, path = FileSystem.from_uri(uri)
        for file_name, content in rows:
            with fs.open_output_stream(f"{path}/{file_name}") as stream:
                stream.write(content.encode())

    if _arrow_supports(uri):
        files_df.foreachPartition(write_partition)
    else:
        for file_name, content in files_df.toLocalIterator():
            (output_path / file_name).write_text(content)


def _arrow_supports(uri: str) -> bool:
    try:
        FileSystem.from_uri(uri)
    except (ArrowException, OSError):
        return False
    return True
