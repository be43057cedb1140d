"""Read delivered CSV files into a table of files and a table of their lines."""

from collections.abc import Iterable
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.functions.csv_text import ends_inside_quotes, is_complete_record
from funnelhouse.operators import timeline
from funnelhouse.schemas import BOOLEAN, LOAD_RUNS, LONG, STRING, build_schema
from funnelhouse.session import (
    materialize_lookup,
    fits_broadcast,
    materialize,
    materialize_compressed,
)
from funnelhouse.sources.paths import SharedPath

_SNAPSHOT_SCHEMA = build_schema(
    path=STRING,
    file_id=LONG,
    split_start=LONG,
    line_id=LONG,
    line_text=STRING,
    opens=BOOLEAN,
)
_STRIP_TRAILING_CR_SQL = "if(endswith(line_text, chr(13)), left(line_text, length(line_text) - 1), line_text)"
_SPLIT_KEYS = ["file_id", "split_start"]
_LINES_PER_MASK = 64


@dataclass(frozen=True)
class LandingData:
    """``files`` (file_id, run_id, file_name, header_line); ``lines`` (line_id, file_id, line_text).

    Files that share a name within a run are parts of one delivery, each with its own header.
    ``by_file`` indicates that the lines are clustered by file rather than interleaved.
    """

    files: DataFrame
    lines: DataFrame
    by_file: bool = False


def read_landing_folder(
    spark: SparkSession, folder: str, days: Iterable[date] | None = None
) -> LandingData:
    """Read the CSV files under ``folder``, optionally restricted to ``days``.

    Supports both ``ad_events_20260219.csv`` and exported ``ad_events/date_key=20260219/part-*.csv``
    files. A file's run id is its date as an integer, as in :func:`build_load_requests`, and its
    file id is a hash of its path. Large files are read in parallel splits.

    The lines are snapshotted to the shared directory, so the loaded data matches the validated
    data even if a file is redelivered in between. Quoted values may contain newlines, and only
    those multiline records are shuffled.
    """
    date_glob = (
        "[0-9]*"
        if days is None
        else "{" + ",".join(str(_run_id(day)) for day in days) + "}"
    )
    paths = _delivery_paths(spark, folder, date_glob)
    if paths:
        raw_lines = spark.read.text(
            paths, lineSep="\n", recursiveFileLookup=True
        ).selectExpr(
            "_metadata.file_path AS path",
            "xxhash64(_metadata.file_path) AS file_id",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS line_id",
            "value AS line_text",
        )
        has_open_quote = ends_inside_quotes(F.col("line_text"))
        snapshot = materialize_compressed(raw_lines.withColumn("opens", has_open_quote))
    else:
        snapshot = spark.createDataFrame([], _SNAPSHOT_SCHEMA)
    splits = _compute_split_metadata(snapshot)
    headers, lines = (
        records.withColumn("line_text", F.expr(_STRIP_TRAILING_CR_SQL))
        for records in _assemble_csv_records(
            _with_line_numbers(snapshot, splits), splits
        )
    )

    flat_path = F.regexp_replace("path", r"/date_key=([0-9]{8})/[^/]*\z", "_$1.csv")
    files = materialize_lookup(
        headers.where("split_start = 0").select(
            "file_id",
            F.regexp_extract(flat_path, r"([0-9]{8})\.csv\z", 1)
            .try_cast(LONG)
            .alias("run_id"),
            F.substring_index(flat_path, "/", -1).alias("file_name"),
            F.col("line_text").alias("header_line"),
        )
    )
    return LandingData(
        files, lines.select("line_id", "file_id", "line_text"), by_file=True
    )


def list_delivery_dates(spark: SparkSession, folder: str) -> set[date]:
    """Return the valid dates parsed from the delivery paths under ``folder``."""
    days = set()
    for path in _delivery_paths(spark, folder, "[0-9]" * 8):
        with suppress(ValueError):
            days.add(date.fromisoformat(path.removesuffix(".csv")[-8:]))
    return days


def _delivery_paths(spark: SparkSession, folder: str, date_glob: str) -> list[str]:
    root = SharedPath(spark, folder)
    return root.glob(f"*_{date_glob}.csv") + root.glob(f"*/date_key={date_glob}")


def build_load_requests(
    spark: SparkSession, days: Iterable[date], with_insight: bool = False
) -> DataFrame:
    """Build one load request per day, for use with :func:`read_landing_folder`."""
    now = datetime.now(UTC).replace(tzinfo=None)
    runs = [(_run_id(day), day, now, with_insight) for day in sorted(set(days))]
    return spark.createDataFrame(runs, LOAD_RUNS)


def _run_id(day: date) -> int:
    return int(day.strftime("%Y%m%d"))


def _compute_split_metadata(lines: DataFrame) -> DataFrame:
    """Compute each split's offset from line ids to line numbers (``shift``).

    ``file_opens`` is true if any line in the split's file ends inside a quoted field.
    """
    running_window = "PARTITION BY file_id ORDER BY split_start"
    file_window = (
        f"{running_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return materialize_lookup(
        lines.groupBy(_SPLIT_KEYS)
        .agg(
            F.expr("count(*) AS size"),
            F.expr("min(line_id) AS first_id"),
            F.expr("any(opens) AS opens"),
        )
        .selectExpr(
            *_SPLIT_KEYS,
            f"sum(size) OVER ({running_window}) - size - first_id AS shift",
            f"any(opens) OVER ({file_window}) AS file_opens",
        )
    )


def _with_line_numbers(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Add each line's zero-based ``number`` in its file. Ids are contiguous within a split."""
    return lines.join(splits, _SPLIT_KEYS).selectExpr(
        *lines.columns, "file_opens", "line_id + shift AS number"
    )


def _assemble_csv_records(
    lines: DataFrame, splits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Reassemble multiline CSV records and return the header records and the data records.

    A quote only opens a quoted field at the start of that field. Lines are merged only if a later
    line validly closes the record, so lines after a stray quote are validated individually.
    """
    if splits.where("file_opens").isEmpty():
        return lines.where("number = 0"), lines.where("number > 0")
    multiline_members = materialize(
        _with_record_starts(
            lines.where(F.col("file_opens") & F.col("line_text").contains('"'))
        )
        .where("inside AND closes")
        .selectExpr("file_id", "start", "explode(sequence(start, at)) AS number")
    )
    flagged_lines = _with_membership(lines, multiline_members)
    # Include each file's first line to avoid a separate scan for the headers.
    merged_records = materialize(
        flagged_lines.where("member OR number = 0")
        .join(multiline_members, ["file_id", "number"], "left")
        .groupBy("path", "file_id", F.coalesce("start", "number").alias("start"))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(split_start, line_id, line_text))) AS pieces"
            )
        )
        .selectExpr(
            "path",
            "file_id",
            "start AS number",
            "pieces[0].split_start AS split_start",
            "pieces[0].line_id AS line_id",
            "array_join(pieces.line_text, chr(10)) AS line_text",
        )
        .hint("rebalance", "file_id")
    )
    single_line_records = flagged_lines.where("NOT member").select(
        merged_records.columns
    )
    return merged_records.where("number = 0"), merged_records.union(
        single_line_records
    ).where("number > 0")


def _with_membership(lines: DataFrame, multiline_members: DataFrame) -> DataFrame:
    """Add a ``member`` flag for lines that belong to a multiline record.

    Membership is packed into bitmasks so that millions of flags still fit in a broadcast.
    """
    block = F.expr(f"number div {_LINES_PER_MASK}")
    bit_sql = f"shiftleft(1L, int(number % {_LINES_PER_MASK}))"
    masks = materialize(
        multiline_members.groupBy("file_id", block.alias("block")).agg(
            F.expr(f"bit_or({bit_sql}) AS mask")
        )
    )

    def flag_members(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return (
            df.withColumn("block", block)
            .join(lookup_df, ["file_id", "block"], "left")
            .selectExpr(
                *lines.columns, f"(coalesce(mask, 0) & {bit_sql}) <> 0 AS member"
            )
        )

    if fits_broadcast(masks):
        return flag_members(lines, F.broadcast(masks))
    # This join shuffles the lines, so skip it for files that cannot contain multiline records.
    skipped_lines = lines.where("NOT file_opens").withColumn("member", F.lit(False))
    return flag_members(lines.where("file_opens"), masks).union(skipped_lines)


def _with_record_starts(lines: DataFrame) -> DataFrame:
    """For each line number ``at``, add its record's ``start`` and if it begins ``inside`` quotes.

    Each line either resets the quote state to a known value, preserves it or toggles it. The
    current state is therefore the last reset value combined with the parity of the toggles since,
    which all splits of a file can compute in parallel. Lines without quotes preserve the state, so
    ``lines`` may omit them. The line text is dropped before the first shuffle.
    """

    def add_running_aggs(
        df: DataFrame, before: bool = False, **aggregates: timeline.MergeableAggregate
    ) -> DataFrame:
        # Materialize since the input is read twice: within splits and for the carry between them.
        return timeline.running(materialize(df), ["file_id"], aggregates, before=before)

    # Parse the line as if it began inside quotes. If that is malformed, it starts a new record.
    continuation = F.concat(F.lit('"'), F.expr(_STRIP_TRAILING_CR_SQL))
    lines = lines.withColumns(
        {
            "closes": is_complete_record(continuation),
            "continues": ends_inside_quotes(continuation),
        }
    ).selectExpr(
        "file_id",
        f"split_start AS {timeline.SLICE_COLUMN}",
        "number AS at",
        "opens",
        "closes",
        "continues",
        "opens = (continues OR opens AND NOT closes) AS fixes",
    )
    lines = add_running_aggs(
        lines, flips=timeline.running_sum(F.expr("int(opens AND closes)"))
    )
    reset_state = F.expr("if(fixes, struct(at, flips + int(opens) AS state), NULL)")
    lines = add_running_aggs(
        lines, before=True, fixed=timeline.running_max(reset_state)
    )
    starts_in_quotes = F.expr(
        "(flips - int(opens AND closes) + coalesce(fixed.state, 0)) % 2 = 1"
    )
    record_start = F.expr("if(inside AND (continues OR closes), NULL, at)")
    return add_running_aggs(
        lines.withColumn("inside", starts_in_quotes),
        start=timeline.running_max(record_start),
    )
