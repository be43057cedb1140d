"""Format conversations as training text with a loss mask, and parse the output for validation.

The input has one row per turn: integers ``conv_id`` and ``turn``, and strings ``role`` and
``text``. Turns are ordered by number (nulls last), then by role and text. Duplicate rows are kept.
A null role or text is treated as empty, rows with a null ``conv_id`` form one conversation, and
other columns are ignored.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelhouse.llm.chat_template import START_STATE, ChatTemplate
from funnelhouse.llm.tasks import (
    SLICE_BYTES,
    map_partitions,
    text_or_empty,
    slice_text_batches,
)
from funnelhouse.session import materialize_lookup, materialize_as_table

TURNS_PER_PART = 4096
# Length of the text prefix used for range partitioning, to keep the partition bounds small.
BOUND_CHARS = 64
PART_SCHEMA = """
    conv_id long, turns_before long, n_turns long, is_last boolean,
    segments array<struct<text: string, loss: boolean>>, order_errors long, finished boolean
"""
DIGEST_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, order_errors long, finished boolean
"""


def join_segment_text(segments_col: str = "segments") -> Column:
    return F.array_join(F.col(segments_col)["text"], "")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format each conversation as ``segments``, each with a ``text`` and a ``loss`` flag.

    Invalid conversations are kept. ``order_errors`` counts the turns that the template's state
    machine does not allow, and ``finished`` is true if the row's last turn reaches a final state.

    A conversation of up to ``turns_per_part`` turns produces one row. A longer one is split across
    tasks into several rows, ordered by ``turns_before``, with ``is_last`` set on the final row.
    """
    sliced_df = _assign_slices(turns, turns_per_part)
    schema = StructType.fromDDL(PART_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def format_slices(batches):
        rows = (
            row for batch in slice_text_batches(batches) for row in batch.to_pylist()
        )
        buffer, buffered_chars = [], 0
        for _, slice_rows in groupby(rows, itemgetter("conv_id", "slice")):
            for part in _format_slice(slice_rows, template, turns_per_part):
                buffer.append(part)
                buffered_chars += sum(len(text) for text, _ in part["segments"])
                if buffered_chars >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    sorted_df = (
        sliced_df.unionByName(_build_slice_headers(sliced_df), allowMissingColumns=True)
        .repartition("conv_id", "slice")
        .sortWithinPartitions(
            "conv_id",
            "slice",
            F.isnull("header"),
            F.asc_nulls_last("turn"),
            "role",
            "text",
        )
        .select("conv_id", "slice", "header", "role", "text")
    )
    return map_partitions(sorted_df, format_slices, schema)


def _assign_slices(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Range-partition long conversations and add the partition id as ``slice`` (null otherwise).

    Partitions are roughly equal in row count, regardless of gaps, ties or nulls in turn numbers.
    """
    typed_df = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    turn_counts = typed_df.groupBy(F.col("conv_id").alias("long_id")).count()
    long_convs = materialize_lookup(turn_counts.where(F.col("count") > turns_per_part))
    unsliced_df = typed_df.withColumn("slice", F.lit(None).cast("int"))
    n_long_turns = long_convs.agg(F.sum("count")).first()[0]
    if not n_long_turns:
        return unsliced_df

    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    max_partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [
        "conv_id",
        F.asc_nulls_last("turn"),
        "role",
        F.substring("text", 1, BOUND_CHARS),
    ]
    # Materialize so that the turns and their slice headers use the same partition bounds.
    sliced_df = materialize_as_table(
        typed_df.join(long_convs, join_condition, "left_semi")
        .repartitionByRange(
            min(math.ceil(n_long_turns / turns_per_part), max_partitions), *sort_keys
        )
        .withColumn("slice", F.spark_partition_id())
    )
    return unsliced_df.join(long_convs, join_condition, "left_anti").unionByName(
        sliced_df
    )


def _build_slice_headers(sliced_df: DataFrame) -> DataFrame:
    """Build one header row per slice with the context needed to resume the state machine."""
    conv_window = Window.partitionBy("conv_id").orderBy("slice")
    header = F.struct(
        F.lag("last_role").over(conv_window).alias("role_before"),
        (F.sum("n_turns").over(conv_window) - F.col("n_turns")).alias("turns_before"),
        F.lead("slice").over(conv_window).isNull().alias("is_last"),
    )
    return (
        sliced_df.where("slice IS NOT NULL")
        .groupBy("conv_id", "slice")
        .agg(
            F.count("*").alias("n_turns"),
            F.max(F.struct(F.isnull("turn"), "turn", "role"))["role"].alias(
                "last_role"
            ),
        )
        .select("conv_id", "slice", header.alias("header"), F.lit("").alias("text"))
    )


def _format_slice(
    rows: Iterable[dict], template: ChatTemplate, max_turns: int
) -> Iterator[dict]:
    """Run the state machine over one slice and yield parts of at most ``max_turns`` turns."""
    state = START_STATE
    position = 0
    is_last = True
    part = None
    for row in rows:
        if header := row["header"]:
            state = template.state_after(header["role_before"])
            position = header["turns_before"]
            is_last = header["is_last"]
            continue
        if part and part["n_turns"] == max_turns:
            yield part
            part = None
        if part is None:
            part = {
                "conv_id": row["conv_id"],
                "turns_before": position,
                "is_last": False,
            }
            part |= {"n_turns": 0, "segments": [], "order_errors": 0}
        part["order_errors"] += not template.allows(state, row["role"])
        state = template.state_after(row["role"])
        part["finished"] = state in template.final_states
        part["segments"] += template.segments(row["role"], row["text"])
        part["n_turns"] += 1
        position += 1
    yield part | {"is_last": is_last}


def compute_conversation_digests(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and hash stored :func:`format_conversations` output for comparison with its source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text of the segments with ``loss`` set. Hashing is
    sequential, so the parts of a long conversation stream through one task. Single-part
    conversations are not shuffled.
    """
    schema = StructType.fromDDL(DIGEST_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def compute_digests(batches):
        rows = (
            row for batch in slice_text_batches(batches) for row in batch.to_pylist()
        )
        digests = (
            _compute_digest(group, template)
            for _, group in groupby(rows, itemgetter("conv_id"))
        )
        for digest_batch in batched(digests, 4096):
            yield pa.RecordBatch.from_pylist(list(digest_batch), arrow_schema)

    is_single_part = (F.col("turns_before") == 0) & F.col("is_last")
    multi_part_df = parts.where(~is_single_part).repartition("conv_id")
    multi_part_df = multi_part_df.sortWithinPartitions("conv_id", "turns_before")
    single_part_digests, multi_part_digests = (
        map_partitions(
            df.withColumn("text", join_segment_text()), compute_digests, schema
        )
        for df in (parts.where(is_single_part), multi_part_df)
    )
    return single_part_digests.union(multi_part_digests)


def _compute_digest(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(
        ["n_turns", "loss_chars", "formatted_chars", "order_errors"], 0
    )
    for part in parts:
        for role, text in template.turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for segment in part["segments"]:
            if segment["loss"]:
                text = template.unescaped(segment["text"])
                loss_hash.update(text.encode())
                totals["loss_chars"] += len(text)
        totals["formatted_chars"] += len(part["text"])
        totals["order_errors"] += part["order_errors"]
        totals |= {"conv_id": part["conv_id"], "finished": part["finished"]}
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
