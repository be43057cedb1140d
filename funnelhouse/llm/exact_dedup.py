"""Exact deduplication using content-defined chunking.

A rolling hash determines the chunk boundaries, so equal texts produce equal chunks. The distinct
chunks are first compared byte for byte to rule out chunk id collisions. Each document is then
represented by its recipe: the ordered list of its chunk ids, about 1/60 the size of the text.
"""

import hashlib
from bisect import bisect_left
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.arrays import Ragged, mix64
from funnelhouse.llm.survivors import row_key, filter_by_verdicts
from funnelhouse.llm.tasks import (
    annotate,
    select_id_and_text,
    map_partitions,
    slice_text_batches,
)
from funnelhouse.session import materialize_as_table

WINDOW_BYTES = 32
DIGEST_BYTES = 32
SPACE = ord(" ")
GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes and the length of the SHA-256 prefix used as a chunk id, all in bytes."""

    min_bytes: int = 256
    mean_bytes: int = 1024
    max_bytes: int = 8192
    id_bytes: int = 16

    def __post_init__(self):
        if not WINDOW_BYTES <= self.min_bytes < self.mean_bytes <= self.max_bytes:
            raise ValueError(
                f"Chunk sizes must rise, from at least {WINDOW_BYTES} bytes."
            )
        if not 1 <= self.id_bytes <= DIGEST_BYTES:
            raise ValueError(f"An identifier has 1 to {DIGEST_BYTES} bytes.")

    def identify(self, chunk: bytes) -> bytes:
        return hashlib.sha256(chunk).digest()[: self.id_bytes]

    def split(self, texts: Ragged) -> list[list[bytes]]:
        """Split each text into chunks. ``min_bytes`` keeps boundaries independent of other texts."""
        content = texts.values.tobytes()
        is_boundary = _compute_gear_hashes(texts.values) < 2**32 // (
            self.mean_bytes - self.min_bytes + 1
        )
        boundaries = [
            *(np.flatnonzero(is_boundary) + 1).tolist(),
            len(content) + self.max_bytes,
        ]
        chunks_per_text = []
        for position, stop in pairwise(texts.offsets.tolist()):
            chunks = []
            while position < stop:
                boundary = boundaries[
                    bisect_left(boundaries, position + self.min_bytes)
                ]
                end = min(boundary, position + self.max_bytes, stop)
                chunks.append(content[position:end])
                position = end
            chunks_per_text.append(chunks)
        return chunks_per_text


def _compute_gear_hashes(content: np.ndarray) -> np.ndarray:
    """Compute the Gear hash of the window ending at each byte by repeatedly doubling the window."""
    hashes = GEAR_TABLE[content]
    span = 1
    while span < WINDOW_BYTES:
        hashes[span:] += hashes[:-span] << span
        span *= 2
    return hashes


def _collapse_whitespace(texts: pa.Array) -> Ragged:
    """Return the bytes of each text with every run of ASCII whitespace collapsed to one space."""
    raw = Ragged.of_bytes(texts)
    content = raw.values.copy()
    content[(content >= ord("\t")) & (content <= ord("\r"))] = SPACE
    keep_mask = content != SPACE
    keep_mask[1:] |= content[:-1] != SPACE
    keep_mask[raw.offsets[:-1][raw.sizes > 0]] = True
    return Ragged(content, raw.offsets).where(keep_mask)


def build_chunk_store(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return each distinct ``chunk`` of the normalised texts with its ``chunk_id``.

    Chunks are deduplicated before the shuffle, so each task emits even a very common chunk once.
    """

    def extract_chunks(batches):
        for batch in slice_text_batches(batches):
            chunks_per_text = config.split(_collapse_whitespace(batch["text"]))
            chunks = list(
                dict.fromkeys(chunk for text in chunks_per_text for chunk in text)
            )
            ids = pa.array(map(config.identify, chunks), pa.binary())
            yield pa.record_batch(
                {"chunk_id": ids, "chunk": pa.array(chunks, pa.binary())}
            )

    texts = select_id_and_text(docs).select("text")
    return map_partitions(
        texts, extract_chunks, "chunk_id binary, chunk binary"
    ).distinct()


def resolve_chunk_id_collisions(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> ChunkingConfig:
    """Return ``config`` with ``id_bytes`` increased until no two distinct chunks share an id."""
    while (
        build_chunk_store(docs, config)
        .groupBy("chunk_id")
        .count()
        .where("count > 1")
        .count()
    ):
        if config.id_bytes == DIGEST_BYTES:
            raise RuntimeError("Two different chunks have the same SHA-256.")
        config = replace(config, id_bytes=min(2 * config.id_bytes, DIGEST_BYTES))
    return config


def with_chunk_recipes(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Add the ``recipe`` (ordered chunk ids) and ``text_sha256`` of each normalised text."""

    def compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
        normalised = _collapse_whitespace(texts)
        recipes = [
            list(map(config.identify, chunks)) for chunks in config.split(normalised)
        ]
        digests = [hashlib.sha256(text).hexdigest() for text in normalised.rows()]
        return [
            pa.array(recipes, pa.list_(pa.binary())),
            pa.array(digests, pa.string()),
        ]

    return annotate(
        docs, compute_fingerprints, "recipe array<binary>, text_sha256 string"
    )


def find_exact_duplicates(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are compared after collapsing every run of ASCII whitespace to one space, without
    trimming. Null and empty texts form one group. Exactly one row per group is marked ``kept``,
    even among identical rows: one with the smallest id (nulls last).
    """
    return _flag_duplicates(docs, config).drop("row_key")


def drop_exact_duplicates(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as ``kept``, unchanged."""
    return filter_by_verdicts(docs, _flag_duplicates(docs, config))


def _flag_duplicates(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    texts = select_id_and_text(docs)
    recipes = materialize_as_table(
        with_chunk_recipes(
            texts.withColumn("row_key", row_key()),
            resolve_chunk_id_collisions(texts, config),
        )
        .drop("text")
        .withColumn("serial", F.monotonically_increasing_id())
    )
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "row_key.text_hash", "serial")
    # Materialize first: Spark splits skewed join partitions only if the stage has no aggregation.
    groups = materialize_as_table(
        recipes.groupBy("recipe").agg(
            F.min(sort_key).alias("keeper"), F.count("*").alias("group_size")
        )
    )
    return recipes.join(groups, "recipe").select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("serial") == F.col("keeper.serial")).alias("kept"),
        "text_sha256",
        "row_key",
    )
