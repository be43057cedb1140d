"""Group documents by PartEnum signature into overlapping canopies that cover every similar pair."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.llm.arrays import Ragged, ragged_arange, run_lengths, run_start_mask
from funnelhouse.llm.partenum import PartEnum
from funnelhouse.llm.tasks import map_partitions, slice_text_batches
from funnelhouse.session import materialize_as_table

SIGNATURES_PER_BIN = 1_000_000
MIN_COPIES_PER_TASK = 2


def find_shared_signatures(
    docs: DataFrame, scheme: PartEnum, signature_count: int
) -> DataFrame:
    """Return (``signature``, ``doc_id``) rows for signatures that occur more than once.

    Nearly all signatures are unique, so they are packed into bounded-size bins for the one large
    shuffle, at about ten bytes per signature.
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_bins = max(math.ceil(signature_count / SIGNATURES_PER_BIN), 4 * parallelism)

    def pack_signatures(batches):
        seen_hot_keys = np.empty(0, np.int64)
        for batch in slice_text_batches(batches):
            signatures, doc_indices = scheme.signatures(
                scheme.shingle_sets(batch["text"])
            )
            salt_mask, seen_hot_keys = _find_excess_duplicates(
                signatures, seen_hot_keys
            )
            salt = int(np.bitwise_xor.reduce(batch["doc_id"].to_numpy())) % num_bins
            bin_ids = ((signatures >> 1) % num_bins + salt_mask * salt) % num_bins
            yield _pack_signatures(
                bin_ids, signatures, batch["doc_id"].to_numpy()[doc_indices]
            )

    packed = map_partitions(
        docs, pack_signatures, "bin long, signatures binary, doc_ids binary"
    )
    return packed.groupBy("bin").applyInArrow(
        _filter_duplicate_signatures, "signature long, doc_id long"
    )


def _find_excess_duplicates(
    signatures: np.ndarray, seen_hot_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of rows that can be salted to reduce skew, and the hot signatures seen so far.

    A hot signature's unsalted bin needs only two copies per task to detect it as shared. The other
    copies in a slice get the same salt, so they are detected in whichever bin they are sent to.
    """
    order = np.argsort(signatures)
    counts = run_lengths(signatures[order])
    is_hot = counts >= 2 * MIN_COPIES_PER_TASK
    hot_indices = order[np.repeat(is_hot, counts)]
    salt_mask = np.zeros(len(signatures), bool)
    salt_mask[hot_indices] = (
        ragged_arange(counts[is_hot]) >= MIN_COPIES_PER_TASK
    ) | np.isin(signatures[hot_indices], seen_hot_keys)
    return salt_mask, np.union1d(seen_hot_keys, signatures[hot_indices])


def _pack_signatures(
    bin_ids: np.ndarray, signatures: np.ndarray, doc_ids: np.ndarray
) -> pa.RecordBatch:
    # A stable sort keeps each document's rows adjacent, so their ids compress well.
    order = np.sort(bin_ids << 32 | np.arange(len(bin_ids))) & 0xFFFFFFFF
    bin_ids = bin_ids[order]
    byte_sizes = 8 * run_lengths(bin_ids)
    columns = {"bin": pa.array(bin_ids[run_start_mask(bin_ids)])}
    for name, values in (("signatures", signatures), ("doc_ids", doc_ids)):
        packed = Ragged.of_sizes(values[order].view(np.uint8), byte_sizes)
        columns[name] = packed.to_binary().cast(pa.binary())
    return pa.record_batch(columns)


def _filter_duplicate_signatures(packed: pa.Table) -> pa.Table:
    signatures, doc_ids = (
        Ragged.of_bytes(packed[name].combine_chunks()).values.view(np.int64)
        for name in ("signatures", "doc_ids")
    )
    order = np.argsort(signatures)
    counts = run_lengths(signatures[order])
    dup_indices = order[np.repeat(counts > 1, counts)]
    return pa.table(
        {"signature": signatures[dup_indices], "doc_id": doc_ids[dup_indices]}
    )


def assign_canopies(shared_signatures: DataFrame, set_stats: DataFrame) -> DataFrame:
    """Assign shingle sets to canopies so that every similar pair shares at least one.

    Returns (``canopy``, ``doc_id``, ``n_shingles``, ``signatures``) rows.

    ``set_stats`` gives the number of signatures each set is ``guaranteed`` to share with a similar
    set. Prefix filtering can drop up to ``guaranteed - 1`` signatures, most frequent first, and
    both sides of a similar pair still retain their rarest shared signature. Sets that share only
    boilerplate lose all their signatures and are filtered out.

    Near-duplicates share hundreds of buckets, so buckets with the same minimum id are merged into
    one canopy to limit how many times each text is replicated.
    """
    buckets = materialize_as_table(
        shared_signatures.groupBy("signature").agg(
            F.count("*").alias("holders"), F.min("doc_id").alias("canopy")
        )
    )
    parity = F.col("signature").bitwiseAND(1).cast("int").alias("parity")
    frequency_window = Window.partitionBy("doc_id", "parity").orderBy(
        F.desc("holders"), "canopy"
    )
    return (
        shared_signatures.join(buckets, "signature")
        .groupBy("doc_id", parity, "holders", "canopy")
        .agg(F.count("*").alias("signatures"))
        .join(set_stats, "doc_id")
        .withColumn("reached", F.sum("signatures").over(frequency_window))
        .where(F.col("reached") >= F.get("guaranteed", "parity"))
        .groupBy("canopy", "doc_id", "n_shingles")
        .agg(F.sum("signatures").alias("signatures"))
    )
