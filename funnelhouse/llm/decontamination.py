"""Detect short benchmark items inside long documents using size-partitioned MinHash.

Containment is the fraction of an item's distinct shingles that appear in a document. MinHash
estimates Jaccard similarity instead, which tends to zero as the document grows. Items are therefore
partitioned by size, and documents are split into windows of a matching size for each partition.
This converts the containment threshold into a known collision probability, which determines each
partition's number of permutations. Every candidate is then verified against the full shingle sets
of the item and the document.

Word matching ignores case, punctuation and Unicode compatibility forms, and treats each Han or kana
character as a word. An item shorter than a shingle must occur as a contiguous phrase, so a one-word
item flags every document containing that word. Items without words never match, and duplicate items
count once.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.arrays import (
    Ragged,
    mix64,
    concat_ranges,
    run_lengths,
    run_start_mask,
    hash_shingles,
    split_words,
    hash_words,
)
from funnelhouse.llm.survivors import wrap_rows_with_key, row_key
from funnelhouse.llm.tasks import (
    select_id_and_text,
    map_partitions,
    text_or_empty,
    slice_text_batches,
)
from funnelhouse.session import (
    MAX_BROADCAST_BYTES,
    materialize_lookup,
    materialize_as_table,
)

# Upper bounds on the index size per byte of item text and per MinHash value.
INDEX_BYTES_PER_TEXT_BYTE = 4
INDEX_BYTES_PER_MINIMUM = 32


@dataclass(frozen=True)
class ContainmentRule:
    """The shingle width, containment threshold and false negative bound for matching items.

    The bound holds for any distribution of the shared shingles within the document. A contiguous
    passage is far less likely to be missed.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-9

    def __post_init__(self):
        in_range = 0 < self.threshold <= 1 and 0 < self.miss_probability < 1
        if self.shingle_words < 1 or not in_range:
            raise ValueError(
                "A shingle needs a word, and both shares lie between 0 and 1."
            )

    def permutations(self, item_size: int, window: int) -> int:
        collision_probability = self.threshold * item_size / (item_size + window)
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-collision_probability)
        )


def hash_normalized_words(texts: pa.Array) -> Ragged:
    """Hash the normalized words of each text. Each distinct word is normalized only once."""
    vocabulary, word_indices = split_words(texts)
    normalized = pc.utf8_lower(pc.utf8_normalize(vocabulary, "NFKD"))
    normalized = pc.replace_substring_regex(normalized, r"[^\pL\pM\pN]+", " ")
    normalized = pc.replace_substring_regex(
        normalized, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    return word_indices.substitute(hash_words(normalized))


def _compute_window_minhashes(
    shingles: Ragged, window: int, n_permutations: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each permutation, yield the MinHash value and source row index of every window."""
    window_counts = -(-shingles.sizes // window)
    row_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    # Pad each row's last window with its final shingle, which does not change the minimum.
    last_positions = np.repeat(shingles.offsets[1:] - 1, window_counts * window)
    positions = np.minimum(
        concat_ranges(shingles.offsets[:-1], window_counts * window), last_positions
    )
    matrix = np.ascontiguousarray(
        shingles.values.astype(np.uint32)[positions].reshape(-1, window).T
    )
    permuted = np.empty_like(matrix)
    for multiplier in (
        mix64(np.arange(1, n_permutations + 1, dtype=np.uint64)).astype(np.uint32) | 1
    ):
        yield np.multiply(matrix, multiplier, out=permuted).min(axis=0), row_indices


class _SizePartition:
    """A MinHash index of the items whose distinct shingle count is in ``(window / 2, window]``."""

    def __init__(
        self, item_ids: list, shingle_sets: Ragged, window: int, rule: ContainmentRule
    ):
        self.item_ids = item_ids
        self.sets = shingle_sets
        self.window = window
        n_permutations = rule.permutations(int(shingle_sets.sizes.min()), window)
        minhashes = np.array(
            [
                values
                for values, _ in _compute_window_minhashes(
                    shingle_sets, window, n_permutations
                )
            ]
        )
        self.items = np.argsort(minhashes, axis=1).astype(np.int32)
        self.minima = np.take_along_axis(minhashes, self.items, axis=1)
        lengths = map(run_lengths, self.minima)
        self.bucket_sizes = np.array(
            [np.repeat(runs, runs) for runs in lengths], np.int32
        )
        self.mask = (1 << max(minhashes.size.bit_length() + 3, 18)) - 1
        self.screen = np.zeros(self.mask + 1, bool)
        self.screen[minhashes & self.mask] = True

    def candidates(self, shingles: Ragged) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the text index and candidate item indices for each text with a MinHash collision.

        Items with a common prompt share buckets. Buckets are expanded one text at a time, so
        memory scales with the index size rather than with the number of text-item pairs.
        """
        hits = []
        sketches = _compute_window_minhashes(shingles, self.window, len(self.minima))
        for permutation, (window_hashes, row_indices) in enumerate(sketches):
            item_hashes = self.minima[permutation]
            prefiltered = np.flatnonzero(self.screen[window_hashes & self.mask])
            bucket_starts = np.searchsorted(item_hashes, window_hashes[prefiltered])
            is_match = (
                item_hashes.take(bucket_starts, mode="clip")
                == window_hashes[prefiltered]
            )
            bucket_ids = permutation * len(item_hashes) + bucket_starts
            hits.append(
                np.unique(
                    (row_indices[prefiltered] * self.minima.size + bucket_ids)[is_match]
                )
            )
        text_indices, buckets = np.divmod(
            np.sort(np.concatenate(hits)), self.minima.size
        )
        buckets = Ragged.of_sizes(buckets, run_lengths(text_indices))
        for text_index, text_buckets in zip(
            text_indices[run_start_mask(text_indices)].tolist(), buckets.rows()
        ):
            yield text_index, np.unique(
                self.items.take(
                    concat_ranges(text_buckets, self.bucket_sizes.take(text_buckets))
                )
            )

    def containments(
        self, item_indices: np.ndarray, shingles: np.ndarray
    ) -> np.ndarray:
        """Return the exact fraction of each item's shingles found in a text's ``shingles``."""
        starts = self.sets.offsets[item_indices]
        sizes = self.sets.offsets[item_indices + 1] - starts
        item_shingles = self.sets.values[concat_ranges(starts, sizes)]
        text_shingles = np.sort(shingles)
        is_present = (
            text_shingles.take(
                np.searchsorted(text_shingles, item_shingles), mode="clip"
            )
            == item_shingles
        )
        return (
            np.add.reduceat(is_present, np.cumsum(sizes) - sizes, dtype=np.int64)
            / sizes
        )


class BenchmarkIndex:
    """An index of one bounded block of benchmark items, partitioned by shingle width and size."""

    def __init__(self, item_ids: list, texts: pa.Array, rule: ContainmentRule):
        self._threshold = rule.threshold
        self._partitions: dict[int, list[_SizePartition]] = defaultdict(list)
        words = hash_normalized_words(texts)
        widths = np.minimum(words.sizes, rule.shingle_words)
        for width in np.unique(widths[widths > 0]).tolist():
            shingle_sets = hash_shingles(words, width).distinct()
            window_sizes = 2 ** np.ceil(
                np.log2(np.maximum(shingle_sets.sizes, 1))
            ).astype(np.int64)
            for window in np.unique(window_sizes[widths == width]).tolist():
                item_indices = np.flatnonzero(
                    (widths == width) & (window_sizes == window)
                )
                member_sets = Ragged.of_lists(
                    shingle_sets.to_arrow().take(item_indices)
                )
                member_ids = [item_ids[i] for i in item_indices]
                self._partitions[width].append(
                    _SizePartition(member_ids, member_sets, window, rule)
                )

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int | None, float]]:
        """Yield the text index, item id and exact containment for each match."""
        words = hash_normalized_words(texts)
        for width, partitions in self._partitions.items():
            shingles = hash_shingles(words, width)
            for partition in partitions:
                for text_index, item_indices in partition.candidates(shingles):
                    scores = partition.containments(
                        item_indices, shingles.row(text_index)
                    )
                    for i in np.flatnonzero(scores >= self._threshold):
                        yield text_index, partition.item_ids[item_indices[i]], float(
                            scores[i]
                        )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    index_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``containment`` and ``row_key`` for each row-item match.

    ``benchmark`` must have an integer ``item_id`` and a ``text`` column. It is split into blocks
    with an estimated index size of ``index_bytes``, and the documents are scanned once per block.
    The documents are never shuffled.
    """
    items = materialize_as_table(
        benchmark.select(
            F.col("item_id").cast("long"), text_or_empty().alias("text")
        ).distinct()
    )
    item_bytes = INDEX_BYTES_PER_TEXT_BYTE * F.octet_length("text").cast("long")
    item_bytes += INDEX_BYTES_PER_MINIMUM * rule.permutations(item_size=1, window=2)
    n_blocks = math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 1) / index_bytes)
    texts = select_id_and_text(docs).select(row_key().alias("row_key"), "text")
    block_matches = [
        _search_block(
            texts,
            items.where(F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_id),
            rule,
        )
        for block_id in range(n_blocks)
    ]
    return reduce(DataFrame.union, block_matches).select(
        "row_key.doc_id", "item_id", "containment", "row_key"
    )


def _search_block(
    texts: DataFrame, items: DataFrame, rule: ContainmentRule
) -> DataFrame:
    block = items.toArrow()
    index = BenchmarkIndex(
        block["item_id"].to_pylist(), block["text"].combine_chunks(), rule
    )
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)

    def search(batches):
        for batch in slice_text_batches(batches):
            if matches := list(broadcast_index.value.search(batch["text"])):
                row_indices, item_ids, containments = zip(*matches)
                yield pa.record_batch(
                    {
                        "row_key": batch["row_key"].take(list(row_indices)),
                        "item_id": pa.array(item_ids, pa.int64()),
                        "containment": pa.array(containments, pa.float64()),
                    }
                )

    key_type = texts.schema["row_key"].dataType.simpleString()
    schema = f"row_key {key_type}, item_id long, containment double"
    matches = materialize_as_table(map_partitions(texts, search, schema))
    broadcast_index.unpersist()
    return matches


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``max_containment`` for every row.

    Both metrics are 0 for rows without a match. Each row is evaluated on its own text, regardless
    of its id. A null or empty text is never contaminated.
    """
    summary = materialize_lookup(
        find_benchmark_matches(docs, benchmark, rule)
        .distinct()
        .groupBy("row_key")
        .agg(
            F.count("*").alias("n_items"), F.max("containment").alias("max_containment")
        )
    )
    return (
        docs.select(row_key().alias("row_key"))
        .join(summary, "row_key", "left")
        .select(
            "row_key.doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            *summary.columns[1:],
        )
        .fillna(0, summary.columns[1:])
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop rows containing a benchmark item. Other rows, including duplicates, are unchanged."""
    contaminated_keys = materialize_lookup(
        find_benchmark_matches(docs, benchmark, rule).select("row_key").distinct()
    )
    return (
        wrap_rows_with_key(docs)
        .join(contaminated_keys, "row_key", "left_anti")
        .select("row.*")
    )
