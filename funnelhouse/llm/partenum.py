"""PartEnum signatures for sets of word shingles (Arasu, Ganti and Kaushik, VLDB 2006).

Sets are grouped into bands by size. Within a band, a Jaccard similarity of ``t`` allows at most
``k = (1 - t) / (1 + t) * (|A| + |B|)`` shingles to differ. The shingle domain is hashed into
partitions, and each partition into cells. Every subset of a partition's cells that excludes
``omitted`` of them produces one signature: a hash of the set's shingles in those cells.

A partition with ``d`` differences has at least ``omitted + 1 - d`` matching signatures, so
similar sets share at least ``partitions * (omitted + 1) - k``. There are no false negatives.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelhouse.llm.arrays import (
    Ragged,
    ragged_arange,
    mix64,
    hash_shingles,
    hash_words,
)

MAX_SET_SIZE = 2**31
MIN_BAND_RATIO = Fraction(5, 4)
MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class PartEnum:
    """Similarity criteria and signature parameters for the PartEnum scheme.

    ``cells``, ``omitted`` and ``surplus`` affect performance only, never the result. ``surplus`` is
    the number of partitions as a multiple of the minimum required. It lets a set drop its most
    frequent signatures, which come from boilerplate and empty cells.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    cells: int = 3
    omitted: int = 1
    surplus: float = 1.4

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold lies in (0, 1], and a shingle has at least one word."
            )
        if not 0 <= self.omitted < self.cells or self.surplus < 1:
            raise ValueError(
                "A signature needs at least one cell, and the surplus is at least 1."
            )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @cached_property
    def _band_tops(self) -> np.ndarray:
        """The maximum set size of each band. Similar sets fall in the same or adjacent bands."""
        growth = max(self._ratio**-2, MIN_BAND_RATIO)
        upper_bounds = [0]
        while upper_bounds[-1] < MAX_SET_SIZE:
            upper_bounds.append(
                min(math.floor((upper_bounds[-1] + 1) * growth), MAX_SET_SIZE)
            )
        return np.array(upper_bounds)

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

        A text with too few words is padded to one shingle. A text with no words gives an empty set.
        """
        words = hash_words(pc.ascii_lower(texts))
        padding = np.where(
            words.sizes > 0, np.maximum(self.shingle_words - words.sizes, 0), 0
        )
        padded = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
        words = Ragged.of_sizes(padded, words.sizes + padding)
        return hash_shingles(words, self.shingle_words).distinct()

    def _max_differences(self, combined_sizes: np.ndarray) -> np.ndarray:
        numerator, denominator = self._ratio.as_integer_ratio()
        return combined_sizes * (denominator - numerator) // (denominator + numerator)

    def _layout(
        self, sizes: np.ndarray, parity: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each set's even or odd band, partition count and minimum shared signature count.

        A pair is matched in the band of its larger set, so a set emits signatures in its own band,
        and in the next if a match could fall there. Otherwise its partition count is zero.
        """
        numerator, denominator = self._ratio.as_integer_ratio()
        max_match_size = np.minimum(sizes * denominator // numerator, MAX_SET_SIZE)
        own_band = np.searchsorted(self._band_tops, sizes)
        band = np.where(
            own_band % 2 == parity,
            own_band,
            np.searchsorted(self._band_tops, max_match_size),
        )
        upper_bound = self._band_tops[band]
        min_partitions = (self._max_differences(2 * upper_bound) + 1) / (
            self.omitted + 1
        )
        has_signatures = (band % 2 == parity) & (sizes > 0)
        partitions = (
            np.ceil(self.surplus * min_partitions).astype(np.int64) * has_signatures
        )
        max_differences = self._max_differences(
            sizes + np.minimum(max_match_size, upper_bound)
        )
        return band, partitions, partitions * (self.omitted + 1) - max_differences

    def guaranteed_signatures(self, sizes: np.ndarray, parity: int) -> np.ndarray:
        """Return how many signatures a set must share with any match in its even or odd band."""
        return self._layout(sizes, parity)[2]

    def signature_counts(self, sizes: np.ndarray) -> np.ndarray:
        partitions = self._layout(sizes, 0)[1] + self._layout(sizes, 1)[1]
        return partitions * math.comb(self.cells, self.omitted)

    def signatures(self, sets: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return all signatures and their set indices. A signature's low bit is the band parity."""
        signatures, set_indices = [], []
        sizes = sets.sizes
        hash_prefix = (sets.values >> 34).astype(np.int64)
        mixed_hashes = mix64(sets.values)
        for parity in (0, 1):
            band, partitions, _ = self._layout(sizes, parity)
            cell_counts = partitions * self.cells
            n_cells = np.repeat(cell_counts, sizes)
            cell_index = np.repeat(np.cumsum(cell_counts) - cell_counts, sizes) + (
                hash_prefix * n_cells >> 30
            )
            cell_sums = np.zeros(cell_counts.sum(), np.uint64)
            np.add.at(cell_sums, cell_index[n_cells > 0], mixed_hashes[n_cells > 0])
            cell_sums = cell_sums.reshape(-1, self.cells)

            set_index = np.repeat(np.arange(len(sizes)), partitions)
            salt = ((band[set_index] << 40) + ragged_arange(partitions)).astype(
                np.uint64
            )
            for subset in combinations(range(self.cells), self.cells - self.omitted):
                salt = mix64(salt)
                projection = sum(cell_sums[:, index] for index in subset)
                signatures.append(mix64(salt + projection) << 1 | parity)
                set_indices.append(set_index)
        return np.concatenate(signatures).view(np.int64), np.concatenate(set_indices)

    def verify(self, sets: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the similarity mask and intersection sizes for all pairs in a bounded block."""
        numerator, denominator = self._ratio.as_integer_ratio()
        sizes = sets.sizes
        overlaps = _compute_intersection_sizes(sets)
        similar = overlaps * (numerator + denominator) >= numerator * np.add.outer(
            sizes, sizes
        )
        similar &= overlaps > 0
        np.fill_diagonal(similar, False)
        return similar, overlaps


def _compute_intersection_sizes(sets: Ragged) -> np.ndarray:
    """Multiply the incidence matrix by its transpose, using only shingles in two or more sets."""
    n_sets = len(sets.sizes)
    _, shingle_ids, doc_frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = doc_frequencies > 1
    entry_mask = is_shared[shingle_ids]
    rows = sets.owners()[entry_mask]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[entry_mask]]
    overlaps = np.zeros((n_sets, n_sets), np.int64)
    n_shared = int(is_shared.sum())
    chunk_size = max(MATRIX_CELLS // n_sets, 1)
    for start in range(0, n_shared, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros((n_sets, min(chunk_size, n_shared - start)), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps
