"""Flat NumPy representations of the texts, words and shingles in a record batch."""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "Ragged":
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls.of_sizes(lists.flatten().to_numpy(), sizes)

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Return a zero-copy view of the UTF-8 bytes of ``texts``, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def rows(self) -> list[np.ndarray]:
        return [
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        ]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def where(self, mask: np.ndarray) -> "Ragged":
        dropped_before = np.searchsorted(np.flatnonzero(~mask), self.offsets)
        return Ragged(self.values[mask], self.offsets - dropped_before)

    def substitute(self, lookup: "Ragged") -> "Ragged":
        """Replace each value ``v`` with all the values in row ``v`` of ``lookup``."""
        gathered = lookup.to_arrow().take(self.values)
        return Ragged(
            gathered.values.to_numpy(), gathered.offsets.to_numpy()[self.offsets]
        )

    def distinct(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        ordered = Ragged(self.values.copy(), self.offsets)
        for row in ordered.rows():
            row.sort()
        mask = run_start_mask(ordered.values)
        mask[self.offsets[:-1][self.sizes > 0]] = True
        return ordered.where(mask)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary array without copying the values."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


def run_start_mask(ordered: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    starts = np.ones(len(ordered), bool)
    starts[1:] = ordered[1:] != ordered[:-1]
    return starts


def run_lengths(ordered: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(run_start_mask(ordered)), append=len(ordered))


def ragged_arange(sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(size)`` for each size."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split on ASCII whitespace and return the vocabulary and each text's indices into it."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    word_indices = Ragged(encoded.indices.to_numpy(), word_lists.offsets.to_numpy())
    is_nonempty = pc.binary_length(encoded.dictionary).to_numpy() > 0
    return encoded.dictionary, word_indices.where(is_nonempty[word_indices.values])


def hash_words(texts: pa.Array) -> Ragged:
    """Return a 64-bit hash for each word of each text."""
    vocabulary, word_indices = split_words(texts)
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    return Ragged(hashes[word_indices.values], word_indices.offsets)


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Return a 64-bit hash for each ``width``-word shingle, in order. Shorter texts have none."""
    n_windows = max(len(words.values) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += words.values[offset : offset + n_windows]
    sizes = np.maximum(words.sizes - width + 1, 0)
    return Ragged.of_sizes(
        mix64(hashes[concat_ranges(words.offsets[:-1], sizes)]), sizes
    )


class WordCache:
    """Caches token ids by word so that a worker encodes each frequent word only once.

    When the cache exceeds ``max_bytes``, the least recently used half is evicted.
    """

    def __init__(
        self, encode: Callable[[list[str]], Ragged], max_bytes: int = 32 * 2**20
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._age = np.empty(0, np.int32)

    def token_ids(self, vocabulary: pa.Array) -> Ragged:
        """Return the 32-bit token ids of each word. The words must be distinct."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            is_recent = self._age < np.median(self._age)
            self._words, self._ids = self._words.filter(is_recent), self._ids.filter(
                is_recent
            )
            self._age = self._age[is_recent]
        vocabulary = vocabulary.cast(pa.large_binary())
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        self._age = np.where(vocab_indices < 0, self._age + 1, 0)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._learn(vocabulary.take(misses))
        return Ragged.of_lists(self._ids.take(cache_indices))

    def _learn(self, words: pa.Array) -> None:
        encoded = self._encode(
            words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, encoded.to_arrow()])
        self._age = np.concatenate([self._age, np.zeros(len(words), np.int32)])
