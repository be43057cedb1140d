"""Document-level features that distinguish prose from noise in any space-delimited language."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelhouse.llm.arrays import (
    Ragged,
    mix64,
    run_lengths,
    run_start_mask,
    hash_shingles,
    split_words,
)

LETTER, CAPITAL, DIGIT, PAUSE, EMPHASIS, SYMBOL = CHARACTER_KINDS = range(6)
PAUSE_MARKS = ".,;:'\"()-’“”。、，"
EMPHASIS_MARKS = "!?¡¿！？"
SHORT_WORD, LONG_WORD = 3, 20

FEATURES = (
    "log_words",
    "log_word_length",
    "capital_share",
    "digit_share",
    "pause_share",
    "emphasis_share",
    "symbol_share",
    "letterless_words",
    "shouted_words",
    "symbol_words",
    "short_words",
    "long_words",
    "doubled_words",
    "top_word_share",
    "repeated_words",
    "repeated_phrases",
    "breaks_per_word",
    "repeated_lines",
)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return CAPITAL if category == "Lu" else LETTER
    if category[0] == "N":
        return DIGIT
    if character in PAUSE_MARKS:
        return PAUSE
    return EMPHASIS if character in EMPHASIS_MARKS else SYMBOL


@cache
def _build_char_class_table(size: int) -> np.ndarray:
    return np.fromiter(map(_classify_character, map(chr, range(size))), np.int64, size)


def _count_char_classes(vocabulary: pa.Array) -> np.ndarray:
    """Return character counts with one row per character class and one column per word."""
    joined = Ragged.of_bytes(vocabulary).values.tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    table = _build_char_class_table(
        min(1 << int(code_points.max(initial=0)).bit_length(), sys.maxunicode + 1)
    )
    word_ids = np.repeat(
        np.arange(len(vocabulary)), pc.utf8_length(vocabulary).to_numpy()
    )
    shape = (len(CHARACTER_KINDS), len(vocabulary))
    return np.bincount(
        table[code_points] * shape[1] + word_ids, minlength=shape[0] * shape[1]
    ).reshape(shape)


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    prefix_sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _compute_lexical_features(
    vocabulary: pa.Array, words: Ragged
) -> dict[str, np.ndarray]:
    """Compute lexical features from each text's distinct words and their term frequencies."""
    sorted_keys = np.sort(words.owners() << 32 | words.values)
    unique_keys = sorted_keys[run_start_mask(sorted_keys)]
    term_freqs = run_lengths(sorted_keys)
    doc_indices = unique_keys >> 32
    word_ids = unique_keys & 0xFFFFFFFF
    offsets = np.searchsorted(doc_indices, np.arange(len(words.offsets)))

    def sum_per_doc(word_values: np.ndarray) -> np.ndarray:
        return _segment_sums(word_values[word_ids] * term_freqs, offsets)

    counts = _count_char_classes(vocabulary)
    n_letters = counts[LETTER] + counts[CAPITAL]
    lengths = counts.sum(axis=0)
    n_words = words.sizes
    n_characters = sum_per_doc(lengths)
    max_term_freq = np.ones(len(n_words), np.int64)
    np.maximum.at(max_term_freq, doc_indices, term_freqs)
    return {
        "log_words": np.log1p(n_words),
        "log_word_length": np.log1p(_safe_ratio(n_characters, n_words)),
        "capital_share": _safe_ratio(sum_per_doc(counts[CAPITAL]), n_characters),
        "digit_share": _safe_ratio(sum_per_doc(counts[DIGIT]), n_characters),
        "pause_share": _safe_ratio(sum_per_doc(counts[PAUSE]), n_characters),
        "emphasis_share": _safe_ratio(sum_per_doc(counts[EMPHASIS]), n_characters),
        "symbol_share": _safe_ratio(sum_per_doc(counts[SYMBOL]), n_characters),
        "letterless_words": _safe_ratio(sum_per_doc(n_letters == 0), n_words),
        "shouted_words": _safe_ratio(
            sum_per_doc((counts[CAPITAL] > 1) & (counts[LETTER] == 0)), n_words
        ),
        "symbol_words": _safe_ratio(sum_per_doc(counts[SYMBOL] > 0), n_words),
        "short_words": _safe_ratio(
            sum_per_doc((n_letters > 0) & (lengths <= SHORT_WORD)), n_words
        ),
        "long_words": _safe_ratio(sum_per_doc(lengths >= LONG_WORD), n_words),
        "top_word_share": _safe_ratio(max_term_freq - 1, n_words),
        "repeated_words": _safe_ratio(n_words - np.diff(offsets), n_words),
    }


def _compute_repetition_features(
    texts: pa.Array, words: Ragged
) -> dict[str, np.ndarray]:
    """Compute word, trigram and line repetition ratios, and the line break rate."""
    is_adjacent_repeat = ~(
        run_start_mask(words.values) | run_start_mask(words.owners())
    )
    trigrams = hash_shingles(
        Ragged(mix64(words.values.astype(np.uint64) + 1), words.offsets), 3
    )

    line_lists = pc.split_pattern(texts, "\n")
    encoded_lines = line_lists.flatten().dictionary_encode()
    line_bytes = pc.binary_length(encoded_lines.dictionary).to_numpy()
    line_ids = Ragged(encoded_lines.indices.to_numpy(), line_lists.offsets.to_numpy())
    total_bytes, unique_bytes = (
        _segment_sums(line_bytes[ids.values], ids.offsets)
        for ids in (line_ids, line_ids.distinct())
    )
    return {
        "doubled_words": _safe_ratio(
            _segment_sums(is_adjacent_repeat, words.offsets), words.sizes
        ),
        "repeated_phrases": _safe_ratio(
            trigrams.sizes - trigrams.distinct().sizes, trigrams.sizes
        ),
        "breaks_per_word": np.minimum(_safe_ratio(line_ids.sizes - 1, words.sizes), 1),
        "repeated_lines": _safe_ratio(total_bytes - unique_bytes, total_bytes),
    }


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURES`` order."""
    vocabulary, words = split_words(texts)
    columns = _compute_lexical_features(
        vocabulary, words
    ) | _compute_repetition_features(texts, words)
    return np.column_stack([columns[name] for name in FEATURES]).astype(np.float32)
