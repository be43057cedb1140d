"""Feature extraction for classifying candidate credentials."""

import json
import math
import re
from collections import Counter
from itertools import pairwise
from pathlib import Path

# Prefixes of well-known service tokens, JSON Web Tokens and PEM keys.
ISSUER_PREFIXES = (
    *(
        "AKIA",
        "ASIA",
        "AIza",
        "ghp_",
        "gho_",
        "ghs_",
        "github_pat_",
        "glpat-",
        "hf_",
        "npm_",
    ),
    *("sk-", "sk_live_", "rk_live_", "xoxb-", "xoxp-", "eyJ", "-----BEGIN"),
)
WORD_LENGTHS = range(4, 17)
WORDS_BEFORE, WORDS_AFTER = 4, 2

NUMERIC_FEATURES = (
    "length",
    "entropy",
    "distinct_share",
    "digit_share",
    "upper_share",
    "lower_share",
    "hex_share",
    "kind_changes",
    "letter_digit_changes",
    "case_changes",
    "repeats",
    "steps",
    "dictionary_coverage",
    "has_issuer_prefix",
    "is_assigned",
    "is_quoted",
)

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LETTER_RUN_PATTERN = re.compile(rf"[a-z]{{{WORD_LENGTHS.start},}}")
_ASSIGNED_NAME_PATTERN = re.compile(
    r"""([\w.-]+)["']?[ \t]*(?:=>|:=|[:=])[ \t]*["']?\Z""", re.ASCII
)


def load_vocabulary_words(tokenizer_path: str) -> frozenset[str]:
    """Load a whole-word dictionary from a ``tokenizers`` BPE model with an end-of-word suffix."""
    model = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))["model"]
    suffix = model["end_of_word_suffix"]
    words = (
        token.removesuffix(suffix) for token in model["vocab"] if token.endswith(suffix)
    )
    return frozenset(word for word in words if _LETTER_RUN_PATTERN.fullmatch(word))


def dictionary_coverage(value: str, dictionary: frozenset[str]) -> float:
    """Return the fraction of characters covered by at least one dictionary word."""
    n_covered = 0
    for run in _LETTER_RUN_PATTERN.findall(value.lower()):
        covered_end = 0
        for start in range(len(run) - WORD_LENGTHS.start + 1):
            max_end = min(start + WORD_LENGTHS[-1], len(run))
            for end in range(
                max_end, max(covered_end, start + WORD_LENGTHS.start - 1), -1
            ):
                if run[start:end] in dictionary:
                    n_covered += end - max(start, covered_end)
                    covered_end = end
                    break
    return n_covered / max(len(value), 1)


def _classify_char(character: str) -> str:
    if character.isalpha():
        return "upper" if character.isupper() else "lower"
    return "digit" if character.isdigit() else "other"


def extract_numeric_features(
    value: str, left_context: str, dictionary: frozenset[str]
) -> list[float]:
    """Compute ``NUMERIC_FEATURES`` for a candidate value preceded by ``left_context``."""
    length = max(len(value), 1)
    n_pairs = max(len(value) - 1, 1)
    char_counts = Counter(value)
    classes = list(map(_classify_char, value))
    transitions = Counter(
        frozenset(pair) for pair in pairwise(classes) if pair[0] != pair[1]
    )
    distances = Counter(abs(ord(left) - ord(right)) for left, right in pairwise(value))
    n_letter_digit = sum(
        transitions[frozenset({"digit", case})] for case in ("lower", "upper")
    )
    features = {
        "length": len(value),
        "entropy": -sum(
            n / length * math.log2(n / length) for n in char_counts.values()
        ),
        "distinct_share": len(char_counts) / length,
        **{
            f"{name}_share": classes.count(name) / length
            for name in ("digit", "upper", "lower")
        },
        "hex_share": sum(char_counts[digit] for digit in "0123456789abcdefABCDEF")
        / length,
        "kind_changes": transitions.total() / n_pairs,
        "letter_digit_changes": n_letter_digit / n_pairs,
        "case_changes": transitions[frozenset({"lower", "upper"})] / n_pairs,
        "repeats": distances[0] / n_pairs,
        "steps": distances[1] / n_pairs,
        "dictionary_coverage": dictionary_coverage(value, dictionary),
        "has_issuer_prefix": value.startswith(ISSUER_PREFIXES),
        "is_assigned": bool(_ASSIGNED_NAME_PATTERN.search(left_context)),
        "is_quoted": left_context.endswith(('"', "'")),
    }
    return [float(features[name]) for name in NUMERIC_FEATURES]


def extract_context_words(
    left_context: str, right_context: str, path: str
) -> list[str]:
    """Return words from the assignment target, surrounding text and path, prefixed by source."""
    assignment = _ASSIGNED_NAME_PATTERN.search(left_context)
    sources = {
        "name": _NAME_WORD_PATTERN.findall(assignment[1]) if assignment else [],
        "before": _NAME_WORD_PATTERN.findall(left_context)[-WORDS_BEFORE:],
        "after": _NAME_WORD_PATTERN.findall(right_context)[:WORDS_AFTER],
        "path": _NAME_WORD_PATTERN.findall(path),
    }
    return [
        f"{source}:{word.lower()}"
        for source, words in sources.items()
        for word in words
    ]
