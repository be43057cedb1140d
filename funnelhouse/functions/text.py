"""Unicode-aware text helpers. Spark's built-in ``trim`` and ``\\s`` only handle ASCII."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelhouse.functions.columns import ColumnOrName

WHITESPACE = r"\p{IsWhite_Space}"
NON_WHITESPACE = r"\P{IsWhite_Space}"

# U+10000 is already a letter. Listing it makes Java lookbehinds use code points, not UTF-16 units.
_WORD_CHARACTER = "[\\p{L}\\p{N}_\U00010000]"
WORD_END = f"(?!{_WORD_CHARACTER})"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_extract(text, f"(?s){NON_WHITESPACE}(?:.*{NON_WHITESPACE})?", 0)


def has_content(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-whitespace character; false for null."""
    return F.coalesce(F.rlike(text, F.lit(NON_WHITESPACE)), F.lit(False))


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, f"{WHITESPACE}(?:{WHITESPACE}++|(?<! ))", " ")


def empty_as_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def find_all(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Return all non-overlapping matches of a pattern, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def word_start_pattern(word: str) -> str:
    """Build a regex matching ``word`` when not preceded by a letter, digit or underscore.

    Running the lookbehind after the word matches is far cheaper than running it at every position.
    """
    literal = re.escape(word)
    return f"{literal}(?<!{_WORD_CHARACTER}{literal})"


def whole_words_pattern(words: Iterable[str]) -> str:
    """Build a regex matching any of ``words`` with no adjacent letter, digit or underscore."""
    alternatives = "|".join(word_start_pattern(word) for word in words) or "(?!)"
    return f"(?<![a-z_])(?:{alternatives}){WORD_END}"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a constant array of non-empty, single-line strings, sent to the JVM as one literal."""
    return F.array_remove(F.split(F.lit("\n".join(values)), "\n"), "")


def format_padded_id(prefix: str, number: ColumnOrName, width: int) -> Column:
    """Format a zero-padded ID such as ``C007``. Numbers wider than ``width`` are not truncated."""
    return F.format_string(f"{prefix}%0{width}d", number)
