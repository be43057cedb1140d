"""Text-based rules for validating model-generated SQL without parsing or running it.

Quotes and comments get no special treatment, so the rules err on the side of rejection.
A *statement* preserves the model's case and whitespace; its *normalized* form does not.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelhouse.functions.columns import ColumnOrName, as_column
from funnelhouse.functions.text import (
    WHITESPACE,
    WORD_END,
    collapse_whitespace,
    find_all,
    strip,
    whole_words_pattern,
    word_start_pattern,
)

FENCE = "```"

_FENCED = f"(?is){FENCE}sql(.*?){FENCE}"
_TABLE_REFERENCE = word_start_pattern("from") + " ([a-z0-9_.]++)"
_NUMERIC_LIMIT = f"(?i){word_start_pattern('limit')}{WHITESPACE}++([0-9]++)"
_SELECT_LIST = f"{word_start_pattern('select')} (.*?) from{WORD_END}"
_ALIAS = f"{word_start_pattern('as')} [a-z0-9_]++{WORD_END}"


def is_fenced(response: ColumnOrName) -> Column:
    """Check whether a response contains a closed ``sql`` code fence."""
    return F.coalesce(F.rlike(response, F.lit(_FENCED)), F.lit(False))


def generated_sql(response: ColumnOrName) -> Column:
    """Extract the first ``sql`` code block, falling back to the whole response without fences."""
    return F.when(
        is_fenced(response), F.regexp_extract(response, _FENCED, 1)
    ).otherwise(F.replace(response, F.lit(FENCE)))


def extract_statement(response: ColumnOrName) -> Column:
    """Return the :func:`generated_sql`, trimmed and with one trailing semicolon removed."""
    return strip(F.regexp_replace(generated_sql(response), rf";{WHITESPACE}*+\z", ""))


def strip_code_fences(response: ColumnOrName) -> Column:
    """Remove code fence markers from a response, preserving prose and semicolons."""
    return strip(F.replace(F.replace(response, F.lit(f"{FENCE}sql")), F.lit(FENCE)))


def normalize(statement: ColumnOrName) -> Column:
    return F.lower(collapse_whitespace(statement))


def is_select(normalized: ColumnOrName) -> Column:
    return F.startswith(normalized, F.lit("select "))


def has_any_word(normalized: ColumnOrName, words: Iterable[str]) -> Column:
    return F.rlike(normalized, F.lit(whole_words_pattern(words)))


def find_matching_words(normalized: ColumnOrName, words: Iterable[str]) -> Column:
    """Return the whole-word matches of ``words``, deduplicated and sorted."""
    return F.sort_array(
        F.array_distinct(find_all(normalized, whole_words_pattern(words)))
    )


def extract_table_references(normalized: ColumnOrName) -> Column:
    """Extract the unquoted table name after each ``from``, in order of appearance."""
    return find_all(normalized, _TABLE_REFERENCE, 1)


def has_comment(normalized: ColumnOrName) -> Column:
    return F.rlike(normalized, F.lit(r"--|/\*"))


def has_comma_join(normalized: ColumnOrName) -> Column:
    """Check whether any table reference, optionally aliased, is followed by a comma."""
    separators = find_all(
        normalized, _TABLE_REFERENCE + "(?=(?: (?:as )?[a-z0-9_]+)? ?(,)|)", 2
    )
    return F.array_contains(separators, ",")


def extract_select_list_tokens(normalized: ColumnOrName) -> Column:
    """Extract identifiers from the first select list, excluding aliases; empty for ``select *``."""
    select_list = F.regexp_extract(normalized, _SELECT_LIST, 1)
    without_aliases = F.regexp_replace(select_list, rf"\A\* .*|{_ALIAS}", "")
    return find_all(without_aliases, "[a-z_][a-z0-9_]*+")


def get_limit_action(
    statement: ColumnOrName, normalized: ColumnOrName, max_limit: int
) -> Column:
    """Return the action to take on the row limit: ``added``, ``capped`` or ``kept``."""
    first_limit = F.get(find_all(statement, _NUMERIC_LIMIT, 1), 0).try_cast("double")
    return (
        F.when(~as_column(normalized).contains(" limit "), "added")
        .when(first_limit > max_limit, "capped")
        .otherwise("kept")
    )


def apply_limit(
    statement: ColumnOrName, action: ColumnOrName, default_limit: int, max_limit: int
) -> Column:
    """Apply the action from :func:`get_limit_action`. Capping rewrites every numeric limit."""
    action = as_column(action)
    return (
        F.when(action == "added", F.concat(statement, F.lit(f" LIMIT {default_limit}")))
        .when(
            action == "capped",
            F.regexp_replace(statement, _NUMERIC_LIMIT, f"LIMIT {max_limit}"),
        )
        .otherwise(as_column(statement))
    )


def shape(normalized: ColumnOrName) -> Column:
    """Fingerprint a statement by replacing string and integer literals with ``?``."""
    without_strings = F.regexp_replace(normalized, "(?:'[^']*+')++", "?")
    return F.regexp_replace(without_strings, "(?<![a-z0-9_])[0-9]++(?![a-z0-9_])", "?")
