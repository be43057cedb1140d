"""Markdown report helpers: file naming, section and headline parsing, and risk classification."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelhouse.functions.columns import ColumnOrName
from funnelhouse.functions.dates import date_key, format_iso_date, parse_day
from funnelhouse.functions.text import NON_WHITESPACE, WHITESPACE, find_all

# The summary section heading ("today's summary") and headline extraction settings.
SUMMARY_HEADING = "## 1) 오늘 요약"
DEFAULT_HEADLINE = "Daily KPI Insight"
HEADLINE_SEARCH_LINES = 7
HEADLINE_LENGTH = 180

# Keywords for each risk level, most severe first.
# HIGH: outage, cannot pay, fatal, large-scale, serious.
# MEDIUM: plunge, fault, error, surge, failure rate, anomaly, abnormal.
RISK_KEYWORDS = {
    "HIGH": ("중단", "결제 불가", "치명", "대규모", "심각"),
    "MEDIUM": ("급락", "장애", "오류", "폭증", "실패율", "anomaly", "이상"),
}
DEFAULT_RISK = "LOW"

# In Java regexes, \v matches any Unicode line break and \V matches any other character.
_LINE_START = r"\v[\t\p{Zs}]*+"
_NEXT_CONTENT = rf"\v{WHITESPACE}*+"


def report_name(prefix: str, day: ColumnOrName) -> Column:
    """Build a report file name such as ``insight_20260219.md``.

    An invalid date is replaced with its hash to prevent path injection.
    """
    date_str = format_iso_date(day)
    suffix = F.coalesce(date_key(parse_day(date_str)), F.sha2(date_str, 256))
    return F.concat(F.lit(f"{prefix}_"), suffix, F.lit(".md"))


def _prepend_newline(text: ColumnOrName) -> Column:
    """Prepend a newline so that ``_LINE_START`` also matches the first line."""
    return F.concat(F.lit("\n"), text)


def extract_line_matches(text: ColumnOrName, pattern: str) -> Column:
    """Extract group 1 from each line that starts with ``pattern``, ignoring indentation."""
    return find_all(_prepend_newline(text), _LINE_START + pattern, 1)


def _extract_first_line_match(text: ColumnOrName, pattern: str) -> Column:
    return F.regexp_extract(_prepend_newline(text), _LINE_START + pattern, 1)


def extract_headline(text: ColumnOrName) -> Column:
    """Return the first bullet within a few lines after the summary heading, or a default."""
    next_lines_pattern = rf"((?:{_NEXT_CONTENT}\V++){{0,{HEADLINE_SEARCH_LINES}}})"
    summary = _extract_first_line_match(
        text, rf"\Q{SUMMARY_HEADING}\E\V*+{next_lines_pattern}"
    )
    bullet = F.get(extract_line_matches(summary, rf"(-(?:\V*{NON_WHITESPACE})?)"), 0)
    headline = F.regexp_replace(bullet, rf"\A-+{WHITESPACE}*", "")
    return F.coalesce(
        F.substring(headline, 1, HEADLINE_LENGTH), F.lit(DEFAULT_HEADLINE)
    )


def classify_risk_level(
    text: ColumnOrName,
    keywords: Mapping[str, Sequence[str]] = RISK_KEYWORDS,
    ignore_headings: bool = False,
) -> Column:
    """Return the most severe risk level with a keyword match anywhere in the text.

    A heading such as ``## 2) 이상 징후`` ("signs of anomalies") contains a MEDIUM keyword, so a
    report with that heading can only be classified as LOW with ``ignore_headings``.
    """
    if ignore_headings:
        text = F.regexp_replace(_prepend_newline(text), rf"{_LINE_START}#\V*+", "")
    lowered = F.lower(text)
    cases = [
        F.when(reduce(or_, (lowered.contains(word) for word in words)), level)
        for level, words in keywords.items()
        if words
    ]
    return F.coalesce(*cases, F.lit(DEFAULT_RISK))


def extract_section_order(text: ColumnOrName) -> Column:
    """Concatenate the numbers of headings ``## 1)`` to ``## 4)`` in order of appearance."""
    return F.array_join(extract_line_matches(text, r"## ([1-4])\)"), "")


def count_section_bullets(text: ColumnOrName, section: int) -> Column:
    """Count the bullets between a numbered section's first heading and the next heading."""
    body = _extract_first_line_match(
        text, rf"## {section}\)\V*+((?:{_NEXT_CONTENT}(?!#)\V*+)*+)"
    )
    return F.array_size(extract_line_matches(body, "(-)"))
