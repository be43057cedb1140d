"""Detect plain and obfuscated PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the raw text, and again after normalising homoglyphs, spelled-out digits and
at/dot obfuscation. Spans from the second pass are mapped back to offsets in the source text.
Offsets are in code points, and ends are exclusive. A match that fails validation is not retried.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from funnelhouse.llm.deobfuscation import disguise_hint, normalise
from funnelhouse.llm.tasks import annotate

PII_KINDS = ("email", "ip", "card", "phone")
CARD_DIGITS = range(12, 20)
PHONE_DIGITS = range(9, 16)

# Anchor email matching at the @ and IP matching at the start of a number. This gives the same
# matches as the naive patterns, which take quadratic time on a long run of letters or digits.
_MAILBOX_CHARACTER = re.compile(r"[A-Za-z0-9._%+-]")
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOP_LEVEL_DOMAIN = re.compile(r"\.[A-Za-z]{2,}\Z")

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool = False


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + doubled_sum) % 10 == 0


def _is_octet(part: str) -> bool:
    significant_digits = part.lstrip("0")
    return len(significant_digits) <= 3 and int(significant_digits or 0) <= 255


def _find_plain_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches for each kind of PII."""
    previous_end = 0
    for match in _AT_DOMAIN.finditer(text):
        start = match.start()
        while start > previous_end and _MAILBOX_CHARACTER.match(text, start - 1):
            start -= 1
        if start < match.start():
            yield Span("email", start, match.end())
            previous_end = match.end()
    for match in _IP.finditer(text):
        if all(map(_is_octet, match[0].split("."))):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        if len(digits := _extract_digits(match[0])) in CARD_DIGITS and _passes_luhn(
            digits
        ):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if len(_extract_digits(match[0])) in PHONE_DIGITS:
            yield Span("phone", *match.span())


def find_spans(text: str) -> list[Span]:
    """Return all plain spans and obfuscated spans that add coverage, sorted by start, then kind."""
    spans = list(_find_plain_spans(text))
    normalised = normalise(text)
    if normalised.alignments:
        covered = {
            (span.kind, offset)
            for span in spans
            for offset in range(span.start, span.end)
        }
        for kind, start, end, _ in _find_plain_spans(normalised.text):
            if kind == "email" and not _TOP_LEVEL_DOMAIN.search(
                normalised.text, start, end
            ):
                continue
            start, end = normalised.source_span(start, end)
            if any((kind, offset) not in covered for offset in range(start, end)):
                spans.append(Span(kind, start, end, disguised=True))
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def _find_spans_batch(texts: pa.Array) -> list[list[Span]]:
    """Return the PII spans for each text in a batch.

    Every identifier contains a digit or ``@``, possibly obfuscated, so a fast prefilter skips
    texts that cannot match.
    """
    candidate_mask = pc.match_substring_regex(
        texts, f"[0-9@]|{disguise_hint()}"
    ).to_pylist()
    return [
        find_spans(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``disguised`` flag of each PII match.

    Null or empty texts have no spans. Rows are processed independently, with no shuffle.
    """
    spans_schema = (
        "spans array<struct<kind: string, start: long, end: long, disguised: boolean>>"
    )
    return annotate(
        docs,
        lambda texts: [pa.array(_find_spans_batch(texts), pa.list_(_SPAN_TYPE))],
        spans_schema,
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``redacted``: the text with PII replaced by tags like ``[EMAIL]``, merging overlaps."""

    def redact_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                map(_redact_spans, texts.to_pylist(), _find_spans_batch(texts)),
                pa.string(),
            )
        ]

    return annotate(docs, redact_batch, "redacted string")


def _redact_spans(text: str, spans: list[Span]) -> str:
    fragments, position = [], 0
    for span in spans:
        if span.start >= position:
            fragments += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*fragments, text[position:]])
