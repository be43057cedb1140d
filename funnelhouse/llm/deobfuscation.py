"""Transducers that deobfuscate identifiers and map each character back to its source span."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import cache
from html import unescape
from urllib.parse import unquote

# Cyrillic and Greek homoglyphs, mapped to the Latin letters they resemble.
HOMOGLYPH_LETTERS = {
    "аеіјорсухѕԁһԛԝ": "aeijopcyxsdhqw",
    "АВЕІЈКМНОРСТУХЅ": "ABEIJKMHOPCTYXS",
    "αικνορυ": "aikvopu",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
}
# Ideographic full stops, the minus sign, and the text and emoji variation selectors.
HOMOGLYPH_MARKS = {"。": ".", "｡": ".", "−": "-", "\ufe0e": "", "\ufe0f": ""}
# Remove invisible characters and keycaps, and replace all spaces and dashes with their ASCII forms.
REPLACEMENT_BY_CATEGORY = {"Cf": "", "Me": "", "Zs": " ", "Pd": "-"}
MAX_HOMOGLYPH_CODE_POINT = 0x1FBFF

# English number words.
UNITS = "one two three four five six seven eight nine".split()
TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
NUMBER_WORDS = {
    "zero": 0,
    "oh": 0,
    **dict(zip(UNITS + TEENS, range(1, 20))),
    **dict(zip(TENS, range(20, 100, 10))),
}
REPEATS = {"double": 2, "triple": 3}

_FLAGS = re.IGNORECASE | re.ASCII
_WORD_START, _WORD_END = r"(?u:\b)(?<!['’])", r"(?u:\b)"


def _any_word_pattern(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(words)}){_WORD_END}"


_UNIT, _DIGIT = _any_word_pattern(UNITS), _any_word_pattern(["zero", "oh", *UNITS])
_TWO_DIGITS = (
    rf"(?:{_any_word_pattern(TENS)}(?:[ -]{_UNIT})?|{_any_word_pattern(TEENS)})"
)
# "Two hundred five" is 205, but "eight hundred five five five" is 800 555.
_HUNDREDS = rf"{_UNIT} hundred{_WORD_END}(?: (?:and )?(?:{_TWO_DIGITS}|{_UNIT}(?![ -]{_DIGIT})))?"
_NUMBER = (
    rf"(?:{_any_word_pattern(REPEATS)} {_DIGIT}|{_HUNDREDS}|{_TWO_DIGITS}|{_DIGIT})"
)

_GAP = r"\s{1,3}"
_OPENING, _CLOSING = r"[\[({<] {0,3}", r" {0,3}[\])}>]"
_BRACKETED_AT = rf" {{0,3}}{_OPENING}(?:at|@){_CLOSING} {{0,3}}"
_BRACKETED_DOT = rf" {{0,3}}{_OPENING}(?:dot|period|\.){_CLOSING} {{0,3}}"
_SPOKEN_DOT = rf"(?:{_GAP}dot{_GAP}|_dot_|-dot-)"
_OBFUSCATED_DOMAIN = re.compile(
    rf"[a-z0-9-]+(?:\.[a-z0-9-]+)*(?:{_BRACKETED_DOT}|{_SPOKEN_DOT})[a-z0-9]", _FLAGS
)
# Context patterns that confirm an ambiguous match, searched in the preceding ``_LOOKBEHIND_CHARS``.
_MAILBOX_NAME = re.compile(r"[a-z][._+0-9][a-z0-9._+-]*(?<![._+-])\Z", _FLAGS)
_EMAIL_CONTEXT = re.compile(
    r"\be?mail(?: address| me| us)?(?::| me at| us at) ?\w+\Z", _FLAGS
)
_SPACED_DOMAIN = re.compile(
    rf"(?: @ |{_BRACKETED_AT})[a-z0-9-]+(?: \. [a-z0-9-]+)*\Z", _FLAGS
)
_LOOKBEHIND_CHARS = 64


@dataclass
class Alignment:
    """The edit offsets of one pass. Each extent is ``(output_end, source_start, source_end)``."""

    starts: list[int] = field(default_factory=list)
    extents: list[tuple[int, int, int]] = field(default_factory=list)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, position: int) -> tuple[int, int]:
        """Return the source span of the output character at ``position``."""
        if edits_before := bisect_right(self.starts, position):
            end, source_start, source_end = self.extents[edits_before - 1]
            if position < end:
                return source_start, source_end
            position += source_end - end
        return position, position + 1


@dataclass(frozen=True)
class Transducer:
    """Rewrites each match of ``pattern`` and leaves all other text unchanged."""

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, Alignment]:
        alignment, length_delta = Alignment(), 0

        def rewrite_and_record(found: re.Match) -> str:
            nonlocal length_delta
            replacement = self.rewrite(found)
            if replacement != found[0]:
                start = found.start() + length_delta
                alignment.starts.append(start)
                alignment.extents.append((start + len(replacement), *found.span()))
                length_delta += len(replacement) - len(found[0])
            return replacement

        return self.pattern.sub(rewrite_and_record, text), alignment


@dataclass(frozen=True)
class NormalisedText:
    """The output of a transducer cascade, with alignments back to the source text."""

    text: str
    alignments: Sequence[Alignment]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        for alignment in reversed(self.alignments):
            start, end = alignment.source_span(start, end)
        return start, end


def _normalise_character(character: str) -> str:
    if character.isdigit():
        return str(unicodedata.digit(character))
    category = unicodedata.category(character)
    nfkc_form = unicodedata.normalize("NFKC", character)
    is_ascii_char = len(nfkc_form) == 1 and nfkc_form.isascii()
    return (
        nfkc_form if is_ascii_char else REPLACEMENT_BY_CATEGORY.get(category, character)
    )


@cache
def homoglyphs() -> dict[str, str]:
    """Map homoglyphs to their ASCII equivalents and ignorable characters to the empty string."""
    characters = map(chr, range(0x80, MAX_HOMOGLYPH_CODE_POINT + 1))
    table = {
        char: mapped
        for char in characters
        if (mapped := _normalise_character(char)) != char
    }
    for non_latin, latin in HOMOGLYPH_LETTERS.items():
        table |= zip(non_latin, latin, strict=True)
    return table | HOMOGLYPH_MARKS


def _rewrite_spelled_number(found: re.Match) -> str:
    words = re.split("[ -]", found[1].lower())
    if words[0] in REPEATS:
        return str(NUMBER_WORDS[words[1]]) * REPEATS[words[0]]
    value = 0
    for word in words:
        value = value * 100 if word == "hundred" else value + NUMBER_WORDS.get(word, 0)
    return str(value)


def _is_preceded_by(pattern: re.Pattern, found: re.Match) -> bool:
    return bool(
        pattern.search(
            found.string, max(found.start() - _LOOKBEHIND_CHARS, 0), found.start()
        )
    )


def _rewrite_spaced_dot(found: re.Match) -> str:
    """Collapse a spaced dot between digits or in a domain. Elsewhere it may end a sentence."""
    adjacent_chars = found.string[found.start() - 1] + found.string[found.end()]
    return (
        "."
        if adjacent_chars.isdigit() or _is_preceded_by(_SPACED_DOMAIN, found)
        else found[0]
    )


def _rewrite_spoken_at(found: re.Match) -> str:
    """Replace a bare "at" with "@" only in an email context. "Look at example.com" is unchanged."""
    text = found.string
    is_obfuscated = (
        _OBFUSCATED_DOMAIN.match(text, found.end())
        or _is_preceded_by(_MAILBOX_NAME, found)
        or _is_preceded_by(_EMAIL_CONTEXT, found)
        or (found[0].strip() == "AT" and text[found.start() - 1].islower())
    )
    return "@" if is_obfuscated else found[0]


def _compile_rule(pattern: str, rewrite: Callable[[re.Match], str]) -> Transducer:
    return Transducer(re.compile(pattern, _FLAGS), rewrite)


CASCADE = (
    _compile_rule(
        r"&(?:#[0-9]{1,7}|#x[0-9a-f]{1,6}|commat|period);",
        lambda found: unescape(found[0]),
    ),
    _compile_rule(r"%(?:40|2e|2b)", lambda found: unquote(found[0])),
    _compile_rule(r"[^\x00-\x7f]", lambda found: homoglyphs().get(found[0], found[0])),
    _compile_rule(
        r"(?<!\S)[a-z0-9](?: [a-z0-9._+@-](?![a-z0-9])){6,}",
        lambda found: found[0].replace(" ", "") if "@" in found[0] else found[0],
    ),
    _compile_rule(
        rf"{_WORD_START}(?=[a-z])({_NUMBER})(?:[\s,-]{{1,3}}(?={_NUMBER}))?",
        _rewrite_spelled_number,
    ),
    _compile_rule(r"\bplus ?(?=[0-9])", lambda _: "+"),
    _compile_rule(r" (?<=[a-z0-9] )\. (?=[a-z0-9])", _rewrite_spaced_dot),
    _compile_rule(
        rf"{_BRACKETED_AT}|(?<=[a-z0-9])(?:{_GAP}@{_GAP}|_at_|-at-)(?=[a-z0-9])",
        lambda _: "@",
    ),
    _compile_rule(rf"(?<=[a-z0-9]){_GAP}at{_GAP}(?=[a-z0-9])", _rewrite_spoken_at),
    _compile_rule(
        rf"{_BRACKETED_DOT}|(?<=[a-z0-9]){_SPOKEN_DOT}(?=[a-z0-9])|(?<=[0-9]) point (?=[0-9])",
        lambda _: ".",
    ),
)


@cache
def disguise_hint() -> str:
    """Return an RE2 prefilter matching any text that may have an identifier with no digit or ``@``.

    Spelled-out numbers are detected by adjacent number words. A bare "at" matches only if the next
    word is followed by a literal or obfuscated dot.
    """
    homoglyph_chars = "".join(sorted(homoglyphs()))
    number_word = f"(?:{'|'.join([*NUMBER_WORDS, *REPEATS, 'hundred'])})"
    number_sequence = rf"\b{number_word}\W+(?:{number_word}|dot|period|point)\b"
    domain = rf"[a-z0-9-]+(?:\.[a-z0-9]| *{_OPENING}|[\s\v_-]+dot)"
    at_signs = rf"&commat;|{_OPENING}at|[_-]at[_-]|[\s\v]at[\s\v]+{domain}"
    return rf"[{homoglyph_chars}]|(?i:{number_sequence}|{at_signs})"


def normalise(text: str, cascade: Sequence[Transducer] = CASCADE) -> NormalisedText:
    alignments = []
    for transducer in cascade:
        text, alignment = transducer.apply(text)
        if alignment.starts:
            alignments.append(alignment)
    return NormalisedText(text, alignments)
