"""Tokenize HTML into tags and text in a single pass.

Crawled pages may be truncated or malicious, and a single page that takes quadratic time stalls its
whole stage. As in a browser, unterminated markup is therefore never rescanned: an unclosed tag,
comment or script extends to the end of the page.
"""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Elements whose content is not parsed as markup.
RAW_TEXT_TAGS = ("script", "style", "textarea", "title")

_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE
_VALUE = r"""(?: "[^"]*+" | '[^']*+' | [^\s>]*+ )"""
_MARKUP = re.compile(
    rf"""<(?:
        (?P<slash>/?) (?P<name>[a-z][^\s/>]*+) (?P<attributes>(?: [^>=]++ | =\s*+{_VALUE} )*+) >?
        | !-- (?: -?> | .*? (?: --!?> | \Z ) )
        | [!?/] [^>]*+ >?
    )""",
    _FLAGS,
)
_ATTRIBUTE = re.compile(rf"([^\s/=]++) (?: \s*+=\s*+ ({_VALUE}) )?", _FLAGS)
_SELF_CLOSING = re.compile(r"""[\s"']?/""", _FLAGS)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}[\s/>] | \Z", _FLAGS) for name in RAW_TEXT_TAGS
}
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Tag(NamedTuple):
    """A start tag, or an end tag if ``attributes`` is None. Names are lowercase."""

    name: str
    attributes: dict[str, str] | None


def tokenize_html(html: str) -> Iterator[Tag | str]:
    """Yield tags and decoded text in order, skipping comments and ``RAW_TEXT_TAGS`` content."""
    position = 0
    while match := _MARKUP.search(html, position):
        if position < match.start():
            yield _decode_entities(html[position : match.start()])
        position = match.end()
        slash, name, attributes = match.groups()
        if name is None:
            continue
        name = name.lower()
        if not slash:
            yield Tag(name, _parse_attributes(attributes))
        if slash or _SELF_CLOSING.fullmatch(attributes[-2:]):
            yield Tag(name, None)
        elif name in RAW_TEXT_TAGS:
            position = _RAW_TEXT_END[name].search(html, position).start()
    if position < len(html):
        yield _decode_entities(html[position:])


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value for duplicate names."""
    pairs = reversed(_ATTRIBUTE.findall(source))
    return {name.lower(): _decode_entities(value.strip("\"'")) for name, value in pairs}


def _decode_entities(text: str) -> str:
    # Truncate long decimal references: Python's int conversion rejects thousands of digits,
    # and no valid code point has more than seven.
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
