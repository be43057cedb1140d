"""Parse HTML into an element tree, tolerating malformed input, and classify nodes by markup."""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

from funnelhouse.llm.html_tokens import tokenize_html


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML elements by category.
VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
INLINE_TAGS = _name_set(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s
    samp small span strike strong sub sup time tt u var wbr"""
)
HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
TEXT_BLOCK_TAGS = HEADING_TAGS | _name_set(
    "p pre li dt dd caption figcaption address summary br hr"
)
# Containers that hold part of an article, never the whole article.
PART_TAGS = _name_set("blockquote ul ol dl figure details table thead tbody tr")
NON_PROSE_TAGS = _name_set(
    """script style title template noscript iframe object svg canvas audio video button select
    textarea dialog"""
)
# Elements implicitly closed by a start tag, innermost first. Every block also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

# Tags, ARIA roles and class name keywords that indicate boilerplate.
BOILERPLATE_TAGS = _name_set("nav header footer aside form menu")
BOILERPLATE_ROLES = _name_set(
    "navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar"
)
BOILERPLATE_WORDS = _name_set(
    """ad ads adsense adsbygoogle advert adverts advertisement advertising banner breadcrumb
    breadcrumbs comment comments consent cookie cookies copyright disqus foot footer gdpr header
    login masthead menu modal nav navbar navigation newsletter notice overlay pager pagination popup
    promo recommended related replies reply share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar trending"""
)
# Words allowed alongside boilerplate keywords in an id. Any other word implies a heading anchor.
LAYOUT_WORDS = _name_set(
    "area bar block bottom box container left list main page right section site slot top wrapper"
)
# Class name prefixes that describe the content, as in has-sidebar or tag-cookies.
MODIFIER_WORDS = _name_set("has with without no is tag category")
ARTICLE_WORDS = _name_set("article entry post story")

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Node:
    """An HTML element whose ``children`` are nodes and text fragments, in document order."""

    def __init__(self, tag: str, attributes: dict[str, str], parent: "Node | None"):
        self.tag, self.parent = tag, parent
        self.classes = attributes.get("class", "")
        self.children: list[Node | str] = []
        self.is_container = tag not in INLINE_TAGS and tag not in TEXT_BLOCK_TAGS
        self.is_link = tag == "a" and "href" in attributes
        self.is_main = tag == "main" or attributes.get("role") == "main"
        self.is_hidden = tag in NON_PROSE_TAGS or _is_hidden(attributes)

        self.block = parent.block if tag in INLINE_TAGS else self
        self.in_link = self.is_link or bool(parent and parent.in_link)
        self.in_code = tag in ("pre", "code") or bool(parent and parent.in_code)
        self.in_main = self.is_main or bool(parent and parent.in_main)
        self.article = self if tag == "article" else parent and parent.article
        # By HTML convention, a nested article represents a reader comment.
        is_comment = tag == "article" and parent.article is not None
        self.is_chrome = is_comment or (
            not self.in_code and _is_boilerplate(tag, attributes)
        )

        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.has_headline = self.has_landmark = False
        self.density = self.density_sum = 0.0
        self.densest: Node | None = None
        self.post_shape: tuple | None = None
        self.posts: list[Node] = []
        self.is_discussion = False

    def elements(self) -> list["Node"]:
        return [child for child in self.children if isinstance(child, Node)]

    def parts(self) -> list["Node | str"]:
        """Return the children that contain text. Character counts must already be computed."""
        return [
            child
            for child in self.children
            if (child.chars if isinstance(child, Node) else child.strip())
        ]

    def heading(self) -> "Node | None":
        """Return the heading at the start of this container, if any."""
        first = next(iter(self.parts()), None) if self.is_container else None
        return first if isinstance(first, Node) and first.tag in HEADING_TAGS else None

    def text(self) -> str:
        """Return the text of this node and its direct children."""
        nested = (
            [child] if isinstance(child, str) else child.children
            for child in self.children
        )
        return "".join(
            item for items in nested for item in items if isinstance(item, str)
        )

    def lineage(self) -> Iterator["Node"]:
        """Yield this node and its ancestors, up to the body."""
        node = self
        while node:
            yield node
            node = node.parent

    def subtree(self) -> list["Node"]:
        """Return this node and its descendants in document order, without recursion."""
        nodes, stack = [], [self]
        while stack:
            nodes.append(stack.pop())
            stack += reversed(nodes[-1].elements())
        return nodes

    def heads_article(self) -> bool:
        """Return whether this node contains an article headline rather than the site title."""
        has_article_class = not ARTICLE_WORDS.isdisjoint(_words(self.classes))
        return self.has_headline and (
            has_article_class or self.in_main or self.article is not None
        )


def _words(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(name)]


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style", ""))
    )


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    return (
        tag in BOILERPLATE_TAGS
        or attributes.get("role") in BOILERPLATE_ROLES
        or _has_boilerplate_name(attributes.get("class", ""), attributes.get("id", ""))
    )


@lru_cache(maxsize=4096)
def _has_boilerplate_name(classes: str, element_id: str) -> bool:
    id_words = set(_words(element_id)) - LAYOUT_WORDS
    return (bool(id_words) and id_words <= BOILERPLATE_WORDS) or any(
        not BOILERPLATE_WORDS.isdisjoint(words) and words[0] not in MODIFIER_WORDS
        for words in map(_words, classes.split())
    )


class _TreeBuilder:
    """Builds the element tree, inferring optional end tags and ignoring unmatched ones."""

    def __init__(self):
        self.body = self._current = Node("body", {}, None)
        self._open = Counter()

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag == "a":
            self._close(tag)
        elif (
            tag not in INLINE_TAGS
            and tag not in VOID_TAGS
            and tag not in NON_PROSE_TAGS
        ):
            for tag_to_close in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                if self._current.block.tag == tag_to_close:
                    self._close(tag_to_close)
        node = Node(tag, attributes, self._current)
        self._current.children.append(node)
        if tag not in VOID_TAGS:
            self._current = node
            self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in INLINE_TAGS and tag != "a" and self._current.block is self._current:
            return
        if not self._close(tag) and tag not in INLINE_TAGS:
            self.add_text(" ")

    def add_text(self, text: str) -> None:
        self._current.children.append(text)

    def _close(self, tag: str) -> bool:
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            self._open[self._current.tag] -= 1
            self._current = self._current.parent
        return open_count > 0


def parse_page(html: str) -> Node:
    """Parse a page and return its body, skipping comments and decoding character references."""
    builder = _TreeBuilder()
    for token in tokenize_html(html.removeprefix("\ufeff")):
        if isinstance(token, str):
            builder.add_text(token)
        elif token.attributes is None:
            builder.end(token.name)
        else:
            builder.start(*token)
    return builder.body
