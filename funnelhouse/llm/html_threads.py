"""Detect comment threads by DOM structure on pages whose markup does not label them.

A post is a short byline followed by text, and a thread is a series of posts with the same
structure. Glossaries and interviews can match too, so structure alone never removes article text.
"""

import re
from collections import Counter

from funnelhouse.llm.html_tree import HEADING_TAGS, PART_TAGS, Node

BYLINE_CHARS = 80
MIN_POSTS = 3
# Comment section headings in English, German, French and Spanish, with an optional count.
_COMMENT_HEADING = re.compile(
    r"""[\W\d]* (?:(?:readers?|user)\W+)?
    (?:comments?|responses|replies|kommentare?|commentaires?|comentarios?) [\W\d]*""",
    re.IGNORECASE | re.VERBOSE,
)


def mark_threads(nodes: list[Node]) -> None:
    """Set ``post_shape``, ``posts`` and ``is_discussion`` on the nodes.

    The nodes must be in document order, with their character counts already computed.
    """
    for node in reversed(nodes):
        if node.has_headline or not (node.is_container or node.tag == "li"):
            continue
        children = node.parts()
        elements = [child for child in children if isinstance(child, Node)]
        node.post_shape = _get_post_shape(node, children)
        node.posts = _find_repeated_posts(node, elements)
        node.is_discussion = bool(node.posts) or any(
            child.is_discussion and node.chars - child.chars <= BYLINE_CHARS
            for child in elements
        )


def is_comment_section(node: Node) -> bool:
    """Return whether the node starts with a comment section heading and contains posts."""
    heading = node.heading()
    return (
        heading is not None
        and heading.chars <= BYLINE_CHARS
        and bool(_COMMENT_HEADING.fullmatch(heading.text()))
        and any(
            descendant.post_shape or descendant.is_discussion
            for child in node.elements()
            for descendant in (child, *child.elements())
        )
    )


def _get_post_shape(node: Node, children: list[Node | str]) -> tuple | None:
    """Return the structural key shared by posts in a thread, or None if the node is not a post."""
    if node.tag in PART_TAGS or not children or isinstance(children[0], str):
        return None
    byline, *rest = children
    if not rest:
        return byline.post_shape
    is_paragraph = byline.tag == "p" and not (byline.classes or byline.tags)
    if is_paragraph or byline.tag in HEADING_TAGS or byline.chars > BYLINE_CHARS:
        return None
    next_tag = rest[0].tag if isinstance(rest[0], Node) else ""
    return (
        node.tag,
        node.classes.partition(" ")[0],
        byline.tag,
        byline.classes,
        next_tag,
    )


def _find_repeated_posts(node: Node, elements: list[Node]) -> list[Node]:
    """Return the children with the most common post shape, if they form a thread.

    A thread has at least ``MIN_POSTS`` posts, which together contain most of the node's text.
    """
    shapes = [child.post_shape for child in elements if child.post_shape]
    if len(shapes) < MIN_POSTS:
        return []
    ((most_common_shape, count),) = Counter(shapes).most_common(1)
    posts = [child for child in elements if child.post_shape == most_common_shape]
    is_thread = (
        count >= MIN_POSTS and 2 * sum(post.chars for post in posts) > node.chars
    )
    return posts if is_thread else []
