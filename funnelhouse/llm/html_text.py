"""Extract the main text of web pages by composite text density (Sun, Song and Liao, SIGIR 2011).

A node's density is its characters per tag, penalised by its link ratio. Its density sum is the
total density of its children, and peaks at the node containing the article's paragraphs. The lowest
density on the path from the body to that node is the threshold for additional content regions.

Density cannot distinguish a long comment or notice from a paragraph. Boilerplate identified by the
markup is therefore removed before scoring, and an unlabelled comment thread contributes only the
mean score of its posts.
"""

import math
from statistics import fmean

import pyarrow as pa
from pyspark.sql import DataFrame

from funnelhouse.llm.html_threads import is_comment_section, mark_threads
from funnelhouse.llm.html_tree import (
    HEADING_TAGS,
    INLINE_TAGS,
    PART_TAGS,
    Node,
    parse_page,
)
from funnelhouse.llm.tasks import annotate, text_or_empty

# Density sum multiplier for containers that the markup identifies as main content.
LANDMARK_WEIGHT = 4
# Minimum fraction of the highest density sum for an unrelated container to count as content.
SUBSTANTIAL_SHARE = 0.5
# Link text ratios above which a container is treated as a link list or as non-prose, respectively.
MAX_LINK_SHARE = 0.7
PROSE_LINK_SHARE = 0.3


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add ``text`` (the article's blocks in order, joined by single spaces) and ``n_chars``.

    Each page is processed independently and in full, with no shuffle. Null, empty and
    boilerplate-only pages produce an empty string. Unicode spaces are treated as whitespace.
    """

    def extract_batch(html_batch: pa.Array) -> list[pa.Array]:
        texts = [extract_page_text(html) for html in html_batch.to_pylist()]
        return [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]

    return annotate(
        pages, extract_batch, "text string, n_chars long", text_or_empty(html_column)
    )


def extract_page_text(html: str) -> str:
    body = parse_page(html)
    _remove_declared_boilerplate(body)
    compute_densities(body)
    return _extract_region_text(body, _find_content_regions(body)) if body.chars else ""


def _compute_node_counts(nodes: list[Node]) -> None:
    """Aggregate character, tag and link counts for each node's subtree, bottom-up."""
    for node in reversed(nodes):
        node.chars = node.link_chars = node.tags = node.link_tags = 0
        node.has_headline, node.has_landmark = node.tag == "h1", node.is_main
        for child in node.children:
            if isinstance(child, str):
                node.chars += len(child.strip())
            elif not child.is_hidden:
                node.chars += child.chars
                node.link_chars += child.link_chars
                node.tags += child.tags + 1
                node.link_tags += child.link_tags + child.is_link
                node.has_headline |= child.has_headline
                node.has_landmark |= child.has_landmark
        node.has_landmark |= node.tag == "article" and node.has_headline
        if node.in_link:
            node.link_chars = node.chars


def _remove_declared_boilerplate(body: Node) -> None:
    """Remove hidden nodes, and any nodes marked as boilerplate that do not wrap the article."""
    nodes = body.subtree()
    _compute_node_counts(nodes)
    mark_threads(nodes)

    def is_article_wrapper(node: Node) -> bool:
        if node.has_landmark or node.heads_article():
            return True
        if node.has_headline:
            return 2 * node.chars > body.chars
        return node.tag == "form" and node.chars == body.chars and node.link_tags > 0

    for node in nodes:
        for index, child in enumerate(node.children):
            if isinstance(child, Node):
                is_boilerplate = child.is_chrome or is_comment_section(child)
                if child.is_hidden or (
                    is_boilerplate and not is_article_wrapper(child)
                ):
                    node.children[index] = (
                        "" if child.is_hidden or child.tag in INLINE_TAGS else " "
                    )


def composite_density(
    chars, tags, link_chars, link_tags, page_link_ratio: float
) -> float:
    """Return characters per tag with a logarithmic link penalty. Zero divisors count as one."""
    if not chars:
        return 0.0
    non_link_chars = max(chars - link_chars, 1)
    tags = max(tags, 1)
    link_chars = max(link_chars, 1)
    link_tags = max(link_tags, 1)
    base = math.log(
        chars / non_link_chars * link_chars + page_link_ratio * chars + math.e
    )
    return chars / tags * math.log(chars / link_chars * tags / link_tags, base)


def compute_densities(body: Node) -> None:
    """Compute each node's density, its density sum and the ``densest`` container in its subtree."""
    nodes = body.subtree()
    _compute_node_counts(nodes)
    mark_threads(nodes)
    link_ratio = body.link_chars / max(body.chars, 1)
    for node in reversed(nodes):
        node.density = composite_density(
            node.chars, node.tags, node.link_chars, node.link_tags, link_ratio
        )
        candidates = []
        posts = set(() if node.article else node.posts)
        for child in node.children:
            if isinstance(child, str):
                if not node.in_link:
                    node.density_sum += composite_density(
                        len(child.strip()), 0, 0, 0, link_ratio
                    )
            elif child not in posts:
                node.density_sum += 0 if child.is_discussion else child.density
                candidates += [child.densest] if child.densest else []
        if node.is_container:
            if node.article or node.in_main or _has_headline_and_text(node):
                node.density_sum *= LANDMARK_WEIGHT
            candidates.append(node)
        if posts:
            node.density_sum += fmean(post.density_sum for post in node.posts)
        node.densest = max(candidates, key=_content_rank_key, default=None)


def _has_headline_and_text(node: Node) -> bool:
    """Return whether the node has both an ``h1`` and a ``p`` as direct children."""
    return {"h1", "p"} <= {child.tag for child in node.elements()}


def _content_rank_key(node: Node) -> tuple[bool, float]:
    """Rank nodes in a headlined article above any other text (e.g. comments), then by score."""
    return bool(node.article and node.article.has_headline), node.density_sum


def _find_content_regions(body: Node) -> set[Node]:
    """Return the subtree with the highest density sum and the other regions of the same article."""
    best = body.densest
    threshold = min(node.density for node in best.lineage())
    content_root = _find_enclosing_container(best)
    regions = {
        content_root,
        *_find_preceding_headline(content_root),
        *_find_matching_siblings(content_root),
    }

    ancestors = set(content_root.lineage())
    stack = [body]
    allow_unmarked_regions = not content_root.article and not content_root.has_headline
    while stack:
        node = stack.pop()
        if node is content_root or node.densest is None or node.density < threshold:
            continue
        stack += [] if node.is_discussion else node.elements()
        candidate = node.densest
        is_content = _has_same_tag_and_classes(candidate, best) or (
            allow_unmarked_regions and _is_content_candidate(candidate, best)
        )
        if is_content and candidate not in ancestors:
            regions.add(candidate)
    return regions


def _is_content_candidate(node: Node, best: Node) -> bool:
    """Return whether a container is prose and scores high enough to be part of the article."""
    is_prose = (
        not node.is_discussion and node.link_chars <= PROSE_LINK_SHARE * node.chars
    )
    return is_prose and node.density_sum >= SUBSTANTIAL_SHARE * best.density_sum


def _find_enclosing_container(node: Node) -> Node:
    """Return the enclosing article, or the nearest container, skipping lists, tables and quotes."""
    if node.article:
        return node.article
    for ancestor in node.lineage():
        if ancestor.is_container and (
            ancestor.tag not in PART_TAGS or ancestor.parent.parent is None
        ):
            return ancestor


def _has_same_tag_and_classes(left: Node, right: Node) -> bool:
    is_distinctive = bool(left.classes) or left.tag == "section"
    return is_distinctive and (left.tag, left.classes) == (right.tag, right.classes)


def _find_matching_siblings(content_root: Node) -> list[Node]:
    """Return siblings with the same tag and classes as the content root, regardless of length."""
    if content_root.parent is None or (
        content_root.article and content_root.has_headline
    ):
        return []
    return [
        sibling
        for sibling in content_root.parent.elements()
        if _has_same_tag_and_classes(sibling, content_root)
    ]


def _find_preceding_headline(content_root: Node) -> list[Node]:
    """Return the headline, if any, preceding the content root or its wrappers that add no text."""
    wrapper = content_root
    while wrapper.parent and wrapper.parent.chars == content_root.chars:
        wrapper = wrapper.parent
    if content_root.has_headline or wrapper.parent is None:
        return []
    siblings = wrapper.parent.elements()
    preceding = siblings[: siblings.index(wrapper)]
    h1_nodes = (
        node for sibling in preceding for node in sibling.subtree() if node.tag == "h1"
    )
    fallback_headings = (
        []
        if content_root.heading()
        else [node for node in preceding if node.tag in HEADING_TAGS]
    )
    return [node for node in (*fallback_headings, *h1_nodes) if not node.link_chars][
        -1:
    ]


def _extract_region_text(body: Node, regions: set[Node]) -> str:
    """Return the text inside ``regions``, excluding link lists."""
    fragments, stack = [], [(body, False)]
    while stack:
        node, in_region = stack.pop()
        if isinstance(node, str):
            fragments.append(node if in_region else " ")
            continue
        in_region = in_region or node in regions
        if node.tag not in INLINE_TAGS:
            fragments.append(" ")
            stack.append((" ", in_region))
        if not (in_region and _is_link_list(node)):
            stack += [(child, in_region) for child in reversed(node.children)]
    return " ".join("".join(fragments).split())


def _is_link_list(node: Node) -> bool:
    """Return whether a container is mostly links and has no mostly unlinked child paragraph."""
    if not node.is_container or node.link_chars <= MAX_LINK_SHARE * node.chars:
        return False
    return not any(
        child.tag == "p" and 2 * child.link_chars < child.chars
        for child in node.elements()
    )
