"""Synthetic web pages with random layouts, each with one article surrounded by boilerplate."""

import random
from typing import NamedTuple

from tests.llm.corpora import random_text

SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "story": "article",
    "comments": "section",
}


class Page(NamedTuple):
    html: str
    article: str


class _PageBuilder:
    """Builds HTML fragments for one page. ``naming_style`` sets how descriptive the markup is."""

    def __init__(self, seed: int, naming_style: str):
        self.draw = random.Random(seed)
        self.naming = naming_style
        self._opaque_names: dict[str, str] = {}

    def words(self, min_words: int, max_words: int) -> str:
        return random_text(
            self.draw.randint(min_words, max_words), self.draw.randrange(10**9)
        )

    def box(self, section_name: str, content: str) -> str:
        if self.naming == "semantic" and (tag := SEMANTIC_TAGS.get(section_name)):
            return f"<{tag}>{content}</{tag}>"
        if self.naming == "opaque":
            section_name = self._opaque_names.setdefault(
                section_name, f"c{len(self._opaque_names)}"
            )
        class_attr = "" if self.naming == "none" else f' class="{section_name}"'
        return f"<div{class_attr}>{content}</div>"

    def link(self, max_words: int = 2) -> str:
        return f'<a href="/x">{self.words(1, max_words)}</a>'

    def links(self, max_words: int = 2) -> str:
        items = (
            f"<li>{self.link(max_words)}</li>" for _ in range(self.draw.randint(3, 9))
        )
        return f"<ul>{''.join(items)}</ul>"

    def comments(self, count: int) -> str:
        byline = self.draw.choice(
            [
                "<b>{}</b>",
                '<a href="/u">{}</a> <time>3 May</time>',
                "<div><span>{}</span></div>",
            ]
        )
        posts = [
            f"{byline.format(self.words(1, 2))}<p>{self.words(8, 90)}</p>"
            for _ in range(count)
        ]
        divs_html = "".join(self.box("comment", post) for post in posts)
        list_html = "<ol>" + "".join(f"<li>{post}</li>" for post in posts) + "</ol>"
        heading = f"<h3>{self.words(1, 2)}</h3>"
        return self.box("comments", heading + self.draw.choice([divs_html, list_html]))


def random_page(seed: int, naming_style: str) -> Page:
    """Generate a random page and its expected article text.

    ``naming_style`` is 'semantic' (HTML5 tags), 'telling' (descriptive class names), 'opaque'
    (obfuscated class names) or 'none' (no class names).
    """
    builder = _PageBuilder(seed, naming_style)
    rng = builder.draw
    words = builder.words
    box = builder.box
    link = builder.link
    heading_tag = rng.choice(["h1", "h1", "h2", ""])
    block_tag = rng.choice(["p", "p", "div"])
    n_comments = rng.choice([0, 1, 3, 12])
    n_paragraphs = rng.choice([2, 3, 6, 12])
    title = [words(3, 9)] if heading_tag else []
    paragraphs = [words(20, 110) for _ in range(n_paragraphs)]

    blocks = [f"<{block_tag}>{text}</{block_tag}>" for text in paragraphs]
    if rng.random() < 0.5:
        blocks.insert(1, box("ad", link(8)))
    body = "".join(blocks)
    nesting = rng.choice(["flat", "wrapped"])
    body = box("text", body) if nesting == "wrapped" else body
    article = box(
        "story",
        "".join(f"<{heading_tag}>{text}</{heading_tag}>" for text in title) + body,
    )
    main_column = box(
        "column", article + (builder.comments(n_comments) if n_comments else "")
    )
    sidebar = box(
        "sidebar", f"<h3>{words(1, 3)}</h3><p>{words(8, 25)}</p>{builder.links(7)}"
    )
    parts = [
        box("notice", f"<p>{words(15, 35)} {link()}</p><button>OK</button>"),
        box("header", link() + box("menu", builder.links())),
        box("page", "".join(rng.sample([main_column, sidebar], 2))),
        f"<form><label>{words(3, 12)}</label><input></form>",
        box("footer", f"<p>{words(5, 20)}</p>{builder.links()}"),
    ]
    return Page(f"<body>{''.join(parts)}</body>", " ".join([*title, *paragraphs]))
