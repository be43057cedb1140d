"""Tests for extracting the main text from HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelhouse.llm import queries
from funnelhouse.llm.html_text import (
    composite_density,
    extract_main_text,
    extract_page_text,
)
from tests.llm.corpora import (
    create_df,
    random_text,
    collect_row_counts,
    with_conflicting_columns,
)
from tests.llm.page_layouts import random_page

FIRST = random_text(60, 1)
SECOND = random_text(45, 2)
NOISE = random_text(15, 3)
PARAGRAPHS = f"<p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
STORY = f"<h1>Title</h1>{PARAGRAPHS}"
STORY_TEXT = f"Title {FIRST} Short. {SECOND}"
LINKS = "<ul>" + '<li><a href="/x">Other page</a>' * 8 + "</ul>"
COMMENTS = f"<div><b>reader</b><p>{random_text(200, 4)}</p></div>" * 6
SHORT_COMMENTS = f"<div><b>reader</b><p>{random_text(50, 5)}</p></div>" * 40

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{STORY}</article>"
    f"<aside><p>{NOISE}</aside><footer>{NOISE}</footer>",
    "unnamed boxes": f"<div>{LINKS}</div><div>{NOISE}</div><div><div>{STORY}</div>"
    f"<div><h3>More</h3>{LINKS}</div></div><div><p>{NOISE}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{STORY}<td>{NOISE}<tr><td>{NOISE}</table>",
    "long comments": f'<div>{STORY}</div><div id="comments">{COMMENTS}</div>',
    "unnamed comments": f"<article>{STORY}</article><div>{COMMENTS}</div>",
    "nothing named": f"<div><h2>Title</h2>{PARAGRAPHS}</div><div>{SHORT_COMMENTS}</div>",
    "captioned comments inside": f"<article>{STORY}<div><h3>6 Comments</h3>{COMMENTS}</div>",
    "lesser headline outside": f"<div><h2>Title</h2><div><div>{PARAGRAPHS}</div></div></div>",
    "named posts beside": f"<div>{NOISE}</div><div><h2>Title</h2>{PARAGRAPHS}</div>"
    + COMMENTS.replace("<div>", '<div class="comment">'),
    "unnamed posts beside": f"<main><div><h2>Title</h2>{PARAGRAPHS}</div>{SHORT_COMMENTS}</main>",
    "chrome inside": f'<article><header><h1>Title</h1></header><div class="adSlot">{NOISE}</div>'
    f"{PARAGRAPHS}{LINKS}<form>{NOISE}</form><article>{NOISE}</article><p hidden>{NOISE}</article>",
    "wrappers": f'<form><div class="sidebar-layout"><nav>{LINKS}</nav>'
    f"<div>{STORY}</div></div></form>",
    "headline outside": f"<div>{LINKS}</div><div><h1>Title</h1><div>{PARAGRAPHS}</div>"
    f"<div><div><b>reader</b><p>{NOISE}</p></div></div></div>",
    "split": f'<div class="t"><h1>Title</h1><p>{FIRST}</div><div>{LINKS}</div>'
    f'<div class="t"><p>Short.</div><div class="t"><p>{SECOND}</div>',
    "sections": f"<main><h1>Title</h1><div><p>{FIRST}</div><p>Short."
    f"<div><p>{SECOND}</div></main>{NOISE}",
    "line breaks": f"<div>{LINKS}</div><div>Title<br>{FIRST}<br><br>Short.<br>{SECOND}</div>",
    "bare": f"<title>Tab</title>{LINKS}{STORY}<script>let a = '</p>'</script><!-- {NOISE} -->",
    "unclosed menu": f"<nav>{LINKS}<article>{STORY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]) == STORY_TEXT


@pytest.mark.parametrize(
    "naming, share", [("semantic", 1), ("telling", 1), ("opaque", 0.95), ("none", 0.95)]
)
def test_meets_minimum_exact_match_rate_on_random_layouts(naming, share):
    pages = [random_page(seed, naming) for seed in range(1000, 1300)]
    assert sum(
        extract_page_text(page.html) == page.article for page in pages
    ) >= share * len(pages)


@pytest.mark.parametrize("box", ["article", "div"])
def test_preserves_glossary_and_article_section_titled_comments(box):
    glossary = "<ul>" + f"<li><b>term</b><p>{NOISE}</p></li>" * 4 + "</ul>"
    section = f"<section><h2>Comments</h2><p>{NOISE}</p></section>"
    page = f"<div>{LINKS}</div><{box}>{STORY}{glossary}{section}</{box}>"
    assert extract_page_text(page) == " ".join(
        [STORY_TEXT, *["term", NOISE] * 4, "Comments", NOISE]
    )


def test_preserves_all_posts_on_thread_only_page():
    page = f"<div>{LINKS}</div><div>{SHORT_COMMENTS}</div><div>{NOISE}</div>"
    assert extract_page_text(page) == " ".join(["reader", random_text(50, 5)] * 40)


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<p>a&amp;lt;b &#x41;&#66;&nbsp;\n c<b>d<p>e</b>f <a href=x>g</a><br>h</p><ul><li>i<li>j"
    assert extract_page_text(page) == "a&lt;b AB cd ef g h i j"


def test_links_and_tags_reduce_text_density():
    baseline_density = composite_density(400, 4, 0, 0, 0.2)
    assert (
        baseline_density
        > composite_density(400, 40, 0, 0, 0.2)
        > composite_density(400, 40, 390, 20, 0.2)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*re.findall("<[^>]*>", "".join(LAYOUTS.values())), *"<>&#x![ "]
        )
    )
)
def test_returns_normalized_text_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_query_extracts_all_sample_articles(spark, data_dir, sample):
    def build_expected_row(page):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return page["page_id"], page["url"], text, len(text)

    assert collect_row_counts(
        queries.page_main_texts(spark, data_dir)
    ) == collect_row_counts(map(build_expected_row, sample("pages")))


def test_density_alone_finds_most_sample_articles(sample):
    pages = [page["html"] for page in sample("pages")]
    non_semantic_pages = [
        re.sub(r'(?<=[</])(nav|article|footer|div class="ad")>', "div>", page)
        for page in pages
    ]
    extracted_texts = [
        extract_page_text(page.replace("h1>", "p>")) for page in non_semantic_pages
    ]
    assert sum(
        text == extract_page_text(page) for text, page in zip(extracted_texts, pages)
    ) >= 0.95 * len(pages)


def test_extract_main_text_handles_edge_cases(spark):
    long_text = random_text(300_000, 5)
    cases = [
        (None, ""),
        ("", ""),
        (LINKS, ""),
        *[("no markup 🙂", "no markup 🙂")] * 2,
        (f"<p>{long_text}", long_text),
        ("<div><b>" * 20_000 + "deep", "deep"),
        (f"<![bogus]>a&#{'9' * 5000};", "a�"),
    ]
    pages_df = create_df(
        spark,
        [(None, page, "old") for page, _ in cases],
        "page_id long, html string, text string",
    )
    actual_df = extract_main_text(with_conflicting_columns(pages_df)).select(
        "text", "n_chars"
    )
    assert collect_row_counts(actual_df) == collect_row_counts(
        (text, len(text)) for _, text in cases
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
