"""Tests for HTML tokenization. The malformed pages are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelhouse.llm.html_text import extract_page_text
from funnelhouse.llm.html_tokens import Tag, tokenize_html

FRAGMENTS = [
    *"<>/=\"' &#;!-?a1",
    "<p",
    "<!--",
    "-->",
    "<script>",
    "</script",
    "<![",
    "<article>",
]


@pytest.mark.parametrize(
    "html, expected",
    [
        ("a < b &lt;p&gt; <3", ["a < b <p> <3"]),
        ("<P CLASS='a>b' class=c hidden>", [Tag("p", {"class": "a>b", "hidden": ""})]),
        ("<a href = /x/>y</A >", [Tag("a", {"href": "/x/"}), "y", Tag("a", None)]),
        ('<svg id="x"/>y', [Tag("svg", {"id": "x"}), Tag("svg", None), "y"]),
        ('<p id="open>y', [Tag("p", {"id": "open"}), "y"]),
        (
            "<script>'</p><!--'</SCRIPT >y",
            [Tag("script", {}), Tag("script", None), "y"],
        ),
        ("<!DOCTYPE html><?xml?>a<!-- <p> -->b<!-->c<![if x]>", ["a", "b", "c"]),
        ("a<!-- never closed <p>b", ["a"]),
        ("a<style>never closed <p>b", ["a", Tag("style", {})]),
    ],
)
def test_tokenizes_markup_into_tags_and_text(html, expected):
    assert list(tokenize_html(html)) == expected


@pytest.mark.parametrize(
    "unit", ["<a ", "<a b='", '<a b="', "<a b= ", "</", "<!--", "<![", "<?"]
)
def test_parses_repeated_unclosed_markup_in_linear_time(unit):
    start_time = time.process_time()
    assert extract_page_text("<p>The article.</p>" + unit * 200_000) == "The article."
    assert time.process_time() - start_time < 5


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_extracts_article_despite_arbitrary_trailing_markup(fragments):
    assert "Its text." in extract_page_text(
        "<article><h1>Title</h1><p>Its text.</p>" + "".join(fragments)
    )
