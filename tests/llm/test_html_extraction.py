"""Test article extraction on synthetic HTML and on the sample pages."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.html_extraction import (
    composite_density,
    extract_page_text,
    extract_main_text,
)
from tests.llm.corpora import make_corpus
from tests.support import collect_tuples

ARTICLE_PARAGRAPHS = [
    f"Paragraph {number} tells of the harvest. " * 5 + "End." for number in range(4)
]
ARTICLE_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in ARTICLE_PARAGRAPHS)
LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
FRAGMENTS = [*"< > </ <!-- &# = ' p a li br h1 nav article script x".split(), " "]
COMMENT_HTML = "<p>" + "A reader goes on and on. " * 80 + "</p>"


def test_composite_density_matches_worked_example():
    expected = (
        100
        / 4
        * math.log(100 / 20 * 4 / 2, math.log(100 / 80 * 20 + 0.3 * 100 + math.e))
    )
    assert composite_density(100, 4, 20, 2, 0.3) == pytest.approx(expected)
    assert (
        composite_density(100, 4, 100, 4, 0.3)
        == composite_density(0, 0, 0, 0, 0.3)
        == 0
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{LINKS_HTML}</div><div>We use cookies.</div><div>{ARTICLE_HTML}</div><div>Imprint</div>",
        f"<table><tr><td>{LINKS_HTML}<td>{'<br><br>'.join(ARTICLE_PARAGRAPHS)}<tr><td><a href=/>Home</a> 2024",
        f"<div><div>{ARTICLE_HTML}<div>{LINKS_HTML}</div></div><div><h3>More</h3>{LINKS_HTML}</div></div>",
        f"<div><p>{ARTICLE_PARAGRAPHS[0]}<p>{ARTICLE_PARAGRAPHS[1]}</div><div>{LINKS_HTML}</div>"
        f"<div><p>{ARTICLE_PARAGRAPHS[2]}<p>{ARTICLE_PARAGRAPHS[3]}</div>",
    ],
)
def test_text_density_finds_article_in_non_semantic_markup(page):
    assert extract_page_text(page).split("\n") == ARTICLE_PARAGRAPHS


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><article><header><h1>Title</h1></header>{ARTICLE_HTML}"
        f"<div class='ad-slot'>Buy</div><footer>Tags</footer></article><aside>{COMMENT_HTML}</aside>",
        f"<div><h1>Title</h1><div>{ARTICLE_HTML}</div><div id=userComments>{COMMENT_HTML}</div></div>",
        f"<form><div class='with-sidebar'>{LINKS_HTML}<div><h1>Title</h1>{ARTICLE_HTML}</div></form>",
        f"<main><h1>Title</h1>{ARTICLE_HTML}<p hidden>No</p><form><p>Sign up</form></main>"
        f"<div style='display: none'>{COMMENT_HTML}</div><div role=\"complementary\">{COMMENT_HTML}</div>",
    ],
)
def test_removes_marked_boilerplate_and_keeps_headline(page):
    assert extract_page_text(page).split("\n") == ["Title", *ARTICLE_PARAGRAPHS]


@pytest.mark.parametrize(
    "wrapper", ["<form>", "<div class='post has-comments tag-social'>"]
)
def test_keeps_content_wrapper_that_resembles_boilerplate(wrapper):
    assert (
        extract_page_text(f"{wrapper}{LINKS_HTML}<div>{ARTICLE_HTML}</div>").split("\n")
        == ARTICLE_PARAGRAPHS
    )


def test_handles_entities_whitespace_and_malformed_markup():
    # Synthetic markup that is deliberately malformed.
    page = (
        '<TITLE>No</TITLE><script>s = "<p>no</p>"</script><!-- <p>no --><![if x]></b></div>'
        '<P title="a > b">Fish &amp;\n\t chi<b>ps&#33; 1 < 2 &lt;p&gt; &#x1F600;<p> </p>'
        f"<p>caf&eacute;&#{'9' * 5000};<p>cut off <a href='"
    )
    assert extract_page_text(page) == "Fish & chips! 1 < 2 <p> 😀\ncafé\ufffd\ncut off"


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_yields_normalized_non_empty_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_rows_in_spark(spark):
    nested_page = "<div>" * 20_000 + "deep"
    long_page = "<p>word word</p>" * 80_000
    pages = [
        None,
        "",
        "<nav>only a menu</nav>",
        "plain",
        "plain",
        nested_page,
        long_page,
    ]
    pages_df = make_corpus(
        spark, [(None, page) for page in pages], "page_id long, html string"
    )
    expected = ["", "", "", "deep", "plain", "plain", "\n".join(["word word"] * 80_000)]
    assert [
        text for (text,) in collect_tuples(pages_df.select(extract_main_text()))
    ] == expected
    assert pages_df.limit(0).select(extract_main_text()).collect() == []


def test_extracts_sample_pages_with_and_without_semantic_markup(spark, medium_dir):
    expected, non_semantic_matches = [], 0
    for page_id, url, page in collect_tuples(
        queries.read_table(spark, medium_dir, "pages")
    ):
        article = re.search("<article>(.*)</article>", page, re.S)[1].replace("<b>", "")
        blocks = (
            " ".join(html.unescape(segment).split())
            for segment in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
        non_semantic_page = re.sub(
            r"(?<=[</])(article|nav|footer)>", "div>", page
        ).replace(' class="ad"', "")
        non_semantic_matches += extract_page_text(non_semantic_page) == text
    assert collect_tuples(queries.page_text(spark, medium_dir)) == expected
    assert non_semantic_matches > 0.85 * len(expected)
