"""Tests for HTML content extraction. All pages defined here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridseer.llm import queries
from gridseer.llm.html_extraction import extract_content_blocks, extract_pages
from gridseer.llm.tables import SCHEMAS, read_corpus_table
from gridseer.session import create_local_dataframe
from tests.llm.corpus import to_multiset, with_conflicting_columns

FIRST, SECOND, OTHER = (
    f"The {subject} was built in the spring of that year, and it is one of the few in the valley that have not been "
    "changed by the people who came after the first settlers left."
    for subject in ("mill", "bridge", "advert")
)
NAV_LINKS_HTML = '<div><a href="/a">Home</a> | <a href="/b">About us</a></div>'
HTML_FRAGMENTS = "<p> </p> <article> </div> <a href=x> </br> <![x <!-- &# <li> <svg/> <head> < x".split()


def extract_text(page):
    return " ".join(block.text for block in extract_content_blocks(page))


def test_short_blocks_are_classified_by_neighbours_without_semantic_markup():
    page = f"""{NAV_LINKS_HTML}<div>Sign in</div>{NAV_LINKS_HTML}
        <div><h2>Old mills</h2><p>{FIRST}<p>Short.<p>{SECOND}<p>The end.</div>
        <div><p>Posted at noon</p></div>{NAV_LINKS_HTML}<div>{"buy cheap pills now " * 20}</div>"""
    assert extract_text(page) == f"Old mills {FIRST} Short. {SECOND} The end."


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav>{OTHER}</nav>",
        f"<aside><p>{OTHER}</aside>",
        f"<footer>{OTHER}</footer>",
        f"<form><label>{OTHER}</label><input><button>Go</button></form>",
        f'<div class="box cookieNotice">{OTHER}</div>',
        f'<section id="comments"><article><p>{OTHER}</p></article></section>',
        f'<div role="dialog">{OTHER}</div>',
        f'<p class="ad">{OTHER}',
        f'<div style="display: none">{OTHER}</div>',
        f'<script>var p = "</p>{OTHER}";</script><style>p {{}}</style><!-- <p>{OTHER}</p> -->',
        NAV_LINKS_HTML,
    ],
)
@pytest.mark.parametrize("holder", ["article", "main", "div"])
def test_removes_boilerplate_elements_even_if_they_contain_prose(furniture, holder):
    page = f"<header>{OTHER}</header><{holder}><p>{FIRST}</p>{furniture}<p>{SECOND}</p></{holder}>"
    assert extract_text(page) == f"{FIRST} {SECOND}"


def test_keeps_short_article_blocks_and_content_outside_article():
    page = f"""<head><title>Site</title><body class="has-sidebar"><div>{OTHER}</div><div class="with-sidebar"><article>
        <header><h1><a href="/">Title</a></h1></header>{NAV_LINKS_HTML}<ul><li>one<li>two</ul><p>{FIRST}</p>
        <table><tr><td>3<td>4</table></article></div><div>Sign in</div>"""
    assert extract_text(page) == f"{OTHER} Title one two {FIRST} 3 4"


@pytest.mark.parametrize(
    "between",
    ["<p>Sign in</p>", "<ul><li>one<li>two</ul>", f"<p>{'buy cheap pills ' * 20}</p>"],
)
@pytest.mark.parametrize("holder", ["article", "main", "div"])
def test_boilerplate_label_propagates_even_inside_article(between, holder):
    page = f"<{holder}><p>{FIRST}</p>{NAV_LINKS_HTML}{between}{NAV_LINKS_HTML}<p>{SECOND}</p></{holder}>"
    assert extract_text(page) == f"{FIRST} {SECOND}"


@pytest.mark.parametrize("holder", ["article", "main", "div"])
def test_teaser_with_linked_title_does_not_replace_main_content(holder):
    assert (
        extract_text(
            f"<article><h1><a href=x>Read next</a></h1></article><{holder}><p>{FIRST}</p></{holder}>"
        )
        == FIRST
    )


def test_keeps_article_without_stop_words_alongside_other_content():
    long_text = " ".join(["Toinen kappale."] * 12)
    page = f"<div>{FIRST}</div>{NAV_LINKS_HTML}<article><p>{long_text}</p>{NAV_LINKS_HTML}<p>{long_text}<p>Lyhyt.</article>"
    assert extract_text(page) == f"{FIRST} {long_text} {long_text} Lyhyt."


def test_keeps_paragraphs_on_page_without_semantic_markup_or_stop_words():
    page = f"""<div id="header"><h1>Site</h1></div><div><h2>Otsikko</h2><p>Lyhyt.<p>Toinen kappale.</div>
        {NAV_LINKS_HTML}<div><p>2024</div>"""
    assert extract_text(page) == "Otsikko Lyhyt. Toinen kappale."


def test_keeps_main_element_nested_in_boilerplate():
    assert (
        extract_text(
            f'<form><div class="sidebar-left"><main><p>{FIRST}</main>{OTHER}</div></form>'
        )
        == FIRST
    )


def test_teaser_is_not_classified_as_main_content():
    assert (
        extract_text(
            f"<div><p>{FIRST}</p></div>{NAV_LINKS_HTML}<article>Read next</article>"
        )
        == FIRST
    )


def test_normalises_entities_whitespace_and_inline_markup():
    page = "<article><p> a&amp;lt;b &#233;&#x4e16;&copy;\n\t un<b>bro</b>ken<br>line "
    page += '<a href="/">link</a><span class="ad">x</span>.'
    assert extract_text(page) == "a&lt;b é世© unbroken line link."


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    text = extract_text(" ".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    large_page = "<article>" + "<div>word" * 100_000
    rows = [
        (1, None, None),
        (None, "u", ""),
        (3, "u", NAV_LINKS_HTML),
        (4, "u", large_page),
        *[(5, "u", "<main>🙂</main>")] * 2,
    ]
    result_df = extract_pages(
        with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMAS["pages"]))
    )
    expected = [
        (1, None, 0),
        (None, "u", 0),
        (3, "u", 0),
        (4, "u", 499_999),
        *[(5, "u", 1)] * 2,
    ]
    assert to_multiset(result_df.drop("text")) == to_multiset(expected)
    assert (
        extract_pages(create_local_dataframe(spark, [], SCHEMAS["pages"])).collect()
        == []
    )


def test_query_extracts_sample_articles(spark, sample_folder):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        page.page_id: extract_article_text(page.html)
        for page in read_corpus_table(spark, sample_folder, "pages").collect()
    }
    assert (
        dict(
            queries.page_texts(spark, sample_folder).select("page_id", "text").collect()
        )
        == expected
    )
