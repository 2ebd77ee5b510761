"""Test article extraction on synthetic page templates and the sample dataset."""

from __future__ import annotations

import re
import time
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kilowatch.llm.extraction import extract_articles, select_content_paths
from kilowatch.llm.page_layout import PageLayout
from kilowatch.llm.queries import page_articles
from kilowatch.llm.tables import PAGES
from tests.llm.corpus import make_pages
from tests.rows import make_df, collect_sorted

ONE = "The first paragraph says a fair amount."
TWO = "The second paragraph goes on at length."
ARTICLE_HTML = f"<h1>Headline</h1><p>{ONE}</p><p>{TWO}</p>"
LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))

TEMPLATES = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    "<aside>More to read</aside></main><footer>Imprint</footer>",
    "furniture inside": f"<article><h1>Headline</h1><div class='ad-slot'>Buy</div><p>{ONE}"
    f"<span hidden>a<span>b</span>c</span><button>Share</button></p><ul>{LINKS_HTML}</ul><p>{TWO}"
    "<form><label>Mail</label><textarea></article></textarea></form>"
    "<section id=comments><article><p>A reader writes.</article></section></article>",
    "named boxes": f"<div class='page has-sidebar'><div class=cookieNotice>We use cookies</div>"
    f"<div class='post post-17'><h1>Headline</h1><div class=entry-content><p>{ONE}<p>{TWO}</div>"
    "</div><div class=sidebar><p>About us</div></div>",
    "long comments": f"<div class=story>{ARTICLE_HTML}</div><div class=comment-list>{'<p>Me too.' * 99}",
    "unnamed comments": f"<div class=a>{ARTICLE_HTML}</div><div class=b>{'<div><p>Me too.</div>' * 9}",
    "table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}<td>Weather<tr><td>Imprint</table>",
    "bare boxes": f"<div>Welcome</div><div><h1>Headline</h1><div>{ONE}</div><div>{TWO}</div></div>"
    "<div><p>Imprint</p></div>",
    "one large form": f"<form><div id=menu>Home</div><div id=text>{ARTICLE_HTML}</div></form>",
    "header and sections": "<article><header><h1>Headline</h1><p>By someone</header>"
    f"<section>{ONE}</section><section><p>{TWO}</section><footer>Tags</footer></article>",
    "numbered boxes": f"<div class=c1><p>Welcome</div><div class=c2>{ARTICLE_HTML}</div>"
    "<div class=c3><p>Imprint",
    "line breaks": f"<table><tr><td>Menu<td>Headline<br><br>{ONE}<br> <br/><br>{TWO}<br></table>",
    "tagged post": "<article class='post tag-social'><div class=entry-header><h1>Headline</h1>"
    f"<p>Today</div><p>{ONE}<p>{TWO}</article><div id=comments>{'<p>Me too.' * 99}</div>",
    "vast menu": f"<div id=all><ul>{LINKS_HTML * 30}</ul><div class=a><h2>Headline</h2><p>{ONE}<p>{TWO}",
    "teasers": f"<article>{ARTICLE_HTML}</article><article><p>Also new</article>",
    "qualified wrapper": "<div class=layout-with-sidebar><div class='post hasComments'>"
    f"<h2>Headline</h2><p>{ONE}<p>{TWO}</div><div class=sidebar-with-border><p>About us",
    "filed post": f"<article class='category-social tag-cookies'><h2>Headline</h2><p>{ONE}<p>{TWO}",
    "lesser headline": f"<article><header><h2>Headline</h2><p>By someone</header><p>{ONE}<p>{TWO}",
    "unclosed icon": f"<article><h1>Headline</h1><p>{ONE}<i class=share>Share<p>{TWO}</article>",
    "cut off": f"<ARTICLE title='a > b'>{ARTICLE_HTML}<!-- <p>old</p> --><script>x='</p>'</script><a hre",
}


def extract_page_text(html: str) -> str:
    return PageLayout(html).text_at([])


@pytest.mark.parametrize("name", TEMPLATES)
def test_extracts_only_article_text(name):
    head = "<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><body>"
    assert extract_page_text(head + TEMPLATES[name]) == f"Headline\n\n{ONE}\n\n{TWO}"


def test_normalizes_entities_whitespace_and_inline_markup():
    html = (
        "<article><p> a&amp;b &lt;i&gt;&#233;&nbsp;&amp;amp;\n\tun<b>broken</b><br>1 < 2<p> </p>"
        "<p><a href=x>A linked line</a><ul><li>one<li>two</ul>tail</article>"
    )
    assert (
        extract_page_text(html)
        == "a&b <i>é &amp; unbroken 1 < 2\n\nA linked line\n\none\n\ntwo\n\ntail"
    )


@pytest.mark.parametrize(
    "block",
    [
        "<h2 id=related-work>Related work</h2>",
        "<h2 class=section-header>Related work</h2>",
        "<h3><span id=Related_work>Related work</span><span class=share>Share</span></h3>",
        "<section><header><h3>Related work</h3><p>Five minutes to read</header></section>",
        "<pre><code>Related <span class=hljs-comment>work</span><button>Copy</button></code></pre>",
        "<h3 class=comments-title>Two comments</h3><p>Related work<object><p>No player</object>",
    ],
)
def test_subheadings_and_code_blocks_are_not_treated_as_boilerplate(block):
    html = f"<article><p>{ONE}</p>{block}<p>{TWO}</p></article>"
    assert extract_page_text(html) == f"{ONE}\n\nRelated work\n\n{TWO}"


def test_host_content_paths_override_page_heuristics(spark):
    def build_html(page_id: int, article_text: str) -> str:
        return f"<div class='left n{page_id}'><p>{article_text}</div><div class=right><p>{ONE}</div>"

    html_pages = [build_html(page_id, TWO * 3) for page_id in range(4)] + [
        build_html(4, "Short."),
        "<p>Other kind",
    ]
    pages_df = make_pages(spark, html_pages).union(
        make_pages(spark, html_pages[4:5], "B.example:80")
    )
    assert collect_sorted(select_content_paths(pages_df)) == [
        ("a.example", 6, ["body/div.#.left"]),
        ("b.example", 1, []),
    ]
    text_by_url = dict(collect_sorted(extract_articles(pages_df), "url", "text"))
    assert text_by_url["https://a.example/4"] == "Short."
    assert text_by_url["https://a.example/5"] == "Other kind"
    assert text_by_url["https://B.example:80/0"] == ONE


def test_exact_paths_disambiguate_classes_differing_only_in_digits(spark):
    article_texts = [TWO * 3] * 6 + ["Short.", ""]
    html_pages = [
        f"<div class=c7><p>{text}</div><div class=c8><p>{ONE}</div>"
        for text in article_texts
    ]
    articles_df = extract_articles(make_pages(spark, html_pages))
    assert collect_sorted(articles_df, "page_id", "text") == list(
        enumerate(article_texts)
    )


def test_handles_pages_without_host_or_content(spark):
    rows = [
        (1, None, "just 😀"),
        (2, "no url", "<nav>Menu</nav>"),
        (None, "//h/", None),
    ]
    articles_df = extract_articles(make_df(spark, PAGES.schema, rows))
    assert collect_sorted(articles_df, "page_id", "text", "n_chars") == [
        (1, "just 😀", 6),
        (2, "", 0),
        (None, "", 0),
    ]


@pytest.mark.parametrize(
    "piece", ["<div>x", "<", "<a b='", "<!--", "</p>", "<span hidden>", "&#"]
)
def test_pathological_html_parses_in_linear_time(piece):
    start_time = time.process_time()
    extract_page_text(piece * 50_000)
    assert time.process_time() - start_time < 10


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(re.findall(r"<[^>]*>|&\w+;|\w+", "".join(TEMPLATES.values())))
    )
)
def test_malformed_html_yields_normalized_text_blocks(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


def test_sample_extraction_matches_article_element_text(spark, sample_dir):
    def extract_expected_text(html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        texts = (
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    page_rows = collect_sorted(PAGES.read(spark, sample_dir), "page_id", "html")
    expected = [(page_id, extract_expected_text(html)) for page_id, html in page_rows]
    assert (
        collect_sorted(page_articles(spark, sample_dir), "page_id", "text") == expected
    )
