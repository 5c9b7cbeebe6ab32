"""Tests for article extraction from synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    sort_rows,
    prose,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from wagenpark.llm.main_text import extract_article_blocks, extract_main_text
from wagenpark.llm.queries import page_articles

PAGES_SCHEMA = "page_id long, html string"
ARTICLE_PARAGRAPHS = [
    f"{prose(seed, 15)}, {prose(-seed, 20)}, {prose(seed + 50, 9)}."
    for seed in range(1, 7)
]
UNRELATED_PARAGRAPH = f"<p>{prose(90, 30)}, {prose(91, 30)}, {prose(92, 30)}</p>"
MALFORMED_HTML_FRAGMENTS = "<p> </p> <a> <li> <td> </div> <div> <nav> <main> <article> <h1> <svg> <b hidden> <![ <!-- &# < x".split()
LINKS = "".join(
    f'<li><a href="/{seed}">{prose(seed, 8)}, {prose(seed, 8)}</a>'
    for seed in range(30)
)


def paragraphs(texts):
    return "".join(f"<p>{text}</p>" for text in texts)


def thread(num_comments, tag="div", byline='<a href="/reader">reader {}</a>'):
    """Generate a comment thread with no markup that identifies it as comments."""
    return "".join(
        f'<{tag} class="q">{byline.format(i)}{UNRELATED_PARAGRAPH}</{tag}>'
        for i in range(num_comments)
    )


BODY = paragraphs(ARTICLE_PARAGRAPHS)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article><header><h1>Title</h1>
        <p>By someone</p></header>{BODY}<footer>Tags</footer></article></main><aside>{UNRELATED_PARAGRAPH}</aside><footer>{UNRELATED_PARAGRAPH}""",
    "named": f"""<div id="cookie-notice">{UNRELATED_PARAGRAPH}</div><div class="page has-sidebar"><div class="post"><h1>Title</h1>
        {paragraphs(ARTICLE_PARAGRAPHS[:3])}<div class="adSlot">Buy now</div>{paragraphs(ARTICLE_PARAGRAPHS[3:])}</div>
        <div class="sidebar">{UNRELATED_PARAGRAPH}</div></div>
        <section id="comments">{f"<article>{UNRELATED_PARAGRAPH}</article>" * 20}</section>""",
    "nameless": f"""<div><ul>{LINKS}</ul></div><div><div><h1>Title</h1>{BODY}<ul>{LINKS[:400]}</ul></div></div>
        <div><p>Short note.</p></div>""",
    "split": f"""<div><h1>Title</h1><div>{paragraphs(ARTICLE_PARAGRAPHS[:3])}</div><div><ul>{LINKS}</ul></div>
        <div>{paragraphs(ARTICLE_PARAGRAPHS[3:5])}</div><p>{ARTICLE_PARAGRAPHS[5]}</p><p>Print</p></div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1><p>{'<p>'.join(ARTICLE_PARAGRAPHS)}<tr><td>Imprint</table>",
    "sections": f"""<article><h1>Title</h1>
        {"".join(f"<section><div>{text}</div></section>" for text in ARTICLE_PARAGRAPHS)}</article>""",
    "wrapped in furniture names": f"""<form id="page"><div class="content-sidebar-wrap"><div class="post tag-social">
        <div class="post-header"><h1>Title</h1><p>By someone</p></div><div>{BODY}</div></div>
        <div class="sidebar">{UNRELATED_PARAGRAPH}</div></div></form>""",
    "meaningless names": f"""<div class="q1"><ul>{LINKS}</ul></div><div class="q2"><h1>Title</h1>{BODY}</div>
        <div class="q3">{f'<div class="q4">{UNRELATED_PARAGRAPH}</div>' * 4}</div>""",
    "wrapped in a form": f"<form><main><h1>Title</h1>{BODY}<form><p>Your name</p><input></form></main></form>",
    "hidden": f"""<title>Tab</title><div><h1>Title</h1><script>"</p><p>code"</script><style>p {{}}</style>{BODY}
        <p hidden>One</p><div style="display: none">{UNRELATED_PARAGRAPH}</div><!-- <p>Two</p> -->
        <noscript>{UNRELATED_PARAGRAPH}</noscript></div>""",
    "custom and fallback elements": f"""<article><h1>Title</h1>{BODY}<cookie-banner>We use cookies.</cookie-banner>
        <video>No video.</video></article>""",
    "lesser headline": f'<div><h2>Title</h2><div class="q1">{BODY}</div></div>',
    "lesser headline in a form": f"<form><ul>{LINKS}</ul><div><h2>Title</h2>{BODY}</div><div>Imprint</div></form>",
    "lesser headline in a wrapper": f"""<div class="content-sidebar-wrap"><article><h2>Title</h2>{BODY}</article>
        <aside>{UNRELATED_PARAGRAPH}</aside></div><div>Imprint</div>""",
    "topics as classes": f'<article class="category-social tag-cookies"><h2>Title</h2>{BODY}</article>{UNRELATED_PARAGRAPH}',
    "wrapper beside longer comments": f"""<div class="layout-sidebar"><article><h1>Title</h1>{BODY}</article></div>
        <div id="comments">{thread(30)}</div>""",
    "long signed thread": f"<div><h1>Title</h1>{BODY}</div><div><h3>Have your say</h3>{thread(30)}</div>",
    "long unsigned thread": f"<div><h1>Title</h1>{BODY}</div><div>{thread(30, byline='')}</div>",
    "thread as a list": f"<div><h1>Title</h1>{BODY}</div><div><ol>{thread(30, 'li', '<b>reader {}</b>')}</ol></div>",
    "thread of articles": f"<main><article><h1>Title</h1>{BODY}</article>{thread(3, 'article')}</main>",
    "thread in the article": f"<article><h1>Title</h1>{BODY}<h2>1 Comment</h2>{thread(1, byline='')}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_content(layout):
    assert extract_article_blocks(
        f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>"
    ) == ["Title", *ARTICLE_PARAGRAPHS]


ARTICLES = [
    f"<article><h1>Title</h1>{BODY}</article>",
    f"<div><h1>Title</h1>{BODY}</div>",
    f'<div class="q1"><h1>Title</h1><div class="q2">{BODY}</div></div>',
    f'<div class="q1"><div class="q2"><h1>Title</h1></div><div class="q3">{BODY}</div></div>',
    f"<div><h1>Title</h1><section>{paragraphs(ARTICLE_PARAGRAPHS[:2])}</section><section>{paragraphs(ARTICLE_PARAGRAPHS[2:])}</section></div>",
    f"<div><h1>Title</h1>{''.join(f'<div>{text}</div>' for text in ARTICLE_PARAGRAPHS)}</div>",
    f"<table><tr><td><h1>Title</h1>{BODY}</table>",
]
BOILERPLATE_SNIPPETS = [
    '<div><a href="/">Home</a></div>',
    f"<div><h3>More</h3><ul>{LINKS}</ul></div>",
    f'<div class="q8"><p>{prose(70, 16)}.</p></div>',
    '<div class="q9">Imprint</div>',
    f"<aside>{UNRELATED_PARAGRAPH}</aside>",
    f'<div class="advert">{UNRELATED_PARAGRAPH}</div>',
    "<header><h1>Site</h1></header>",
]
COMMENT_THREADS = [
    "",
    f"<div>{thread(2)}</div>",
    f"<ul>{thread(9, 'li')}</ul>",
    f'<div id="comments">{thread(9)}</div>',
]


@settings(deadline=None, max_examples=500, derandomize=True)
@given(
    st.sampled_from(ARTICLES),
    st.lists(st.sampled_from(BOILERPLATE_SNIPPETS), unique=True),
    st.integers(0, len(BOILERPLATE_SNIPPETS)),
    st.sampled_from(COMMENT_THREADS),
    st.sampled_from(["{}", "<div>{}</div>"]),
)
def test_extracts_article_regardless_of_surrounding_boilerplate(
    article, boilerplate, position, comments, wrapper
):
    page = wrapper.format(
        "".join([*boilerplate[:position], article, comments, *boilerplate[position:]])
    )
    assert extract_article_blocks(f"<body>{page}</body>") == [
        "Title",
        *ARTICLE_PARAGRAPHS,
    ]


def test_keeps_short_article_blocks():
    page = f"""<div><h1>Title</h1><p>Lead.</p><section><h2>One</h2>{BODY}</section><ul><li>item</ul>
        <div class="ad">Buy.</div><section><h2>Two</h2><p>The end.</p></section><p>Print</p></div><p>Imprint.</p>"""
    assert extract_article_blocks(page) == [
        "Title",
        "Lead.",
        "One",
        *ARTICLE_PARAGRAPHS,
        "item",
        "Two",
        "The end.",
    ]


@pytest.mark.parametrize(
    "series",
    [
        "<ul><li><b>a</b><p>{0}</p><li><b>b</b><p>{1}</p></ul>",
        "<div><div><b>a</b><p>{0}</p></div><div><b>b</b><p>{1}</p></div></div>",
        "<div><section><h2>a</h2><p>{0}</p></section><section><h2>b</h2><p>{1}</p></section></div>",
    ],
)
def test_repeated_elements_in_article_are_not_treated_as_comments(series):
    page = f"<div><h1>Title</h1>{paragraphs(ARTICLE_PARAGRAPHS[:3])}{series.format(*ARTICLE_PARAGRAPHS[3:5])}<p>{ARTICLE_PARAGRAPHS[5]}</p></div>"
    assert extract_article_blocks(page) == [
        "Title",
        *ARTICLE_PARAGRAPHS[:3],
        "a",
        ARTICLE_PARAGRAPHS[3],
        "b",
        *ARTICLE_PARAGRAPHS[4:],
    ]


def test_boilerplate_only_page_returns_no_blocks():
    page = f"""<nav><ul>{LINKS}</ul></nav><div class="sidebar"><h3>About</h3>{BODY}</div>
        <form><h2>Sign up</h2>{UNRELATED_PARAGRAPH}</form><div class="post-comments"><h3>Talk</h3>{thread(3)}</div>"""
    assert extract_article_blocks(page) == []


def test_decodes_entities_and_collapses_whitespace():
    page = """<article><p> Fish &amp; <b>ch</b>ips&#33;\n\t&lt;p&gt; <a href="/">and</a> more<br>peas <p><i>caf&eacute;
        <ul><li>one<li>two</ul>tail</article>"""
    assert extract_article_blocks(page) == [
        "Fish & chips! <p> and more peas",
        "café",
        "one",
        "two",
        "tail",
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert all(
        block and block == block.strip()
        for block in extract_article_blocks(" ".join(fragments))
    )


def test_handles_edge_case_pages(spark):
    long_article = [prose(seed, 50) for seed in range(2000)]
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, "bare text", "bare text"),
        (3, "<nav>Home</nav>", ""),
    ]
    cases += [
        (4, "<div>" * 5000 + "deep", "deep"),
        (5, paragraphs(long_article), "\n\n".join(long_article)),
        cases[0],
    ]
    articles_df = extract_main_text(
        with_clashing_columns(table(spark, [case[:2] for case in cases], PAGES_SCHEMA))
    )
    assert sort_rows(articles_df.select("page_id", "text").collect()) == sort_rows(
        case[::2] for case in cases
    )
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []


def test_sample_page_text_matches_article_element(spark, data_dir):
    expected = []
    for page_id, url, page in read_sample_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert sort_rows(page_articles(spark, data_dir).collect()) == sort_rows(expected)
