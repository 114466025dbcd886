"""Tests for main-text extraction, using synthetic pages with known article text."""

import html
import re

import pytest

from millrace.llm import queries
from millrace.llm.extraction import extract_main_text, extract_page_text
from tests.llm.corpus import load_shared_rows, with_clashing_columns
from tests.support import assert_rows, data_dir, make_df

FIRST_PARAGRAPH = "The mill stands by the river, as it has for years. Its wheel turns slowly, day and night."
SECOND_PARAGRAPH = (
    "Grain comes in by cart; flour goes out by boat. Nobody, it seems, is in any hurry."
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><h2>Trade</h2><ul><li>Rye<li>Oats</ul><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
ARTICLE_HTML = f"<h1>The mill</h1>{BODY}"
ARTICLE_TEXT = (
    f"The mill\n{FIRST_PARAGRAPH}\nTrade\nRye\nOats\n{SECOND_PARAGRAPH}\nEnd."
)
NAV_LINKS_HTML = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>Other mills, near and far, old and new.</a></li></ul>"
COMMENTS_HTML = (
    "<p>I have been there, twice, and I must say: it is a very, very fine mill. Go, see it! Really.</p>"
    * 6
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>
        <aside>{COMMENTS_HTML}</aside></main><footer>{COMMENTS_HTML}</footer>""",
    "named": f"""<div id="cookieNotice">{COMMENTS_HTML}</div><div class="post">{ARTICLE_HTML}</div>
        <div id="comments"><article>{COMMENTS_HTML}</article></div><form><p>Your name, please.</p></form>""",
    "nameless": f"""<div class="a">{NAV_LINKS_HTML}</div><div class="b"><div class="c">{ARTICLE_HTML}</div>
        <div class="d"><h3>More</h3>{NAV_LINKS_HTML}</div></div><div class="e">Made in 2020</div>""",
    "anonymous": f"""<div><div>{NAV_LINKS_HTML}</div><div>We use cookies, as all do.</div><div>{ARTICLE_HTML}</div>
        <div><h3>Readers</h3>{COMMENTS_HTML}</div><div><p>Made in 2020, by hand.</p></div></div>""",
    "title apart": f"""<main><h1>The mill</h1><div><div>{BODY}</div></div>
        <div>{NAV_LINKS_HTML}</div></main><div>{COMMENTS_HTML}</div>""",
    "bare": f"<div>{NAV_LINKS_HTML}</div>{ARTICLE_HTML}<div>Made in 2020</div>",
    "wrapped": f"""<form><div class="has-sidebar"><div>{ARTICLE_HTML}</div>
        <div class="sidebar">Buy now.</div></div></form>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td class='x'>{ARTICLE_HTML}</table>",
    "interrupted": f"""<article>{ARTICLE_HTML.replace("<h2>", "<div class='ad-slot'>Buy, now!</div><h2>")}
        <section class="comments">{COMMENTS_HTML}</section><footer>Filed under mills.</footer></article>""",
    "named header": f"""<div class="post"><div class="post-header"><h1>The mill</h1>3 May</div>
        <div>{BODY}</div></div>""",
    "own header": f"""<article><header><h1>The mill</h1><p>3 May</p></header>
        <div><div>{BODY}</div></div></article>""",
    "nested replies": f"<article>{ARTICLE_HTML}<section>{f'<article><h3>A reader</h3>{COMMENTS_HTML}</article>' * 2}</section>",
    "nested body": f"<article><h1>The mill</h1><article>{BODY}</article></article>",
    "subjects": f"<nav>{NAV_LINKS_HTML}</nav><article class='post tag-social category-menu'><h2>The mill</h2>{BODY}</article>",
    "features": f"<div class='content no-sidebar hasComments'><h2>The mill</h2>{BODY}</div><footer>Made.</footer>",
    "one form": f"<form><div>{NAV_LINKS_HTML}</div><div><h2>The mill</h2>{BODY}</div></form>",
    "misnamed frame": f"<div class='sidebar-left'><article><h2>The mill</h2>{BODY}</article><aside>{COMMENTS_HTML}</aside>",
    "anchors": f"<article>{ARTICLE_HTML.replace('<h2>', '<h2 id=market-share>').replace('<p>', '<p id=4ad1>')}</article>",
    "generated names": f"<h1>The mill</h1><div class='css-1ad2xk'>{BODY}<div class='ad300x250'>Buy, now!</div></div>",
    "state in a name": f"<div class='post comments-open'><h2>The mill</h2>{BODY}</div><div>Made in 2020</div>",
    "quality in a name": f"<article class='ad-free'><h2>The mill</h2>{BODY}</article><div>Made in 2020</div>",
    "other language": f"""<article>{ARTICLE_HTML}<div class="werbung">Jetzt kaufen!</div>
        <div class="kommentare">{COMMENTS_HTML}</div></article>""",
    "meaningless names": f"""<main><div class="q7"><p>We use cookies, as all do.</p></div><article>{ARTICLE_HTML}
        <div class="x1">Buy, now!</div><div class="x2"><h3>Readers</h3><p>Nice mill.</p><p>I agree!</p></div>""",
    "notice in main": f"<main><div class='q7'>We use cookies to improve this site, as all do.</div>{ARTICLE_HTML}</main>",
    "linked headings": f"<article><h2><a href='#a'>The mill</a></h2>{BODY.replace('Trade', '<a href=#b>Trade</a>')}",
    "opening in the header": f"""<article><header><h1>The mill</h1><p>3 May</p>
        {BODY.replace("</p>", "</p></header>", 1)}</article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<head><title>A, b.</title><style>p{}</style><script>var t = "</p><p>no";</script></head>'
    assert (
        extract_page_text(
            f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>"
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    ("part", "text"),
    [
        (
            "<section id='social-history'><h2>People</h2><p>Few.</p></section>",
            "People\nFew.",
        ),
        ("<section id='related-work'><p>None.</p></section>", "None."),
        (
            "<p>The <span class='share-price'>42 dollars</span> price <b class=ad>held</b>",
            "The 42 dollars price held",
        ),
        (
            "<p class='more'><a href=a>The report</a> and <a href=b>its appendix</a>",
            "The report and its appendix",
        ),
        ("<div class='scroller'><table><tr><td>Rye<td><p>4</table></div>", "Rye\n4"),
    ],
    ids=range(5),
)
def test_keeps_article_content_that_resembles_boilerplate(part, text):
    assert (
        extract_page_text(f"<article>{ARTICLE_HTML}{part}</article>")
        == f"{ARTICLE_TEXT}\n{text}"
    )


@pytest.mark.parametrize("length", [30, 149, 150, 2000])
def test_drops_nested_reply_regardless_of_article_length(length):
    body_text = (FIRST_PARAGRAPH * 30)[:length].strip()
    assert (
        extract_page_text(
            f"<article><h1>T</h1><p>{body_text}</p><article><p>{SECOND_PARAGRAPH}</p></article></article>"
        )
        == f"T\n{body_text}"
    )


@pytest.mark.parametrize("earlier", [3, 40])
def test_keeps_second_container_regardless_of_first_container_size(earlier):
    texts = [f"{FIRST_PARAGRAPH} {i:02d}" for i in range(earlier + 3)]
    first, second = (
        "".join(f"<p>{text}</p>" for text in part)
        for part in (texts[:earlier], texts[earlier:])
    )
    page = f"<div class='one'><h1>T</h1>{first}</div><div class='two'>{second}</div><div class='x'>Made in 2020.</div>"
    assert extract_page_text(page) == "\n".join(["T", *texts])


def test_table_header_is_not_treated_as_page_header():
    table = "<table><tr class='header'><th>Grain<th>Tons<tr><td>Rye<td>4</table>"
    assert (
        extract_page_text(f"<div>{ARTICLE_HTML}{table}</div>")
        == f"{ARTICLE_TEXT}\nGrain\nTons\nRye\n4"
    )


@pytest.mark.parametrize("opening", ["<div class='comments'>", "<form>", "<aside>"])
def test_boilerplate_only_page_returns_empty_text(opening):
    assert extract_page_text(f"{opening}<h2>Readers</h2>{COMMENTS_HTML}") == ""
    assert (
        extract_page_text(
            f"<nav>{NAV_LINKS_HTML}</nav>{opening}<h2>Readers</h2><div>{COMMENTS_HTML}</div>"
        )
        == ""
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p>a &amp; b&nbsp;&#233; &lt;p&gt;\n\t c</p>", "a & b é <p> c"),
        (
            "<P>un<B>bro</B>ken <a href='x>y' title=\"a>b\">link</a> and more",
            "unbroken link and more",
        ),
        ("<article><p><b>one<br><p>two</p></b></i></article></div>", "one\ntwo"),
        (
            "<p>seen<!-- <p>not --><span hidden>no</span><i style='display: none'>no</i><button>no</button>",
            "seen",
        ),
        ("<p>1 < 2 <svg/>and on<img src=x", "1 < 2 and on"),
        (f"<p>&#{'9' * 5000};</p>", "�"),
        ("plain text", "plain text"),
        (
            f"<nav>{NAV_LINKS_HTML}</nav><div>{NAV_LINKS_HTML}</div><footer>Made in 2020.</footer>",
            "",
        ),
    ],
    ids=range(8),
)
def test_parses_markup_like_a_browser(source, text):
    assert extract_page_text(source) == text


def test_edge_cases_return_one_row_per_page(cramped_spark):
    rows = [
        (1, "u", None, ""),
        (2, None, "", ""),
        (None, "u", ARTICLE_HTML, ARTICLE_TEXT),
        *[(3, "u", "<p>x", "x")] * 2,
    ]
    rows += [
        (4, "u", "<div>" * 50_000 + "deep", "deep"),
        (5, "u", ARTICLE_HTML * 5000, "\n".join([ARTICLE_TEXT] * 5000)),
    ]
    pages = with_clashing_columns(
        make_df(
            cramped_spark, "page_id bigint, url string, html string, text string", rows
        )
    )
    assert_rows(
        extract_main_text(pages),
        [(page_id, url, text) for page_id, url, _, text in rows],
    )
    assert extract_main_text(pages.where("false")).count() == 0


def test_query_returns_article_text_blocks(spark):
    expected = []
    for page_id, url, page_html in load_shared_rows("pages"):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, data_dir("sf0.01")), expected)
