"""Tests for HTML main text extraction. All pages, including their malformed markup, are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgercast.llm.extraction import extract_main_text, extract_page_text
from tests.compare import assert_rows

FIRST_PARAGRAPH = "The harbour froze early, and the boats stayed in. Nobody, not even the pilot, had seen such ice."
SECOND_PARAGRAPH = "By March, the thaw had come. The first trawler left at dawn, and the others followed."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
MENU_HTML = "<ul>" + "<li><a href='/x'>Some other page</a>" * 12 + "</ul>"
COMMENT_HTML = "<p>" + "I disagree, and here is why. " * 30 + "</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<header>Daily</header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}<form>Sign up, now.</form></article><footer>{COMMENT_HTML}",
        f"<div class=a>{MENU_HTML}</div><div class=b>{ARTICLE_HTML}</div><div class=c>We use biscuits. Accept?</div>",
        f"<div class='has-sidebar'><main>{ARTICLE_HTML}<aside>{COMMENT_HTML}</aside></main><div id=userComments>{COMMENT_HTML}</div></div>",
        f"<article>{ARTICLE_HTML}<section class=comments><article>{COMMENT_HTML}</article></section></article><div>{SECOND_PARAGRAPH}</div>",
        f"<table><tr><td class=l>{MENU_HTML}<td class=r>{ARTICLE_HTML}<tr><td>All rights reserved.</table>",
        f"<div class=text>{FIRST_PARAGRAPH}</div><div class='ad-slot'>Buy it!</div><div class=text>{SECOND_PARAGRAPH}</div><div>Top</div>",
        f"<head><title>T</title><script>a='</p><p>x'</script></head><!-- <p>no</p> -->{ARTICLE_HTML}<p hidden>{FIRST_PARAGRAPH}",
    ],
)
def test_extracts_article_across_page_layouts(page):
    assert extract_page_text(page) == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"


def test_smoothing_keeps_short_blocks_adjacent_to_paragraphs():
    page = f"<div><h1>Ice</h1><div class=x>{ARTICLE_HTML}<h2>Boats</h2><ol><li>One<li>Two</ol>{MENU_HTML}</div></div>"
    assert extract_page_text(page + "<div class=y>Top").split("\n\n") == [
        "Ice",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        "Boats",
        "One",
        "Two",
    ]


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = (
        "<P title='a>b'> Fish\n&amp;amp; <b>ch</b>ips<br>&lt;p&gt; 1 < 2&#33;<p>&#x1F600;&nbsp;&#"
        + "9" * 5000
    )
    assert extract_page_text(page) == "Fish &amp; chips <p> 1 < 2!\n\n😀 \ufffd"


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <td> </div> <div <li> <a> <!-- <script> =' & x <main>".split()
        )
    )
)
def test_handles_malformed_markup(fragments):
    assert (
        extract_page_text("".join(fragments))
        == extract_page_text("".join(fragments)).strip()
    )


def test_handles_edge_case_rows(spark):
    long_html = "<p>Again, and again.</p>" * 50_000
    nested_html = "<div>" * 20_000 + "Deep."
    pages = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", "<nav>x</nav>"),
        (3, "u", long_html),
        (4, "u", nested_html),
        (4, "u", nested_html),
    ]
    pages_df = spark.createDataFrame(
        pages, "page_id long, url string, html string"
    ).selectExpr("*", "1 AS text")
    expected = [
        (1, "u", ""),
        (2, None, ""),
        (None, "u", ""),
        (3, "u", "\n\n".join(["Again, and again."] * 50_000)),
    ]
    assert_rows(extract_main_text(pages_df), expected + [(4, "u", "Deep.")] * 2)
    assert extract_main_text(pages_df.limit(0)).isEmpty()
