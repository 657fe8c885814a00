"""Tests for main-text extraction on synthetic pages and the sample dataset."""

import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from convolytics.llm import queries
from convolytics.llm.extraction import extract_articles, extract_main_text
from tests.building import read_rows
from tests.comparing import assert_same_rows
from tests.llm.corpora import table, with_conflicting_columns

PARAGRAPHS = [
    f"Paragraph {n} has commas, clauses, and enough words to be prose."
    for n in range(4)
]
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
BODY_HALVES = BODY[: len(BODY) // 2], BODY[len(BODY) // 2 :]
LINK_LIST_HTML = (
    "<ul>"
    + "<li><a href='/x'>A link, with a long label, to elsewhere</a>" * 6
    + "</ul>"
)
COMMENT_HTML = (
    "<p>I agree, I really do, and, what is more, I have much, much more to say.</p>" * 9
)
COMMENT_AUTHORS = ["Reader One", "Somebody Else", "A Third"]
THREAD = "".join(f"<div><b>{name}</b>{COMMENT_HTML}</div>" for name in COMMENT_AUTHORS)
DATED_THREAD = "".join(
    f"<li><div>{name}, 2 days ago</div>{COMMENT_HTML}</li>" for name in COMMENT_AUTHORS
)


@pytest.mark.parametrize(
    "page",
    [
        BODY,
        f"<header><h1>Site</h1></header><nav>Home</nav><main>{BODY}</main><footer>Legal</footer>",
        f"<div>{LINK_LIST_HTML}</div><div class=a1>{BODY}</div><div>Imprint</div>",
        f"<div><div>{BODY_HALVES[0]}</div><div class='ad-slot'>Buy</div><div>{BODY_HALVES[1]}</div></div>",
        f"<article><section>{BODY_HALVES[0]}</section>{LINK_LIST_HTML}<div>{BODY_HALVES[1]}</div></article>",
        f"<div class='post has-sidebar'>{BODY}</div><div id=userComments>{COMMENT_HTML}</div>",
        f"<table><tr><td>{LINK_LIST_HTML}<td>{BODY}<tr><td>Imprint</table>",
        f"<form><div class=cookie>We use cookies</div><main>{BODY}</main></form>",
        f"<div>{'<br> <br/>'.join(PARAGRAPHS)}</div><aside>{COMMENT_HTML}</aside>",
        "<div>"
        + "".join(f"<div>{text}</div>" for text in PARAGRAPHS)
        + f"</div>{LINK_LIST_HTML}",
        f"<title>T</title><script>x = '<p>no'</script><!-- <p>no -->{BODY.replace('</p>', '')}",
        f"{BODY}<p hidden>no<p style='display: none'>no</p><form><label>Name</label> Go</form>",
        f"<div title='a > b'>{BODY}<button>Share</button><img src=x",
        f"<div class=beitrag>{BODY}</div><div class=kommentare>{COMMENT_HTML}</div>",
        f"<div>{BODY}</div><div><h3>Three replies</h3>{THREAD}</div>",
        f"<article>{BODY}<ol>{DATED_THREAD}</ol></article>",
        f"<div>{BODY}</div><div id=comments><article>{COMMENT_HTML}</article></div>",
        f"<nav>Home</nav><div class=modal>{BODY}<div class=ad>Buy</div></div><div>Imprint</div>",
        f"<div>{BODY}</div><div class=sidebar>{COMMENT_HTML}</div>",
        f"<main><div class=x-widget>{BODY_HALVES[0]}</div><div class=x-widget>{BODY_HALVES[1]}</div></main>",
        f"<article>{BODY_HALVES[0]}<p class=ad>Buy<div class=ad-mid>Now</div>{BODY_HALVES[1]}</article>",
    ],
)
def test_extracts_article_across_layouts(page):
    assert extract_main_text(page) == "\n\n".join(PARAGRAPHS)


@pytest.mark.parametrize(
    "page",
    [
        f"<article class='post comments-open'><h2>Title</h2>{BODY}</article>",
        f"<div class=content-sidebar-wrap><article><h2>Title</h2>{BODY}</article></div>",
        f"<div class=right-sidebar><article><h2>Title</h2>{BODY}</article></div>",
        f"<h1>Title</h1><div class='article-body ads-enabled'>{BODY}</div>",
        f"<article>{BODY}<section id=discussion><h2>Discussion</h2><p>Little.</section></article>",
        f"<article>{BODY}<section id=related-work><p>Others did less.</section></article>",
        f"<article>{BODY}<section id=advertising><h2>Adverts</h2><p>They pay</section></article>",
        f"<div><h2 id=social-impact>One</h2>{BODY}<h2 class=section-header>Two</h2>{BODY}</div>",
        f"<div>{BODY}<p>See <a class=related-link href=x>this</a> too, if you like.</p></div>",
        f"<div>{BODY}<pre>x = 1 <span class=hljs-comment># one</span></pre></div>",
        f"<div>{BODY}</div><div><div><b>Step 1</b>{BODY}</div><div><b>Step 2</b>{BODY}</div></div>",
        f"<article>{BODY}<div><div><b>Tea</b>{BODY}</div><div><b>Milk</b>{BODY}</div></div>",
    ],
)
def test_keeps_article_text_with_misleading_attributes_or_repeated_structure(page):
    assert extract_main_text(page).split() == re.sub("<.*?>", " ", page).split()


def test_tie_selects_last_container_and_boilerplate_only_page_is_empty():
    page = f"<article>{BODY_HALVES[0]}</article><article>{BODY_HALVES[1]}</article>"
    assert extract_main_text(page) == "\n\n".join(PARAGRAPHS[2:])
    assert (
        extract_main_text(
            f"<div class=cookie-notice>{BODY_HALVES[0]}</div><footer>{BODY}</footer>"
        )
        == ""
    )


@pytest.mark.parametrize(
    "parts", [("<b>", "<div>", "</b>"), ("<blockquote>", "<p>x", "")]
)
def test_parses_misnested_and_deeply_nested_tags_in_linear_time(parts):
    def measure_cpu_seconds(count):
        start_time = time.process_time()
        extract_main_text("".join(part * count for part in parts))
        return time.process_time() - start_time

    assert measure_cpu_seconds(32_000) < 64 * measure_cpu_seconds(2_000)


def test_preserves_block_order_and_merges_inline_markup():
    page = (
        "<article><header><h1>Title</h1><p>By somebody</p></header>"
        "<p> un<b>broken</b>\n&amp;lt; <a href=x>caf&eacute;</a>&#33; 1 < 2<br>next</p>"
        "<ul><li>One<li>Two</ul><blockquote><p>Quote</blockquote>Tail</article>"
    )
    blocks = ["Title", "unbroken &lt; café! 1 < 2 next", "One", "Two", "Quote", "Tail"]
    assert extract_main_text(page) == "\n\n".join(blocks)


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <b> </b> <div> </div> <td> <a <nav> <br> & < x".split()
        )
    )
)
def test_normalizes_block_whitespace_for_arbitrary_markup(parts):
    text = extract_main_text(" ".join(parts))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


def test_query_extracts_article_from_every_sample_page(spark, sample_dir):
    def get_expected_article(page):
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        block_texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, block_texts))

    rows = read_rows(sample_dir, "pages")
    pages = [
        (row["page_id"], row["url"], get_expected_article(row["html"])) for row in rows
    ]
    assert_same_rows(
        queries.page_articles(spark, sample_dir), [(*p, len(p[2])) for p in pages]
    )


def test_handles_empty_deeply_nested_and_very_long_pages(spark):
    expected_by_page = {
        None: "",
        "": "",
        LINK_LIST_HTML: "",
        "<div>" * 20_000 + "😀": "😀",
    }
    expected_by_page[BODY * 5_000] = "\n\n".join(PARAGRAPHS * 5_000)
    expected_by_page["a&#" + "9" * 5_000 + ";"] = "a�"
    rows = [
        (page_id or None, None, page) for page_id, page in enumerate(expected_by_page)
    ] * 2
    result_df = extract_articles(with_conflicting_columns(table(spark, "pages", rows)))
    assert_same_rows(
        result_df,
        [
            (i, None, expected_by_page[page], len(expected_by_page[page]))
            for i, _, page in rows
        ],
    )
