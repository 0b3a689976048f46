"""Tests for main-text extraction on synthetic pages with different layouts."""

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from askmill.llm.main_text import extract_main_text, extract_page_text
from tests.llm.corpus import table
from tests.support import assert_rows, get_physical_plan

SENTENCES = [
    f"Part {n} of the story goes on, and on, with many words, until it is long enough to count."
    for n in range(6)
]
STORY = " ".join(SENTENCES)
LINKS = "".join(f'<li><a href="/{n}">Another story, number {n}</a>' for n in range(30))
COMMENT_HTML = "<p>I think, truly, that this is wrong, and I shall say why, at great length, again and again.</p>"


def render_paragraphs(sentences=SENTENCES, tag="p"):
    return "".join(f"<{tag}>{sentence}</{tag}>" for sentence in sentences)


LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><h1>Title</h1>{render_paragraphs()}"
    f"</article><aside>{COMMENT_HTML}</aside></main><footer>Imprint</footer>",
    "class names": f'<div id="cookieNotice">We bake.</div><div class="post"><h1>Title</h1>{render_paragraphs()}'
    f'<div class="ad-slot">Buy</div><form><p>Sign up</p></form></div><div class="comments">{COMMENT_HTML * 40}</div>',
    "nameless boxes": f'<div class="a"><ul>{LINKS}</ul></div><div class="b">Buy now</div><div class="c"><h1>Title</h1>'
    f'{render_paragraphs()}</div><div class="d">{f"<div><p>Kim</p>{COMMENT_HTML}</div>" * 4}</div><div class="e">Imprint</div>',
    "nameless comments longer than the article": f"<article><h1>Title</h1>{render_paragraphs()}</article><div>{COMMENT_HTML * 90}",
    "layout table": f"<table><tr><td><ul>{LINKS}</ul><td><b>Title</b><br>{'<br><br>'.join(SENTENCES)}<tr><td>Imprint",
    "split by an advert": f'<div><h1>Title</h1><div class="x">{render_paragraphs(SENTENCES[:5])}</div>'
    f'<div class="ad">Buy</div><div class="x">{render_paragraphs(SENTENCES[5:])}</div></div><div>Imprint</div>',
    "sections and lists": f"<article><header><h1>Title</h1><p>By Kim</p></header><section>{render_paragraphs(SENTENCES[:4])}"
    f"</section><section><ul>{render_paragraphs(SENTENCES[4:], 'li')}</ul></section><ul>{LINKS}</ul></article>",
    "boxes as paragraphs": f"<div>Buy now</div><div><h2>Title</h2>{render_paragraphs(tag='div')}</div>",
    "framed by a form": f'<form><div class="sidebar-layout"><nav>Home</nav><div><h1>Title</h1>{render_paragraphs()}</div>',
    "unclosed": f"<head><title>Tab</title><body><ARTICLE><h1>Title</h1><p><b>{'<p>'.join(SENTENCES)}</i></article>Bye",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    assert extract_page_text(LAYOUTS[layout]) == f"Title {STORY}"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a \n\t b</p><p>un<b>broken</b> <a href='x>y'>link</a></p>",
            "a b unbroken link",
        ),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x1F600; 1 < 2 &#000000000065;",
            "<b> &amp; é😀 1 < 2 A",
        ),
        (
            '<script>"</p><p>no"</script><style>p{}</style><!-- <p>no --><p>yes<script src="x"/> too',
            "yes too",
        ),
        (
            '<p>yes<span hidden>no</span><svg><text>no</text></svg><button>no</button><p style="display: none">no',
            "yes",
        ),
        (
            '<nav>Home</nav><div class="ad">Buy</div><article></article><a href="/">Up</a><footer>Bye</footer>',
            "",
        ),
        ("no markup at all", "no markup at all"),
    ],
)
def test_handles_markup_entities_and_whitespace(html, text):
    assert extract_page_text(html) == text


@given(
    st.lists(
        st.sampled_from(
            [
                " ",
                *"< > </ p div a li td article h1 nav script !-- = ' & x <p> </p>".split(),
            ]
        )
    )
)
def test_normalizes_whitespace_in_malformed_html(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "unit", ["<div>a", "<b>", "</b>", "<a x='", "<!--", "<script ", "<", "&#1", "9"]
)
def test_parses_adversarial_pages_in_linear_time(unit):
    start = time.process_time()
    extract_page_text("&#" + unit * 30_000)
    assert time.process_time() - start < 5


def test_returns_one_row_per_page_without_shuffle(spark):
    schema = "page_id long, url string, html string"
    long_text = "😀 word" * 100_000
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", f"<p>{long_text}"),
        (3, "u", "<p>é"),
        (3, "u", "<p>é"),
    ]
    texts_df = extract_main_text(table(spark, rows, schema))
    assert_rows(
        texts_df,
        [
            (1, None, "", 0),
            (None, "u", "", 0),
            (2, "u", long_text, 600_000),
            *[(3, "u", "é", 1)] * 2,
        ],
    )
    assert "Exchange" not in get_physical_plan(texts_df)
    assert extract_main_text(table(spark, [], schema)).isEmpty()
