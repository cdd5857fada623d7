"""Test main-text extraction on HTML pages with known article content."""

import html
import math
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptide.llm.extraction import (
    composite_density,
    extract_main_text,
    extract_main_blocks,
)
from shoptide.llm.html_tree import Node
from shoptide.llm.queries import page_main_text
from tests.llm.support import (
    generate_prose,
    records_of,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import frame

A, B, C, NOTICE, REMARK = (
    " ".join(generate_prose(seed, 45).split()) for seed in range(5)
)
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
BODY = f"<p>{A}</p><p>{B}</p><p>{C}</p>"
COMMENT_THREAD = (
    f'<div class="k9"><span>reader</span><p>{REMARK} {REMARK}</p></div>' * 6
)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Title</h1></header>{BODY}"
    f'<footer>{NOTICE}</footer></article><section id="comments"><article><p>{REMARK * 9}</p></article></section></main>'
    f"<aside><p>{NOTICE}</p></aside><form><p>{NOTICE}</p></form>",
    "named": f'<div class="page has-sidebar"><div id="cookieBar">{NOTICE}</div><div class="post"><h1>Title</h1>'
    f'<p>{A}</p><div class="ad-slot">{NOTICE}</div><p>{B}</p><p>{C}</p></div><div class="sidebar">{REMARK}</div></div>',
    "meaningless names": f'<div class="k1"><ul>{LINKS}</ul></div><div class="k2">{NOTICE}</div><div class="k3">'
    f'<div class="k4"><h1>Title</h1>{BODY}</div><div class="k8">{COMMENT_THREAD}</div></div><div class="k5">{NOTICE}</div>',
    "no names": f"<div><ul>{LINKS}</ul></div><div><h1>Title</h1>{BODY}<ul>{LINKS}</ul></div><div>{NOTICE}</div>",
    "table": f"<table><tr><td>Site<tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{A}<br><br>{B}<br>{C}<tr><td>{NOTICE}",
    "long unsigned comments": f"<div><h1>Title</h1>{BODY}</div><ol>{f'<li><p>{REMARK} {REMARK}</p></li>' * 9}</ol>",
    "header of a post": f"<header><h1>Site</h1></header><div><header><h1>Title</h1></header>{BODY}</div>",
    "sections": f'<ul>{LINKS}</ul><div><h1>Title</h1><div class="part"><p>{A}</p></div><div><a href="/">Buy</a></div>'
    f'<div class="part"><p>{B}</p><p>{C}</p></div></div>',
    "box inside": f"<div><h1>Title</h1><div><p>{A}</p><p>{B}</p></div><p><i></i><i></i>{C}</p></div><ul>{LINKS}</ul>",
    "all in a form": f"<form><ul>{LINKS}</ul><div><h1>Title</h1>{BODY}</div></form>",
    "menu left open": f"<nav><ul>{LINKS}</ul><article><h1>Title<p>{A}<p>{B}<p>{C}",
    "form without a headline": f"<form><ul>{LINKS}</ul><div><h2>Title</h2>{BODY}</div></form>",
    "frame named after its sidebar": f'<div class="layout sidebar-right"><ul>{LINKS}</ul>'
    f"<article><h2>Title</h2>{BODY}</article><aside>{NOTICE}</aside></div>",
    "main named after its sidebar": f'<ul>{LINKS}</ul><main class="content-sidebar"><h2>Title</h2>{BODY}</main>',
    "open for comments": f'<aside>{NOTICE}</aside><article class="post comments-open"><h2>Title</h2>{BODY}</article>',
    "comments with a headline": f'<div><h1>Title</h1>{BODY}</div><div id="comments"><h1>Talk</h1><p>{REMARK * 9}</div>',
    "inline boxes": f'<article><h1>Title</h1><p>{A}</p> <span class="advert">Buy <span>now</span></span><p>{B}</p>'
    f'<a class="share-button" href="/">Share</a><p>{C}</p></article>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_content(layout):
    page = f"<!DOCTYPE html><html><head><title>Tab</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract_main_blocks(page) == ["Title", A, B, C]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>un<b>bro</b>ken &amp;lt; &#x1F600;\n\t&eacute; a < b</p>",
            ["unbroken &lt; 😀 é a < b"],
        ),
        (
            '<script>let a = "</p><p>x";</SCRIPT ><style>p{}</style><!-- <p>y --><p title="a>b">z',
            ["z"],
        ),
        (
            '<p>a<span hidden>b<span>c</span>d</span> e</p><div style="display: none">f</div>',
            ["a", "e"],
        ),
        (
            f'<article><p>{A} <a href="/">see</a>.<h2>Ok</h2><ul><li>x<li>y</ul>',
            [f"{A} see.", "Ok", "x", "y"],
        ),
        (f"<nav>{LINKS}</nav><footer>{NOTICE}</footer>", []),
        ("plain text", ["plain text"]),
    ],
    ids=["references", "scripts", "hidden", "short blocks", "no article", "no markup"],
)
def test_html_parsing_matches_browser_behavior(page, blocks):
    assert extract_main_blocks(page) == blocks


@pytest.mark.parametrize(
    ("article", "blocks"),
    [
        (
            f'<p>{A}<p>See <a href="/">the whole report</a>.<p>{B}',
            [A, "See the whole report.", B],
        ),
        (
            f"<div><div>One</div><p>{A}</div><div><div>Two</div><p>{B}</div>",
            ["One", A, "Two", B],
        ),
        (f"<p>{A}<ul><li>One<br>{B}<li>Two<br>{C}</ul>", [A, "One", B, "Two", C]),
        (f'<p>{A}<pre><span class="comment"># why</span> x</pre>', [A, "# why x"]),
    ],
    ids=[
        "sentence around a link",
        "captioned sections",
        "captioned items",
        "comment in code",
    ],
)
def test_keeps_article_content_that_resembles_boilerplate(article, blocks):
    assert extract_main_blocks(
        f"<ul>{LINKS}</ul><article><h1>Title</h1>{article}</article>"
    ) == ["Title", *blocks]


def test_composite_density_matches_published_formula():
    body = Node("body", None, chars=1000, link_chars=100)
    node = Node("p", None, chars=200, link_chars=40, tags=4, link_tags=2)
    assert composite_density(node, body) == pytest.approx(
        50 * math.log(5 * 2) / math.log(math.log(50 + 20 + math.e))
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<div>x<h1>",
        "<section><p>x",
        "<",
        "<a ",
        "<!--",
        "<p a='",
        "</b>",
        "&#1111",
    ],
)
def test_terminates_on_deeply_nested_or_malformed_html(piece):
    extract_main_blocks(piece * 30_000 + "&#" + "1" * 9000)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*re.findall("<[^>]*>", "".join(LAYOUTS.values())), "x", " ", "<", "&"]
        ),
        max_size=40,
    )
)
def test_arbitrary_markup_yields_nonempty_normalized_blocks(fragments):
    assert all(
        block and block == " ".join(block.split())
        for block in extract_main_blocks("".join(fragments))
    )


def test_preserves_null_duplicate_and_large_rows(spark):
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", "<p>a<p>b"),
        (2, "u", "<p>a<p>b"),
        (3, "u", f"<p>{A}" * 5000),
    ]
    pages_df = with_conflicting_columns(
        frame(spark, "page_id bigint, url string, html string", rows)
    )
    expected = {
        (1, None, ""): 1,
        (None, "u", ""): 1,
        (2, "u", "a\nb"): 2,
        (3, "u", "\n".join([A] * 5000)): 1,
    }
    assert (
        Counter(tuple(row.values()) for row in records_of(extract_main_text(pages_df)))
        == expected
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_sample_page_text_matches_article_element(spark, samples):
    rows_by_id = {
        row["page_id"]: row
        for row in records_of(page_main_text(spark, str(samples / "sf0.01")))
    }
    for page in read_sample_table(samples / "sf0.01", "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert list(rows_by_id[page["page_id"]].values()) == [
            page["page_id"],
            page["url"],
            text,
            len(text),
        ]
