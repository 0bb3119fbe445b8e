"""Tests for main text extraction with and without semantic markup. All pages are synthetic."""

import time

import pytest

from tests.helpers import assert_same_rows, create_df
from tests.llm.corpora import generate_text
from themeloom.llm.main_text import LineBlockConfig, extract_main_text

extract = LineBlockConfig().extract

FIRST = generate_text(60, 1)
SECOND = generate_text(50, 2)
BODY_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
EXPECTED_TEXT = f"Title\n{FIRST}\nShort.\n{SECOND}"
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(20, n)}</a></li>' for n in range(9))
    + "</ul>"
)


@pytest.mark.parametrize(
    ("lengths", "expected"),
    [
        ([5, 0, 0, 0, 10, 90, 0, 0, 4, 0, 0, 0, 20], [(4, 9)]),
        ([30, 30, 30, 0, 0, 0, 80], [(0, 3)]),
        ([500, 0, 0, 0, 100, 0, 0, 0, 300], [(0, 1), (8, 9)]),
        ([9, 0, 0, 0, 9, 0, 0, 0, 8], [(0, 1), (4, 5)]),
        ([0, 0], []),
        ([], []),
    ],
    ids=[
        "short gaps",
        "short lines add up",
        "minor stretch",
        "tie below the threshold",
        "blank",
        "no lines",
    ],
)
def test_detects_content_ranges_from_line_lengths(lengths, expected):
    assert LineBlockConfig().stretches(lengths) == expected


def test_extracts_article_by_text_density_without_semantic_markup():
    teaser = f"<div><h3>See also</h3><p>{generate_text(20, 3)}</p></div>"
    page = f"<body><div>Site</div><div>{LINKS_HTML}</div><div><div>{BODY_HTML}</div>{teaser}</div><div>© Site</div></body>"
    assert extract(page) == extract(page.replace("><", ">\n  <")) == EXPECTED_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"<table><tr><td>{LINKS_HTML}<td>{BODY_HTML}<td>{generate_text(20, 3)}<tr><td>© Site</table>",
        f"<div><h1>Title</h1><div><div>{FIRST}</div><div>Short.</div><div>{SECOND}</div></div></div><div>© Site</div>",
        f"<main><h1>Title</h1><div><p>{FIRST}</div><div><h2 id=search>Short.</h2></div>{LINKS_HTML}<p>{SECOND}</main>",
        f'<div id=main><div class=post><header>{BODY_HTML.replace("</h1>", "</h1></header>")}</div><p>{SECOND}</div>',
        f"<main><article>{BODY_HTML}</article><div><p>{generate_text(900, 3)}</p></div></main>",
    ],
    ids=[
        "table",
        "boxes as paragraphs",
        "sections",
        "named box",
        "article beside longer text",
    ],
)
def test_extracts_article_from_different_layouts(page):
    assert extract(page) == EXPECTED_TEXT


@pytest.mark.parametrize(
    "furniture",
    [
        "<header><p>{}</p></header>",
        "<aside><article><h1>Teaser</h1><p>{}</p></article></aside>",
        '<div class="cookie-notice"><div>{}</div>OK</div>',
        "<section id=comments><article><p>{}</article></section>",
        "<p class='ad'>{}<hr>",
        '<form action="/x?a>b"><p>{}</p><input></form>',
        '<div style="display: none">{}</div>',
        '<script>if (a < b) write("</p>{}")</script>',
        "<!-- <p>{}</p> -->",
    ],
)
@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_removes_tagged_boilerplate_regardless_of_length_or_position(
    furniture, wrapper
):
    boilerplate = furniture.format(generate_text(150, 4))
    assert (
        extract(
            f"{boilerplate}<{wrapper}>{BODY_HTML.replace('<p>Short', boilerplate + '<p>Short')}</{wrapper}>{boilerplate}"
        )
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    "wrapper", ["form", 'div class="page sidebar-left"', 'body class="comments-open"']
)
def test_keeps_content_when_page_wrapper_looks_like_boilerplate(wrapper):
    assert (
        extract(f"<{wrapper}><nav>{LINKS_HTML}</nav><div>{BODY_HTML}</div>")
        == EXPECTED_TEXT
    )


def test_handles_html_entities_whitespace_and_unclosed_tags():
    page = "<ARTICLE><header><h1>A &amp; B</h1></header><p><b>1 &lt;p&gt; 2 < 3<br>"
    page += "<p>caf&#233;\n\t<i>au</i>&nbsp; <a>lait</a>"
    assert extract(page) == "A & B\n1 <p> 2 < 3\ncafé au lait"


@pytest.mark.parametrize(
    "piece", ["<div>", "<a ", "<!--", "</b>", '<p a="', "<script ", "<", "<span><p>"]
)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    extract(piece * 50_000)
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows_and_empty_input(spark):
    long_html = "".join(f"<p>{n} {FIRST}</p>" for n in range(3000))
    rows = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{LINKS_HTML}</nav><footer>Bye</footer>", ""),
        (None, "bare \U0001d11e", "bare \U0001d11e"),
        (5, long_html, "\n".join(f"{n} {FIRST}" for n in range(3000))),
        *[(6, BODY_HTML, EXPECTED_TEXT)] * 2,
    ]
    pages_df = create_df(
        spark,
        [(*row[:2], 0, 0) for row in rows],
        "page_id long, html string, text int, n_chars int",
    )
    assert_same_rows(extract_main_text(pages_df), [(*row, len(row[2])) for row in rows])
    assert extract_main_text(pages_df.filter("false")).collect() == []
