"""Tests for HTML-to-text extraction. All pages are synthetic, and many are deliberately malformed."""

import re
import time
from itertools import zip_longest

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.llm.__main__ import main
from orderloom.llm.extraction import extract_text
from orderloom.llm.html_layout import render_lines
from orderloom.llm.html_tree import parse
from tests.compare import collect_sorted_tuples
from tests.llm.texts import with_conflicting_columns

VISIBLE_TAGS = (
    "p div b a ul ol li table tbody tr td th caption h1 h2 pre br dl dd form".split()
)
FRAGMENTS = [
    *"<>![]&#;-?/='x9 ",
    "<![",
    "<!--",
    "CDATA",
    "<a ",
    "<script>",
    "&#",
    "9" * 5000,
]


def render_text(html):
    return "\n".join(render_lines(parse(html)[0]))


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<h1>Top</h1><p>one\n  two<p>three<div>a</div><div>b",
            "Top\n\none two\n\nthree\n\na\nb",
        ),
        ("un<b>believ</b>able <i> space </i> here", "unbelievable space here"),
        ("a<br>b<br><br>c</br>d</p>e", "a\nb\n\nc\nd\n\ne"),
        (
            "1 &lt; 2 &amp;&nbsp;&nbsp;3 &#233; &bogus; a < b",
            "1 < 2 &  3 é &bogus; a < b",
        ),
        ("<pre>\n  if x:\r\n\n    <b>go</b></pre>end", "  if x:\n\n    go\n\nend"),
        (
            "<ul><li>a<li>b<ul><li>c<br>d</ul><li><li>e</ul>f",
            "* a\n* b\n  * c\n    d\n* e\n\nf",
        ),
        (
            "<ol start=9><li>a<li>b<br>c<li value=2>d<li>e</ol>",
            "9. a\n10. b\n    c\n2. d\n3. e",
        ),
        (
            "<dl><dt>term<dd>sense<dt>next</dl><blockquote>q",
            "term\n  sense\nnext\n\n  q",
        ),
        ("<b>a<p>b</b>c</p>d", "a\n\nbc\n\nd"),
        pytest.param("a&#" + "9" * 5000 + ";b", "a\ufffdb", id="huge character number"),
        ("<ol reversed><li>a<li>b<li hidden>x<li>c</ol>", "3. a\n2. b\n1. c"),
        (
            "a<p style='display:contents'>b</p><p style='display:table-cell'>c</p>d",
            "ab c d",
        ),
        ("<h1>a<h2>b</h1>c", "a\n\nb\n\nc"),
        (
            "a<span style='display: block'>b</span>c<div style='display:inline'>d</div>",
            "a\nb\ncd",
        ),
    ],
)
def test_renders_blocks_lines_and_lists(html, text):
    assert render_text(html) == text


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("a<![x]>b<![ c>d<![if !IE]>e<![endif]><?xml?><!DOCTYPE html></>f", "abdef"),
        ("a<!-->b<!--->c<!-- x --!>d<!-- <p> -- > x", "abcd"),
        ("a<p class='x>y", "a"),
        ("a <3 b </", "a <3 b </"),
        ("""<a title='>' href=x/y"z b = ">" =>a</a x='>'>b""", "ab"),
        ("<script>x</scripts>x</SCRIPT foo>a<iframe><!--</iframe>b", "ab"),
        (
            "<script><!-- write('<script>x</script>') x --></script>a<script><!--</script>b",
            "ab",
        ),
        ("<script src=x />a<svg><g hidden/>b</svg>", "ab"),
        ("<textarea><b>a&lt;</b></textarea><xmp><b>&lt;</xmp>", "<b>a<</b>\n\n<b>&lt;"),
        ("<plaintext>a  </plaintext>", "a  </plaintext>"),
        ("<OL START=&#51; start=9><LI>a", "3. a"),
    ],
)
def test_parses_edge_case_markup_like_a_browser(html, text):
    assert render_text(html) == text


def test_markup_in_title_is_treated_as_text():
    assert parse("<title>a <b> &amp; c</title>")[1] == "a <b> & c"


@pytest.mark.parametrize(
    "opening", ["<a ", "<a b='", "<a /", "<!--", "</", "<?", "<script><!--"]
)
def test_parses_unclosed_markup_in_linear_time(opening):
    start = time.process_time()
    assert render_text("seen" + opening * 200_000) == "seen"
    assert time.process_time() - start < 5


@pytest.mark.parametrize(
    "html",
    [
        "<head><title>x</title><style>p{}</style><script>a='</p>'</script></head>seen<!-- x -->",
        "<p hidden>x<p>seen<template><p>x</template><noscript>x</noscript><script>x",
        "<div style='color: red; DISPLAY : none'><div>x</div>x</div>seen",
        "<b style='visibility:hidden'>x<i style='visibility:visible'>seen</i>x</b>",
        "<details>x<summary>seen</summary><p>x</details><dialog>x</dialog>",
        "<table><tr hidden><td>x<tr><td>seen</table>",
        "<svg><title>x</title><path/></svg><img hidden><input type=hidden value=x>seen",
        "<div hidden>" + "<b>" * 500 + "x" + "</div>seen",
    ],
)
def test_omits_hidden_content(html):
    assert render_text(html) == "seen"


@pytest.mark.parametrize(
    ("css", "is_hidden"),
    [
        (".a { display: none }", True),
        ("@import 'x'; /* } */ h1, P.a.b#c { color: red; Visibility: HIDDEN }", True),
        ("#c { display: none } .a.b { display: block }", True),
        (".a { display: none !important } #c { display: block }", True),
        ("@media print { .other { display: block } } .a { display: none", True),
        (".a { display: none } .b { display: flex }", False),
        (
            ".a.other, div.a, .A, #a, .a::after, .a[title='x, .a, y'] { display: none }",
            False,
        ),
        (".closed .a { display: none } @media print { .a { display: none } }", False),
        (".a { display: none } .open > .a { display: block }", False),
        (
            r".a { display: none } @media (min-width: 9em) { .md\:block { display: block } }",
            False,
        ),
    ],
)
def test_stylesheet_hides_content_only_when_unambiguous(css, is_hidden):
    page = f"seen<p class='a b md:block' id=c><b>text</b></p><style>{css}</style>"
    assert render_text(page) == ("seen" if is_hidden else "seen\n\ntext")


@pytest.mark.parametrize(
    "html",
    [
        "<style media=print>p { display: none }</style><p>seen",
        "<template><style>p { display: none }</style></template><p>seen",
        "<style>p { display: none }</style><p style='display: block'>seen<p>x",
        "<style>body { display: none }</style><body>seen",
    ],
)
def test_ignores_inapplicable_stylesheets(html):
    assert render_text(html) == "seen"


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([*"{}[]().#,:;\\*/@> a", "{display:none}"])).map("".join)
)
def test_accepts_arbitrary_css(css):
    assert render_text(f"<style>{css}</style><p>seen") == "seen"


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            "<tr><th>Name<th>Qty<tr><td>Hand cream<td>3",
            ["Name        Qty", "Hand cream  3"],
        ),
        ("<td>a<br>bbb<td>c<tr><td><td>d", ["a    c", "bbb", "     d"]),
        (
            "<td colspan=2>wide cell<td>x<tr><td>a<td>b<td>y",
            ["wide cell  x", "a  b       y"],
        ),
        (
            "<td rowspan=2>tall<td>a<tr><td>b<tr><td>c<td>d",
            ["tall  a", "      b", "c     d"],
        ),
        ("<td>日本<td>a<tr><td>e\u0301<td>b", ["日本  a", "e\u0301     b"]),
        ("<td>a<td><table><td>b<td>c<tr><td>dd</table><td>e", ["a  b   c  e", "   dd"]),
        ("<caption>Title</caption><tr><td>a</td>stray</tr>", ["Title", "stray", "a"]),
    ],
)
def test_table_cells_are_aligned(html, lines):
    assert render_text(f"<table>{html}</table>after").split("\n") == [
        *lines,
        "",
        "after",
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.tuples(st.sampled_from(["<", "</"]), st.sampled_from(VISIBLE_TAGS))))
def test_tag_soup_preserves_each_word_exactly_once(tags):
    html = "".join(
        f"{opening}{tag}> w{index} " for index, (opening, tag) in enumerate(tags)
    )
    assert sorted(re.findall(r"w\d+", render_text(html))) == sorted(
        re.findall(r"w\d+", html)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_accepts_arbitrary_markup(html):
    assert render_text(f"start {html}").startswith("start")


@pytest.mark.parametrize("opening", ["<div>", "<table><tr><td>", "<ul><li>", "<b><p>"])
def test_deep_nesting_preserves_all_text(opening):
    assert render_text(f"{opening}word " * 3000).count("word") == 3000


@pytest.mark.parametrize("depth", [10, 130, 10_000])
@pytest.mark.parametrize("opening", ["<font>", "<div>", "<table><td>"])
@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "before<ul hidden><li>a</ul><p>article one</p> tail",
            "before\n\narticle one\n\ntail",
        ),
        ("before<div style='display:none'><b>x</b> SECRET</div> after", "before after"),
        ("<table><tr><td>12<td>34<tr><td>5<td>6</table>", "12  34\n5   6"),
    ],
)
def test_output_is_independent_of_nesting_depth(opening, depth, html, text):
    cell_text = text.replace("\n\n", "\n")
    assert render_text(opening * depth + html) == (
        cell_text if "<td>" in opening else text
    )


def test_wide_cells_and_spans_stay_aligned():
    wide_text = "w" * 500
    table = f"<table><td colspan=999999999>{wide_text}<td>a<tr><td>b<td colspan=999999998><td>c"
    assert render_text(table).split("\n") == [f"{wide_text}  a", f"{'b':502}c"]


def test_rendering_avoids_quadratic_time_and_padding():
    start, count = time.process_time(), 20_000
    assert render_text("<table>" + "<tr><td rowspan=0>x<td>y" * count) == "\n".join(
        ["x  y"] * count
    )
    assert (
        render_text("<b>" * count + "<div>" * count + "</i></b>x" * count)
        == "x" * count
    )
    assert len(render_text("<ul><li>x" * count)) < 300 * count
    assert time.process_time() - start < 20


def element(tag, attributes, children):
    return tag, attributes, children


def table_strategy(n_columns, blocks):
    cell = st.builds(element, st.just("td"), st.just(""), st.lists(blocks, max_size=2))
    cells = st.lists(cell, min_size=n_columns, max_size=n_columns)
    rows = st.lists(st.builds(element, st.just("tr"), st.just(""), cells), max_size=3)
    return st.builds(element, st.just("table"), st.just(""), rows)


def blocks_of(blocks):
    attributes = st.sampled_from(["", "", " hidden"])
    children = st.lists(blocks, max_size=3)
    items = st.lists(
        st.builds(element, st.just("li"), st.just(""), children), max_size=3
    )
    return st.one_of(
        st.builds(
            element, st.sampled_from(["div", "blockquote"]), attributes, children
        ),
        st.builds(element, st.sampled_from(["ul", "ol"]), attributes, items),
        *(table_strategy(n_columns, blocks) for n_columns in (1, 3)),
    )


def markup(node):
    if isinstance(node, str):
        return f"<p>{node}</p>"
    return f"<{node[0]}{node[1]}>{''.join(map(markup, node[2]))}</{node[0]}>"


def render_lines_recursively(node):
    """Render a synthetic element tree as a list of non-empty lines."""
    if isinstance(node, str):
        return [node]
    tag, attributes, children = node
    if attributes:
        return []
    if tag == "table":
        rows = [[render_lines_recursively(cell) for cell in row[2]] for row in children]
        columns = (sum(column, []) for column in zip(*rows, strict=True))
        widths = [
            max((len(line) + 2 for line in column), default=0) for column in columns
        ]
        table_lines = (
            segments for row in rows for segments in zip_longest(*row, fillvalue="")
        )
        return [
            "".join(map(str.ljust, segments, widths)).rstrip()
            for segments in table_lines
        ]
    lines = []
    for number, child in enumerate(children, 1):
        prefix = {"ul": "* ", "ol": f"{number}. ", "blockquote": "  "}.get(tag, "")
        lines += [
            (" " * len(prefix) if i else prefix) + line
            for i, line in enumerate(render_lines_recursively(child))
        ]
    return lines


@settings(deadline=None, database=None, max_examples=200)
@given(st.recursive(st.text("abc", min_size=1, max_size=6), blocks_of, max_leaves=20))
def test_output_matches_recursive_reference_renderer(page):
    assert [
        line for line in render_text(markup(page)).split("\n") if line
    ] == render_lines_recursively(page)


def test_handles_edge_case_rows_and_preserves_other_columns(spark):
    page = "\ufeff<title> A\n title </title><p>é"
    rows = [(1, page), (1, page), (None, None), (2, ""), (3, "<p>word" * 50_000)]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, html string")
    )
    extracted_df = extract_text(pages_df.withColumn("text", F.lit("old")))
    assert extracted_df.columns == [*pages_df.drop("html").columns, "title", "text"]
    assert collect_sorted_tuples(extracted_df, "page_id", "title", "text") == [
        *[(None, "", ""), (1, "A title", "é"), (1, "A title", "é"), (2, "", "")],
        (3, "", "\n\n".join(["word"] * 50_000)),
    ]
    assert extract_text(pages_df.limit(0)).isEmpty()


def test_cli_extracts_text_without_markup_from_sample_pages(spark, sources, tmp_path):
    main(["page_texts", sources["sf0.01"], f"{tmp_path}/texts"])
    texts = [
        text
        for (text,) in collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/texts"), "text"
        )
    ]
    assert texts and all(texts)
    assert not any(
        re.search(r"</?(p|li|div)>|&amp;|track\(|margin:0", text) for text in texts
    )
