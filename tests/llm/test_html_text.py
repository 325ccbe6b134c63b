"""Tests for rendering HTML as visible text. All markup is synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.html_text import extract_text, render
from tests.llm.corpus import EDGE_CASE_ROWS, documents, records

LAYOUT_CASES = {
    "<h1>Top</h1><p>One  <b>bold\n</b> word<p>Two<br>lines<br><br>apart": "Top\n\nOne bold word\n\nTwo\nlines\n\napart",
    "a<div><div>b</div></div>c<span>d</span>": "a\nb\ncd",
    "<b>one<p>two</b> still two</p>three</p>four": "one\n\ntwo still two\n\nthree\n\nfour",
    "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li><p>e</ul>f": "- a\n  9. b\n  10. c\n      d\n\n- e\n\nf",
    "<ol reversed><li>a<li>b<li value=7>c</ol>": "3. a\n2. b\n7. c",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said<br>twice": "term\n  meaning\nnext\n\n  said\n  twice",
    "x<pre>\n  a\n\n   <i>b</i></pre>y": "x\n\n  a\n\n   b\n\ny",
    "&lt;p&gt; &amp &copy; &#x41;&nbsp;b 1 < 2 <a title='>'>c</a>": "<p> & © A\u00a0b 1 < 2 c",
    "<table><tr><th>Name<th>Size<tr><td>Longer name<td align=right>7</table>": "Name         Size\nLonger name     7",
    "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide cell<td>d": "a  b  c\n   wide cell  d",
    "<table><tr><td>one<br>two<td>x<tr><td>中文<td>y</table>": "one   x\ntwo\n中文  y",
    "<table><tfoot><tr><td>foot<tbody>stray<tr><td>body<caption>about</table>end": "stray\nabout\nbody\nfoot\n\nend",
    "<table><tr><td>a<td><table><tr><td>b<td>c<tr><td>dd<td>e</table><td>f</table>": "a  b   c  f\n   dd  e",
}

HIDDEN_CONTENT_CASES = [
    "<!DOCTYPE html><head><title>no</title><meta charset=utf-8><style>p{margin:0}</style><p>seen",
    '<script>var end = "</p>no";</script>seen<!-- no --><noscript><p>no</noscript><template><p>no</template>',
    "<div hidden><p>no</div><p style='color: red; DISPLAY : none'>no<p>seen",
    "<div style='visibility:hidden'>no <b style='visibility:visible'>seen</b></div>",
    "<style>/* x */ .ad, #top {display:none} @media print {b {display:none}}</style><i class='a ad'>no</i><b>seen</b>",
    "<details><summary>seen</summary>no</details><dialog>no</dialog><svg><title/><desc>no</desc></svg>",
    "<table><tr hidden><td>no<tr><td style='display:none'>no<td>seen</table><!-- never closed",
    "<style>.a {display:none} .b {display:block} .c {display:none}</style><p class='b a'>seen<p class='c b'>no",
    "<style>P.menu.closed {display:none} .menu {display:block}</style><p class='closed menu'>no<p class=menu>seen",
    "<style>#main {display:block} p.a.b {display:none}</style><p id=main class='a b'>seen<p class='a b'>no",
    "<style>i {display:none !important} p {display:none}</style><p style=display:block>seen<i style=display:block>no",
    "<style>nav p, p:hover, p > b, .Ad {display:none}</style><p class=ad>seen<i style='/* x */display:none'>no",
]


@pytest.mark.parametrize("page", LAYOUT_CASES)
def test_layout(page):
    assert render(page) == LAYOUT_CASES[page]


@pytest.mark.parametrize("page", HIDDEN_CONTENT_CASES)
def test_renders_only_visible_text(page):
    assert render(page) == "seen"


TAGS = "a b br button caption dd div h1 h2 li ol option p pre select span table tbody td th tr ul".split()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<", "<", "</"]), st.sampled_from(TAGS)), max_size=40
    )
)
def test_renders_each_word_once_for_any_tag_order(markup):
    page = "".join(f"{prefix}{tag}> w{i} " for i, (prefix, tag) in enumerate(markup))
    assert sorted(
        int(word[1:]) for word in render(page).split() if word[0] == "w"
    ) == list(range(len(markup)))


@pytest.mark.parametrize(
    "unit",
    ["<div>", "<b>", "<ul><li>", "<table><td>", "<td colspan=999999999 rowspan=9999>"],
)
def test_preserves_text_in_deeply_nested_and_wide_pages(unit):
    assert render("<table>" + f"{unit}word " * 3000).count("word") == 3000


@pytest.mark.parametrize("unit", ["<", "<a ", '<a b="', "<!", "&#", "9"])
def test_handles_long_unterminated_markup(unit):
    assert render("start &#" + unit * 200_000).startswith("start")


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_renders_every_row(spark, rows):
    pages_df = documents(spark, rows).selectExpr(
        "*", "doc_id AS page_id", "source AS url", "'<p>' || text AS html"
    )
    expected = [
        {"page_id": page_id, "url": url, "text": render(text or "")}
        for page_id, text, url in rows
    ]
    assert records(extract_text(pages_df)) == expected
