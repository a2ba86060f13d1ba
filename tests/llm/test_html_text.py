"""Tests for HTML text extraction on hand-written cases and on sample pages against HTMLParser."""

import random
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import LONG_TEXT, corpus
from tillworks.llm import queries
from tillworks.llm.html_text import extract_text, render_html

BLOCK_CASES = {
    "<h1>Title</h1><p>one\n  two<p>three": "Title\n\none two\n\nthree",
    "<div>a<div>b</div></div>c": "a\nb\nc",
    "un<b>broken</b> <i> spaced </i> word": "unbroken spaced word",
    "<br>a<br>b<br><br>c<br>": "a\nb\n\nc",
    "<p><b>open<br><p>next</p>": "open\n\nnext",
    "<b><p>mis</b>nested</p>after": "misnested\n\nafter",
    "<h1>a<h2>b</h1>c": "a\n\nb\n\nc",
    "a</p>b</br>c<hr>d": "a\n\nb\nc\n\nd",
    "x<pre>\n  a  b\n\n\t<b>c</b>\n</pre>y": "x\n\n  a  b\n\n\tc\n\ny",
    "<span style='display: block'>a</span><div style=display:inline>b</div>c": "a\nbc",
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\nmeaning\nnext",
    "1 < 2 &amp; 3&gt;2 &copy &#x1F600;&nbsp;&bogus;": "1 < 2 & 3>2 © 😀\xa0&bogus;",
    "<A HREF='a>b' title=\"c>d\">link</A>": "link",
}
VISIBILITY_CASES = {
    "<head><title>t</title><style>p{}</style><p>body": "body",
    "a<script>if (1<2) s='</p><p>'</script >b<!-- <p>c -->d<!doctype x><?php e ?>": "abd",
    "<p hidden>no<p>yes": "yes",
    "<ul><li hidden>no<li>yes</ul>": "- yes",
    "<div style='color:red; DISPLAY: none !important'><div>no</div>no</div>yes": "yes",
    "<p style=visibility:hidden>no <b style=visibility:visible>yes</b></p>": "yes",
    "<template><table><td>no</template><noscript>no</noscript>yes": "yes",
    "<details><summary>yes</summary>no<p>no</details><details open>too</details>": "yes\ntoo",
    "<dialog>no</dialog><input hidden>yes<svg><path hidden /><text>too</text></svg>": "yestoo",
    "<p aria-hidden=true>yes<textarea>a &lt; <b></textarea>": "yesa < <b>",
    "yes<script>never closed": "yes",
}
LIST_CASES = {
    "<ul><li>a<li>b<ul><li>c<br>d</ul><li>e</ul>f": "- a\n- b\n  - c\n    d\n- e\n\nf",
    "<ol start=9><li>a<li><p>b<p>c<li value=20>d<li>e": "9. a\n10. b\n\n    c\n20. d\n21. e",
    "<ol reversed><li>a<li>b</ol>": "2. a\n1. b",
}
TABLE_CASES = {
    "<table><tr><th>Name<th>Qty<tr><td>Pineapple<td>3</table>": "Name       Qty\nPineapple  3",
    "<table><td>a<td><td>c<tr><td>漢字<td>e<td>f": "a        c\n漢字  e  f",
    "<table><tr><td colspan=2>a wide cell<td>x<tr><td>b<td>c<td>y": (
        "a wide cell  x\nb  c         y"
    ),
    "<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e": "a  b\n   c\nd  e",
    "<table><tr><td>a<br>bbb<td>c<table><td>d<td>e</table></table>": "a    c\nbbb\n     d  e",
    "<table><tfoot><td>sum<tbody><td>1</td>stray<caption>Title</table>x": (
        "stray\nTitle\n1\nsum\n\nx"
    ),
    "<table><tr hidden><td>no<tr><td hidden>no<td>yes": "yes",
    "<td>no<td>table": "notable",
}


@pytest.mark.parametrize(
    ("html", "text"),
    (BLOCK_CASES | VISIBILITY_CASES | LIST_CASES | TABLE_CASES).items(),
)
def test_renders_expected_layout(html, text):
    assert render_html(html) == text


@pytest.mark.parametrize(
    "opening",
    [
        "<div>",
        "<b>",
        "<ul><li>",
        "<table><td>",
        "<table><tr><td colspan=999 rowspan=0>",
    ],
)
def test_deep_nesting_preserves_text(opening):
    assert render_html(f"{opening}x" * 3000).count("x") == 3000


@pytest.mark.parametrize(
    "piece", ["<", "<a ", "<a b='", "<!--", "&#", "</", "&#" + "9" * 5000]
)
def test_unterminated_markup_renders_in_linear_time(piece):
    assert render_html("seen" + piece * (500_000 // len(piece))).startswith("seen")


def test_malformed_html_renders_each_word_once():
    rng = random.Random(13)
    tags = "p div b a ul ol li table tbody tfoot tr td th caption pre h1 br dd option svg".split()
    for _ in range(1000):
        words = [f"w{n}x" for n in range(30)]
        html = "".join(
            f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}>{w} " for w in words
        )
        text = render_html(html)
        assert all(text.count(word) == 1 for word in words), html


def test_sample_report_contains_all_visible_words(spark, sample_folder):
    def extract_visible_words(html: str) -> list[str]:
        words, parser = [], HTMLParser()
        parser.handle_data = lambda data: words.extend(data.split())
        parser.feed(html.partition("<body>")[2])
        return words

    pages = pq.read_table(f"{sample_folder}/pages.parquet").to_pylist()
    texts = {
        row.page_id: row.text
        for row in queries.page_texts(spark, sample_folder).collect()
    }
    actual = {
        page_id: [w for w in text.split() if w != "-"]
        for page_id, text in texts.items()
    }
    assert actual == {
        page["page_id"]: extract_visible_words(page["html"]) for page in pages
    }


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>a"),
        (3, "<p>a"),
        (None, "b\0"),
        (4, f"<p>{LONG_TEXT}"),
    ]
    pages_df = corpus(spark, rows, ("page_id", "html"))
    expected = [(1, ""), (2, ""), (3, "a"), (3, "a"), (None, "b"), (4, LONG_TEXT)]
    assert_rows_equal(extract_text(pages_df), expected)
    assert extract_text(pages_df.limit(0)).isEmpty()
