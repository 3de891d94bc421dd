import os
import re

import pytest
from pyspark.sql import functions as F

from tillsight.llm.html_text import extract_text, visible_text


@pytest.mark.parametrize("html, text", [
    ("", ""),
    ("<p>One<p>Two <b>bold</b>\n text", "One\n\nTwo bold text"),
    ("<div>a</div><div>b<br>c</div>", "a\nb\nc"),
    ("<ul><li>one<li>two<ol><li>x<li>y</ol><li>three</ul>after", "- one\n- two\n  1. x\n  2. y\n- three\n\nafter"),
    ("<table><tr><th>Name<th>No<tr><td>Longer<td>1<tr><td>B</td><td>22</td></table>", "Name    No\nLonger  1\nB       22"),
    ("<table><td colspan=2>wide<td>c<tr><td>a<td>b<td>d</table>", "wide     c\na     b  d"),
    ("<head><title>T</title></head><script>var a='</p>';</script>x<!-- no --> y<style>p{}</style>", "x y"),
    ("<p hidden>no</p><div style='display: none'>no<p>no</div><span style=\"visibility:hidden\">no</span>yes", "yes"),
    ("a &amp; b&nbsp;&lt;c&gt; <img alt='>'>d", "a & b\xa0<c> d"),
    ("<pre>a  b\n  c</pre>", "a  b\n  c"),
    ("1 < 2 and <a href=x>link</a></b></p>", "1 < 2 and link"),
    ("<table><tr><td><table><tr><td>in<td>ner</table><td>out</table>", "in  ner  out"),
    ("<p class='hidden-note'>seen</p>", "seen"),
    ("<html><head><meta charset=utf-8><title>T</title><body><p>seen</p></html>", "seen"),
    ("<head><style>p{}</style><template><p>no</p></template><div>seen</div>", "seen"),
    ("<head><title>T</title>\n seen <b>too</b>", "seen too"),
    ("<head><script>no</script><noscript><p>no</p></noscript></head>seen", "seen"),
    ('<div class="hidden md:block">a</div><p title="the hidden cost">b</p><p title=\'style="display:none"\'>c</p>', "a\n\nb\n\nc"),
    ("<p style='backface-visibility: hidden'>seen</p>", "seen"),
    ("<p class=\"x\"hidden>no</p><p id=a HIDDEN=''>no</p><p data-x='>' style=display:none>no</p>yes", "yes"),
])
def test_layout(html, text):
    assert visible_text(html) == text


def test_deep_and_long_pages():
    assert visible_text("<div>" * 20_000 + "x" + "</div>" * 20_000) == "x"
    assert visible_text("<table><tr><td>" * 2_000 + "x") == "x"
    assert visible_text("<p>word " * 20_000).count("word") == 20_000


def test_keeps_every_visible_word(spark, root):
    pages = spark.read.parquet(os.path.join(root, "sf0.01", "pages.parquet"))
    texts = {r.page_id: r.text for r in extract_text(pages.withColumn("text", F.lit("clash"))).collect()}
    rows = pages.collect()
    assert len(texts) == len(rows)
    for row in rows:
        body = re.sub(r"(?is)<!--.*?-->|<(script|style|title|noscript|template)\b.*?</\1>", " ", row.html)
        bare = re.sub(r"""=\s*("[^"]*"|'[^']*')""", "", " ".join(re.findall(r"<[a-zA-Z][^>]*>", body)))
        if not re.search(r"(?i)\shidden\b", bare) and not re.search(r"(?i)visibility\s*:\s*hidden|display\s*:\s*none|<svg|<iframe", body):
            plain = re.sub(r"<[a-zA-Z/!][^>]*>", "", body)
            from html import unescape
            count = lambda text: sum(c.isalnum() for c in text)
            marks = len(re.findall(r"(?m)^\s*\d+\. ", texts[row.page_id]))
            assert abs(count(unescape(plain)) - count(texts[row.page_id])) <= 3 * marks


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, None), (None, "u", "<b>x"), (2, "u", ""), (2, "u", "")], "page_id long, url string, html string")
    assert sorted(r.text for r in extract_text(pages).collect()) == ["", "", "", "x"]
    assert extract_text(pages.limit(0)).count() == 0
