"""Main text of made-up pages."""

import re

import numpy as np
import pytest

from snapline.llm.html_blocks import page_blocks
from snapline.llm.html_text import extract_text
from snapline.llm.lstm import SequenceLabeller
from tests.llm.rows import prose


def page(i, cut=None):
    body = [prose(12 + i % 9, 3 * i + k).capitalize() + "." for k in range(3)]
    html = (f"<html><head><title>t</title><style>p{{}}</style></head><body><nav><ul><li><a href='/x'>home</a></li></ul></nav>"
            f"<div class='ad'>{prose(6, i)}</div><article><h1>{body[0]}</h1><p>{body[1]} &amp; <b>on</b><p>\n{body[2]}</article>"
            f"<div id='user-comments'><p>{prose(9, i + 1)}</p></div><footer>&copy; us</footer></body></html>")
    return html, f"{body[0]}\n{body[1]} & on\n{body[2]}"


def test_extracts_articles_and_odd_pages(spark):
    rows = [(i, "u", page(i)[0]) for i in range(80)] + [(100, None, None), (101, "u", ""), (None, "u", page(1)[0]), (1, "u", page(1)[0])]
    long = "<article>" + "".join(f"<p>{prose(12, 9000 + i)}.</p>" for i in range(3000)) + "</article><footer>end</footer>"
    frame = spark.createDataFrame(rows + [(102, "u", long)], "page_id long, url string, html string").selectExpr("*", "1 as text")
    out = extract_text(frame, steps=80).collect()
    assert len(out) == len(rows) + 1
    texts = {r.page.page_id: r.text for r in out}
    assert np.mean([texts[i] == page(i)[1] for i in range(80)]) >= 0.95
    assert texts[100] == texts[101] == "" and texts[102].count("\n") >= 2900
    assert extract_text(frame.limit(0)).collect() == []


def test_reads_pages_that_name_nothing(spark):
    def neutral(html):
        return re.sub(" (class|id)='[^']*'", "", re.sub("(</?)(nav|article|footer)", r"\1div", html))

    def wrapped(html):
        return html.replace("<body>", "<body class='page has-sidebar'>")

    rows = [(i, page(i)[0]) for i in range(80)] + [(i, neutral(page(i)[0])) for i in range(100, 150)] + [
        (i, wrapped(page(i)[0])) for i in range(200, 250)]
    texts = {r.page.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, html string"), steps=160).collect()}
    assert np.mean([texts[i] == page(i)[1] for i in range(200, 250)]) >= 0.95
    assert np.mean([texts[i] == page(i)[1] for i in range(100, 150)]) >= 0.9


@pytest.mark.parametrize("html, texts", [
    ("<p>a<br>b &lt;i&gt; <!-- <p>no --> c<p>d", ["a b <i> c", "d"]),
    ("<ul><li>one<li>two<ul><li>three</ul></ul>four", ["one", "two", "three", "four"]),
    ("x<script>if (a < b) '</p>'</script>y<style>z", ["xy"]),
    ("<div title='a>b'>in</div> 1 < 2 <p", ["in", "1 < 2"]),
    ("<td>a</td></p></b>  b&nbsp; c</html>", ["a", "b c"]),
    ("", []),
])
def test_blocks(html, texts):
    assert [b[0] for b in page_blocks(html)] == texts


@pytest.mark.parametrize("page", ["<head><title>t</title><meta charset=x><p>some text</p>", "<head><link href=x>some text",
                                  "<html><head><head><script>x</script><span>some text</span>"])
def test_head_without_end_tag(page):
    assert [text for text, *_ in page_blocks(page)] == ["some text"]


def test_network_gradients():
    rng = np.random.default_rng(0)
    net = SequenceLabeller(3, hidden=4)
    net.parts["out"] = rng.normal(size=(8, 1))
    x, mask, labels = rng.normal(size=(4, 5, 3)), np.arange(5) < np.array([5, 2, 3, 1])[:, None], rng.integers(0, 2, (4, 5))

    def loss():
        chance = net.chances(x, mask)
        return -np.log(np.where(labels == 1, chance, 1 - chance))[mask].mean()

    for part, found in net.gradients(x, mask, labels, mask).items():
        at = np.unravel_index(np.abs(found).argmax(), found.shape)
        net.parts[part][at] += 1e-5
        up = loss()
        net.parts[part][at] -= 2e-5
        assert found[at] == pytest.approx((up - loss()) / 2e-5, rel=1e-3)
        net.parts[part][at] += 1e-5
