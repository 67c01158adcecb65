"""Page text and vector search on small inputs made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import html_text

PAGE = """<html><head><title>T</title></head><body><nav><ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul></nav>
<div class="cookie-notice">We use cookies.</div><article><h1>A &amp; B</h1><p>First  <b>bold</b>ly said.<br>Next line
<p>Short.</p><script>var x = "</p>";</script></article><aside>Read this too</aside><form>Name <input></form>
<div id="comments"><p>A long reader comment that goes on and on and says very little about anything at all.</p></div>
<footer>&copy; me</footer></body></html>"""


def test_article_only():
    assert html_text.main_text(PAGE) == "A & B First boldly said. Next line Short."


def test_broken_pages_do_not_fail():
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<div") == ""
    for cut in range(0, len(PAGE), 7):
        html_text.main_text(PAGE[:cut])
    assert html_text.main_text("<p>" * 3000 + "deep text in a page") == "deep text in a page"


PARAGRAPHS = [f"This is paragraph {i} of a text that says a few things about the river and the town." for i in range(10)]


@pytest.mark.parametrize("name", ["has-sidebar", "no-comments", "menu-open", "search-enabled", "cookie-accepted"])
@pytest.mark.parametrize("outer", ["body", "div"])
def test_names_that_tell_of_the_page_do_not_count(name, outer):
    body = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
    page = f'<html><{outer} class="{name}"><nav><a href=/>Home</a></nav><article>{body}</article></{outer}></html>'
    assert html_text.main_text(page) == " ".join(PARAGRAPHS)


def test_adverts_between_paragraphs_without_an_article():
    for repeats in (1, 400):
        body = "".join(f'<p>{p}</p><div class="ad">Buy now</div>' for p in PARAGRAPHS * repeats)
        began = time.process_time()
        assert html_text.main_text(f"<html><body><div>{body}</div></body></html>") == " ".join(PARAGRAPHS * repeats)
        assert time.process_time() - began < 5


def test_pages_table(spark, scratch):
    rows = [(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (None, "v", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages.write.parquet(f"{scratch}/pages.parquet")
    found = sorted((str(r["page_id"]), r["text"], r["n_chars"]) for r in html_text.page_texts(spark, scratch).collect())
    text = "A & B First boldly said. Next line Short."
    assert found == [("1", text, len(text)), ("1", text, len(text)), ("2", "", 0), ("None", "", 0)]
    clashing = html_text.with_main_text(pages.limit(0).withColumn("text", F.lit(1)))
    assert (clashing.columns, clashing.count()) == (["page_id", "url", "text"], 0)


def test_cut_is_minimal():
    rng = random.Random(5)
    for _ in range(40):
        n = rng.randint(1, 7)
        scores = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(labels, scores=scores, edges=edges):
            wrong = sum(max(s, 0) if not keep else max(-s, 0) for s, keep in zip(scores, labels, strict=True))
            return wrong + sum(c for a, b, c in edges if labels[a] != labels[b])

        least = min(map(cost, itertools.product([False, True], repeat=n)))
        assert abs(cost(html_text.minimum_cut(scores, edges)) - least) < 1e-6
