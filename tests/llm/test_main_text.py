"""Extraction on invented pages and on layouts the trees have not seen."""

import random

import numpy as np
import pytest

from vitrine.llm import main_text
from vitrine.llm.page_tree import plain, read_page

WORDS = [f"{a}{b}{c}" for a in ("lo", "mer", "ti") for b in ("ba", "sun", "ke") for c in ("", ".", "na", ",")]


@pytest.fixture(scope="module")
def model():
    return main_text.fit([" ".join(WORDS * 50)])


def test_held_out_layouts(model):
    rng, right, total = random.Random(77), 0, 0
    for _ in range(200):
        source, marks = main_text.layout(rng, WORDS * 9)
        page = read_page(source, main_text.around_article)
        keep = main_text.decode(page.parents, model.log_odds(main_text.features(page)))
        for owner, text in page.texts:
            total += len(text.strip())
            right += len(text.strip()) * (keep[owner] == [1, *marks][owner])
    assert right / total > 0.96


def test_page_with_everything_around_the_article(spark):
    text = " ".join(WORDS * 2)
    page = f"""<!doctype html><html><head><title>T</title><script>var a="</p><article>";</script></head><body>
    <header><h1>Site name</h1></header><nav><ul><li><a href=x>One</a><li><a href=y>Two</a></ul></nav>
    <div class="cookie-notice">We use cookies here.</div><div id=wrap><article class=post><h1>A &amp; B</h1>
    <p>{text} <b>bo</b>ld&nbsp;&#233;<br>next<p>{text}</p><!-- <p>gone</p> --></article>
    <aside class="sidebar"><h3>More</h3><ul><li><a href=z>Three</a></li></ul></aside>
    <div class="comments"><h3>Comments</h3><div class=comment><p>Nice piece, thanks.</p></div></div></div>
    <form><input name=q><button>Go</button></form><footer>&copy; site</footer>"""
    rows = [(1, page, "x"), (2, None, None), (3, "", ""), (3, "", ""), (4, "<", "a"), (5, "<p class='a", "b")]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string"))
    found = sorted((r.row.page_id, r.text) for r in got.collect())
    assert found[0] == (1, f"A & B {text} bold é next {text}")
    assert [i for i, _ in found] == [1, 2, 3, 3, 4, 5] and found[1][1] == found[2][1] == ""
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id long, html string")).collect() == []


def test_nothing_is_kept_inside_a_dropped_element():
    rng = np.random.default_rng(1)
    for _ in range(50):
        parents = [-1, *(int(rng.integers(0, i)) for i in range(1, 9))]
        odds = rng.normal(size=9)
        choices = [c for c in range(512) if all(not c >> i & 1 or c >> parents[i] & 1 for i in range(1, 9))]
        best = max(choices, key=lambda c: sum(odds[i] for i in range(9) if c >> i & 1))
        assert main_text.decode(parents, odds) == [bool(best >> i & 1) for i in range(9)]


def test_white_space_and_references():
    assert plain(["a &lt;", "b \n", "\t&amp;c"]) == "a <b &c"
