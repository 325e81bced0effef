"""Extract the main text of web pages with boosted trees over their elements.

The trees give each element the odds that it belongs to the article or holds
it.  Decoding then picks the likeliest choice for the whole page in which
nothing inside a dropped element is kept.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.boosting import BoostedTrees, train
from vitrine.llm.page_tree import INLINE, Page, plain, read_page
from vitrine.llm.rows import some_rows

#: Words in class, id and role attributes, by what they usually mark.
NAMES = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs toc pagination pager tabs skip",
    "frame": "header masthead topbar footer foot bottom copyright legal branding logo banner contentinfo",
    "side": "sidebar aside side widget related recommended trending popular rail complementary more tags archive",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe signup paywall disclaimer dialog",
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion adsense outbrain taboola commercial",
    "form": "form search login register input contact feedback poll",
    "reader": "comment comments reply replies discussion disqus respond reviews guestbook share sharing social author bio",
    "article": "article content main post entry story body text articlebody prose page blog news headline title",
}
KINDS = {word: i for i, words in enumerate(NAMES.values()) for word in words.split()}
TAGS = [
    {"nav", "menu"}, {"header"}, {"footer"}, {"aside"}, {"form", "button", "select", "input", "label", "fieldset", "dialog"},
    {"article"}, {"main"}, {"p", "blockquote", "pre"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "dl"}, {"li", "dt", "dd"},
    {"head"}, {"div", "section", "table", "tr", "td", "tbody"},
]
TAG_KIND = {tag: i for i, tags in enumerate(TAGS) for tag in tags}
WORD = re.compile(r"[a-z]+")
#: Pages whose words fill the training layouts, characters read of each, and the number of layouts.
SAMPLE, SAMPLE_CHARS, LAYOUTS = 200, 20_000, 800


def extract_main_text(pages: DataFrame, *, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``row`` (all columns of ``pages``) and ``text``, the article of the whole page in page order.

    White space becomes single spaces and character references are decoded.
    Null and empty pages, and those without an article, have an empty text.
    Rows that repeat are read each.
    """
    sample = some_rows(pages.select(F.substring(html_col, 1, SAMPLE_CHARS).alias("html")).where("html <> ''"), SAMPLE)
    texts = sorted(r.html for r in sample.collect())
    model = pages.sparkSession.sparkContext.broadcast(fit([plain([re.sub("<[^>]*>", " ", t)]) for t in texts]))

    @F.pandas_udf("string")
    def text(sources: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in sources:
            yield pd.Series(main_texts(batch.tolist(), model.value), dtype=object)

    return pages.select(F.struct(*[pages[f"`{c}`"] for c in pages.columns]).alias("row"), text(F.col(html_col)).alias("text"))


def around_article(names: str) -> bool:
    """Whether an element's names are those of something other than an article."""
    return any(KINDS.get(word, KINDS["article"]) != KINDS["article"] for word in WORD.findall(names.lower()))


def main_texts(sources: list[str | None], model: BoostedTrees, at_once: int = 500) -> list[str]:
    found = []
    for at in range(0, len(sources), at_once):
        pages = [read_page(source or "", around_article) for source in sources[at : at + at_once]]
        odds = model.log_odds(np.concatenate([features(page) for page in pages]))
        first = 0
        for page in pages:
            keep = decode(page.parents, odds[first : first + len(page.tags)])
            first += len(page.tags)
            found.append(plain([text if keep[owner] else " " for owner, text in page.texts]))
    return found


def decode(parents: list[int], odds: np.ndarray) -> list[bool]:
    """The likeliest set of kept elements in which every kept element's parent is kept.

    An element is worth its own log odds and whatever its children add, and
    it is dropped with all below it if that is negative.
    """
    worth = odds.tolist()
    for i in range(len(worth) - 1, 0, -1):
        if worth[i] > 0:
            worth[parents[i]] += worth[i]
    keep = [worth[0] > 0]
    for i in range(1, len(worth)):
        keep.append(worth[i] > 0 and keep[parents[i]])
    return keep


def features(page: Page) -> np.ndarray:
    """A row per element: what it is, its names, its text and links, and how it compares with its siblings."""
    n = len(page.tags)
    parents = np.array(page.parents)
    kind = np.zeros((n, len(TAGS)))
    named = np.zeros((n, len(NAMES)))
    for i, (tag, names) in enumerate(zip(page.tags, page.names)):
        if tag in TAG_KIND:
            kind[i, TAG_KIND[tag]] = 1
        for word in WORD.findall(names.lower()) if names else ():
            if word in KINDS:
                named[i, KINDS[word]] += 1
    chars, stops, below, depth = [0] * n, [0] * n, [1] * n, [0] * n
    linked = [page.linked.get(i, 0) for i in range(n)]
    for owner, text in page.texts:
        chars[owner] += len(text.strip())
        stops[owner] += text.count(".") + text.count(",")
    for i in range(1, n):
        depth[i] = depth[parents[i]] + 1
    for i in range(n - 1, 0, -1):
        up = page.parents[i]
        chars[up] += chars[i]
        stops[up] += stops[i]
        linked[up] += linked[i]
        below[up] += below[i]
    chars, stops, linked, below = (np.array(x, float) for x in (chars, stops, linked, below))
    up = np.maximum(parents, 0)
    siblings = np.bincount(up[1:], minlength=n)[up]
    first = np.searchsorted(np.sort(up[1:]), up)
    order = np.argsort(np.argsort(up[1:], kind="stable"), kind="stable")
    nth = np.concatenate([[0], order - first[1:]])
    return np.column_stack(
        [
            kind, named, kind[up], named[up],
            np.log1p(chars), chars / (below + 1), stops / (chars + 1), linked / (chars + 1), chars / (chars[0] + 1),
            chars / (chars[up] + 1), np.log1p(below), np.array(depth), siblings, nth / np.maximum(siblings, 1),
        ]
    )


def fit(texts: list[str]) -> BoostedTrees:
    """Train on made-up page layouts filled with the words of real pages."""
    words = [w for text in texts for w in text.split()] or ["word", "text.", "more,"]
    rng = random.Random(0)
    rows, labels = [], []
    for _ in range(LAYOUTS):
        source, marks = layout(rng, words)
        rows.append(features(read_page(source, around_article)))
        labels += [1, *marks]
    return train(np.concatenate(rows), np.array(labels, float))


def layout(rng: random.Random, words: list[str]) -> tuple[str, list[int]]:
    """A page with an article and the usual things around it, and for each element whether it has to do with the article."""
    marks: list[int] = []

    def prose(low, high):
        at = rng.randrange(len(words))
        return " ".join(words[at : at + rng.randint(low, high)]).replace("<", "&lt;")

    def element(tag, mark, inside, name=""):
        if tag not in INLINE:
            marks.append(mark)
        attribute = f' {rng.choice(["class", "class", "id"])}="{name}"' if name else ""
        body = "".join(part() if callable(part) else part for part in inside)
        return f"<{tag}{attribute}>{body}" + ("" if tag in ("p", "li") and rng.random() < 0.1 else f"</{tag}>")

    def links(mark):
        return lambda: element("ul", mark, [lambda: element("li", mark, [lambda: element("a", mark, [prose(1, 4)])])] * rng.randint(2, 9))

    def name(kind, always=False):
        if not always and rng.random() < 0.3:
            return ""
        word = rng.choice(NAMES[kind].split())
        return rng.choice([word, word, f"{word}-{rng.choice(['box', 'wrap', 'left', 'top', 'list', 'inner'])}", f"site-{word}"])

    def paragraph(mark, low=12, high=120):
        def made():
            inner = [prose(low, high)]
            if rng.random() < 0.3:
                inner += [lambda: element(rng.choice(["a", "b", "em", "span"]), mark, [prose(1, 8)]), prose(1, 30)]
            return element("p", mark, inner)

        return made

    def other():
        kind = rng.choice(["menu", "frame", "side", "notice", "advert", "form", "reader"])
        own = {"menu": "nav", "frame": rng.choice(["header", "footer"]), "side": "aside", "form": "form"}.get(kind)
        tag = own if own and rng.random() < 0.6 else rng.choice(["div", "div", "section"])
        inside = {
            "menu": lambda: [links(0)],
            "frame": lambda: rng.choice([[prose(2, 25)], [links(0)], [paragraph(0, 2, 20), links(0)], [lambda: element("h1", 0, [prose(1, 4)])]]),
            "side": lambda: [lambda: element("h3", 0, [prose(1, 4)]), rng.choice([links(0), paragraph(0, 5, 60)])],
            "notice": lambda: rng.choice([[prose(4, 30)], [paragraph(0, 5, 40), lambda: element("button", 0, [prose(1, 2)])]]),
            "advert": lambda: rng.choice([[prose(3, 30)], [paragraph(0, 3, 30)], [lambda: element("a", 0, [prose(2, 12)])]]),
            "form": lambda: [lambda: element("label", 0, [prose(1, 4)]), lambda: element("button", 0, [prose(1, 2)])],
            "reader": lambda: [lambda: element("h3", 0, [prose(1, 3)])]
            + [lambda: element(rng.choice(["div", "li", "article"]), 0, [paragraph(0, 3, 80)], name("reader"))] * rng.randint(1, 6),
        }[kind]()
        return element(tag, 0, inside, name(kind, always=tag != own))

    def article():
        parts = [lambda: element(rng.choice(["h1", "h1", "h2"]), 1, [prose(2, 14)])] * (rng.random() < 0.9)
        for _ in range(rng.choice([0, 1, 2, 3, 5, 9, 20])):
            parts.append(paragraph(1, *rng.choice([(12, 120), (2, 15)])))
            if rng.random() < 0.12:
                parts.append(rng.choice([
                    lambda: element("h2", 1, [prose(1, 8)]),
                    lambda: element("ul", 1, [lambda: element("li", 1, [prose(3, 25)])] * rng.randint(2, 5)),
                    lambda: element("blockquote", 1, [prose(5, 40)]),
                    lambda: element("table", 1, [lambda: element("tr", 1, [lambda: element("td", 1, [prose(1, 4)])] * 2)] * 2),
                    lambda: element("div", 1, [paragraph(1)]),
                ]))
            if rng.random() < 0.05:
                parts.append(other)
        parts = parts or [paragraph(1)]
        tag = rng.choice(["article", "article", "main", "div", "section"])
        return element(tag, 1, parts, name("article", always=tag not in ("article", "main")))

    middle = [other] * rng.randint(0, 4) + [article] + [other] * rng.randint(0, 4)
    for _ in range(rng.choice([0, 0, 1, 2])):
        inner = middle
        middle = [lambda inner=inner: element(rng.choice(["div", "main", "section"]), 1, inner, rng.choice(["", "wrap", "container", "page"]))]
        middle = [other] * rng.randint(0, 2) + middle + [other] * rng.randint(0, 2)
    head = lambda: element("head", 0, ["<title>", prose(2, 9), "</title>"])
    return element("html", 1, [head, lambda: element("body", 1, middle)]), marks
