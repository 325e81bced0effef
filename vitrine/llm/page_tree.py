"""A tolerant reader that turns HTML into a flat tree of elements and text."""

from __future__ import annotations

import html
import re
from collections.abc import Callable
from dataclasses import dataclass, field

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|title)(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""(?:class|id|role|itemprop|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements inside a line of text; all others separate blocks.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rt rp s samp small span"
    " strike strong sub sup time tt u var wbr img".split()
)
#: Elements that end an open element of the second kind when they start.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPE = {"ul", "ol", "dl", "table", "select", "body", "html", "article", "main", "section", "div", "nav", "aside"}


@dataclass
class Page:
    """Elements in page order (number 0 is the page itself) and the texts with the element that holds each.

    Inline elements belong to the block around them, unless the caller wants to see those with certain names.
    """

    tags: list[str] = field(default_factory=lambda: [""])
    names: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    texts: list[tuple[int, str]] = field(default_factory=list)
    #: Characters inside links, by element.
    linked: dict[int, int] = field(default_factory=dict)


def read_page(source: str, noted: Callable[[str], bool] = lambda names: False) -> Page:
    """Read a page; inline elements become elements of their own if ``noted`` says so of their names."""
    page, open_, at, in_link = Page(), [0], 0, False
    for token in TOKEN.finditer(source):
        if token.start() > at:
            page.texts.append((open_[-1], source[at : token.start()]))
            if in_link:
                page.linked[open_[-1]] = page.linked.get(open_[-1], 0) + token.start() - at
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        inline = tag in INLINE
        if not inline:
            page.texts.append((open_[-1], " "))
        if tag == "a" or not inline:
            in_link = tag == "a" and not token["end"]
        if token["end"]:
            for i in range(len(open_) - 1, 0, -1):
                if page.tags[open_[i]] == tag:
                    del open_[i:]
                    break
                if inline and page.tags[open_[i]] not in INLINE:
                    break
            continue
        names = " ".join(a or b or c for a, b, c in ATTRIBUTE.findall(token["attrs"])) if token["attrs"] else ""
        if tag in VOID or inline and not (names and noted(names)):
            continue
        if not inline:
            _close(page, open_, CLOSES.get(tag, set()) | {"p"})
        page.tags.append(tag)
        page.names.append(names)
        page.parents.append(open_[-1])
        open_.append(len(page.tags) - 1)
    if at < len(source):
        page.texts.append((open_[-1], source[at:]))
    return page


def _close(page: Page, open_: list[int], ended: set[str]) -> None:
    for i in range(len(open_) - 1, 0, -1):
        if page.tags[open_[i]] in ended:
            del open_[i:]
            return
        if page.tags[open_[i]] in SCOPE:
            return


def plain(parts: list[str]) -> str:
    """Texts joined, with character references decoded and white space as single spaces."""
    return " ".join(html.unescape("".join(parts)).split())
