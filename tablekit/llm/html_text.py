"""Main text of web pages by composite text density.

Every element has a density: its characters per tag, lowered where links hold much of
the text. The densities of an element's children are summed, and the element with the
largest sum holds the main text. It grows to its parent while all text there is as dense
as the thinnest element between it and the body, and to the article or main element
around it. Elements that are page furniture by tag, role or class are left out first,
unless they wrap the page's largest article or nearly all of its text.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.common import read, text_of

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr", "br", "img"}
FURNITURE = {"head", "nav", "header", "footer", "aside", "form", "script", "style", "noscript", "template", "iframe",
             "svg", "canvas", "object", "button", "select", "textarea", "dialog", "menu"}
# Elements without text for readers, whatever they wrap.
UNSEEN = {"head", "script", "style", "noscript", "template", "iframe", "svg", "canvas", "object", "select", "textarea"}
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|popup|modal|newsletter|"
    r"signup|login|nav\w*|menu|breadcrumbs?|sidebar|footer|masthead|disqus|widget|toolbar|pagination|skip)(?:$|[\s_-])|"
    # Words that also name what an article is about, so what follows them has to be a part of a page.
    r"(?:share|sharing|social|related|recommend\w*|comments?|replies|reply|notices?|alert|subscri\w+)(?:$|\s|"
    r"[_-](?:\d+|area|bar|block|box|buttons?|container|content|form|icons?|inner|items?|left|links?|list|media|message|"
    r"articles?|news|pages?|panel|posts?|right|sections?|stories|story|thread|top|wrap\w*|bottom)(?:$|[\s_-])))", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
FURNITURE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert"}
# Text left outside an element that wraps the page, at most, as a share of the text in it.
# These tags wrap a page only where their end is missing, which leaves nothing outside.
OUTSIDE_SHARE = 0.25
BESIDE = {"nav", "header", "footer", "aside"}
LEAVES = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "td", "th", "dt", "dd", "pre", "blockquote", "figcaption"}
# An opening tag ends these open elements, up to the nearest element of the second set.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"})}


class Element:
    """A page element with its text and child elements in page order, and its counts."""

    __slots__ = ("tag", "dropped", "unseen", "article", "parts", "chars", "free", "tags", "link_chars", "link_tags",
                 "density", "total")

    def __init__(self, tag: str, dropped: bool, unseen: bool = False, article: bool = False):
        self.tag, self.dropped, self.unseen, self.article, self.parts = tag, dropped, unseen, article, []


class Page(HTMLParser):
    """Builds the element tree of a page, closing what broken markup leaves open."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Element("body", False)
        self.open = [self.root]
        self.feed(html)
        self.close()
        keep_wrappers(self.root)

    def _end(self, tags: set[str], within: set[str]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                del self.open[at:]
                return
            if self.open[at].tag in within:
                return

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            self._end({"head"}, set())
            return
        if tag in ENDS:
            self._end(*ENDS[tag])
        elif tag not in INLINE:
            self._end({"p"}, {"td", "th", "li", "div", "article", "section", "main", "button"})
        names = dict(attrs)
        # The id of a heading is where links to its section lead, whatever the section is about.
        named = bool(FURNITURE_NAMES.search(f"{names.get('class')} {None if tag in HEADINGS else names.get('id')}"))
        unseen = tag in UNSEEN or "hidden" in names
        dropped = unseen or tag in FURNITURE or names.get("role") in FURNITURE_ROLES or (
            tag not in ("article", "main") and named)
        element = Element(tag, dropped, unseen, tag == "main" or (tag == "article" and not named))
        self.open[-1].parts.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._end({tag}, set())

    def handle_data(self, data):
        self.open[-1].parts.append(data)


def _ordered(root: Element, furniture: bool = False) -> list[tuple[Element, Element | None]]:
    """(element, parent) for all elements, parents first; furniture only if asked for, unseen elements never."""
    found, at = [(root, None)], 0
    while at < len(found):
        one = found[at][0]
        found += [(x, one) for x in one.parts if isinstance(x, Element) and not (x.unseen if furniture else x.dropped)]
        at += 1
    return found


def keep_wrappers(root: Element) -> None:
    """Takes back the furniture mark of elements that wrap the page rather than stand beside its text."""
    order = _ordered(root, furniture=True)
    if not any(one.dropped for one, _ in order):
        return
    parents = {id(one): parent for one, parent in order}
    for one, _ in order:
        one.chars = 0 if one.tag == "a" else sum(len(" ".join(x.split())) for x in one.parts if isinstance(x, str))
        one.free = one.chars
    for one, parent in reversed(order):
        if parent and one.tag != "a":
            parent.chars += one.chars
    around = max((one for one, _ in order if one.article), key=lambda one: one.chars, default=None)
    while around is not None:
        around.dropped = False
        around = parents[id(around)]
    for one, parent in reversed(order):
        if parent and not one.dropped:
            parent.free += one.free
    # At most one element at each depth holds over half of the text, so these lie in each other.
    free = root.free
    for one, _ in order:
        if one.dropped and one.chars > root.chars / 2:
            if free > (0 if one.tag in BESIDE else OUTSIDE_SHARE * one.chars):
                break
            one.dropped = False
            free += one.free


def measure(order: list[tuple[Element, Element | None]]) -> None:
    """Sets density and the sum of the children's densities on every element."""
    body = order[0][0]
    for one, _ in order:
        one.chars = sum(len(" ".join(x.split())) for x in one.parts if isinstance(x, str))
        one.tags = one.link_chars = one.link_tags = 0
        one.total = 0.0
    for one, parent in reversed(order):
        if one.tag == "a":
            one.link_chars, one.link_tags = one.chars, one.link_tags + 1
        if parent:
            parent.chars += one.chars
            parent.tags += one.tags + 1
            parent.link_chars += one.link_chars
            parent.link_tags += one.link_tags
    linked = body.link_chars / max(1, body.chars)
    for one, parent in order:
        one.density = 0.0
        if one.chars:
            tags, links = max(1, one.tags), max(1, one.link_chars)
            base = math.log(one.chars / max(1, one.chars - one.link_chars) * one.link_chars + linked * one.chars + math.e)
            odds = one.chars / links * tags / max(1, one.link_tags)
            one.density = one.chars / tags * max(0.0, math.log(max(odds, 1.0)) / math.log(max(base, 1.0001) + 1))
        if parent:
            parent.total += one.density


def main_element(root: Element) -> Element:
    """The element that holds the main text."""
    order = _ordered(root)
    measure(order)
    parents = {id(one): parent for one, parent in order}
    best = max((one for one, _ in order if one.tag not in LEAVES | INLINE), key=lambda one: one.total)
    path = [best]
    while parents[id(path[-1])] is not None:
        path.append(parents[id(path[-1])])
    threshold = min(one.density for one in path)
    article = [one for one in path if one.tag in ("article", "main")]
    if article:
        return article[0]
    for one in path[1:]:
        beside = [x for x in one.parts if isinstance(x, Element) and not x.dropped and x.chars and x not in path]
        if any(x.density < threshold for x in beside):
            break
        best = one
    return best


def blocks(root: Element) -> list[str]:
    """The text of an element by block, white space collapsed, empty blocks left out."""
    found: list[list[str]] = [[]]
    todo: list = [root]
    while todo:
        one = todo.pop()
        if one is None:
            found.append([])
        elif isinstance(one, str):
            found[-1].append(one)
        elif one.tag == "br":
            found[-1].append(" ")
        elif not one.dropped:
            inner = list(reversed(one.parts))
            todo += inner if one.tag in INLINE else [None, *inner, None]
    return [text for part in found if (text := " ".join("".join(part).split()))]


def extract(html: str) -> str:
    """Main text of a page, blocks joined by an empty line; empty if there is none."""
    return "\n\n".join(blocks(main_element(Page(html).root)))


def main_text(html_col: str) -> Column:
    """Column with the main text of the whole page; null pages are empty."""
    return F.pandas_udf(lambda pages: pages.map(extract), "string")(text_of(html_col))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its number of code points."""
    return read(spark, root, "pages").select("page_id", "url", main_text("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
