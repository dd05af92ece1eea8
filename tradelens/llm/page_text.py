"""The article text of web pages, found by the ratios of their tag paths.

A page's text falls into blocks, each with the path of tags from the root. For
every path, text length and punctuation are added up over its blocks and
divided by their number: articles have long, punctuated blocks on few paths,
menus many short ones. Both ratios are fused, and each path's value is smoothed
with those of the containers around it, so that headings and short lists share
in the article they stand in. Paths that reach a part of the page's best value
are content.

Some parts are never article text whatever their ratios: scripts, forms, navigation
elements and hidden ones. Names tell of others: a container called ``cookie-notice``
or ``comments`` is left out as well. Names can mislead, so a container that
holds the article, or without which nearly nothing is left, stays whatever it is called.
Where a page marks its article, only that is searched, and an article with
content is taken whole, with its tables and short lines.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tradelens.llm.settings import read_table

THRESHOLD = 0.1
SMOOTHING = 0.5

# Nothing here is tried twice at one place, so a page cut inside a tag costs no more than a whole one.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)[^>]*+(?:>|\Z)", re.S
)
_ATTRIBUTE = re.compile(
    r"(?<![\w-])(class|id|role|style|aria-hidden|hidden)(?:\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]++)))?(?=[\s/\"']|$)", re.I
)
_NAME_PARTS = re.compile(r"[a-z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…،。，！？]")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "xmp"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr",
    "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot",
    "th", "thead", "tr", "ul",
}
# Elements that end when one of these opens inside them without a closing tag.
ENDED_BY = {
    "p": BLOCKS - {"body", "html", "head"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
    "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"},
}
SCOPES = {"ul", "ol", "dl", "table", "div", "article", "section", "main", "aside", "blockquote", "form", "nav", "header", "footer"}
ARTICLE = {"article", "main"}
NOT_TEXT = {"nav", "aside", "footer", "form", "button", "select", "menu", "dialog", "object", "canvas", "audio", "video"}
# Elements whose names say what they hold; those of others are mostly made from the text itself.
CONTAINERS = {"div", "section", "ul", "ol", "dl", "table", "details", "header", "p", "figure"}
# Before a listed word, these say how the page looks and not what the element is.
ABOUT_THE_PAGE = {"has", "no", "with", "without", "is", "not", "hide", "show"}
# Of the text outside forms and navigation, the share below which names have misled.
NEARLY_NOTHING = 0.1
# Words in a container's class, id or role that say it is not article text.
NOT_ARTICLE = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "copyright", "dialog",
    "disqus", "footer", "gdpr", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "pager", "pagination", "popup", "promo", "promoted", "recommended", "related", "replies", "respond", "search",
    "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "teaser", "toolbar", "widget",
}


@dataclass(eq=False)
class _Element:
    tag: str
    path: str
    parent: _Element | None = None
    excluded: bool = False
    in_article: bool = False
    article: str = ""
    named_otherwise: bool = False
    holds_article: bool = False

    def above(self) -> Iterator[_Element]:
        """The element and all around it, innermost first."""
        element: _Element | None = self
        while element:
            yield element
            element = element.parent


def _never_text(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element can't be article text: by its tag, or because it is hidden."""
    if tag in NOT_TEXT or tag == "header" and not in_article:
        return True
    for name, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
            return True
    return False


def _named_otherwise(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether a container's names say that it is something else than article text."""
    if tag not in CONTAINERS or not attributes:
        return False
    listed = NOT_ARTICLE if in_article else NOT_ARTICLE | {"header", "masthead"}
    for name, *values in _ATTRIBUTE.findall(attributes):
        # Inside an article, ids of other elements than these are anchors made from titles.
        if name.lower() not in ("class", "id", "role") or name.lower() == "id" and in_article and tag not in ("div", "ul", "ol"):
            continue
        for token in "".join(values).lower().split():
            words = _NAME_PARTS.findall(token)
            if listed.intersection(words) and words[0] not in ABOUT_THE_PAGE:
                return True
    return False


def _misled(found: list[tuple[_Element, str]]) -> set[_Element]:
    """Containers that hold page text although their names say otherwise."""
    wrong: set[_Element] = set()
    while True:
        inside, total, left = defaultdict(int), 0, 0
        for element, text in found:
            total += len(text)
            named = [e for e in element.above() if e.named_otherwise and not e.holds_article and e not in wrong]
            if named:
                inside[named[-1]] += len(text)
            else:
                left += len(text)
        if not inside or left >= NEARLY_NOTHING * total:
            return wrong
        wrong.add(max(inside, key=inside.get))


def blocks(page: str) -> list[tuple[_Element, str]]:
    """Non-empty text blocks in page order, each with its innermost block element."""
    root = _Element("", "")
    stack, inline, found, text = [root], [], [], []
    at = 0

    def flush() -> None:
        said = " ".join(html.unescape("".join(text)).split())
        if said:
            found.append((stack[-1], said))
        text.clear()

    def close(position: int) -> None:
        flush()
        del stack[position:]
        inline.clear()

    while match := _MARKUP.search(page, at):
        if not inline:
            text.append(page[at : match.start()])
        at = match.end()
        if match[2] is None:
            continue
        tag, closing = match[2].lower(), bool(match[1])
        if tag in RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            text.append(" ")
        elif tag in ("br", "hr", "img", "wbr") or tag in VOID:
            if tag == "hr":
                flush()
            elif tag == "br":
                text.append(" ")
        elif tag not in BLOCKS:
            # An inline element that is not text hides what it holds up to its end or its block's.
            if inline:
                if closing and tag == inline[-1]:
                    inline.pop()
                elif not closing and tag == inline[0]:
                    inline.append(tag)
            elif not closing and _never_text(tag, match[3], stack[-1].in_article):
                inline.append(tag)
        elif closing:
            position = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), None)
            if position:
                close(position)
            else:
                flush()
        else:
            for i in range(len(stack) - 1, 0, -1):
                if tag in ENDED_BY.get(stack[i].tag, ()):
                    close(i)
                    break
                if stack[i].tag in SCOPES:
                    break
            flush()
            inline.clear()
            parent = stack[-1]
            names = [v for n, *vs in _ATTRIBUTE.findall(match[3]) if n.lower() == "class" for v in vs if v]
            path = f"{parent.path}/{'.'.join([tag, *names])}"
            stack.append(_Element(
                tag, path, parent, parent.excluded or _never_text(tag, match[3], parent.in_article),
                parent.in_article or tag in ARTICLE, parent.article or (path if tag == "article" else ""),
                _named_otherwise(tag, match[3], parent.in_article),
            ))
            if tag in ARTICLE:
                for element in parent.above():
                    element.holds_article = True
    if not inline:
        text.append(page[at:])
    flush()
    return found


def article_text(page: str | None, threshold: float = THRESHOLD) -> str:
    """The page's article: its content blocks in order, one to a line; empty if there is none."""
    found = [(element, text) for element, text in blocks(page or "") if not element.excluded]
    wrong = _misled(found)
    article = lambda e: not e.named_otherwise or e.holds_article or e in wrong
    found = [(element, text) for element, text in found if all(map(article, element.above()))]
    marked = any(element.in_article for element, _ in found)
    if marked:
        found = [(element, text) for element, text in found if element.in_article]
    # Without an article element, the main element is the article.
    only_main = marked and not any(element.article for element, _ in found)
    length, marks, nodes = defaultdict(int), defaultdict(int), defaultdict(int)
    for element, text in found:
        length[element.path] += len(text)
        marks[element.path] += len(_PUNCTUATION.findall(text))
        nodes[element.path] += 1
    ratio = {path: length[path] / n * (1 + marks[path] / n) for path, n in nodes.items()}
    # A container's value is the mean over the text of all paths inside it.
    weighed, weight = defaultdict(float), defaultdict(int)
    for path in ratio:
        above = path
        while above := above.rpartition("/")[0]:
            weighed[above] += ratio[path] * length[path]
            weight[above] += length[path]
    smooth = {}
    for path, value in ratio.items():
        smooth[path], share, above = value, SMOOTHING, path
        while (above := above.rpartition("/")[0]) and not re.fullmatch(r"/html[^/]*(/body[^/]*)?|/body[^/]*", above):
            smooth[path] += share * weighed[above] / weight[above]
            share *= SMOOTHING
    least = threshold * max(smooth.values(), default=0)
    # All text of an article has the value of its best path.
    best = defaultdict(float)
    part = lambda element: "main" if only_main else element.article or element.path
    for element, _ in found:
        best[part(element)] = max(best[part(element)], smooth[element.path])
    return "\n".join(text for element, text in found if best[part(element)] >= least)


def extract_articles(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of each row of ``pages`` (page_id, url, html).

    ``text`` is empty for a null or empty page and one without article text;
    ``n_chars`` counts its code points.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [article_text(page) for page in batch["html"]]
            yield pd.DataFrame({
                "page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]
            })

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(
        extract, f"page_id {kind}, url string, text string, n_chars long"
    )


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article text of every row of the ``pages`` table."""
    return extract_articles(read_table(spark, tables_dir, "pages"))
